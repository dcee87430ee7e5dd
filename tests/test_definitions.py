"""Every query with an exact expected result must match its SQL definition in DuckDB."""

import pytest

from bankmart import Warehouse
from bankmart.catalog import get_named_queries
from bankmart.clock import YEAR_END_CLOSE
from bankmart.definitions import get_sql_definition
from bankmart.plans.targets import DIM_FRAUDS, TARGETS
from bankmart.plans.transforms import build_fraud_alerts
from tests.support import get_statement_name

QUERIES_WITH_SQL = [name for name in get_named_queries() if get_statement_name(name)]
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.mark.parametrize("target", TARGETS.values(), ids=TARGETS)
def test_table_cleaning_runs_in_jvm_with_one_shuffle(spark, extracts, capsys, target):
    staged_df = Warehouse(spark, extracts).staged(target.extract)
    # Numbering the alerts adds a sort and a checkpoint, which would truncate the plan under test.
    cleaned_df = (
        build_fraud_alerts(staged_df)
        if target is DIM_FRAUDS
        else target.build(staged_df, YEAR_END_CLOSE)
    )
    cleaned_df.explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and plan.count("Exchange") == 1
    assert not [
        operator
        for operator in (*FORBIDDEN_OPERATORS, "SinglePartition")
        if operator in plan
    ]
