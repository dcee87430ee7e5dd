"""Materialized subtotals stay in sync with the fact table and let reports avoid scanning it."""

from datetime import date

import pytest

from bankmart import Warehouse, schemas
from bankmart.clock import YEAR_END_CLOSE
from bankmart.plans.increments import merge_facts
from bankmart.plans.loads import load_table
from bankmart.plans.subtotals import DailySubtotals
from bankmart.plans.targets import DIM_BRANCHES, FACT_TRANSACTIONS
from bankmart.reports.queries import region_performance
from tests.support import staged, collect_sorted_tuples


def make_transactions_df(spark, *rows):
    columns = ("transaction_id", "transaction_date", "amount")
    records = [{**dict(zip(columns, row)), "branch_id": 1} for row in rows]
    return staged(spark, schemas.TRANSACTIONS, records)


@pytest.fixture
def subtotals(spark, folder):
    initial_df = make_transactions_df(
        spark, (1, "2025-01-05", "10"), (2, "2025-02-05", "20"), (3, None, "5")
    )
    load_table(FACT_TRANSACTIONS, initial_df, folder, YEAR_END_CLOSE)
    daily_subtotals = DailySubtotals(Warehouse(spark, folder))
    assert daily_subtotals.update() == {"2025-01-01", "2025-02-01", "undated"}
    return daily_subtotals


def test_date_change_is_visible_immediately_and_refreshes_only_affected_months(
    spark, folder, subtotals
):
    merge_facts(
        make_transactions_df(spark, (1, "2025-03-05", "11")), folder, YEAR_END_CLOSE
    )
    expected = [(None, 5), (date(2025, 2, 5), 20), (date(2025, 3, 5), 11)]
    assert (
        collect_sorted_tuples(subtotals.read(), "transaction_date", "amount")
        == expected
    )
    assert subtotals.update() == {"2025-01-01", "2025-03-01"}
    assert subtotals.update() == set()
    assert (
        collect_sorted_tuples(subtotals.table.read(), "transaction_date", "amount")
        == expected
    )


def test_report_skips_fact_scan_when_subtotals_are_up_to_date(spark, folder, subtotals):
    branches_df = staged(spark, schemas.BRANCHES, [{"branch_id": 1, "region": "West"}])
    load_table(DIM_BRANCHES, branches_df, folder, YEAR_END_CLOSE)
    report_df = region_performance(spark, folder)
    assert collect_sorted_tuples(report_df) == [("West", 3, 35, 1)]
    assert not [
        file for file in report_df.inputFiles() if FACT_TRANSACTIONS.name in file
    ]
