"""All-or-nothing data quality gate: an extract is published only if it passes every check."""

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.plans.loads import load_table
from bankmart.plans.targets import CHURN_CLEAN, STAR, Target
from bankmart.quality.constraints import find_constraint_violations
from bankmart.quality.extracts import cast_failures, long_text
from bankmart.runtime import run_in_parallel, create_summary_df, union_all
from bankmart.warehouse import Warehouse

GATED_TARGETS = (*STAR, CHURN_CLEAN)

_BAD_VALUE = "unreadable value"
_LONG_VALUE = "over-long text"
_RESULT_SCHEMA = (
    "source_table string, bad_values bigint, long_values bigint, broken_constraints bigint, "
    "passed boolean, rows_published bigint"
)


def strict_load(source: Warehouse, warehouse_dir: str) -> DataFrame:
    """Validate each extract independently, load those that pass and return the results.

    A failing extract leaves its target table unchanged. Violations are stored under ``blocked``.
    """
    load_tasks = [
        partial(_validate_and_load, target, source, warehouse_dir)
        for target in GATED_TARGETS
    ]
    return create_summary_df(
        source.spark, run_in_parallel(source.spark, load_tasks), _RESULT_SCHEMA
    )


def find_blocking_violations(target: Target, source: Warehouse) -> DataFrame:
    """Return ``problem``, ``column_name``, ``value`` and ``occurrences`` per blocking violation."""
    extract = target.extract
    staged_df = source.staged(extract)
    violation_dfs = []
    if extract.conversions:
        failures_df = cast_failures(staged_df, extract)
        violation_dfs.append(
            failures_df.select(
                F.lit(_BAD_VALUE), "column_name", "raw_value", "occurrences"
            )
        )
    if extract.widths:
        length_message = F.format_string(
            "up to %d characters, limit %d", "longest", "width_limit"
        )
        long_text_df = long_text(staged_df, extract)
        violation_dfs.append(
            long_text_df.select(
                F.lit(_LONG_VALUE), "column_name", length_message, "long_values"
            )
        )
    if target.parents:
        transformed_df = target.build(staged_df, source.clock)
        violation_dfs.append(
            find_constraint_violations(
                transformed_df, target, source.parent_keys(target)
            )
        )
    return union_all(
        df.toDF("problem", "column_name", "value", "occurrences")
        for df in violation_dfs
    )


def _validate_and_load(target: Target, source: Warehouse, warehouse_dir: str) -> dict:
    blocked_table = target.findings(source.spark, warehouse_dir, "blocked")
    violations_df = blocked_table.replace(find_blocking_violations(target, source))
    counts = Counter(
        dict(violations_df.groupBy("problem").sum("occurrences").collect())
    )
    rows_published = 0
    if not counts:
        staged_df = source.staged(target.extract)
        rows_published = load_table(
            target, staged_df, warehouse_dir, source.clock
        ).rows_loaded
    return {
        "source_table": target.extract.name,
        "bad_values": counts[_BAD_VALUE],
        "long_values": counts[_LONG_VALUE],
        "broken_constraints": counts.total() - counts[_BAD_VALUE] - counts[_LONG_VALUE],
        "passed": not counts,
        "rows_published": rows_published,
    }
