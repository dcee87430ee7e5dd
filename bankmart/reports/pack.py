"""Publish the standard reports and reconcile them with the fact table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions.money import sum_money
from bankmart.plans.subtotals import DailySubtotals
from bankmart.plans.targets import (
    DIM_ACCOUNTS,
    DIM_BRANCHES,
    DIM_CHANNELS,
    DIM_CUSTOMERS,
    DIM_DATES,
    DIM_FRAUDS,
    Target,
)
from bankmart.plans.targets import FACT_TRANSACTIONS as FACTS
from bankmart.reports import standard
from bankmart.runtime import checkpoint, run_in_parallel, create_summary_df
from bankmart.schemas import MONEY_TOTAL
from bankmart.sources.tables import Table
from bankmart.warehouse import Warehouse

_RECONCILIATION_SCHEMA = f"report_name string, row_count bigint, total_volume bigint, total_value {MONEY_TOTAL}"

# Reports that need the same grain share one pass over the facts.
_DAY_BRANCH_CHANNEL_GRAIN = ("transaction_date_id", "branch_id", "channel_id")
_CUSTOMER_GRAIN = ("customer_id",)


@dataclass(frozen=True)
class Report:
    """A report definition: its builder, input tables and columns reconciled with the fact table.

    ``grain`` lists the keys by which the facts can be pre-aggregated for the report.
    """

    build: Callable[..., DataFrame]
    inputs: tuple[Target, ...]
    value_column: str | None = None
    volume_column: str = "transaction_volume"
    grain: tuple[str, ...] = _DAY_BRANCH_CHANNEL_GRAIN

    @property
    def name(self) -> str:
        return self.build.__name__


_ALL_REPORTS = (
    Report(standard.daily_transactions, (FACTS, DIM_DATES), "total_transaction_value"),
    Report(standard.weekly_transactions, (FACTS, DIM_DATES), "total_transaction_value"),
    Report(standard.monthly_growth, (FACTS, DIM_DATES), "total_value"),
    Report(
        standard.top_customers,
        (FACTS, DIM_CUSTOMERS),
        "total_transaction_value",
        "transaction_frequency",
        grain=_CUSTOMER_GRAIN,
    ),
    Report(
        standard.segment_distribution,
        (FACTS, DIM_CUSTOMERS),
        "transaction_value",
        grain=_CUSTOMER_GRAIN,
    ),
    Report(
        standard.branch_performance, (FACTS, DIM_BRANCHES), "total_transaction_value"
    ),
    Report(standard.region_performance, (FACTS, DIM_BRANCHES), "total_value"),
    Report(standard.channel_usage, (FACTS, DIM_CHANNELS), "transaction_value"),
    Report(
        standard.digital_migration,
        (FACTS, DIM_DATES, DIM_CHANNELS),
        "transaction_value",
    ),
    Report(
        standard.product_performance,
        (FACTS, DIM_ACCOUNTS),
        "total_transaction_value",
        grain=(),
    ),
    Report(standard.fraud_watchlist, (DIM_FRAUDS,), grain=()),
)
REPORTS = {report.name: report for report in _ALL_REPORTS}


def publish_reports(
    warehouse: Warehouse, reports_dir: str, report_names: Sequence[str] | None = None
) -> DataFrame:
    """Overwrite the named reports (all by default), each in its own folder under ``reports_dir``.

    Returns the totals of each report as written. ``facts_left_out`` counts the fact rows excluded
    from a report because their join key is null or unmatched.
    """
    spark = warehouse.spark
    reports = [REPORTS[name] for name in report_names or REPORTS]
    required_targets = {FACTS}.union(*(report.inputs for report in reports))
    tables = {target: warehouse.table(target) for target in required_targets}
    warehouse.register_views()

    def preaggregate(grain: tuple[str, ...]) -> DataFrame:
        is_daily_grain = grain == _DAY_BRANCH_CHANNEL_GRAIN
        amounts = (
            DailySubtotals(warehouse).read() if is_daily_grain else warehouse.amounts
        )
        return checkpoint(standard.preaggregate_facts(amounts, *grain))

    grains = list({report.grain for report in reports if report.grain})
    subtotals_by_grain = dict(
        zip(grains, run_in_parallel(spark, [partial(preaggregate, g) for g in grains]))
    )

    def publish(report: Report) -> dict:
        inputs = {**tables, FACTS: subtotals_by_grain.get(report.grain, tables[FACTS])}
        report_df = report.build(*(inputs[target] for target in report.inputs))
        written_df = Table(spark, f"{reports_dir}/{report.name}").replace(report_df)
        metrics = [
            F.lit(report.name).alias("report_name"),
            F.count("*").alias("row_count"),
        ]
        if report.value_column:
            metrics.append(
                F.zeroifnull(F.sum(report.volume_column)).alias("total_volume")
            )
            metrics.append(sum_money(report.value_column).alias("total_value"))
        return written_df.agg(*metrics).first().asDict()

    fact_count, *report_summaries = run_in_parallel(
        spark, [tables[FACTS].count, *[partial(publish, report) for report in reports]]
    )
    totals = create_summary_df(spark, report_summaries, _RECONCILIATION_SCHEMA)
    return totals.withColumn("facts_left_out", fact_count - F.col("total_volume"))
