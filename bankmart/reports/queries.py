"""Named queries that run the standard reports on a warehouse or a folder of extracts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bankmart.plans.loads import load_table
from bankmart.plans.targets import STAR, Target
from bankmart.plans.subtotals import DailySubtotals
from bankmart.reports import pack, standard
from bankmart.runtime import run_in_parallel, create_scratch_path
from bankmart.warehouse import Warehouse


def daily_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return transaction volume and value per day."""
    warehouse = Warehouse(spark, folder)
    facts = DailySubtotals(warehouse).read()
    return standard.daily_transactions(facts, warehouse.dates)


def weekly_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return transaction volume and value per year and week."""
    warehouse = Warehouse(spark, folder)
    facts = DailySubtotals(warehouse).read()
    return standard.weekly_transactions(facts, warehouse.dates)


def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return transaction volume and value per month, with month-over-month growth."""
    warehouse = Warehouse(spark, folder)
    facts = DailySubtotals(warehouse).read()
    return standard.monthly_growth(facts, warehouse.dates)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all customers with transactions by transaction value."""
    warehouse = Warehouse(spark, folder)
    return standard.top_customers(warehouse.amounts, warehouse.customers)


def segment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer count, transaction volume and value per customer segment."""
    warehouse = Warehouse(spark, folder)
    return standard.segment_distribution(warehouse.amounts, warehouse.customers)


def branch_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank branches by transaction value."""
    warehouse = Warehouse(spark, folder)
    facts = DailySubtotals(warehouse).read()
    return standard.branch_performance(facts, warehouse.branches)


def region_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank regions by transaction value."""
    warehouse = Warehouse(spark, folder)
    facts = DailySubtotals(warehouse).read()
    return standard.region_performance(facts, warehouse.branches)


def channel_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Rank channels by transaction volume."""
    warehouse = Warehouse(spark, folder)
    facts = DailySubtotals(warehouse).read()
    return standard.channel_usage(facts, warehouse.channels)


def digital_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly split between digital and non-digital channels."""
    warehouse = Warehouse(spark, folder)
    facts = DailySubtotals(warehouse).read()
    return standard.digital_migration(facts, warehouse.dates, warehouse.channels)


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank account products by transaction value and report their average balance."""
    warehouse = Warehouse(spark, folder)
    return standard.product_performance(warehouse.movements, warehouse.accounts)


def fraud_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Return all confirmed frauds, highest score first."""
    return standard.fraud_watchlist(Warehouse(spark, folder).alerts)


def publish_report_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Load the extracts into a scratch warehouse, write all reports from it and reconcile them."""
    source = Warehouse(spark, folder)
    scratch_warehouse = Warehouse(spark, create_scratch_path(spark, "warehouse"))

    def load(target: Target) -> None:
        load_table(
            target,
            source.staged(target.extract),
            scratch_warehouse.folder,
            source.clock,
        )

    run_in_parallel(spark, [partial(load, target) for target in STAR])
    return pack.publish_reports(
        scratch_warehouse, f"{scratch_warehouse.folder}/reports"
    )
