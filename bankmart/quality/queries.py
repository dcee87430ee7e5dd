"""Named queries that run the data quality checks on a folder of extracts."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from bankmart import schemas
from bankmart.plans.targets import STAR, TARGETS
from bankmart.plans.transforms import dim_customers
from bankmart.quality import constraints, controls, extracts, timeliness
from bankmart.runtime import union_all
from bankmart.schemas import Extract
from bankmart.sources.extracts import read_extract
from bankmart.warehouse import Warehouse

_EXTRACTS = [target.extract for target in TARGETS.values()]
_STRICTLY_CONVERTED = [target.extract for target in STAR if target.extract.conversions]


def _check_extracts(
    spark: SparkSession,
    folder: str,
    check: Callable[[DataFrame, Extract], DataFrame],
    checked: Iterable[Extract],
) -> DataFrame:
    return union_all(
        check(read_extract(spark, folder, extract), extract) for extract in checked
    )


def load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count the extracted, null-key, duplicate and retained rows of each extract."""
    return _check_extracts(spark, folder, extracts.row_accounting, _EXTRACTS)


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find each extract's null and duplicate keys, separating exact duplicates from conflicts."""
    return _check_extracts(spark, folder, extracts.key_violations, _EXTRACTS)


def strict_cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Find the unparseable staged values that cause a star schema load to quarantine a row."""
    return _check_extracts(spark, folder, extracts.cast_failures, _STRICTLY_CONVERTED)


def quarantine_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count each extract's quarantined rows, and their keys with and without a valid version."""
    return _check_extracts(
        spark, folder, extracts.quarantine_impact, _STRICTLY_CONVERTED
    )


def check_column_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged string columns with values that exceed the warehouse's width limits."""
    extracts_with_widths = [extract for extract in _EXTRACTS if extract.widths]
    return _check_extracts(spark, folder, extracts.long_text, extracts_with_widths)


def check_required_flags(spark: SparkSession, folder: str) -> DataFrame:
    """List raw flag values, including the missing and unrecognized ones that load as false."""
    extracts_with_flags = [extract for extract in _EXTRACTS if extract.flags]
    return _check_extracts(spark, folder, extracts.flag_values, extracts_with_flags)


def feed_coercion_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values in each feed file that lenient casting coerces to null."""
    return extracts.count_coercion_losses(read_extract(spark, folder, schemas.FEED))


def profile_staged_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an exact profile of every column in the transaction extract."""
    return extracts.profile(read_extract(spark, folder, schemas.TRANSACTIONS))


def check_unique_account_no(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts with a duplicate account number."""
    return constraints.find_duplicate_account_numbers(Warehouse(spark, folder).accounts)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphan foreign keys in the fact and account tables."""
    warehouse = Warehouse(spark, folder)
    return union_all(
        constraints.find_orphan_keys(
            warehouse.table(child), child, warehouse.parent_keys(child)
        )
        for child in STAR
        if child.parents
    )


def booking_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize booking delays by month, showing how long each month's totals kept changing."""
    return timeliness.summarize_booking_delays(Warehouse(spark, folder).amounts)


def feed_file_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the new, resent (unchanged) and corrected transactions in each feed file."""
    return timeliness.summarize_feed_revisions(
        read_extract(spark, folder, schemas.FEED)
    )


def amount_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly control totals by load status: loaded, superseded, quarantined or keyless."""
    return controls.compute_control_totals(
        read_extract(spark, folder, schemas.TRANSACTIONS)
    )


def transaction_version_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the columns where transaction versions conflict, forcing the load to pick a version."""
    return _check_extracts(
        spark, folder, controls.version_conflicts, [schemas.TRANSACTIONS]
    )


def customer_extract_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the distribution drift of each customer attribute in the next extract."""
    warehouse = Warehouse(spark, folder)
    incoming_customers = dim_customers(
        warehouse.staged(schemas.NEXT_CUSTOMERS), warehouse.clock
    )
    return controls.measure_drift(
        warehouse.customers, incoming_customers, controls.CUSTOMER_ATTRIBUTES
    )
