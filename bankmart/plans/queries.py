"""Load jobs exposed as named queries.

Each query is a dry run: it reads a folder of extracts, runs the full job in a new scratch
warehouse and returns the result, so a delivery can be checked without modifying production data.
"""

from contextlib import suppress
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart import schemas
from bankmart.clock import FIRST_DAY, LAST_DAY, YEAR_END_CLOSE, Clock
from bankmart.functions.parsing import cast_lenient
from bankmart.functions.spellings import SLASH_DATE_FORMATS
from bankmart.plans import derived, feed, gate, history, increments, targets, transforms
from bankmart.plans.erasure import Erasure, find_departed_customers
from bankmart.plans.loads import load_table, run_load
from bankmart.plans.normalizing import normalize_dates
from bankmart.plans.refresh import Refresh, RefreshStopped
from bankmart.plans.replay import QuarantineReplay
from bankmart.plans.subtotals import DailySubtotals
from bankmart.plans.targets import Target
from bankmart.runtime import run_in_parallel, create_scratch_folder, create_scratch_path
from bankmart.sources.extracts import read_extract
from bankmart.sources.tables import Table
from bankmart.warehouse import Warehouse

MID_YEAR_RUN = Clock.at(datetime(2025, 7, 1, 1))
FEBRUARY_RUN = Clock.at(datetime(2026, 2, 1, 1))
FIRST_DAY_OF_INCREMENT = date(2025, 12, 1)


def _load_into_scratch(spark: SparkSession, folder: str, target: Target) -> DataFrame:
    warehouse_dir = create_scratch_path(spark, "warehouse")
    run_load(target, Warehouse(spark, folder), warehouse_dir)
    return target.table(spark, warehouse_dir).read()


def _split_feed_by_half_year(
    spark: SparkSession, folder: str
) -> list[tuple[DataFrame, Clock]]:
    """Split the feed at mid-year by ``file_date``, pairing each batch with its load clock."""
    feed_df = read_extract(spark, folder, schemas.FEED)
    is_first_half = F.col("file_date") < MID_YEAR_RUN.as_of
    return [
        (feed_df.filter(is_first_half), MID_YEAR_RUN),
        (feed_df.filter(~is_first_half), YEAR_END_CLOSE),
    ]


def _load_facts_before(
    spark: SparkSession, folder: str, day: date
) -> tuple[str, DataFrame]:
    """Load facts booked before ``day``; return the new warehouse path and remaining staged rows."""
    staged = read_extract(spark, folder, schemas.TRANSACTIONS)
    is_new = (cast_lenient("transaction_date", schemas.DATE) >= day).eqNullSafe(True)
    warehouse_dir = create_scratch_path(spark, "warehouse")
    load_table(
        targets.FACT_TRANSACTIONS, staged.filter(~is_new), warehouse_dir, YEAR_END_CLOSE
    )
    return warehouse_dir, staged.filter(is_new)


def load_dim_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Load the branch dimension."""
    return _load_into_scratch(spark, folder, targets.DIM_BRANCHES)


def load_dim_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Load the channel dimension."""
    return _load_into_scratch(spark, folder, targets.DIM_CHANNELS)


def load_dim_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Load the date dimension."""
    return _load_into_scratch(spark, folder, targets.DIM_DATES)


def load_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the customer dimension."""
    return _load_into_scratch(spark, folder, targets.DIM_CUSTOMERS)


def load_dim_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the account dimension, reporting duplicate account numbers and orphaned foreign keys."""
    return _load_into_scratch(spark, folder, targets.DIM_ACCOUNTS)


def load_fact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the fact table partitioned by month, reporting orphaned foreign keys."""
    return _load_into_scratch(spark, folder, targets.FACT_TRANSACTIONS)


def load_dim_frauds(spark: SparkSession, folder: str) -> DataFrame:
    """Load the fraud alert dimension."""
    return _load_into_scratch(spark, folder, targets.DIM_FRAUDS)


def load_churn_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Load the customer churn table."""
    return _load_into_scratch(spark, folder, targets.CHURN_CLEAN)


def load_trx_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Load the full payment feed, casting unparseable values to null."""
    return _load_into_scratch(spark, folder, targets.TRX_SAMPLE)


def upsert_trx_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the payment feed in two half-year batches and return the stored table."""
    warehouse_dir = create_scratch_path(spark, "warehouse")
    for batch_df, clock in _split_feed_by_half_year(spark, folder):
        feed.upsert_feed(batch_df, warehouse_dir, clock)
    return targets.TRX_SAMPLE.table(spark, warehouse_dir).read()


def maintain_merchant_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly merchant totals maintained across two half-year payment feed upserts."""
    warehouse_dir = create_scratch_path(spark, "warehouse")
    for batch_df, clock in _split_feed_by_half_year(spark, folder):
        totals_df = feed.upsert_feed_with_totals(batch_df, warehouse_dir, clock)
    return totals_df.drop("amount_count")


def merge_fact_increment(
    spark: SparkSession, folder: str, first_day: date = FIRST_DAY_OF_INCREMENT
) -> DataFrame:
    """Load facts booked before ``first_day``, merge the rest and reconcile each month."""
    warehouse_dir, increment_df = _load_facts_before(spark, folder, first_day)
    return increments.merge_facts(increment_df, warehouse_dir, YEAR_END_CLOSE)


def maintain_daily_subtotals(
    spark: SparkSession, folder: str, first_day: date = FIRST_DAY_OF_INCREMENT
) -> DataFrame:
    """Return daily subtotals after merging an increment and recomputing the changed months."""
    warehouse_dir, increment_df = _load_facts_before(spark, folder, first_day)
    subtotals = DailySubtotals(Warehouse(spark, warehouse_dir))
    subtotals.update()
    increments.merge_facts(increment_df, warehouse_dir, YEAR_END_CLOSE)
    subtotals.update()
    return subtotals.table.read()


def normalize_staged_dates(
    spark: SparkSession, folder: str, store_in: str = ""
) -> DataFrame:
    """Stage extracts with slash dates normalized, preferring month-first; count values by format."""
    staging_dir = store_in or create_scratch_path(spark, "staging")
    return normalize_dates(
        Warehouse(spark, folder, date_forms=SLASH_DATE_FORMATS), staging_dir
    )


def replay_quarantined_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the facts, replay quarantined transactions and return the outcome for each."""
    staged = read_extract(spark, folder, schemas.TRANSACTIONS)
    warehouse = Warehouse(spark, create_scratch_path(spark, "warehouse"))
    load_table(targets.FACT_TRANSACTIONS, staged, warehouse.folder, warehouse.clock)
    replay = QuarantineReplay(warehouse)
    replay.run()
    return replay.summary()


def erase_departed_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Load customers, accounts and facts, then erase customers missing from the next extract."""
    source = Warehouse(spark, folder)
    scratch_dir = create_scratch_folder(spark, "warehouse")

    def load_target(target: Target) -> None:
        load_table(
            target, source.staged(target.extract), scratch_dir.path, source.clock
        )

    run_in_parallel(spark, [partial(load_target, target) for target in Erasure.TARGETS])
    departed_df = find_departed_customers(
        *map(source.staged, (schemas.CUSTOMERS, schemas.NEXT_CUSTOMERS))
    )
    erasure = Erasure(Warehouse(spark, scratch_dir.path), departed_df)
    summary_df = erasure.run()
    for path in erasure.superseded_copies():
        scratch_dir.discard_part(path)
    return summary_df


def resume_warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate recovery: stop a refresh with its facts written but unpublished, then resume it."""
    source = Warehouse(spark, folder)
    warehouse_dir = create_scratch_path(spark, "warehouse")
    with suppress(RefreshStopped):
        Refresh(source, warehouse_dir).run(
            lambda target: target is targets.FACT_TRANSACTIONS
        )
    resumed_refresh = Refresh(source, warehouse_dir)
    resumed_refresh.run()
    return resumed_refresh.summary().drop("rows_staged", "rows_rejected")


def strict_load_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Report which extracts pass validation for an all-or-nothing load."""
    return gate.strict_load(
        Warehouse(spark, folder), create_scratch_path(spark, "warehouse")
    )


def customer_extract_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Load January's customers, replace them with February's and return the change log."""
    source = Warehouse(spark, folder)
    warehouse_dir = create_scratch_path(spark, "warehouse")
    run_load(targets.DIM_CUSTOMERS, source, warehouse_dir)
    staged = source.staged(schemas.NEXT_CUSTOMERS)
    return history.reload_customers(staged, warehouse_dir, FEBRUARY_RUN)


def merge_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer history after merging the January and February extracts."""
    warehouse_dir = create_scratch_path(spark, "warehouse")
    snapshots = [
        (schemas.CUSTOMERS, YEAR_END_CLOSE),
        (schemas.NEXT_CUSTOMERS, FEBRUARY_RUN),
    ]
    for extract, clock in snapshots:
        customers_df = transforms.dim_customers(
            read_extract(spark, folder, extract), clock
        )
        history_df = history.merge_history(customers_df, warehouse_dir, clock.as_of)
    return history_df


def build_calendar(
    spark: SparkSession,
    folder: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Build a complete date dimension for a date range, including the bank's holidays."""
    return derived.build_date_dimension(
        first_day, last_day, Warehouse(spark, folder).holidays
    )


def attribute_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute transactions on active accounts to the account's owner and branch."""
    warehouse = Warehouse(spark, folder)
    return derived.attribute_to_owners(
        warehouse.amounts, warehouse.accounts, warehouse.fact_keys
    )


def post_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction with a generated code, reference number and resulting balance."""
    return derived.derive_postings(Warehouse(spark, folder).facts)


def publish_transactions_wide(
    spark: SparkSession, folder: str, store_in: str = ""
) -> DataFrame:
    """Write and return the denormalized transaction table for analysts, partitioned by month."""
    table = Table(
        spark, store_in or create_scratch_path(spark, "wide"), "transaction_date"
    )
    return table.replace(derived.denormalize_transactions(Warehouse(spark, folder)))
