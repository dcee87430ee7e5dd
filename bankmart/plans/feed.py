"""Incremental loads of the payment feed and the merchant totals derived from it."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from bankmart.clock import Clock
from bankmart.functions.dates import month_start
from bankmart.functions.money import sum_money
from bankmart.operators.merge import merge_into, find_replaced_rows
from bankmart.plans.targets import TRX_SAMPLE
from bankmart.plans.transforms import trx_clean
from bankmart.runtime import union_all
from bankmart.schemas import FEED
from bankmart.sources.tables import Table


def upsert_feed(lines: DataFrame, warehouse_dir: str, clock: Clock) -> DataFrame:
    """Stage and clean one batch, then upsert it into ``trx_sample`` by transaction ID.

    ``trx_raw`` and ``trx_clean`` contain only the current batch. Returns the upserted rows.
    """
    spark = lines.sparkSession
    staged_df = Table(spark, f"{warehouse_dir}/{FEED.name}").replace(lines)
    key_stats = Observation()
    observed_df = trx_clean(staged_df).observe(
        key_stats, F.min(FEED.key), F.max(FEED.key)
    )
    clean_df = Table(spark, f"{warehouse_dir}/trx_clean").replace(observed_df)
    updates_df = clean_df.withColumn("etl_loaded_at", clock.stamp)
    table = TRX_SAMPLE.table(spark, warehouse_dir)
    merge_into(
        table,
        updates_df,
        [FEED.key],
        check_key=True,
        key_range=tuple(key_stats.get.values()),
    )
    return updates_df


def upsert_feed_with_totals(
    lines: DataFrame, warehouse_dir: str, clock: Clock
) -> DataFrame:
    """Upsert one batch, incrementally update ``merchant_totals`` and return the stored totals.

    The batch's rows are added to the totals and the rows they replace are subtracted. The totals
    record which feed table version they reflect. If that version is stale because a run failed
    between its two writes, the totals are fully recomputed from the feed table.
    """
    spark = lines.sparkSession
    feed_table = TRX_SAMPLE.table(spark, warehouse_dir)
    totals_table = Table(spark, f"{warehouse_dir}/merchant_totals")
    base_version = feed_table.current()
    is_in_sync = (
        totals_table.current().properties.get("feed_version") == base_version.number
    )

    updates_df = upsert_feed(lines, warehouse_dir, clock)
    if is_in_sync:
        replaced_df = find_replaced_rows(
            feed_table.read(base_version), updates_df, [TRX_SAMPLE.key]
        )
        input_dfs = [
            totals_table.read(),
            _signed_deltas(updates_df, 1),
            _signed_deltas(replaced_df, -1),
        ]
    else:
        input_dfs = [_signed_deltas(feed_table.read(), 1)]
    return totals_table.replace(
        _aggregate_deltas(union_all(input_dfs)),
        feed_version=feed_table.current().number,
    )


def _signed_deltas(transactions_df: DataFrame, sign: int) -> DataFrame:
    amount = F.col("transaction_amount")
    return transactions_df.select(
        "merchant_id",
        month_start("transaction_date").alias("month_start"),
        F.lit(sign).alias("transaction_count"),
        (amount * sign).alias("total_amount"),
        F.when(amount.isNotNull(), sign).otherwise(0).alias("amount_count"),
    )


def _aggregate_deltas(deltas_df: DataFrame) -> DataFrame:
    """Sum deltas by merchant and month.

    ``amount_count`` distinguishes a zero total from a group with no non-null amounts left.
    """
    return (
        deltas_df.groupBy("merchant_id", "month_start")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.when(F.sum("amount_count") > 0, sum_money("total_amount")).alias(
                "total_amount"
            ),
            F.sum("amount_count").alias("amount_count"),
        )
        .filter("transaction_count > 0")
    )
