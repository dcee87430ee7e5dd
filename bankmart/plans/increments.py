"""Incremental upserts of newly booked transactions into the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.clock import Clock
from bankmart.functions.dates import month_start
from bankmart.functions.money import sum_money
from bankmart.operators.merge import merge_into, find_replaced_rows
from bankmart.plans.targets import FACT_TRANSACTIONS
from bankmart.plans.transforms import build_quarantine_rows
from bankmart.runtime import run_in_parallel, store, union_all


def merge_facts(staged_df: DataFrame, warehouse_dir: str, clock: Clock) -> DataFrame:
    """Clean a batch and upsert it into ``fact_transactions``, skipping unaffected partitions.

    A correction replaces the existing transaction, even if it moves it to another month. Invalid
    rows are appended to the quarantine table unless already present, so reruns are idempotent.
    Returns per-month row counts (before, removed, added and after) and the resulting total amount.
    """
    spark = staged_df.sparkSession
    target = FACT_TRANSACTIONS
    table = target.table(spark, warehouse_dir)

    def quarantine_invalid_rows() -> None:
        quarantine_table = target.findings(spark, warehouse_dir, "quarantine")
        invalid_df = build_quarantine_rows(staged_df, target.extract)
        quarantine_table.create_if_absent(invalid_df.schema)
        quarantine_table.append(invalid_df.exceptAll(quarantine_table.read()))

    updates_df, _ = run_in_parallel(
        spark,
        [lambda: store(target.build(staged_df, clock)).rows, quarantine_invalid_rows],
    )
    table.create_if_absent(updates_df.schema)
    before_df = table.read()
    merge_into(table, updates_df, [target.key], check_key=True)

    dfs_by_state = {
        "rows_before": before_df,
        "rows_removed": find_replaced_rows(before_df, updates_df, [target.key]),
        "rows_added": updates_df,
        "rows_after": table.read(),
    }
    state = F.col("state")
    return (
        union_all(
            df.withColumn("state", F.lit(name)) for name, df in dfs_by_state.items()
        )
        .groupBy(month_start("transaction_date").alias("month_start"))
        .agg(
            *[F.count_if(state == name).alias(name) for name in dfs_by_state],
            sum_money(F.when(state == "rows_after", F.col("amount"))).alias(
                "total_amount"
            ),
        )
    )
