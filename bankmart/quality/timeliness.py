"""Metrics on late-arriving and revised data, which determine the incremental load lookback."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.dates import month_start
from bankmart.functions.money import sum_money
from bankmart.schemas import FEED


def summarize_booking_delays(facts: DataFrame) -> DataFrame:
    """Summarize, by event month, the transactions booked on a later day or in a later month."""
    delay_days = F.datediff("transaction_date", F.to_date("transaction_at"))
    is_booked_after_month = month_start("transaction_date") > month_start(
        "transaction_at"
    )
    value_after_month = sum_money(F.when(is_booked_after_month, F.col("amount")))
    return (
        facts.dropna(subset=["transaction_date", "transaction_at"])
        .groupBy(month_start("transaction_at").alias("month_start"))
        .agg(
            F.count("*").alias("transaction_volume"),
            F.count_if(delay_days > 0).alias("booked_late"),
            F.count_if(is_booked_after_month).alias("booked_after_month"),
            F.zeroifnull(value_after_month).alias("value_after_month"),
            F.max(delay_days).alias("longest_delay_days"),
        )
    )


def summarize_feed_revisions(feed_lines: DataFrame) -> DataFrame:
    """Count each file's new, resent and corrected transactions against their previous version.

    As in a load, each file is deduplicated to a transaction's first line. That leaves one row per
    transaction and day, so the number of days bounds each window however often an id repeats.
    """
    version_window = Window.partitionBy(FEED.key).orderBy("file_date")
    versions = (
        feed_lines.filter(F.isnotnull(FEED.key))
        .groupBy(FEED.key, "file_date")
        .agg(F.min_by(F.struct(FEED.content_columns), "line_no").alias("version"))
        .withColumn("earlier", F.lag("version").over(version_window))
    )
    version = F.col("version")
    previous_version = F.col("earlier")
    return versions.groupBy("file_date").agg(
        F.count_if(previous_version.isNull()).alias("new_transactions"),
        F.count_if(version == previous_version).alias("resent_transactions"),
        F.count_if(version != previous_version).alias("corrected_transactions"),
    )
