"""Channel health, load and customer migration metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.money import is_failed, ratio
from bankmart.operators.joins import join_dimensions


def compute_daily_health(
    facts: DataFrame, channels: DataFrame, baseline_days: int = 28
) -> DataFrame:
    """Compute each channel's daily failure rate and its rate over the previous ``baseline_days``.

    Date gaps are filled with zero-volume rows, since no traffic is the clearest sign of an outage.
    """
    active_days = (
        facts.filter(F.isnotnull("transaction_at"))
        .groupBy("channel_id", F.to_date("transaction_at").alias("busy_day"))
        .agg(F.count("*").alias("volume"), F.count_if(is_failed()).alias("failed"))
        .join(channels.select("channel_id"), "channel_id")
    )
    channel_window = Window.partitionBy("channel_id")
    next_active_day = F.lead("busy_day").over(channel_window.orderBy("busy_day"))
    has_traffic = F.col("event_date") == F.col("busy_day")
    daily_counts = (
        active_days.withColumn(
            "silent_until", F.coalesce(F.date_sub(next_active_day, 1), "busy_day")
        )
        .withColumn("event_date", F.explode(F.sequence("busy_day", "silent_until")))
        .select(
            "channel_id",
            "event_date",
            F.when(has_traffic, F.col("volume"))
            .otherwise(0)
            .alias("transaction_volume"),
            F.when(has_traffic, F.col("failed")).otherwise(0).alias("failed_count"),
        )
    )
    failed = F.col("failed_count")
    volume = F.col("transaction_volume")
    baseline_window = channel_window.orderBy(F.unix_date("event_date")).rangeBetween(
        -baseline_days, -1
    )
    baseline = ratio(
        F.sum(failed).over(baseline_window), F.sum(volume).over(baseline_window)
    )
    return daily_counts.withColumns(
        {"failure_rate": ratio(failed, volume), "baseline_rate": baseline}
    )


def compute_load_by_day_type(
    facts: DataFrame, channels: DataFrame, date_dimension: DataFrame
) -> DataFrame:
    """Compute mean and peak volume per channel and hour for workdays, weekends and holidays.

    The mean covers every day of that type in ``date_dimension``, including days with no traffic.
    """
    day_type = (
        F.when(F.col("is_holiday"), "HOLIDAY")
        .when(F.col("is_weekend"), "WEEKEND")
        .otherwise("WORKDAY")
    )
    day_types = date_dimension.select(
        "full_date", day_type.alias("day_type")
    ).withColumn("days_of_type", F.count("*").over(Window.partitionBy("day_type")))
    hourly_counts = facts.groupBy(
        "channel_id",
        F.to_date("transaction_at").alias("full_date"),
        F.hour("transaction_at").alias("hour_of_day"),
    ).agg(F.count("*").alias("volume"))
    volume = F.col("volume")
    return (
        hourly_counts.join(day_types, "full_date")
        .groupBy("channel_id", "day_type", "hour_of_day")
        .agg(
            F.sum(volume).alias("transaction_volume"),
            ratio(F.sum(volume), F.max("days_of_type")).alias("mean_per_day"),
            F.max(volume).alias("peak_volume"),
            F.min_by("full_date", F.struct(-volume, "full_date")).alias("peak_date"),
        )
        .join(channels.select("channel_id"), "channel_id")
    )


def build_switch_matrix(facts: DataFrame, channels: DataFrame) -> DataFrame:
    """Build the year-to-year transition matrix of customers' primary (most used) channels."""
    usage = (
        facts.dropna(subset=["customer_id", "transaction_date"])
        .groupBy("customer_id", F.year("transaction_date").alias("year"), "channel_id")
        .count()
    )
    matched_usage = join_dimensions(
        usage, {"channel_id": channels.select("channel_id", "is_digital")}, "inner"
    )
    # At most one row per customer, year and channel, so the groupBy and window can share a shuffle.
    grouped_usage = matched_usage.repartition("customer_id").groupBy(
        "customer_id", "year"
    )
    sort_key = F.struct(-F.col("count"), "channel_id")
    primary_channels = grouped_usage.agg(
        F.min_by(F.struct("channel_id", "is_digital"), sort_key).alias("new")
    )

    customer_window = Window.partitionBy("customer_id").orderBy("year")
    is_consecutive_year = F.lag("year").over(customer_window) == F.col("year") - 1
    transitions = (
        primary_channels.withColumn(
            "old", F.when(is_consecutive_year, F.lag("new").over(customer_window))
        )
        .filter(F.isnotnull("old"))
        .groupBy("year", "old", "new")
        .agg(F.count("*").alias("customers"))
    )
    from_channel_total = F.sum("customers").over(Window.partitionBy("year", "old"))
    return transitions.select(
        "year",
        F.col("old.channel_id").alias("from_channel_id"),
        F.col("new.channel_id").alias("to_channel_id"),
        "customers",
        ratio(F.col("customers"), from_channel_total).alias("from_share"),
        (F.col("new.is_digital") & ~F.col("old.is_digital")).alias("went_digital"),
    )
