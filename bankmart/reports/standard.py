"""Management reports built on the star schema.

Totals include every transaction at face value, regardless of status, direction or currency; filter
the facts first to restrict them. Facts with no matching dimension row are excluded.

Facts are pre-aggregated by foreign key before any join. Only the subtotals are shuffled, so
neither a very large dimension nor a skewed customer key slows a report down.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.money import growth_percentage, sum_money, ratio
from bankmart.operators.ordering import add_row_numbers


def preaggregate_facts(facts: DataFrame, *keys: str) -> DataFrame:
    """Return subtotals that can replace the facts in any report that joins only on ``keys``."""
    return _compute_subtotals(facts, *keys).withColumnRenamed("value", "amount")


def _compute_subtotals(
    facts: DataFrame, *keys: str, **extra_measures: Column
) -> DataFrame:
    is_preaggregated = "volume" in facts.columns
    return facts.groupBy(*keys).agg(
        (F.sum("volume") if is_preaggregated else F.count("*")).alias("volume"),
        sum_money("amount").alias("value"),
        *[measure.alias(name) for name, measure in extra_measures.items()],
    )


def _compute_subtotals_with_dates(
    facts: DataFrame, dates: DataFrame, *keys: str
) -> DataFrame:
    subtotals = _compute_subtotals(facts, "transaction_date_id", *keys)
    return subtotals.join(dates, F.col("transaction_date_id") == F.col("date_id"))


def _total_aggregates(value_alias: str) -> list[Column]:
    return [
        F.zeroifnull(F.sum("volume")).alias("transaction_volume"),
        sum_money("value").alias(value_alias),
    ]


def _ranking_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Return a descending sort order on ``measure``, with nulls first so that they are noticed."""
    return [F.desc_nulls_first(measure), *map(F.asc_nulls_last, tie_breakers)]


def _rank_totals(totals: DataFrame, measure: str, *tie_breakers: str) -> DataFrame:
    """Rank a small report (one row per branch or label) using an unpartitioned window."""
    position = F.row_number().over(
        Window.orderBy(_ranking_order(measure, *tie_breakers))
    )
    return totals.withColumn("sort_position", position.cast("bigint")).orderBy(
        "sort_position"
    )


def daily_transactions(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return volume and value for each day that has transactions."""
    daily_totals = _compute_subtotals_with_dates(facts, dates).select(
        "full_date", "volume", "value"
    )
    return daily_totals.toDF(
        "full_date", "transaction_volume", "total_transaction_value"
    ).sort("full_date")


def weekly_transactions(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return volume and value by calendar year and ISO week; 30 December can fall in week 1."""
    week_columns = ["year", "week_of_year"]
    weekly_totals = (
        _compute_subtotals_with_dates(facts, dates)
        .groupBy(week_columns)
        .agg(*_total_aggregates("total_transaction_value"))
    )
    return weekly_totals.orderBy(week_columns)


def monthly_growth(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return monthly volume and value, with growth over the last month that had transactions."""
    grouped_by_month = _compute_subtotals_with_dates(facts, dates).groupBy(
        "year", "month", "month_name"
    )
    previous_value = F.lag("total_value").over(Window.orderBy("year", "month"))
    growth = growth_percentage(F.col("total_value"), F.col("previous_month_value"))
    return (
        grouped_by_month.agg(*_total_aggregates("total_value"))
        .withColumn("previous_month_value", previous_value)
        .withColumn("growth_percentage", growth)
        .orderBy("year", "month")
    )


def top_customers(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank all customers with transactions by transaction value."""
    totals = _compute_subtotals(facts, "customer_id").join(customers, "customer_id")
    report = totals.select(
        "customer_id",
        "full_name",
        "segment",
        F.col("volume").alias("transaction_frequency"),
        F.col("value").alias("total_transaction_value"),
    )
    return add_row_numbers(
        report,
        _ranking_order("total_transaction_value", "customer_id"),
        "sort_position",
    )


def segment_distribution(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return customer count, volume and value by segment.

    Customers and segments without transactions are included.
    """
    segment_totals = (
        customers.join(_compute_subtotals(facts, "customer_id"), "customer_id", "left")
        .groupBy("segment")
        .agg(
            F.count("*").alias("total_customer"),
            *_total_aggregates("transaction_value"),
        )
    )
    return _rank_totals(segment_totals, "transaction_value", "segment")


def branch_performance(facts: DataFrame, branches: DataFrame) -> DataFrame:
    """Rank branches by transaction value."""
    totals = (
        _compute_subtotals(facts, "branch_id")
        .join(branches, "branch_id")
        .groupBy("branch_id", "branch_name", "region")
        .agg(*_total_aggregates("total_transaction_value"))
    )
    return _rank_totals(totals, "total_transaction_value", "branch_id")


def region_performance(facts: DataFrame, branches: DataFrame) -> DataFrame:
    """Rank regions by the transaction value of their branches."""
    grouped_by_region = (
        _compute_subtotals(facts, "branch_id")
        .join(branches, "branch_id")
        .groupBy("region")
    )
    return _rank_totals(
        grouped_by_region.agg(*_total_aggregates("total_value")),
        "total_value",
        "region",
    )


def channel_usage(facts: DataFrame, channels: DataFrame) -> DataFrame:
    """Rank channels by volume. Ids with the same name and category are grouped as one channel."""
    channel_columns = ["channel_name", "channel_category"]
    grouped_by_channel = (
        _compute_subtotals(facts, "channel_id")
        .join(channels, "channel_id")
        .groupBy(channel_columns)
    )
    return _rank_totals(
        grouped_by_channel.agg(*_total_aggregates("transaction_value")),
        "transaction_volume",
        *channel_columns,
    )


def digital_migration(
    facts: DataFrame, dates: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return monthly volume and value for digital and non-digital channels."""
    return (
        _compute_subtotals_with_dates(facts, dates, "channel_id")
        .join(channels, "channel_id")
        .groupBy("year", "month", "month_name", "is_digital")
        .agg(*_total_aggregates("transaction_value"))
        .orderBy("year", "month", "is_digital")
        .drop("month")
    )


def product_performance(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rank products by value. The average balance is per transaction, not per account."""
    subtotals = _compute_subtotals(
        facts,
        "account_id",
        balances=F.count("balance_after"),
        balance_sum=F.sum("balance_after"),
    )
    average_balance = ratio(F.sum("balance_sum"), F.sum("balances")).alias(
        "average_balance"
    )
    product_totals = (
        subtotals.join(accounts, "account_id")
        .groupBy("product_name", "account_type")
        .agg(*_total_aggregates("total_transaction_value"), average_balance)
    )
    return _rank_totals(product_totals, "total_transaction_value", "product_name")


def fraud_watchlist(alerts: DataFrame) -> DataFrame:
    """Return all confirmed frauds, highest score first."""
    confirmed_frauds = alerts.filter("is_fraud").select(
        "transaction_id",
        "transaction_code",
        "fraud_type",
        "fraud_score",
        "fraud_level",
        "flagged_at",
    )
    return add_row_numbers(
        confirmed_frauds,
        _ranking_order("fraud_score", "transaction_id"),
        "sort_position",
    )
