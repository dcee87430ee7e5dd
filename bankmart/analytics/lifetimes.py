"""Overdraft durations and account survival analysis."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.money import TRANSACTION_ORDER_COLUMNS, is_successful
from bankmart.operators.ordering import add_running_aggregates


def find_overdraft_episodes(facts: DataFrame, as_of: date) -> DataFrame:
    """Find each account's runs of consecutive successful transactions with a negative balance.

    An episode lasts until the next non-negative balance, or ``as_of`` if still open. Its rows and
    its clearing transaction share a gaps-and-islands key: the count of prior non-negative balances.
    """
    is_overdrawn = F.col("balance_after") < 0
    entries = facts.filter(is_successful()).select(
        "account_id", *TRANSACTION_ORDER_COLUMNS, "balance_after"
    )
    entries_with_episode = add_running_aggregates(
        entries.dropna(),
        ["account_id"],
        TRANSACTION_ORDER_COLUMNS,
        totals={"episode": (~is_overdrawn).cast("int")},
        latest={"was_overdrawn": is_overdrawn},
    )
    duration_days = F.datediff(
        F.coalesce(F.to_date("cleared_at"), F.lit(as_of)), F.to_date("started_at")
    )
    return (
        entries_with_episode.filter(is_overdrawn | F.col("was_overdrawn"))
        .groupBy("account_id", "episode")
        .agg(
            F.min(F.struct(*TRANSACTION_ORDER_COLUMNS))["transaction_id"].alias(
                "first_transaction_id"
            ),
            F.min("transaction_at").alias("started_at"),
            F.min(F.when(~is_overdrawn, F.col("transaction_at"))).alias("cleared_at"),
            F.count_if(is_overdrawn).alias("entry_count"),
            F.min("balance_after").alias("lowest_balance"),
        )
        .withColumn("days_overdrawn", F.greatest(duration_days, F.lit(0)))
        .drop("episode")
    )


def estimate_survival_curves(accounts: DataFrame, as_of: date) -> DataFrame:
    """Estimate a Kaplan-Meier account survival curve for each product.

    Accounts still open on ``as_of`` are right-censored. Those closed before their open date are
    excluded. Each product has at most one row per lifetime in days, which bounds window size.
    """
    open_date = F.col("open_date")
    close_date = F.col("close_date")
    is_closed = (close_date <= as_of).eqNullSafe(True)
    lifetime = F.datediff(F.least(close_date, F.lit(as_of)), open_date).alias(
        "lifetime_days"
    )
    survival_window = Window.partitionBy("product_name").orderBy("lifetime_days")
    at_risk_window = Window.partitionBy("product_name").orderBy(F.desc("lifetime_days"))
    return (
        accounts.filter(
            (open_date <= as_of) & (F.coalesce(close_date, open_date) >= open_date)
        )
        .groupBy("product_name", lifetime)
        .agg(
            F.count("*").alias("at_risk"),
            F.count_if(is_closed).alias("closed_count"),
            F.count_if(~is_closed).alias("open_count"),
        )
        .withColumn("at_risk", F.sum("at_risk").over(at_risk_window))
        .withColumn(
            "survival",
            F.product(F.expr("1 - closed_count / at_risk")).over(survival_window),
        )
    )
