"""Retry matching for failed transactions, to measure the real impact of channel failures."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions.dates import epoch_micros
from bankmart.functions.money import is_failed, is_successful
from bankmart.operators.ordering import add_running_aggregates

_RETRY_MATCH_KEYS = ["account_id", "transaction_type", "amount"]
_MICROS_PER_SECOND = 10**6


def match_successful_retries(facts: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Match each failed transaction to the first strictly later success within the time limit.

    Transactions match on account, type and amount; null keys never match. In descending time
    order, the candidate retry is the last success seen, so no self-join is needed.
    """
    has_required_fields = reduce(
        and_, map(F.isnotnull, [*_RETRY_MATCH_KEYS, "transaction_at"])
    )
    attempts = facts.filter(
        is_failed() | (is_successful() & has_required_fields)
    ).select(
        *_RETRY_MATCH_KEYS,
        "transaction_id",
        "channel_id",
        epoch_micros("transaction_at").alias("at"),
        is_failed().alias("has_failed"),
    )
    descending_order = [F.desc(name) for name in ("at", "has_failed", "transaction_id")]
    success = F.when(
        ~F.col("has_failed"), F.struct("transaction_id", "channel_id", "at")
    )
    wait_micros = F.col("success.at") - F.col("at")
    retry = F.when(wait_micros <= within_seconds * _MICROS_PER_SECOND, F.col("success"))
    return (
        add_running_aggregates(
            attempts, _RETRY_MATCH_KEYS, descending_order, latest={"success": success}
        )
        .filter("has_failed")
        .select(
            "transaction_id",
            "account_id",
            "channel_id",
            "amount",
            retry.isNotNull().alias("recovered"),
            retry.transaction_id.alias("retry_transaction_id"),
            retry.channel_id.alias("retry_channel_id"),
            ((retry.at - F.col("at")) / _MICROS_PER_SECOND).alias("wait_seconds"),
        )
    )
