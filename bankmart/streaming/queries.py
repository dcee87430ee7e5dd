"""The streaming jobs as named queries: each backfills a scratch folder from stored extracts."""

from pyspark.sql import DataFrame, SparkSession

from bankmart.runtime import create_scratch_path
from bankmart.streaming.alerts import FraudAlertMatches
from bankmart.streaming.feed import FeedSessions, FeedUpsert, LoginBursts
from bankmart.streaming.transactions import (
    ChannelHourlyTotals,
    FactIngest,
    LatestBalances,
)
from bankmart.warehouse import Warehouse


def stream_fact_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table incrementally, with one row per transaction."""
    return FactIngest(spark, create_scratch_path(spark, "stream")).backfill(
        Warehouse(spark, folder)
    )


def stream_feed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build the payment feed table by upsert, with later files overriding earlier ones."""
    return FeedUpsert(spark, create_scratch_path(spark, "stream")).backfill(
        Warehouse(spark, folder)
    )


def stream_channel_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly totals and failure counts per channel."""
    source = Warehouse(spark, folder)
    job = ChannelHourlyTotals(spark, create_scratch_path(spark, "stream"))
    job.backfill(source)
    return job.with_channel_names(source.channels)


def stream_feed_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-account sessions from the payment feed, using a 30-minute inactivity gap."""
    return FeedSessions(spark, create_scratch_path(spark, "stream")).backfill(
        Warehouse(spark, folder)
    )


def stream_fraud_alert_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return confirmed fraud alerts joined to their transactions, including unmatched alerts."""
    job = FraudAlertMatches(spark, create_scratch_path(spark, "stream"))
    return job.backfill(Warehouse(spark, folder))


def stream_latest_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's current and lowest balance."""
    return LatestBalances(spark, create_scratch_path(spark, "stream")).backfill(
        Warehouse(spark, folder)
    )


def stream_login_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one-hour windows where an account has 3+ transactions with repeated login attempts."""
    return LoginBursts(spark, create_scratch_path(spark, "stream")).backfill(
        Warehouse(spark, folder)
    )
