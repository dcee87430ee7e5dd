"""Streaming jobs over transaction extracts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions.dates import hour_start
from bankmart.functions.money import is_failed, is_successful, sum_money
from bankmart.operators.joins import join_dimensions
from bankmart.plans.targets import FACT_TRANSACTIONS
from bankmart.plans.transforms import (
    convert_to_facts,
    build_quarantine_rows,
    filter_valid_rows,
    cast_valid_rows,
)
from bankmart.runtime import run_in_parallel
from bankmart.schemas import TRANSACTIONS
from bankmart.sources.tables import Table
from bankmart.streaming.events import EventSummary
from bankmart.streaming.ingest import Ingest
from bankmart.streaming.job import StreamingJob, append_once


class FactIngest(Ingest):
    """Upserts into ``fact_transactions``, keeping the same row per key as a full load would."""

    name = "live_facts"
    sources = (TRANSACTIONS,)
    target = FACT_TRANSACTIONS
    ranked_by = tuple(name for name in TRANSACTIONS.columns if name != TRANSACTIONS.key)
    ranking = tuple(f"{name} NULLS LAST" for name in ranked_by)

    @property
    def quarantine(self) -> Table:
        return self.target.findings(self.spark, self.folder, "quarantine")

    def versions(self, staged: DataFrame) -> DataFrame:
        return filter_valid_rows(staged, TRANSACTIONS)

    def convert(self, deduplicated: DataFrame) -> DataFrame:
        return convert_to_facts(deduplicated)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        invalid_rows = build_quarantine_rows(batch_df, TRANSACTIONS)
        write_quarantine = partial(append_once, self.quarantine, invalid_rows, batch_id)
        run_in_parallel(
            self.spark, [write_quarantine, partial(super().store, batch_df, batch_id)]
        )


class ChannelHourlyTotals(EventSummary):
    """Aggregates event count, failure count and value per channel and hour, ignoring duplicates."""

    name = "channel_hourly_totals"
    sources = (TRANSACTIONS,)
    event_time = "transaction_at"
    month_column = "hour_start"

    def transform(self, staged: DataFrame) -> DataFrame:
        events = cast_valid_rows(staged, TRANSACTIONS).filter(
            F.isnotnull("transaction_at")
        )
        return events.select(
            "transaction_id", "channel_id", "status", "transaction_at", "amount"
        )

    def summarise(self, events: DataFrame) -> DataFrame:
        return events.groupBy(
            hour_start("transaction_at").alias("hour_start"), "channel_id"
        ).agg(
            F.count("*").alias("event_count"),
            F.count_if(is_failed()).alias("failed_count"),
            sum_money("amount").alias("total_value"),
        )

    def unite(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy("hour_start", "channel_id").agg(
            F.sum("event_count").alias("event_count"),
            F.sum("failed_count").alias("failed_count"),
            sum_money("total_value").alias("total_value"),
        )

    def with_channel_names(self, channels: DataFrame) -> DataFrame:
        """Join the totals to the current channel names, which are not stored with them."""
        totals = self.result()
        enriched = join_dimensions(
            totals, {"channel_id": channels.select("channel_id", "channel_name")}
        )
        return enriched.select(*totals.columns[:2], "channel_name", *totals.columns[2:])


class LatestBalances(StreamingJob):
    """Tracks each account's current and lowest balance.

    Both are min/max aggregates, which tolerate late and duplicate rows. Each batch therefore only
    appends its partial aggregates. These are merged on read and compacted as appends accumulate.
    """

    name = "latest_balances"
    sources = (TRANSACTIONS,)

    def transform(self, staged: DataFrame) -> DataFrame:
        balances = cast_valid_rows(staged, TRANSACTIONS).filter(is_successful())
        return balances.select(
            "account_id",
            F.col("transaction_id").alias("last_transaction_id"),
            F.col("transaction_at").alias("last_transaction_at"),
            F.col("balance_after").alias("current_balance"),
            F.col("balance_after").alias("lowest_balance"),
        ).dropna()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.create_if_absent(batch_df.schema)
        if self.table.current().fragmented_months:
            self.table.replace(self._extremes(self.table.read().unionByName(batch_df)))
        else:
            self.table.append(self._extremes(batch_df))

    def result(self) -> DataFrame:
        return self._extremes(self.table.read())

    @staticmethod
    def _extremes(balances: DataFrame) -> DataFrame:
        latest = F.max(
            F.struct("last_transaction_at", "last_transaction_id", "current_balance")
        )
        return (
            balances.groupBy("account_id")
            .agg(
                latest.alias("latest"), F.min("lowest_balance").alias("lowest_balance")
            )
            .select("*", "latest.*")
            .select(balances.columns)
        )
