"""Streaming jobs over the payment feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.dates import month_start, interval_seconds
from bankmart.plans.targets import TRX_SAMPLE
from bankmart.plans.transforms import convert_feed
from bankmart.risk.monitoring import has_repeated_logins
from bankmart.schemas import FEED, TIME
from bankmart.sources.tables import Table
from bankmart.streaming.events import EventSummary
from bankmart.streaming.ingest import Ingest


def _select_timestamped_transactions(feed_df: DataFrame) -> DataFrame:
    return feed_df.select("transaction_id", "account_id", "transaction_date").dropna()


class FeedUpsert(Ingest):
    """Upserts into ``trx_sample``, keeping each transaction's first line in its latest file."""

    name = "live_feed"
    sources = (FEED,)
    target = TRX_SAMPLE
    ranked_by = ("file_date", "line_no")
    ranking = ("file_date DESC", "line_no")

    def versions(self, staged: DataFrame) -> DataFrame:
        return staged.filter(F.isnotnull(FEED.key))

    def convert(self, deduplicated: DataFrame) -> DataFrame:
        return convert_feed(deduplicated.select(FEED.content_columns))

    def result(self) -> DataFrame:
        """Return the stored rows, with ``file_date`` set for those ingested by this job."""
        file_dates = (
            self.arrived.read()
            .groupBy(FEED.key)
            .agg(F.max("file_date").alias("file_date"))
        )
        return super().result().join(file_dates, FEED.key, "left")


class FeedSessions(EventSummary):
    """Sessionises each account's transactions, splitting on gaps of more than 30 minutes.

    Spark's ``session_window`` would keep all of an account's events in one task, and without a
    watermark it must emit every session in every batch. Here a batch is pre-aggregated to one
    partial session per account and 30-minute window, then merged with the stored sessions. Even
    the busiest account has at most 48 partial sessions and 48 sessions a day.
    """

    name = "feed_sessions"
    sources = (FEED,)
    event_time = "transaction_date"
    month_column = "session_end"
    gap_seconds = 1_800

    def transform(self, staged: DataFrame) -> DataFrame:
        return _select_timestamped_transactions(convert_feed(staged))

    def summarise(self, events: DataFrame) -> DataFrame:
        tumbling_window = F.window("transaction_date", f"{self.gap_seconds} seconds")
        partial_sessions = events.groupBy("account_id", tumbling_window).agg(
            F.min("transaction_date").alias("session_start"),
            F.max("transaction_date").alias("session_end"),
            F.count("*").alias("event_count"),
        )
        return partial_sessions.drop("window")

    def further_months(self, summary: DataFrame) -> set[str]:
        """Return the partitions of stored sessions that overlap an affected account and month."""

        def explode_months(margin_seconds: int) -> Column:
            first = month_start(
                F.col("session_start") - interval_seconds(margin_seconds)
            )
            last = month_start(F.col("session_end") + interval_seconds(margin_seconds))
            months = F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
            return F.explode(months.cast("array<string>")).alias("month")

        account_months = summary.select(
            "account_id", explode_months(self.gap_seconds)
        ).distinct()
        month_date = F.col("month").cast("date")
        first, last = account_months.agg(
            F.min(month_date).cast("string"), F.max(month_date).cast("string")
        ).first()
        # Parquet statistics let the scan skip sessions that start after the last affected month.
        candidates = self.table.read(
            months={month for month in self.table.months() if month >= first}
        )
        upper_bound = F.add_months(F.lit(last).cast("date"), 1).cast(TIME)
        session_months = candidates.filter(F.col("session_start") < upper_bound).select(
            "*", explode_months(0)
        )
        return self.table.months_of(
            session_months.join(account_months, ["account_id", "month"], "semi")
        )

    def unite(self, summaries: DataFrame) -> DataFrame:
        account_window = Window.partitionBy("account_id").orderBy("session_start")
        preceding_window = account_window.rowsBetween(Window.unboundedPreceding, -1)
        previous_end = F.max("session_end").over(preceding_window)
        is_new_session = F.col("session_start") > previous_end + interval_seconds(
            self.gap_seconds
        )
        return (
            summaries.withColumn("follows_pause", is_new_session)
            .withColumn("session_no", F.count_if("follows_pause").over(account_window))
            .groupBy("account_id", "session_no")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("event_count").alias("event_count"),
            )
            .drop("session_no")
        )


class LoginBursts(EventSummary):
    """Detects bursts of transactions with repeated login attempts, per account and sliding hour.

    The job's table stores counts for every non-empty window, since a late event may complete a
    burst. Windows that meet the ``least_events`` threshold are stored in ``alerts``.
    """

    name = "login_bursts"
    sources = (FEED,)
    event_time = "transaction_date"
    month_column = "window_start"
    least_events = 3

    @property
    def alerts(self) -> Table:
        return Table(self.spark, f"{self.folder}/alerts/{self.name}", self.month_column)

    def transform(self, staged: DataFrame) -> DataFrame:
        return _select_timestamped_transactions(
            convert_feed(staged).filter(has_repeated_logins())
        )

    def summarise(self, events: DataFrame) -> DataFrame:
        sliding_window = F.window("transaction_date", "60 minutes", "15 minutes")
        return events.groupBy(
            "account_id", sliding_window["start"].alias("window_start")
        ).agg(
            F.count("*").alias("event_count"),
            F.min("transaction_date").alias("first_event_at"),
            F.max("transaction_date").alias("last_event_at"),
        )

    def unite(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy("account_id", "window_start").agg(
            F.sum("event_count").alias("event_count"),
            F.min("first_event_at").alias("first_event_at"),
            F.max("last_event_at").alias("last_event_at"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store(batch_df, batch_id)
        counts_version = self.table.current()
        processed_version = self.table.version(
            self.alerts.current().properties.get("counts_version", 1)
        )
        months = counts_version.months_written_since(processed_version)
        bursts = self.table.read(counts_version, months).filter(
            F.col("event_count") >= self.least_events
        )
        self.alerts.publish(
            self.alerts.draft(bursts, months), counts_version=counts_version.number
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
