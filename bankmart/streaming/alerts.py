"""The streaming job that matches fraud alerts with transactions."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.dates import epoch_micros, month_start, interval_seconds
from bankmart.plans.transforms import cast_valid_rows
from bankmart.runtime import run_in_parallel, store
from bankmart.schemas import FRAUDS, TRANSACTIONS
from bankmart.sources.tables import Table
from bankmart.streaming.job import StreamingJob, append_once, is_batch_committed


class FraudAlertMatches(StreamingJob):
    """Joins confirmed alerts to the postings they flag, regardless of arrival order.

    Without a watermark, a stream-stream join would hold every posting in executor state forever.
    Both streams are logged to tables instead, and each batch is joined to the partitions of the
    other log that overlap its match window. A posting can arrive arbitrarily late, so an alert is
    only classified as unmatched at read time.
    """

    name = "fraud_alert_matches"
    sources = (FRAUDS, TRANSACTIONS)
    month_column = "flagged_at"
    match_seconds = 168 * 3_600

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.alerts = Table(spark, f"{folder}/arrived_alerts", "flagged_at")
        self.postings = Table(spark, f"{folder}/arrived_postings", "transaction_at")

    def transform(
        self, staged_alerts: DataFrame, staged_transactions: DataFrame
    ) -> DataFrame:
        confirmed = cast_valid_rows(staged_alerts, FRAUDS).filter("is_fraud")
        alerts = confirmed.select("transaction_id", "flagged_at")
        postings = cast_valid_rows(staged_transactions, TRANSACTIONS).select(
            "transaction_id", "account_id", "transaction_at", "amount"
        )
        return alerts.unionByName(postings, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(self.table, batch_id):
            with store(batch_df.distinct()) as deduplicated:
                self._log_and_match(deduplicated.rows, batch_id)

    def result(self) -> DataFrame:
        alerts = self.alerts.read().distinct()
        matches = self.table.read()
        joined = alerts.join(matches, ["transaction_id", "flagged_at"], "left")
        return joined.withColumn("matched", F.isnotnull("transaction_at"))

    def _log_and_match(self, batch_df: DataFrame, batch_id: int) -> None:
        alerts = batch_df.select("transaction_id", "flagged_at").dropna()
        postings = batch_df.filter(F.isnotnull("transaction_at")).drop("flagged_at")
        append_tasks = [
            partial(append_once, self.alerts, alerts, batch_id),
            partial(append_once, self.postings, postings, batch_id),
        ]
        months, *_ = run_in_parallel(
            self.spark, [partial(self._months_in_reach, batch_df), *append_tasks]
        )

        # Join new postings to all alerts, and new alerts to postings from earlier batches.
        previous_version = self.postings.version(self.postings.current().number - 1)
        matches = self._matches(
            self.alerts.read(months=months).distinct(), postings
        ).unionByName(
            self._matches(alerts, self.postings.read(previous_version, months))
        )
        self.table.create_if_absent(matches.schema)
        append_once(
            self.table, matches.subtract(self.table.read(months=months)), batch_id
        )

    def _matches(self, alerts: DataFrame, postings: DataFrame) -> DataFrame:
        """Join on transaction id and time bucket, so reused ids do not fan out over all history."""
        posted_at = F.col("transaction_at")
        match_window = interval_seconds(self.match_seconds)

        def time_bucket(column: str) -> Column:
            return epoch_micros(column) - F.pmod(
                epoch_micros(column), self.match_seconds * 10**6
            )

        bucketed_postings = postings.withColumn("period", time_bucket("transaction_at"))
        alert_buckets = F.array(time_bucket("flagged_at"), time_bucket("earliest"))
        return (
            alerts.withColumn("earliest", F.col("flagged_at") - match_window)
            .withColumn("period", F.explode(alert_buckets))
            .join(bucketed_postings, ["transaction_id", "period"])
            .filter(posted_at.between(F.col("earliest"), F.col("flagged_at")))
            .drop("earliest", "period")
        )

    def _months_in_reach(self, batch_df: DataFrame) -> set[str]:
        event_time = F.coalesce("flagged_at", "transaction_at")
        match_window = interval_seconds(self.match_seconds)
        first = month_start(event_time - match_window)
        last = month_start(event_time + match_window)
        months = F.sequence(first, last, F.expr("INTERVAL 1 MONTH")).cast(
            "array<string>"
        )
        return {
            month
            for (month,) in batch_df.select(F.explode(months)).distinct().collect()
        }
