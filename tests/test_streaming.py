"""Each streaming job must match the batch result despite crashes and late-arriving files."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from bankmart import Warehouse
from bankmart.clock import YEAR_END_CLOSE
from bankmart.definitions import get_sql_definition
from bankmart.operators.dedupe import keep_first
from bankmart.plans.loads import load_table
from bankmart.plans.transforms import fact_transactions, build_quarantine_rows
from bankmart.schemas import FEED, TRANSACTIONS
from bankmart.streaming.alerts import FraudAlertMatches
from bankmart.streaming.feed import FeedSessions, FeedUpsert, LoginBursts
from bankmart.streaming.inbox import stream_inbox
from bankmart.streaming.transactions import (
    ChannelHourlyTotals,
    FactIngest,
    LatestBalances,
)
from tests.support import assert_equals_sql, staged, collect_sorted_tuples

SQL_NAMES_BY_JOB = {
    FactIngest: "stream_fact_ingest",
    ChannelHourlyTotals: "stream_channel_hourly_totals",
    LatestBalances: "stream_latest_balances",
    FraudAlertMatches: "stream_fraud_alert_matches",
    FeedUpsert: "stream_feed_upsert",
    FeedSessions: "stream_feed_sessions",
    LoginBursts: "stream_login_bursts",
}


def deliver(job, *events):
    """Write one synthetic row per (id, timestamp) event to each source, then run the job."""
    defaults = {
        "account_id": 1,
        "status": "SUCCESS",
        "balance_after": "5",
        "login_attempts": "3",
    }
    streams = []
    for extract in job.sources:
        rows = [
            {
                **defaults,
                **dict.fromkeys(["transaction_at", "flagged_at"], event_time),
                "transaction_id": event_id,
                "line_no": event_id,
                "transaction_date": event_time if extract == FEED else event_time[:10],
                "is_fraud": "True",
            }
            for event_id, event_time in events
        ]
        inbox = f"{job.folder}/inbox/{extract.name}"
        staged(job.spark, extract, rows).write.parquet(inbox, mode="append")
        streams.append(stream_inbox(job.spark, inbox, extract))
    job.start(*streams).awaitTermination()


@pytest.mark.parametrize("job_type", SQL_NAMES_BY_JOB)
def test_job_resumes_after_crash_without_data_loss_or_duplicates(
    spark, extracts, folder, job_type
):
    source = Warehouse(spark, extracts)

    class CrashBeforeCheckpointJob(job_type):
        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            raise SystemError("power cut")

    def write_bucket_and_run(bucket, job):
        streams = []
        for extract in job.sources:
            inbox = f"{folder}/inbox/{extract.name}"
            bucket_df = source.staged(extract).filter(
                F.pmod(F.hash(*extract.columns), 2) == bucket
            )
            bucket_df.write.parquet(inbox, mode="append")
            streams.append(stream_inbox(spark, inbox, extract))
        job.start(*streams).awaitTermination()

    with pytest.raises(StreamingQueryException, match="power cut"):
        write_bucket_and_run(0, CrashBeforeCheckpointJob(spark, folder))
    job = job_type(spark, folder)
    write_bucket_and_run(1, job)

    result_df = job.result()
    if job_type is ChannelHourlyTotals:
        result_df = job.with_channel_names(source.channels)
    assert_equals_sql(
        result_df, extracts, get_sql_definition(SQL_NAMES_BY_JOB[job_type])
    )
    if job_type is FactIngest:
        invalid_df = build_quarantine_rows(source.staged(TRANSACTIONS), TRANSACTIONS)
        assert collect_sorted_tuples(job.quarantine.read()) == collect_sorted_tuples(
            invalid_df
        )


def test_login_bursts_ignore_duplicates_and_count_late_events(spark, folder):
    job = LoginBursts(spark, folder)
    inbox = f"{folder}/inbox"
    login = {
        "account_id": "A",
        "transaction_date": "2025-02-01 00:05:00",
        "login_attempts": "3",
    }

    def ingest_and_get_counts(*transaction_ids):
        rows = [
            {**login, "transaction_id": transaction_id}
            for transaction_id in transaction_ids
        ]
        staged(spark, FEED, rows).write.parquet(inbox, mode="append")
        job.start(stream_inbox(spark, inbox, FEED)).awaitTermination()
        return collect_sorted_tuples(job.result(), "event_count")

    assert ingest_and_get_counts(*["T1"] * 500, "T2") == []
    assert ingest_and_get_counts("T1", "T2") == []
    assert ingest_and_get_counts("T1", "T3") == [(3,)] * 4
    assert job.alerts.months() == {"2025-01-01", "2025-02-01"}


@pytest.mark.parametrize("job_type", SQL_NAMES_BY_JOB)
def test_min_and_max_timestamps_are_accepted_and_not_rewritten_by_later_batch(
    spark, folder, job_type
):
    job = job_type(spark, folder)
    deliver(job, *enumerate(["0001-01-01 00:00:00", "9999-12-31 23:59:59"] * 3))
    expected_counts = {
        ChannelHourlyTotals: 2,
        LatestBalances: 1,
        FeedSessions: 2,
        LoginBursts: 8,
    }
    assert job.result().count() == expected_counts.get(job_type, 6)
    previous_version = job.table.current()
    deliver(job, (6, "2025-01-05 10:00:00"))
    assert set(previous_version.folders) < set(job.table.current().folders)


def test_late_event_merges_into_session_spanning_month_boundary(spark, folder):
    job = FeedSessions(spark, folder)
    event_times = ["2025-01-31 23:10:00", "2025-01-31 23:40:00", "2025-02-01 00:10:00"]
    deliver(job, *enumerate(event_times))
    deliver(job, (3, "2025-01-31 22:40:00"))
    assert collect_sorted_tuples(job.result(), "event_count") == [(4,)]


@pytest.mark.parametrize("job_type", [FactIngest, FeedUpsert])
def test_warehouse_views_combine_streamed_and_batch_rows(spark, folder, job_type):
    target = job_type.target
    batch_df = staged(
        spark, target.extract, [{"transaction_id": 1}, {"transaction_id": 2}]
    )
    load_table(target, batch_df, folder, YEAR_END_CLOSE)
    deliver(
        job_type(spark, folder), (2, "2025-01-05 10:00:00"), (3, "2025-01-05 10:00:00")
    )
    Warehouse(spark, folder).register_views()
    view_df = spark.sql(
        f"SELECT int(transaction_id), int(account_id) FROM {target.name}"
    )
    assert collect_sorted_tuples(view_df) == [(1, None), (2, 1), (3, 1)]


@pytest.mark.parametrize("job_type", [FactIngest, FeedSessions])
def test_batch_retry_is_idempotent_after_failure_between_table_writes(
    spark, folder, job_type, monkeypatch
):
    job = job_type(spark, folder)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            job.arrived if job_type is FactIngest else job.seen, "append", None
        )
        deliver(job, (1, "2025-01-05 10:00:00"))
    rows_before_retry = collect_sorted_tuples(job.result())
    deliver(job, (1, "2025-01-05 10:00:00"))
    assert (
        len(rows_before_retry) == 1
        and collect_sorted_tuples(job.result()) == rows_before_retry
    )


def test_deduplication_ranks_only_rows_with_duplicate_keys(spark, folder, monkeypatch):
    ranked_keys = []

    def keep_first_spy(df, key, order):
        ranked_keys.append(collect_sorted_tuples(df, key))
        return keep_first(df, key, order)

    monkeypatch.setattr("bankmart.streaming.ingest.keep_first", keep_first_spy)
    job = FactIngest(spark, folder)
    earlier_ts = "2025-01-05 10:00:00"
    later_ts = "2025-02-05 10:00:00"
    deliver(job, *[(event_id, later_ts) for event_id in range(50)], (0, earlier_ts))
    deliver(job, (0, later_ts), (1, earlier_ts), (50, later_ts))
    assert ranked_keys == [[(0,), (0,)], [(0,), (0,), (1,), (1,)]]
    stored_rows = collect_sorted_tuples(
        job.result(), "transaction_id", "transaction_date_id"
    )
    assert stored_rows == [
        (event_id, 20250105 if event_id < 2 else 20250205) for event_id in range(51)
    ]
    assert job.arrived.months() == job.arrived.months_of(job.arrived.read())


def test_in_place_backfill_matches_batch_with_saturated_bloom_filter(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("bankmart.operators.bloom.FILTER_WORDS", 1)
    extract_path = f"{folder}/{TRANSACTIONS.name}.parquet"
    for start_id, amount in [(0, "2"), (40, "1"), (80, "3")]:
        rows = [{"transaction_id": start_id + n, "amount": amount} for n in range(60)]
        staged(spark, TRANSACTIONS, rows).coalesce(1).write.parquet(
            extract_path, mode="append"
        )
    source = Warehouse(spark, folder)
    job = FactIngest(spark, folder)
    assert collect_sorted_tuples(job.backfill(source)) == collect_sorted_tuples(
        fact_transactions(source.staged(TRANSACTIONS))
    )
    batch_logs = list(
        Path(folder, "checkpoints", job.name, "sources", "0").glob("[0-9]")
    )
    assert len(batch_logs) == 3 and all(
        extract_path in log.read_text() for log in batch_logs
    )
