"""Test upserts, incremental aggregates, customer history and the database export on synthetic data."""

from datetime import date, datetime

import pytest

from bankmart import Clock, Warehouse, schemas
from bankmart.plans import feed, history
from bankmart.plans.increments import merge_facts
from bankmart.plans.targets import FACT_TRANSACTIONS, TRX_SAMPLE
from bankmart.plans.transforms import dim_customers
from bankmart.sources.tables import Table
from tests.support import staged, collect_sorted_tuples

FIRST_RUN = Clock.at(datetime(2025, 2, 1))
SECOND_RUN = Clock.at(datetime(2025, 3, 1))
JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def make_feed_df(spark, *transactions):
    columns = ("transaction_id", "merchant_id", "transaction_amount")
    rows = [
        {
            "line_no": line_no,
            "transaction_date": "2025-01-05 10:00:00",
            **dict(zip(columns, transaction)),
        }
        for line_no, transaction in enumerate(transactions)
    ]
    return staged(spark, schemas.FEED, rows)


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, folder):
    feed.upsert_feed(
        make_feed_df(spark, ("A", "m", "1"), ("B", "m", "2")), folder, FIRST_RUN
    )
    for _ in range(2):
        second_batch_df = make_feed_df(
            spark, ("B", None, "N/A"), ("B", "m", "3"), ("b", "m", "4")
        )
        feed.upsert_feed(second_batch_df, folder, SECOND_RUN)
        stored_df = Warehouse(spark, folder).feed
        assert collect_sorted_tuples(
            stored_df, "transaction_id", "transaction_amount", "etl_loaded_at"
        ) == [
            ("A", 1, FIRST_RUN.loaded_at),
            ("B", None, SECOND_RUN.loaded_at),
            ("b", 4, SECOND_RUN.loaded_at),
        ]
    assert Table(spark, f"{folder}/trx_raw").read().count() == 3
    assert Table(spark, f"{folder}/trx_clean").read().count() == 2


def test_merchant_totals_reflect_corrections(spark, folder):
    first_batch_df = make_feed_df(
        spark, ("A", "gone", "1"), ("B", "blank", "2"), ("C", None, "3")
    )
    feed.upsert_feed_with_totals(first_batch_df, folder, FIRST_RUN)
    for _ in range(2):
        second_batch_df = make_feed_df(spark, ("A", None, "-3"), ("B", "blank", None))
        totals_df = feed.upsert_feed_with_totals(second_batch_df, folder, SECOND_RUN)
        assert collect_sorted_tuples(totals_df) == [
            (None, JANUARY, 2, 0, 2),
            ("blank", JANUARY, 1, None, 0),
        ]


def test_merchant_totals_recover_after_feed_only_update(spark, folder):
    feed.upsert_feed_with_totals(
        make_feed_df(spark, ("A", "m", "1")), folder, FIRST_RUN
    )
    second_batch_df = make_feed_df(spark, ("A", "m", "10"), ("B", "m", "20"))
    feed.upsert_feed(second_batch_df, folder, SECOND_RUN)
    totals_df = feed.upsert_feed_with_totals(second_batch_df, folder, SECOND_RUN)
    assert collect_sorted_tuples(totals_df, "transaction_count", "total_amount") == [
        (2, 30)
    ]


def test_fact_merge_moves_corrected_row_to_new_month_partition(spark, folder):
    def make_transactions_df(transaction_date, amount):
        row = {
            "transaction_id": 1,
            "transaction_date": transaction_date,
            "amount": amount,
        }
        return staged(spark, schemas.TRANSACTIONS, [row])

    merge_facts(make_transactions_df("2025-01-31", "5"), folder, FIRST_RUN)
    summary_df = merge_facts(
        make_transactions_df("2025-02-01", "6"), folder, SECOND_RUN
    )
    assert collect_sorted_tuples(summary_df) == [
        (JANUARY, 1, 1, 0, 0, None),
        (FEBRUARY, 0, 0, 1, 1, 6),
    ]
    rerun_summary_df = merge_facts(
        make_transactions_df("2025-02-01", "6"), folder, SECOND_RUN
    )
    assert collect_sorted_tuples(rerun_summary_df) == [(FEBRUARY, 1, 1, 1, 1, 6)]


def test_fact_merge_quarantines_each_batch_only_once(spark, folder):
    for transaction_id in (1, 2, 2):
        invalid_rows = [{"transaction_id": transaction_id, "amount": "N/A"}] * 2
        merge_facts(
            staged(spark, schemas.TRANSACTIONS, invalid_rows), folder, FIRST_RUN
        )
    quarantine_df = FACT_TRANSACTIONS.findings(spark, folder, "quarantine").read()
    assert collect_sorted_tuples(quarantine_df, "transaction_id") == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]


def test_scd2_history_closes_and_reopens_records_idempotently(spark, folder):
    def merge_snapshot(effective_date, segments):
        rows = [
            {"customer_id": customer_id, "segment": segment}
            for customer_id, segment in segments.items()
        ]
        customers_df = dim_customers(staged(spark, schemas.CUSTOMERS, rows), FIRST_RUN)
        history_df = history.merge_history(customers_df, folder, effective_date)
        return collect_sorted_tuples(
            history_df, "customer_id", "valid_from", "valid_to", "is_current", "segment"
        )

    merge_snapshot(JANUARY, {1: None, 2: "MASS", 3: "MASS"})
    merge_snapshot(FEBRUARY, {1: None, 2: "MISTAKE"})
    merge_snapshot(FEBRUARY, {1: None, 2: "VIP"})
    for _ in range(2):
        assert merge_snapshot(MARCH, {1: None, 2: "VIP", 3: "MASS"}) == [
            (1, JANUARY, None, True, None),
            (2, JANUARY, FEBRUARY, False, "MASS"),
            (2, FEBRUARY, None, True, "VIP"),
            (3, JANUARY, FEBRUARY, False, "MASS"),
            (3, MARCH, None, True, "MASS"),
        ]
    with pytest.raises(ValueError, match="older"):
        merge_snapshot(FEBRUARY, {})


def test_change_log_is_preserved_when_same_extract_is_reloaded(spark, folder):
    def reload(clock, **values):
        staged_df = staged(spark, schemas.CUSTOMERS, [{"customer_id": 1, **values}])
        return collect_sorted_tuples(history.reload_customers(staged_df, folder, clock))

    assert reload(FIRST_RUN, birth_date="1990-01-05", is_active="True") == [
        (1, "ADDED", None)
    ]
    for _ in range(2):
        changes = reload(
            SECOND_RUN, birth_date="1990-1-5", is_active="TRUE", city="", gender="F"
        )
        assert changes == [(1, "CHANGED", "gender,city")]
