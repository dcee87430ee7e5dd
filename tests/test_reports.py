"""Tests for report edge cases and row ordering, with hand-written expected results."""

from bankmart import Warehouse, schemas
from bankmart.clock import YEAR_END_CLOSE
from bankmart.plans import derived, transforms
from bankmart.reports import standard
from tests.support import get_data_dir, staged, collect_sorted_tuples


def facts(spark, *rows):
    records = [
        {"transaction_id": transaction_id, **row}
        for transaction_id, row in enumerate(rows)
    ]
    return transforms.fact_transactions(staged(spark, schemas.TRANSACTIONS, records))


def make_facts_and_dates(spark, amounts_by_date):
    dates_df = transforms.dim_dates(
        staged(spark, schemas.DATES, [{"full_date": d} for d in amounts_by_date])
    )
    return (
        facts(
            spark,
            *({"transaction_date": d, "amount": a} for d, a in amounts_by_date.items()),
        ),
        dates_df,
    )


def collect_in_order(df, *columns):
    return [tuple(row[name] for name in columns) for row in df.collect()]


def test_weekly_report_groups_early_january_and_late_december_into_week_one(spark):
    tables = make_facts_and_dates(spark, {"2024-01-02": "1", "2024-12-30": "2"})
    assert collect_sorted_tuples(standard.weekly_transactions(*tables)) == [
        (2024, 1, 2, 3)
    ]


def test_monthly_growth_skips_empty_months_and_is_null_after_zero(spark):
    amounts_by_date = {
        "2024-05-01": "10",
        "2024-04-01": "0",
        "2024-03-01": "150",
        "2023-12-01": "100",
    }
    report_df = standard.monthly_growth(*make_facts_and_dates(spark, amounts_by_date))
    assert collect_in_order(report_df, "month_name", "growth_percentage") == [
        ("Desember", None),
        ("Maret", 50),
        ("April", -100),
        ("Mei", None),
    ]


def test_segment_without_transactions_has_null_value_and_sorts_first(spark):
    rows = [
        {"customer_id": n, "segment": s}
        for n, s in enumerate(["MASS", "MASS", "PROSPECT"])
    ]
    customers_df = transforms.dim_customers(
        staged(spark, schemas.CUSTOMERS, rows), YEAR_END_CLOSE
    )
    facts_df = facts(spark, {"customer_id": 0, "amount": "5"})
    report_df = standard.segment_distribution(facts_df, customers_df)
    assert collect_in_order(report_df, *report_df.columns) == [
        ("PROSPECT", 1, 0, None, 1),
        ("MASS", 2, 1, 5, 2),
    ]


def test_channel_with_unknown_name_can_still_be_digital(spark):
    row = {
        "channel_id": 6,
        "channel_code": "CS",
        "channel_name": "Call Center / IVR",
        "channel_category": "DIGITAL",
    }
    channels_df = transforms.dim_channels(staged(spark, schemas.CHANNELS, [row]))
    assert collect_sorted_tuples(
        channels_df, "channel_code", "channel_category", "is_digital"
    ) == [("NULL", "DIGITAL", True)]


def test_generated_codes_do_not_truncate_ids(spark):
    facts_df = facts(
        spark,
        {"transaction_id": -42, "transaction_date": "2025-01-05"},
        {"transaction_id": 123_456_789_012},
    )
    assert collect_sorted_tuples(
        derived.derive_postings(facts_df), "transaction_code", "reference_no"
    ) == [
        ("TRX-000000042", "REF20250105-0000042"),
        ("TRX123456789012", None),
    ]


def test_large_reports_return_sorted_rows(spark):
    warehouse = Warehouse(spark, get_data_dir("sf0.001"))
    for report_df, sort_column in [
        (standard.top_customers(warehouse.facts, warehouse.customers), "sort_position"),
        (standard.fraud_watchlist(warehouse.alerts), "sort_position"),
        (standard.daily_transactions(warehouse.facts, warehouse.dates), "full_date"),
    ]:
        assert collect_in_order(report_df, sort_column) == collect_sorted_tuples(
            report_df, sort_column
        )
