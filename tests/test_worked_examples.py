"""Test analyses on small synthetic inputs against hand-computed results, including boundaries."""

import math
from datetime import date, datetime, timedelta

import pytest

from bankmart import schemas
from bankmart.analytics import accounts, customers, lifetimes, retries, treasury
from bankmart.clock import AS_OF
from bankmart.plans.transforms import dim_accounts, build_fraud_alerts, trx_clean
from bankmart.quality import controls, extracts, timeliness
from bankmart.risk import fraud, monitoring, tracing
from tests.support import facts, make_dataframe, staged, collect_sorted_tuples

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))
START, TICK = datetime(2025, 1, 10), 1e-6
DAY, WEEK = 86_400, 168 * 3_600
TRANSACTION_TYPES = (
    "DEBIT TRANSFER_OUT TARIK_TUNAI PEMBAYARAN KREDIT TRANSFER_IN SETOR_TUNAI".split()
)


def at(seconds: float) -> str:
    return str(START + timedelta(seconds=seconds))


def make_extract_df(spark, extract, columns: str, rows, **defaults):
    return staged(
        spark,
        extract,
        [{**defaults, **dict(zip(columns.split(), row))} for row in rows],
    )


def make_dim_accounts(spark, columns: str, rows, **defaults):
    return dim_accounts(
        make_extract_df(
            spark, schemas.ACCOUNTS, f"account_id {columns}", rows, **defaults
        )
    )


def test_net_flows_classify_each_transaction_type_as_inflow_or_outflow(spark):
    rows = [
        (transaction_type, str(2**n))
        for n, transaction_type in enumerate([*TRANSACTION_TYPES, None, "debit"])
    ]
    rows += [("DEBIT", "1000", "FAILED"), ("DEBIT", "3", "SUCCESS", 2)]
    columns = "transaction_type amount status account_id"
    facts_df = facts(spark, columns, rows, transaction_date="2025-1-9")
    accounts_df = make_dim_accounts(
        spark, "currency", [(1, "IDR"), (2, "USD")], product_name="Giro"
    )
    assert collect_sorted_tuples(accounts.compute_net_flows(facts_df, accounts_df)) == [
        (JANUARY, "IDR", "GIRO", 496, 15, 481),
        (JANUARY, "USD", "GIRO", 0, 3, -3),
    ]


def test_cash_requirements_use_largest_end_of_day_shortfall(spark):
    rows = [
        (at(0), "TARIK_TUNAI", "100"),
        (at(1), "SETOR_TUNAI", "70"),
        (at(DAY), "TARIK_TUNAI", "20"),
        (at(2 * DAY), "SETOR_TUNAI", "200"),
        (at(2 * DAY), "PEMBAYARAN", "999"),
        (at(30 * DAY), "SETOR_TUNAI", "5"),
    ]
    facts_df = facts(spark, "transaction_at transaction_type amount", rows, branch_id=4)
    assert collect_sorted_tuples(
        treasury.compute_cash_requirements(
            facts_df, make_dim_accounts(spark, "currency", [(1, "IDR")])
        )
    ) == [
        (4, "IDR", JANUARY, 270, 120, 50),
        (4, "IDR", FEBRUARY, 5, 0, 0),
    ]


def test_month_end_balances_forward_fill_inactive_accounts(spark):
    rows = [
        (1, at(0), "99"),
        (1, at(0), "10"),
        (2, at(0), "-4"),
        (2, at(55 * DAY), "0"),
    ]
    facts_df = facts(spark, "account_id transaction_at balance_after", rows)
    accounts_df = make_dim_accounts(
        spark, "", [(1,), (2,)], product_name="Giro", currency="IDR"
    )
    balances_df = treasury.compute_month_end_balances(
        facts_df, accounts_df, date(2025, 3, 31)
    )
    assert [row[2:] for row in collect_sorted_tuples(balances_df)] == [
        (JANUARY, 2, 1, 6),
        (FEBRUARY, 2, 1, 6),
        (MARCH, 2, 0, 10),
    ]


def test_statements_fill_inactive_months_and_break_ties_by_id(spark):
    rows = [
        (at(0), "KREDIT", "10", "0", "10"),
        (at(0), "DEBIT", "3", "10", "7"),
        (at(55 * DAY), None, "1", "50", "51"),
        (at(99 * DAY), "DEBIT", "1", None, "50"),
    ]
    columns = "transaction_at transaction_type amount balance_before balance_after"
    facts_df = facts(spark, columns, rows)
    assert collect_sorted_tuples(accounts.build_monthly_statements(facts_df)) == [
        (1, JANUARY, 2, 0, 10, 3, 7),
        (1, FEBRUARY, 0, 7, 0, 0, 7),
        (1, MARCH, 1, 50, 1, 0, 51),
    ]


def test_average_daily_balance_is_weighted_by_days_held(spark):
    rows = [
        (1, "2023-05-01 00:00:00", "100"),
        (1, "2025-12-27 08:00:00", "5000"),
        (1, "2025-12-27 23:59:59", "-265"),
        (1, "2026-01-01 00:00:00", "9"),
        (2, "2025-12-31 00:00:00", "4"),
    ]
    facts_df = facts(spark, "account_id transaction_at balance_after", rows)
    accounts_df = make_dim_accounts(spark, "interest_rate", [(1, " 2 "), (2, "2,5%")])
    assert collect_sorted_tuples(
        accounts.compute_average_daily_balance(facts_df, accounts_df, 2025)
    ) == [
        (1, 365, 95, -265, pytest.approx(1.9)),
        (2, 1, 4, 4, None),
    ]


def test_accounts_become_dormant_at_180_inactive_days(spark):
    rows = [
        (1, "2025-07-05"),
        (1, "2026-01-02"),
        (2, "2025-07-06"),
        (3, "2025-12-01", "FAILED"),
    ]
    facts_df = facts(spark, "account_id transaction_date status", rows)
    account_rows = [(1, 7), (2, 7), (3, 8, "2025-01-01"), (4, 8)]
    account_rows += [(5, 8, "2025-07-06"), (6, 8, None, "CLOSED")]
    accounts_df = make_dim_accounts(
        spark, "customer_id open_date status", account_rows, status="ACTIVE"
    )
    assert collect_sorted_tuples(
        accounts.find_dormant_accounts(facts_df, accounts_df, AS_OF)
    ) == [
        (1, 7, date(2025, 7, 5), 180, True),
        (3, 8, None, 365, False),
        (4, 8, None, None, False),
    ]


def test_rfm_scores_count_strictly_lower_ranked_customers(spark):
    rows = [(1, "2026-01-01", "5"), (1, "2025-01-01", "5"), (2, "2025-12-31", "10")]
    rows += [(3, "2025-12-31", "1"), (3, "2026-01-02", "99")]
    facts_df = facts(spark, "customer_id transaction_date amount", rows)
    customers_df = spark.range(1, 5).toDF("customer_id")
    assert collect_sorted_tuples(
        customers.compute_rfm_scores(facts_df, customers_df, AS_OF)
    ) == [
        (1, 0, 2, 10, 4, 4, 2),
        (2, 1, 1, 10, 1, 1, 2),
        (3, 1, 1, 1, 1, 1, 1),
    ]


def test_burst_requires_five_outflows_within_600_seconds(spark):
    rows = [
        (at(n), transaction_type)
        for n, transaction_type in enumerate(TRANSACTION_TYPES)
    ] + [(at(600), "DEBIT", "FAILED")]
    rows += [
        (at(seconds), "DEBIT", "SUCCESS", 2) for seconds in (0, 1, 2, 3, 600 + TICK)
    ]
    facts_df = facts(
        spark, "transaction_at transaction_type status account_id", rows, amount="2"
    )
    alerts_df = monitoring.detect_outflow_bursts(facts_df)
    assert collect_sorted_tuples(
        alerts_df, "transaction_id", "window_count", "window_value"
    ) == [(8, 5, 10)]


def test_double_postings_chain_across_gaps_of_up_to_120_seconds(spark):
    rows = [
        (at(0),),
        (at(120),),
        (at(240),),
        (at(360 + TICK),),
        (at(361),),
        (at(362), "6"),
    ]
    columns = "transaction_at amount"
    facts_df = facts(
        spark, columns, rows, amount="5", channel_id=1, transaction_type="DEBIT"
    )
    duplicates_df = monitoring.detect_double_postings(facts_df)
    assert collect_sorted_tuples(duplicates_df) == [
        (2, 1, 1, 5, 1),
        (3, 1, 1, 5, 2),
        (5, 4, 1, 5, 1),
    ]


def test_lookback_covers_prior_168_hours_and_time_until_alert(spark):
    offsets = [-WEEK - TICK, -WEEK, -1, -1, 0, 0, 60, 60 + TICK]
    facts_df = facts(
        spark,
        "transaction_at amount",
        [(at(offset), str(2**n)) for n, offset in enumerate(offsets)],
    )
    fraud_labels = [(6, "True", at(60)), (1, "True", None), (2, "False", at(60))]
    columns = "transaction_id is_fraud flagged_at"
    alerts_df = build_fraud_alerts(
        make_extract_df(spark, schemas.FRAUDS, columns, fraud_labels)
    )
    activity_df = fraud.summarize_lookback_activity(facts_df, alerts_df)
    assert collect_sorted_tuples(activity_df) == [
        (1, 1, 0, 0, None, None),
        (6, 1, 3, 14, 4, 1),
    ]


def test_takeover_signals(spark):
    rows = [
        ("a", at(0), "phone", "Quay", "2"),
        ("b", at(3_600), "phone", "Hill", "1"),
        ("c", at(7_200 + TICK), "tablet", "Quay", "3"),
        ("d", at(7_201), "phone", None, None),
    ]
    columns = "transaction_id transaction_date device_id location login_attempts"
    feed_df = trx_clean(
        make_extract_df(spark, schemas.FEED, columns, rows, account_id="A")
    )
    assert collect_sorted_tuples(
        monitoring.detect_takeover_signals(feed_df).drop(
            "account_id", "transaction_date"
        )
    ) == [
        ("b", False, True, False, 1),
        ("c", True, False, True, 2),
    ]


def test_funds_are_allocated_to_outflows_in_fifo_order(spark):
    rows = [
        (at(0), "DEBIT", "30", "10"),
        (at(DAY), "KREDIT", "20", "999"),
        (at(2 * DAY), "KREDIT", "8"),
        (at(5 * DAY), "DEBIT", "5"),
        (at(6 * DAY), "DEBIT", "7"),
        (at(0), "DEBIT", "2", "-9", 2),
    ]
    facts_df = facts(
        spark, "transaction_at transaction_type amount balance_before account_id", rows
    )
    assert collect_sorted_tuples(tracing.allocate_funds_to_outflows(facts_df)) == [
        (1, "INFLOW", 2, 1, 20, -1),
        (1, "OPENING", None, 1, 10, None),
        (4, "INFLOW", 3, 1, 5, 3),
        (5, "INFLOW", 3, 1, 3, 4),
        (5, "UNCOVERED", None, 1, 4, None),
        (6, "UNCOVERED", None, 2, 2, None),
    ]


def test_overdraft_lasts_until_zero_balance_or_as_of_date(spark):
    rows = [
        (at(day * DAY), str(balance))
        for day, balance in enumerate([5, -1, -9, 0, 3, -2])
    ]
    facts_df = facts(spark, "transaction_at balance_after", rows)
    assert collect_sorted_tuples(
        lifetimes.find_overdraft_episodes(facts_df, date(2025, 1, 20))
    ) == [
        (1, 2, datetime(2025, 1, 11), datetime(2025, 1, 13), 2, -9, 2),
        (1, 6, datetime(2025, 1, 15), None, 1, -2, 5),
    ]


def test_retry_is_first_matching_success_within_600_seconds(spark):
    failures = [(at(seconds), "FAILED") for seconds in (-TICK, 0, 599.5, 600)] + [
        (None, "FAILED")
    ]
    successes = [
        (at(600), "SUCCESS", 2),
        (at(600), "SUCCESS", 3),
        (at(1), "SUCCESS", 4, "6"),
    ]
    columns = "transaction_at status channel_id amount"
    facts_df = facts(
        spark, columns, failures + successes, amount="5", transaction_type="DEBIT"
    )
    assert collect_sorted_tuples(
        retries.match_successful_retries(facts_df).drop(
            "account_id", "channel_id", "amount"
        )
    ) == [
        (1, False, None, None, None),
        (2, True, 6, 2, 600),
        (3, True, 6, 2, 0.5),
        (4, False, None, None, None),
        (5, False, None, None, None),
    ]


def test_survival_curves_censor_open_accounts_at_current_age(spark):
    account_rows = [
        (1, "2025-12-01", "2025-12-01"),
        (2, "2025-12-31", "2026-01-02"),
        (3, "2025-12-30", "2026-01-01"),
        (4, "2025-12-30", None),
        (5, "2025-12-30", "2025-12-29"),
        (6, "2026-01-02", None),
    ]
    accounts_df = make_dim_accounts(spark, "open_date close_date", account_rows)
    assert collect_sorted_tuples(
        lifetimes.estimate_survival_curves(accounts_df, AS_OF)
    ) == [
        (None, 0, 4, 1, 0, 0.75),
        (None, 1, 3, 0, 1, 0.75),
        (None, 2, 2, 1, 1, 0.375),
    ]


def test_booking_delays_distinguish_later_day_from_later_month(spark):
    rows = [("2025-01-10", "1"), ("2025-01-31", "2"), ("2025-02-01", "4"), (None, "8")]
    facts_df = facts(spark, "transaction_date amount", rows, transaction_at=at(DAY - 1))
    assert collect_sorted_tuples(timeliness.summarize_booking_delays(facts_df)) == [
        (JANUARY, 3, 2, 1, 4, 22)
    ]


def test_feed_revisions_compare_first_row_per_key_with_latest_prior_file(spark):
    rows = [
        (1, JANUARY, "A", "1"),
        (2, JANUARY, "A", "9"),
        (3, FEBRUARY, "A", "2"),
        (4, FEBRUARY, "B", "2"),
        (5, MARCH, "A", "2"),
    ]
    columns = "line_no file_date transaction_id transaction_amount"
    feed_df = make_extract_df(spark, schemas.FEED, columns, rows)
    revisions_df = timeliness.summarize_feed_revisions(feed_df)
    assert collect_sorted_tuples(revisions_df) == [
        (JANUARY, 1, 0, 0),
        (FEBRUARY, 1, 0, 1),
        (MARCH, 0, 1, 0),
    ]


def test_controls_reconcile_every_transaction_version(spark):
    rows = [
        (1, "1"),
        (1, "1.0"),
        (1, "N/A"),
        (2, "4"),
        (2, "8", "FAILED"),
        (3, ""),
        (None, "16"),
    ]
    rows += [(4, "32", "PENDING"), (4, "32")]
    extract = schemas.TRANSACTIONS
    columns = "transaction_id amount status"
    staged_df = make_extract_df(
        spark, extract, columns, rows, transaction_date="2025-1-9"
    )
    assert collect_sorted_tuples(controls.compute_control_totals(staged_df)) == [
        (JANUARY, "KEYLESS", 1, 16),
        (JANUARY, "LOADED", 3, 37),
        (JANUARY, "QUARANTINED", 2, 0),
        (JANUARY, "SUPERSEDED", 3, 41),
    ]
    conflicts_df = controls.version_conflicts(staged_df, extract)
    assert collect_sorted_tuples(conflicts_df) == [
        ("amount", 1, 0, 2),
        ("status", 2, 1, 2),
    ]
    assert collect_sorted_tuples(extracts.quarantine_impact(staged_df, extract)) == [
        ("stg_transactions", 2, 1, 1)
    ]


def test_drift_equals_smoothed_population_stability_index(spark):
    baseline_df, current_df = (
        make_dataframe(spark, "segment string", [(s,) for s in segments])
        for segments in ("aaa", "abb")
    )
    expected_psi = (3 / 8 - 7 / 8) * math.log(3 / 7) + (5 / 8 - 1 / 8) * math.log(5)
    drift_df = controls.measure_drift(baseline_df, current_df, ["segment"])
    assert collect_sorted_tuples(drift_df) == [
        ("segment", 2, 1, 0, pytest.approx(expected_psi))
    ]


def test_threshold_metrics_accumulate_in_descending_score_order(spark):
    fraud_labels = [(1, "0.9", "True"), (2, "0.8999", "False")]
    fraud_labels += [(3, "0.89", "True"), (4, "0.1", "False")]
    columns = "transaction_id fraud_score is_fraud"
    alerts_df = build_fraud_alerts(
        make_extract_df(spark, schemas.FRAUDS, columns, fraud_labels)
    )
    assert [
        (float(row[0]), *row[1:])
        for row in collect_sorted_tuples(fraud.evaluate_thresholds(alerts_df))
    ] == [
        (0.1, 4, 2, 0.5, 1),
        (0.89, 3, 2, pytest.approx(2 / 3), 1),
        (0.9, 1, 1, 1, 0.5),
    ]
