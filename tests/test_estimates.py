"""Check sketches, audit sampling and risk propagation against their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bankmart.analytics import queries as analytics
from bankmart.analytics import sketches
from bankmart.risk import queries as risk
from tests.support import make_dataframe, fetch_sql_rows, collect_sorted_tuples


def test_active_customer_estimates_are_within_five_percent(spark, sample):
    expected = fetch_sql_rows(
        sample.folder,
        """SELECT region, period, count(*), count(DISTINCT customer_id)
           FROM fact_transactions
           JOIN dim_branches USING (branch_id),
                unnest([strftime(transaction_date, '%Y-%m'), strftime(transaction_date, '%Y'),
                        'ALL']) periods(period)
           WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
           GROUP BY ALL""",
    )
    result = analytics.approx_active_customers(spark, sample.folder).collect()
    estimates = {row[:2]: row[2:] for row in result}
    assert len(result) == len(expected)
    for region, period, volume, customer_count in expected:
        assert estimates[region, period] == (
            volume,
            pytest.approx(customer_count, rel=0.05, abs=2),
        )


def test_amount_quantiles_are_observed_values_within_rank_error(spark, sample):
    expected = fetch_sql_rows(
        sample.folder,
        """SELECT channel_id, CAST(date_trunc('month', transaction_date) AS DATE),
                  list(amount ORDER BY amount)
           FROM fact_transactions
           WHERE amount IS NOT NULL AND transaction_date IS NOT NULL
           GROUP BY ALL""",
    )
    result = analytics.approx_amount_quantiles(spark, sample.folder).collect()
    estimates = {row[:2]: row[2:] for row in result}
    assert len(result) == len(expected)
    for channel, month, amounts in expected:
        count, *quantiles = estimates[channel, month]
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for fraction, estimate in zip((0.5, 0.95, 0.99), quantiles):
            lower_rank = bisect_left(amounts, estimate)
            upper_rank = bisect_right(amounts, estimate)
            assert lower_rank < upper_rank
            assert lower_rank <= (fraction + 0.002) * count + 1
            assert upper_rank >= (fraction - 0.002) * count - 1


def test_quantile_sketch_preserves_cent_precision_for_large_and_small_amounts(
    spark, capsys
):
    max_amount = Decimal("9999999999999999.99")
    cent = Decimal("0.01")
    schema = "channel_id bigint, transaction_date date, amount decimal(18,2)"
    amounts = [
        (None, max_amount),
        (None, max_amount - cent),
        (None, -max_amount),
        (1, cent),
    ]
    rows = [(channel, "2025-01-05", amount) for channel, amount in amounts]
    result_df = sketches.estimate_amount_quantiles(make_dataframe(spark, schema, rows))
    assert collect_sorted_tuples(
        result_df, "transaction_volume", *sketches.QUANTILES
    ) == [
        (1, cent, cent, cent),
        (3, max_amount - cent, max_amount, max_amount),
    ]
    result_df.explain()
    assert "partial_kll_sketch_agg_bigint" in capsys.readouterr().out


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    item_expr = F.expr("""CASE WHEN id % 3 = 0 THEN NULL WHEN id % 10 = 1 THEN 'heavy'
                WHEN id % 300 = 2 THEN 'borderline' WHEN id % 1200 = 5 THEN 'light'
                ELSE string(id) END""")
    feed_df = spark.range(300_000).withColumns(
        dict.fromkeys(sketches.HEAVY_HITTER_COLUMNS, item_expr)
    )
    assert collect_sorted_tuples(sketches.find_heavy_hitters(feed_df)) == [
        (column, value, pytest.approx(count, abs=300), 300_000)
        for column in sketches.HEAVY_HITTER_COLUMNS
        for value, count in [("borderline", 1_000), ("heavy", 20_000)]
    ]


def test_audit_sample_includes_all_fraud_and_unbiased_two_percent_of_non_fraud(
    spark, sample
):
    facts = fetch_sql_rows(
        sample.folder,
        """SELECT transaction_id, branch_id, is_fraud IS TRUE, amount, year(transaction_date)
           FROM fact_transactions LEFT JOIN dim_frauds USING (transaction_id)""",
    )
    facts_by_id = {fact[0]: fact for fact in facts}
    stratum_sizes = Counter(fact[1:3] for fact in facts)
    quotas = {
        stratum: n if stratum[1] else math.ceil(n / 50)
        for stratum, n in stratum_sizes.items()
    }
    sampled_rows = risk.stratified_audit_sample(spark, sample.folder).collect()

    assert len({row.transaction_id for row in sampled_rows}) == len(sampled_rows)
    assert Counter(row[1:3] for row in sampled_rows) == quotas
    for row in sampled_rows:
        size = stratum_sizes[row[1:3]]
        assert tuple(row) == (
            *facts_by_id[row.transaction_id][:4],
            size,
            size / quotas[row[1:3]],
        )
    sample_counts = Counter(
        facts_by_id[row.transaction_id][4] for row in sampled_rows if not row.is_fraud
    )
    population_counts = Counter(fact[4] for fact in facts if not fact[2])
    for year, count in population_counts.items():
        # The tolerance is nearly four standard deviations, or 6% of a 1,000-row sample.
        expected = sample_counts.total() * count / population_counts.total()
        assert sample_counts[year] == pytest.approx(
            expected, abs=1.89 * math.sqrt(sample_counts.total())
        )


def test_propagated_risk_satisfies_own_risk_and_fixed_point_equations(spark, sample):
    device_events = fetch_sql_rows(
        sample.folder,
        """SELECT account_id, device_id, coalesce(login_attempts >= 3, false)
           FROM trx_sample WHERE account_id IS NOT NULL AND device_id IS NOT NULL""",
    )
    result = risk.device_risk_propagation(spark, sample.folder).collect()
    risk_by_account = {row.account_id: row.risk for row in result}
    risks_by_device = defaultdict(list)
    events_by_account = defaultdict(list)
    for account, device, is_risky in device_events:
        risks_by_device[device].append(risk_by_account[account])
        events_by_account[account].append((device, is_risky))
    assert len(result) == len(events_by_account)
    for account, count, own_risk, propagated_risk in result:
        devices, risk_flags = zip(*events_by_account[account])
        mean_device_risk = (
            sum(
                sum(risks_by_device[device]) / len(risks_by_device[device])
                for device in devices
            )
            / count
        )
        assert (count, own_risk) == (len(devices), (1 + sum(risk_flags)) / (10 + count))
        assert propagated_risk == pytest.approx(
            own_risk / 2 + mean_device_risk / 2, abs=1e-10
        )
