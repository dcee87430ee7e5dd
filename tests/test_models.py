"""Evaluate the models on held-out data."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bankmart import Warehouse, schemas
from bankmart.models import anomalies, churn, forecast, fraud, products, queries
from bankmart.plans.transforms import churn_clean, trx_clean
from bankmart.sources.tables import Table
from tests.support import get_data_dir, fetch_sql_rows, staged, collect_sorted_tuples


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def roc_area(labels, scores):
    is_positive = labels.astype(bool)
    min_rank_sum = is_positive.sum() * (is_positive.sum() + 1) / 2
    return (
        (scores.rank()[is_positive].sum() - min_rank_sum)
        / is_positive.sum()
        / (~is_positive).sum()
    )


def test_churn_scores_meet_auc_and_calibration_targets_on_held_out_customers(
    spark, folder, sample
):
    customers_df = Warehouse(spark, sample.folder).churn
    scored_pdf = to_pandas(churn.train_and_score(customers_df, folder))
    assert len(scored_pdf) == scored_pdf.customer_id.nunique() == customers_df.count()
    assert scored_pdf.churn_probability.between(0, 1).all()
    if sample.is_realistic:
        labelled_pdf = scored_pdf.dropna(subset="exited")
        auc = roc_area(labelled_pdf.exited, labelled_pdf.churn_probability)
        assert auc >= 0.72
        assert labelled_pdf.churn_probability.mean() == pytest.approx(
            labelled_pdf.exited.mean(), abs=0.03
        )
        reported_metrics = Table(spark, f"{folder}/quality").read().first()
        assert reported_metrics.roc_area == pytest.approx(auc, abs=1e-3)

    unlabelled_scores = (
        scored_pdf[scored_pdf.exited.isna()].set_index("customer_id").churn_probability
    )
    rescored_df = churn.score(customers_df.where(F.isnull("exited")), folder)
    assert dict(rescored_df.collect()) == pytest.approx(unlabelled_scores.to_dict())


def test_customer_label_does_not_leak_into_own_churn_score(spark, folder):
    def compute_scores(first_label):
        rows = [
            {"customer_id": n, "age": 20 + n, "exited": int(n > 30)}
            for n in range(1, 60)
        ]
        rows += [
            {"customer_id": 0, "geography": "Nowhere", "exited": first_label},
            {"age": 1},
        ]
        customers_df = churn_clean(staged(spark, schemas.CHURN, rows))
        scored_df = churn.train_and_score(customers_df, f"{folder}/{first_label}")
        return [
            score
            for _, score in collect_sorted_tuples(
                scored_df, "customer_id", "churn_probability"
            )
        ]

    scores_if_retained = compute_scores(0)
    scores_if_churned = compute_scores(1)
    assert scores_if_churned[0] == pytest.approx(
        scores_if_retained[0]
    ) and scores_if_churned != pytest.approx(scores_if_retained)
    assert max(scores_if_retained[1:15]) < 0.5 < min(scores_if_retained[45:])


def test_fraud_scores_detect_fraud_in_out_of_time_holdout(spark, sample):
    scored_pdf = to_pandas(queries.fraud_prediction(spark, sample.folder))
    expected = fetch_sql_rows(
        sample.folder,
        """SELECT transaction_id, coalesce(is_fraud, false)
           FROM fact_transactions LEFT JOIN dim_frauds USING (transaction_id)
           WHERE year(transaction_at) >= 2025""",
    )
    assert sorted(zip(scored_pdf.transaction_id, scored_pdf.is_fraud)) == sorted(
        expected
    )
    assert scored_pdf.risk_score.between(0, 1).all()
    if sample.is_realistic:
        assert roc_area(scored_pdf.is_fraud, scored_pdf.risk_score) >= 0.80
        ranked_pdf = scored_pdf.sort_values(
            ["risk_score", "transaction_id"], ascending=[False, True]
        )
        assert (
            ranked_pdf.is_fraud[: len(ranked_pdf) // 20].sum()
            >= 0.45 * scored_pdf.is_fraud.sum()
        )


def test_fraud_features_do_not_leak_future_data(spark):
    warehouse = Warehouse(spark, get_data_dir("sf0.001"))
    is_before_cutoff = F.year("transaction_at") < 2025
    with_future_df = fraud.extract_features(warehouse.facts, warehouse.alerts).where(
        is_before_cutoff
    )
    without_future_df = fraud.extract_features(
        warehouse.facts.where(is_before_cutoff), warehouse.alerts
    )
    assert collect_sorted_tuples(with_future_df) == collect_sorted_tuples(
        without_future_df
    )


def test_behaviour_clusters_are_compact_and_converged(spark, sample):
    clusters_pdf = to_pandas(queries.customer_behaviour_clusters(spark, sample.folder))
    clusters_pdf = clusters_pdf.set_index("customer_id").sort_index()
    expected = fetch_sql_rows(
        sample.folder,
        """SELECT ln(count(*)), ln(avg(amount)),
                  avg(if(is_digital, 1, 0)), avg(if(is_outflow, 1, 0))
           FROM signed_facts
           SEMI JOIN dim_customers USING (customer_id)
           LEFT JOIN dim_channels USING (channel_id)
           WHERE status = 'SUCCESS' AND amount > 0
           GROUP BY customer_id ORDER BY customer_id""",
    )
    features = clusters_pdf.drop(columns="cluster_no")
    np.testing.assert_allclose(
        features.astype(float), np.reshape(expected, (-1, 4)), atol=1e-9
    )
    assert clusters_pdf.cluster_no.between(0, 4).all()
    if not sample.is_realistic:
        return

    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(clusters_pdf.cluster_no).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == clusters_pdf.cluster_no).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(clusters_pdf)), clusters_pdf.cluster_no].mean()
        <= 2.2
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    daily_volumes = fetch_sql_rows(
        sample.folder,
        """SELECT branch_id, transaction_date, count(*)
           FROM fact_transactions SEMI JOIN dim_branches USING (branch_id)
           WHERE transaction_date IS NOT NULL GROUP BY ALL""",
    )
    actual = Counter({(b, d): n for b, d, n in daily_volumes})
    start_date = queries.FIRST_FORECAST_DAY
    forecast_rows = queries.branch_volume_forecast(spark, sample.folder).collect()
    assert len(forecast_rows) == 28 * len(
        {branch for branch, day in actual if day < start_date}
    )

    model_sse = naive_sse = 0
    for branch, day, volume, predicted in forecast_rows:
        assert volume == actual[branch, day] and 0 <= predicted < np.inf
        baseline_date = start_date + timedelta((day - start_date).days % 7 - 7)
        model_sse += (predicted - volume) ** 2
        naive_sse += (actual[branch, baseline_date] - volume) ** 2
    if sample.is_realistic:
        assert model_sse <= 0.75 * naive_sse
        assert sum(r[3] for r in forecast_rows) == pytest.approx(
            sum(r[2] for r in forecast_rows), rel=0.2
        )


def test_forecast_does_not_leak_future_data(spark):
    warehouse = Warehouse(spark, get_data_dir("sf0.001"))
    start_date = date(2025, 6, 1)

    def predict_volumes(facts_df):
        forecast_rows = forecast.forecast_branch_volumes(
            facts_df, warehouse.branches, start_date
        ).collect()
        return {row[:2]: row.forecast_volume for row in forecast_rows}

    history_df = warehouse.facts.where(F.col("transaction_date") < start_date)
    assert predict_volumes(warehouse.facts) == pytest.approx(
        predict_volumes(history_df)
    )


def test_forecast_uses_history_from_years_earlier(spark):
    transaction_date = F.expr("date_add(DATE '2019-01-01', int(id))")
    facts_df = (
        spark.range(365)
        .select(F.lit(1).alias("branch_id"), transaction_date.alias("transaction_date"))
        .selectExpr(
            "*", "explode(sequence(1, if(weekday(transaction_date) = 0, 50, 10)))"
        )
    )
    branches_df = spark.range(1, 2).toDF("branch_id")
    for row in forecast.forecast_branch_volumes(
        facts_df, branches_df, date(2025, 12, 4)
    ).collect():
        expected_volume = 50 if row.forecast_date.weekday() == 0 else 10
        assert row.forecast_volume == pytest.approx(expected_volume, rel=0.15)


def test_large_catalogue_recommendations_rank_by_customer_features_then_popularity(
    spark,
):
    # Each customer holds a unique product, and each of the two segments has one popular product.
    customer_ids_df = spark.range(20_000).toDF("customer_id")
    segment_expr = "if(customer_id < 5000, 'VIP', 'MASS') AS segment"
    customers_df = customer_ids_df.selectExpr(
        "*", segment_expr, "40 AS age", "'Low' AS salary_segment"
    )
    unique_products_df = customer_ids_df.selectExpr(
        "*", "format_string('own %05d', customer_id) AS product_name"
    )
    segment_products_df = customers_df.where("customer_id % 5000 > 0").selectExpr(
        "customer_id", "segment"
    )
    recommendations_df = products.recommend_products(
        unique_products_df.union(segment_products_df), customers_df
    )
    assert collect_sorted_tuples(recommendations_df.where("customer_id IN (0, 1)")) == [
        (0, 1, "VIP"),
        (0, 2, "MASS"),
        (0, 3, "own 00001"),
        (1, 1, "MASS"),
        (1, 2, "own 00000"),
        (1, 3, "own 00002"),
    ]


def test_recommendations_beat_popularity_baseline(spark, sample):
    holdings = fetch_sql_rows(
        sample.folder,
        """SELECT customer_id, list(product_name ORDER BY newest)
           FROM (SELECT customer_id, product_name, max(account_id) AS newest
                 FROM dim_accounts SEMI JOIN dim_customers USING (customer_id)
                 WHERE product_name IS NOT NULL GROUP BY ALL)
           GROUP BY customer_id""",
    )
    train = {customer: owned[:-1] or owned for customer, owned in holdings}
    holdout = {customer: owned[-1] for customer, owned in holdings if len(owned) > 1}
    holder_counts = Counter(product for owned in train.values() for product in owned)
    popular_products = sorted(
        holder_counts, key=lambda product: (-holder_counts[product], product)
    )

    recommendations = defaultdict(list)
    for customer, rank, product, is_hit in collect_sorted_tuples(
        queries.next_product_recommendation(spark, sample.folder)
    ):
        assert (
            product in holder_counts
            and product not in train[customer] + recommendations[customer]
        )
        assert is_hit == (product == holdout.get(customer))
        recommendations[customer].append(product)
        assert rank == len(recommendations[customer])
    assert {
        customer: len(recommended) for customer, recommended in recommendations.items()
    } == {
        customer: min(3, len(holder_counts) - len(owned))
        for customer, owned in train.items()
    }
    hits = sum(
        product in recommendations[customer] for customer, product in holdout.items()
    )
    baseline_hits = sum(
        product
        in [
            candidate
            for candidate in popular_products
            if candidate not in train[customer]
        ][:3]
        for customer, product in holdout.items()
    )
    if sample.is_realistic:
        assert (hits - baseline_hits) / len(holdout) >= 0.05


def test_injected_anomalies_score_highest_with_correct_reasons(spark):
    # Synthetic feed rows: four accounts with stable behaviour, plus one anomaly of each type.
    def make_feed_row(line_no, **overrides):
        return {
            "line_no": line_no,
            "transaction_id": f"T{line_no}",
            "account_id": f"A{line_no % 4}",
            "transaction_amount": str(10 ** (line_no % 4 + 2) + line_no % 7),
            "transaction_duration": str(28 + line_no % 5),
            "login_attempts": "1",
            "device_id": f"D{line_no % 4}",
            "location": f"Town {line_no % 4}",
            **overrides,
        }

    anomaly_overrides = {
        "amount": {"transaction_amount": "100000"},
        "duration": {"transaction_duration": "4000"},
        "logins": {"login_attempts": "9"},
        "device": {"device_id": "D0"},
        "place": {"location": "Town 1"},
    }
    rows = [make_feed_row(line_no) for line_no in range(400)] + [
        {"line_no": 999, "transaction_id": "blank"}
    ]
    rows += [
        make_feed_row(n, transaction_id=k, **v)
        for n, (k, v) in enumerate(anomaly_overrides.items(), 400)
    ]
    scored_pdf = to_pandas(
        anomalies.scores(trx_clean(staged(spark, schemas.FEED, rows)))
    )

    assert len(scored_pdf) == len(rows) and (scored_pdf.anomaly_score >= 0).all()
    top_pdf = scored_pdf.nlargest(len(anomaly_overrides), "anomaly_score")
    assert dict(zip(top_pdf.transaction_id, top_pdf.main_reason)) == {
        reason: reason for reason in anomaly_overrides
    }


def test_every_feed_transaction_gets_an_anomaly_score(spark, sample):
    scored_df = queries.feed_anomaly_scores(spark, sample.folder).dropna(
        subset="anomaly_score"
    )
    expected = fetch_sql_rows(sample.folder, "SELECT transaction_id FROM trx_sample")
    assert collect_sorted_tuples(scored_df, "transaction_id") == sorted(expected)
