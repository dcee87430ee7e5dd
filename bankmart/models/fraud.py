"""Predict the probability of confirmed fraud from point-in-time transaction features."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.functions.money import TRANSACTION_ORDER_COLUMNS, is_outflow
from bankmart.models import classifier
from bankmart.operators.joins import join_dimensions
from bankmart.operators.ordering import add_running_aggregates
from bankmart.risk.fraud import with_fraud_label
from bankmart.runtime import checkpoint, store
from bankmart.sources.tables import Table

_CATEGORICAL_COLUMNS = ("channel_id", "transaction_type", "status")
_LEVEL_COLUMNS = ("size_level", "pause_level", "haste_level", "drain_level")
_FEATURE_COLUMNS = (*_CATEGORICAL_COLUMNS, "hour", *_LEVEL_COLUMNS)
_LOG_SCALE = 1_000


def extract_features(facts_df: DataFrame, alerts_df: DataFrame) -> DataFrame:
    """Return the fraud label and point-in-time features for each fact with a timestamp.

    Historical features use only earlier facts of the same account. Facts without an account have
    no history. The level columns are log-scale buckets of:

    - ``size_level``: the amount relative to the account's typical amount.
    - ``pause_level``: the time gap since the account's previous transaction.
    - ``haste_level``: the account's typical gap relative to the current gap.
    - ``drain_level``: the amount relative to the prior balance.
    """
    log_amount = F.log1p(F.abs("amount"))
    labelled_df = with_fraud_label(
        facts_df.filter(F.isnotnull("transaction_at")), alerts_df
    ).select(
        "account_id",
        *TRANSACTION_ORDER_COLUMNS,
        "is_fraud",
        *_CATEGORICAL_COLUMNS,
        # Integer sums are order-independent, so scores never depend on partitioning.
        (log_amount * _LOG_SCALE).cast("int").alias("log_amount"),
        _log_bucket(log_amount - F.log1p(F.abs("balance_before")), -5, 1).alias(
            "drain_level"
        ),
    )

    def null_if_no_account(value: Column) -> Column:
        return F.when(F.isnotnull("account_id"), value)

    def mean(sum_col: str, count_col: str) -> Column:
        return F.try_divide(F.col(sum_col).cast("double"), count_col)

    event_seconds = F.expr(
        "bigint(transaction_at - TIMESTAMP_NTZ '2025-01-01 00:00:00')"
    )
    running_totals = {
        "facts": null_if_no_account(F.lit(1)),
        "amounts": null_if_no_account(F.isnotnull("log_amount").cast("int")),
        "log_amounts": null_if_no_account(F.col("log_amount")),
        "seconds": null_if_no_account(event_seconds.cast("decimal(12,0)")),
    }
    history_df = add_running_aggregates(
        labelled_df,
        ["account_id"],
        TRANSACTION_ORDER_COLUMNS,
        running_totals,
        {"last": null_if_no_account(event_seconds)},
    )
    log_amount_ratio = (
        F.col("log_amount") - mean("log_amounts", "amounts")
    ) / _LOG_SCALE
    log_gap = F.log1p(event_seconds - F.col("last"))
    # For evenly spaced transactions, the mean age is half the total time span.
    log_typical_gap = F.log1p(
        2 * (event_seconds - mean("seconds", "facts")) / (F.col("facts") + 1)
    )
    return history_df.select(
        *TRANSACTION_ORDER_COLUMNS,
        "is_fraud",
        *_CATEGORICAL_COLUMNS,
        F.hour("transaction_at").alias("hour"),
        _log_bucket(log_amount_ratio, -2, 4).alias("size_level"),
        _log_bucket(log_gap, 4, 8).alias("pause_level"),
        _log_bucket((log_typical_gap - log_gap) / 2, 0, 4).alias("haste_level"),
        "drain_level",
    )


def _log_bucket(log_value: Column, min_bucket: int, max_bucket: int) -> Column:
    bucket = F.rint(log_value).cast("int")
    return (
        F.when(bucket < min_bucket, min_bucket)
        .when(bucket > max_bucket, max_bucket)
        .otherwise(bucket)
    )


def _feature_expressions() -> dict[str, Column]:
    """Build categorical inputs for all features, plus an outflow-only slope per level column."""
    indicators = {name: F.col(name).cast("string") for name in _FEATURE_COLUMNS}
    slopes = {
        f"{name}_slope": F.when(is_outflow(), F.col(name)) for name in _LEVEL_COLUMNS
    }
    return {**indicators, **slopes, "outflow": is_outflow(), "night": F.col("hour") < 5}


def train(features_df: DataFrame, model_dir: str) -> None:
    """Fit a model on the output of ``extract_features`` and save it to a new directory.

    All features are discrete, so rows with the same features and label are aggregated into one
    weighted example. The data read per training iteration is then independent of the fact count.
    """
    counts_df = features_df.groupBy(*_FEATURE_COLUMNS, "is_fraud").count()
    examples_df = checkpoint(
        classifier.assemble_features(counts_df, _feature_expressions()).drop(
            *_FEATURE_COLUMNS
        )
    )
    classifier.train(examples_df, "is_fraud", F.col("count"), f"{model_dir}/model")


def score(features_df: DataFrame, model_dir: str) -> DataFrame:
    """Apply a saved model and return ``transaction_id``, ``is_fraud`` and ``risk_score``.

    The model is evaluated once per distinct feature combination.
    """
    facts_df = features_df.select(
        "transaction_id", "is_fraud", F.struct(*_FEATURE_COLUMNS).alias("traits")
    )
    distinct_features_df = (
        facts_df.select("traits").distinct().select("traits", "traits.*")
    )
    examples_df = classifier.assemble_features(
        distinct_features_df, _feature_expressions()
    ).select("traits", "features")
    scores_df = classifier.predict(f"{model_dir}/model", examples_df, "risk_score")
    return join_dimensions(facts_df, {"traits": scores_df}).drop("traits")


def backtest(
    facts_df: DataFrame, alerts_df: DataFrame, first_day: date, model_dir: str
) -> DataFrame:
    """Train on facts before ``first_day`` and score those on or after it.

    Writes the ``model`` and the ``scores`` and ``quality`` tables under ``model_dir``.
    """
    features_df = store(extract_features(facts_df, alerts_df)).rows
    is_training = F.to_date("transaction_at") < first_day
    train(features_df.filter(is_training), model_dir)
    spark = facts_df.sparkSession
    scores_df = score(features_df.filter(~is_training), model_dir)
    saved_scores_df = Table(spark, f"{model_dir}/scores").replace(scores_df)
    metrics_df = classifier.evaluate_predictions(
        saved_scores_df, "is_fraud", "risk_score"
    )
    Table(spark, f"{model_dir}/quality").replace(metrics_df)
    return saved_scores_df
