"""Top-down forecast of daily transaction volume per branch.

Branch-level daily volumes are too noisy to model individually. A single Poisson regression fits
the bank-wide trend and the day-of-week and day-of-month (payday) seasonality, and the forecast is
allocated by each branch's recent share. All history is used, with exponentially decaying weights.
"""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions.dates import month_start
from bankmart.runtime import checkpoint

PATTERN_HALF_LIFE_DAYS = 3 * 365
SHARE_HALF_LIFE_DAYS = 120
# The trend saturates over this many years so that outlier dates cannot cause an overflow.
TREND_YEARS = 10
# Small relative to one day's share of a month, so it resolves collinearity without damping
# seasonality.
RIDGE_PENALTY = 0.002


def forecast_branch_volumes(
    facts_df: DataFrame, branches_df: DataFrame, first_day: date, horizon_days: int = 28
) -> DataFrame:
    """Return forecast and actual volumes from ``first_day``, training only on earlier facts."""
    daily_df = checkpoint(
        facts_df.groupBy("branch_id", F.col("transaction_date").alias("day"))
        .agg(F.count("*").alias("volume"))
        .join(branches_df.select("branch_id"), "branch_id")
    )
    history_df = daily_df.filter(F.col("day") < first_day)
    last_observed_day = history_df.agg(F.max("day")).first()[0]
    age_days = F.datediff(F.lit(last_observed_day).cast("date"), "day")
    weighted_volume = F.sum(
        F.col("volume") * F.pow(0.5, age_days / SHARE_HALF_LIFE_DAYS)
    )
    bank_volume = history_df.agg(weighted_volume).first()[0]
    last_day = first_day + timedelta(horizon_days - 1)
    branch_shares_df = (
        history_df.groupBy("branch_id")
        .agg((weighted_volume / F.lit(bank_volume)).alias("share"))
        .withColumn("day", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))))
    )
    if last_observed_day is None:
        forecast_df = branch_shares_df.withColumn("prediction", F.lit(0.0))
    else:
        bank_forecast_df = _forecast_bank_volume(
            history_df, last_observed_day, first_day, last_day
        )
        forecast_df = branch_shares_df.join(bank_forecast_df, "day")
    return forecast_df.join(daily_df, ["branch_id", "day"], "left").select(
        "branch_id",
        F.col("day").alias("forecast_date"),
        F.zeroifnull("volume").alias("actual_volume"),
        (F.col("share") * F.col("prediction")).alias("forecast_volume"),
    )


def _forecast_bank_volume(
    history_df: DataFrame, last_observed_day: date, first_day: date, last_day: date
) -> DataFrame:
    """Return the bank-wide volume ``prediction`` for each forecast ``day``.

    Days without facts are filled with zero volume. Months without facts are treated as missing.
    """

    def one_hot_sql(index_expr: str, size: int) -> str:
        return f"transform(sequence(1, {size}), slot -> double(slot = {index_expr}))"

    age_days = F.datediff(F.lit(last_observed_day), "day")
    trend = F.array(-TREND_YEARS * F.tanh(age_days / (365 * TREND_YEARS)))
    seasonality = [
        F.expr(one_hot_sql("dayofweek(day)", 7)),
        F.expr(one_hot_sql("dayofmonth(day)", 31)),
    ]
    features = array_to_vector(F.concat(trend, *seasonality)).alias("features")
    training_df = checkpoint(
        history_df.select(month_start("day").alias("month"))
        .distinct()
        .select(F.explode(F.sequence("month", F.last_day("month"))).alias("day"))
        .filter(age_days >= 0)
        .join(
            history_df.groupBy("day").agg(F.sum("volume").alias("volume")),
            "day",
            "left",
        )
        .select(
            F.zeroifnull("volume").alias("label"),
            F.pow(0.5, age_days / PATTERN_HALF_LIFE_DAYS).alias("weight"),
            features,
        )
    )
    regression = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", regParam=RIDGE_PENALTY, tol=1e-3
    )
    forecast_day = F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")
    horizon_df = (
        history_df.sparkSession.range(1, numPartitions=1)
        .select(forecast_day)
        .select("day", features)
    )
    return regression.fit(training_df).transform(horizon_df).select("day", "prediction")
