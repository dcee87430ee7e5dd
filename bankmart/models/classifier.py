"""Binary classifier for any mix of numeric, categorical and null features.

Uses MLlib logistic regression with feature hashing. Hashing avoids a pass to build a vocabulary,
and categories not seen during training carry no weight.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.money import ratio

NUM_HASH_FEATURES = 2_048
# Scores are rounded to this many decimals during evaluation; equal values count as ties.
SCORE_DECIMALS = 5


def assemble_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add a hashed ``features`` vector, treating strings and booleans as categorical."""
    input_cols = {f"_{name}": expr for name, expr in features.items()}
    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES, inputCols=list(input_cols), outputCol="features"
    )
    return hasher.transform(df.withColumns(input_cols)).drop(*input_cols)


def train(examples_df: DataFrame, label_col: str, weight: Column, path: str) -> None:
    """Fit a model on ``features`` and a boolean label, then save it. Training is deterministic.

    L2 regularization applies a standard normal prior to the coefficients, so its effect shrinks
    with more data. A pseudo-example of weight 0.5 per class allows fitting when a class is missing.
    """
    prior_df = examples_df.sparkSession.range(2, numPartitions=1).select(
        array_to_vector(F.array_repeat(F.lit(0.0), NUM_HASH_FEATURES)),
        F.col("id"),
        F.lit(0.5),
    )
    observed_df = examples_df.select(
        "features", F.col(label_col).cast("double"), weight.cast("double")
    )
    training_df = observed_df.union(prior_df).toDF("features", "label", "weight")
    regression = LogisticRegression(
        weightCol="weight",
        regParam=1 / training_df.agg(F.sum("weight")).first()[0],
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    regression.fit(training_df).save(path)


def predict(path: str, df: DataFrame, output_col: str) -> DataFrame:
    """Add a saved model's positive-class probability as ``output_col`` and drop ``features``."""
    model = LogisticRegressionModel.load(path)
    passthrough_cols = [column for column in df.columns if column != "features"]
    return model.transform(df).select(
        *passthrough_cols, vector_to_array(F.col("probability"))[1].alias(output_col)
    )


def evaluate_predictions(
    scored_df: DataFrame, label_col: str, score_col: str
) -> DataFrame:
    """Return one row of metrics for labelled rows: count, observed and predicted rates, ROC AUC."""
    # Rounding leaves at most 100,001 distinct scores, few enough to sort in a single partition.
    score_counts_df = (
        scored_df.filter(F.isnotnull(label_col))
        .groupBy(F.round(score_col, SCORE_DECIMALS).alias("level"))
        .agg(
            F.count_if(label_col).alias("yes"),
            F.count_if(~F.col(label_col)).alias("no"),
        )
    )
    positives, negatives = F.col("yes"), F.col("no")
    negatives_below = F.sum(negatives).over(Window.orderBy("level")) - negatives / 2
    return score_counts_df.withColumn("outranked", negatives_below).agg(
        F.zeroifnull(F.sum(positives + negatives)).alias("labelled_rows"),
        ratio(F.sum(positives), F.sum(positives + negatives)).alias("observed_rate"),
        ratio(
            F.sum(F.col("level") * (positives + negatives)),
            F.sum(positives + negatives),
        ).alias("predicted_rate"),
        ratio(
            ratio(F.sum(positives * F.col("outranked")), F.sum(positives)),
            F.sum(negatives),
        ).alias("roc_area"),
    )
