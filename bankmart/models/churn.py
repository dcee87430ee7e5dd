"""Customer churn prediction."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.models import classifier
from bankmart.runtime import checkpoint, run_in_parallel, union_all
from bankmart.sources.tables import Table

_CATEGORICAL_FEATURES = (
    "geography",
    "gender",
    "num_of_products",
    "has_cr_card",
    "is_active_member",
    "balance_segment",
)
# (centre, scale) for each numeric feature. Missing values are imputed with the centre.
_NUMERIC_FEATURE_SCALING = {
    "age": (40, 12),
    "credit_score": (650, 100),
    "tenure": (5, 4),
    "estimated_salary": (100_000, 60_000),
}
# Clip scaled features to this magnitude so that a placeholder value cannot dominate.
_SCALED_FEATURE_LIMIT = 3.0


def _build_features() -> dict[str, Column]:
    def scale_and_clip(name: str, centre: int, scale: int) -> Column:
        scaled = F.zeroifnull((F.col(name).cast("double") - centre) / scale)
        return F.greatest(
            F.least(scaled, F.lit(_SCALED_FEATURE_LIMIT)), F.lit(-_SCALED_FEATURE_LIMIT)
        )

    numeric_features = {
        name: scale_and_clip(name, *scaling)
        for name, scaling in _NUMERIC_FEATURE_SCALING.items()
    }
    categorical_features = {
        name: F.col(name).cast("string") for name in _CATEGORICAL_FEATURES
    }
    return {
        **numeric_features,
        "age_squared": numeric_features["age"] ** 2,
        **categorical_features,
    }


def train_and_score(
    churn_df: DataFrame, model_dir: str, num_folds: int = 2, seed: int = 7
) -> DataFrame:
    """Train churn models and return each customer's ``exited`` and out-of-fold ``churn_probability``.

    Labelled customers are hashed into folds using ``seed``, and each fold is scored by a model
    trained on the others. A final model trained on all folds scores the unlabelled customers. That
    ``model`` and a ``quality`` table of held-out metrics are saved in the new directory ``model_dir``.
    """
    is_labelled = F.isnotnull("exited")
    fold = F.when(
        is_labelled, F.pmod(F.xxhash64(F.lit(seed), "customer_id"), num_folds)
    ).otherwise(num_folds)
    examples = checkpoint(
        classifier.assemble_features(churn_df, _build_features()).select(
            "customer_id", "exited", "features", fold.alias("fold")
        )
    )

    def score_fold(fold_index: int) -> DataFrame:
        in_fold = F.col("fold") == fold_index
        path = (
            f"{model_dir}/model"
            if fold_index == num_folds
            else f"{model_dir}/folds/{fold_index}"
        )
        classifier.train(
            examples.filter(is_labelled & ~in_fold), "exited", F.lit(1), path
        )
        return classifier.predict(
            path, examples.filter(in_fold).drop("fold"), "churn_probability"
        )

    spark = churn_df.sparkSession
    scored_df = union_all(
        run_in_parallel(spark, [partial(score_fold, n) for n in range(num_folds + 1)])
    )
    metrics_df = classifier.evaluate_predictions(
        scored_df, "exited", "churn_probability"
    )
    Table(spark, f"{model_dir}/quality").replace(metrics_df)
    return scored_df


def score(churn_df: DataFrame, model_dir: str) -> DataFrame:
    """Return ``customer_id`` and ``churn_probability`` for new customers using a saved model."""
    examples = classifier.assemble_features(churn_df, _build_features()).select(
        "customer_id", "features"
    )
    return classifier.predict(f"{model_dir}/model", examples, "churn_probability")
