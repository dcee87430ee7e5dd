"""Cluster customers by transaction behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions.money import is_outflow, is_successful, ratio
from bankmart.operators.joins import join_dimensions
from bankmart.runtime import checkpoint

FEATURE_COLUMNS = ("log_count", "log_mean_amount", "digital_share", "outflow_share")


def build_behaviour_features(
    facts: DataFrame, customers: DataFrame, channels: DataFrame
) -> DataFrame:
    """Compute ``FEATURE_COLUMNS`` per known customer from successful, positive-amount transactions."""
    transactions = facts.filter(is_successful() & (F.col("amount") > 0)).select(
        "customer_id", "channel_id", "amount", is_outflow().alias("is_outflow")
    )
    count = F.count("*")
    return (
        join_dimensions(
            transactions, {"channel_id": channels.select("channel_id", "is_digital")}
        )
        .groupBy("customer_id")
        .agg(
            F.log(count).alias("log_count"),
            F.log(ratio(F.sum("amount"), count)).alias("log_mean_amount"),
            ratio(F.count_if("is_digital"), count).alias("digital_share"),
            ratio(F.count_if("is_outflow"), count).alias("outflow_share"),
        )
        .join(customers.select("customer_id"), "customer_id")
    )


def assign_clusters(
    features_df: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Add ``cluster_no`` using k-means on features standardised to zero mean and unit variance."""
    features_df = checkpoint(features_df)
    count, *feature_stats = features_df.agg(
        F.count("*"),
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURE_COLUMNS]
    ).first()
    if count < 2:
        return features_df.withColumn("cluster_no", F.lit(0))
    standardised = [
        (F.col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats)
    ]
    vectors_df = features_df.withColumn(
        "features", array_to_vector(F.array(standardised))
    )
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=40, tol=0.01, predictionCol="cluster_no"
    )
    return k_means.fit(vectors_df).transform(vectors_df).drop("features")


def compute_centroids(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's customer count and feature means, in their original units."""
    means = [F.avg(name).alias(name) for name in FEATURE_COLUMNS]
    return clustered_df.groupBy("cluster_no").agg(
        F.count("*").alias("customers"), *means
    )
