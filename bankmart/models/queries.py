"""Named queries for the models. Each retrains and writes any artifacts to a scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bankmart.models import anomalies, behaviour, churn, forecast, fraud, products
from bankmart.runtime import create_scratch_path
from bankmart.sources.tables import Table
from bankmart.warehouse import Warehouse

FIRST_SCORED_DAY = date(2025, 1, 1)
FIRST_FORECAST_DAY = date(2025, 12, 4)


def churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict an out-of-sample churn probability for each customer."""
    return churn.train_and_score(
        Warehouse(spark, folder).churn, create_scratch_path(spark, "churn")
    )


def fraud_prediction(
    spark: SparkSession, folder: str, first_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Score fraud risk for transactions from a cutoff date onwards, training on earlier ones."""
    warehouse = Warehouse(spark, folder)
    model_dir = create_scratch_path(spark, "fraud")
    return fraud.backtest(warehouse.movements, warehouse.alerts, first_day, model_dir)


def customer_behaviour_clusters(
    spark: SparkSession, folder: str, store_in: str = ""
) -> DataFrame:
    """Assign customers to five clusters by activity, amount, digital use and cash flow direction."""
    warehouse = Warehouse(spark, folder)
    features_df = behaviour.build_behaviour_features(
        warehouse.movements, warehouse.customers, warehouse.channels
    )
    clustered_df = behaviour.assign_clusters(features_df)
    Table(spark, store_in or create_scratch_path(spark, "centres")).replace(
        behaviour.compute_centroids(clustered_df)
    )
    return clustered_df


def branch_volume_forecast(
    spark: SparkSession, folder: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Return forecast and actual daily volumes per branch over a four-week horizon."""
    warehouse = Warehouse(spark, folder)
    return forecast.forecast_branch_volumes(
        warehouse.amounts, warehouse.branches, first_day
    )


def next_product_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend three products per customer and backtest against their latest product."""
    warehouse = Warehouse(spark, folder)
    return products.backtest(warehouse.accounts, warehouse.customers)


def feed_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return an anomaly score and explanation for each feed transaction."""
    return anomalies.scores(Warehouse(spark, folder).feed)
