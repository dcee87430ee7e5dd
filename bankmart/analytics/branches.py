"""Branch growth metrics and top-customer rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.dates import month_index, month_start
from bankmart.functions.money import growth_percentage, sum_money, ratio
from bankmart.runtime import checkpoint
from bankmart.schemas import MONEY_TOTAL


def rank_top_customers(
    facts: DataFrame, customers: DataFrame, branches: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top customers by value per branch and year, with their share of the branch total.

    Spark applies the rank limit before the shuffle, which avoids a full sort of a skewed branch.
    """
    group_keys = ["branch_id", "year"]
    customer_totals = checkpoint(
        facts.dropna(subset=["amount", "transaction_date"])
        .groupBy("branch_id", F.year("transaction_date").alias("year"), "customer_id")
        .agg(
            F.count("*").alias("transaction_volume"),
            sum_money("amount").alias("total_value"),
        )
        .join(customers.select("customer_id", "segment"), "customer_id")
    )
    branch_totals = (
        customer_totals.groupBy(group_keys)
        .agg(F.sum("total_value").alias("branch_value"))
        .join(branches.select("branch_id"), "branch_id")
    )
    rank_window = Window.partitionBy(group_keys).orderBy(
        F.desc("total_value"), "customer_id"
    )
    return (
        customer_totals.withColumn("customer_rank", F.row_number().over(rank_window))
        .filter(F.col("customer_rank") <= top_n)
        .join(branch_totals, group_keys)
        .select(
            *group_keys,
            "customer_rank",
            "customer_id",
            "segment",
            "transaction_volume",
            "total_value",
            ratio(F.col("total_value"), F.col("branch_value")).alias("value_share"),
        )
    )


def compute_year_over_year(facts: DataFrame, branches: DataFrame) -> DataFrame:
    """Compute monthly branch value, year-to-date total, year-over-year growth and regional rank."""
    monthly_totals = (
        facts.dropna(subset=["amount", "transaction_date"])
        .groupBy("branch_id", month_start("transaction_date").alias("month_start"))
        .agg(sum_money("amount").alias("total_value"))
        .join(branches.select("branch_id", "region"), "branch_id")
    )
    value = F.col("total_value")
    ytd_window = Window.partitionBy("branch_id", F.year("month_start")).orderBy(
        "month_start"
    )
    branch_window = Window.partitionBy("branch_id").orderBy(month_index("month_start"))
    region_window = Window.partitionBy("region", "month_start").orderBy(value.desc())
    monthly_metrics = monthly_totals.select(
        "branch_id",
        "month_start",
        "region",
        value,
        F.sum(value).over(ytd_window).cast(MONEY_TOTAL).alias("year_to_date_value"),
        F.max(value)
        .over(branch_window.rangeBetween(-12, -12))
        .alias("prior_year_value"),
    )
    return monthly_metrics.withColumns(
        {
            "growth_percentage": growth_percentage(value, F.col("prior_year_value")),
            "region_rank": F.rank().over(region_window),
        }
    )
