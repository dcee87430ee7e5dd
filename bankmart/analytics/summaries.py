"""Exact aggregations over the full fact table: the transaction cube and amount percentiles."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions.money import sum_money
from bankmart.operators.joins import join_dimensions
from bankmart.operators.selection import exact_percentiles

# The bit that each cube dimension sets in the ``grouping_level`` bitmask when it is rolled up.
LEVEL_WEIGHTS = {"year": 8, "region": 4, "segment": 2, "channel_category": 1}


def build_transaction_cube(
    facts: DataFrame, branches: DataFrame, customers: DataFrame, channels: DataFrame
) -> DataFrame:
    """Aggregate volume, value and exact distinct customers over the cube's 16 grouping sets.

    Each customer has one segment, so distinct counts are additive across segments. Only the other
    three dimensions are expanded per customer, which halves the largest shuffle.
    """
    dimensions = {
        "branch_id": branches.select("branch_id", "region"),
        "channel_id": channels.select("channel_id", "channel_category"),
    }
    year = F.year("transaction_date").alias("year")
    cube_keys = ["year", "region", "channel_category"]
    customer_totals = (
        join_dimensions(
            facts.select("customer_id", *dimensions, year, "amount"), dimensions
        )
        .groupBy("customer_id", *cube_keys)
        .agg(F.count("*").alias("volume"), F.sum("amount").alias("value"))
        .join(customers.select("customer_id", "segment"), "customer_id", "left")
    )
    grouping_sets = [
        ["segment", *subset]
        for size in range(4)
        for subset in combinations(cube_keys, size)
    ]
    segment_totals = customer_totals.groupingSets(
        grouping_sets, "segment", *cube_keys
    ).agg(
        sum(F.grouping(key) * LEVEL_WEIGHTS[key] for key in cube_keys).alias("level"),
        F.sum("volume").alias("volume"),
        F.sum("value").alias("value"),
        F.count_distinct("customer_id").alias("customers"),
    )
    group_keys = ["level", *cube_keys]
    grouping_level = F.col("level") + F.grouping("segment") * LEVEL_WEIGHTS["segment"]
    cube = segment_totals.groupingSets(
        [[*group_keys, "segment"], group_keys], *group_keys, "segment"
    ).agg(
        grouping_level.alias("grouping_level"),
        F.sum("volume").alias("transaction_volume"),
        sum_money("value").alias("total_value"),
        F.sum("customers").alias("customers"),
    )
    return cube.select(
        "grouping_level",
        *LEVEL_WEIGHTS,
        "transaction_volume",
        "total_value",
        "customers"
    )


def compute_segment_percentiles(
    facts: DataFrame, customers: DataFrame, fact_keys: DataFrame | None = None
) -> DataFrame:
    """Compute the exact median, p90, p99 and maximum amount by segment and transaction type."""
    amounts = join_dimensions(
        facts.select("customer_id", "transaction_type", "amount"),
        {"customer_id": customers.select("customer_id", "segment")},
        "inner",
        keys_like=fact_keys,
    )
    percentiles = {
        "median_amount": 50,
        "p90_amount": 90,
        "p99_amount": 99,
        "max_amount": 100,
    }
    segment_stats = exact_percentiles(
        amounts, ["segment", "transaction_type"], "amount", percentiles
    )
    return segment_stats.withColumnRenamed("value_count", "transaction_volume")
