"""Approximate aggregations using bounded-size, mergeable sketches to avoid shuffling raw values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions.dates import month_start
from bankmart.operators.joins import join_dimensions
from bankmart.schemas import MONEY

# 2**15 registers take 32 KB at most and give a standard error of about 0.6%.
CUSTOMER_SKETCH_BITS = 15

# A KLL sketch of this size retains about 24,000 values and has a rank error of about 0.04%.
QUANTILE_SKETCH_SIZE = 8_192
QUANTILES = {"p50_amount": 0.5, "p95_amount": 0.95, "p99_amount": 0.99}

HEAVY_HITTER_COLUMNS = ("account_id", "device_id", "ip_address", "merchant_id")


def build_customer_sketches(facts: DataFrame, branches: DataFrame) -> DataFrame:
    """Build a HyperLogLog customer sketch and an exact transaction count per region and month."""
    transactions = facts.select(
        "branch_id", "customer_id", month_start("transaction_date").alias("month_start")
    ).dropna()
    return (
        join_dimensions(
            transactions, {"branch_id": branches.select("branch_id", "region")}, "inner"
        )
        .groupBy("region", "month_start")
        .agg(
            F.count("*").alias("transaction_volume"),
            F.hll_sketch_agg("customer_id", CUSTOMER_SKETCH_BITS).alias("customers"),
        )
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per region by month, by year and overall (``ALL``)."""
    date_string = F.col("month_start").cast("string")
    periods = F.array(
        F.substring(date_string, 1, 7), F.substring(date_string, 1, 4), F.lit("ALL")
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("region", "period")
        .agg(
            F.sum("transaction_volume").alias("transaction_volume"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "active_customers"
            ),
        )
    )


def estimate_amount_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 amounts per channel and month; each is an observed value.

    The sketches store integer cents, so every amount fits without loss of precision.
    """
    cents_sketch = F.kll_sketch_agg_bigint(
        (F.col("amount") * 100).cast("long"), QUANTILE_SKETCH_SIZE
    )
    estimates = F.kll_sketch_get_quantile_bigint(
        cents_sketch, F.lit(list(QUANTILES.values()))
    )
    quantile_columns = {
        name: (F.get("cents", index).cast("decimal(18)") / 100).cast(MONEY)
        for index, name in enumerate(QUANTILES)
    }
    return (
        facts.dropna(subset=["amount", "transaction_date"])
        .groupBy("channel_id", month_start("transaction_date").alias("month_start"))
        .agg(F.count("*").alias("transaction_volume"), estimates.alias("cents"))
        .withColumns(quantile_columns)
        .drop("cents")
    )


def find_heavy_hitters(feed: DataFrame, top_k: int = 1_000) -> DataFrame:
    """Find the feed's most frequent accounts, devices, IP addresses and merchants in one pass.

    With a threshold of ``row count / top_k``, every value that reaches twice the threshold is
    reported, none below the threshold is, and the count error is less than half the threshold.
    """
    # A frequent-items sketch with k counters has a maximum error of 3.5/k times the row count.
    num_counters = 8 * top_k
    sketches = [
        F.expr(f"approx_top_k({name}, {top_k}, {num_counters})").alias(name)
        for name in HEAVY_HITTER_COLUMNS
    ]
    return (
        feed.agg(F.count("*").alias("total_lines"), *sketches)
        .unpivot("total_lines", list(HEAVY_HITTER_COLUMNS), "column_name", "frequent")
        .select("column_name", F.inline("frequent"), "total_lines")
        .toDF("column_name", "item_value", "estimated_lines", "total_lines")
        .filter(F.isnotnull("item_value"))
        .filter(F.col("estimated_lines") * top_k >= F.col("total_lines") * 1.5)
    )
