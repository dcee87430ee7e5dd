"""Exact percentiles and exact-size stratified samples for groups too large for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.operators.joins import join_dimensions
from bankmart.operators.ordering import add_running_aggregates
from bankmart.runtime import checkpoint


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute ``value_count`` and the named percentiles of each group's non-null values.

    Uses the nearest-rank method: percentile p of n ascending values is the value at rank
    ceil(p*n/100). Only distinct values are sorted and, unlike with Spark's ``percentile``, no task
    holds a whole group.
    """
    # The extra grouping set puts each group's size in a row that sorts before its values.
    counts_df = (
        df.filter(F.isnotnull(value_column))
        .groupingSets([[*keys, value_column], keys], *keys, value_column)
        .agg(F.count("*").alias("_count"))
    )
    is_size_row = F.isnull(value_column)
    count = F.col("_count")
    cumulative_df = add_running_aggregates(
        counts_df,
        keys,
        [F.asc_nulls_first(value_column)],
        totals={"_below": F.when(~is_size_row, count)},
        latest={"_size": F.when(is_size_row, count)},
    ).filter(~is_size_row)

    def percentile(percent: int) -> Column:
        reaches_rank = (F.col("_below") + count) * 100 >= F.col("_size") * percent
        return F.min(F.when(reaches_rank, F.col(value_column)))

    return cumulative_df.groupBy(*keys).agg(
        F.max("_size").alias("value_count"),
        *[percentile(percent).alias(name) for name, percent in percentiles.items()],
    )


def sample_strata(
    df: DataFrame,
    strata: Sequence[str],
    unique_id: str,
    quota: Callable[[Column], Column],
    seed: int,
    num_bins: int = 4_096,
) -> DataFrame:
    """Sample exactly ``quota(size)`` rows per stratum and add ``stratum_size`` and ``quota``.

    Each row's ID is hashed with the seed and binned, and rows are selected in bin and hash order.
    Cumulative bin counts identify the cutoff bin in which a stratum reaches its quota. Lower bins
    are selected in full, so only the cutoff bin has to be ranked.
    """
    row_hash = F.xxhash64(F.lit(seed), unique_id)
    hashed_df = checkpoint(df).withColumns(
        {
            "_stratum": F.struct(*strata),
            "_ticket": row_hash,
            "_bin": F.pmod(row_hash, F.lit(num_bins)),
        }
    )
    running_window = Window.partitionBy(*strata).orderBy("_bin")
    stratum_size = F.sum("count").over(Window.partitionBy(*strata))
    remaining_quota = (
        F.col("quota") - F.sum("count").over(running_window) + F.col("count")
    )
    cutoffs_df = (
        hashed_df.groupBy(*strata, "_bin")
        .count()
        .withColumn("stratum_size", stratum_size)
        .withColumn("quota", quota(F.col("stratum_size")))
        .withColumn("_places", remaining_quota)
        .filter(F.col("_places").between(1, F.col("count")))
        .select(
            F.struct(*strata).alias("_stratum"),
            F.col("_bin").alias("_last_bin"),
            "_places",
            "stratum_size",
            "quota",
        )
    )
    joined_df = join_dimensions(
        hashed_df, {"_stratum": checkpoint(cutoffs_df)}, "inner"
    )
    rank = F.row_number().over(
        Window.partitionBy("_stratum", "_bin").orderBy("_ticket", unique_id)
    )
    cutoff_sample_df = (
        joined_df.filter("_bin = _last_bin")
        .withColumn("_rank", rank)
        .filter("_rank <= _places")
    )
    columns = [*df.columns, "stratum_size", "quota"]
    return (
        joined_df.filter("_bin < _last_bin")
        .select(columns)
        .union(cutoff_sample_df.select(columns))
    )
