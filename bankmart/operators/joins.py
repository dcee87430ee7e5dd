"""Row-level dimension joins that handle large dimensions and skewed join keys."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.runtime import (
    ScratchSpace,
    checkpoint,
    run_in_parallel,
    get_shuffle_partitions,
    store,
)

BROADCAST_LIMIT_BYTES = 64 * 2**20

SKEW_SAMPLE_FRACTION = 0.01
# Hot keys are salted into buckets that each hold a quarter of an average task's rows.
SPLITS_PER_TASK = 4


def join_dimensions(
    df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    how: str = "left",
    broadcast_limit: int | None = None,
    keys_like: DataFrame | None = None,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Join ``df`` to each of ``dimensions``, a mapping from join key to dimension DataFrame.

    ``how`` is ``left`` or ``inner``. Each dimension is materialized once, in ``scratch`` if given,
    and its size is measured during the write. Dimensions up to ``broadcast_limit`` bytes are
    broadcast; larger ones use a shuffle join with hot keys salted. Detecting hot keys takes an
    extra scan of ``df``. If that is expensive, pass a DataFrame with a similar key distribution as
    ``keys_like`` to scan instead.
    """
    scratch = scratch or ScratchSpace()
    write_tasks = [
        partial(scratch.store, dim_df, size=estimate_size_bytes(dim_df))
        for dim_df in dimensions.values()
    ]
    stored_dims = run_in_parallel(df.sparkSession, write_tasks)
    sized_dims = {
        join_key: (dim.rows, dim.figures["size"])
        for join_key, dim in zip(dimensions, stored_dims)
    }
    return join_sized_dimensions(df, sized_dims, how, broadcast_limit, keys_like)


def join_sized_dimensions(
    df: DataFrame,
    dimensions: Mapping[str, tuple[DataFrame, int]],
    how: str = "left",
    broadcast_limit: int | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join already materialized dimensions, as in ``join_dimensions``.

    Each dimension is paired with a measured upper bound on its ``estimate_size_bytes``.
    """
    limit_bytes = BROADCAST_LIMIT_BYTES if broadcast_limit is None else broadcast_limit
    shuffle_keys = [
        join_key
        for join_key, (_, size_bytes) in dimensions.items()
        if size_bytes > limit_bytes
    ]
    hot_keys = (
        _find_hot_keys(df if keys_like is None else keys_like, shuffle_keys)
        if shuffle_keys
        else {}
    )
    for join_key, (dim_df, _) in dimensions.items():
        if join_key in shuffle_keys:
            df = _salted_join(df, dim_df, join_key, how, hot_keys[join_key])
        else:
            df = df.join(F.broadcast(dim_df), join_key, how)
    return df


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate estimating in-memory size as string length plus 8 bytes per field and row.

    File sizes and optimizer estimates are unreliable because compression ratios are unbounded.
    """
    row_text = F.concat_ws("", *[F.col(name).cast("string") for name in df.columns])
    return F.zeroifnull(F.sum(F.octet_length(row_text) + 8 * (len(df.columns) + 1)))


def _find_hot_keys(df: DataFrame, columns: list[str]) -> dict[str, DataFrame]:
    """Return each column's skewed values, including null, with their salt bucket counts.

    Each hot key fills more than one bucket, so there are fewer than ``SPLITS_PER_TASK`` per shuffle
    partition, few enough to broadcast. Sampling only affects performance: the join result is exact
    regardless of which keys are detected.
    """
    with store(df.select(columns).sample(SKEW_SAMPLE_FRACTION, seed=0)) as sample:
        rows_per_bucket = max(
            sample.count / get_shuffle_partitions(df.sparkSession) / SPLITS_PER_TASK, 1
        )

        def find_column_hot_keys(column: str) -> DataFrame:
            num_buckets = F.ceil(F.count("*") / rows_per_bucket).alias("_ways")
            bucket_counts_df = sample.rows.groupBy(F.col(column).alias("_hot_key")).agg(
                num_buckets
            )
            return checkpoint(bucket_counts_df.filter("_ways > 1"))

        return {column: find_column_hot_keys(column) for column in columns}


def _salted_join(
    df: DataFrame, dim_df: DataFrame, join_key: str, how: str, hot_keys_df: DataFrame
) -> DataFrame:
    def add_bucket_counts(input_df: DataFrame) -> DataFrame:
        return input_df.join(
            F.broadcast(hot_keys_df),
            F.col(join_key).eqNullSafe(F.col("_hot_key")),
            "left",
        )

    num_buckets = F.coalesce("_ways", F.lit(1))
    # The salt is deterministic, so task retries reproduce it. Including the partition ID spreads
    # even exact duplicate rows across buckets.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), num_buckets)
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    salted_df = add_bucket_counts(df).select(*df.columns, salt.alias("_salt"))
    replicated_dim_df = add_bucket_counts(dim_df).select(
        *dim_df.columns, all_salts.alias("_salt")
    )
    # Force a sort-merge join so the optimizer cannot broadcast a large dimension it underestimates.
    return salted_df.join(
        replicated_dim_df.hint("merge"), [join_key, "_salt"], how
    ).drop("_salt")
