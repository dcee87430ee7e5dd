"""Skew-resistant window operations that never send a whole table or key to a single task.

``Window.partitionBy(key)`` sends every row of a key to the same task, which creates a straggler
when one account holds a third of the table. Most of these operators sort by the key *and* the
ordering columns instead. Range partitioning then produces evenly sized partitions, splitting hot
keys across them, and only a small amount of aggregate state is carried between partitions.

``order_by`` must break all ties among rows whose results could differ.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate as running_sums

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bankmart.runtime import checkpoint, get_shuffle_partitions

SortOrder = Sequence[Column | str]

_PARTITION_ID_COLUMN = "_slice"
_SEQUENCE_COLUMN = "_tick"


def _range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort rows and add a partition ID and a sequence number that increments within a partition.

    Every job resamples the range boundaries, so the result must be checkpointed to stay stable.
    """
    position_columns = {
        _PARTITION_ID_COLUMN: F.spark_partition_id(),
        _SEQUENCE_COLUMN: F.monotonically_increasing_id(),
    }
    return checkpoint(df.orderBy(*order_by).withColumns(position_columns))


def add_row_numbers(
    df: DataFrame, order_by: SortOrder, output_column: str
) -> DataFrame:
    """Sort ``df`` and add consecutive 1-based row numbers as ``output_column`` in one shuffle."""
    sorted_df = _range_partition_and_sort(df, order_by)
    partition_stats = sorted(
        sorted_df.groupBy(_PARTITION_ID_COLUMN)
        .agg(F.min(_SEQUENCE_COLUMN), F.count("*"))
        .collect()
    )
    first_row_numbers = running_sums(
        (size for _, _, size in partition_stats), initial=1
    )
    offsets = {
        index: first - min_seq
        for (index, min_seq, _), first in zip(partition_stats, first_row_numbers)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    row_number = F.col(_SEQUENCE_COLUMN) + F.get(
        F.expr(f"array({offsets_sql})"), _PARTITION_ID_COLUMN
    )
    return sorted_df.withColumn(output_column, row_number).drop(
        _PARTITION_ID_COLUMN, _SEQUENCE_COLUMN
    )


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    totals: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over all *preceding* rows with the same ``keys``; null keys form a group.

    Each expression in ``totals`` is summed, defaulting to 0. Each expression in ``latest`` yields
    its most recent non-null value.
    """
    totals, latest = totals or {}, latest or {}
    sorted_df = _range_partition_and_sort(
        df.withColumns({**totals, **latest}), [*keys, *order_by]
    )

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            **{name: F.sum(name).over(preceding_window) for name in totals},
            **{
                name: F.last(name, ignorenulls=True).over(preceding_window)
                for name in latest
            },
        }

    partial_aggs_df = sorted_df.groupBy(_PARTITION_ID_COLUMN, *keys).agg(
        *[F.sum(name).alias(name) for name in totals],
        *[
            F.max_by(name, F.when(F.isnotnull(name), F.col(_SEQUENCE_COLUMN))).alias(
                name
            )
            for name in latest
        ],
    )
    key_window = Window.partitionBy(*keys).orderBy(_PARTITION_ID_COLUMN)
    preceding_aggs = F.struct(
        [value.alias(name) for name, value in aggregate_preceding(key_window).items()]
    )
    join_key = F.struct(_PARTITION_ID_COLUMN, *keys)
    # Only a partition's first key can start in an earlier one, so at most one row per partition.
    carryover_df = partial_aggs_df.select(
        join_key.alias("_piece"),
        F.when(F.row_number().over(key_window) > 1, preceding_aggs).alias("_carried"),
    ).filter(F.isnotnull("_carried"))

    local_window = Window.partitionBy(_PARTITION_ID_COLUMN, *keys).orderBy(
        _SEQUENCE_COLUMN
    )
    carryover = F.col("_carried")
    return (
        sorted_df.repartitionById(
            get_shuffle_partitions(df.sparkSession), _PARTITION_ID_COLUMN
        )
        .withColumns(aggregate_preceding(local_window))
        .join(F.broadcast(carryover_df), join_key == F.col("_piece"), "left")
        .withColumns(
            {
                name: F.zeroifnull(name) + F.zeroifnull(carryover[name])
                for name in totals
            }
        )
        .withColumns({name: F.coalesce(name, carryover[name]) for name in latest})
        .drop(_PARTITION_ID_COLUMN, _SEQUENCE_COLUMN, "_piece", "_carried")
    )


def add_lookback_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    lookback_rows: int,
    measures: Callable[[WindowSpec], Mapping[str, Column]],
    block_rows: int = 4_096,
) -> DataFrame:
    """Add window ``measures`` that use up to ``lookback_rows`` preceding rows per key.

    Sorted rows are split into blocks, each overlapping the preceding ``lookback_rows`` rows. The
    result also includes ``position``, the global row number ordered by ``keys`` and ``order_by``.
    """
    numbered_df = add_row_numbers(df, [*keys, *order_by], "position")
    primary_block = F.expr(f"position div {block_rows}")
    last_block = F.expr(f"(position + {lookback_rows}) div {block_rows}")
    window = Window.partitionBy("_block", *keys).orderBy("position")
    return (
        numbered_df.withColumn(
            "_block", F.explode(F.sequence(primary_block, last_block))
        )
        .withColumns(dict(measures(window)))
        .filter(F.col("_block") == primary_block)
        .drop("_block")
    )


def add_rolling_totals(
    df: DataFrame,
    keys: Sequence[str],
    time: Column,
    span: int,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add rolling sums per key over the inclusive range ``[time - span, time]``.

    ``time`` must be an integer. It is bucketed into intervals of width ``span``, so a window
    partition holds at most two buckets of one key's rows. Each row is replicated into the next
    bucket, where it contributes until it leaves the window. Two running sums then give every total
    in linear time, whereas Spark's sliding frame would re-aggregate the whole frame for each row.
    """
    offset = F.pmod(time, F.lit(span))
    is_copy = F.col("_is_copy")
    bucketed_df = df.withColumns({**totals, "_offset": offset, "_cell": time - offset})
    replicated_df = bucketed_df.withColumn(
        "_is_copy", F.explode(F.lit([False, True]))
    ).withColumn("_cell", F.col("_cell") + F.when(is_copy, span).otherwise(0))
    running_window = Window.partitionBy(*keys, "_cell").orderBy("_offset", "_is_copy")
    bucket_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def rolling_sum(value: Column) -> Column:
        previous_bucket_sum = F.sum(F.when(is_copy, value)).over(bucket_window)
        net_change = F.sum(F.when(is_copy, -value).otherwise(value)).over(
            running_window
        )
        return F.zeroifnull(previous_bucket_sum) + F.zeroifnull(net_change)

    return (
        replicated_df.withColumns({name: rolling_sum(F.col(name)) for name in totals})
        .filter(~is_copy)
        .drop("_offset", "_cell", "_is_copy")
    )
