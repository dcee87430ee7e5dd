"""Compare partitioned window operators with plain Python on skewed data (one key has half the rows)."""

import random

import pytest
from pyspark.sql import functions as F

from bankmart.operators.dedupe import keep_first, deduplicate_by_key
from bankmart.operators.ordering import (
    add_running_aggregates,
    add_lookback_measures,
    add_row_numbers,
    add_rolling_totals,
)
from tests.support import make_dataframe, collect_sorted_tuples

SCHEMA = "id int, key string, time bigint, value int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    keys = ["hot"] * 5 + ["a", "b", "c", "z", None]
    values = [None, None, *range(-3, 9)]
    times = range(-40, 40)
    return [
        (i, rng.choice(keys), rng.choice(times), rng.choice(values)) for i in range(400)
    ]


def get_preceding_values(rows, row):
    same_key_rows = sorted(
        (r for r in rows if r[1] == row[1]), key=lambda r: (r[2], r[0])
    )
    return [r[3] for r in same_key_rows[: same_key_rows.index(row)]]


def test_deduplicate_keeps_smallest_row_in_column_order_with_nulls_last(spark):
    records = [(1, None, 1), (1, "b", 1), (1, "Z", None), (1, "Z", 9), (2, None, None)]
    records += [(3, "😀", 1), (3, "￿", 2)]
    df = make_dataframe(spark, "id int, text string, number int", records)
    deduplicated_df = deduplicate_by_key(df, "id", df.columns)
    assert collect_sorted_tuples(deduplicated_df) == [
        (1, "Z", 9),
        (2, None, None),
        (3, "￿", 2),
    ]


def test_keep_first_applies_window_group_limit_before_shuffle(spark, capsys):
    keep_first(
        spark.range(100).withColumn("key", F.col("id") % 2), "key", ["id"]
    ).explain()
    pre_shuffle_plan = capsys.readouterr().out.split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_row_numbers_are_consecutive_across_partitions(spark, rows):
    order_by = [F.desc_nulls_first("value"), "id"]
    numbered_df = add_row_numbers(
        make_dataframe(spark, SCHEMA, rows), order_by, "number"
    )
    sorted_rows = sorted(rows, key=lambda r: (r[3] is not None, -(r[3] or 0), r[0]))
    assert collect_sorted_tuples(numbered_df, "number", "id") == [
        (n, r[0]) for n, r in enumerate(sorted_rows, 1)
    ]


def test_running_aggregates_carry_totals_and_latest_values_across_partitions(
    spark, rows
):
    value = F.col("value")
    latest_exprs = {"latest": value, "rare": F.when(value == 8, value)}
    source_df = make_dataframe(spark, SCHEMA, rows)
    result_df = add_running_aggregates(
        source_df, ["key"], ["time", "id"], {"total": value}, latest_exprs
    )
    expected = []
    for row in rows:
        non_null_values = [v for v in get_preceding_values(rows, row) if v is not None]
        expected.append(
            (
                row[0],
                sum(non_null_values),
                [None, *non_null_values][-1],
                8 if 8 in non_null_values else None,
            )
        )
    assert collect_sorted_tuples(result_df, "id", "total", "latest", "rare") == expected


def test_running_aggregates_balance_single_key_across_partitions(spark):
    single_key_df = spark.range(20_000).withColumn("key", F.lit(1))
    result_df = add_running_aggregates(
        single_key_df, ["key"], ["id"], {"before": F.lit(1)}
    )
    counts_df = result_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.expr("before = id")).alias("n")
    )
    partition_sizes = [size for (size,) in collect_sorted_tuples(counts_df, "n")]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 7_000


@pytest.mark.parametrize("block_rows", [2, 16])
def test_lookback_measures_span_block_boundaries(spark, rows, block_rows):
    def build_lag_measure(window):
        return {"third_last": F.lag("value", 3).over(window)}

    source_df = make_dataframe(spark, SCHEMA, rows)
    result_df = add_lookback_measures(
        source_df, ["key"], ["time", "id"], 3, build_lag_measure, block_rows
    )
    expected = [
        (row[0], [None, None, None, *get_preceding_values(rows, row)][-3])
        for row in rows
    ]
    assert collect_sorted_tuples(result_df, "id", "third_last") == expected


def test_rolling_totals_include_both_bounds_and_all_ties(spark, rows):
    totals = {"count": F.lit(1), "total": F.col("value")}
    result_df = add_rolling_totals(
        make_dataframe(spark, SCHEMA, rows), ["key"], F.col("time"), 7, totals
    )
    expected = []
    for row_id, key, time, _ in rows:
        window_values = [
            r[3] or 0 for r in rows if r[1] == key and time - 7 <= r[2] <= time
        ]
        expected.append((row_id, len(window_values), sum(window_values)))
    assert collect_sorted_tuples(result_df, "id", "count", "total") == expected


def test_empty_input_returns_empty_output(spark):
    empty_df = make_dataframe(spark, SCHEMA, [])
    assert add_row_numbers(empty_df, ["id"], "number").isEmpty()
    assert add_running_aggregates(
        empty_df, ["key"], ["id"], {"total": F.col("value")}
    ).isEmpty()
