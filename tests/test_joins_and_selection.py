"""Tests for size-aware dimension joins, exact percentiles and exact-size stratified sampling."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bankmart.catalog import get_named_queries
from bankmart.operators.bloom import filter_possible_matches
from bankmart.operators.joins import join_dimensions
from bankmart.operators.selection import exact_percentiles, sample_strata
from tests.support import make_dataframe, collect_sorted_tuples


def make_skewed_df(spark):
    """Build a DataFrame where a third of the keys are 7, a third are null and the rest span 0 to 499."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END")
    return spark.range(30_000).withColumn("key", key)


def make_dimension_df(spark):
    return spark.range(400).selectExpr("id AS key", "concat('name ', id) AS name")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join(spark, without_broadcasts, how):
    joined_df = join_dimensions(
        make_skewed_df(spark), {"key": make_dimension_df(spark)}, how
    )
    expected_df = make_skewed_df(spark).join(make_dimension_df(spark), "key", how)
    assert collect_sorted_tuples(
        joined_df, "id", "key", "name"
    ) == collect_sorted_tuples(expected_df, "id", "key", "name")


def test_salted_join_splits_hot_and_null_keys_across_partitions(
    spark, without_broadcasts
):
    joined_df = join_dimensions(
        make_skewed_df(spark), {"key": make_dimension_df(spark)}
    )
    rows = joined_df.select(
        "key", "name", F.spark_partition_id().alias("task")
    ).collect()
    for hot_key in (7, None):
        assert len({row.task for row in rows if row.key == hot_key}) > 1


def test_dimension_is_broadcast_only_within_size_limit(
    spark, without_broadcasts, capsys
):
    for limit, is_shuffled in [(100_000, False), (1_000, True)]:
        join_dimensions(
            make_skewed_df(spark),
            {"key": make_dimension_df(spark)},
            broadcast_limit=limit,
        ).explain()
        assert ("_salt" in capsys.readouterr().out) == is_shuffled


def test_exact_percentiles_use_nearest_rank(spark):
    rng = random.Random(2)
    group_sizes = {"large": 700, "small": 3, "single": 1, None: 100}
    values = {
        g: sorted(rng.randrange(-50, 200) for _ in range(n))
        for g, n in group_sizes.items()
    }
    rows = [(group, v) for group in group_sizes for v in values[group]] + [
        ("only nulls", None)
    ]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    result_df = exact_percentiles(
        make_dataframe(spark, "g string, v int", rows), ["g"], "v", percentiles
    )
    assert {row[0]: list(row[1:]) for row in result_df.collect()} == {
        group: [
            size,
            *(
                values[group][math.ceil(p * size / 100) - 1]
                for p in percentiles.values()
            ),
        ]
        for group, size in group_sizes.items()
    }


def test_stratified_sample_has_exact_sizes_and_is_deterministic_per_seed(spark):
    sizes = {"large": 1_001, "tiny": 1, None: 95}
    strata = [stratum for stratum, size in sizes.items() for _ in range(size)]
    df = make_dataframe(spark, "id bigint, stratum string", enumerate(strata))

    def collect_sample(source_df, seed):
        return collect_sorted_tuples(
            sample_strata(
                source_df, ["stratum"], "id", lambda n: F.ceil(n / 10), seed, 32
            )
        )

    first_sample = collect_sample(df, 1)
    assert Counter(row[1:] for row in first_sample) == {
        ("large", 1_001, 101): 101,
        ("tiny", 1, 1): 1,
        (None, 95, 10): 10,
    }
    assert collect_sample(df.orderBy(F.desc("id")), 1) == first_sample
    assert collect_sample(df, 2) != first_sample


def test_large_dimension_that_compresses_well_is_not_broadcast(spark, folder, capsys):
    compressible_df = spark.range(2_000).selectExpr(
        "id AS key", "repeat('x', 5000) AS note"
    )
    compressible_df.write.parquet(f"{folder}/notes")
    fact_df = spark.range(10).toDF("key")
    notes_df = spark.read.parquet(f"{folder}/notes")
    joined_df = join_dimensions(fact_df, {"key": notes_df}, broadcast_limit=2**20)
    assert joined_df.filter("length(note) = 5000").count() == 10
    joined_df.explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_dimension_join_evaluates_each_side_once(spark, without_broadcasts):
    def attach_row_counter(df):
        row_counter = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                row_counter.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema), row_counter

    (fact_df, fact_counter), (dim_df, dim_counter) = attach_row_counter(
        make_skewed_df(spark)
    ), attach_row_counter(make_dimension_df(spark))
    assert (
        len(
            join_dimensions(
                fact_df, {"key": dim_df}, keys_like=make_skewed_df(spark)
            ).collect()
        )
        == 30_000
    )
    assert (fact_counter.value, dim_counter.value) == (30_000, 400)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 100_000, 10).selectExpr("nullif(id, 0) AS key")
    df = spark.range(100_000).selectExpr("id", "nullif(id, 0) AS key")
    candidate_ids = {
        row.id for row in filter_possible_matches(df, keys_df, "key").collect()
    }
    assert candidate_ids >= set(range(0, 100_000, 10)) and len(candidate_ids) < 10_100
