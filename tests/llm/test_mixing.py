import random
from collections import Counter, defaultdict
from math import comb
from statistics import pvariance

import pytest
from pyspark.sql import functions as F

from bankmart.llm.mixing import MixSettings, assign_cyclic_weights, plan_mix
from bankmart.llm.splitting_tree import sample_hypergeometric, split_quotas
from tests.llm.samples import with_conflicting_columns
from tests.support import make_dataframe, collect_sorted_tuples

SCHEMA = "doc_id long, source string, text string"
SMALL_SETTINGS = MixSettings(block_words=16, least_shards=5)


def test_samples_follow_the_hypergeometric_distribution(spark):
    successes, population, sample_size = (
        F.lit(value).cast("long") for value in (7, 20, 9)
    )
    counts_df = (
        spark.range(20_000)
        .groupBy(sample_hypergeometric(successes, population, sample_size, F.col("id")))
        .count()
    )
    counts = dict(counts_df.collect())
    for outcome in range(8):
        expected = comb(7, outcome) * comb(13, 9 - outcome) / comb(20, 9)
        assert counts.get(outcome, 0) / 20_000 == pytest.approx(expected, abs=0.01)


def test_split_quotas_preserves_totals_and_matches_random_shuffle_variance(spark):
    quotas = {1: 600_001, 2: 399_000, 3: 1, 4: 0, 5: 999}
    num_shards = 300
    rows = collect_sorted_tuples(
        split_quotas(
            make_dataframe(spark, "source_no int, blocks long", quotas.items()),
            num_shards,
        )
    )
    source_totals, shard_totals = Counter(), Counter()
    for shard, source, first_block, blocks in rows:
        assert first_block == source_totals[source]
        source_totals[source] += blocks
        shard_totals[shard] += blocks
    assert source_totals == Counter(quotas)
    assert sorted(shard_totals) == list(range(num_shards)) and set(
        shard_totals.values()
    ) == {3_333, 3_334}
    variance = pvariance([blocks for _, source, _, blocks in rows if source == 1])
    assert variance == pytest.approx(3_333 * 0.6 * 0.4, rel=0.25)


def test_sources_reach_targets_and_excess_quota_is_redistributed(spark):
    # In code point order, the weights are Z=1, a=2, é=3 and null=1. Of 7,000 words, é's quota of
    # 3,000 is capped at 300. Of the remaining 6,700, a's quota of 3,350 is capped at 2,700.
    # Z and null split the last 4,000.
    word_counts = {"Z": 5_000, "a": 900, "é": 100, None: 1_000}
    targets = {"Z": 2_000, "a": 2_700, "é": 300, None: 2_000}
    doc_sizes = [
        (source, size)
        for source, total in word_counts.items()
        for size in [3, 17] * (total // 20)
    ]
    rows = [(n, source, "w " * size) for n, (source, size) in enumerate(doc_sizes)]
    docs = make_dataframe(spark, SCHEMA, rows)
    mix = plan_mix(docs, assign_cyclic_weights(docs), SMALL_SETTINGS)

    sampled_words = Counter()
    for row in mix.usage().collect():
        assert row.source_size == word_counts[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(row.taken / row.size - row.target / row.source_size) < 1
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 17 / 2
        for source, target in targets.items()
    )

    shards = defaultdict(list)
    for row in mix.apply(docs).collect():
        shards[row.shard].append(row)
    assert len(shards) == 5
    assert (
        sum(len(row.text) // 2 for rows in shards.values() for row in rows)
        == sampled_words.total()
    )
    for rows in shards.values():
        assert [row.position for row in rows] == list(range(1, len(rows) + 1))
        assert sum(a.source != b.source for a, b in zip(rows, rows[1:])) > len(rows) / 2

    repartitioned_mix = plan_mix(
        docs.repartition(5, "text"), assign_cyclic_weights(docs), SMALL_SETTINGS
    )
    assert collect_sorted_tuples(
        repartitioned_mix.apply(docs)
    ) == collect_sorted_tuples(mix.apply(docs))


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "x " * 30_000),
        (2, "a", None),
        (3, "empty", " "),
        (4, "unweighted", "x"),
    ]
    docs = with_conflicting_columns(
        make_dataframe(spark, SCHEMA, rows), "size", "document", "row", "shard"
    )
    weights_df = make_dataframe(
        spark, "source string, weight double", [("a", 1), ("empty", 5), ("absent", 9)]
    )
    mix = plan_mix(
        docs, weights_df, MixSettings(total_words=10**6, max_epochs=2, least_shards=2)
    )
    assert collect_sorted_tuples(mix.usage(), "doc_id", "size", "target", "taken") == [
        (None, 30_000, 60_004, 60_000),
        (1, 2, 60_004, 4),
        (2, 0, 60_004, 0),
        (3, 0, 0, 0),
        (4, 1, 0, 0),
    ]
    mixed_df = mix.apply(docs, with_places=False)
    assert mixed_df.columns == docs.columns
    assert (
        collect_sorted_tuples(mixed_df, "doc_id", "shard")
        == [(None, "mine")] * 2 + [(1, "mine")] * 2
    )


def test_different_seeds_sample_different_documents(spark):
    rng = random.Random(1)
    docs = make_dataframe(
        spark, SCHEMA, [(n, "a", "w " * rng.randint(1, 9)) for n in range(100)]
    )
    configs = [
        MixSettings(total_words=200, least_shards=1, seed=seed) for seed in (1, 2)
    ]
    first_usage, second_usage = (
        collect_sorted_tuples(
            plan_mix(docs, assign_cyclic_weights(docs), config).usage()
        )
        for config in configs
    )
    assert first_usage != second_usage


def test_handles_empty_input(spark):
    docs = make_dataframe(spark, SCHEMA, [])
    mix = plan_mix(docs, assign_cyclic_weights(docs), SMALL_SETTINGS)
    assert mix.usage().isEmpty() and mix.apply(docs).isEmpty()
