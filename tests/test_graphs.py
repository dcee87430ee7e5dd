"""Compare graph and similarity operators with brute force, using small chunks to exercise chunking."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bankmart.operators import diffusion, similarity
from bankmart.operators.graph import (
    connected_components,
    partition_edges,
    find_nearest_sources,
)
from bankmart.runtime import store
from tests.support import make_dataframe, list_scratch_tables, collect_sorted_tuples

EDGE_SCHEMA = "member string, link string"


def generate_graph_edges(chain_length):
    """Build a graph with a shuffled chain, a hub, small random components and an isolated member."""
    rng = random.Random(3)
    chain = [f"c{number}" for number in rng.sample(range(10_000), chain_length)]
    edges = {
        (member, f"step{i + offset}")
        for i, member in enumerate(chain)
        for offset in (0, 1)
    }
    edges |= {(f"k{number}", "kiosk") for number in range(60)}
    edges |= {(f"s{rng.randrange(60)}", f"d{rng.randrange(70)}") for _ in range(60)}
    return sorted(edges | {("loner", "loner"), ("", "kiosk")}), chain


def compute_shortest_distances(source, edges):
    members_by_link = defaultdict(set)
    links_by_member = defaultdict(set)
    for member, link in edges:
        members_by_link[link].add(member)
        links_by_member[member].add(link)
    distances, queue = {source: 0}, [source]
    for member in queue:
        for neighbour in set().union(
            *(members_by_link[link] for link in links_by_member[member])
        ) - set(distances):
            distances[neighbour] = distances[member] + 1
            queue.append(neighbour)
    return distances


def test_connected_components_handles_long_chain(spark):
    edges, _ = generate_graph_edges(chain_length=300)
    components = defaultdict(set)
    for member, component in connected_components(
        make_dataframe(spark, EDGE_SCHEMA, edges), 40
    ).collect():
        components[component].add(member)
    expected = {
        frozenset(compute_shortest_distances(member, edges))
        for member in {m for m, _ in edges}
    }
    assert set(map(frozenset, components.values())) == {
        members for members in expected if len(members) > 1
    }


def test_nearest_source_breaks_ties_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr("bankmart.operators.graph.PASSES_BEFORE_FOLDING", 3)
    tables_before = list_scratch_tables(spark)
    edges, chain = generate_graph_edges(chain_length=9)
    sources = [chain[0], chain[-1], "k9", "k10", "s1", "s2", "not in any tie"]
    expected = {}
    for source in sources:
        for member, hops in compute_shortest_distances(source, edges).items():
            expected[member] = min(expected.get(member, (hops, source)), (hops, source))
    sources_df = make_dataframe(
        spark, "member string", [(source,) for source in sources]
    )
    nearest_df = find_nearest_sources(
        make_dataframe(spark, EDGE_SCHEMA, edges), sources_df, chunk_rows=7
    )
    assert collect_sorted_tuples(nearest_df) == sorted(
        (member, *nearest) for member, nearest in expected.items()
    )
    assert len(list_scratch_tables(spark) - tables_before) <= 2


def test_diffusion_solves_the_linear_system(spark, monkeypatch):
    monkeypatch.setattr(diffusion, "EDGES_PER_PART", 2)
    rng = random.Random(4)
    edges = [
        (member, link, rng.randint(1, 50))
        for member, link in generate_graph_edges(chain_length=40)[0]
    ]
    members = sorted({e[0] for e in edges})
    links = sorted({e[1] for e in edges})
    initial_scores = [rng.random() for _ in members]

    weights = np.zeros((len(members), len(links)))
    for member, link, weight in edges:
        weights[members.index(member), links.index(link)] = weight
    transition_matrix = (weights / weights.sum(1, keepdims=True)) @ (
        weights / weights.sum(0)
    ).T
    expected = np.linalg.solve(
        np.eye(len(members)) - transition_matrix / 2, np.array(initial_scores) / 2
    )

    tables_before = list_scratch_tables(spark)
    converged_df = diffusion.propagate_scores(
        make_dataframe(spark, f"{EDGE_SCHEMA}, weight bigint", edges),
        make_dataframe(
            spark, "member string, own double", zip(members, initial_scores)
        ),
    )
    scores = dict(zip(members, initial_scores)) | dict(converged_df.collect())
    assert list(scores.values()) == pytest.approx(list(expected), abs=1e-10)
    assert len(list_scratch_tables(spark) - tables_before) == 1


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        diagonal, row[0] = row[0], i
        for j, right_char in enumerate(right, 1):
            substitution_cost = diagonal + (left_char != right_char)
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, substitution_cost
            )
    return row[-1]


@pytest.mark.parametrize(
    "max_distance, crowding", [(2, 0.25), (2, 1_000), (2, -1), (1, 0.25), (3, 0.01)]
)
def test_near_duplicates_finds_every_pair(spark, monkeypatch, max_distance, crowding):
    monkeypatch.setattr(similarity, "CROWDED_PAIRS_PER_DELETION", crowding)
    monkeypatch.setattr(similarity, "BUCKET_ROWS", 3)
    rng, alphabet = random.Random(5), "abé 😀"
    texts = []
    for length in (1, 2, 3, 5, 9, 14, 40):
        original = rng.choices(alphabet, k=length)
        for _ in range(25):
            chars = list(original)
            for _ in range(rng.randrange(4)):
                pos = rng.randint(0, len(chars))
                chars[pos : pos + rng.randrange(2)] = rng.choices(
                    alphabet, k=rng.randrange(2)
                )
            texts.append("".join(chars))
    rows = [
        (row_id, rng.choice([1, 1, 1, 2]), text) for row_id, text in enumerate(texts)
    ]
    expected = [
        (left[0], right[0], left[1], distance)
        for left, right in combinations(rows, 2)
        if left[1] == right[1]
        and (distance := edit_distance(left[2], right[2])) <= max_distance
    ]
    df = make_dataframe(spark, "id bigint, block int, text string", rows)
    assert (
        collect_sorted_tuples(similarity.find_near_duplicates(df, max_distance))
        == expected
    )


def test_common_prefix_in_one_block_does_not_generate_all_candidate_pairs(spark):
    text_expr = "concat('walk-in customer ', left(md5(string(id)), 8)) AS text"
    placeholders_df = spark.range(2_000).selectExpr("id", "1 AS block", text_expr)
    assert similarity._generate_candidate_pairs(placeholders_df, 2).count() < 20_000


def test_duplicate_name_pairs_are_balanced_across_partitions(spark, without_broadcasts):
    duplicates_df = spark.range(3_000).selectExpr(
        "id", "1 AS block", "'walk-in' AS text"
    )
    pairs_df = similarity.find_near_duplicates(duplicates_df, 2)
    partition_sizes = dict(pairs_df.groupBy(F.spark_partition_id()).count().collect())
    assert sum(partition_sizes.values()) == 3_000 * 2_999 // 2
    assert max(partition_sizes.values()) < 0.4 * sum(partition_sizes.values())


def test_hub_edges_are_balanced_across_partitions(spark, without_broadcasts):
    with store(spark.range(1, 2_001).selectExpr("0L AS left", "id AS right")) as edges:
        partition_sizes = Counter(
            partition_edges(edges, 500).select(F.spark_partition_id()).collect()
        )
    assert len(partition_sizes) == 4 and max(partition_sizes.values()) < 700

    hub_edges_df = spark.range(2_000).selectExpr(
        "string(id) AS member", "'kiosk' AS link"
    )
    component_sizes = Counter(
        row.component for row in connected_components(hub_edges_df, 100).collect()
    )
    assert list(component_sizes.values()) == [2_000]
