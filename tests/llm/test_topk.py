import numpy as np
import pyarrow as pa
import pytest

from bankmart.llm.pruned_scan import VectorBlock, Rotation, Search
from bankmart.llm.topk import SearchLayout, quantize, find_top_inner_products
from tests.llm.samples import with_conflicting_columns
from tests.support import make_dataframe, collect_sorted_tuples

SCHEMA = "vec_id long, vector array<long>"
SMALL_BLOCK_LAYOUT = SearchLayout(block_queries=7, block_items=90, leading_items=20)


def brute_force_top_k(queries, items, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        candidates = [(vec_id, item) for vec_id, item in items if vec_id != query_id]
        neg_scores = [
            (-int(np.dot(query, item)), vec_id) for vec_id, item in candidates
        ]
        top_k = enumerate(sorted(neg_scores)[:k], 1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return results


def generate_vectors(distribution: str, count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    if distribution == "ties":
        return rng.integers(-1, 2, (count, 3))
    vectors = rng.normal(0, 300, (count, 16))
    if distribution == "skewed":
        vectors = (vectors * 0.7 ** np.arange(16)) @ rng.normal(size=(16, 16))
        vectors *= rng.lognormal(0, 1, (count, 1))
    return vectors.astype(np.int64)


@pytest.mark.parametrize("shape", ["even", "skewed", "ties"])
def test_results_match_brute_force(spark, shape):
    items = list(enumerate(generate_vectors(shape, 600).tolist()))
    queries = items[::20]
    input_dfs = [make_dataframe(spark, SCHEMA, rows) for rows in (queries, items)]
    result_df = find_top_inner_products(*input_dfs, layout=SMALL_BLOCK_LAYOUT)
    assert collect_sorted_tuples(result_df) == brute_force_top_k(queries, items, 10)


def test_bounds_prune_most_pairs():
    matrix = generate_vectors("skewed", 20_000)
    table = pa.table({"id": np.arange(len(matrix)), "vector": matrix.tolist()})
    rotation = Rotation.of(matrix.T.astype(float) @ matrix, 0.8)
    search = Search(VectorBlock(table[:50], rotation), 10, skip_own=True).scan(
        VectorBlock(table, rotation)
    )
    assert rotation.head < 8 and search.multiplied < 0.02 * 50 * len(matrix)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [2, 1]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [9, None]),
        (None, [9, 9]),
        (6, [2**62, 5]),
        (7, [-1, -1, 8]),
    ]
    items_df = with_conflicting_columns(
        make_dataframe(spark, SCHEMA, rows), "id", "length", "number"
    )
    assert collect_sorted_tuples(
        find_top_inner_products(items_df.filter("vec_id IN (1, 4, 5)"), items_df)
    ) == [
        (1, 1, 6, 2**63 - 1),
        (1, 2, 2, 6),
        (1, 3, 2, 6),
        (1, 4, 3, 0),
        (1, 5, 7, -3),
    ]
    empty_df = make_dataframe(spark, SCHEMA, [])
    assert find_top_inner_products(empty_df, items_df).isEmpty()
    assert find_top_inner_products(items_df, empty_df).isEmpty()


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    embedding_expr = "array(0.5F, -0.0001F, float('nan'), float('inf'), float('-inf'), NULL) AS embedding"
    df = spark.range(1).selectExpr(embedding_expr).select(quantize("embedding", 1_024))
    assert collect_sorted_tuples(df) == [([512, -1, None, None, None, None],)]
