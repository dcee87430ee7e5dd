import random

from bankmart.llm.union_find import add_links, find_roots
from tests.llm.brute_force import label_components
from tests.support import make_dataframe, list_scratch_tables, collect_sorted_tuples


def compute_roots_by_node(spark, edges) -> dict:
    return dict(
        collect_sorted_tuples(
            find_roots(make_dataframe(spark, "a long, b long", edges)).rows,
            "node",
            "root",
        )
    )


def test_root_is_min_node_in_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    shuffled_nodes = rng.sample(range(100), 100)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(node, node + 1) for node in range(200, 240)],
        *[(399, leaf) for leaf in range(300, 340)],
        *[(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(60)],
    ]
    expected = label_components({node for edge in edges for node in edge}, edges)
    assert compute_roots_by_node(spark, edges) == {
        node: root for node, root in expected.items() if node != root
    }


def test_add_links_merges_trees_and_drops_intermediate_tables(spark):
    tables_before = list_scratch_tables(spark)
    forest = find_roots(
        make_dataframe(spark, "a long, b long", [(2, 3), (5, 4), (8, 9)])
    )
    forest = add_links(
        forest, make_dataframe(spark, "a long, b long", [(5, 3), (1, 4), (9, 8)])
    )
    assert dict(collect_sorted_tuples(forest.rows, "node", "root")) == {
        2: 1,
        3: 1,
        4: 1,
        5: 1,
        9: 8,
    }
    assert len(list_scratch_tables(spark) - tables_before) == 1


def test_handles_duplicate_edges_self_loops_and_nulls(spark):
    assert compute_roots_by_node(
        spark, [(2, 1), (1, 2), (3, 3), (None, 4), (None, None)]
    ) == {2: 1}
    assert compute_roots_by_node(spark, []) == {}
