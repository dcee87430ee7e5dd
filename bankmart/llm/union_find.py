"""Union-find over an edge list, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.runtime import Stored, store


def find_roots(edges: DataFrame) -> Stored:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two node columns and should be cheap to read twice. Duplicate edges are allowed;
    self-loops and edges with a null endpoint are ignored.

    Each pass attaches every root to its smallest neighbour (union), resolves the new roots by
    pointer jumping (find) and passes the remaining cross-tree edges to the next pass. The number
    of trees with such edges halves at least every two passes. Minima are aggregated before the
    shuffle and all joins are between materialized tables, so adaptive query execution can split
    partitions skewed by a root with many nodes.
    """
    parents = (
        _normalize_links(edges)
        .groupBy(F.col("high").alias("node"))
        .agg(F.min("low").alias("root"))
    )
    forest = store(parents)
    return add_links(_compress_paths(forest), edges) if forest.count else forest


def add_links(forest: Stored, edges: DataFrame) -> Stored:
    """Merge additional ``edges`` into a ``find_roots`` result, replacing that result."""
    endpoints = with_root(edges.toDF("one", "other"), forest.rows, "one", "one_root")
    endpoints = with_root(endpoints, forest.rows, "other", "other_root").select(
        "one_root", "other_root"
    )
    with store(_normalize_links(endpoints)) as cross_tree_edges:
        if not cross_tree_edges.count:
            return forest
        merged_roots = find_roots(cross_tree_edges.rows)
    with merged_roots:
        remapped_df = with_root(
            _select_parents(forest), merged_roots.rows, "parent", "root"
        ).drop("parent")
        return forest.replaced_by(
            remapped_df.unionByName(merged_roots.rows.select("node", "root"))
        )


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    """Add ``root_col`` with the root of ``node_col``, defaulting to the node itself."""
    joined_df = df.join(
        roots.select("node", "root").toDF(node_col, root_col), node_col, "left"
    )
    return joined_df.withColumn(root_col, F.coalesce(root_col, node_col))


def _normalize_links(edges: DataFrame) -> DataFrame:
    valid_edges = edges.toDF("one", "other").filter("one != other")
    return valid_edges.selectExpr(
        "least(one, other) AS low", "greatest(one, other) AS high"
    )


def _select_parents(forest: Stored) -> DataFrame:
    return forest.rows.select("node", F.col("root").alias("parent"))


def _compress_paths(forest: Stored) -> Stored:
    while True:
        grandparents = with_root(_select_parents(forest), forest.rows, "parent", "root")
        forest = forest.replaced_by(
            grandparents.selectExpr("node", "root", "root != parent AS moved"),
            moved=F.count_if("moved"),
        )
        if not forest.figures["moved"]:
            return forest
