"""Connected components and shortest paths on a bipartite graph of members and links.

The input is an edge list with a ``member`` (such as an account) and a ``link`` (such as a device).
Member pairs are never enumerated, so a link shared by a million members costs a million rows.
Each iteration is written to shared storage to truncate its lineage, then deleted after use.
"""

import itertools
import math
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.operators import graph_kernels
from bankmart.operators.joins import join_dimensions
from bankmart.runtime import ScratchSpace, Stored, store, union_all

# Serialize the kernels with the tasks so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(graph_kernels)

CHUNK_ROWS = 500_000
# After this many iterations only long chains remain, and they converge fastest in full chunks.
FULL_PARALLELISM_PASSES = 2
# Merge the route tables after this many iterations to keep the query plan small.
PASSES_BEFORE_FOLDING = 32


def connected_components(
    edges_df: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return the ``component`` of each ``member`` that shares a link with another member.

    Each component is labelled with an arbitrary one of its members. Uses randomised contraction
    (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020): each node takes
    the label of the locally reachable node with the lowest random priority, and the graph of labels
    is contracted recursively. This takes O(log n) iterations regardless of graph diameter.

    ``edges_df`` is read several times and should be stored or checkpointed.
    """
    hubs_df = (
        edges_df.groupBy("link")
        .agg(F.min("member").alias("hub"), F.max("member").alias("last_member"))
        .where("hub != last_member")
        .drop("last_member")
    )
    with ScratchSpace() as scratch:
        member_hubs_df = join_dimensions(
            edges_df.select("member", "link"),
            {"link": hubs_df},
            "inner",
            scratch=scratch,
        )
        hub_edges_df = (
            member_hubs_df.where("member != hub").select("member", "hub").distinct()
        )
        label_mappings = _contract_graph(hub_edges_df.toDF("left", "right"), chunk_rows)

    final_labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        with mapping, ScratchSpace() as scratch:
            dimensions = {"name": final_labels.rows.toDF("name", "final_name")}
            relabelled_df = join_dimensions(mapping.rows, dimensions, scratch=scratch)
            final_labels = final_labels.replaced_by(
                relabelled_df.selectExpr("node", "coalesce(final_name, name) AS name")
            )
    return final_labels.rows.toDF("member", "component")


def _contract_graph(
    edges_df: DataFrame, chunk_rows: int, seed: int = 0
) -> list[Stored]:
    """Contract the graph recursively, returning one ``node``-to-``name`` mapping per iteration."""

    def priority(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    node_type = edges_df.schema["left"].dataType.simpleString()
    prioritized_df = edges_df.withColumns(
        {f"{endpoint}_priority": priority(endpoint) for endpoint in edges_df.columns}
    )
    find_roots = partial(graph_kernels.local_roots, chunk_rows=chunk_rows)
    with store(
        prioritized_df.mapInPandas(find_roots, f"node {node_type}, root {node_type}")
    ) as roots:
        min_priority_root = F.min_by("root", priority("root")).alias("name")
        labels = store(roots.rows.groupBy("node").agg(min_priority_root))
        if roots.count == labels.count:
            return [labels]
        contracted_edges = store(
            roots.rows.join(labels.rows.toDF("node", "one"), "node")
            .select("root", "one")
            .distinct()
            .join(labels.rows.toDF("root", "other"), "root")
            .where("one != other")
            .selectExpr("least(one, other) AS left", "greatest(one, other) AS right")
            .distinct()
        )
    with contracted_edges:
        if not contracted_edges.count:
            return [labels]
        return [
            labels,
            *_contract_graph(
                partition_edges(contracted_edges, chunk_rows), chunk_rows, seed + 1
            ),
        ]


def partition_edges(edges: Stored, chunk_rows: int) -> DataFrame:
    """Range-partition edges by both endpoints so that a high-degree node can span partitions."""
    return edges.rows.repartitionByRange(
        math.ceil(edges.count / chunk_rows), "left", "right"
    )


def find_nearest_sources(
    edges_df: DataFrame, sources_df: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return ``member``, ``hops`` and nearest ``source`` for each member that can reach a source.

    Members and links must be strings, and ``sources_df`` must be unique on ``member``. Ties go to
    the smallest source ID. Edges are sorted by component, so a component that fits in a chunk is
    solved in one iteration. Larger components span multiple tasks and need more iterations, each
    processing only the edges that are still unsettled.

    ``edges_df`` is read several times and should be stored or checkpointed.
    """

    def build_node_id(column: str) -> Column:
        return F.concat(F.lit(column[0]), column)

    with ScratchSpace() as scratch:
        components = {"member": connected_components(edges_df, chunk_rows)}
        component_edges_df = join_dimensions(
            edges_df, components, "inner", scratch=scratch
        )
        endpoints_df = component_edges_df.select(
            build_node_id("member").alias("left"),
            build_node_id("link").alias("right"),
            "component",
        )
        initial_routes_df = sources_df.select(
            build_node_id("member"), F.lit(0).cast("bigint"), "member"
        )
        route_tables = [
            scratch.store(initial_routes_df.toDF("node", "distance", "source"))
        ]
        active_edges = store(
            join_dimensions(
                endpoints_df,
                _routes_by_endpoint(route_tables[0].rows, ""),
                scratch=scratch,
            )
        )
        for iteration in itertools.count():
            updates = scratch.store(_relax_edges(active_edges, chunk_rows, iteration))
            if not updates.count:
                break
            active_edges = _prune_settled_edges(active_edges, updates.rows)
            route_tables.append(updates)
            if len(route_tables) >= PASSES_BEFORE_FOLDING:
                route_tables = [scratch.adopt(_merge_routes(route_tables))]
        active_edges.discard()
        routes_df = _merge_routes(route_tables).rows

    # One hop is two edges: member to link, then link to member.
    return routes_df.select(
        F.substr("node", F.lit(2)).alias("member"),
        (F.col("distance") / 2).cast("int").alias("hops"),
        "source",
    )


def _routes_by_endpoint(routes_df: DataFrame, prefix: str) -> dict[str, DataFrame]:
    lookup_df = routes_df.select("node", "distance", "source")
    return {
        endpoint: lookup_df.toDF(
            endpoint, f"{prefix}{endpoint}_distance", f"{prefix}{endpoint}_source"
        )
        for endpoint in ("left", "right")
    }


def _select_shortest_routes(candidates_df: DataFrame, *key_cols: str) -> DataFrame:
    shortest_df = candidates_df.groupBy(*key_cols).agg(
        F.min(F.struct("distance", "source")).alias("best")
    )
    return shortest_df.select(*key_cols, "best.*")


def _relax_edges(edges: Stored, chunk_rows: int, iteration: int) -> DataFrame:
    """Run one iteration of edge relaxation and return the best route for each improved node."""
    sort_cols = ["component", "right", "left"]
    if iteration < FULL_PARALLELISM_PASSES:
        sorted_df = edges.rows.orderBy(sort_cols)
    else:
        num_partitions = edges.count // chunk_rows + 1
        sorted_df = edges.rows.repartitionByRange(
            num_partitions, *sort_cols
        ).sortWithinPartitions(sort_cols)
    candidates_df = sorted_df.mapInPandas(
        partial(graph_kernels.shorter_routes, chunk_rows=chunk_rows),
        "node string, component string, distance bigint, source string",
    )
    return _select_shortest_routes(candidates_df, "node", "component")


def _prune_settled_edges(edges: Stored, updates_df: DataFrame) -> Stored:
    """Apply route updates and replace ``edges`` with those that may still improve a route.

    Improvements can only propagate from the last iteration's ``updates_df``. A component with no
    updates has converged. In the others, routes up to the minimum updated distance are final.
    """
    min_distances_df = updates_df.groupBy("component").agg(
        F.min("distance").alias("settled")
    )
    is_settled = F.expr(
        "left_distance <= settled AND right_distance <= settled"
    ).eqNullSafe(True)
    route_cols = [
        name for name in edges.rows.columns if name.endswith(("_distance", "_source"))
    ]
    with ScratchSpace() as scratch:
        dimensions = {
            **_routes_by_endpoint(updates_df, "new_"),
            "component": min_distances_df,
        }
        return edges.replaced_by(
            join_dimensions(edges.rows, dimensions, scratch=scratch)
            .withColumns({name: F.coalesce(f"new_{name}", name) for name in route_cols})
            .where(F.isnotnull("settled") & ~is_settled)
            .select(edges.rows.columns)
        )


def _merge_routes(route_tables: list[Stored]) -> Stored:
    """Merge route tables into one with the shortest route per member, discarding the inputs."""
    with ScratchSpace() as scratch:
        candidates_df = union_all(
            scratch.adopt(table).rows.drop("component") for table in route_tables
        )
        return store(
            _select_shortest_routes(
                candidates_df.where(F.col("node").startswith("m")), "node"
            )
        )
