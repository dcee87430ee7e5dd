"""Executor-side ``mapInPandas`` kernels for the graph operators.

Each kernel processes an arbitrary, bounded chunk of edges. Traversing paths within a chunk saves
one shuffle per edge followed; paths that cross chunks are resolved in the next iteration.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

_UNREACHED = np.iinfo(np.int64).max


def _iter_chunks(
    batches: Iterator[pd.DataFrame], chunk_rows: int
) -> Iterator[pd.DataFrame]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        for start in range(0, len(batch), chunk_rows):
            buffer.append(batch[start : start + chunk_rows])
            buffered_rows += len(buffer[-1])
            if buffered_rows >= chunk_rows:
                yield pd.concat(buffer)
                buffer, buffered_rows = [], 0
    if buffer:
        yield pd.concat(buffer)


def _concat_endpoints(edges: pd.DataFrame, suffix: str = "") -> pd.Series:
    return pd.concat(
        [edges[f"left{suffix}"], edges[f"right{suffix}"]], ignore_index=True
    )


def local_roots(
    batches: Iterator[pd.DataFrame], chunk_rows: int
) -> Iterator[pd.DataFrame]:
    """Yield each ``node`` with its ``root``, the lowest-priority node reachable within the chunk."""
    for edges in _iter_chunks(batches, chunk_rows):
        endpoints = _concat_endpoints(edges)
        priority_order = np.argsort(_concat_endpoints(edges, "_priority").to_numpy())
        nodes = pd.Index(endpoints.take(priority_order).unique())
        left, right = np.split(nodes.get_indexer(endpoints), 2)
        root = np.arange(len(nodes))
        while left.size:
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, root[root]):
                root = root[root]
            roots_differ = root[left] != root[right]
            left = root[left[roots_differ]]
            right = root[right[roots_differ]]
        yield pd.DataFrame({"node": nodes, "root": nodes.take(root)})


def shorter_routes(
    batches: Iterator[pd.DataFrame], chunk_rows: int
) -> Iterator[pd.DataFrame]:
    """Relax each chunk's edges and yield the nodes whose (``distance``, ``source``) improves."""
    for edges in _iter_chunks(batches, chunk_rows):
        tails, nodes = pd.factorize(_concat_endpoints(edges))
        source_ranks, sources = pd.factorize(
            _concat_endpoints(edges, "_source"), sort=True
        )
        if sources.empty:
            continue
        # Encode each route as a single integer cost that sorts by distance, then by source.
        edge_cost = len(sources)
        is_reached = source_ranks >= 0
        distances = _concat_endpoints(edges, "_distance")[is_reached].to_numpy(np.int64)
        initial_costs = np.full(len(nodes), _UNREACHED)
        initial_costs[tails[is_reached]] = (
            distances * edge_cost + source_ranks[is_reached]
        )

        tail_order = np.argsort(tails)
        heads = np.roll(tails, len(edges))[tail_order]
        degrees = np.bincount(tails)
        edge_offsets = degrees.cumsum() - degrees
        best_costs = initial_costs.copy()
        frontier = np.flatnonzero(initial_costs < _UNREACHED)
        while frontier.size:
            fan_out = degrees[frontier]
            base_offsets = np.repeat(
                edge_offsets[frontier] - (fan_out.cumsum() - fan_out), fan_out
            )
            targets = heads[base_offsets + np.arange(fan_out.sum())]
            candidate_costs = np.repeat(best_costs[frontier] + edge_cost, fan_out)
            frontier = np.unique(targets[candidate_costs < best_costs[targets]])
            np.minimum.at(best_costs, targets, candidate_costs)

        improved_nodes = np.flatnonzero(best_costs < initial_costs)
        incident_edges = tail_order[edge_offsets[improved_nodes]] % len(edges)
        yield pd.DataFrame(
            {
                "node": nodes.take(improved_nodes),
                "component": edges["component"].to_numpy()[incident_edges],
                "distance": best_costs[improved_nodes] // edge_cost,
                "source": sources.take(best_costs[improved_nodes] % edge_cost),
            }
        )
