"""Top-k maximum inner product search of one block of queries against one block of items.

Based on Li, Chan, Yiu and Mamoulis, "FEXIPRO: Fast and Exact Inner Product Retrieval in Recommender
Systems" (2017). Items are scanned by descending norm, and a query terminates early once the product
of the norms falls below its k-th best score. Until then, each score is bounded by the inner product
of the leading rotated components plus the product of the residual norms (Cauchy-Schwarz). Exact
integer inner products are computed only for pairs that this bound does not prune.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

NO_SCORE = np.iinfo(np.int64).min
GREATEST_SCORE = np.iinfo(np.int64).max

_STEP_ITEMS = 256
_STEP_COMPONENTS = 2**20
# Bounds are padded by this fraction of the product of the norms, well above any rounding error.
_BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Rotation:
    """The items' right singular vectors as columns; the first ``head`` are the dominant ones."""

    basis: np.ndarray
    head: int

    @classmethod
    def of(cls, gram_matrix: np.ndarray, head_fraction: float) -> "Rotation":
        """Build a rotation from the items' Gram matrix.

        The head covers at least ``head_fraction`` of the sum of the singular values.
        """
        basis, eigenvalues, _ = np.linalg.svd(gram_matrix, hermitian=True)
        cumulative_sums = np.sqrt(eigenvalues).cumsum()
        return cls(
            basis,
            int(np.searchsorted(cumulative_sums, head_fraction * cumulative_sums[-1]))
            + 1,
        )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert integer lists to matrix rows, zero-padded to ``width``."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, np.newaxis]] = (
        vectors.flatten()
    )
    return matrix


class VectorBlock:
    """Rows of ``id`` and ``vector``, with precomputed norms and rotated components for pruning."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, rotation: Rotation):
        self.ids = rows["id"].to_numpy()
        self.values = to_padded_matrix(rows["vector"], len(rotation.basis))
        rotated = self.values @ rotation.basis
        self.lengths = np.linalg.norm(rotated, axis=1)
        residual_norms = np.linalg.norm(rotated[:, rotation.head :], axis=1)
        # The inner product of two ``outlines`` rows is the score's upper bound, including tolerance.
        self.outlines = np.column_stack(
            [
                rotated[:, : rotation.head],
                residual_norms,
                self.lengths * np.sqrt(_BOUND_TOLERANCE),
            ]
        )


class Search:
    """Tracks the running top ``k`` items for each query, breaking ties by the smaller id.

    Results are held in ``rows`` (indices into the query block), ``ids`` and ``scores``. ``bars`` is
    each query's minimum score for a candidate, and ``multiplied`` counts the pairs not pruned.
    """

    def __init__(
        self,
        queries: VectorBlock,
        k: int,
        skip_own: bool,
        thresholds: np.ndarray | int = NO_SCORE,
    ):
        self._queries = queries
        self._k = k
        self._skip_own = skip_own
        self.rows, self.ids, self.scores = np.empty((3, 0), np.int64)
        self.bars = np.full(len(queries.ids), thresholds, np.int64)
        self.multiplied = 0

    def scan(self, items: VectorBlock) -> "Search":
        queries = self._queries
        scan_order = np.argsort(-items.lengths)
        for start in range(0, len(scan_order), _STEP_ITEMS):
            batch = scan_order[start : start + _STEP_ITEMS]
            norm_bounds = (
                queries.lengths * items.lengths[batch[0]] * (1 + _BOUND_TOLERANCE)
            )
            active_rows = np.flatnonzero(norm_bounds >= self.bars)
            if not active_rows.size:
                break
            pair_bounds = queries.outlines[active_rows] @ items.outlines[batch].T
            rows, columns = np.nonzero(
                pair_bounds >= self.bars[active_rows, np.newaxis]
            )
            self._offer(active_rows[rows], items, batch[columns])
        return self

    def _offer(self, rows: np.ndarray, items: VectorBlock, columns: np.ndarray) -> None:
        scores = _compute_inner_products(self._queries, rows, items, columns)
        ids = items.ids[columns]
        self.multiplied += len(scores)
        is_candidate = scores >= self.bars[rows]
        if self._skip_own:
            is_candidate &= ids != self._queries.ids[rows]
        rows = np.concatenate([self.rows, rows[is_candidate]])
        ids = np.concatenate([self.ids, ids[is_candidate]])
        scores = np.concatenate([self.scores, scores[is_candidate]])
        order = np.lexsort((ids, ~scores, rows))
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        top_k = order[ranks < self._k]
        kth_best = order[ranks == self._k - 1]
        self.rows, self.ids, self.scores = rows[top_k], ids[top_k], scores[top_k]
        self.bars[rows[kth_best]] = scores[kth_best]


def _compute_inner_products(
    queries: VectorBlock, rows: np.ndarray, items: VectorBlock, columns: np.ndarray
) -> np.ndarray:
    """Compute the exact inner product of each query-item pair, clamped to the int64 range."""
    scores = np.empty(len(rows), np.int64)
    batch_size = _STEP_COMPONENTS // items.values.shape[1] + 1
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        query_vectors = queries.values[rows[batch]]
        item_vectors = items.values[columns[batch]]
        scores[batch] = np.einsum("ij,ij->i", query_vectors, item_vectors)
    for i in np.flatnonzero(
        queries.lengths[rows] * items.lengths[columns] > GREATEST_SCORE / 2
    ):
        exact_score = queries.values[rows[i]].astype(object) @ items.values[
            columns[i]
        ].astype(object)
        scores[i] = max(NO_SCORE, min(exact_score, GREATEST_SCORE))
    return scores
