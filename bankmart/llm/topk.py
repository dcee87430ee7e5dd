"""Exact top-k maximum inner product search over integer vectors.

Items are sorted by descending norm and split into blocks. The highest-norm items give each query
a score threshold, which implies a minimum item norm. Queries are split into blocks by that minimum
norm and sent only to the item blocks that can meet it. Each task then searches one query block
against one item block (see ``pruned_scan``), so neither side has to fit in memory.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.llm.pruned_scan import VectorBlock, Rotation, Search, to_padded_matrix
from bankmart.operators.ordering import add_row_numbers
from bankmart.runtime import get_shuffle_partitions, store

_BLOCK_PAIR_KEY = ["query_block", "item_block"]
# Norms are compared in geometric buckets with this ratio, giving at most a few thousand buckets.
_NORM_BUCKET_RATIO = 1.02

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class SearchLayout:
    """Partitioning and pruning settings. They do not affect the results.

    A task holds at most ``block_queries`` queries and ``block_items`` items. The top
    ``leading_items`` items by norm are broadcast to compute initial score thresholds. Partial sums
    cover the rotated components that account for ``head_share`` of the sum of the singular values.
    """

    block_queries: int = 8_192
    block_items: int = 32_768
    leading_items: int = 2_048
    head_share: float = 0.8


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite values become null."""

    def quantize_component(x: Column) -> Column:
        return F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))

    return F.transform(vector, quantize_component)


def find_top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    layout: SearchLayout = SearchLayout(),
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's top ``k``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the
    smaller id, and ``exclude_self`` excludes items with the same id as the query.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Duplicate
    rows are treated as separate queries and items. Scores are clamped to the 64-bit range. A query
    with fewer than ``k`` candidates returns all of them.
    """
    spark = items.sparkSession
    queries = _with_norms(queries)
    items = add_row_numbers(_with_norms(items), [F.desc("length"), "id"], "number")
    max_dim = F.zeroifnull(F.max(F.size("vector")))
    item_count, item_dim = items.agg(F.count("*"), max_dim).first()
    dim = max(item_dim, queries.agg(max_dim).first()[0], 1)
    fitted_rotation = Rotation.of(_compute_gram_matrix(items, dim), layout.head_share)
    rotation_bc = spark.sparkContext.broadcast(
        (fitted_rotation.basis, fitted_rotation.head)
    )

    top_norm_items = items.filter(F.col("number") <= layout.leading_items).select(
        "id", "vector"
    )
    with store(
        _with_score_thresholds(
            queries, top_norm_items.toArrow(), rotation_bc, k, exclude_self
        )
    ) as stored_queries:
        min_item_norm = F.when(
            F.expr("bar > 0 AND length > 0"), F.expr("bar / length")
        ).otherwise(0.0)
        queries = add_row_numbers(
            stored_queries.rows.withColumn("length", min_item_norm),
            ["length", "id"],
            "number",
        )

    def search_block_pair(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
        rotation = Rotation(*rotation_bc.value)
        search = Search(
            VectorBlock(query_block, rotation),
            k,
            exclude_self,
            query_block["bar"].to_numpy(),
        )
        search.scan(VectorBlock(item_block, rotation))
        row_numbers, query_ids = (
            query_block.select(["number", "id"]).take(search.rows).columns
        )
        return pa.table(
            dict(
                number=row_numbers,
                query_id=query_ids,
                vec_id=search.ids,
                score=search.scores,
            )
        )

    item_block_size = min(
        layout.block_items, item_count // get_shuffle_partitions(spark) + 1
    )
    replicated_queries, replicated_items = _replicate_blocks(
        queries, layout.block_queries, items, item_block_size
    )
    block_pairs = replicated_queries.groupBy(_BLOCK_PAIR_KEY).cogroup(
        replicated_items.groupBy(_BLOCK_PAIR_KEY)
    )
    rank = F.row_number().over(
        Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    )
    return (
        block_pairs.applyInArrow(
            search_block_pair, "number long, query_id long, vec_id long, score long"
        )
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def _with_norms(df: DataFrame) -> DataFrame:
    """Return ``id``, ``vector`` and ``length`` (the L2 norm) for each valid row."""
    typed_df = df.selectExpr(
        "bigint(vec_id) AS id", "cast(vector AS array<long>) AS vector"
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    has_no_nulls = F.forall("vector", lambda x: x.isNotNull())
    return typed_df.filter(F.isnotnull("id") & has_no_nulls).withColumn(
        "length", F.sqrt(squared_norm)
    )


def _compute_gram_matrix(items: DataFrame, dim: int) -> np.ndarray:
    """Sum each item's outer product with itself, first per partition and then per matrix entry."""

    def compute_partial_sums(batches: Batches) -> Batches:
        partial_gram = np.zeros((dim, dim))
        for batch in batches:
            matrix = to_padded_matrix(batch["vector"], dim).astype(float)
            partial_gram += matrix.T @ matrix
        nonzero_indices = np.flatnonzero(partial_gram)
        yield pa.record_batch(
            {"cell": nonzero_indices, "part": partial_gram.flat[nonzero_indices]}
        )

    partial_sums = items.select("vector").mapInArrow(
        compute_partial_sums, "cell long, part double"
    )
    flat_indices, sums = partial_sums.groupBy("cell").sum("part").toArrow().columns
    gram = np.zeros((dim, dim))
    gram.flat[flat_indices.to_numpy()] = sums.to_numpy()
    return gram


def _with_score_thresholds(
    queries: DataFrame,
    top_norm_items: pa.Table,
    rotation_bc: Broadcast,
    k: int,
    exclude_self: bool,
) -> DataFrame:
    """Add the score threshold ``bar``: each query's k-th best score among ``top_norm_items``."""
    items_bc = queries.sparkSession.sparkContext.broadcast(top_norm_items)

    def compute_thresholds(batches: Batches) -> Batches:
        rotation = Rotation(*rotation_bc.value)
        items = VectorBlock(items_bc.value, rotation)
        for batch in batches:
            thresholds = (
                Search(VectorBlock(batch, rotation), k, exclude_self).scan(items).bars
            )
            yield batch.append_column("bar", pa.array(thresholds))

    return queries.mapInArrow(
        compute_thresholds, "id long, vector array<long>, length double, bar long"
    )


def _replicate_blocks(
    queries: DataFrame, query_block_size: int, items: DataFrame, item_block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate queries and items to each block on the other side they must be compared with.

    Items are numbered by descending norm and queries by ascending minimum item norm (both in
    ``length``), so the target blocks always form a prefix. A histogram of each side gives its size.
    """
    norm_bucket = F.floor(F.log1p("length") / math.log(_NORM_BUCKET_RATIO)).cast("int")
    query_counts, item_counts = (
        dict(df.groupBy(norm_bucket).count().collect()) for df in (queries, items)
    )
    buckets = range(max([0, *query_counts, *item_counts]) + 2)
    query_prefix_counts = np.cumsum([query_counts.get(bucket, 0) for bucket in buckets])
    item_suffix_counts = np.cumsum(
        [item_counts.get(bucket, 0) for bucket in reversed(buckets)]
    )[::-1]

    def get_block_id(block_size: int) -> Column:
        return F.expr(f"(number - 1) div {block_size}")

    def explode_target_blocks(rows_by_bucket: np.ndarray, block_size: int) -> Column:
        block_counts_sql = ", ".join(
            f"{math.ceil(row_count / block_size)}L" for row_count in rows_by_bucket
        )
        num_blocks = F.get(F.expr(f"array({block_counts_sql})"), norm_bucket)
        return F.explode(F.when(num_blocks > 0, F.sequence(F.lit(0), num_blocks - 1)))

    # Include adjacent buckets so that rounding errors cannot drop a query-item pair.
    item_blocks = explode_target_blocks(
        np.append(item_suffix_counts[0], item_suffix_counts), item_block_size
    )
    query_blocks = explode_target_blocks(query_prefix_counts[1:], query_block_size)
    query_keys = dict(
        zip(_BLOCK_PAIR_KEY, [get_block_id(query_block_size), item_blocks])
    )
    item_keys = dict(
        zip(_BLOCK_PAIR_KEY, [query_blocks, get_block_id(item_block_size)])
    )
    return (
        queries.withColumns(query_keys).select(
            *_BLOCK_PAIR_KEY, "id", "vector", "bar", "number"
        ),
        items.withColumns(item_keys).select(*_BLOCK_PAIR_KEY, "id", "vector"),
    )
