"""Deterministic deduplication by key, independent of input order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def keep_first(df: DataFrame, key_col: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row per key, ordered by SQL expressions such as ``file_date DESC``.

    Spark also applies the rank limit before the shuffle, so each input partition emits at most one
    row per key, regardless of the number of duplicates.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {key_col} ORDER BY {', '.join(order_by)}) AS _rank"
    return df.selectExpr("*", rank_expr).filter("_rank = 1").drop("_rank")


def deduplicate_by_key(
    df: DataFrame, key_col: str, columns: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ``columns`` ascending (nulls last, strings by code point)."""
    return keep_first(
        df, key_col, [f"{name} NULLS LAST" for name in columns if name != key_col]
    )
