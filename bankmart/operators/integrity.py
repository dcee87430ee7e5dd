"""Relational integrity checks, expressed as queries that return constraint violations.

Each check aggregates before joining, so even a heavily skewed value contributes only one row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.runtime import union_all


class IntegrityError(RuntimeError):
    """Raised when rows about to be published violate a constraint."""


def violation_reasons(violations: Mapping[str, Column]) -> Column:
    """Return the semicolon-separated names of a row's violations, or null if there are none."""
    reasons = F.concat_ws(
        "; ", *[F.when(condition, name) for name, condition in violations.items()]
    )
    return F.nullif(reasons, F.lit(""))


def exceeds_width(max_lengths: Mapping[str, int]) -> dict[str, Column]:
    """Return a predicate per column for values that exceed its maximum length in code points."""
    return {
        name: F.length(name) > max_length for name, max_length in max_lengths.items()
    }


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values of ``column``, with their row counts in ``holders``."""
    counts_df = (
        df.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("holders"))
    )
    return counts_df.filter("holders > 1")


def find_missing_parent_keys(
    child_df: DataFrame, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``child_column``, ``missing_key`` and ``child_rows`` for orphaned non-null keys.

    ``parent_keys`` maps each child column to a single-column DataFrame of valid integer keys. All
    foreign keys are checked in a single scan of ``child_df``.
    """
    child_keys_df = (
        child_df.select([F.col(name).cast("bigint") for name in parent_keys])
        .unpivot([], list(parent_keys), "child_column", "missing_key")
        .filter(F.isnotnull("missing_key"))
        .groupBy("child_column", "missing_key")
        .agg(F.count("*").alias("child_rows"))
    )
    parent_keys_df = union_all(
        keys_df.toDF("missing_key").withColumn("child_column", F.lit(name))
        for name, keys_df in parent_keys.items()
    )
    # Use an outer join because the optimizer would push an anti join below the aggregation.
    lookup_df = parent_keys_df.distinct().withColumn("_found", F.lit(True))
    joined_df = child_keys_df.join(lookup_df, ["child_column", "missing_key"], "left")
    return joined_df.filter("_found IS NULL").drop("_found")


def require_primary_key(
    df: DataFrame, key_cols: Sequence[str], required_cols: Sequence[str] = ()
) -> int:
    """Return the row count, or raise on duplicate keys or nulls in key or required columns."""
    non_null_cols = [*key_cols, *required_cols]
    has_null = F.array_contains(
        F.array([F.isnull(name) for name in non_null_cols]), True
    )
    key_counts_df = df.groupBy(*key_cols).agg(
        F.count("*").alias("_rows"), F.count_if(has_null).alias("_incomplete")
    )
    totals_df = key_counts_df.agg(
        F.sum("_rows"), F.count_if(F.col("_rows") > 1), F.sum("_incomplete")
    )
    row_count, duplicate_key_count, null_row_count = totals_df.first()
    if duplicate_key_count:
        raise IntegrityError(
            f"{duplicate_key_count} values of the key ({', '.join(key_cols)}) are repeated"
        )
    if null_row_count:
        raise IntegrityError(
            f"{null_row_count} rows have a null in one of: {', '.join(non_null_cols)}"
        )
    return row_count or 0
