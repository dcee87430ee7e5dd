"""Data quality checks on staged extracts, before a load filters or casts any rows.

Each check takes the staged rows and their extract definition. Checks that run on several
extracts add a ``source_table`` column so that their results can be unioned.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.functions.parsing import any_unparseable, equals_ignore_case, text_flag
from bankmart.operators.integrity import exceeds_width
from bankmart.plans.transforms import cast_failure_flags, filter_invalid_rows
from bankmart.runtime import session_setting, store
from bankmart.schemas import FEED, Extract

PROFILED_VALUES_PER_TASK = 4_000_000


def _source(extract: Extract) -> Column:
    return F.lit(extract.name).alias("source_table")


def _unpivot_column_metrics(metrics_by_column: dict[str, Iterable[Column]]) -> Column:
    """Unpivot per-column metrics into one row per column, with ``column_name`` first."""
    structs = [
        F.struct(F.lit(name).alias("column_name"), *metrics)
        for name, metrics in metrics_by_column.items()
    ]
    return F.inline(F.array(structs))


def row_accounting(staged: DataFrame, extract: Extract) -> DataFrame:
    """Count the extracted, null-key, duplicate and retained rows.

    The duplicate count treats null as a single key, so n null-key rows are n - 1 duplicates.
    """
    counts = staged.agg(
        F.count("*").alias("rows_extracted"),
        F.count_if(F.isnull(extract.key)).alias("null_key_rows"),
        F.count_distinct(extract.key).alias("rows_kept"),
    )
    distinct_key_count = F.col("rows_kept") + F.least("null_key_rows", F.lit(1))
    duplicate_count = (F.col("rows_extracted") - distinct_key_count).alias(
        "duplicates_removed"
    )
    return counts.select(
        _source(extract),
        "rows_extracted",
        "null_key_rows",
        duplicate_count,
        "rows_kept",
    )


def key_violations(staged: DataFrame, extract: Extract) -> DataFrame:
    """Return null and duplicate keys. ``versions`` is 1 if a key's rows are exact duplicates."""
    key_counts = (
        staged.groupBy(extract.content_columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(extract.key)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("versions"))
    )
    key_value = F.col(extract.key).cast("string").alias("key_value")
    violations = key_counts.filter((F.col("row_count") > 1) | F.isnull(extract.key))
    return violations.select(_source(extract), key_value, "row_count", "versions")


def cast_failures(staged: DataFrame, extract: Extract) -> DataFrame:
    """Count each raw value that fails a date, time or numeric cast, ignoring null-key rows."""
    unparseable_values = {
        name: [F.when(cast_failed, F.col(name)).alias("raw_value")]
        for name, cast_failed in cast_failure_flags(extract).items()
    }
    return (
        filter_invalid_rows(staged, extract)
        .select(_source(extract), _unpivot_column_metrics(unparseable_values))
        .filter(F.isnotnull("raw_value"))
        .groupBy("source_table", "column_name", "raw_value")
        .agg(F.count("*").alias("occurrences"))
    )


def quarantine_impact(staged: DataFrame, extract: Extract) -> DataFrame:
    """Count quarantined rows, and their keys with and without a valid version left to load."""
    is_invalid = any_unparseable(extract.conversions)
    key_counts = (
        staged.filter(F.isnotnull(extract.key))
        .groupBy(extract.key)
        .agg(F.count_if(is_invalid).alias("unsound"), F.count("*").alias("versions"))
    )
    all_versions_invalid = F.col("unsound") == F.col("versions")
    return key_counts.filter("unsound > 0").agg(
        _source(extract),
        F.zeroifnull(F.sum("unsound")).alias("rows_quarantined"),
        F.count_if(all_versions_invalid).alias("keys_lost"),
        F.count_if(~all_versions_invalid).alias("keys_rescued"),
    )


def long_text(staged: DataFrame, extract: Extract) -> DataFrame:
    """Return string columns over their warehouse width, with violation count and maximum length."""
    metrics = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(extract.widths[name]).alias("width_limit"),
            F.count_if(is_too_long).alias("long_values"),
            F.max(F.length(name)).alias("longest"),
        )
        for name, is_too_long in exceeds_width(extract.widths).items()
    ]
    length_stats = staged.agg(F.array(metrics).alias("columns"))
    return length_stats.select(_source(extract), F.inline("columns")).filter(
        "long_values > 0"
    )


def flag_values(staged: DataFrame, extract: Extract) -> DataFrame:
    """Return each raw flag value with its row count, loaded boolean and validation status."""
    raw_value = F.col("raw_value")
    validation_status = (
        F.when(raw_value.isNull(), "MISSING")
        .when(text_flag("raw_value") | equals_ignore_case("raw_value", "false"), "OK")
        .otherwise("UNCLEAR")
    )
    unpivoted_flags = _unpivot_column_metrics(
        {name: [F.col(name).alias("raw_value")] for name in extract.flags}
    )
    return (
        staged.filter(F.isnotnull(extract.key))
        .select(_source(extract), unpivoted_flags)
        .groupBy("source_table", "column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {"loaded_value": text_flag("raw_value"), "verdict": validation_status}
        )
    )


def count_coercion_losses(feed_lines: DataFrame) -> DataFrame:
    """Count source nulls, failed casts and successful casts per feed file and cast column."""
    failure_flags = cast_failure_flags(FEED)
    file_counts = feed_lines.groupBy("file_date").agg(
        F.count("*").alias("lines"),
        *[F.count(name).alias(f"{name}_given") for name in failure_flags],
        *[
            F.count_if(cast_failed).alias(f"{name}_lost")
            for name, cast_failed in failure_flags.items()
        ],
    )

    def build_cast_metrics(name: str) -> list[Column]:
        non_null_count = F.col(f"{name}_given")
        failure_count = F.col(f"{name}_lost")
        return [
            (F.col("lines") - non_null_count).alias("staged_nulls"),
            failure_count.alias("lost_values"),
            (non_null_count - failure_count).alias("converted_values"),
        ]

    return file_counts.select(
        "file_date",
        _unpivot_column_metrics(
            {name: build_cast_metrics(name) for name in failure_flags}
        ),
    )


def profile(staged: DataFrame) -> DataFrame:
    """Profile each column as strings: null count, distinct count, maximum length and mode.

    Each task holds a counter per distinct value, so both the rows and their values are
    repartitioned across a task count that scales with table size, regardless of file compression.
    Partial aggregation between the two shuffles prevents skew from frequent values.
    """
    spark = staged.sparkSession
    min_partitions = math.ceil(
        staged.count() * len(staged.columns) / PROFILED_VALUES_PER_TASK
    )
    num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    # Salt the hash with the partition id so that exact duplicates are distributed too.
    repartitioned = staged.repartition(
        num_partitions, F.xxhash64(F.spark_partition_id(), *staged.columns)
    )
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", num_partitions),
        session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        return store(_compute_column_stats(repartitioned)).rows


def _compute_column_stats(staged: DataFrame) -> DataFrame:
    string_values = F.array([F.col(name).cast("string") for name in staged.columns])
    values = staged.select(F.posexplode(string_values).alias("position", "value"))
    # Add a zero count per column so that an empty table still gets a complete profile.
    zero_counts = staged.sparkSession.range(
        len(staged.columns), numPartitions=1
    ).select(F.col("id").cast("int"), F.lit(None), F.lit(0))
    frequencies = values.groupBy("position", "value").count().union(zero_counts)

    value, count = F.col("value"), F.col("count")
    stats = frequencies.groupBy("position").agg(
        F.sum(F.when(value.isNull(), count)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        F.min(F.when(value.isNotNull(), F.struct(-count, value)))["value"].alias(
            "top_value"
        ),
        F.max(F.when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
    )
    column_name = F.get(F.lit(staged.columns), "position").alias("column_name")
    return stats.select(column_name, *stats.columns[1:])
