"""Normalize non-ISO dates during staging and report which formats the values matched."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.functions.parsing import cast_lenient
from bankmart.functions.spellings import get_date_columns
from bankmart.plans.targets import TARGETS
from bankmart.runtime import run_in_parallel, union_all
from bankmart.schemas import TIME, Extract
from bankmart.sources.tables import Table
from bankmart.warehouse import Warehouse


def normalize_dates(source: Warehouse, staging_dir: str) -> DataFrame:
    """Overwrite each extract's staging table with normalized dates, if it has date columns.

    Returns the value count and the earliest and latest value per table, column and
    ``matched_form``: ``MISSING``, ``ISO``, the name of a source date format, or ``BAD``.
    """
    extracts_with_dates = [
        target.extract
        for target in TARGETS.values()
        if get_date_columns(target.extract)
    ]
    extracts = [extract for extract in extracts_with_dates if source.is_staged(extract)]
    if not extracts:
        raise FileNotFoundError(f"{source.folder} holds no extract with dates")

    def stage_extract(extract: Extract) -> None:
        Table(source.spark, f"{staging_dir}/{extract.name}").replace(
            source.staged(extract)
        )

    run_in_parallel(
        source.spark, [partial(stage_extract, extract) for extract in extracts]
    )
    return (
        union_all(_parse_date_values(source, extract) for extract in extracts)
        .groupBy("source_table", "column_name", "reading.matched_form")
        .agg(
            F.count("*").alias("value_count"),
            F.min("reading.value").alias("earliest_at"),
            F.max("reading.value").alias("latest_at"),
        )
    )


def _parse_date_values(source: Warehouse, extract: Extract) -> DataFrame:
    """Return one row per raw date or timestamp, with its matched format and parsed value."""

    def build_result(format_name: str, value: Column) -> Column:
        return F.struct(
            F.lit(format_name).alias("matched_form"), value.cast(TIME).alias("value")
        )

    def parse_column(name: str, dtype: str) -> Column:
        candidates = [("ISO", cast_lenient(name, dtype))]
        candidates += [(fmt.name, fmt.read(name, dtype)) for fmt in source.date_forms]
        return F.coalesce(
            F.when(F.isnull(name), build_result("MISSING", F.lit(None))),
            *[
                F.when(value.isNotNull(), build_result(format_name, value))
                for format_name, value in candidates
            ],
            build_result("BAD", F.lit(None)),
        )

    date_columns = get_date_columns(extract)
    return (
        source.delivered(extract)
        .select(
            [
                parse_column(name, dtype).alias(name)
                for name, dtype in date_columns.items()
            ]
        )
        .unpivot([], list(date_columns), "column_name", "reading")
        .withColumn("source_table", F.lit(extract.name))
    )
