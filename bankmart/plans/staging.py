"""Ingest CSV files into staging tables that support parallel reads and column pruning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.spellings import DateFormat, respell_dates
from bankmart.runtime import run_in_parallel
from bankmart.schemas import FEED, Extract
from bankmart.sources.csv import (
    MALFORMED_LINE,
    WITH_MISSING_TOKENS,
    CsvFormat,
    read_csv,
    read_feed_lines,
)
from bankmart.sources.tables import Table


def stage_csv(
    spark: SparkSession,
    path: str,
    extract: Extract,
    staging_dir: str,
    csv_format: CsvFormat = WITH_MISSING_TOKENS,
    date_formats: Sequence[DateFormat] = (),
) -> DataFrame:
    """Overwrite an extract's staging table from CSV and return the stored rows."""
    df = respell_dates(
        read_csv(spark, path, extract, csv_format), extract, date_formats
    )
    return Table(spark, f"{staging_dir}/{extract.name}").replace(df)


def stage_feed(
    spark: SparkSession,
    path: str,
    staging_dir: str,
    csv_format: CsvFormat = WITH_MISSING_TOKENS,
    date_formats: Sequence[DateFormat] = (),
) -> DataFrame:
    """Overwrite the feed's staging table from a folder of daily files.

    Lines with the wrong number of fields are written to ``malformed`` instead. Returns a daily
    summary that accounts for every input line.
    """
    lines_df = respell_dates(
        read_feed_lines(spark, path, csv_format), FEED, date_formats
    )
    valid_df = lines_df.filter(F.isnull(MALFORMED_LINE)).drop(MALFORMED_LINE)
    invalid_df = lines_df.select("line_no", "file_date", MALFORMED_LINE).dropna(
        subset=MALFORMED_LINE
    )
    staged, malformed = run_in_parallel(
        spark,
        [
            lambda: Table(spark, f"{staging_dir}/{FEED.name}").replace(valid_df),
            lambda: Table(spark, f"{staging_dir}/malformed/{FEED.name}").replace(
                invalid_df
            ),
        ],
    )
    return summarize_deliveries(staged, malformed)


def summarize_deliveries(staged: DataFrame, malformed: DataFrame) -> DataFrame:
    """Count total, malformed and staged lines, and staged null fields, per ``file_date``."""
    is_staged = F.isnull(MALFORMED_LINE)
    null_count = sum(F.isnull(name).cast("int") for name in FEED.content_columns)
    lines_df = staged.unionByName(malformed, allowMissingColumns=True)
    return lines_df.groupBy("file_date").agg(
        F.count("*").alias("lines_read"),
        F.count_if(~is_staged).alias("lines_malformed"),
        F.count_if(is_staged).alias("lines_staged"),
        F.sum(F.when(is_staged, null_count).otherwise(0)).alias("null_fields"),
    )
