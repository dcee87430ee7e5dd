"""Streaming sources that read a landing folder or replay a stored extract."""

import math

from pyspark.sql import DataFrame, SparkSession

from bankmart.schemas import Extract
from bankmart.sources.csv import CsvFormat, stream_csv

REPLAY_BATCHES = 3


def stream_inbox(
    spark: SparkSession,
    inbox_path: str,
    extract: Extract,
    files_per_batch: int = 1_000,
    csv_format: CsvFormat | None = None,
) -> DataFrame:
    """Stream existing and new files as staged rows: CSV if ``csv_format`` is set, else Parquet."""
    if csv_format:
        return stream_csv(spark, inbox_path, extract, csv_format, files_per_batch)
    reader = spark.readStream.schema(extract.schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(inbox_path)


def replay_extract(
    staged: DataFrame,
    inbox_path: str,
    extract: Extract,
    num_batches: int = REPLAY_BATCHES,
    stored_at: str | None = None,
) -> DataFrame:
    """Replay a stored extract, unchanged, in micro-batches for a backfill.

    ``stored_at`` is a Parquet path holding exactly these rows. If it has enough files to fill the
    batches, it is read in place. Otherwise the rows are split into files in a new ``inbox_path``.
    """
    spark = staged.sparkSession
    if stored_at:
        num_files = len(staged.inputFiles())
        files_per_batch = math.ceil(num_files / num_batches)
        if num_files > files_per_batch * (num_batches - 1) > 0:
            return stream_inbox(spark, stored_at, extract, files_per_batch)
    target_num_files = num_batches * spark.sparkContext.defaultParallelism
    rows_per_file = math.ceil(staged.count() / target_num_files)
    staged.write.option("maxRecordsPerFile", rows_per_file).parquet(inbox_path)
    num_files = len(spark.read.schema(extract.schema).parquet(inbox_path).inputFiles())
    return stream_inbox(
        spark, inbox_path, extract, max(math.ceil(num_files / num_batches), 1)
    )
