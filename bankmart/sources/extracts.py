"""Locate and read extracts from CSV files, Parquet files or staging tables."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.schemas import FEED, Extract
from bankmart.sources.csv import (
    MALFORMED_LINE,
    VERBATIM,
    CsvFormat,
    read_csv,
    read_feed_lines,
)
from bankmart.sources.files import Location
from bankmart.sources.tables import Table


def _find_extract_paths(folder: Location, extract: Extract) -> Iterator[str]:
    names = [f"{extract.name}{suffix}" for suffix in (".parquet", ".csv", "")]
    candidates = (
        folder / name for name in (*names, f"{extract.name.removeprefix('stg_')}.csv")
    )
    return (candidate.path for candidate in candidates if candidate.exists())


def has_extract(spark: SparkSession, folder: str, extract: Extract) -> bool:
    """Return whether ``folder`` contains the extract under one of its expected names."""
    return any(_find_extract_paths(Location(spark, folder), extract))


def find_extract(spark: SparkSession, source: str, extract: Extract) -> str:
    """Resolve the path of an extract.

    A ``source`` ending in ``.parquet`` or ``.csv`` is used directly. Otherwise it is searched as a
    folder for ``<name>.parquet``, ``<name>.csv`` or the staging table ``<name>``. The first two
    may be single files or folders, and CSV names may omit the ``stg_`` prefix.
    """
    folder = Location(spark, source)
    if folder.path.endswith((".parquet", ".csv")):
        return folder.path
    path = next(_find_extract_paths(folder, extract), None)
    if path is None:
        raise FileNotFoundError(f"{source} holds no extract named {extract.name}")
    return path


def is_csv(spark: SparkSession, source: str, extract: Extract) -> bool:
    return find_extract(spark, source, extract).endswith(".csv")


def read_extract(
    spark: SparkSession, source: str, extract: Extract, csv_format: CsvFormat = VERBATIM
) -> DataFrame:
    """Read an extract with its declared schema, matching columns by name."""
    path = find_extract(spark, source, extract)
    if path.endswith(".parquet"):
        return spark.read.schema(extract.schema).parquet(path)
    if not path.endswith(".csv"):
        return Table(spark, path).read().select(extract.columns)
    if extract != FEED:
        return read_csv(spark, path, extract, csv_format)
    error_message = F.concat(F.lit("Malformed feed line: "), MALFORMED_LINE)
    is_well_formed = F.assert_true(F.isnull(MALFORMED_LINE), error_message).isNull()
    return (
        read_feed_lines(spark, path, csv_format)
        .filter(is_well_formed)
        .drop(MALFORMED_LINE)
    )
