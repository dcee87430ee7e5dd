"""Read and write UTF-8 CSV files with a header row and embedded quotes escaped by doubling."""

import csv
import re
import uuid
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankmart.functions.parsing import cast_strict
from bankmart.operators.joins import join_dimensions
from bankmart.runtime import checkpoint, run_in_parallel, union_all
from bankmart.schemas import FEED, Extract, Field
from bankmart.sources.files import Location

# Tokens that source systems use for missing values.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "None")

MALFORMED_LINE = "malformed_line"

# Bytes to read when detecting the header. Any valid header is much shorter.
_HEADER_BYTES = 4_096
# A null marker that never occurs in the data keeps quoted empty strings distinct from null.
_DIALECT_OPTIONS = {"escape": '"', "nullValue": uuid.uuid4().hex}


@dataclass(frozen=True)
class CsvFormat:
    """Parsing options for a source system's CSV files.

    Unquoted empty fields and fields matching ``missing_tokens`` are always null. The parser depends
    only on ``line_breaks``, so file size never affects the parsed values. If enabled, quoted fields
    may span lines and each file is parsed by one task. If disabled, files are split across tasks,
    and lines containing only spaces are skipped rather than treated as malformed.
    """

    missing_tokens: Collection[str] = ()
    line_breaks: bool = True


VERBATIM = CsvFormat()
WITH_MISSING_TOKENS = CsvFormat(MISSING_TOKENS)


class HeaderError(ValueError):
    """Raised when a CSV header contains a column that is not in the extract's schema."""


@dataclass(frozen=True)
class _Layout:
    """A file's headers and line separator, detected from its first line."""

    headers: tuple[str, ...]
    line_end: str = "\n"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder of CSV files that round-trip losslessly with ``VERBATIM``."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession, path: str, extract: Extract, csv_format: CsvFormat = VERBATIM
) -> DataFrame:
    """Read a file or folder as a staging table, matching columns by each file's header.

    Columns missing from the header are null. An unknown header, a line with the wrong number of
    fields or an invalid value in a numeric field fails the job.
    """
    files_by_layout = _group_files_by_layout(spark, path)
    if not files_by_layout:
        raise FileNotFoundError(f"{path} holds no CSV file")
    return _cast_to_staged_types(
        _read_fields(spark, files_by_layout, extract, csv_format), extract
    )


def stream_csv(
    spark: SparkSession,
    input_dir: str,
    extract: Extract,
    csv_format: CsvFormat,
    files_per_batch: int,
) -> DataFrame:
    """Stream existing and new files from a folder, parsing them as ``read_csv`` does.

    All files must have the same header line. If the folder is empty, the declared header is used.
    """
    source_fields = [
        field for field in extract.fields if field.header or not field.bookkeeping
    ]
    default_layout = _Layout(
        tuple(field.header or field.name for field in source_fields)
    )
    layout = next(iter(_group_files_by_layout(spark, input_dir)), default_layout)
    reader = spark.readStream.options(
        **_reader_options(layout, csv_format), mode="FAILFAST"
    )
    reader.options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
    lines = reader.csv(input_dir, _string_schema(layout.headers))
    return _cast_to_staged_types(
        lines.select(_map_columns_by_header(layout, extract, csv_format)), extract
    )


def read_feed_lines(
    spark: SparkSession, path: str, csv_format: CsvFormat = VERBATIM
) -> DataFrame:
    """Read payment feed files as ``trx_raw`` rows with an extra ``malformed_line`` column.

    That column holds the raw line if it has the wrong number of fields, and is null otherwise.
    ``file_date`` is the last ``yyyy-MM-dd`` in the file path. ``line_no`` is sequential across
    files, ordered by date and then by name.
    """
    files_by_layout = _group_files_by_layout(spark, path) or {
        _Layout((FEED.key,)): [path]
    }
    raw_df = _read_fields(spark, files_by_layout, FEED, csv_format, with_malformed=True)
    date_in_path = F.regexp_extract(
        "_split.file_path", r"^.*(\d{4}-\d\d-\d\d)", 1
    ).try_cast("date")
    lines = checkpoint(
        _cast_to_staged_types(raw_df, FEED).withColumn(
            "_tick", F.monotonically_increasing_id()
        )
    )

    # Generated IDs are consecutive within an input split. The unpartitioned window only processes
    # one row per split, the same scale as Spark's own file listing.
    split_window = Window.orderBy("_delivered", "_split")
    split_offsets = (
        lines.groupBy("_split")
        .agg(F.count("*").alias("_lines"), F.max("_tick").alias("_last_tick"))
        .withColumn("_delivered", date_in_path)
        .withColumn("_shift", F.sum("_lines").over(split_window) - F.col("_last_tick"))
    )
    # A CSV export of the staging table keeps its original file dates and line numbers.
    ingestion_metadata = {
        "file_date": F.coalesce("file_date", "_delivered"),
        "line_no": F.coalesce("line_no", F.col("_tick") + F.col("_shift")),
    }
    numbered_lines = join_dimensions(lines, {"_split": split_offsets}).withColumns(
        ingestion_metadata
    )
    return numbered_lines.select(*FEED.columns, MALFORMED_LINE)


def _group_files_by_layout(spark: SparkSession, path: str) -> dict[_Layout, list[str]]:
    """Group the files under ``path`` by layout, skipping empty files."""
    files = Location(spark, path).data_files()
    files_by_layout = defaultdict(list)
    read_actions = [
        partial(Location(spark, file).head, _HEADER_BYTES) for file in files
    ]
    for file, head in zip(files, run_in_parallel(spark, read_actions)):
        if header_match := re.search(
            r"([^\r\n]+)(\r\n|\r)?", head.decode("utf-8-sig", "replace")
        ):
            files_by_layout[
                _Layout(
                    tuple(next(csv.reader([header_match[1]]))), header_match[2] or "\n"
                )
            ].append(file)
    return files_by_layout


def _read_fields(
    spark: SparkSession,
    files_by_layout: dict[_Layout, list[str]],
    extract: Extract,
    csv_format: CsvFormat,
    with_malformed: bool = False,
) -> DataFrame:
    """Read all fields as strings, failing on malformed records by default.

    ``with_malformed`` captures them in ``MALFORMED_LINE`` instead and adds a ``_split`` column.
    """
    mode, extra_columns = (
        ("PERMISSIVE", [MALFORMED_LINE]) if with_malformed else ("FAILFAST", [])
    )
    input_split = F.struct("_metadata.file_path", "_metadata.file_block_start").alias(
        "_split"
    )

    def read_files(layout: _Layout, files: list[str]) -> DataFrame:
        columns = _map_columns_by_header(layout, extract, csv_format)
        reader = spark.read.options(**_reader_options(layout, csv_format), mode=mode)
        escaped_paths = [re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", file) for file in files]
        lines = reader.csv(
            escaped_paths, _string_schema([*layout.headers, *extra_columns])
        )
        return lines.select(*columns, *extra_columns, input_split)

    raw_df = union_all(read_files(*group) for group in files_by_layout.items())
    return raw_df if with_malformed else raw_df.drop("_split")


def _reader_options(layout: _Layout, csv_format: CsvFormat) -> dict:
    # Set lineSep explicitly: auto-detection also normalizes line endings inside quoted fields.
    multiline_options = (
        {"multiLine": True, "lineSep": layout.line_end}
        if csv_format.line_breaks
        else {}
    )
    return {
        "header": True,
        # Validate each file's header instead of binding its fields by position.
        "enforceSchema": False,
        "columnNameOfCorruptRecord": MALFORMED_LINE,
        **multiline_options,
        **_DIALECT_OPTIONS,
    }


def _string_schema(names: Collection[str]) -> str:
    return ", ".join(f"`{name}` string" for name in names)


def _map_columns_by_header(
    layout: _Layout, extract: Extract, csv_format: CsvFormat
) -> list[Column]:
    """Build the expressions that map a file's headers to the extract's columns."""
    column_by_header = {name: name for name in extract.columns}
    column_by_header.update(
        {field.header: field.name for field in extract.fields if field.header}
    )
    unknown_headers = [
        header for header in layout.headers if header not in column_by_header
    ]
    if unknown_headers:
        raise HeaderError(
            f"These headers are unknown to {extract.name}: {', '.join(unknown_headers)}"
        )
    header_by_column = {column_by_header[header]: header for header in layout.headers}

    def build_column(field: Field) -> Column:
        if field.name not in header_by_column:
            return F.lit(None).cast("string")
        value = F.col(header_by_column[field.name])
        null_tokens = {
            *csv_format.missing_tokens,
            *([] if field.staged_type == "string" else [""]),
        }
        return F.when(~value.isin(sorted(null_tokens)), value) if null_tokens else value

    return [build_column(field).alias(field.name) for field in extract.fields]


def _cast_to_staged_types(raw_df: DataFrame, extract: Extract) -> DataFrame:
    fields_to_cast = [
        field for field in extract.fields if field.staged_type != "string"
    ]
    return raw_df.withColumns(
        {f.name: cast_strict(f.name, f.staged_type) for f in fields_to_cast}
    )
