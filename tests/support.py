"""Helpers for building small inputs and for comparing results with DuckDB."""

import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from bankmart import build_session
from bankmart.definitions import inline_dependencies, statements
from bankmart.plans.transforms import fact_transactions
from bankmart.runtime import get_shared_folder, create_summary_df
from bankmart.schemas import TRANSACTIONS, Extract
from bankmart.sources.files import Location

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def create_local_session() -> SparkSession:
    """Create a local session with partition coalescing disabled and a time zone that has DST.

    Even tiny inputs stay in multiple partitions, and failed tasks are retried as on a cluster.
    """
    spark = build_session(
        "local[4,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a multi-partition DataFrame from tuples."""
    columns = create_summary_df(spark, [], schema).columns
    return create_summary_df(
        spark, [dict(zip(columns, row)) for row in rows], schema
    ).repartition(3)


def staged(spark: SparkSession, extract: Extract, rows: Iterable[Mapping]) -> DataFrame:
    """Create a staging DataFrame with the extract's schema; unspecified columns are null."""
    return create_summary_df(spark, rows, extract.schema).repartition(3)


def facts(
    spark: SparkSession, columns: str, rows: Iterable[tuple], **defaults
) -> DataFrame:
    """Build transaction facts from values for the given staging ``columns``.

    By default, transaction IDs start at 1, the account ID is 1 and the status is SUCCESS.
    """
    base_record = {"account_id": 1, "status": "SUCCESS", **defaults}
    records = [
        {
            "transaction_id": transaction_id,
            **base_record,
            **dict(zip(columns.split(), row)),
        }
        for transaction_id, row in enumerate(rows, 1)
    ]
    return fact_transactions(staged(spark, TRANSACTIONS, records))


def list_scratch_tables(spark: SparkSession) -> set[str]:
    """Return the names of the existing scratch tables."""
    names = Location(spark, get_shared_folder(spark)).names()
    return {name for name in names if name.startswith("step-")}


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.select(*columns or "*").collect()), key=_nulls_first_key
    )


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def get_statement_name(query: str) -> str | None:
    """Return the name of a query's SQL definition, if any; load queries use their table's."""
    return next(
        (name for name in (query, query.removeprefix("load_")) if name in statements()),
        None,
    )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for table in Path(folder).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.sql(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
    return connection


def fetch_sql_rows(folder: str, statement: str) -> list[tuple]:
    """Return the rows of a DuckDB statement, which may reference SQL definitions as tables."""
    with connect_duckdb(folder) as connection:
        return connection.sql(inline_dependencies(statement)).fetchall()


def assert_equals_sql(result_df: DataFrame, folder: str, statement: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order.

    Doubles are compared to nine significant digits.
    """
    with connect_duckdb(folder) as connection:
        expected = connection.sql(statement)
        duckdb_types = [str(dtype).lower() for dtype in expected.types]
        spark_types = [_SPARK_TYPES.get(dtype, dtype) for dtype in duckdb_types]
        assert result_df.dtypes == list(
            zip(expected.columns, spark_types)
        ), result_df.dtypes
        expected_rows = expected.fetchall()

    def sort_key(row: tuple) -> list:
        return _nulls_first_key(
            tuple(value for value, dtype in zip(row, duckdb_types) if dtype != "double")
        )

    actual_rows = [tuple(row) for row in result_df.collect()]
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=sort_key), sorted(expected_rows, key=sort_key)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
