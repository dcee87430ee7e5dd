"""Helpers for multi-step jobs: durable intermediate results and concurrent actions."""

import json
import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import reduce
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bankmart.sources.files import Location, ScratchFolder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may fall back to a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        if not configured_dir and not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="bankmart-"))
    return configured_dir or context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> ScratchFolder:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return ScratchFolder(Location(spark, get_shared_folder(spark)), prefix)


def create_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Create a folder with ``create_scratch_folder`` and return its path."""
    return create_scratch_folder(spark, prefix).path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage to survive executor loss, preserving partitions."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@dataclass(frozen=True)
class Stored:
    """A scratch table, deleted on ``discard``, ``with`` block exit or application exit."""

    rows: DataFrame
    count: int
    figures: Mapping[str, Any]
    folder: ScratchFolder

    def discard(self) -> None:
        self.folder.discard()

    def replaced_by(self, rows: DataFrame, **metrics: Column) -> "Stored":
        """Materialize ``rows``, which may depend on this table, then delete this table."""
        with self:
            return store(rows, **metrics)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()


def store(rows: DataFrame, **metrics: Column) -> Stored:
    """Write ``rows`` to a scratch table, collecting the row count and ``metrics`` in the same pass.

    Iterative jobs use this instead of ``checkpoint``: a table gives the optimizer its actual size,
    whereas a checkpoint inherits an estimate that compounds with each iteration. Upstream shuffle
    files are cleaned up immediately, since they will not be read again.
    """
    spark = rows.sparkSession
    observation = Observation()
    folder = create_scratch_folder(spark, "step")
    path = f"{folder.path}/rows"
    metric_exprs = [
        metric.alias(name) for name, metric in {**metrics, "rows": F.count("*")}.items()
    ]
    # Session config is shared across threads, so only the main thread may modify it.
    is_main_thread = threading.current_thread() is threading.main_thread()
    with (
        session_setting(spark, _SHUFFLE_CLEANUP_KEY, True)
        if is_main_thread
        else nullcontext()
    ):
        rows.observe(observation, *metric_exprs).write.parquet(path)
    observed = observation.get
    return Stored(
        spark.read.schema(rows.schema).parquet(path), observed["rows"], observed, folder
    )


class ScratchSpace:
    """A context manager that tracks a job's scratch tables and deletes them on exit."""

    def __init__(self) -> None:
        self._tables: list[Stored] = []

    def store(self, rows: DataFrame, **metrics: Column) -> Stored:
        return self.adopt(store(rows, **metrics))

    def adopt(self, table: Stored) -> Stored:
        self._tables.append(table)
        return table

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        for table in self._tables:
            table.discard()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, preferring the AQE initial partition count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_setting(spark: SparkSession, name: str, value: Any) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def create_summary_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame of run metrics without starting Python workers."""
    records_json = json.dumps(list(records), default=str)
    parsed = F.from_json(
        F.lit(records_json), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
