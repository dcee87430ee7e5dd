"""Base class and helpers for streaming jobs: checkpointing, backfills and idempotent appends."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bankmart.runtime import create_scratch_path
from bankmart.schemas import Extract
from bankmart.sources.tables import Table
from bankmart.streaming.inbox import replay_extract
from bankmart.warehouse import Warehouse


class StreamingJob(ABC):
    """A streaming job that maintains one output table. Its checkpoint and tables share one folder.

    On restart, Spark replays the batch that was in progress. ``store`` must therefore be
    idempotent, or detect the replay with ``is_batch_committed``.
    """

    name: str
    sources: tuple[Extract, ...]
    month_column: str | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table = Table(spark, f"{folder}/{self.name}", self.month_column)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan from one stream of staged rows for each of ``sources``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the plan's output to the table."""

    def result(self) -> DataFrame:
        """Return the job's current output."""
        return self.table.read()

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without an ``interval``, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(*streams)
            .writeStream.option(
                "checkpointLocation", f"{self.folder}/checkpoints/{self.name}"
            )
            .foreachBatch(self.store)
            .trigger(**trigger)
            .start()
        )

    def backfill(self, source: Warehouse) -> DataFrame:
        """Stream the source's stored extracts through the job and return the result."""
        inbox_path = create_scratch_path(self.spark, "inbox")
        streams = [
            replay_extract(
                source.staged(e),
                f"{inbox_path}/{e.name}",
                e,
                stored_at=source.parquet_path(e),
            )
            for e in self.sources
        ]
        self.start(*streams).awaitTermination()
        return self.result()


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the table's current version was published with this ``batch_id``."""
    return table.current().properties.get("batch_id") == batch_id


def append_once(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append a batch's rows to a table, unless the batch is already committed."""
    table.create_if_absent(rows.schema)
    if not is_batch_committed(table, batch_id):
        table.append(rows, batch_id=batch_id)
