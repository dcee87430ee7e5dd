"""Streaming aggregations that count each event once, even if it is duplicated or arrives late."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.runtime import ScratchSpace
from bankmart.sources.tables import Table
from bankmart.streaming.job import StreamingJob, is_batch_committed


class EventSummary(StreamingJob):
    """Base class for jobs that incrementally aggregate deduplicated events.

    ``transform`` returns the relevant rows, projected to the columns that identify an event.
    Processed events are stored in ``seen``, partitioned by the month of ``event_time``. New events
    are aggregated separately and then merged with the stored rows of the affected partitions.
    """

    event_time: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = Table(spark, f"{folder}/seen_events/{self.name}", self.event_time)

    @abstractmethod
    def summarise(self, events: DataFrame) -> DataFrame:
        """Compute partial aggregates for ``events``, in the output table's schema."""

    @abstractmethod
    def unite(self, summaries: DataFrame) -> DataFrame:
        """Merge partial aggregates computed from disjoint sets of events."""

    def further_months(self, summary: DataFrame) -> set[str]:
        """Return the month partitions that a batch's summary can affect, besides its own."""
        return set()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Mark events as seen last, so a retry after a partial failure finds the same new events.
        if is_batch_committed(self.seen, batch_id):
            return
        self.seen.create_if_absent(batch_df.schema)
        with ScratchSpace() as scratch:
            deduplicated = scratch.store(
                batch_df.distinct(), months=F.collect_set(self.seen.month)
            )
            overlapping_months = self.seen.months().intersection(
                deduplicated.figures["months"]
            )
            new_events = deduplicated.rows
            if overlapping_months:
                new_events = scratch.store(
                    new_events.subtract(self.seen.read(months=overlapping_months))
                ).rows
            if not is_batch_committed(self.table, batch_id):
                self._count(new_events, batch_id, scratch)
            self.seen.append(new_events, batch_id=batch_id)

    def _count(
        self, new_events: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> None:
        summary = scratch.store(
            self.summarise(new_events), months=F.collect_set(self.table.month)
        )
        self.table.create_if_absent(summary.rows.schema)
        if summary.count:
            months = self.further_months(summary.rows).union(summary.figures["months"])
            merged = self.unite(
                self.table.read(months=months).unionByName(summary.rows)
            )
            self.table.publish(self.table.draft(merged, months), batch_id=batch_id)
