"""Streaming upserts into the warehouse tables that reports and views read."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.clock import Clock
from bankmart.operators.bloom import filter_possible_matches, split_by_possible_match
from bankmart.operators.dedupe import keep_first
from bankmart.operators.merge import merge_into
from bankmart.plans.targets import Target
from bankmart.runtime import ScratchSpace
from bankmart.streaming.job import StreamingJob, is_batch_committed


class Ingest(StreamingJob):
    """Upserts the top-ranked record for each key, across all batches, into ``target``.

    The job's folder is the warehouse. ``ranking`` orders a key's records by the staged columns
    ``ranked_by``. The typed table does not keep these, so they are logged in ``arrived`` for each
    upserted record. A record that outranks all logged ones is merged as in an incremental load, so
    it also replaces a row written by a batch load. The job must be the table's only active writer.
    """

    target: Target
    ranked_by: tuple[str, ...]
    ranking: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self.target.table(spark, folder)
        self.arrived = self.target.arrivals(spark, folder)

    @abstractmethod
    def versions(self, staged: DataFrame) -> DataFrame:
        """Return the staged rows that are eligible for upsert."""

    @abstractmethod
    def convert(self, deduplicated: DataFrame) -> DataFrame:
        """Convert staged rows to the target schema, excluding the load timestamp."""

    def transform(self, staged: DataFrame) -> DataFrame:
        return staged

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Log upserted records last, so a retry after a partial failure merges the same ones again.
        if is_batch_committed(self.arrived, batch_id):
            return
        key, clock = self.target.key, Clock.now()
        loaded_at = clock.stamp.alias("etl_loaded_at")
        load_month = f"{clock.loaded_at:%Y-%m}-01"
        key_range = tuple(batch_df.agg(F.min(key), F.max(key)).first())
        with ScratchSpace() as scratch:
            deduplicated = self._winners(batch_df, key_range, scratch)
            upserts = self.convert(deduplicated).select("*", loaded_at)
            merge_into(self.table, upserts, [key], key_range=key_range)
            log_entries = deduplicated.select(key, *self.ranked_by, loaded_at)
            self.arrived.append(log_entries, only_month=load_month, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("etl_loaded_at")

    def _winners(
        self, batch_df: DataFrame, key_range: tuple, scratch: ScratchSpace
    ) -> DataFrame:
        """Return the batch's top record per key, unless an earlier record ties or outranks it.

        Unique keys need no ranking, so keys are counted first and only records with potentially
        duplicate keys are shuffled, ranked and materialised.
        """
        key = self.target.key
        history = batch_df.select(key).filter("false")
        if self.arrived.exists():
            history = self.arrived.read().filter(F.col(key).between(*key_range))
        is_new = F.lit(True).alias("is_new")
        keys = batch_df.select(key, is_new).union(history.select(key, F.lit(False)))
        flagged_keys = keys.groupBy(key).agg(
            ((F.count("*") > 1) & F.max("is_new")).alias("repeats")
        )
        duplicate_keys = scratch.store(flagged_keys.filter("repeats").select(key)).rows

        possible_duplicates, unique_rows = split_by_possible_match(
            self.versions(batch_df), duplicate_keys, key
        )
        candidates = possible_duplicates.select("*", is_new).unionByName(
            filter_possible_matches(history, duplicate_keys, key),
            allowMissingColumns=True,
        )
        top_ranked = keep_first(candidates, key, [*self.ranking, "is_new NULLS FIRST"])
        deduplicated = scratch.store(
            top_ranked.filter("is_new").select(batch_df.columns)
        )
        return unique_rows.unionByName(deduplicated.rows)
