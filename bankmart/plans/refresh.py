"""Resumable nightly refresh of the star schema, in dependency order with constraints enforced."""

import logging
from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions.money import sum_money
from bankmart.operators.integrity import (
    find_missing_parent_keys,
    violation_reasons,
    find_duplicate_values,
)
from bankmart.operators.joins import join_sized_dimensions, estimate_size_bytes
from bankmart.plans import targets
from bankmart.plans.loads import PreparedLoad, prepare_load
from bankmart.plans.targets import Target
from bankmart.plans.transforms import convert_to_facts
from bankmart.runtime import ScratchSpace, run_in_parallel, create_summary_df
from bankmart.schemas import MONEY_TOTAL
from bankmart.sources.files import Location
from bankmart.warehouse import Warehouse

log = logging.getLogger(__name__)

# Tables within a stage load in parallel, after all earlier stages have been published.
LOAD_STAGES = (
    (
        targets.DIM_BRANCHES,
        targets.DIM_CHANNELS,
        targets.DIM_DATES,
        targets.DIM_CUSTOMERS,
    ),
    (targets.DIM_ACCOUNTS,),
    (targets.FACT_TRANSACTIONS,),
    (targets.DIM_FRAUDS,),
)
MAX_ATTEMPTS_PER_RUN = 2

_SUMMARY_SCHEMA = (
    "target_table string, attempts int, published_in_run int, rows_staged bigint, "
    f"rows_rejected bigint, rows_published bigint, total_amount {MONEY_TOTAL}"
)


class RefreshStopped(Exception):
    """Raised when a refresh is stopped on request. Rerunning it resumes the unfinished tables."""


class Journal:
    """Persistent event log for a refresh, with one numbered file per event, grouped by subject."""

    def __init__(self, folder: Location):
        self.folder = folder

    def count(self, subject: str, event: str) -> int:
        return len((self.folder / subject / event).names())

    def record(self, subject: str, event: str, **details) -> int:
        """Record an event and return its updated occurrence count."""
        sequence_number = self.count(subject, event) + 1
        (self.folder / subject / event / f"{sequence_number}.json").create_json(details)
        return sequence_number

    def first(self, subject: str, event: str) -> dict | None:
        """Return the details of the first matching event, or None if there is none."""
        event_file = self.folder / subject / event / "1.json"
        return event_file.read_json() if event_file.exists() else None


class Refresh:
    """A refresh of the seven star schema tables from source extracts.

    The source's clock identifies the refresh. Rerunning with the same clock is idempotent:
    only unfinished tables are loaded.
    """

    def __init__(self, source: Warehouse, warehouse_dir: str):
        self.spark = source.spark
        self.source = source
        self.warehouse = Warehouse(source.spark, warehouse_dir, source.clock)
        self.name = (
            f"{source.clock.as_of:%Y%m%d}-{source.clock.loaded_at:%Y%m%dT%H%M%S%f}"
        )
        self.journal = Journal(
            Location(self.spark, warehouse_dir) / "refreshes" / self.name
        )

    def run(self, should_stop: Callable[[Target], bool] = lambda target: False) -> None:
        """Load the unfinished tables, then register all tables as views for ``spark.sql``.

        ``should_stop`` is called after each table is written, just before it is published.
        A failed load is retried once; if the retry fails, later stages do not run.
        """
        pending = [target for target in targets.STAR if not self._is_finished(target)]
        if pending:
            run_number = self.journal.record(
                "refresh", "started", source=self.source.folder
            )
            with ScratchSpace() as scratch:
                get_staged = cache(
                    lambda target: self.source.parsed(target.extract, scratch)
                )
                # CSV parsing has no table dependencies, so it runs while the first stage loads.
                prefetch_tasks = [
                    partial(self._parse, t, get_staged)
                    for t in pending
                    if t not in LOAD_STAGES[0]
                ]
                for stage in LOAD_STAGES:
                    stage_targets = [target for target in stage if target in pending]
                    load_tasks = [
                        partial(self._load, t, get_staged, run_number, should_stop)
                        for t in stage_targets
                    ]
                    run_in_parallel(self.spark, [*prefetch_tasks, *load_tasks])
                    prefetch_tasks = []
        self.warehouse.register_views()

    def summary(self) -> DataFrame:
        """Return the attempt count, publishing run and row counts for each finished table."""
        records = []
        for target in targets.STAR:
            finished_event = self.journal.first(target.name, "finished")
            if finished_event is None:
                continue
            record = {
                **finished_event["load"],
                "attempts": self.journal.count(target.name, "started"),
                "published_in_run": finished_event["run"],
                "rows_published": finished_event["load"]["rows_loaded"],
            }
            if target is targets.FACT_TRANSACTIONS:
                record["total_amount"] = self.warehouse.facts.agg(
                    sum_money("amount")
                ).first()[0]
            records.append(record)
        return create_summary_df(self.spark, records, _SUMMARY_SCHEMA)

    def _is_finished(self, target: Target) -> bool:
        if self.journal.count(target.name, "finished"):
            return True
        # A run may have exited after publishing a table but before recording it in the journal.
        properties = (
            target.table(self.spark, self.warehouse.folder).current().properties
        )
        if properties.get("refresh") != self.name:
            return False
        self.journal.record(target.name, "finished", **properties)
        return True

    def _parse(self, target: Target, get_staged: Callable[[Target], DataFrame]) -> None:
        try:
            if self.source.is_csv(target.extract):
                get_staged(target)
        except Exception:
            log.exception(
                "Parsing %s failed; its load will try again", target.extract.name
            )

    def _load(
        self,
        target: Target,
        get_staged: Callable[[Target], DataFrame],
        run_number: int,
        should_stop: Callable[[Target], bool],
    ) -> None:
        for attempt in range(1, MAX_ATTEMPTS_PER_RUN + 1):
            self.journal.record(target.name, "started", run=run_number)
            try:
                load = self._prepare(target, get_staged(target))
                break
            except Exception:
                if attempt == MAX_ATTEMPTS_PER_RUN:
                    raise
                log.exception("Loading %s failed; trying again", target.name)
        if should_stop(target):
            raise RefreshStopped(f"Stopped before publishing {target.name}")
        load.publish(refresh=self.name, run=run_number)
        self.journal.record(target.name, "finished", **load.table.current().properties)

    def _prepare(self, target: Target, staged: DataFrame) -> PreparedLoad:
        folder = self.warehouse.folder
        clock = self.source.clock
        if not target.parents:
            return prepare_load(target, staged, folder, clock)
        with ScratchSpace() as scratch:
            flag_violations = partial(self._with_reasons, target, staged, scratch)
            return prepare_load(target, staged, folder, clock, screen=flag_violations)

    def _with_reasons(
        self, target: Target, staged: DataFrame, scratch: ScratchSpace, df: DataFrame
    ) -> DataFrame:
        """Add a ``reason`` to rows that violate a unique constraint or have no published parent.

        Rows are joined to the small set of violating values instead of the full parent tables.
        For facts, those values come from the staged keys, so the cleaned facts are scanned once.
        """
        if target is targets.FACT_TRANSACTIONS:
            keys_df = convert_to_facts(staged)
        else:
            keys_df = df = scratch.store(df).rows

        def materialize_with_size(values_df: DataFrame) -> tuple[DataFrame, int]:
            materialized = scratch.store(values_df, size=estimate_size_bytes(values_df))
            return materialized.rows, materialized.figures["size"]

        violations = [
            find_missing_parent_keys(keys_df, self.warehouse.parent_keys(target))
        ]
        violations += [
            find_duplicate_values(df, name).toDF(name, f"_{name}")
            for name in target.unique
        ]
        (orphans_df, size_bytes), *duplicates = run_in_parallel(
            self.spark, [partial(materialize_with_size, v) for v in violations]
        )
        violation_lookups = dict(zip(target.unique, duplicates))
        conditions = {
            f"shared {column}": F.isnotnull(f"_{column}") for column in target.unique
        }
        for column in target.parents:
            column_orphans_df = orphans_df.filter(F.col("child_column") == column).drop(
                "child_column"
            )
            violation_lookups[column] = (
                column_orphans_df.toDF(column, f"_{column}"),
                size_bytes,
            )
            conditions[f"unknown {column}"] = F.isnotnull(f"_{column}")
        flagged_df = join_sized_dimensions(df, violation_lookups, keys_like=keys_df)
        return flagged_df.select(
            *df.columns, violation_reasons(conditions).alias("reason")
        )
