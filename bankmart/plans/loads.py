"""Full refresh of a single warehouse table using the write-audit-publish pattern."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from bankmart.clock import Clock
from bankmart.operators.integrity import require_primary_key, exceeds_width
from bankmart.plans.targets import Target
from bankmart.plans.transforms import build_quarantine_rows
from bankmart.quality.constraints import find_constraint_violations
from bankmart.runtime import ScratchSpace, run_in_parallel
from bankmart.sources.tables import Table, Version
from bankmart.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load. ``long_values`` counts values exceeding each column's width."""

    target_table: str
    rows_staged: int
    rows_without_key: int
    rows_quarantined: int
    duplicates_removed: int
    rows_rejected: int
    rows_loaded: int
    long_values: dict[str, int]


@dataclass(frozen=True)
class PreparedLoad:
    """A draft table version that is written and validated but not yet visible to readers."""

    table: Table
    draft: Version
    rows: DataFrame
    report: LoadReport

    def publish(self, **properties: Any) -> LoadReport:
        """Publish the draft as the current version, storing the load report with it."""
        self.table.publish(self.draft, load=asdict(self.report), **properties)
        log.info("Published %s", self.report)
        return self.report


def prepare_load(
    target: Target,
    staged: DataFrame,
    warehouse_dir: str,
    clock: Clock,
    *,
    parent_keys: Mapping[str, DataFrame] | None = None,
    screen: Callable[[DataFrame], DataFrame] | None = None,
) -> PreparedLoad:
    """Write and validate a new table version without publishing it.

    If ``parent_keys`` is given, unique and foreign key violations are recorded in the
    ``violations`` table, but the violating rows are still loaded. To reject cleaned rows, pass
    a ``screen`` that adds a ``reason`` column; rows with a reason are written to ``rejected``.
    """
    spark = staged.sparkSession
    table = target.table(spark, warehouse_dir)

    def write_draft() -> tuple[Version, DataFrame | None]:
        target_df = target.build(staged, clock)
        table.create_if_absent(target_df.schema)
        if screen is None:
            return table.draft(target_df), None
        return table.draft_without(screen(target_df), "reason")

    validate_staged = partial(_validate_and_quarantine, target, staged, warehouse_dir)
    (draft, rejected_df), metrics = run_in_parallel(
        spark, [write_draft, validate_staged]
    )
    draft_df = table.read(draft)

    def validate_draft() -> int:
        return require_primary_key(draft_df, [target.key], target.required)

    def report_violations() -> None:
        if parent_keys:
            violations_table = target.findings(spark, warehouse_dir, "violations")
            violations_table.replace(
                find_constraint_violations(draft_df, target, parent_keys)
            )

    def write_rejected() -> int:
        if rejected_df is None:
            return 0
        observation = Observation()
        rejected_table = target.findings(spark, warehouse_dir, "rejected")
        rejected_table.replace(
            rejected_df.observe(observation, F.count("*").alias("rows"))
        )
        return observation.get["rows"]

    loaded_count, _, rejected_count = run_in_parallel(
        spark, [validate_draft, report_violations, write_rejected]
    )
    report = LoadReport(
        target_table=target.name,
        rows_staged=metrics["staged"],
        rows_without_key=metrics["staged"] - metrics["keyed"],
        rows_quarantined=metrics["quarantined"],
        duplicates_removed=metrics["keyed"]
        - metrics["quarantined"]
        - rejected_count
        - loaded_count,
        rows_rejected=rejected_count,
        rows_loaded=loaded_count,
        long_values={
            name: metrics[name] for name in target.extract.widths if metrics[name]
        },
    )
    return PreparedLoad(table, draft, draft_df, report)


def load_table(
    target: Target, staged: DataFrame, warehouse_dir: str, clock: Clock
) -> LoadReport:
    """Overwrite a table from its staged rows. A failure leaves the existing table unchanged."""
    return prepare_load(target, staged, warehouse_dir, clock).publish()


def run_load(target: Target, source: Warehouse, warehouse_dir: str) -> LoadReport:
    """Load one table from its source extract.

    Foreign keys are checked against the parent extracts in the same source, falling back to the
    published parent table. If neither exists, the check is skipped with a warning.
    """
    warehouse = Warehouse(source.spark, warehouse_dir)
    parent_keys = {}
    for column, parent in target.parents.items():
        if source.is_staged(parent.extract):
            parent_keys[column] = source.keys(parent)
        elif warehouse.is_published(parent):
            parent_keys[column] = warehouse.keys(parent)
        else:
            log.warning(
                "%s.%s is not checked: there is no %s", target.name, column, parent.name
            )
    with ScratchSpace() as scratch:
        staged = source.parsed(target.extract, scratch)
        load = prepare_load(
            target, staged, warehouse_dir, source.clock, parent_keys=parent_keys
        )
    return load.publish()


def _validate_and_quarantine(
    target: Target, staged: DataFrame, warehouse_dir: str
) -> dict[str, int]:
    """Count staged rows and oversized values in the same scan that quarantines invalid rows."""
    extract = target.extract
    metric_exprs = [
        F.count("*").alias("staged"),
        F.count(extract.key).alias("keyed"),
        *[
            F.count_if(is_too_long).alias(name)
            for name, is_too_long in exceeds_width(extract.widths).items()
        ],
    ]
    if target.lenient or not extract.conversions:
        return {**staged.agg(*metric_exprs).first().asDict(), "quarantined": 0}
    staged_obs = Observation()
    quarantine_obs = Observation()
    invalid_df = build_quarantine_rows(
        staged.observe(staged_obs, *metric_exprs), extract
    )
    quarantine_table = target.findings(staged.sparkSession, warehouse_dir, "quarantine")
    quarantine_table.replace(
        invalid_df.observe(quarantine_obs, F.count("*").alias("quarantined"))
    )
    return {**staged_obs.get, **quarantine_obs.get}
