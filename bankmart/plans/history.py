"""Change data capture from full customer extracts: a change log and an SCD Type 2 history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.clock import Clock
from bankmart.plans.loads import prepare_load
from bankmart.plans.targets import DIM_CUSTOMERS
from bankmart.schemas import CUSTOMERS
from bankmart.sources.tables import Table

COMPARED_COLUMNS = [name for name in CUSTOMERS.columns if name != CUSTOMERS.key]
TRACKED_COLUMNS = ["segment", "branch_id", "is_active", "credit_score_segment"]


def diff_customers(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the ``ADDED``, ``REMOVED`` and ``CHANGED`` customers with their changed columns.

    Typed values are compared, so a date or flag that differs only in format is not a change.
    """
    before, after = F.col("before"), F.col("after")
    joined_df = old_df.select(
        "customer_id", F.struct(COMPARED_COLUMNS).alias("before")
    ).join(
        new_df.select("customer_id", F.struct(COMPARED_COLUMNS).alias("after")),
        "customer_id",
        "full",
    )
    change_type = (
        F.when(before.isNull(), "ADDED")
        .when(after.isNull(), "REMOVED")
        .otherwise("CHANGED")
    )
    changed_columns = [
        F.when(~before[name].eqNullSafe(after[name]), name) for name in COMPARED_COLUMNS
    ]
    return joined_df.filter(~before.eqNullSafe(after)).select(
        "customer_id",
        change_type.alias("change_type"),
        F.when(change_type == "CHANGED", F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
    )


def reload_customers(
    staged_df: DataFrame, warehouse_dir: str, clock: Clock
) -> DataFrame:
    """Overwrite ``dim_customers`` from a full extract, and write and return the change log.

    Each as-of date has its own log, written before the dimension is published so that no change
    goes unlogged. A rerun for the same date diffs against the same base version as the first run.
    """
    load = prepare_load(DIM_CUSTOMERS, staged_df, warehouse_dir, clock)
    change_log = Table(
        staged_df.sparkSession, f"{warehouse_dir}/customer_changes/{clock.as_of}"
    )
    base_version = change_log.current().properties.get(
        "base_version", load.draft.number - 1
    )
    old_df = load.table.read(load.table.version(base_version))
    changes_df = change_log.replace(
        diff_customers(old_df, load.rows), base_version=base_version
    )
    load.publish()
    return changes_df


def _open_versions(customers_df: DataFrame, effective_date: date) -> DataFrame:
    return customers_df.select(
        "customer_id",
        F.lit(effective_date).alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
        *TRACKED_COLUMNS,
    )


def apply_scd2_changes(
    history_df: DataFrame, customers_df: DataFrame, effective_date: date
) -> DataFrame:
    """Return the SCD Type 2 history after applying the full extract for ``effective_date``.

    The current version is closed when its customer is missing or a tracked column changes, and a
    version is opened for each new or changed customer. A second extract for the same date
    supersedes the first.
    """
    version_columns = ["valid_from", "valid_to", "is_current", *TRACKED_COLUMNS]
    old, new = F.col("old"), F.col("new")
    current_df = history_df.filter("is_current").select(
        "customer_id", F.struct(version_columns).alias("old")
    )
    incoming_df = _open_versions(customers_df, effective_date).select(
        "customer_id", F.struct(version_columns).alias("new")
    )

    old_values, new_values = (
        F.struct([side[n] for n in TRACKED_COLUMNS]) for side in (old, new)
    )
    is_unchanged = old.isNotNull() & new.isNotNull() & old_values.eqNullSafe(new_values)
    closed_version = old.withField("valid_to", F.lit(effective_date)).withField(
        "is_current", F.lit(False)
    )
    changed_versions = F.array_compact(
        F.array(F.when(old["valid_from"] < effective_date, closed_version), new)
    )
    versions = F.when(is_unchanged, F.array(old)).otherwise(changed_versions)
    joined_df = current_df.join(incoming_df, "customer_id", "full")
    updated_df = joined_df.select("customer_id", F.inline(versions))
    return history_df.filter(~F.col("is_current")).unionByName(updated_df)


def merge_history(
    customers_df: DataFrame, warehouse_dir: str, effective_date: date
) -> DataFrame:
    """Apply a cleaned extract to the ``customer_history`` table and return the updated history."""
    table = Table(customers_df.sparkSession, f"{warehouse_dir}/customer_history")
    if not table.exists():
        return table.replace(
            _open_versions(customers_df, effective_date), day=effective_date
        )
    latest_date = date.fromisoformat(table.current().properties["day"])
    if effective_date < latest_date:
        raise ValueError(
            f"The history already holds the extract of {latest_date}; {effective_date} is older."
        )
    return table.replace(
        apply_scd2_changes(table.read(), customers_df, effective_date),
        day=effective_date,
    )
