"""Customer data erasure. Transactions are retained, with the erased IDs set to null."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.functions.money import sum_money
from bankmart.operators.integrity import IntegrityError
from bankmart.operators.joins import join_sized_dimensions, estimate_size_bytes
from bankmart.plans.targets import DIM_ACCOUNTS, DIM_CUSTOMERS, FACT_TRANSACTIONS
from bankmart.runtime import ScratchSpace, run_in_parallel, create_summary_df
from bankmart.schemas import MONEY_TOTAL
from bankmart.sources.files import Location
from bankmart.sources.tables import Table
from bankmart.warehouse import Warehouse

_SUMMARY_SCHEMA = (
    "target_table string, rows_before bigint, rows_removed bigint, rows_changed bigint, "
    f"rows_after bigint, customers_after bigint, total_amount {MONEY_TOTAL}"
)

# Maps each key column to the IDs to erase and their estimated size in bytes.
ErasedIds = Mapping[str, tuple[DataFrame, int]]


def find_departed_customers(
    staged_df: DataFrame, next_staged_df: DataFrame
) -> DataFrame:
    """Return each ``customer_id`` present in one full extract but missing from the next."""
    return (
        staged_df.select("customer_id")
        .dropna()
        .subtract(next_staged_df.select("customer_id"))
    )


@dataclass(frozen=True)
class _ErasureTarget:
    """A table that may reference customers or accounts. ``keeps_rows`` only nulls the IDs."""

    table: Table
    keeps_rows: bool = False


class Erasure:
    """Erases the customers listed by ``customer_id`` in ``customer_ids_df`` and their accounts.

    Covers the three target tables, their side tables, the customer history and change logs, and
    the streaming tables. Extracts are not modified. Only month partitions that contain an erased
    ID are rewritten.

    A table's superseded folders still contain the old rows, and this library never deletes files
    from a warehouse. Erasure is complete only once an operator deletes ``superseded_copies``.
    """

    TARGETS = (FACT_TRANSACTIONS, DIM_CUSTOMERS, DIM_ACCOUNTS)

    def __init__(self, warehouse: Warehouse, customer_ids_df: DataFrame):
        self.spark = warehouse.spark
        self.folder = warehouse.folder
        self.listed = (
            customer_ids_df.select(F.col("customer_id").cast("bigint"))
            .dropna()
            .distinct()
        )

    def run(self) -> DataFrame:
        """Run the erasure, verify the stored data and return row counts for the target tables.

        The account dimension is processed last because it determines which accounts to erase.
        This makes a failed run safe to retry.
        """
        facts, customers, accounts = (
            t.table(self.spark, self.folder) for t in self.TARGETS
        )
        parallel_targets = [
            _ErasureTarget(facts, keeps_rows=True),
            _ErasureTarget(customers),
            *self._side_tables(),
        ]
        with ScratchSpace() as scratch:
            erased = {"customer_id": _materialize_with_size(self.listed, scratch)}
            account_ids_df = join_sized_dimensions(
                accounts.read(), erased, "inner"
            ).select("account_id")
            erased["account_id"] = _materialize_with_size(account_ids_df, scratch)
            results = run_in_parallel(
                self.spark,
                [
                    partial(_erase_from_table, target, erased)
                    for target in parallel_targets
                ],
            )
            results = [
                *results[:2],
                _erase_from_table(_ErasureTarget(accounts), erased),
            ]
        records = [
            {"target_table": t.name, **metrics}
            for t, metrics in zip(self.TARGETS, results)
        ]
        return create_summary_df(self.spark, records, _SUMMARY_SCHEMA)

    def superseded_copies(self) -> list[str]:
        """List the unreferenced table folders that may still contain erased customers."""
        tables = [target.table(self.spark, self.folder) for target in self.TARGETS]
        tables += [target.table for target in self._side_tables()]
        return [path for table in tables for path in table.unused_folders()]

    def _side_tables(self) -> Iterator[_ErasureTarget]:
        spark, folder = self.spark, self.folder
        change_logs = Location(spark, f"{folder}/customer_changes")
        erasure_targets = [
            *[
                _ErasureTarget(
                    target.findings(spark, folder, kind), target is FACT_TRANSACTIONS
                )
                for target in self.TARGETS
                for kind in (
                    "quarantine",
                    "rejected",
                    "replayed",
                    "violations",
                    "blocked",
                )
            ],
            _ErasureTarget(FACT_TRANSACTIONS.arrivals(spark, folder), keeps_rows=True),
            _ErasureTarget(
                Table(spark, f"{folder}/arrived_postings", "transaction_at"),
                keeps_rows=True,
            ),
            _ErasureTarget(
                Table(spark, f"{folder}/fraud_alert_matches", "flagged_at"),
                keeps_rows=True,
            ),
            _ErasureTarget(Table(spark, f"{folder}/latest_balances")),
            _ErasureTarget(Table(spark, f"{folder}/customer_history")),
            *[
                _ErasureTarget(Table(spark, (change_logs / day).path))
                for day in change_logs.names()
            ],
        ]
        return (target for target in erasure_targets if target.table.exists())


def _materialize_with_size(
    ids_df: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    flagged_df = ids_df.withColumn(f"_erased_{ids_df.columns[0]}", F.lit(True))
    materialized = scratch.store(flagged_df, size=estimate_size_bytes(flagged_df))
    return materialized.rows, materialized.figures["size"]


def _flag_erased_ids(
    df: DataFrame, erased: ErasedIds
) -> tuple[DataFrame, dict[str, Column]]:
    """Return ``df`` joined to the erased IDs, and a match condition for each key column."""
    if "column_name" in df.columns:
        # Violation reports store the column name in one field and its string value in another.
        value = F.col("value").try_cast("bigint")
        df = df.withColumns(
            {n: F.when(F.col("column_name") == n, value) for n in erased}
        )
    id_lookups = {name: ids for name, ids in erased.items() if name in df.columns}
    return join_sized_dimensions(df, id_lookups), {
        name: F.isnotnull(f"_erased_{name}") for name in id_lookups
    }


def _erase_from_table(holding: _ErasureTarget, erased: ErasedIds) -> dict:
    """Rewrite the month partitions that contain an erased ID and return verified row counts."""
    table = holding.table
    base_version = holding.table.current()
    flagged_df, match_conditions = _flag_erased_ids(table.read(base_version), erased)
    has_erased_id = reduce(or_, match_conditions.values())
    rows_before, rows_affected, months = flagged_df.agg(
        F.count("*"),
        F.count_if(has_erased_id),
        F.collect_set(F.when(has_erased_id, table.month)),
    ).first()
    if rows_affected:
        rewrite_df = table.read(base_version, months)
        flagged_df, _ = _flag_erased_ids(rewrite_df, erased)
        if holding.keeps_rows and match_conditions.keys() <= set(rewrite_df.columns):
            nullified_ids = {
                name: F.when(~is_erased, F.col(name))
                for name, is_erased in match_conditions.items()
            }
            retained_df = flagged_df.withColumns(nullified_ids)
        else:
            retained_df = flagged_df.filter(~has_erased_id)
        table.publish(
            table.draft(retained_df.select(rewrite_df.columns), months),
            **base_version.properties,
        )
    metrics = _verify_erasure(table, erased)
    rows_removed = rows_before - metrics["rows_after"]
    return dict(
        metrics,
        rows_before=rows_before,
        rows_removed=rows_removed,
        rows_changed=rows_affected - rows_removed,
    )


def _verify_erasure(table: Table, erased: ErasedIds) -> dict:
    flagged_df, match_conditions = _flag_erased_ids(table.read(), erased)
    aggregates = {
        "rows_after": F.count("*"),
        "traces": F.count_if(reduce(or_, match_conditions.values())),
    }
    if "customer_id" in flagged_df.columns:
        aggregates["customers_after"] = F.count_distinct("customer_id")
    if "transaction_date_id" in flagged_df.columns:
        aggregates["total_amount"] = sum_money("amount")
    metrics = (
        flagged_df.agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .first()
        .asDict()
    )
    if metrics["traces"]:
        raise IntegrityError(
            f"{metrics['traces']} rows of {table.location.path} were not erased"
        )
    return metrics
