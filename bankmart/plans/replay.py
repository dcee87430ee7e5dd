"""Reprocess transactions that were quarantined for non-standard date or decimal formats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions.parsing import any_unparseable
from bankmart.functions.spellings import (
    SLASH_DATE_FORMATS,
    DateFormat,
    respell_dates,
    normalize_decimal_comma,
)
from bankmart.operators.dedupe import deduplicate_by_key
from bankmart.operators.joins import join_dimensions
from bankmart.plans.targets import FACT_TRANSACTIONS
from bankmart.plans.transforms import convert_to_facts
from bankmart.runtime import ScratchSpace
from bankmart.schemas import MONEY, TIME, TRANSACTIONS
from bankmart.warehouse import Warehouse

_KEY = TRANSACTIONS.key
_AMOUNT_COLUMNS = [
    name for name, dtype in TRANSACTIONS.conversions.items() if dtype == MONEY
]


class QuarantineReplay:
    """Repairs quarantined rows and appends the transactions missing from the fact table.

    The quarantine table is not modified. ``record`` holds each of its rows with ``is_repaired``
    and the transaction's ``outcome``: ``ALREADY_LOADED``, ``RECOVERED`` or ``STILL_MISSING``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        date_forms: Sequence[DateFormat] = SLASH_DATE_FORMATS,
    ):
        spark, folder = warehouse.spark, warehouse.folder
        self.clock = warehouse.clock
        self.date_forms = date_forms
        self.facts = FACT_TRANSACTIONS.table(spark, folder)
        self.quarantine = FACT_TRANSACTIONS.findings(spark, folder, "quarantine")
        self.record = FACT_TRANSACTIONS.findings(spark, folder, "replayed")

    def run(self) -> None:
        """Append one repaired row per missing transaction without rewriting existing partitions.

        Duplicates are resolved by keeping the row whose original values sort first.

        The ``record`` table is written first, with the load timestamp assigned to recovered facts.
        Later runs use it to distinguish recovered facts from normally loaded ones, and append any
        that an interrupted run missed.
        """
        with ScratchSpace() as scratch:
            normalized_df = scratch.store(self._repaired(self.quarantine.read())).rows
            outcomes_df = scratch.store(self._outcomes(normalized_df, scratch)).rows
            joined_df = join_dimensions(
                normalized_df, {_KEY: outcomes_df}, "inner", scratch=scratch
            )
            audit_df = joined_df.select(
                "original.*", "is_repaired", "outcome", "recovered_at"
            )
            self.record.replace(audit_df)

            sort_columns = [f"original.{name}" for name in TRANSACTIONS.columns]
            deduped_df = deduplicate_by_key(
                joined_df.filter("is_repaired AND NOT is_stored"), _KEY, sort_columns
            )
            recovered = scratch.store(
                convert_to_facts(deduped_df.select(TRANSACTIONS.columns))
            )
            if recovered.count:
                self.facts.append(
                    recovered.rows.withColumn("etl_loaded_at", self.clock.stamp)
                )

    def summary(self) -> DataFrame:
        """Return quarantined and repaired row counts, the outcome and the stored fact per ID."""
        summary_df = (
            self.record.read()
            .groupBy(_KEY)
            .agg(
                F.count("*").alias("rows_quarantined"),
                F.count_if("is_repaired").alias("rows_repaired"),
                F.min("outcome").alias("outcome"),
            )
        )
        facts_df = self._stored(
            summary_df, "transaction_date", "transaction_at", "amount"
        )
        return summary_df.join(facts_df, _KEY, "left")

    def _repaired(self, quarantined_df: DataFrame) -> DataFrame:
        """Normalize dates and amounts where possible, keeping the raw row in ``original``."""
        df = quarantined_df.select(
            *TRANSACTIONS.columns, F.struct("*").alias("original")
        )
        return (
            respell_dates(df, TRANSACTIONS, self.date_forms)
            .withColumns(
                {name: normalize_decimal_comma(name) for name in _AMOUNT_COLUMNS}
            )
            .withColumn("is_repaired", ~any_unparseable(TRANSACTIONS.conversions))
        )

    def _outcomes(self, normalized_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return ``is_stored``, ``outcome`` and ``recovered_at`` for each quarantined ID."""
        status_df = normalized_df.select(
            _KEY, "is_repaired", F.lit(None).cast(TIME).alias("recovered_at")
        )
        if self.record.exists():
            status_df = status_df.union(
                self.record.read().select(_KEY, F.lit(False), "recovered_at")
            )
        ids_df = status_df.groupBy(_KEY).agg(
            *[F.max(name).alias(name) for name in status_df.columns[1:]]
        )
        loaded_at = F.col("etl_loaded_at")
        is_stored = F.isnotnull("etl_loaded_at")
        recovered_at = F.when(loaded_at == F.col("recovered_at"), loaded_at).when(
            ~is_stored & F.col("is_repaired"), self.clock.stamp
        )
        outcome = (
            F.when(recovered_at.isNotNull(), "RECOVERED")
            .when(is_stored, "ALREADY_LOADED")
            .otherwise("STILL_MISSING")
        )
        return (
            ids_df.join(
                self._stored(ids_df, "etl_loaded_at", scratch=scratch), _KEY, "left"
            )
            .select(_KEY, is_stored, outcome, recovered_at)
            .toDF(_KEY, "is_stored", "outcome", "recovered_at")
        )

    def _stored(
        self, ids_df: DataFrame, *columns: str, scratch: ScratchSpace | None = None
    ) -> DataFrame:
        facts_df = self.facts.read().select(_KEY, *columns)
        return join_dimensions(
            facts_df, {_KEY: ids_df.select(_KEY)}, "inner", scratch=scratch
        )
