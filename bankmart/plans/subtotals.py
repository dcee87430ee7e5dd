"""Materialized subtotals that let reports by day, branch and channel avoid a fact table scan."""

from pyspark.sql import DataFrame

from bankmart.plans.targets import FACT_TRANSACTIONS
from bankmart.reports.standard import preaggregate_facts
from bankmart.sources.tables import Table, Version
from bankmart.warehouse import Warehouse

GRAIN = ("transaction_date", "transaction_date_id", "branch_id", "channel_id")


class DailySubtotals:
    """Transaction ``volume`` and ``amount`` aggregated by booking date, branch and channel.

    The table tracks which fact table folders it has aggregated. A monthly partition becomes stale
    when a folder is added or removed, and only stale partitions are rescanned.
    """

    def __init__(self, warehouse: Warehouse):
        spark, folder = warehouse.spark, warehouse.folder
        self.warehouse = warehouse
        self.facts = FACT_TRANSACTIONS.table(spark, folder)
        self.table = Table(spark, f"{folder}/daily_subtotals", "transaction_date")

    def update(self) -> set[str]:
        """Recompute the stale monthly partitions and return their names."""
        fact_version = self.facts.current()
        stale_months, recomputed_df = self._sum_stale_months(
            self.table.current(), fact_version
        )
        if stale_months or not self.table.exists():
            self.table.publish(
                self.table.draft(recomputed_df, stale_months),
                fact_folders=fact_version.folders,
            )
        return stale_months

    def read(self) -> DataFrame:
        """Return the subtotals for reporting, falling back to the facts if none are stored.

        Stale months are recomputed on read, so a missed update affects speed but not correctness.
        """
        subtotal_version = self.table.current()
        if subtotal_version.schema is None:
            return self.warehouse.amounts
        stale_months, recomputed_df = self._sum_stale_months(
            subtotal_version, self.facts.current()
        )
        return self.table.read(
            subtotal_version, subtotal_version.writes.keys() - stale_months
        ).unionByName(recomputed_df)

    def _sum_stale_months(
        self, subtotal_version: Version, fact_version: Version
    ) -> tuple[set[str], DataFrame]:
        last_aggregated = Version(
            folders=subtotal_version.properties.get("fact_folders", [])
        )
        stale_months = fact_version.months_written_since(
            last_aggregated
        ) | last_aggregated.months_written_since(fact_version)
        return stale_months, preaggregate_facts(
            self.facts.read(fact_version, stale_months), *GRAIN
        )
