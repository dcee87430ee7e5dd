"""Warehouse table definitions: source extracts, transforms, partitioning and constraints."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from bankmart import schemas
from bankmart.clock import Clock
from bankmart.plans import transforms
from bankmart.schemas import Extract
from bankmart.sources.tables import Table


@dataclass(frozen=True, eq=False)
class Target:
    """Definition of a warehouse table.

    An ``audited`` table has ``etl_loaded_at`` as its last column. A ``lenient`` table stores
    unparseable values as null instead of quarantining the row. ``parents`` maps each foreign key
    column to the table whose primary key it references.
    """

    name: str
    key: str
    extract: Extract
    transform: Callable[..., DataFrame]
    needs_clock: bool = False
    audited: bool = True
    lenient: bool = False
    month_column: str | None = None
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    parents: Mapping[str, "Target"] = field(default_factory=dict)

    def build(self, staged: DataFrame, clock: Clock) -> DataFrame:
        """Transform the staged extract into the target table's rows."""
        df = (
            self.transform(staged, clock)
            if self.needs_clock
            else self.transform(staged)
        )
        return df.withColumn("etl_loaded_at", clock.stamp) if self.audited else df

    def table(self, spark: SparkSession, warehouse_dir: str) -> Table:
        """Return this target's table in the given warehouse directory."""
        return Table(spark, f"{warehouse_dir}/{self.name}", self.month_column)

    def findings(self, spark: SparkSession, warehouse_dir: str, kind: str) -> Table:
        """Return an auxiliary table, such as ``quarantine``, ``violations`` or ``rejected``."""
        return Table(spark, f"{warehouse_dir}/{kind}/{self.name}")

    def arrivals(self, spark: SparkSession, warehouse_dir: str) -> Table:
        """Return the table of staged rows merged by a stream, partitioned by ingestion month."""
        return Table(spark, f"{warehouse_dir}/arrived/{self.name}", "etl_loaded_at")


DIM_BRANCHES = Target(
    "dim_branches", "branch_id", schemas.BRANCHES, transforms.dim_branches
)
DIM_CHANNELS = Target(
    "dim_channels",
    "channel_id",
    schemas.CHANNELS,
    transforms.dim_channels,
    audited=False,
)
DIM_DATES = Target(
    "dim_dates", "date_id", schemas.DATES, transforms.dim_dates, audited=False
)
DIM_CUSTOMERS = Target(
    "dim_customers",
    "customer_id",
    schemas.CUSTOMERS,
    transforms.dim_customers,
    needs_clock=True,
    required=("is_active",),
)
DIM_ACCOUNTS = Target(
    "dim_accounts",
    "account_id",
    schemas.ACCOUNTS,
    transforms.dim_accounts,
    audited=False,
    unique=("account_no",),
    parents={"customer_id": DIM_CUSTOMERS, "branch_id": DIM_BRANCHES},
)
FACT_TRANSACTIONS = Target(
    "fact_transactions",
    "transaction_id",
    schemas.TRANSACTIONS,
    transforms.fact_transactions,
    month_column="transaction_date",
    parents={
        "transaction_date_id": DIM_DATES,
        "account_id": DIM_ACCOUNTS,
        "customer_id": DIM_CUSTOMERS,
        "branch_id": DIM_BRANCHES,
        "channel_id": DIM_CHANNELS,
    },
)
DIM_FRAUDS = Target("dim_frauds", "fraud_id", schemas.FRAUDS, transforms.dim_frauds)
CHURN_CLEAN = Target(
    "churn_clean", "customer_id", schemas.CHURN, transforms.churn_clean
)
TRX_SAMPLE = Target(
    "trx_sample",
    "transaction_id",
    schemas.FEED,
    transforms.trx_clean,
    lenient=True,
    month_column="transaction_date",
)

STAR = (
    DIM_BRANCHES,
    DIM_CHANNELS,
    DIM_DATES,
    DIM_CUSTOMERS,
    DIM_ACCOUNTS,
    FACT_TRANSACTIONS,
    DIM_FRAUDS,
)
TARGETS = {target.name: target for target in (*STAR, CHURN_CLEAN, TRX_SAMPLE)}
