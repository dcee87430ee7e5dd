"""Read access to a warehouse folder's typed tables, used by every report and analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bankmart import schemas
from bankmart.clock import YEAR_END_CLOSE, Clock
from bankmart.functions.spellings import DateFormat, respell_dates
from bankmart.plans import targets, transforms
from bankmart.plans.targets import Target
from bankmart.runtime import ScratchSpace
from bankmart.schemas import Extract
from bankmart.sources.csv import VERBATIM, CsvFormat
from bankmart.sources.extracts import find_extract, has_extract, is_csv, read_extract


class Warehouse:
    """Reads the tables of a folder that holds published tables, extracts or both.

    A published table is read directly, which costs a pruned Parquet scan. An unpublished table is
    built from its extract on the fly, using the same cleaning rules as its load.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        clock: Clock = YEAR_END_CLOSE,
        csv_format: CsvFormat = VERBATIM,
        date_forms: Sequence[DateFormat] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.clock = clock
        self.csv_format = csv_format
        self.date_forms = date_forms

    def delivered(self, extract: Extract) -> DataFrame:
        """Read a raw extract from CSV files or a table."""
        return read_extract(self.spark, self.folder, extract, self.csv_format)

    def staged(self, extract: Extract) -> DataFrame:
        """Read an extract for loading, normalising dates and times that match ``date_forms``."""
        return respell_dates(self.delivered(extract), extract, self.date_forms)

    def parsed(self, extract: Extract, scratch: ScratchSpace) -> DataFrame:
        """Return the ``staged`` rows, materialising CSV in ``scratch`` to avoid reparsing it."""
        staged = self.staged(extract)
        return scratch.store(staged).rows if self.is_csv(extract) else staged

    def parquet_path(self, extract: Extract) -> str | None:
        """Return the Parquet file or folder that holds exactly the ``staged`` rows, if any."""
        path = find_extract(self.spark, self.folder, extract)
        return path if path.endswith(".parquet") and not self.date_forms else None

    def is_csv(self, extract: Extract) -> bool:
        return is_csv(self.spark, self.folder, extract)

    def is_staged(self, extract: Extract) -> bool:
        return has_extract(self.spark, self.folder, extract)

    def is_published(self, target: Target) -> bool:
        return target.table(self.spark, self.folder).exists()

    def table(self, target: Target) -> DataFrame:
        """Read a warehouse table, or build it from its extract if it is not published."""
        if self.is_published(target):
            return target.table(self.spark, self.folder).read()
        return target.build(self.staged(target.extract), self.clock)

    def keys(self, target: Target) -> DataFrame:
        """Return a table's primary keys, possibly with duplicates to save deduplicating rows."""
        if (
            self.is_published(target)
            or target.lenient
            or target.key != target.extract.key
        ):
            return self.table(target).select(target.key)
        return transforms.filter_valid_rows(
            self.staged(target.extract), target.extract
        ).select(target.key)

    def parent_keys(self, target: Target) -> dict[str, DataFrame]:
        """Map each foreign key column of a table to its parent table's keys."""
        return {column: self.keys(parent) for column, parent in target.parents.items()}

    def register_views(self) -> list[str]:
        """Register the published tables as temp views for ``spark.sql`` and return their names.

        Tables partitioned by month also expose ``stored_month`` for partition pruning.
        """
        published = [
            target for target in targets.TARGETS.values() if self.is_published(target)
        ]
        for target in published:
            df = target.table(self.spark, self.folder).read(with_month=True)
            df.createOrReplaceTempView(target.name)
        return [target.name for target in published]

    @property
    def branches(self) -> DataFrame:
        return self.table(targets.DIM_BRANCHES)

    @property
    def channels(self) -> DataFrame:
        return self.table(targets.DIM_CHANNELS)

    @property
    def dates(self) -> DataFrame:
        return self.table(targets.DIM_DATES)

    @property
    def customers(self) -> DataFrame:
        return self.table(targets.DIM_CUSTOMERS)

    @property
    def accounts(self) -> DataFrame:
        return self.table(targets.DIM_ACCOUNTS)

    @property
    def facts(self) -> DataFrame:
        return self.table(targets.FACT_TRANSACTIONS)

    @property
    def amounts(self) -> DataFrame:
        """Fact columns up to and including ``amount``, which is all that face-value totals need."""
        return self._facts_as_far_as("amount")

    @property
    def movements(self) -> DataFrame:
        """Fact columns up to and including ``status``: ``amounts`` plus balances and status."""
        return self._facts_as_far_as("status")

    @property
    def fact_keys(self) -> DataFrame:
        """Approximate fact foreign keys, for detecting hot keys without cleaning the facts."""
        target = targets.FACT_TRANSACTIONS
        if self.is_published(target):
            return self.facts.select(*target.parents)
        return transforms.convert_to_facts(self.staged(target.extract)).select(
            *target.parents
        )

    @property
    def alerts(self) -> DataFrame:
        """``dim_frauds`` without the load timestamp or the surrogate key, which requires a sort."""
        if self.is_published(targets.DIM_FRAUDS):
            return self.table(targets.DIM_FRAUDS).drop("fraud_id", "etl_loaded_at")
        return transforms.build_fraud_alerts(self.staged(schemas.FRAUDS))

    @property
    def churn(self) -> DataFrame:
        return self.table(targets.CHURN_CLEAN)

    @property
    def feed(self) -> DataFrame:
        return self.table(targets.TRX_SAMPLE)

    @property
    def holidays(self) -> DataFrame:
        return self.staged(schemas.HOLIDAYS)

    def _facts_as_far_as(self, last_column: str) -> DataFrame:
        """Select the fact columns up to and including ``last_column``.

        Fewer columns make on-the-fly cleaning cheaper; published tables get column pruning anyway.
        """
        if not self.is_published(targets.FACT_TRANSACTIONS):
            return transforms.select_leading_fact_columns(
                self.staged(schemas.TRANSACTIONS), last_column
            )
        facts = self.facts
        return facts.select(facts.columns[: facts.columns.index(last_column) + 1])
