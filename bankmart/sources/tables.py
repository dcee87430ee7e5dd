"""Versioned Parquet tables that follow the write-audit-publish pattern.

Spark's own overwrite removes the old files before the new ones exist, and cannot replace a table
that the job is reading. Here every write goes to a new folder under ``data/``, and a small
numbered manifest under ``versions/`` lists the folders that make up the table. Readers use the
latest manifest, so they never see a partial write. Nothing is ever deleted; see
``Table.unused_folders``.
"""

import itertools
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bankmart.functions.dates import month_start
from bankmart.sources.files import Location

_WRITE_ID_COLUMN = "stored_by"
_MONTH_PARTITION_COLUMN = "stored_month"
UNDATED = "undated"
# An unpartitioned table is treated as a single partition with an empty name.
_UNPARTITIONED = ""

# A partition with at least this many writes is compacted by the next append or merge.
WRITES_BEFORE_COMPACTION = 32


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 represents a table that does not exist yet."""

    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    properties: dict[str, Any] = field(default_factory=dict)

    @property
    def writes(self) -> Counter[str]:
        """The number of writes in each month partition."""
        return Counter(map(_parse_partition_month, self.folders))

    @property
    def fragmented_months(self) -> set[str]:
        return {
            month
            for month, count in self.writes.items()
            if count >= WRITES_BEFORE_COMPACTION
        }

    def months_written_since(self, base_version: "Version") -> set[str]:
        return set(
            map(_parse_partition_month, set(self.folders) - set(base_version.folders))
        )


def _parse_partition_month(folder: str) -> str:
    return folder.partition(f"{_MONTH_PARTITION_COLUMN}=")[2]


class Table:
    """A single-writer table, partitioned by the month of ``month_column`` if given.

    Partitions are named by the month's first day, e.g. ``2025-01-01``; nulls go to ``UNDATED``.
    """

    def __init__(self, spark: SparkSession, path: str, month_column: str | None = None):
        self.spark = spark
        self.location = Location(spark, path)
        self.month_column = month_column

    @property
    def month(self) -> Column:
        """The expression that computes a row's month partition value."""
        if self.month_column is None:
            return F.lit(_UNPARTITIONED)
        return F.coalesce(month_start(self.month_column).cast("string"), F.lit(UNDATED))

    def current(self) -> Version:
        """Return the latest published version."""

        def is_missing(number: int) -> bool:
            return not self._version_file(number).exists()

        # Versions are contiguous, so exponential search avoids listing a stream's many manifests.
        upper = next(2**power for power in itertools.count() if is_missing(2**power))
        latest = bisect_left(range(upper), True, lo=upper // 2 + 1, key=is_missing) - 1
        return self.version(latest) if latest else Version()

    def version(self, number: int) -> Version:
        """Load a published version. It stays readable as long as its folders are retained."""
        return Version(**self._version_file(number).read_json())

    def exists(self) -> bool:
        return self._version_file(1).exists()

    def months(self) -> set[str]:
        """Return the month partitions in the current version."""
        return set(self.current().writes)

    def months_of(self, df: DataFrame) -> set[str]:
        """Return the month partitions that ``df`` would be written to."""
        return {month for (month,) in df.select(self.month).distinct().collect()}

    def read(
        self,
        version: Version | None = None,
        months: Collection[str] | None = None,
        with_month: bool = False,
    ) -> DataFrame:
        """Read a version, by default the current one. Later writes do not affect the result.

        ``with_month`` adds the partition column ``stored_month``, which enables partition pruning.
        """
        version = version or self.current()
        if version.schema is None:
            raise FileNotFoundError(
                f"No table has been published at {self.location.path}"
            )
        schema = StructType.fromJson(version.schema)
        reader = self.spark.read
        if with_month and self.month_column:
            schema.add(_MONTH_PARTITION_COLUMN, "string")
            reader.option("basePath", f"{self.location.path}/data")
        paths = [
            f"{self.location.path}/{folder}"
            for folder in version.folders
            if months is None or _parse_partition_month(folder) in months
        ]
        if not paths:
            nulls = [
                f"cast(NULL AS {c.dataType.simpleString()}) AS `{c.name}`"
                for c in schema
            ]
            return self.spark.range(0).selectExpr(nulls).filter("false")
        return reader.schema(schema).parquet(*paths).drop(_WRITE_ID_COLUMN)

    def create_if_absent(self, schema: StructType) -> None:
        """Publish an empty table if the table does not exist."""
        if not self.exists():
            self.publish(Version(1, schema.jsonValue()))

    def draft(
        self,
        df: DataFrame,
        months: Collection[str] | None = None,
        retained_df: DataFrame | None = None,
        only_month: str | None = None,
    ) -> Version:
        """Write the next version without publishing it.

        ``df`` overwrites the partitions in ``months``, or the whole table if ``months`` is None.
        ``retained_df`` holds existing rows to keep from those partitions and is not shuffled.
        Pass ``only_month`` if all of ``df`` is in one partition, so its shuffle can be skipped too.
        """
        base = self.current()
        unchanged = (
            []
            if months is None
            else [f for f in base.folders if _parse_partition_month(f) not in months]
        )
        written = self._write(df, retained_df, only_month)
        return Version(base.number + 1, df.schema.jsonValue(), unchanged + written)

    def draft_without(
        self, df: DataFrame, reason_column: str
    ) -> tuple[Version, DataFrame]:
        """Return a full-table draft of rows with a null ``reason_column``, and the rejected rows.

        Both are written in one pass. Rejected rows go to a folder that no manifest references.
        """
        data_dir = self.location / "data"
        write_id = f"write-{uuid.uuid4().hex}"
        partition_columns = {
            _WRITE_ID_COLUMN: F.when(F.isnull(reason_column), write_id).otherwise(
                f"{write_id}-refused"
            )
        }
        if self.month_column:
            partition_columns[_MONTH_PARTITION_COLUMN] = F.when(
                F.isnull(reason_column), self.month
            ).otherwise(UNDATED)
        output_df = df.withColumns(partition_columns)
        output_df = (
            output_df.hint("rebalance", _MONTH_PARTITION_COLUMN)
            if self.month_column
            else output_df
        )
        output_df.write.partitionBy(*partition_columns).parquet(
            data_dir.path, mode="append"
        )

        def build_version(name: str, schema: StructType) -> Version:
            folder = data_dir / f"{_WRITE_ID_COLUMN}={name}"
            suffixes = (
                [f"/{month}" for month in folder.names()] if self.month_column else [""]
            )
            folders = (
                [f"data/{_WRITE_ID_COLUMN}={name}{suffix}" for suffix in suffixes]
                if folder.exists()
                else []
            )
            return Version(self.current().number + 1, schema.jsonValue(), folders)

        rejected_df = self.read(build_version(f"{write_id}-refused", df.schema))
        return build_version(write_id, df.drop(reason_column).schema), rejected_df

    def publish(self, draft: Version, **properties: Any) -> None:
        """Commit a draft. Fails if another version was published since the draft was started."""
        self._version_file(draft.number).create_json(
            {**asdict(draft), "properties": properties}
        )

    def replace(self, df: DataFrame, **properties: Any) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        draft = self.draft(df)
        self.publish(draft, **properties)
        return self.read(draft)

    def append(
        self, df: DataFrame, only_month: str | None = None, **properties: Any
    ) -> None:
        """Append ``df`` and compact fragmented partitions. See ``draft`` for ``only_month``."""
        months = self.current().fragmented_months
        retained_df = self.read(months=months) if months else None
        self.publish(self.draft(df, months, retained_df, only_month), **properties)

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted write and partition paths for retention cleanup."""
        active_paths = {
            (self.location / folder).path for folder in self.current().folders
        }
        active_parents = {path.rpartition("/")[0] for path in active_paths}
        data_dir = self.location / "data"
        folders = []
        for write_dir in (data_dir / name for name in data_dir.names()):
            if write_dir.path in active_parents:
                folders += [write_dir / month for month in write_dir.names()]
            else:
                folders.append(write_dir)
        return [folder.path for folder in folders if folder.path not in active_paths]

    def _version_file(self, number: int) -> Location:
        return self.location / "versions" / f"{number:010d}.json"

    def _write(
        self, df: DataFrame, retained_df: DataFrame | None, only_month: str | None
    ) -> list[str]:
        folder = f"data/{_WRITE_ID_COLUMN}=write-{uuid.uuid4().hex}"
        target = self.location / folder
        if self.month_column is None:
            (df if retained_df is None else df.unionByName(retained_df)).write.parquet(
                target.path
            )
            return [folder]
        if only_month and retained_df is None:
            df.write.parquet((target / f"{_MONTH_PARTITION_COLUMN}={only_month}").path)
            return [f"{folder}/{_MONTH_PARTITION_COLUMN}={only_month}"]
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        output_df = df.withColumn(_MONTH_PARTITION_COLUMN, self.month).hint(
            "rebalance", _MONTH_PARTITION_COLUMN
        )
        if retained_df is not None:
            output_df = output_df.unionByName(
                retained_df.withColumn(_MONTH_PARTITION_COLUMN, self.month)
            )
        output_df.write.partitionBy(_MONTH_PARTITION_COLUMN).parquet(target.path)
        return [f"{folder}/{name}" for name in target.names()]
