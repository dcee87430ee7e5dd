"""Key-based upserts that minimize how much of the target table is rewritten."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.operators.bloom import split_by_possible_match
from bankmart.operators.integrity import require_primary_key
from bankmart.runtime import store
from bankmart.sources.tables import Table


def find_replaced_rows(
    existing_df: DataFrame,
    updates_df: DataFrame,
    key_columns: Sequence[str],
    key_range: tuple | None = None,
) -> DataFrame:
    """Return the existing rows whose key appears in ``updates_df``. Keys must be non-null.

    IDs increase over time, so filtering on the updates' ID range lets the scan skip most
    historical data. The range is computed here unless the caller supplies ``key_range``.
    """
    min_key, max_key = (
        key_range
        or updates_df.agg(F.min(key_columns[0]), F.max(key_columns[0])).first()
    )
    in_range_df = existing_df.filter(F.col(key_columns[0]).between(min_key, max_key))
    return in_range_df.join(updates_df, list(key_columns), "left_semi")


def merge_into(
    table: Table,
    updates_df: DataFrame,
    key_columns: Sequence[str],
    check_key: bool = False,
    key_range: tuple | None = None,
) -> None:
    """Upsert into a month-partitioned table, inserting new keys and overwriting matched rows.

    Updates must have one row per key and take precedence over existing rows. An update may move a
    key to another partition.

    Matching uses only the existing keys. Partitions without a match keep their files and have new
    rows appended. In the other partitions, only existing rows that may match are shuffled.

    Changes are published atomically, so a failed merge leaves the table unchanged.
    ``updates_df`` is read several times, so materialize it if it is expensive to compute.
    """
    table.create_if_absent(updates_df.schema)
    base_version = table.current()
    if base_version.folders:
        matched_df = find_replaced_rows(
            table.read(base_version), updates_df, key_columns, key_range
        )
        matched_keys_df = matched_df.select(*key_columns, table.month.alias("_month"))
        with store(matched_keys_df, months=F.collect_set("_month")) as matched_keys:
            months = base_version.fragmented_months.union(
                matched_keys.figures["months"]
            )
            rewrite_df = table.read(base_version, months)
            candidates_df, unmatched_df = split_by_possible_match(
                rewrite_df, matched_keys.rows, key_columns[0]
            )
            false_positives_df = candidates_df.join(
                matched_keys.rows, list(key_columns), "left_anti"
            )
            draft = table.draft(
                updates_df.unionByName(false_positives_df), months, unmatched_df
            )
    else:
        draft = table.draft(updates_df)
    if check_key:
        require_primary_key(
            table.read(draft, draft.months_written_since(base_version)), key_columns
        )
    table.publish(draft)
