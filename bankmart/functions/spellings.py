"""Normalize source-specific date, timestamp and amount formats to those the loads expect.

Only values that a load would reject are rewritten, and only to values that it accepts.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.functions.parsing import is_unparseable
from bankmart.schemas import DATE, TIME, Extract


@dataclass(frozen=True)
class DateFormat:
    """Named Spark patterns for dates, timestamps or both. Surrounding spaces are ignored."""

    name: str
    date_pattern: str | None = None
    time_pattern: str | None = None

    def read(self, column: str, sql_type: str) -> Column:
        """Parse a string as a date or timestamp in this format, returning null on failure."""
        pattern = self.date_pattern if sql_type == DATE else self.time_pattern
        if pattern is None:
            return F.lit(None).cast(sql_type)
        # Parse as UTC so that timestamps in a DST gap of the session time zone are not shifted.
        timestamp_utc = F.try_to_timestamp(
            F.concat(F.trim(column), F.lit(" Z")), F.lit(f"{pattern} X")
        )
        epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        timestamp_ntz = F.timestamp_add(
            "MICROSECOND", F.unix_micros(timestamp_utc), epoch
        )
        return F.when(
            F.col(column).rlike(_date_pattern_to_regex(pattern)),
            timestamp_ntz.cast(sql_type),
        )


SLASH_DATE_FORMATS = (
    DateFormat("MONTH_FIRST", "M/d/yyyy", "M/d/yyyy HH:mm[:ss]"),
    DateFormat("DAY_FIRST", "d/M/yyyy", "d/M/yyyy HH:mm[:ss]"),
)


def get_date_columns(extract: Extract) -> dict[str, str]:
    """Return the extract's date and timestamp columns, mapped to their target types."""
    return {
        name: sql_type
        for name, sql_type in extract.conversions.items()
        if sql_type in (DATE, TIME)
    }


def respell_dates(
    staged: DataFrame, extract: Extract, date_formats: Sequence[DateFormat]
) -> DataFrame:
    """Normalize unparseable dates and timestamps using the first match in ``date_formats``."""
    if not date_formats:
        return staged

    def normalize_column(name: str, sql_type: str) -> Column:
        candidates = [fmt.read(name, sql_type).cast("string") for fmt in date_formats]
        return F.when(
            is_unparseable(name, sql_type), F.coalesce(*candidates, name)
        ).otherwise(F.col(name))

    return staged.withColumns(
        {
            name: normalize_column(name, sql_type)
            for name, sql_type in get_date_columns(extract).items()
        }
    )


def normalize_decimal_comma(column: str) -> Column:
    """Rewrite amounts like ``12.500,00`` or ``12500,00`` as plain decimals; keep other values."""
    has_decimal_comma = F.col(column).rlike(
        r"^ *[+-]?(?:\d+|\d{1,3}(?:\.\d{3})++),\d\d *\z"
    )
    return F.when(has_decimal_comma, F.translate(column, ",.", ".")).otherwise(
        F.col(column)
    )


def _date_pattern_to_regex(pattern: str) -> str:
    """Build a regex that enforces a pattern's digit counts, since Spark's parser is lenient."""
    token_regexes = {"[": "(?:", "]": ")?", "yyyy": r"(?!0000)\d{4}"}

    def translate_token(token: re.Match) -> str:
        if token[0] in token_regexes:
            return token_regexes[token[0]]
        if re.fullmatch(r"([MdHhms])\1?", token[0]):
            return rf"\d{{{len(token[0])},2}}"
        return ".*" if re.match("[A-Za-z']", token[0]) else re.escape(token[0])

    return (
        "^ *" + re.sub(r"'[^']*'|([A-Za-z])\1*|.", translate_token, pattern) + r" *\z"
    )
