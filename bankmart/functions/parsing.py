"""Parse staged strings into dates, timestamps, numbers and booleans.

A plain cast is too permissive: it accepts ``2023`` as a date, ``1e3`` as money and ``yes`` as true.
Values must therefore match a pattern below, ignoring surrounding spaces, before they are cast.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankmart.schemas import DATE, MONEY, TIME

_DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_INTEGER_TYPES = ("smallint", "int", "bigint")
_TYPE_PATTERNS = {
    DATE: r"(?!0000)\d{4}-\d{1,2}-\d{1,2}",
    TIME: r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?",
    "decimal": _DECIMAL,
    "double": _DECIMAL,
    **dict.fromkeys(_INTEGER_TYPES, r"[+-]?(?:\d+(?:\.0*)?|\.0+)"),
}

# Stricter patterns that guarantee a valid cast: they exclude 29 February and amount overflow.
_FAST_PATH_DATE_PATTERN = r"[12]\d\d\d-(?:(?:0[1-9]|1[012])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[012])-(?:29|30)"
_FAST_PATH_DATE_PATTERN += r"|(?:0[13578]|1[02])-31)"
_FAST_PATH_PATTERNS = {
    DATE: _FAST_PATH_DATE_PATTERN,
    TIME: _FAST_PATH_DATE_PATTERN + r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
    MONEY: r"-?\d{1,15}+(?:\.\d++)?+",
}


def _cast_validated_sql(column: str, sql_type: str) -> str:
    source_expr = (
        f"try_cast({column} AS decimal(20,0))" if sql_type in _INTEGER_TYPES else column
    )
    return f"try_cast({source_expr} AS {sql_type})"


def _cast_lenient_sql(column: str, sql_type: str) -> str:
    pattern = _TYPE_PATTERNS[sql_type.partition("(")[0]]
    return rf"if({column} RLIKE r'^ *{pattern} *\z', {_cast_validated_sql(column, sql_type)}, NULL)"


def _is_unparseable_sql(column: str, sql_type: str) -> str:
    return f"{column} IS NOT NULL AND {_cast_lenient_sql(column, sql_type)} IS NULL"


def cast_validated(column: str, sql_type: str) -> Column:
    """Cast a string whose format is already validated. Decimals round half away from zero."""
    return F.expr(_cast_validated_sql(column, sql_type))


def cast_lenient(column: str, sql_type: str) -> Column:
    """Cast a string, returning null if it is malformed, invalid or out of range."""
    return F.expr(_cast_lenient_sql(column, sql_type))


def cast_strict(column: str, sql_type: str) -> Column:
    """Cast like ``cast_lenient``, but fail the job and report the value if it is unparseable."""
    error_expr = f"raise_error('{column} is not a valid {sql_type}: ' || {column})"
    return F.expr(
        f"if({column} IS NULL, NULL, coalesce({_cast_lenient_sql(column, sql_type)}, {error_expr}))"
    )


def is_unparseable(column: str, sql_type: str) -> Column:
    """Return true for non-null strings that fail to parse, including empty ones. Never null."""
    return F.expr(_is_unparseable_sql(column, sql_type))


def any_unparseable(column_types: Mapping[str, str]) -> Column:
    """Return true if any column cannot be parsed as its target type. Never null.

    Most rows are valid, so a fast path runs a single regex over the concatenated columns. Only
    rows that fail it fall back to a regex match and cast per column.
    """
    full_check = " OR ".join(
        _is_unparseable_sql(*conversion) for conversion in column_types.items()
    )
    if not column_types or not _FAST_PATH_PATTERNS.keys() >= set(column_types.values()):
        return F.expr(full_check or "false")
    concat_expr = " || ';' || ".join(column_types)
    fast_path_pattern = ";".join(
        _FAST_PATH_PATTERNS[sql_type] for sql_type in column_types.values()
    )
    return F.expr(
        rf"if({concat_expr} RLIKE r'^{fast_path_pattern}\z', false, {full_check})"
    )


def equals_ignore_case(column: str, word: str) -> Column:
    """Return true if the untrimmed string equals ``word``, ignoring case. Never null."""
    return F.expr(rf"({column} RLIKE r'(?i)^{word}\z') IS TRUE")


def text_flag(column: str) -> Column:
    """Return true only for ``true`` (any case); ``1``, ``yes``, padded text and null are false."""
    return equals_ignore_case(column, "true")


def number_flag(column: str) -> Column:
    """Return false for zero and true for any other number, preserving nulls."""
    return F.col(column) != 0
