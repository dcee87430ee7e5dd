"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words, preserving order. Null yields an empty array."""
    return F.regexp_extract_all(or_empty(text), F.lit(WORD), 0)


def named_struct(**fields: Column) -> Column:
    """Build a struct column from the given named fields."""
    return F.struct([value.alias(name) for name, value in fields.items()])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Use where a temporary column won't work."""
    return F.transform(F.array(value), body)[0]
