"""A Bloom filter in plain SQL, to keep rows that cannot join out of a shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter is a table of at most this many 64-bit words, which bounds its broadcast.
FILTER_WORDS = 2**20
_BIT_SHIFTS = (40, 46, 52)


def flag_possible_matches(
    rows: DataFrame, keys: DataFrame, key: str, flag: str
) -> DataFrame:
    """Add the column ``flag``: true where ``key`` occurs in ``keys``, and for a few other rows.

    Null is a key like any other. Up to some eight million keys, one other row in twenty is
    flagged at most. With more keys more are, but no match is ever missed.
    """
    hashed = F.xxhash64(key)
    word = F.pmod(hashed, F.lit(FILTER_WORDS))
    bits = reduce(
        Column.bitwiseOR, [_bit_mask(F.shiftright(hashed, by)) for by in _BIT_SHIFTS]
    )
    words = keys.groupBy(word.alias("_word")).agg(F.bit_or(bits).alias("_bits"))
    return (
        rows.join(F.broadcast(words), word == F.col("_word"), "left")
        .withColumn(flag, F.bitwise_not("_bits").bitwiseAND(bits).eqNullSafe(0))
        .drop("_word", "_bits")
    )


def filter_possible_matches(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows that ``flag_possible_matches`` flags."""
    return (
        flag_possible_matches(rows, keys, key, "_possible")
        .filter("_possible")
        .drop("_possible")
    )


def split_by_possible_match(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """The ``possible_matches``, and all other rows. Rows with the same key stay together."""
    flagged = flag_possible_matches(rows, keys, key, "_possible")
    possible = F.col("_possible")
    return flagged.filter(possible).drop("_possible"), flagged.filter(~possible).drop(
        "_possible"
    )


def _bit_mask(position: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )
