"""MinHash signatures and Jaccard similarity of character shingles, as Spark expressions.

A signature hashes each shingle once: the circular hash space is split into bins that each keep
their minimum (Li, Owen and Zhang, "One Permutation Hashing", 2012). An LSH band is a run of bins
from a fixed start. Empty bins are skipped, so even a short text's bands cover the same number of
distinct shingles.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.llm.text import let

MAX_BINS = 64

# Bytes per code point. A fixed-width encoding makes each shingle a slice at a known offset,
# whereas slicing UTF-8 would rescan the text from the start each time.
_CHAR_BYTES = 4
# Each row holds a batch of shingle hashes to amortise the aggregation buffer lookup.
_POINT_COLUMNS = [f"_point_{n}" for n in range(8)]
# Sentinel greater than any hash value within a bin.
_EMPTY_BIN = 2**32
_PARITY_WORDS = [f"parity_{n}" for n in range(32)]


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_chars`` code points long; a shorter text is a single shingle. Texts with
    similarity s share a bucket with probability ``1 - (1 - s ** band_rows) ** bands``: by default
    98.5% at 0.8, 99.7% at 0.85, 99.98% at 0.9. Longer bands reduce false positives in larger
    corpora. If the bands total more than ``MAX_BINS`` rows, they overlap and recall is somewhat
    lower than the formula predicts.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 8
    band_rows: int = 4

    def buckets(
        self, df: DataFrame, text_col: str, keys: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        """Group by ``keys`` and return the row count (``copies``), ``aggregates`` and ``buckets``.

        Rows with equal keys must have equal texts. The aggregates see each row several times.
        """
        num_bins = min(self.bands * self.band_rows, MAX_BINS)
        # A bitmask of the bins a row hashes into lets it skip updating the other bins' minima.
        bin_mask = " | ".join(
            f"shiftleft(1L, int({hash_col} >> 32))" for hash_col in _POINT_COLUMNS
        )

        def bin_minimum(bin_index: int) -> Column:
            hash_values = ", ".join(
                f"{hash_col} ^ {bin_index << 32}" for hash_col in _POINT_COLUMNS
            )
            min_expr = f"min(least({_EMPTY_BIN}, {hash_values})) FILTER (WHERE _reached >> {bin_index} & 1 = 1)"
            return F.expr(f"coalesce({min_expr}, {_EMPTY_BIN})")

        def hash_band(band_index: int) -> Column:
            preceding_bins_mask = 2 ** (band_index * num_bins // self.bands) - 1
            start = F.bit_count(F.col("_reached").bitwiseAND(preceding_bins_mask)) + 1
            return F.xxhash64(
                F.lit(band_index), F.slice("_ring", start, self.band_rows)
            )

        return (
            self._with_points(df, text_col, num_bins)
            .withColumn("_reached", F.expr(bin_mask))
            .groupBy(*keys)
            .agg(
                F.count_if(F.col("_offset") == 1).alias("copies"),
                *[aggregate.alias(name) for name, aggregate in aggregates.items()],
                F.bit_or("_reached").alias("_reached"),
                F.array_remove(
                    F.array(*map(bin_minimum, range(num_bins))), _EMPTY_BIN
                ).alias("_ring"),
            )
            .withColumn("_ring", F.concat("_ring", "_ring"))
            .withColumn("buckets", F.array(*map(hash_band, range(self.bands))))
            .drop("_ring", "_reached")
        )

    def with_similarity(
        self, pairs: DataFrame, left_col: str, right_col: str
    ) -> DataFrame:
        """Replace two text columns with their exact Jaccard ``similarity``.

        Materialise the result before filtering, or the optimizer repeats the work inside the filter.
        """
        intersection_size = F.size(left_col) - F.size(
            F.array_except(left_col, right_col)
        )
        return (
            pairs.withColumns(
                {side: self._shingle_set(side) for side in (left_col, right_col)}
            )
            .withColumns(
                {
                    "_shared": intersection_size,
                    "_both": F.size(left_col) + F.size(right_col),
                }
            )
            .withColumn("similarity", F.expr("_shared / (_both - _shared)"))
            .drop(left_col, right_col, "_shared", "_both")
        )

    def outlines(self, df: DataFrame, text_col: str, key: str) -> DataFrame:
        """Build a sketch per ``key`` for ``may_match``: a ``shingles`` count and a parity bitmap."""
        word_index = F.expr(f"pmod(_shingle >> 6, {len(_PARITY_WORDS)}) AS _word")
        bits = F.expr("bit_xor(shiftleft(1L, int(_shingle & 63))) AS _bits")
        parity_cols = [
            F.expr(f"bit_or(if(_word = {index}, _bits, 0L)) AS {name}")
            for index, name in enumerate(_PARITY_WORDS)
        ]
        return (
            df.select(key, self._shingle_set(text_col).alias("_set"))
            .select(key, F.explode_outer("_set").alias("_shingle"))
            .groupBy(key, word_index)
            .agg(bits, F.count("*").alias("_shingles"))
            .groupBy(key)
            .agg(F.sum("_shingles").alias("shingles"), *parity_cols)
        )

    def may_match(self, left_alias: str, right_alias: str) -> Column:
        """Build a predicate that is false only if two aliased tables' sketches rule out a match.

        Each bit that differs between the bitmaps implies a shingle present in only one text.
        """
        hamming_distance = sum(
            F.expr(f"bit_count({left_alias}.{word} ^ {right_alias}.{word})")
            for word in _PARITY_WORDS
        )
        left_size = F.col(f"{left_alias}.shingles")
        right_size = F.col(f"{right_alias}.shingles")
        max_distance = (left_size + right_size) * (
            (1 - self.threshold) / (1 + self.threshold)
        ) + 0.5
        return (F.abs(left_size - right_size) <= max_distance) & (
            hamming_distance <= max_distance
        )

    def _with_points(self, df: DataFrame, text_col: str, num_bins: int) -> DataFrame:
        """Explode each text into one row per batch of shingle hashes.

        Each hash holds its bin index in the high bits and its value within the bin in the low 32.
        """
        chars = F.col("_chars")
        last_offset = F.col("_last")
        offset = F.col("_offset")
        offsets = F.sequence(
            F.lit(1), last_offset, F.lit(_CHAR_BYTES * len(_POINT_COLUMNS))
        )

        def hash_to_bin(index: int) -> Column:
            hashed = F.hash(
                self._shingle(chars, F.least(offset + _CHAR_BYTES * index, last_offset))
            )
            return hashed.cast("long").bitwiseAND(2**32 - 1) * num_bins

        return (
            df.withColumn("_chars", _encode_fixed_width(text_col))
            .withColumn("_last", self._last_offset(chars))
            .withColumn("_offset", F.explode(offsets))
            .withColumns(
                {name: hash_to_bin(index) for index, name in enumerate(_POINT_COLUMNS)}
            )
        )

    def _last_offset(self, chars: Column) -> Column:
        return F.greatest(
            F.length(chars) - _CHAR_BYTES * self.shingle_chars + 1, F.lit(1)
        )

    def _shingle(self, chars: Column, offset: Column) -> Column:
        return F.substring(chars, offset, _CHAR_BYTES * self.shingle_chars)

    def _shingle_set(self, text_col: str) -> Column:
        def hash_shingles(chars: Column) -> Column:
            offsets = F.sequence(F.lit(1), self._last_offset(chars), F.lit(_CHAR_BYTES))
            return F.transform(
                offsets, lambda offset: F.xxhash64(self._shingle(chars, offset))
            )

        # Bind the text with ``let``; reading it from a column would copy it for every shingle.
        return F.array_distinct(let(_encode_fixed_width(text_col), hash_shingles))


def _encode_fixed_width(text_col: str) -> Column:
    return F.encode(text_col, "UTF-32")
