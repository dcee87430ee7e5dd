"""An exact edit-distance self-join that avoids comparing all pairs.

Candidate pairs come from equi-joins on hash signatures, in two steps, and are then verified
against the full text.

1. Split each text into segments. k edits affect at most k segments, so a text within distance k
   still contains all the others, each shifted by a few positions at most. Every text is indexed by
   one signature per combination of intact segments, and probes for the signatures that a similar
   text would have (based on Li, Deng, Wang and Feng, "Pass-Join", 2011). This is cheap at any
   text length.
2. When many texts share their intact segments, as numbered placeholders do, joining on those hot
   signatures would be quadratic. Those texts are instead matched on their variants with up to k
   code points deleted (Bocek, Hunt and Stiller, "Fast similarity search in large dictionaries",
   2007).
"""

import math
from itertools import accumulate, combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.operators.joins import join_dimensions
from bankmart.runtime import checkpoint, get_shuffle_partitions, store

INTACT_SEGMENTS = 2
# Switch to deletion signatures when a text exceeds this many candidates per deletion variant.
CROWDED_PAIRS_PER_DELETION = 0.25
# Target bucket size for pairing rows that share the same text.
BUCKET_ROWS = 256


def find_near_duplicates(rows: DataFrame, max_distance: int) -> DataFrame:
    """Find pairs of ``rows`` in the same ``block`` with ``text`` within ``max_distance`` edits.

    ``rows`` must have a unique ``id`` and no nulls. The result contains the smaller ``id``, the
    ``other_id``, their ``block`` and the Levenshtein ``distance`` in code points.
    """
    rows = checkpoint(rows.select("id", "block", "text"))
    texts_df = checkpoint(
        rows.groupBy("block", "text").agg(
            F.min("id").alias("id"), F.count("*").alias("holders")
        )
    )
    num_buckets = F.ceil(F.col("holders") / BUCKET_ROWS).alias("ways")
    text_lookup_df = texts_df.select("id", "text", num_buckets)
    distance = F.levenshtein("text", "other_text")
    fuzzy_matches_df = (
        _generate_candidate_pairs(texts_df, max_distance)
        .join(text_lookup_df, "id")
        .join(text_lookup_df.toDF("other_id", "other_text", "other_ways"), "other_id")
        .filter(distance <= max_distance)
        .select("id", "ways", "other_id", "other_ways", distance)
        .toDF("name", "ways", "other_name", "other_ways", "distance")
    )
    duplicates_df = texts_df.filter("holders > 1").select(
        "id", "block", "text", num_buckets
    )
    exact_matches_df = duplicates_df.select("id", "ways", "id", "ways", F.lit(0))
    return _expand_to_row_pairs(
        fuzzy_matches_df.union(exact_matches_df),
        _bucket_identical_texts(rows, duplicates_df),
    )


def _bucket_identical_texts(rows: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Assign each row its text group's minimum ID (``name``) and a hash ``bucket`` in the group."""
    join_key = F.struct("block", "text").alias("key")
    groups_df = duplicates_df.select(join_key, F.col("id").alias("name"), "ways")
    return checkpoint(
        join_dimensions(
            rows.select(join_key, "id", "block"), {"key": groups_df}
        ).select(
            "id",
            F.coalesce("name", "id").alias("name"),
            F.zeroifnull(F.pmod(F.xxhash64("id"), "ways")).alias("bucket"),
            "block",
        )
    )


def _expand_to_row_pairs(
    group_pairs_df: DataFrame, bucketed_df: DataFrame
) -> DataFrame:
    """Expand text group pairs into row pairs, using each bucket pair as a separate join key."""

    def build_join_side(prefix: str) -> DataFrame:
        columns = [f"{prefix}{column}" for column in ("id", "name", "bucket", "block")]
        # Repartition explicitly because Spark's size estimates miss the upcoming join fan-out.
        return bucket_pairs_df.join(
            bucketed_df.toDF(*columns), columns[1:3]
        ).repartition(num_partitions, *bucket_pairs_df.columns)

    num_partitions = get_shuffle_partitions(group_pairs_df.sparkSession)
    bucket_pairs_df = checkpoint(
        group_pairs_df.withColumn("bucket", F.expr("explode(sequence(0, ways - 1))"))
        .withColumn("other_bucket", F.expr("explode(sequence(0, other_ways - 1))"))
        .drop("ways", "other_ways")
    )
    return (
        build_join_side("")
        .join(build_join_side("other_"), bucket_pairs_df.columns)
        .filter("distance > 0 OR id < other_id")
        .select(
            F.least("id", "other_id").alias("id"),
            F.greatest("id", "other_id").alias("other_id"),
            "block",
            "distance",
        )
    )


def _generate_candidate_pairs(texts_df: DataFrame, max_distance: int) -> DataFrame:
    """Return candidate (``id``, ``other_id``) pairs of distinct texts, with no false negatives."""
    # Each text explodes into dozens of rows, which Spark's size estimates do not account for.
    num_partitions = get_shuffle_partitions(texts_df.sparkSession)
    repartitioned_df = texts_df.repartition(num_partitions, "id")
    index_df = _segment_signatures(repartitioned_df, [(0,) * max_distance])
    probe_df = _segment_signatures(
        repartitioned_df, _feasible_length_deltas(max_distance)
    )

    estimated_variants = F.pow("length", max_distance) / math.factorial(max_distance)
    hot_signatures = store(
        index_df.groupBy("signature", "length")
        .count()
        .filter(F.col("count") - 1 > estimated_variants * CROWDED_PAIRS_PER_DELETION)
        .drop("length")
    )
    if not hot_signatures.count:
        return _join_on_signatures(probe_df, index_df).distinct()

    probe_df, index_df = (
        join_dimensions(df, {"signature": hot_signatures.rows})
        for df in (probe_df, index_df)
    )
    is_hot = F.isnotnull("count")
    hot_texts_df = texts_df.join(probe_df.filter(is_hot).select("id").distinct(), "id")
    variants_df = _deletion_signatures(
        checkpoint(hot_texts_df.repartition(num_partitions, "text")), max_distance
    )
    segment_pairs_df = _join_on_signatures(
        probe_df.filter(~is_hot), index_df.filter(~is_hot)
    )
    return segment_pairs_df.union(
        _join_on_signatures(variants_df, variants_df)
    ).distinct()


def _join_on_signatures(probe_df: DataFrame, index_df: DataFrame) -> DataFrame:
    build_side_df = index_df.selectExpr("id AS other_id", "signature").hint(
        "shuffle_hash"
    )
    matches_df = probe_df.join(build_side_df, "signature").filter("id != other_id")
    return matches_df.selectExpr(
        "least(id, other_id) AS id", "greatest(id, other_id) AS other_id"
    )


def _feasible_length_deltas(max_distance: int) -> list[tuple[int, ...]]:
    """List the possible length deltas of edited segments relative to a text at least as long."""
    delta_range = range(-max_distance, max_distance + 1)
    return [
        deltas
        for deltas in product(delta_range, repeat=max_distance)
        if sum(map(abs, deltas)) <= max_distance and sum(deltas) <= 0
    ]


def _segment_signatures(
    texts_df: DataFrame, length_deltas: list[tuple[int, ...]]
) -> DataFrame:
    """Return ``id``, pre-edit ``length`` and ``signature`` per set of edited segments and deltas."""
    num_edited = len(length_deltas[0])
    num_segments = INTACT_SEGMENTS + num_edited
    shifts = F.col("shifts")
    edited_segments = F.col("damaged")
    length = F.col("length")

    def segment_start(segment: Column) -> Column:
        return F.floor(segment * length / num_segments).cast("int")

    starts = [
        F.lit(0),
        *(segment_start(edited_segments[i] + 1) for i in range(num_edited)),
    ]
    ends = [*(segment_start(edited_segments[i]) for i in range(num_edited)), length]
    intact_substrings = [
        F.col("text").substr(start + shifts[i] + 1, end - start)
        for i, (start, end) in enumerate(zip(starts, ends))
    ]
    edit_combinations = combinations(range(num_segments), num_edited)
    return (
        texts_df.withColumn(
            "damaged", F.explode(_nested_array_literal(edit_combinations))
        )
        .withColumn(
            "shifts",
            F.explode(
                _nested_array_literal(accumulate(d, initial=0) for d in length_deltas)
            ),
        )
        .withColumn("length", F.length("text") - shifts[num_edited])
        .select(
            "id",
            length,
            F.xxhash64("block", length, edited_segments, *intact_substrings).alias(
                "signature"
            ),
        )
    )


def _deletion_signatures(texts_df: DataFrame, max_distance: int) -> DataFrame:
    """Return ``id`` and ``signature`` per variant with up to ``max_distance`` code points deleted.

    Deletions are applied right to left, so each combination is generated once. Position 0 is a
    no-op.
    """
    variants_df = texts_df.withColumn("place", F.length("text") + 1)
    for _ in range(max_distance):
        variants_df = variants_df.withColumn(
            "place", F.expr("explode(sequence(0, greatest(place - 1, 0)))")
        ).withColumn("text", F.expr("left(text, place - 1) || substr(text, place + 1)"))
    return variants_df.select("id", F.xxhash64("block", "text").alias("signature"))


def _nested_array_literal(integer_lists) -> Column:
    arrays = (f"array({', '.join(map(str, integers))})" for integers in integer_lists)
    return F.expr(f"array({', '.join(arrays)})")
