"""Near-duplicate detection with SimHash, filtering candidates by the pigeonring principle.

Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search" (2018): arrange the
m segments of a fingerprint in a ring. If two fingerprints differ in at most d bits, there is a
starting segment from which every chain of l consecutive segments differs in at most l * d / m bits.

With m = 2d + 1, the first two segments of that chain match exactly, as does one of the next two. A
probe is one such choice of matching segments. Candidate pairs come from a self-join on those
segments, a join key of 38 bits for d = 2. The chain's remaining thresholds prune the candidates
before the full Hamming distance is computed.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.llm.text import words
from bankmart.llm.union_find import find_roots, with_root
from bankmart.runtime import ScratchSpace, store

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# To limit skew, buckets with more fingerprints are split by a second ring over the non-key bits.
HOT_BUCKET_THRESHOLD = 128

_ALL_BITS = 2**64 - 1


def compute_simhash_fingerprints(
    docs_df: DataFrame, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each ``doc_id`` with the 64-bit SimHash ``fingerprint`` of its ``text``.

    A bit is set if it is set in the XXH64 hash of more than half of the word shingles, counting
    duplicates. Only ASCII letters are lower-cased. Text shorter than ``shingle_size`` words forms a
    single shingle, and text that is null or has no words gets fingerprint 0. Shingles from rows
    with the same id, including null, are aggregated together.
    """
    lowercase_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    word_count = F.size("words")
    start = F.col("first")
    shingle_starts = F.when(
        word_count > 0,
        F.sequence(F.lit(0), F.greatest(word_count - shingle_size, F.lit(0))),
    )
    shingle = F.concat_ws(
        " ", *[F.get("words", start + n) for n in range(shingle_size)]
    )
    hashes_df = (
        docs_df.select("doc_id", words(lowercase_text).alias("words"))
        .withColumn("first", F.explode_outer(shingle_starts))
        .select("doc_id", F.when(start.isNotNull(), F.xxhash64(shingle)).alias("hash"))
    )

    def build_majority_sql(bit: int) -> str:
        # Each sum counts two bit positions, one in each 32-bit half.
        packed_counts = f"sum(shiftrightunsigned(hash, {bit % 32}) & {2**32 + 1})"
        set_count = f"shiftright({packed_counts}, {bit // 32 * 32}) & {2**32 - 1}"
        return f"if(2 * ({set_count}) > count(hash), shiftleft(1L, {bit}), 0L)"

    fingerprint = F.expr(" | ".join(map(build_majority_sql, range(64))))
    return hashes_df.groupBy("doc_id").agg(fingerprint.alias("fingerprint"))


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each distinct id in ``docs_df``.

    See ``compute_simhash_fingerprints`` for edge cases and ``group_fingerprints`` for the grouping.
    """
    return group_fingerprints(
        store(compute_simhash_fingerprints(docs_df, shingle_size)).rows, max_distance
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows, unchanged, whose ``doc_id`` is null or the minimum of its group."""
    groups_df = find_near_duplicate_groups(docs_df, shingle_size, max_distance)
    duplicates_df = groups_df.filter("doc_id != component_id").select("doc_id")
    return docs_df.join(
        duplicates_df, docs_df["doc_id"] == duplicates_df["doc_id"], "anti"
    )


def group_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Add ``component_id``, the minimum ``doc_id`` in each row's connected component.

    Fingerprints within Hamming distance ``max_distance`` are connected, and identical ones form a
    single node. ``fingerprints_df`` has ``doc_id`` and ``fingerprint`` and is read twice. A row
    with a null id adds no edges; it gets a component only if a row with an id has its fingerprint.
    """
    with ScratchSpace() as scratch:
        min_ids_df = fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node")
        )
        nodes_df = scratch.store(min_ids_df.dropna()).rows
        edges_df = scratch.store(
            _find_similar_pairs(nodes_df, max_distance, hot_bucket_threshold, scratch)
        ).rows
        roots_df = scratch.adopt(find_roots(edges_df)).rows
        components_df = store(
            with_root(nodes_df, roots_df, "node", "component_id").drop("node")
        ).rows
    joined_df = fingerprints_df.join(components_df, "fingerprint", "left")
    return joined_df.select("doc_id", "fingerprint", "component_id")


@dataclass(frozen=True)
class Probe:
    """Bit masks: ``equal`` for the bits that must match, ``chain[n]`` for the first n + 1 segments."""

    equal: int
    chain: tuple[int, ...]


def build_ring_probes(max_distance: int, matched_mask: int = 0) -> list[Probe]:
    """Build probes that cover all pairs within ``max_distance`` whose ``matched_mask`` bits match."""
    num_segments = 2 * max_distance + 1
    free_bits = [1 << n for n in range(64) if not matched_mask >> n & 1]
    boundaries = [len(free_bits) * n // num_segments for n in range(num_segments + 1)]
    segments = [
        sum(free_bits[start:stop]) for start, stop in zip(boundaries, boundaries[1:])
    ]
    rings = [segments[start:] + segments[:start] for start in range(num_segments)]
    return [
        Probe(
            matched_mask | sum(ring[:2]) | third_segment, tuple(accumulate(ring, or_))
        )
        for ring in rings
        for third_segment in (ring[2:4] if num_segments > 3 else [0])
    ]


def _find_similar_pairs(
    nodes_df: DataFrame,
    max_distance: int,
    hot_bucket_threshold: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return all node pairs whose fingerprints are within Hamming distance ``max_distance``."""
    outer_probes = build_ring_probes(max_distance)
    probes = outer_probes + [
        inner
        for probe in outer_probes
        for inner in build_ring_probes(max_distance, probe.equal)
    ]

    def add_join_keys(df: DataFrame, probe_ids: Column) -> DataFrame:
        exploded_df = df.select(
            "node", "fingerprint", F.explode(probe_ids).alias("probe")
        )
        key_mask = _mask_for_probe([probe.equal for probe in probes])
        return exploded_df.withColumn("key", F.col("fingerprint").bitwiseAND(key_mask))

    join_keys = ["probe", "key"]
    probe_id = F.col("probe")
    keyed_df = add_join_keys(nodes_df, F.lit(list(range(len(outer_probes)))))
    shared_buckets_df = scratch.store(
        keyed_df.groupBy(join_keys).count().filter("count > 1")
    ).rows
    inner_probe_ids = F.sequence(
        (probe_id + 1) * len(outer_probes), (probe_id + 2) * len(outer_probes) - 1
    )
    final_probe_ids = F.when(
        F.col("count") > hot_bucket_threshold, inner_probe_ids
    ).otherwise(F.array(probe_id))
    candidates_df = add_join_keys(
        keyed_df.join(shared_buckets_df, join_keys), final_probe_ids
    )

    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("other_fingerprint"))
    num_segments = len(outer_probes[0].chain)
    chain_filters = [
        F.bit_count(
            diff_bits.bitwiseAND(
                _mask_for_probe([probe.chain[length - 1] for probe in probes])
            )
        )
        <= length * max_distance // num_segments
        for length in range(3, num_segments)
    ]
    is_similar = F.bit_count(diff_bits) <= max_distance
    return (
        candidates_df.join(
            candidates_df.toDF("other", "other_fingerprint", *join_keys), join_keys
        )
        .filter(
            reduce(and_, [F.col("node") < F.col("other"), *chain_filters, is_similar])
        )
        .select("node", "other")
        .distinct()
    )


def _mask_for_probe(masks: Sequence[int]) -> Column:
    signed_literals = ", ".join(
        f"{((mask + 2**63) & _ALL_BITS) - 2**63}L" for mask in masks
    )
    return F.expr(f"array({signed_literals})[probe]")
