import random
from itertools import combinations

import pytest

from bankmart.llm import simhash
from tests.llm.brute_force import cluster_fingerprints, simhash_of
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_sorted_tuples


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = random.Random(1)
    originals = [random_text(rng, size) for size in (4, 50, 900, 900, 20_000)]
    texts = [
        *EDGE_CASE_TEXTS,
        *originals,
        *[replace_random_words(rng, originals[2], 2) for _ in range(30)],
        "ONE",
    ]
    fingerprints = list(map(simhash_of, texts))
    actual = collect_sorted_tuples(
        simhash.find_near_duplicate_groups(documents(spark, texts))
    )
    assert [value % 2**64 for _, value, _ in actual] == fingerprints
    assert [group for *_, group in actual] == cluster_fingerprints(fingerprints, 2)
    assert len(set(cluster_fingerprints(fingerprints, 2))) < len(set(fingerprints))


@pytest.mark.parametrize(
    "distance, crowded", [(0, 128), (1, 128), (2, 128), (2, 3), (3, 5)]
)
def test_dense_fingerprints_are_grouped_exactly(spark, distance, crowded):
    rng, fingerprints = random.Random(distance), []
    for _ in range(4):
        centre, noisy_bits = rng.getrandbits(64), rng.sample(range(64), 20)
        bit_flips = (rng.sample(noisy_bits, rng.randint(0, 6)) for _ in range(70))
        fingerprints += [centre ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    signed = [value - 2**64 * (value >> 63) for value in fingerprints]
    df = make_dataframe(spark, "doc_id long, fingerprint long", enumerate(signed))
    actual = collect_sorted_tuples(simhash.group_fingerprints(df, distance, crowded))
    assert [group for *_, group in actual] == cluster_fingerprints(
        fingerprints, distance
    )


def test_probes_cover_every_two_bit_difference():
    def matches_probe(probe: simhash.Probe, diff_mask: int) -> bool:
        counts = [(diff_mask & mask).bit_count() for mask in probe.chain]
        within_bounds = all(
            5 * count <= 2 * length for length, count in enumerate(counts, 1)
        )
        return within_bounds and not diff_mask & probe.equal

    rings = {
        probe: simhash.build_ring_probes(2, probe.equal)
        for probe in simhash.build_ring_probes(2)
    }
    for low, high in combinations(range(64), 2):
        diff_mask = 1 << low | 1 << high
        outer = next(probe for probe in rings if matches_probe(probe, diff_mask))
        assert any(matches_probe(inner, diff_mask) for inner in rings[outer])
    assert (
        min(inner.equal.bit_count() for ring in rings.values() for inner in ring) >= 53
    )


def test_deduplication_keeps_one_document_per_group(spark):
    rows = [(1, "a b c")] * 2 + [
        (2, "A  b c"),
        (None, "a b c"),
        (3, None),
        (4, ""),
        (5, "d"),
    ]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, "doc_id long, text string", rows), "fingerprint", "words"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (1,),
        (3,),
        (5,),
    ]
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
