import random
from collections import Counter
from statistics import mean

from bankmart.llm.fingerprints import (
    fingerprint_to_hex,
    fingerprint_similarity,
    compute_weighted_fingerprints,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_sorted_tuples


def collect_fingerprints(spark, texts) -> list[list[int]]:
    return [
        value
        for _, value in collect_sorted_tuples(
            compute_weighted_fingerprints(documents(spark, texts))
        )
    ]


def generalised_jaccard(left: str, right: str) -> float:
    a = Counter(left.split())
    b = Counter(right.split())
    return (a & b).total() / (a | b).total()


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    rng = random.Random(1)

    def make_reweighted_pair(size: int) -> list[str]:
        """Return two texts that differ only in term frequency, which unweighted MinHash ignores."""
        terms = random_words(rng, size)
        return [
            " ".join(t for t in terms for _ in range(rng.randint(1, 12))) for _ in "ab"
        ]

    def make_overlapping_pair(size: int) -> list[str]:
        shared = random_text(rng, size)
        return [f"{shared} {random_text(rng, size)}", shared]

    cases = [
        (make_reweighted_pair, 2),
        (make_reweighted_pair, 60),
        (make_overlapping_pair, 5),
        (make_overlapping_pair, 700),
    ]
    pairs = [make_pair(size) for make_pair, size in cases for _ in range(100)]
    fingerprints = collect_fingerprints(
        spark, [text for pair in pairs for text in pair]
    )
    errors = [
        mean(a == b for a, b in zip(left, right)) - generalised_jaccard(*pair)
        for pair, left, right in zip(pairs, fingerprints[::2], fingerprints[1::2])
    ]
    # The standard error is at most 0.0625 per estimate, and a tenth of that for the mean of 100.
    assert max(map(abs, errors)) < 0.25
    assert all(abs(mean(errors[i : i + 100])) < 0.025 for i in range(0, 400, 100))


def test_candidate_pruning_does_not_change_fingerprints(spark, monkeypatch):
    texts = [random_text(random.Random(size), size) for size in (1, 30, 900, 30_000)]
    pruned = collect_fingerprints(spark, texts)
    monkeypatch.setattr("bankmart.llm.fingerprints._HOPELESS_BID", 1e12)
    assert collect_fingerprints(spark, texts) == pruned


def test_handles_edge_case_rows(spark):
    fingerprints = collect_fingerprints(
        spark, [*EDGE_CASE_TEXTS, "b a a", "A\nb  a", "a b"]
    )
    assert {len(fingerprint) for fingerprint in fingerprints} == {64}
    assert fingerprints[0] == fingerprints[1] == fingerprints[2] == fingerprints[3]
    assert not set(fingerprints[0]) & set(fingerprints[4])
    assert fingerprints[-3] == fingerprints[-2] != fingerprints[-1]

    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, "a a"), (2, "a b")]
    docs = with_conflicting_columns(
        make_dataframe(spark, "doc_id long, text string", rows), "term", "fingerprint"
    )
    ab_fingerprint = fingerprints[-1]
    aab_fingerprint = fingerprints[-2]
    assert collect_sorted_tuples(compute_weighted_fingerprints(docs)) == [
        (None, ab_fingerprint),
        (1, ab_fingerprint),
        (2, aab_fingerprint),
    ]
    assert compute_weighted_fingerprints(documents(spark, [])).isEmpty()


def test_similarity_and_hex_encoding(spark):
    pair_df = make_dataframe(
        spark, "a array<int>, b array<int>", [([1, -1, 3, 4], [1, 2, 4, 3])]
    )
    assert collect_sorted_tuples(
        pair_df.select(fingerprint_similarity("a", "b"), fingerprint_to_hex("a"))
    ) == [(0.25, "00000001ffffffff0000000300000004")]
