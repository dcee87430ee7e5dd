import random
from itertools import combinations

import pytest

from bankmart.llm.line_dedup import deduplicate_lines
from bankmart.llm.minhash import MinHash
from tests.llm.brute_force import jaccard, label_components
from tests.llm.samples import (
    documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_sorted_tuples


def collect_line_buckets(spark, lines, minhash=MinHash()) -> dict[str, set]:
    lines_df = make_dataframe(spark, "line string", [(line,) for line in lines])
    buckets_df = minhash.buckets(lines_df, "line", ["line"])
    return {row.line: set(row.buckets) for row in buckets_df.collect()}


def test_clusters_match_brute_force_comparison_within_buckets(spark, monkeypatch):
    monkeypatch.setattr("bankmart.llm.line_dedup.TILE_LINES", 8)
    rng = random.Random(2)
    lines = [random_text(rng, rng.randint(1, 40)) for _ in range(60)]
    for _ in range(3):
        # Add a frequent line, variants too dissimilar to match it, and near-duplicates of those.
        original = random_text(rng, 60)
        variants = [replace_random_words(rng, original, 4) for _ in range(12)]
        lines += (
            [original] * 3
            + variants
            + [replace_random_words(rng, variant, 2) for variant in variants * 2]
        )
    mutated_line = random_text(rng, 50)
    lines += [
        mutated_line := replace_random_words(rng, mutated_line, 1) for _ in range(25)
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)]

    buckets = collect_line_buckets(spark, lines)
    similar_pairs = [pair for pair in combinations(buckets, 2) if jaccard(*pair) >= 0.8]
    edges = [
        (left, right) for left, right in similar_pairs if buckets[left] & buckets[right]
    ]
    assert len(edges) >= 0.98 * len(similar_pairs)
    cluster_by_line = label_components(lines, edges)
    first_positions = {}
    expected = []
    for doc_id, text in enumerate(texts):
        retained, removed = [], []
        for line_no, line in enumerate(text.split("\n")):
            first_position = first_positions.setdefault(
                cluster_by_line[line], (doc_id, line_no)
            )
            (
                retained.append(line)
                if first_position == (doc_id, line_no)
                else removed.append((line_no, *first_position))
            )
        expected.append((doc_id, "\n".join(retained), removed))
    assert collect_sorted_tuples(deduplicate_lines(documents(spark, texts))) == expected


def test_banding_finds_pairs_just_over_the_threshold(spark):
    rng = random.Random(3)
    pairs = [
        (line := random_text(rng, 60), replace_random_words(rng, line, 3))
        for _ in range(1_500)
    ]
    pairs = [pair for pair in pairs if 0.8 <= jaccard(*pair) < 0.83]
    buckets = collect_line_buckets(spark, [line for pair in pairs for line in pair])
    assert len(pairs) > 300
    assert sum(
        bool(buckets[left] & buckets[right]) for left, right in pairs
    ) >= 0.975 * len(pairs)


@pytest.mark.parametrize("matching", [MinHash(), MinHash(bands=20, band_rows=5)])
def test_short_near_duplicates_share_buckets_with_few_false_positives(spark, matching):
    rng = random.Random(6)
    lines = list(dict.fromkeys(random_text(rng, 9)[:25] for _ in range(500)))
    buckets = collect_line_buckets(
        spark, lines + [f"{line}!?" for line in lines], matching
    )
    assert sum(
        bool(buckets[line] & buckets[f"{line}!?"]) for line in lines
    ) >= 0.99 * len(lines)
    assert (
        sum(
            bool(buckets[left] & buckets[right])
            for left, right in combinations(lines, 2)
        )
        < 3
    )


def test_similarity_is_exact_and_prefilter_has_no_false_negatives(spark):
    rng, minhash = random.Random(4), MinHash()
    pairs = [
        (line := "🙂" + random_text(rng, 50), replace_random_words(rng, line, n % 9))
        for n in range(90)
    ]
    pairs += [("short", "short"), ("short", "shorts"), ("ab" * 40, "ab" * 400)]
    pairs_df = make_dataframe(
        spark, "n int, a string, b string", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    expected = [jaccard(*pair) for pair in pairs]
    actual = collect_sorted_tuples(minhash.with_similarity(pairs_df, "a", "b"))
    assert [similarity for _, similarity in actual] == pytest.approx(expected)

    left_df, right_df = (
        minhash.outlines(pairs_df, side, "n").alias(side) for side in "ab"
    )
    prefilter_results = collect_sorted_tuples(
        left_df.join(right_df, "n").select("n", minhash.may_match("a", "b"))
    )
    assert all(
        is_candidate for n, is_candidate in prefilter_results if expected[n] >= 0.8
    )
    assert not any(
        is_candidate for n, is_candidate in prefilter_results if expected[n] < 0.75
    )


def test_handles_edge_case_rows(spark):
    long_line = random_text(random.Random(5), 20_000)
    rows = [
        (None, "shared line\nunnamed"),
        (1, None),
        (2, ""),
        (3, "shared line\n\n  \nown\n\n own \r\nend"),
        (4, "shared line"),
        (5, "twice\nshared line"),
        (5, "twice\nshared line"),
        (6, long_line),
        (7, long_line + " and more"),
    ]
    conflicting_cols = ["line", "lines", "row", "document"]
    docs = with_conflicting_columns(
        make_dataframe(spark, "doc_id long, text string", rows),
        *conflicting_cols,
        "removed_lines",
    )
    result_df = deduplicate_lines(docs)
    assert result_df.columns == [
        "doc_id",
        "text",
        *conflicting_cols,
        "a.b c",
        "removed_lines",
    ]
    assert set(collect_sorted_tuples(result_df, *conflicting_cols)) == {("mine",) * 4}
    assert collect_sorted_tuples(result_df, "doc_id", "text", "removed_lines") == [
        (None, "unnamed", [(0, 3, 0)]),
        (1, None, []),
        (2, "", []),
        (3, "shared line\n\n  \nown\n\nend", [(5, 3, 3)]),
        (4, "", [(0, 3, 0)]),
        (5, "twice", [(1, 3, 0)]),
        (5, "twice", [(1, 3, 0)]),
        (6, long_line, []),
        (7, "", [(0, 6, 0)]),
    ]


def test_handles_empty_input(spark):
    assert deduplicate_lines(documents(spark, [])).isEmpty()
