"""Integration tests for the named queries and the corpus pipeline on the sample corpus."""

import hashlib
import zlib
from array import array
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from bankmart.definitions import get_sql_definition
from bankmart.llm import queries
from bankmart.llm.__main__ import main
from bankmart.llm.corpus import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    read_table,
    get_tokenizer_path,
)
from bankmart.runtime import store
from tests.llm.brute_force import (
    REFERENCE_PII_PATTERNS,
    cluster_fingerprints,
    jaccard,
    find_reference_spans,
    simhash_of,
)
from tests.llm.samples import with_conflicting_columns
from tests.support import (
    assert_equals_sql,
    get_data_dir,
    make_dataframe,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def corpus() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(spark, corpus) -> dict[int, str]:
    return dict(
        collect_sorted_tuples(read_table(spark, corpus, "documents"), "doc_id", "text")
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_nearest_vectors_match_sql_definition(spark, corpus):
    assert_equals_sql(
        queries.nearest_vectors(spark, corpus),
        corpus,
        get_sql_definition("nearest_vectors"),
    )


def test_line_dedup_removes_only_near_duplicates_and_keeps_one_per_cluster(
    spark, corpus, texts
):
    lines = {doc_id: text.split("\n") for doc_id, text in texts.items()}
    rows = queries.deduplicated_lines(spark, corpus).collect()
    clusters = {}
    for row in rows:
        removed = {line_no for line_no, *_ in row.removed_lines}
        retained = [
            line
            for line_no, line in enumerate(lines[row.doc_id])
            if line_no not in removed
        ]
        assert row.text == "\n".join(retained)
        for line_no, canonical_doc_id, canonical_line_no in row.removed_lines:
            canonical_line = lines[canonical_doc_id][canonical_line_no]
            clusters.setdefault(canonical_line, [canonical_line]).append(
                lines[row.doc_id][line_no]
            )
    remaining = Counter(line for row in rows for line in row.text.split("\n") if line)
    assert len(rows) == len(texts) and set(remaining.values()) == {1}
    assert clusters.keys() <= remaining.keys()
    assert any(len(set(members)) > 1 for members in clusters.values())
    for members in clusters.values():
        for i, line in enumerate(members):
            assert any(
                jaccard(line, other) >= 0.8 for other in members[:i] + members[i + 1 :]
            )


def test_simhash_groups_cli_matches_brute_force(spark, corpus, texts, folder):
    main(["simhash_groups", corpus, f"{folder}/groups"], spark)
    ids = list(texts)
    fingerprints = list(map(simhash_of, texts.values()))
    assert collect_sorted_tuples(spark.read.parquet(f"{folder}/groups")) == [
        (doc_id, f"{fingerprint:016x}", ids[canonical_index])
        for doc_id, fingerprint, canonical_index in zip(
            ids, fingerprints, cluster_fingerprints(fingerprints, 2)
        )
    ]


def test_source_mix_allocates_full_word_budget(spark, corpus, texts):
    rows = sorted(queries.source_mix(spark, corpus).collect())
    sizes = [len(text.encode().split()) for text in texts.values()]
    assert [row.size for row in rows] == sizes
    assert all(row.taken <= 3 * row.size for row in rows)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(sizes))
    errors = []
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        errors.append(abs(sum(row.taken for row in source_rows) - target))
        assert errors[-1] <= max(row.size for row in source_rows) / 2
    assert sum(errors) < 0.005 * sum(sizes)


def test_packed_token_index_matches_reference_tokenizer(spark, corpus, texts):
    reference = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    encodings = reference.encode_batch(list(texts.values()), add_special_tokens=False)
    token_arrays = [
        array("I", [*encoding.ids, queries.END_ID]) for encoding in encodings
    ]
    starts = accumulate(map(len, token_arrays), initial=0)
    assert collect_sorted_tuples(queries.packed_token_index(spark, corpus)) == [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for doc_id, start, ids in zip(texts, starts, token_arrays)
    ]


def test_loss_masks_cover_each_non_system_turn_once(spark, corpus):
    turns_df = (
        read_table(spark, corpus, "conversations").distinct().filter("role != 'system'")
    )
    target_spans = [
        (row.conv_id, row.perspective, row.text[start:end].removesuffix("<|im_end|>"))
        for row in queries.rotated_chats(spark, corpus).collect()
        for start, end in row.mask
    ]
    assert sorted(target_spans) == collect_sorted_tuples(
        turns_df.fillna(""), "conv_id", "role", "text"
    )


def test_piece_digests_match_sentencepiece(spark, corpus, texts):
    reference = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_MODEL)
    )
    assert collect_sorted_tuples(queries.piece_round_trips(spark, corpus)) == [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(text),
            len(text.encode()),
        )
        for (doc_id, text), ids in zip(
            texts.items(), reference.encode(list(texts.values()))
        )
    ]


def test_pii_spans_match_reference_patterns(spark, corpus, texts):
    rows = queries.personal_data(spark, corpus).collect()
    assert len(rows) == len(texts) and any(row.n_card for row in rows)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row.base_sha256 == sha256(",".join(formatted_spans))
        assert set(formatted_spans) <= set(row.spans.split(","))
        counts = Counter({kind: row[f"n_{kind}"] for kind in REFERENCE_PII_PATTERNS})
        assert counts == Counter(kind for kind, _, _ in spans)


def test_toxicity_recall_and_false_positive_rate_on_held_out_data(spark, corpus):
    scores_df = queries.toxicity_scores(spark, corpus).filter("held_out")
    labelled_df = scores_df.join(read_table(spark, corpus, "labels"), "doc_id")
    confusion_matrix = Counter(collect_sorted_tuples(labelled_df, "toxic", "predicted"))
    assert (
        confusion_matrix[1, 1]
        >= 0.85 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]


def test_every_pipeline_stage_takes_effect(spark, corpus):
    source_df = read_table(spark, corpus, "documents")
    words = [f"novel{n}" for n in range(300)]
    # Synthetic edge cases, plus two texts that differ only in their line breaks.
    extra_rows = [(None, None), (-3, ""), (-2, " ".join(words)), (-1, "\n".join(words))]
    extra_df = make_dataframe(spark, "doc_id long, text string", extra_rows)
    combined_df = source_df.unionByName(extra_df, allowMissingColumns=True)
    docs = with_conflicting_columns(
        combined_df, "score", "size", "shard", "removed_lines"
    )
    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], corpus)).rows)
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    raw, non_toxic, line_deduped, doc_deduped, mixed, encoded = (
        df.collect() for df in stage_dfs
    )

    assert 0.8 * len(raw) < len(non_toxic) < 0.95 * len(raw)
    lines = [
        line for row in line_deduped for line in (row.text or "").split("\n") if line
    ]
    assert len(line_deduped) < len(non_toxic) and len(lines) == len(set(lines))
    assert all(row.n_chars == len(row.text) for row in line_deduped if row.text)
    assert -1 in {row.doc_id for row in line_deduped} - {
        row.doc_id for row in doc_deduped
    }
    assert set(mixed) < set(doc_deduped) and max(Counter(mixed).values()) > 1
    assert Counter(row[: len(docs.columns)] for row in encoded) == Counter(
        map(tuple, mixed)
    )
    assert all(row.offsets[-1] == len(row.text.encode()) for row in encoded)


def test_pipeline_handles_empty_corpus(spark, corpus, folder):
    for name in ("documents", "labels"):
        read_table(spark, corpus, name).limit(0).write.parquet(
            f"{folder}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, folder).isEmpty()
