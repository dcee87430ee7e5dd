"""Toxicity tests using synthetic toxic words: any word starting with one of ``TOXIC_STEMS``."""

import math
import random
from itertools import product

import numpy as np
import pytest

from bankmart.llm.crf import ForwardBackward
from bankmart.llm.span_tagger import Example, Tagger, train
from bankmart.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, score_toxicity
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_sorted_tuples

TOXIC_STEMS = ["zorgl", "blarf"]
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(rng: random.Random) -> str:
    words = random_words(rng, rng.randint(5, 150))
    for suffix in random_words(rng, 2):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_STEMS) + suffix)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus() -> list[str]:
    """Return a corpus in which every fifth text is toxic."""
    rng = random.Random(1)
    return [
        random_text(rng, rng.randint(5, 150)) if n % 5 else generate_toxic_text(rng)
        for n in range(400)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (None, 1),
        (201, None),
        (0, 0),
        (999, 1),
    ]
    return fit_toxicity(
        documents(spark, corpus), make_dataframe(spark, LABEL_SCHEMA, labels)
    )


def test_forward_backward_matches_brute_force():
    scores = np.random.default_rng(1).normal(0, 2, 9)
    transition_weight = 1.7
    offsets = np.array([0, 4, 4, 5, 9])
    tag_sequences = np.array(list(product([0, 1], repeat=9)))
    transition_counts = sum(
        tag_sequences[:, i - 1] * tag_sequences[:, i]
        for i in range(9)
        if i not in offsets
    )
    weights = np.exp(tag_sequences @ scores + transition_weight * transition_counts)
    crf = ForwardBackward(scores, transition_weight, offsets)
    assert crf.log_partition() == pytest.approx(math.log(weights.sum()))
    assert crf.marginals() == pytest.approx(weights @ tag_sequences / weights.sum())
    assert crf.expected_bonds() == pytest.approx(
        weights @ transition_counts / weights.sum()
    )


def test_classifies_held_out_documents_and_tags_toxic_words(spark, corpus, model):
    for row in (
        score_toxicity(documents(spark, corpus), model)
        .filter("doc_id >= 200")
        .collect()
    ):
        assert (row.score >= THRESHOLD) == (row.doc_id % 5 == 0)
        tagged_words = [
            word
            for start, end, _ in row.toxic_spans
            for word in row.text[start:end].split()
        ]
        assert tagged_words == [
            word for word in row.text.split() if word[:5] in TOXIC_STEMS
        ]


def test_learns_context_dependent_toxicity_from_span_labels():
    rng, examples = random.Random(2), []
    for _ in range(60):
        prefix = random_text(rng, 10) + " "
        span = (len(prefix), len(prefix) + len("utter zorgl"))
        examples.append(
            Example(f"{prefix}utter zorgl {random_text(rng, 10)}", True, [span])
        )
        examples.append(
            Example(f"{random_text(rng, 10)} utter {random_text(rng, 10)}", False)
        )
    scores, spans = Tagger(train(examples)).tag(["ka Utter, zorgl lo", "ka utter lo"])
    assert scores[0] > 0.9 and scores[1] < 0.1
    assert [[span[:2] for span in doc_spans] for doc_spans in spans] == [[(3, 15)], []]


def test_near_duplicate_toxic_examples_do_not_bias_benign_words(corpus):
    rng = random.Random(3)
    benign_text = " ".join(f"rare{n}word" for n in range(40))
    near_duplicates = [
        Example(replace_random_words(rng, benign_text, 1) + " zorgl", True)
        for _ in range(50)
    ]
    examples = [
        Example(text, n % 5 == 0) for n, text in enumerate(corpus)
    ] + near_duplicates
    assert Tagger(train(examples)).tag([benign_text])[0][0] < 0.1


def test_word_seen_in_clean_texts_is_toxic_only_at_high_density():
    rng = random.Random(5)

    def generate_text_with_stems(count: int) -> str:
        words = random_words(rng, 200) + [
            "zorgl" + suffix for suffix in random_words(rng, count)
        ]
        return " ".join(rng.sample(words, len(words)))

    counts = [4] * 40 + [1] * 20 + [0] * 300
    tagger = Tagger(
        train([Example(generate_text_with_stems(count), count > 1) for count in counts])
    )
    sparse_text = f" {random_text(rng, 300)} ".join(
        generate_text_with_stems(1) for _ in range(30)
    )
    texts = [
        generate_text_with_stems(1),
        sparse_text,
        generate_text_with_stems(4),
        f"{sparse_text} {generate_text_with_stems(4)}",
    ]
    scores, _ = tagger.tag(texts)
    assert [score >= THRESHOLD for score in scores] == [False, False, True, True]


def test_training_sample_respects_size_limits(spark, corpus, monkeypatch):
    monkeypatch.setattr("bankmart.llm.toxicity.train", list)
    labels_df = make_dataframe(
        spark, LABEL_SCHEMA, [(n, int(n % 5 == 0)) for n in range(400)]
    )
    assert (
        len(fit_toxicity(documents(spark, corpus), labels_df, sample_documents=30))
        == 30
    )
    sample = fit_toxicity(documents(spark, corpus), labels_df, sample_chars=5_000)
    assert 4_000 < sum(len(example.text) for example in sample) <= 5_000
    assert all(example.text in corpus for example in sample)


def test_handles_edge_case_rows(spark, model):
    long_text = random_text(random.Random(4), 50_000)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text + " ZORGL ka blarfmi"]
    scores = collect_sorted_tuples(
        score_toxicity(documents(spark, texts), model), "doc_id", "score"
    )
    assert [score >= THRESHOLD for _, score in scores] == [False] * (len(texts) - 1) + [
        True
    ]
    assert [score for _, score in scores[:4]] == [0] * 4

    rows = [(None, None), (1, "ka lo"), (1, "ka lo"), (2, "zorgl blarf")]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, "doc_id long, text string", rows), "score"
    )
    assert collect_sorted_tuples(drop_toxic(docs_df, model)) == [
        (*row, "mine", "mine") for row in rows[:3]
    ]


def test_model_fit_on_empty_input_flags_no_documents(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity(empty_df, make_dataframe(spark, LABEL_SCHEMA, []))
    assert score_toxicity(empty_df, model).isEmpty()
    assert drop_toxic(documents(spark, ["zorgl"]), model).count() == 1
