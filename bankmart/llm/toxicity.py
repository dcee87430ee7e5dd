"""Detect toxic spans with a conditional random field and use them to score documents.

The model is trained on a bounded sample of the labelled documents. Scoring is a single pass over
all texts and requires no shuffle.
"""

from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.llm.span_tagger import Example, Tagger, TaggerModel, train
from bankmart.llm.tasks import (
    WorkerSingleton,
    decode_text_column,
    with_computed_columns,
)
from bankmart.llm.text import or_empty
from bankmart.runtime import store, union_all

# Documents scoring at or above this threshold are toxic.
THRESHOLD = 0.7
# Document and character limits for the training sample, split evenly between the two labels.
SAMPLE_DOCUMENTS = 4_000
SAMPLE_CHARS = 6_000_000

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_chars: int = SAMPLE_CHARS,
) -> TaggerModel:
    """Train a tagger on the ``text`` of ``docs`` and on ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    ``labels`` may also include ``spans``, the ``start`` and ``end`` code point offsets of toxic
    passages. Without spans, the words that distinguish toxic documents are labelled instead.

    Documents are sampled by id hash and never truncated. Rows with a null id or label are dropped,
    and duplicate ids resolve to the maximum label and text. With no toxic examples, the model
    flags nothing as toxic.
    """
    with store(_sample_texts_by_label(docs, labels, sample_documents // 2)) as sample:
        lengths = sample.rows.select("luck", "toxic", F.length("text")).collect()
        remaining_chars = [sample_chars // 2] * 2
        selected_hashes = []
        for id_hash, label, char_count in sorted(lengths):
            if char_count <= remaining_chars[label]:
                remaining_chars[label] -= char_count
                selected_hashes.append(id_hash)
        rows = sorted(sample.rows.filter(F.col("luck").isin(selected_hashes)).collect())
    return train([Example(row.text, row.toxic == 1, row.spans) for row in rows])


def score_toxicity(docs: DataFrame, model: TaggerModel) -> DataFrame:
    """Add ``score`` and ``toxic_spans`` for each ``text``, replacing columns of the same name.

    The score is the probability that the text is toxic, given the sum of the forward-backward word
    marginals in its most toxic passage. Each span has ``start`` and ``end`` code point offsets and
    a ``probability``, its maximum word marginal. Rows are scored independently and without
    truncation. Null texts and texts with no words score 0.
    """
    tagger = _broadcast_tagger(docs, model)
    span_type = pa.struct(
        {"start": pa.int32(), "end": pa.int32(), "probability": pa.float64()}
    )

    def tag_batch(texts: pa.Array) -> list[pa.Array]:
        scores, spans = tagger.get().tag(decode_text_column(texts))
        return [pa.array(scores), pa.array(spans, pa.list_(span_type))]

    fields_ddl = "score double, toxic_spans array<struct<start: int, end: int, probability: double>>"
    return with_computed_columns(docs, "text", fields_ddl, tag_batch)


def drop_toxic(
    docs: DataFrame, model: TaggerModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, with their columns unchanged."""
    temp_names = [
        "text" if name == "text" else f"_{index}"
        for index, name in enumerate(docs.columns)
    ]
    scored_df = score_toxicity(docs.toDF(*temp_names), model)
    return (
        scored_df.filter(F.col("score") < threshold)
        .select(temp_names)
        .toDF(*docs.columns)
    )


def _sample_texts_by_label(
    docs: DataFrame, labels: DataFrame, docs_per_label: int
) -> DataFrame:
    """Return ``text``, ``toxic`` and ``spans`` for the lowest id hashes (``luck``) of each label."""
    spans = F.col("spans") if "spans" in labels.columns else F.lit(None)
    annotation = F.struct(
        F.col("toxic").cast("int").alias("toxic"),
        spans.cast(_SPANS_SCHEMA).alias("spans"),
    )
    deduplicated_labels = (
        labels.dropna(subset="toxic")
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max(annotation).alias("verdict"))
        .select(F.xxhash64("doc_id").alias("luck"), "doc_id", "verdict.*")
    )
    sampled_labels = union_all(
        deduplicated_labels.filter(F.col("toxic") == label)
        .orderBy("luck", "doc_id")
        .limit(docs_per_label)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return texts.groupBy(sampled_labels.columns).agg(
        or_empty(F.max("text")).alias("text")
    )


def _broadcast_tagger(docs: DataFrame, model: TaggerModel) -> WorkerSingleton[Tagger]:
    return WorkerSingleton(
        docs.sparkSession, lambda fields: Tagger(TaggerModel(**fields)), asdict(model)
    )
