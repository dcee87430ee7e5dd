"""Queries that run each operator with its default settings on the full tables of a corpus folder.

The folder contains ``documents``, ``labels``, ``conversations`` and ``embeddings`` as Parquet. For
operators with large outputs, the query returns digests that can be compared across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.llm import (
    chat,
    line_dedup,
    mixing,
    pieces,
    pii,
    simhash,
    token_files,
    topk,
    toxicity,
)
from bankmart.llm.corpus import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    is_held_out,
    read_table,
    get_tokenizer_path,
)
from bankmart.llm.identifiers import KINDS
from bankmart.runtime import create_scratch_path

END_ID = 1
QUANTIZATION_SCALE = 1_024
QUERY_EVERY = 100


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    docs_df = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.deduplicate_lines(docs_df).withColumn(
        "n_removed", F.size("removed_lines")
    )


def piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text, plus byte coverage."""
    docs_df = read_table(spark, folder, "documents").select("doc_id", "text")
    return pieces.encode_pieces(
        docs_df, get_tokenizer_path(PIECE_MODEL), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.element_at("offsets", -1) - F.element_at("offsets", 1)).alias(
            "covered_bytes"
        ),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document word usage for a data mix with cyclic source weights (1, 2, 3, 1, ...)."""
    docs_df = read_table(spark, folder, "documents")
    return mixing.plan_mix(docs_df, mixing.assign_cyclic_weights(docs_df)).usage()


def packed_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and return each one's location, length and checksum."""
    docs_df = read_table(spark, folder, "documents")
    output_path = create_scratch_path(spark, "tokens")
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    token_files.write_token_files(
        docs_df, output_path, tokenizer_path, END_ID, by_word=True
    )
    return token_files.read_token_files(spark, output_path).drop("ids")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and spans, excluding held-out labels from training."""
    docs_df = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(
        docs_df, read_table(spark, folder, "labels").filter(~is_held_out())
    )
    return toxicity.score_toxicity(docs_df, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "toxic_spans",
    )


def rotated_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation and its loss mask with each participant in turn as the assistant."""
    return chat.rotate_perspectives(read_table(spark, folder, "conversations"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, folder, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those matched by format."""

    def count_spans(kind: str) -> Column:
        spans = F.filter("base", lambda span: span.kind == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    def serialize_spans(column_name: str) -> Column:
        parts = F.transform(
            column_name, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    pii_df = pii.find_personal_data(read_table(spark, folder, "documents"))
    return pii_df.withColumn(
        "base", F.filter("spans", lambda span: span.by_format)
    ).select(
        "doc_id",
        *map(count_spans, KINDS),
        F.sha2(serialize_spans("base"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
        (F.size("spans") - F.size("base")).cast("long").alias("n_discovered"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 other embeddings by quantised inner product for every 100th embedding."""
    vector = topk.quantize("embedding", QUANTIZATION_SCALE).alias("vector")
    items_df = read_table(spark, folder, "embeddings").select("vec_id", vector)
    return topk.find_top_inner_products(
        items_df.filter(F.col("vec_id") % QUERY_EVERY == 0), items_df
    )
