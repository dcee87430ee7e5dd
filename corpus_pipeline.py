"""Build a cleaned, mixed and tokenised training corpus from a directory of raw documents.

Each stage takes the SparkSession, the previous stage's output DataFrame and the corpus directory.
All stages except the last preserve their input columns, regardless of column names, and every
stage accepts an empty DataFrame. Texts of any length are processed without truncation.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart import build_session
from bankmart.llm import line_dedup, mixing, pieces, simhash, toxicity
from bankmart.llm.corpus import PIECE_MODEL, is_held_out, read_table, get_tokenizer_path
from bankmart.llm.text import WORD
from bankmart.runtime import store


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a toxicity classifier on the corpus's training labels and drop documents it flags.

    Predictions depend only on the text, so duplicate rows get the same result. Rows with null or
    empty text are kept.
    """
    train_labels_df = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, train_labels_df))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines and drop documents left with no words as a result.

    One line per group is kept, in the document with the lowest id (nulls last). Null or empty text
    is unchanged, and duplicate rows get the same result. ``n_chars`` is recomputed.
    """
    deduped_df = line_dedup.deduplicate_lines(docs, report="_removed")
    is_emptied_by_dedup = (F.size("_removed") > 0) & ~F.col("text").rlike(WORD)
    filtered_df = deduped_df.filter(~is_emptied_by_dedup).drop("_removed")
    return filtered_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the lowest id in each SimHash cluster.

    Null and empty texts form one cluster. Rows that share an id are kept or dropped together, and
    rows with a null id are always kept.
    """
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with cyclic weights (1, 2, 3, 1, ...), emitting one row per sampled occurrence.

    The null source is ordered last. Duplicate rows count as one document, and documents with no
    words are never sampled.
    """
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs)).apply(
        docs, with_places=False
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each text with SentencePiece, adding ``ids``, byte ``offsets`` and ``n_tokens``.

    Existing columns with those names are overwritten. Every row is encoded; null or empty text
    produces no token ids.
    """
    encoded_df = pieces.encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the corpus documents, materialising each output as Parquet."""
    (_, first_stage), *remaining_stages = STAGES
    checkpoint = store(
        first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    )
    for _, stage in remaining_stages:
        checkpoint = checkpoint.replaced_by(stage(spark, checkpoint.rows, sf_dir))
    return checkpoint.rows


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
