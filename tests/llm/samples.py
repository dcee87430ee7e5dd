"""Synthetic test texts. All words, names, addresses and numbers are fictitious."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe

SYLLABLES = "ka lo mi ru ne sta vi po el an ü ç ñe do ga ber tin sol ja fe".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "  spaced   out \n\n twice  ",
    "ÉCOLE Straße İstanbul ΣΊΣΥΦΟΣ é ﬁn ＡＢＣ",
    "日本語のテキスト 🙂👍🏽 \U0001d11e",
    "nul\x00byte no break ▁mark <s> <|endoftext|> it's 1234",
    "x" * 5_000,
]


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` after ``num_edits`` random word substitutions."""
    words = text.split(" ")
    for word in random_words(rng, num_edits):
        words[rng.randrange(len(words))] = word
    return " ".join(words)


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a DataFrame of ``texts`` with sequential document IDs starting at 0."""
    return make_dataframe(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own, plus one that requires quoting."""
    return df.select("*", *[F.lit("mine").alias(name) for name in (*names, "a.b c")])
