"""Detects PII by format, then discovers more by bootstrapping from the contexts of those matches.

Identifiers with a known format are the seeds. The words before and after each identifier are its
context patterns, which gives a bipartite graph of patterns and instances across the corpus. A
pattern's confidence rises with the distinct instances of one kind that it occurs next to, and falls
when it occurs next to anything else. High-confidence patterns label unknown identifiers, which
support further patterns in the next iteration (Agichtein and Gravano, "Snowball", 2000).

Only hashes of the identifiers are stored or shuffled.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from bankmart.llm.identifiers import KINDS, mentions_in
from bankmart.llm.tasks import decode_text_column, with_computed_columns
from bankmart.llm.text import let, named_struct
from bankmart.operators.bloom import filter_possible_matches
from bankmart.runtime import ScratchSpace, store

_PATTERN_KEY = ["side", "context"]
_MENTIONS_SCHEMA = "array<struct<kind string, start int, end int, value string, before string, after string>>"


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds for trusting a pattern, and the maximum number of bootstrap ``passes``.

    A pattern needs at least ``least_support`` distinct instances of one kind and a confidence of at
    least ``least_confidence``. An adjacent unknown identifier may be of that same kind, so its
    penalty is only ``unknown_weight``. An ordinary word or another kind incurs the full penalty.
    """

    least_support: int = 3
    least_confidence: float = 0.7
    unknown_weight: float = 0.1
    passes: int = 4


def find_personal_data(
    docs_df: DataFrame,
    known: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` for each row of ``docs_df`` (``doc_id``, ``text``).

    A span has ``start`` and ``end`` in code points, a ``kind``, ``by_format`` (false if found by
    bootstrapping) and a ``confidence``. Spans are sorted by start, then by kind in ``KINDS`` order;
    only spans of different formats can overlap. ``known`` optionally supplies extra seeds as
    ``value`` and ``kind``, which may be any kind. Every occurrence of a discovered identifier is
    reported.

    Each input row produces one output row, so null and duplicate ids are allowed. Null or empty
    text has no spans. Other columns are ignored.
    """
    scanned_df = store(_extract_mentions(docs_df)).rows
    mentions_df = scanned_df.select("row", F.inline("mentions"))
    with ScratchSpace() as scratch:
        instances_df = _bootstrap(
            docs_df,
            mentions_df,
            _find_seed_instances(mentions_df, known),
            settings,
            scratch,
        )
        unknown_df = mentions_df.where("kind IS NULL").drop("kind", "patterns")
        discovered_span = _build_span(
            F.struct("start", "end", "kind"), False, F.col("confidence")
        )
        matches_by_row = unknown_df.join(instances_df, "instance").groupBy("row")
        discovered_df = store(
            matches_by_row.agg(F.collect_list(discovered_span).alias("discovered"))
        ).rows

    seed_mentions = F.filter("mentions", lambda mention: mention.kind.isNotNull())
    format_spans = F.transform(
        seed_mentions, lambda seed: _build_span(seed, True, F.lit(1.0))
    )
    sorted_spans = F.sort_array(
        F.concat(format_spans, F.coalesce("discovered", F.array()))
    )
    spans = F.transform(sorted_spans, lambda span: span.dropFields("order"))
    return scanned_df.join(discovered_df, "row", "left").select(
        "doc_id", spans.alias("spans")
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    ``spans`` must be sorted. A span fully contained in an earlier one gets no placeholder.
    """

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substring(text, acc.done + 1, span.start - acc.done)
        chunk = F.concat(preceding_text, F.lit("["), F.upper(span.kind), F.lit("]"))
        next_acc = named_struct(done=span.end, text=F.concat(acc.text, chunk))
        return F.when(span.end > acc.done, next_acc).otherwise(acc)

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc.text, F.substr(text, acc.done + 1))

    return F.aggregate(
        spans,
        named_struct(done=F.lit(0), text=F.lit("")),
        redact_span,
        append_remainder,
    )


def _build_span(mention: Column, by_format: bool, confidence: Column) -> Column:
    return named_struct(
        start=mention.start,
        order=F.array_position(F.lit(list(KINDS)), mention.kind),
        end=mention.end,
        kind=mention.kind,
        by_format=F.lit(by_format),
        confidence=confidence,
    )


def _extract_context_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _extract_mentions(docs_df: DataFrame) -> DataFrame:
    """Assign a ``row`` id and extract ``mentions`` with their ``instance`` hash and ``patterns``."""
    mentions_type = to_arrow_type(DataType.fromDDL(_MENTIONS_SCHEMA))

    def find_mentions(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(map(mentions_in, decode_text_column(texts)), mentions_type)]

    def build_patterns(side: str, words: Column) -> Column:
        def build_pattern(length: int) -> Column:
            context = F.array_join(
                F.slice(words, -length if side == "before" else 1, length), " "
            )
            return F.when(
                F.size(words) >= length, named_struct(side=F.lit(side), context=context)
            )

        return F.array_compact(F.array(build_pattern(1), build_pattern(2)))

    def encode_mention(mention: Column) -> Column:
        before = let(
            _extract_context_words(mention.before),
            lambda words: build_patterns("before", words),
        )
        after = let(
            _extract_context_words(mention.after),
            lambda words: build_patterns("after", words),
        )
        return named_struct(
            kind=mention.kind,
            start=mention.start,
            end=mention.end,
            instance=F.xxhash64(mention.value),
            patterns=F.concat(before, after),
        )

    texts_df = docs_df.select("doc_id", "text")
    mentions_df = with_computed_columns(
        texts_df, "text", f"mentions {_MENTIONS_SCHEMA}", find_mentions
    )
    row_id = F.monotonically_increasing_id().alias("row")
    return mentions_df.select(
        row_id, "doc_id", F.transform("mentions", encode_mention).alias("mentions")
    )


def _find_seed_instances(mentions_df: DataFrame, known: DataFrame | None) -> DataFrame:
    """Return the ``kind`` of each ``instance`` that matches a format or is listed in ``known``."""
    seeds_df = mentions_df.select("instance", "kind")
    if known is not None:
        seeds_df = seeds_df.union(
            known.dropna(subset="value").select(F.xxhash64("value"), "kind")
        )
    unique_seeds_df = (
        seeds_df.dropna().groupBy("instance").agg(F.min("kind").alias("kind"))
    )
    return unique_seeds_df.withColumn("confidence", F.lit(1.0))


def _bootstrap(
    docs_df: DataFrame,
    mentions_df: DataFrame,
    seeds_df: DataFrame,
    settings: BootstrapSettings,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the ``kind`` and ``confidence`` of every seed and discovered ``instance``."""
    instances_df = scratch.store(seeds_df).rows
    occurrences_df = mentions_df.select("instance", F.inline("patterns"))
    edges_df = scratch.store(
        occurrences_df.groupBy(*_PATTERN_KEY, "instance").count()
    ).rows
    patterns_df = _find_supported_patterns(
        docs_df, edges_df, settings.least_support, scratch
    )
    for _ in range(settings.passes):
        trusted_patterns = scratch.store(
            _filter_trusted_patterns(
                patterns_df, edges_df.join(instances_df, "instance"), settings
            )
        )
        if not trusted_patterns.count:
            break
        candidates_by_instance = edges_df.join(
            trusted_patterns.rows, _PATTERN_KEY
        ).groupBy("instance")
        best_df = candidates_by_instance.agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        new_instances = scratch.store(
            best_df.join(instances_df, "instance", "anti").select("instance", "best.*")
        )
        if not new_instances.count:
            break
        instances_df = instances_df.unionByName(new_instances.rows)
    return instances_df


def _find_supported_patterns(
    docs_df: DataFrame, edges_df: DataFrame, min_support: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the patterns with at least ``min_support`` distinct ``instances``.

    ``misses`` counts the occurrences of a pattern that are not adjacent to any identifier.
    """
    supported_df = scratch.store(
        edges_df.groupBy(_PATTERN_KEY)
        .agg(F.count("*").alias("instances"), F.sum("count").alias("hits"))
        .where(F.col("instances") >= min_support)
    ).rows
    ngrams_df = (
        docs_df.select(_extract_context_words(F.col("text")).alias("words"))
        .selectExpr("words", "posexplode_outer(words) AS (at, word)")
        .selectExpr(
            "explode(array(word, concat(word, ' ', get(words, at + 1)))) AS context"
        )
    )
    context_counts_df = (
        filter_possible_matches(ngrams_df, supported_df, "context")
        .groupBy("context")
        .count()
    )
    misses = F.greatest(F.col("count") - F.col("hits"), F.lit(0)).alias("misses")
    stats_df = supported_df.join(context_counts_df, "context", "left").select(
        *_PATTERN_KEY, "instances", misses
    )
    return scratch.store(stats_df).rows


def _filter_trusted_patterns(
    patterns_df: DataFrame, known_edges_df: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return the patterns that meet both thresholds, with their ``kind`` and ``confidence``."""
    vote = F.struct(
        F.sum("confidence").alias("evidence"), F.count("*").alias("support"), "kind"
    )
    best_vote = F.col("best")
    known_count = F.col("known")
    unknown_penalty = settings.unknown_weight * (F.col("instances") - known_count)
    negative_evidence = (
        1 + F.col("misses") + (known_count - best_vote.support) + unknown_penalty
    )
    confidence = best_vote.evidence / (best_vote.evidence + negative_evidence)
    return (
        known_edges_df.groupBy(*_PATTERN_KEY, "kind")
        .agg(vote.alias("vote"))
        .groupBy(_PATTERN_KEY)
        .agg(F.max("vote").alias("best"), F.sum("vote.support").alias("known"))
        .where(best_vote.support >= settings.least_support)
        .join(patterns_df, _PATTERN_KEY)
        .select(*_PATTERN_KEY, "best.kind", confidence.alias("confidence"))
        .where(F.col("confidence") >= settings.least_confidence)
    )
