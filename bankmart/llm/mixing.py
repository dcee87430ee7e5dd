"""Mixes sources by target weight into shuffled shards. No Python runs on executors.

Each source's documents are concatenated in hash order and repeated for as many epochs as its target
requires, and that stream is split into blocks. The splitting tree determines how many blocks of
each source a shard gets. A permutation then assigns disjoint blocks to the shards, and documents
are shuffled within each shard. Only ids and sizes are shuffled until the final step.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.llm.splitting_tree import split_quotas
from bankmart.llm.text import words
from bankmart.operators.joins import join_dimensions
from bankmart.operators.ordering import add_running_aggregates, add_row_numbers
from bankmart.runtime import ScratchSpace, store

# The source count is capped because the root of the splitting tree holds one quota per source.
MAX_SOURCES = 100_000
# A prime larger than any block count, so multiplying by it modulo that count permutes the blocks.
_PRIME = 2**61 - 1


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``total_words`` words, which defaults to the corpus size.

    Each source is used for at most ``max_epochs`` epochs. There are at least ``least_shards``
    shards, and more if needed to limit each to about ``shard_words``. A tiny mix leaves some empty.
    """

    total_words: int | None = None
    max_epochs: float = 3
    block_words: int = 2_048
    shard_words: int = 2**24
    least_shards: int = 1_024
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``document`` is a struct of ``doc_id``, ``source`` and a hash of the text.

    ``sizes`` has one row per ``document`` with its ``size`` in words, its ``source_size`` and its
    source's ``target``. ``draws`` has one row each time a ``document`` is sampled: its zero-based
    ``epoch``, its ``shard`` and its one-based ``position`` in that shard.
    """

    sizes: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size``, ``source_size``, ``target`` and total words ``taken``."""
        draw_counts = self.draws.groupBy("document").count()
        sampled_words = (F.col("size") * F.zeroifnull("count")).alias("taken")
        return self.sizes.join(draw_counts, "document", "left").select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "document.source",
        )

    def apply(self, docs: DataFrame, with_places: bool = True) -> DataFrame:
        """Return one row of ``docs`` per draw, partitioned by shard and sorted within each shard.

        ``with_places`` adds ``shard``, ``position`` and ``epoch``, replacing any such columns.
        """
        added_cols = ["shard", "position", "epoch"] if with_places else []
        keyed_docs = docs.select(F.struct("*").alias("row"), _document_key())
        prev_position = F.lag("position").over(
            Window.partitionBy("shard").orderBy("position")
        )
        return (
            keyed_docs.join(self.draws, "document")
            .withColumn("is_repeated_row", prev_position.eqNullSafe(F.col("position")))
            .filter("NOT is_repeated_row")
            .select(
                *[
                    F.col("row")[name].alias(name)
                    for name in docs.drop(*added_cols).columns
                ],
                *added_cols,
            )
        )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of ``docs`` (``doc_id``, ``source``, ``text``) by each ``source``'s ``weight``.

    The word budget is split across sources by weight. Whatever a source cannot supply within
    ``max_epochs`` is redistributed to the others. Documents are never split, so a source misses its
    target by at most half a document. The plan depends only on the rows and the seed.

    Null is treated as a regular source, sources without a positive weight are not sampled, and
    multiple weights for a source are summed. Null or wordless texts are never sampled. Rows with
    the same id, source and text count as one document.
    """
    with ScratchSpace() as scratch:
        size = F.size(words("text")).cast("long").alias("size")
        stored_sizes = scratch.store(docs.select(_document_key(), size).distinct())
        doc_sizes = stored_sizes.rows.withColumn("origin", F.struct("document.source"))
        sources = _compute_source_targets(doc_sizes, weights, settings)
        sort_keys = [F.xxhash64(F.lit(settings.seed), "document"), "document"]
        doc_offsets = add_running_aggregates(
            join_dimensions(doc_sizes, {"origin": sources}).drop("origin"),
            ["source_no"],
            sort_keys,
            totals={"offset": F.col("size")},
        )
        streams = store(doc_offsets).rows

    draws = _sample_documents(streams, settings).join(
        _assign_blocks_to_shards(sources, settings), ["source_no", "block"]
    )
    random_key = F.xxhash64(F.lit(settings.seed), "epoch", "document")
    shard_window = Window.partitionBy("shard").orderBy(random_key, "document", "epoch")
    return MixPlan(
        streams.select("document", "size", "source_size", "target"),
        draws.select(
            "document",
            "epoch",
            "shard",
            F.row_number().over(shard_window).alias("position"),
        ),
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = add_row_numbers(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "number"
    )
    weight = F.get(F.lit(list(cycle)), ((F.col("number") - 1) % len(cycle)).cast("int"))
    return sources.select("source", weight.alias("weight"))


def _document_key() -> Column:
    return F.struct("doc_id", "source", F.xxhash64("text").alias("version")).alias(
        "document"
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return ``source_no``, ``source_size`` and ``target`` per ``origin`` (a source in a struct)."""
    source_weights = (
        weights.filter("weight > 0 AND NOT isnan(weight)")
        .groupBy(F.struct("source").alias("origin"))
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = add_row_numbers(
        source_sizes.join(source_weights, "origin", "left"), ["origin"], "source_no"
    )
    num_sources, corpus_words = sources.agg(
        F.count("*"), F.zeroifnull(F.sum("source_size"))
    ).first()
    if num_sources > MAX_SOURCES:
        raise ValueError(
            f"{num_sources} sources are more than {MAX_SOURCES}; group them first."
        )
    total_words = corpus_words if settings.total_words is None else settings.total_words

    # Water-filling: raise the words per unit of weight until no more sources reach capacity.
    capacity = F.col("source_size") * float(settings.max_epochs)
    weight = F.col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = capacity <= weight * words_per_weight
        num_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        words_per_weight = (total_words - (capped_words or 0)) / uncapped_weight
        prev_num_capped = num_capped
    target = F.least(capacity, F.zeroifnull(weight) * words_per_weight)
    return sources.select("origin", "source_no", "source_size", target.alias("target"))


def _sample_documents(streams: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the ``epoch`` and ``block`` for each draw of a ``document``.

    Documents are taken in stream order while they fit within the source's target. The final
    epoch's unused document that best fills the remaining gap is then added.
    """
    epochs = F.lit(list(range(math.ceil(settings.max_epochs))))
    candidates = (
        streams.filter("size > 0")
        .withColumn("epoch", F.explode(epochs))
        .filter("epoch * source_size < target")
        .withColumn("start", F.expr("epoch * source_size + offset"))
    )
    fits_target = F.expr("start + size <= target")
    draw_keys = ["source_no", "epoch", "start"]
    # At most one document per source can cross the target boundary.
    gaps = candidates.filter(~fits_target).filter("start < target").select(draw_keys)
    gap_fillers = (
        candidates.filter(~fits_target)
        .drop("start")
        .join(F.broadcast(gaps), ["source_no", "epoch"])
        .filter("start + size / 2 <= target")
        .groupBy(draw_keys)
        .agg(
            F.expr(
                "min_by(document, struct(abs(start + size - target), offset)) AS document"
            )
        )
    )
    draws = (
        candidates.filter(fits_target).select(gap_fillers.columns).union(gap_fillers)
    )
    return draws.withColumn("block", F.expr(f"start div {settings.block_words}"))


def _assign_blocks_to_shards(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Assign a ``shard`` to each (``source_no``, ``block``) pair."""
    quota = F.ceil(F.col("target") / settings.block_words)
    quotas = sources.select("source_no", quota.alias("quota"))
    mix_words = (
        quotas.agg(F.zeroifnull(F.sum("quota"))).first()[0] * settings.block_words
    )
    num_shards = max(settings.least_shards, math.ceil(mix_words / settings.shard_words))
    block_ranges = split_quotas(
        quotas.toDF("source_no", "blocks"), num_shards, settings.seed
    )
    shift = F.xxhash64(F.lit(settings.seed), "source_no")
    block = F.pmod(F.col("draw").cast("decimal(17)") * _PRIME + shift, "quota").cast(
        "long"
    )
    return (
        block_ranges.join(F.broadcast(quotas), "source_no")
        .withColumn("draw", F.expr("explode(sequence(first, first + blocks - 1))"))
        .select("source_no", block.alias("block"), "shard")
    )
