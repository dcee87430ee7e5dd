"""Allocate exact per-source block quotas to shards, equivalent to a uniform shuffle of all blocks.

Each tree node covers a range of shards and holds that range's share of each source's quota. One
multivariate hypergeometric sample assigns blocks to the left half of the range, and the remainder
goes to the right half. Only counts are processed, never the blocks themselves. All randomness is
derived by hashing the seed and the node, so task retries are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.llm.text import let, named_struct
from bankmart.runtime import get_shuffle_partitions

# Number of tree levels to expand between repartitions.
_LEVELS_PER_STAGE = 6
# Outcomes more standard deviations from the mean than this are negligible at double precision.
_MAX_STDDEVS = 10


def split_quotas(quotas: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Split each ``source_no``'s quota of ``blocks`` across shards.

    Returns ``shard``, ``source_no``, ``first`` and ``blocks``, where ``first`` is the index of the
    shard's first sample from that source. The ranges are disjoint and cover each quota exactly,
    and shard totals differ by at most one block.
    """
    root_quota = named_struct(
        source_no=F.col("source_no"),
        first=_long_literal(0),
        blocks=F.col("blocks").cast("long"),
    )
    nodes = (
        quotas.filter("blocks > 0")
        .agg(F.sort_array(F.collect_list(root_quota)).alias("quotas"))
        .select(F.lit(0).alias("shard"), F.lit(num_shards).alias("width"), "quotas")
    )
    left_counts = _sample_left_split(seed)
    children = _children()
    for level in range(1, (num_shards - 1).bit_length() + 1):
        child_nodes = nodes.withColumn("drawn", left_counts).select(F.inline(children))
        nodes = child_nodes.filter("size(quotas) > 0")
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                get_shuffle_partitions(quotas.sparkSession), "shard"
            )
    return nodes.select("shard", F.inline("quotas"))


def sample_hypergeometric(
    successes: Column, population: Column, draws: Column, salt: Column
) -> Column:
    """Sample the number of ``successes`` in ``draws`` from a ``population``, without replacement.

    Uses weighted reservoir sampling over the outcomes in order. Each weight is derived from the
    previous one, and each outcome replaces the selection with probability weight / running total.
    """
    success_rate = successes / population
    mean = draws * success_rate
    margin = _MAX_STDDEVS * (
        F.sqrt(mean * (1 - success_rate) * (1 - draws / population)) + 1
    )
    lower_bound = F.greatest(
        _long_literal(0), draws + successes - population, F.floor(mean - margin)
    )
    upper_bound = F.least(successes, draws, F.ceil(mean + margin))

    def update_reservoir(state: Column, outcome: Column) -> Column:
        total = state.total + state.weight
        uniform = F.shiftrightunsigned(F.xxhash64(salt, outcome), 11) / 2.0**53
        remaining_failures = population - successes - draws + outcome
        ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (remaining_failures + 1)
        )
        selected = F.when(uniform * total < state.weight, outcome).otherwise(state.pick)
        return named_struct(weight=state.weight * ratio, total=total, pick=selected)

    initial_state = named_struct(weight=F.lit(1.0), total=F.lit(0.0), pick=lower_bound)
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_reservoir
    ).pick


def _sample_left_split(seed: int) -> Column:
    """Sample the left child's block count for each source, conditional on the previous sources."""

    def sample_source(state: Column, quota: Column) -> Column:
        salt = F.xxhash64(F.lit(seed), "shard", "width", quota.source_no)
        return let(
            sample_hypergeometric(quota.blocks, state.pool, state.wanted, salt),
            lambda count: named_struct(
                pool=state.pool - quota.blocks,
                wanted=state.wanted - count,
                drawn=F.concat(state.drawn, F.array(count)),
            ),
        )

    total_blocks = F.aggregate(
        "quotas.blocks", _long_literal(0), lambda acc, blocks: acc + blocks
    )
    left_blocks = F.call_function(
        "div", total_blocks * F.shiftright("width", 1), F.col("width").cast("long")
    )
    initial_state = named_struct(
        pool=total_blocks, wanted=left_blocks, drawn=F.array().cast("array<long>")
    )
    return F.aggregate("quotas", initial_state, sample_source).drawn


def _children() -> Column:
    def build_left_quota(quota: Column, left_count: Column) -> Column:
        return named_struct(
            source_no=quota.source_no, first=quota.first, blocks=left_count
        )

    def build_right_quota(quota: Column, left_count: Column) -> Column:
        right_count = quota.blocks - left_count
        return named_struct(
            source_no=quota.source_no,
            first=quota.first + left_count,
            blocks=right_count,
        )

    left_quotas, right_quotas = (
        F.filter(
            F.zip_with("quotas", "drawn", build_quota), lambda quota: quota.blocks > 0
        )
        for build_quota in (build_left_quota, build_right_quota)
    )
    shard = F.col("shard")
    left_width = F.shiftright("width", 1)
    return F.array(
        named_struct(shard=shard, width=left_width, quotas=left_quotas),
        named_struct(
            shard=shard + left_width,
            width=F.col("width") - left_width,
            quotas=right_quotas,
        ),
    )


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("long")
