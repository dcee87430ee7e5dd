"""Iterative score propagation over a bipartite graph of members and links."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.operators.joins import join_dimensions
from bankmart.runtime import ScratchSpace, checkpoint, store

# Members and links with more edges than this are salted to avoid skewed joins.
EDGES_PER_PART = 20_000


def propagate_scores(
    edges_df: DataFrame,
    base_scores_df: DataFrame,
    retention: float = 0.5,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Return the ``score``, converged within ``tolerance``, of each ``member`` that shares a link.

    ``edges_df`` has one row per ``member`` and ``link`` with its ``weight``; ``base_scores_df`` has
    each ``member``'s base score in ``own``. A link's score is the weighted mean of its members'
    scores. A member's score is ``retention`` times its base score plus ``1 - retention`` times the
    weighted mean of its links' scores. Members with no shared links would keep their base score
    and are omitted.

    ``edges_df`` is read several times and should be stored or checkpointed.
    """
    mean_link_score = F.col("from_shared") + F.col("private_share") * F.col("score")
    proposed_score = retention * F.col("own") + (1 - retention) * mean_link_score
    residual = proposed_score - F.col("score")
    with ScratchSpace() as scratch:
        members_df, shared_edges_df = _build_shared_subgraph(
            edges_df, base_scores_df, scratch
        )
        state = store(
            members_df.withColumns({"score": F.col("own"), "move": F.lit(0.0)})
        )
        for momentum, step_size in _chebyshev_weights(retention):
            delta = momentum * F.col("move") + step_size * residual
            updates = {"score": F.col("score") + delta, "move": delta}
            updated_df = state.rows.join(
                _aggregate_shared_link_scores(shared_edges_df, state.rows), "member"
            ).withColumns(
                {**updates, "proposal": proposed_score, "change": F.abs(residual)}
            )
            state = state.replaced_by(
                updated_df.drop("from_shared"), change=F.max("change")
            )
            # The update is a contraction mapping, so the last residual bounds the remaining error.
            if (state.figures["change"] or 0.0) * (
                1 - retention
            ) / retention <= tolerance:
                return state.rows.select("member", F.col("proposal").alias("score"))


def _chebyshev_weights(retention: float) -> Iterator[tuple[float, float]]:
    """Yield the momentum and step size for each Chebyshev iteration.

    The system's eigenvalues lie between ``retention`` and 1. At a retention of 0.5, weights tuned
    to that range cut the error almost 6x per iteration, versus 2x for plain fixed-point iteration.
    """
    midpoint = (1 + retention) / 2
    radius = (1 - retention) / 2
    yield 0.0, 1 / midpoint
    step_size = 2 / midpoint
    while True:
        step_size = 1 / (midpoint - step_size * radius**2 / 4)
        yield midpoint * step_size - 1, step_size


def _build_shared_subgraph(
    edges_df: DataFrame, base_scores_df: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the members and edges of shared links, with edge weights normalized per endpoint.

    A link with a single member acts as a self-loop, so its weight goes into ``private_share``.
    """

    def count_salt_buckets(alias: str) -> Column:
        return F.ceil(F.count("*") / EDGES_PER_PART).alias(alias)

    weight = F.col("weight")
    is_shared = F.isnotnull("link_weight")
    links_df = edges_df.groupBy("link").agg(
        F.count("*").alias("members"),
        F.sum(weight).alias("link_weight"),
        count_salt_buckets("link_parts"),
    )
    enriched_edges_df = checkpoint(
        join_dimensions(
            edges_df, {"link": links_df.filter("members > 1")}, scratch=scratch
        )
    )
    private_share = F.sum(F.when(is_shared, 0).otherwise(weight)) / F.sum(weight)
    members_df = scratch.store(
        enriched_edges_df.groupBy("member")
        .agg(
            F.sum(weight).alias("total"),
            private_share.alias("private_share"),
            count_salt_buckets("member_parts"),
        )
        .filter("private_share < 1")
        .join(base_scores_df, "member")
    ).rows
    shared_edges = scratch.store(
        join_dimensions(
            enriched_edges_df.filter(is_shared),
            {"member": members_df},
            "inner",
            scratch=scratch,
        ).select(
            "member",
            F.pmod(F.xxhash64("link"), "member_parts").alias("member_part"),
            (weight / F.col("total")).alias("member_share"),
            "link",
            "link_parts",
            F.pmod(F.xxhash64("member"), "link_parts").alias("link_part"),
            (weight / F.col("link_weight")).alias("link_share"),
        )
    )
    return members_df.drop("total"), shared_edges.rows


def _aggregate_shared_link_scores(
    edges_df: DataFrame, scores_df: DataFrame
) -> DataFrame:
    """Sum the contribution of shared links to each ``member``'s weighted mean link score."""
    link_scores_df = (
        _join_scores_to_edges(edges_df, scores_df, "member")
        .groupBy("link", "link_parts")
        .agg(F.expr("sum(link_share * score) AS score"))
    )
    grouped_by_member = _join_scores_to_edges(edges_df, link_scores_df, "link").groupBy(
        "member"
    )
    return grouped_by_member.agg(F.expr("sum(member_share * score) AS from_shared"))


def _join_scores_to_edges(
    edges_df: DataFrame, scores_df: DataFrame, end: str
) -> DataFrame:
    """Join each edge to the ``score`` of endpoint ``end``, replicating scores per salt bucket."""
    replicated_df = scores_df.selectExpr(
        end, f"explode(sequence(0, {end}_parts - 1)) AS {end}_part", "score"
    )
    return edges_df.join(replicated_df, [end, f"{end}_part"])
