"""Corpus-wide removal of exact and near-duplicate lines. No Python runs on executors.

Identical lines are combined before the first shuffle, so a line that occurs a billion times is one
node. Distinct lines that share a MinHash bucket are candidate pairs, exact Jaccard similarity
decides which become edges, and union-find groups the connected lines into clusters.

A bucket is never expanded into all of its pairs. Its lines are first compared with one pivot,
which resolves a group of near duplicates in linear time. Only lines left outside the bucket's
largest cluster are then compared with the rest, so no edge that affects the clusters is missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.llm.minhash import MinHash
from bankmart.llm.text import named_struct
from bankmart.llm.union_find import add_links, find_roots, with_root
from bankmart.operators.bloom import filter_possible_matches
from bankmart.runtime import ScratchSpace, store

# Large buckets are split across tasks in tiles of about this many lines.
TILE_LINES = 256

# A 96-bit hash identifies a line's text, which is safe for trillions of lines.
_TEXT_KEY = ["line_hash", "line_check"]


def deduplicate_lines(
    docs: DataFrame, minhash: MinHash = MinHash(), report: str = "removed_lines"
) -> DataFrame:
    """Keep only the first line of each cluster of similar lines in ``docs`` (``doc_id``, ``text``).

    Text is split on line feeds. Comparison ignores surrounding spaces and a trailing carriage
    return, and blank lines are always kept. Lines are ordered by ``doc_id`` (nulls last) and then
    by line number, so duplicates within a document are also removed.

    All rows and other columns are preserved. The ``report`` column lists each removed line: its
    zero-based ``line_no`` and the ``kept_doc_id`` and ``kept_line_no`` that identify its cluster.
    It replaces any existing column of that name. Null text stays null, and text with every line
    removed becomes empty. Rows with the same id and text get the same result; rows that share only
    the id are distinguished by a hash of the text.
    """
    with ScratchSpace() as scratch:
        removals = store(
            _find_lines_to_remove(_split_lines(docs), minhash, scratch)
        ).rows
    keyed_docs = docs.select(
        F.struct("*").alias("row"), _document_key().alias("document")
    )
    text = F.col("row.text")
    removed = F.col("removed_lines")
    docs_with_removals = keyed_docs.join(removals, "document", "left").withColumn(
        "lines", F.when(removed.isNotNull(), F.split(text, "\n"))
    )
    kept_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), removed.line_no
    )
    deduped_text = F.array_join(
        F.transform(kept_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    columns = {name: F.col("row")[name] for name in docs.drop(report).columns}
    columns["text"] = F.when(removed.isNull(), text).otherwise(deduped_text)
    columns[report] = F.coalesce(removed, F.array())
    return docs_with_removals.select(
        [column.alias(name) for name, column in columns.items()]
    )


def _document_key() -> Column:
    """Build a document key whose sort order decides which document keeps a duplicate line."""
    return named_struct(
        unnamed=F.isnull("doc_id"), doc_id=F.col("doc_id"), version=F.xxhash64("text")
    )


def _split_lines(docs: DataFrame) -> DataFrame:
    lines = docs.select(_document_key().alias("document"), "text").select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    trimmed = F.expr(
        r"trim(if(endswith(line, '\r'), left(line, length(line) - 1), line))"
    )
    return (
        lines.withColumn("line", trimmed)
        .filter("line != ''")
        .withColumns({"line_hash": F.xxhash64("line"), "line_check": F.hash("line")})
    )


def _find_lines_to_remove(
    lines: DataFrame, minhash: MinHash, scratch: ScratchSpace
) -> DataFrame:
    """Return ``document`` and ``removed_lines`` for each document with lines to remove."""
    bucketed = minhash.buckets(
        lines, "line", _TEXT_KEY, first_doc_id=F.min("document.doc_id")
    )
    distinct_lines = scratch.store(
        bucketed.withColumn("line_id", F.monotonically_increasing_id())
    ).rows
    banded = distinct_lines.withColumn("bucket", F.explode("buckets")).drop("buckets")
    shared_buckets = scratch.store(
        banded.groupBy("bucket").count().filter("count > 1").drop("count")
    ).rows
    members = scratch.store(
        filter_possible_matches(banded, shared_buckets, "bucket").join(
            shared_buckets, "bucket"
        )
    ).rows

    occurrences = _find_candidate_occurrences(
        lines, distinct_lines.filter("copies > 1"), members, scratch
    )
    texts = scratch.store(
        occurrences.select("line_id", "line").dropna().distinct()
    ).rows
    roots = _cluster_similar_lines(members, texts, minhash, scratch)

    clustered = scratch.store(
        with_root(occurrences.drop("line"), roots, "line_id", "class")
    ).rows
    position = F.struct("document", "line_no")
    canonical_lines = scratch.store(
        clustered.groupBy("class").agg(F.min(position).alias("kept"))
    ).rows
    canonical = F.col("kept")
    removal = named_struct(
        line_no=F.col("line_no"),
        kept_doc_id=canonical.document.doc_id,
        kept_line_no=canonical.line_no,
    )
    return (
        clustered.join(canonical_lines, "class")
        .filter(position != canonical)
        .groupBy("document")
        .agg(F.sort_array(F.collect_set(removal)).alias("removed_lines"))
    )


def _find_candidate_occurrences(
    lines: DataFrame,
    exact_duplicates: DataFrame,
    members: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return every occurrence of the lines that have exact duplicates or share a bucket.

    Only the latter need comparing, so only they retain their text, and only in their first document.
    """
    id_cols = [*_TEXT_KEY, "line_id", "first_doc_id"]
    combined = exact_duplicates.select(*id_cols, F.lit(False).alias("is_member")).union(
        members.select(*id_cols, F.lit(True))
    )
    candidates = scratch.store(
        combined.groupBy(id_cols).agg(F.max("is_member").alias("is_member"))
    ).rows
    needs_text = F.expr("is_member AND document.doc_id <=> first_doc_id")
    occurrences = filter_possible_matches(lines, candidates, "line_hash").join(
        candidates, _TEXT_KEY
    )
    text = F.when(needs_text, F.col("line")).alias("line")
    return scratch.store(
        occurrences.select("document", "line_no", "line_id", text)
    ).rows


def _cluster_similar_lines(
    members: DataFrame, texts: DataFrame, minhash: MinHash, scratch: ScratchSpace
) -> DataFrame:
    """Return union-find roots equivalent to those from verifying all pairs in every bucket."""

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        for side in ("one", "other"):
            pairs = pairs.join(texts.toDF(side, f"{side}_text"), side)
        scored_pairs = scratch.store(
            minhash.with_similarity(pairs, "one_text", "other_text")
        ).rows
        return scored_pairs.filter(F.col("similarity") >= minhash.threshold).select(
            "one", "other"
        )

    forest = find_roots(verify_pairs(_build_pivot_pairs(members, scratch)))
    clustered = with_root(
        members.select("bucket", "line_id"), forest.rows, "line_id", "class"
    )
    extra_edges = verify_pairs(
        _find_cross_cluster_pairs(
            scratch.store(clustered).rows, texts, minhash, scratch
        )
    )
    return scratch.adopt(add_links(forest, extra_edges)).rows


def _build_pivot_pairs(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Pair each line with its bucket's most frequent line, which is the most likely original.

    Ties are broken differently in each bucket, so one poor pivot does not affect all bands.
    """
    pivot_score = F.col("copies") + F.xxhash64("bucket", *_TEXT_KEY) / 2.0**65
    pivots = scratch.store(
        members.groupBy("bucket").agg(F.max_by("line_id", pivot_score).alias("pivot"))
    )
    return _distinct_pairs(members.join(pivots.rows, "bucket"), "line_id", "pivot")


def _find_cross_cluster_pairs(
    members: DataFrame, texts: DataFrame, minhash: MinHash, scratch: ScratchSpace
) -> DataFrame:
    """Return same-bucket pairs from different clusters, pruning those that provably cannot match."""
    unresolved_buckets = (
        members.groupBy("bucket", "class")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("class", "count").alias("main_class"),
            F.count("*").alias("classes"),
            F.sum("count").alias("lines"),
        )
        .filter("classes > 1 AND lines > 2")
        .select(
            "bucket", "main_class", F.ceil(F.col("lines") / TILE_LINES).alias("tiles")
        )
    )
    unresolved_members = members.join(scratch.store(unresolved_buckets).rows, "bucket")
    sketches = minhash.outlines(
        texts.join(unresolved_members, "line_id", "semi"), "line", "line_id"
    )
    member_sketches = scratch.store(unresolved_members.join(sketches, "line_id")).rows

    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    outliers = member_sketches.filter("class != main_class").withColumn(
        "tile", all_tiles
    )
    peers = member_sketches.withColumn("tile", F.pmod(F.xxhash64("line_id"), "tiles"))
    candidate_pairs = (
        outliers.alias("stray")
        .join(peers.alias("peer"), ["bucket", "tile"])
        .filter("peer.class = peer.main_class OR peer.class < stray.class")
        .filter(minhash.may_match("stray", "peer"))
    )
    return _distinct_pairs(candidate_pairs, "stray.line_id", "peer.line_id")


def _distinct_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    pairs = df.select(
        F.least(left_col, right_col).alias("one"),
        F.greatest(left_col, right_col).alias("other"),
    )
    return pairs.filter("one != other").distinct()
