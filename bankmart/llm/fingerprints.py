"""Document fingerprints by consistent weighted sampling. No Python runs on executors.

Implements Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010). For
each sample, a term draws r and c from Gamma(2, 1) and b from U(0, 1), identically in every
document. At weight w its hash value (the ``bid`` column) is
``c / exp(r * (floor(ln(w) / r + b) - b + 1))``, and the minimum is selected. Two documents have the
same minimum with probability equal to their generalised Jaccard similarity: the sum of the
per-term minimum weights divided by the sum of the per-term maximum weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.llm.text import words

NUM_SAMPLES = 64

# Pruning threshold. The minimum hash value is exponentially distributed with the document's total
# weight as its rate. It exceeds this multiple of its mean once in ten billion samples, which is
# rarer than a collision between two 32-bit samples.
_HOPELESS_BID = 23.0
# One hash supplies the high bits of four uniform variates, and a second supplies their low bits.
_UNIFORM_BITS = 16
_UNIFORM_STEP = 2.0**-_UNIFORM_BITS


def compute_weighted_fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    num_samples: int = NUM_SAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return ``keys`` and a ``fingerprint`` of ``num_samples`` integers for each document's ``text``.

    Terms are lower-cased words weighted by frequency. A null or wordless text gets a single empty
    term, so it matches only other such texts. Rows with equal keys, including nulls, are merged
    into one document using each term's maximum weight. Other columns are ignored.
    """
    key_cols = [f"key_{n}" for n in range(len(keys))]
    terms = _compute_term_weights(
        docs.select(*keys, "text").toDF(*key_cols, "text"), key_cols
    )
    minima = (
        _compute_sample_candidates(terms, num_samples, seed)
        .groupBy(*key_cols, "sample")
        .agg(F.min("bid").alias("bid"))
    )
    # ``bid`` is a function of the term and its quantisation step, so its hash identifies both.
    sample_hashes = [
        F.expr(f"hash(min(if(sample = {n}, bid, null)))") for n in range(num_samples)
    ]
    return (
        minima.groupBy(*key_cols).agg(F.array(sample_hashes)).toDF(*keys, "fingerprint")
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of samples on which two fingerprints match, from 0 to 1."""
    matches = F.filter(
        F.zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return F.size(matches) / F.size(left)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a string with eight hexadecimal digits per sample."""
    unsigned = F.transform(
        fingerprint, lambda value: value.cast("long").bitwiseAND(2**32 - 1)
    )
    return F.lower(
        F.array_join(F.transform(unsigned, lambda n: F.lpad(F.hex(n), 8, "0")), "")
    )


def _compute_term_weights(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``term`` hash with its ``weight`` and the document's ``total`` weight.

    Terms are counted by sorting the hashes within each row and measuring run lengths.
    """
    hashes = F.sort_array(
        F.transform(words(F.lower("text")), lambda word: F.xxhash64(word))
    )
    run_ends = (
        "filter(sequence(1, total), n -> n = total OR hashes[n] != hashes[n - 1])"
    )
    return (
        docs.select(*keys, hashes.alias("hashes"))
        .selectExpr("*", "greatest(size(hashes), 1) AS total")
        .selectExpr("*", f"{run_ends} AS run_ends")
        .selectExpr("*", "posexplode_outer(run_ends) AS (run, run_end)")
        .selectExpr(
            *keys,
            "coalesce(get(hashes, run_end - 1), xxhash64('')) AS term",
            "double(run_end - coalesce(get(run_ends, run - 1), 0)) AS weight",
            "total",
        )
    )


def _compute_sample_candidates(
    terms: DataFrame, num_samples: int, seed: int
) -> DataFrame:
    """Compute ``bid`` per term and ``sample``, pruning first with a logarithm-free lower bound.

    Four uniform variates give r = -ln(u0 u1), b = ln(u1) / ln(u0 u1) and c = -ln(u2 u3), which are
    independent. The hash value is then ``c u0 (u0 u1) ** step``. The step is 0 when ``w u0 < 1``,
    which always holds at weight 1. At any step the value is at least ``c u0 u1 / w``, and
    c >= 1 - u2 u3.
    """

    def extract_uniform(hash_col: str, index: int) -> Column:
        shifted = F.shiftrightunsigned(hash_col, _UNIFORM_BITS * index)
        return shifted.bitwiseAND(2**_UNIFORM_BITS - 1) * _UNIFORM_STEP

    salts = range(seed * num_samples, (seed + 1) * num_samples)
    draws = F.array([F.xxhash64(F.col("term").bitwiseXOR(salt)) for salt in salts])
    coarse = [extract_uniform("draw", index) for index in range(4)]
    uniforms = {
        f"u{n}": coarse[n]
        + (extract_uniform("detail", n) + _UNIFORM_STEP / 2) * _UNIFORM_STEP
        for n in range(4)
    }
    weight = F.col("weight")
    weighted_lower_bound = (
        (1 - (coarse[2] + _UNIFORM_STEP) * (coarse[3] + _UNIFORM_STEP))
        * coarse[0]
        * F.when(weight * (coarse[0] + _UNIFORM_STEP) <= 1, weight).otherwise(coarse[1])
    )
    step_factor = "pow(u0 * u1, floor(ln(u1 / weight) / ln(u0 * u1)))"
    return (
        terms.withColumn("limit", _HOPELESS_BID * weight / F.col("total"))
        .select("*", F.posexplode(draws).alias("sample", "draw"))
        .filter(weighted_lower_bound < F.col("limit"))
        .withColumn("detail", F.xxhash64("draw"))
        .withColumns(uniforms)
        .withColumn(
            "bid", F.expr(f"-ln(u2 * u3) * u0 * if(weight * u0 < 1, 1, {step_factor})")
        )
    )
