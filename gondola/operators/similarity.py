"""Near-duplicate text detection without an all-pairs comparison.

Candidate pairs come from MinHash LSH banding (Broder, 1997; Leskovec, Rajaraman and Ullman,
"Mining of Massive Datasets", chapter 3) and are then verified with exact Jaccard similarity.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.functions.money import decimal_literal
from gondola.functions.text import trigrams
from gondola.operators.joins import Lookup, join_lookups
from gondola.operators.pairs import find_matching_pairs
from gondola.operators.sizing import get_shuffle_partitions
from gondola.sources.scratch import materialize

# Target per-band collision probability for a pair at the threshold. Lower values give more, stricter bands.
_BAND_HIT_RATE = 0.16
_MAX_HASHES_PER_BAND = 16


def choose_lsh_params(threshold: float, miss_rate: float) -> tuple[int, int]:
    """Return (bands, hashes per band) for a false negative rate of at most ``miss_rate`` at the threshold."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    if threshold == 1:
        return 1, _MAX_HASHES_PER_BAND
    hashes_per_band = min(
        max(math.floor(math.log(_BAND_HIT_RATE, threshold)), 1), _MAX_HASHES_PER_BAND
    )
    return (
        math.ceil(math.log(miss_rate, 1 - threshold**hashes_per_band)),
        hashes_per_band,
    )


def _compute_minhash_signatures(
    df: DataFrame, blocking_cols: Sequence[str], num_bands: int, hashes_per_band: int
) -> DataFrame:
    """Return one row per text and band with its LSH ``bucket``, trigram count (``size``) and ``parity`` bitmask."""
    band, gram = F.col("band"), F.col("gram")
    min_hashes = (
        F.min(F.xxhash64(gram, band * hashes_per_band + index))
        for index in range(hashes_per_band)
    )
    # Partitioning by id avoids a shuffle in the aggregation. The partition count is explicit
    # because the explodes grow the data about 1000x, which AQE cannot anticipate.
    return (
        df.repartition(get_shuffle_partitions(df.sparkSession), "id")
        .select("id", *blocking_cols, F.explode(trigrams(F.col("text"))).alias("gram"))
        .withColumn("gram", F.xxhash64(gram))
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .groupBy("id", *blocking_cols, band)
        .agg(
            F.xxhash64(*blocking_cols, band, *min_hashes).alias("bucket"),
            F.count("*").alias("size"),
            F.bit_xor(F.expr("shiftleft(1L, int(gram & 63))")).alias("parity"),
        )
        .select("bucket", "id", "size", "parity")
    )


def _find_candidate_pairs(signatures: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs that share an LSH bucket and could still meet the threshold.

    Each trigram flips one bit of the parity bitmask, so the Hamming distance between two masks is a lower
    bound on the number of differing trigrams. This prunes most accidental collisions before pairs are shuffled.
    """
    a, b = F.col("a"), F.col("b")
    diff_lower_bound = F.greatest(
        F.bit_count(a.parity.bitwiseXOR(b.parity)), F.abs(a.size - b.size)
    )
    max_allowed_diff = (a.size + b.size) * ((1 - threshold) / (1 + threshold)) + 1e-6
    pairs = find_matching_pairs(
        signatures, ["bucket"], (a.id < b.id) & (diff_lower_bound <= max_allowed_diff)
    )
    return pairs.select(a.id.alias("id_a"), b.id.alias("id_b")).distinct()


def find_similar_texts(
    df: DataFrame,
    threshold: float,
    blocking_cols: Sequence[str] = (),
    miss_rate: float = 0.001,
) -> DataFrame:
    """Return the pairs ``id_a`` < ``id_b`` whose trigram Jaccard ``similarity`` is at least ``threshold``.

    ``df`` must have a unique ``id`` and a ``text`` column; deduplicate the texts first. Only rows that match
    on ``blocking_cols`` are compared. There are no false positives. The false negative rate is ``miss_rate``
    at the threshold, much lower for more similar pairs, and zero for identical trigram sets.
    """
    candidates = materialize(
        _find_candidate_pairs(
            _compute_minhash_signatures(
                df, blocking_cols, *choose_lsh_params(threshold, miss_rate)
            ),
            threshold,
        )
    )
    text_lookups = [
        Lookup(df.select("id", "text").toDF(f"id_{side}", side), [f"id_{side}"])
        for side in "ab"
    ]
    a, b = trigrams(F.col("a")), trigrams(F.col("b"))
    intersection_size = F.size(F.array_intersect(a, b))
    union_size = F.size(F.array_union(a, b))
    return (
        join_lookups(candidates, text_lookups)
        .filter(intersection_size >= decimal_literal(threshold) * union_size)
        .select("id_a", "id_b", (intersection_size / union_size).alias("similarity"))
    )
