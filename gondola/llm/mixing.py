"""Mix the sources of a corpus to target weights using systematic sampling.

All documents in a source have the same expected number of copies: the source's target divided by its
size. The sampler takes the cumulative sum of these values, adds one random offset per source, and
emits a document once per integer in its interval. Each copy count is therefore the expected value
rounded up or down, and is unbiased. Sorting by size spreads the rounding evenly over short and long
documents, so a source deviates from its target by less than the size of its longest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.llm.columns import quoted_col, pack_row, unpack_row
from gondola.operators.joins import join_lookup
from gondola.operators.numbering import number_rows
from gondola.sources.scratch import materialize

_OFFSET_STEPS = 2**32


def _source_key(source: Column) -> Column:
    """Wrap the source in a struct to form a null-safe join key."""
    return F.struct(source.alias("name")).alias("source")


def assign_cyclic_weights(
    documents: DataFrame, weights: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Return each ``source`` with a ``weight`` assigned round-robin, in code point order with nulls last."""
    sources = materialize(
        documents.select(quoted_col(source_column).alias("source")).distinct()
    )
    ranked = number_rows(sources, [F.col("source").asc_nulls_last()], "rank", start=0)
    weight = F.lit([float(weight) for weight in weights])[F.col("rank") % len(weights)]
    return ranked.select("source", weight.alias("weight"))


def _allocate_target_sizes(sources: DataFrame, share: float, max_copies: int) -> Column:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap (water-filling)."""
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_scale = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return F.least(cap, weight * scale)
        scale = next_scale


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every row, replacing columns with those names.

    ``weights`` has the columns ``source`` and ``weight``. The targets sum to ``share`` of the total
    size, or less if every source is capped at ``max_copies`` times its size.

    A null source is treated as a separate source. A null or negative size counts as 0, and a source with
    zero size or no positive weight gets no copies. Duplicate rows and rows with a null id are sampled
    normally. The sample depends only on the seed and on the sources, sizes and ids, not on
    partitioning; rows that match on all three may swap copy counts between runs.
    """
    rows = documents.select(
        _source_key(quoted_col(source_column)),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(F.lit(seed), quoted_col(id_column)).alias("lot"),
        pack_row(),
    )
    # The last sort key lets the range partitioner split large groups of identical rows, avoiding skew.
    rows = rows.withColumn("origin", F.spark_partition_id())
    rows = number_rows(rows, ["source", "size", "lot", "origin"], "position")

    sources = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("position").alias("first")
    )
    weights = weights.groupBy(_source_key(F.col("source"))).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = sources.join(weights, "source", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    sources = materialize(sources)
    sources = sources.withColumn(
        "target", _allocate_target_sizes(sources, share, max_copies)
    )

    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = (
        F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    )
    index_in_source = F.col("position") - F.col("first")
    # Exclude whole copies from the prefix sum so that rounding cannot push a document above max_copies.
    base_copies = F.floor(expected_copies)
    fraction = expected_copies % 1
    extra_copies = F.floor(offset + fraction * (index_in_source + 1)) - F.floor(
        offset + fraction * index_in_source
    )
    output_columns = {name: F.col(name) for name in ("size", "source_size", "target")}
    output_columns["copies"] = base_copies + F.least(extra_copies, F.lit(1))
    return join_lookup(rows, sources, "source").select(
        *unpack_row(documents.columns, output_columns)
    )


def mix(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return the mixed corpus, with each row emitted unchanged once per copy assigned by ``plan_mix``."""
    rows = documents.select(
        quoted_col(id_column), quoted_col(source_column), size, pack_row()
    )
    plan = plan_mix(
        rows.toDF("doc_id", "source", "size", "row"),
        weights,
        F.col("size"),
        share,
        max_copies,
        seed,
    )
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return plan.select("row", repeats).select(*unpack_row(documents.columns))
