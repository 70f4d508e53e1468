"""Pairwise comparison of rows within a group, for results that are inherently pairwise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.operators.joins import join_lookup
from gondola.operators.sizing import get_shuffle_partitions
from gondola.sources.scratch import materialize


def _tile_count(row_count: Column, tile_size: int) -> Column:
    return F.greatest(F.ceil(row_count / tile_size), F.lit(1)).cast("int")


def find_matching_pairs(
    df: DataFrame,
    group_cols: Sequence[str],
    condition: Column,
    tile_size: int = 500,
    is_a: Column | None = None,
) -> DataFrame:
    """Return the row pairs in each group that satisfy ``condition``, which refers to them as structs ``a`` and ``b``.

    A plain self-join would send a large group to a single task. Instead, a group of more than
    ``tile_size`` rows is split into tiles, and each pair of tiles gets its own join key, so the
    work per key is bounded and no pair is lost. Filter or aggregate the result directly:
    the pairs then stream through the join's tasks and are never shuffled or materialized. With ``is_a``,
    only rows that satisfy it appear as ``a``, and only the others as ``b``.
    """
    value_cols = [name for name in df.columns if name not in group_cols]
    df = materialize(df)
    side_filters = (
        {"a": F.lit(True), "b": F.lit(True)}
        if is_a is None
        else {"a": is_a, "b": ~is_a}
    )
    tile_counts = (
        _tile_count(F.count_if(predicate), tile_size).alias(f"_tiles_{side}")
        for side, predicate in side_filters.items()
    )
    large_groups = materialize(
        df.groupBy(*group_cols)
        .agg(*tile_counts)
        .filter(F.greatest("_tiles_a", "_tiles_b") > 1)
    )
    tiled = join_lookup(df, large_groups, group_cols, "left").fillna(
        1, ["_tiles_a", "_tiles_b"]
    )
    join_keys = [*group_cols, "_tile_a", "_tile_b"]

    def build_side(side: str, other_side: str) -> DataFrame:
        replicated = tiled.filter(side_filters[side]).select(
            *group_cols,
            F.struct(*value_cols).alias(side),
            F.pmod(F.hash(*value_cols), F.col(f"_tiles_{side}")).alias(f"_tile_{side}"),
            F.explode(F.sequence(F.lit(0), F.col(f"_tiles_{other_side}") - 1)).alias(
                f"_tile_{other_side}"
            ),
        )
        # The inputs are small but produce many pairs, so stop Spark from broadcasting them or coalescing partitions.
        return replicated.repartition(
            get_shuffle_partitions(df.sparkSession), *join_keys
        ).hint("merge")

    return (
        build_side("a", "b")
        .join(build_side("b", "a"), join_keys)
        .filter(condition)
        .select(*group_cols, "a", "b")
    )
