"""Lookup joins that handle any lookup size and any key skew.

A lookup within the session's ``spark.sql.autoBroadcastJoinThreshold`` is broadcast, so the rows
are not shuffled. A larger one uses a shuffle join, with each hot key salted across several tasks.
Adaptive query execution (AQE) alone is not enough: it does not split a skewed join when one side
comes directly from an aggregation, as most lookups here do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.concurrency import run_in_parallel
from gondola.operators.sizing import (
    get_broadcast_threshold,
    fits_broadcast,
    is_plain_scan,
    partitions_for,
    get_shuffle_partitions,
)
from gondola.sources.scratch import materialize

# Name of the count column in a table of row counts per key.
ROWS = "_rows"


class Lookup(NamedTuple):
    """A lookup table with one row, or a few, for each value of the join key ``on``."""

    table: DataFrame
    on: Sequence[str]
    how: str = "inner"


def materialize_if_large(table: DataFrame) -> DataFrame:
    """Materialize the table if it looks too large to broadcast: an aggregate's size estimate is only an upper bound."""
    return (
        table
        if fits_broadcast(table) or get_broadcast_threshold(table.sparkSession) < 0
        else materialize(table)
    )


def build_membership_lookup(rows: DataFrame, keys: DataFrame) -> Lookup:
    """Build a lookup that keeps the rows whose key is among the unique ``keys``. The rows must have no null keys.

    If ``keys`` is too large to broadcast, the rows' unmatched keys usually are not. Finding them
    shuffles one row per key and task, and a broadcast anti join then avoids shuffling the rows.
    """
    on = keys.columns
    if get_broadcast_threshold(rows.sparkSession) >= 0 and not fits_broadcast(keys):
        unmatched_keys = materialize(
            rows.select(*on).distinct().join(keys, on, "left_anti")
        )
        if fits_broadcast(unmatched_keys):
            return Lookup(unmatched_keys, on, "left_anti")
    return Lookup(keys, on)


def prune_lookup(lookup: Lookup, keys: DataFrame) -> Lookup:
    """Filter a lookup that is too large to broadcast down to ``keys``, which must cover the rows to be joined.

    A batch usually references a small subset of a large table. If that can be broadcast, the batch is not shuffled.
    """
    table = materialize_if_large(lookup.table)
    if get_broadcast_threshold(table.sparkSession) >= 0 and not fits_broadcast(table):
        table = materialize(table.join(keys, list(lookup.on), "left_semi"))
    return lookup._replace(table=table)


def hot_keys(
    rows: DataFrame,
    on: Sequence[str],
    num_partitions: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return the keys that would fill more than half a shuffle partition, each with its salt factor ``_ways``.

    For any data, there are at most ``2 * num_partitions`` such keys. ``num_partitions`` defaults to the session's.
    If the rows are pre-aggregated, ``weight`` names the row count column.
    """
    counts = rows.groupBy(*on).agg(
        (F.sum(weight) if weight else F.count("*")).alias(ROWS)
    )
    row_fraction = F.col(ROWS) / counts.agg(F.sum(ROWS)).scalar()
    salt_factor = F.ceil(
        row_fraction
        * (2 * (num_partitions or get_shuffle_partitions(rows.sparkSession)))
    ).cast("int")
    return materialize(
        counts.select(*on, salt_factor.alias("_ways")).filter(F.col("_ways") > 1)
    )


def with_salt_factor(
    table: DataFrame, hot_keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add the salt factor ``_ways``, 1 for keys that are not hot. A null key never joins, but can still be hot."""
    hot_keys_df = hot_keys_df.select(F.struct(*on).alias("_hot"), "_ways")
    joined = table.join(
        F.broadcast(hot_keys_df), F.struct(*on) == F.col("_hot"), "left"
    )
    return joined.select(*table.columns, F.coalesce("_ways", F.lit(1)).alias("_ways"))


def _with_position(scan: DataFrame) -> DataFrame:
    """Add a row ID, ``_position``, to salt by. It differs between duplicate rows and is stable across task retries."""
    return scan.withColumn("_position", F.monotonically_increasing_id())


def _salt_rows(rows: DataFrame, hot_keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    salt = F.pmod(F.hash("_position"), F.col("_ways"))
    return with_salt_factor(rows, hot_keys_df, on).select(
        *rows.columns, salt.alias("_salt")
    )


def _salt_lookup(
    table: DataFrame, hot_keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    salts = F.explode(F.sequence(F.lit(0), F.col("_ways") - 1))
    return with_salt_factor(table, hot_keys_df, on).select(
        *table.columns, salts.alias("_salt")
    )


def _find_hot_keys(
    rows: DataFrame, on: Sequence[str], tallies: Sequence[DataFrame]
) -> DataFrame:
    for key_counts in tallies:
        if set(on) <= set(key_counts.columns):
            return hot_keys(key_counts, on, weight=ROWS)
    return hot_keys(rows, on)


def join_lookups(
    rows: DataFrame, lookups: Sequence[Lookup], tallies: Sequence[DataFrame] = ()
) -> DataFrame:
    """Join several lookups on columns of ``rows``. Broadcast joins run first, since they may filter out rows.

    Each large lookup needs a pass over the rows to find hot keys, unless one of the ``tallies`` (precomputed
    ``ROWS`` counts per key) covers its join key. These counts affect only partitioning, never the result.
    """
    joined, shuffle_lookups = rows, []
    for table, on, how in lookups:
        if fits_broadcast(table := materialize_if_large(table)):
            joined = joined.join(F.broadcast(table), list(on), how)
        else:
            shuffle_lookups.append(Lookup(table, on, how))
    if not shuffle_lookups:
        return joined

    if not is_plain_scan(rows):
        # Only materialized rows are cheap to rescan for counting keys and have a deterministic order.
        rows = joined = materialize(joined)
    hot_keys_per_lookup = run_in_parallel(
        rows.sparkSession,
        *(
            partial(_find_hot_keys, rows, lookup.on, tallies)
            for lookup in shuffle_lookups
        ),
    )
    joined = _with_position(joined)
    for (table, on, how), hot_keys_df in zip(shuffle_lookups, hot_keys_per_lookup):
        # Without the hint, Spark would broadcast a lookup that is small on disk, regardless of its decoded size.
        salted_lookup = _salt_lookup(table, hot_keys_df, on).hint("merge")
        joined = (
            _salt_rows(joined, hot_keys_df, on)
            .join(salted_lookup, [*on, "_salt"], how)
            .drop("_salt")
        )
    return joined.drop("_position")


def join_lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a skew-safe ``rows.join(table, on, how)`` for an inner, left, semi or anti join to a lookup table."""
    return join_lookups(rows, [Lookup(table, [on] if isinstance(on, str) else on, how)])


@contextmanager
def _cached(rows: DataFrame) -> Iterator[None]:
    """Cache the rows for the duration of the block. Rows that were already cached are not unpersisted."""
    if rows.is_cached:
        yield
        return
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


@contextmanager
def repeated_join(
    rows: DataFrame, on: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that inner-joins materialized ``rows`` to a lookup table.

    For iterative jobs: the rows are salted, partitioned and cached, so that each iteration shuffles
    only its lookup. Lookups are never broadcast, since that would collect them to the driver every time.
    """
    num_partitions = partitions_for(rows)
    hot_key_rows = hot_keys(rows, [on], num_partitions).dropna().collect()
    salt_factor = F.lit(1)
    if hot_key_rows:
        salt_factor = F.coalesce(
            F.create_map(*(F.lit(value) for pair in hot_key_rows for value in pair))[
                F.col(on)
            ],
            salt_factor,
        )
    join_keys = [on, "_salt"]
    salted = (
        _with_position(rows)
        .withColumn("_salt", F.pmod(F.hash("_position"), salt_factor))
        .drop("_position")
    )
    partitioned = (
        salted.dropna(subset=on)
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
    )
    salts = F.explode(F.sequence(F.lit(0), salt_factor - 1))
    with _cached(partitioned):
        yield lambda table: partitioned.join(
            table.withColumn("_salt", salts).hint("merge"), join_keys
        ).drop("_salt")
