"""Co-partitioned joins: shuffle narrow rows once into partitions of bounded size, then join wide lookups to them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.operators.joins import (
    ROWS,
    Lookup,
    hot_keys,
    join_lookups,
    with_salt_factor,
)
from gondola.operators.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    coalesce_small_scan,
    partitions_for,
)
from gondola.sources.scratch import materialize

PART = "_part"


class Clustering(NamedTuple):
    """Partitioning by the key ``on``, with ``hot`` keys salted by a hash of the ``within`` columns."""

    on: Sequence[str]
    within: Sequence[str]
    partitions: int
    hot: DataFrame

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        on: Sequence[str],
        within: Sequence[str],
        weight: str | None = None,
    ) -> Clustering:
        """Build a clustering for ``rows``. If they are pre-aggregated, ``weight`` names the row count column."""
        num_partitions = partitions_for(rows, weight)
        return cls(
            on, within, num_partitions, hot_keys(rows, on, num_partitions, weight)
        )

    def _part(self, salt: Column) -> Column:
        return (
            F.pmod(F.hash(*self.on) + salt.cast("long"), F.lit(self.partitions))
            .cast("int")
            .alias(PART)
        )

    def marked(self, rows: DataFrame) -> DataFrame:
        """Add each row's target partition ID as ``PART``. It depends only on the row's values."""
        salt = F.pmod(F.xxhash64(*self.within), F.col("_ways"))
        return with_salt_factor(rows, self.hot, self.on).select(
            *rows.columns, self._part(salt)
        )

    def reached(self, keys: DataFrame) -> DataFrame:
        """Replicate each key once for every ``PART`` that its rows can be assigned to."""
        salts = F.explode(
            F.sequence(F.lit(0), F.least("_ways", F.lit(self.partitions)) - 1)
        )
        replicated = with_salt_factor(keys, self.hot, self.on).withColumn("_way", salts)
        return replicated.select(*keys.columns, self._part(F.col("_way")))

    def placed(self, df: DataFrame) -> DataFrame:
        """Repartition by ``PART``. Aggregations, windows and joins whose keys include it need no further shuffle."""
        return df.repartitionById(self.partitions, PART)


def join_clustered(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    sorted_by: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Join like ``join_lookups``, optimized for materialized rows and wide lookups.

    The rows are shuffled once, while they are narrow, and sorted by the join key of the widest lookup.
    Each partition then receives only the lookup rows it references, so their strings are shuffled at most
    once per partition instead of once per row. Lookups that add columns must use inner joins.

    ``sorted_by`` adds columns that are derived from the rows and must not be null. They are the leading
    sort keys, and later joins preserve that order, which avoids sorting the wide rows again.
    """
    sorted_by = dict(sorted_by or {})
    enrichments = [
        lookup for lookup in lookups if len(lookup.table.columns) > len(lookup.on)
    ]
    if not enrichments:
        return join_lookups(rows, lookups).withColumns(sorted_by)
    enrichments.sort(
        key=lambda lookup: (
            len(lookup.table.columns),
            estimate_size_bytes(lookup.table),
        ),
        reverse=True,
    )
    broadcast_lookups = []
    shuffle_lookups = enrichments[:1]
    for lookup in enrichments[1:]:
        (broadcast_lookups if fits_broadcast(lookup.table) else shuffle_lookups).append(
            lookup
        )

    filters = [
        lookup for lookup in lookups if len(lookup.table.columns) == len(lookup.on)
    ]
    filters += [
        Lookup(table.select(*on), on, "left_semi")
        for table, on, _ in enrichments
        if fits_broadcast(table)
    ]
    # A single pass gives the partition count, the hot keys and the keys needed from the first lookup.
    key_counts = (
        rows.withColumns(sorted_by)
        .groupBy(*sorted_by, *shuffle_lookups[0].on)
        .agg(F.count("*").alias(ROWS))
    )
    key_counts = coalesce_small_scan(materialize(key_counts))
    clustering = Clustering.of(
        key_counts,
        shuffle_lookups[0].on,
        [name for lookup in lookups for name in lookup.on],
        ROWS,
    )
    with_partition_id = clustering.marked(join_lookups(rows, filters))
    joined = clustering.placed(with_partition_id).withColumns(sorted_by)
    for i, (table, on, _) in enumerate(shuffle_lookups):
        join_keys = [PART, *on] if i else [*sorted_by, PART, *on]
        needed_keys = (
            with_partition_id.select(*join_keys).distinct()
            if i
            else clustering.reached(key_counts.drop(ROWS))
        )
        partitioned_lookup = clustering.placed(
            needed_keys.join(table.hint("merge"), list(on))
        )
        joined = joined.join(
            partitioned_lookup.hint("shuffle_hash" if i else "merge"), join_keys
        )
    return join_lookups(joined.drop(PART), broadcast_lookups)
