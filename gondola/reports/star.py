"""Star joins between the fact table and its six dimensions.

When all dimensions can be broadcast, the join is a single scan of the facts. The product, store and
neighbourhood dimensions grow with the data, so two optimizations avoid shuffling the facts once they
exceed the broadcast threshold. A dimension used only to validate a foreign key is replaced by the small
set of keys missing from it. A dimension that supplies attributes is joined after the facts are
pre-aggregated by its key. For row-level or daily results, the facts are shuffled once, before any
string columns are added.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.concurrency import run_in_parallel
from gondola.functions.money import mean_from_total
from gondola.functions.predicates import ALL, Selection
from gondola.operators.clustering import join_clustered
from gondola.operators.joins import (
    Lookup,
    join_lookups,
    materialize_if_large,
    build_membership_lookup,
)
from gondola.operators.sizing import fits_broadcast, spread
from gondola.schemas import CALENDAR, DIMENSIONS, FACT_SCHEMA, FACTS, PRICE, Dimension
from gondola.warehouse import Warehouse

KEYS = tuple(dimension.key for dimension in DIMENSIONS)
ATTRIBUTES = tuple(name for dimension in DIMENSIONS for name in dimension.attributes)

Filters = Mapping[str, Selection | Column]


def _build_dimension_lookups(
    warehouse: Warehouse, facts: DataFrame, columns: Sequence[str], filters: Filters
) -> list[Lookup]:
    """Build one lookup per dimension with only the required rows and columns, filtered dimensions first."""
    filters = {
        name: predicate
        for name, predicate in filters.items()
        if isinstance(predicate, Column) or predicate != ALL
    }
    if unknown_columns := set(filters) - {*KEYS, *ATTRIBUTES}:
        raise ValueError(f"not columns of a dimension: {sorted(unknown_columns)}")

    def build_lookup(dimension: Dimension) -> Lookup:
        dim_df = warehouse.read(dimension.table)
        attributes = [name for name in dimension.attributes if name in columns]
        dim_filters = {
            name: predicate
            for name, predicate in filters.items()
            if name in dimension.schema.names
        }
        if not attributes and not dim_filters:
            return build_membership_lookup(facts, dim_df.select(dimension.key))
        for name, predicate in dim_filters.items():
            dim_df = dim_df.filter(
                predicate.keeps(name) if isinstance(predicate, Selection) else predicate
            )
        return Lookup(
            materialize_if_large(dim_df.select(dimension.key, *attributes)),
            [dimension.key],
        )

    join_order = sorted(
        DIMENSIONS,
        key=lambda dimension: filters.keys().isdisjoint(dimension.schema.names),
    )
    return run_in_parallel(
        warehouse.spark, *(partial(build_lookup, dimension) for dimension in join_order)
    )


def _has_large_labels(lookup: Lookup) -> bool:
    return len(lookup.table.columns) > 1 and not fits_broadcast(lookup.table)


def star_join(
    warehouse: Warehouse,
    columns: Sequence[str] = (*FACT_SCHEMA.names, *ATTRIBUTES),
    *,
    clustered: bool = False,
    sorted_by: Mapping[str, Column] | None = None,
    **filters: Selection | Column,
) -> DataFrame:
    """Inner join the facts to all six dimensions and select ``columns``.

    ``filters`` are keyed by the dimension column they apply to. The fact table is opened before the
    dimensions, so a concurrent load cannot leave a fact without its dimension rows.

    Use ``clustered`` for output that will be written: even if all dimensions are small, it produces
    partitions that can be sorted in memory, with equal strings adjacent. ``sorted_by`` implies ``clustered``
    and adds sort columns, derived from the facts, that order each partition, as in ``join_clustered``.
    """
    facts = warehouse.read(FACTS).select(
        *(name for name in FACT_SCHEMA.names if name in KEYS or name in columns)
    )
    lookups = _build_dimension_lookups(warehouse, facts, columns, filters)
    if clustered or sorted_by or any(map(_has_large_labels, lookups)):
        return join_clustered(facts, lookups, sorted_by).select(
            *columns, *(sorted_by or ())
        )
    return join_lookups(spread(facts), lookups).select(*columns)


def roll_up(totals: DataFrame, *group_by: Column | str) -> DataFrame:
    """Aggregate the output of ``compute_partial_totals`` to one row per group and add ``avg_price``."""
    aggregated_df = totals.groupBy(*group_by).agg(
        F.sum("observations").alias("observations"),
        F.sum("price_sum").alias("price_sum"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )
    return aggregated_df.withColumn(
        "avg_price", mean_from_total(F.col("price_sum"), F.col("observations"))
    )


def compute_partial_totals(
    warehouse: Warehouse, columns: Sequence[str], **filters: Selection | Column
) -> DataFrame:
    """Return partial aggregates of the ``star_join`` facts, with the given dimension columns, for ``roll_up``.

    Each row summarizes one or more facts as ``observations`` (the count of non-null prices),
    ``price_sum``, ``min_price`` and ``max_price``.
    """
    price = F.col(PRICE)
    measures = dict(
        observations=price.isNotNull().cast("long"),
        price_sum=price,
        min_price=price,
        max_price=price,
    )
    facts = warehouse.read(FACTS).select(*KEYS, PRICE)
    pre_agg_lookups, post_agg_lookups = [], []
    for lookup in _build_dimension_lookups(warehouse, facts, columns, filters):
        (post_agg_lookups if _has_large_labels(lookup) else pre_agg_lookups).append(
            lookup
        )
    if post_agg_lookups and not set(columns).isdisjoint(CALENDAR.attributes):
        # Skip pre-aggregation: grouping by day and key barely reduces the row count and makes rows wider.
        return (
            join_clustered(facts, pre_agg_lookups + post_agg_lookups)
            .withColumns(measures)
            .select(*columns, *measures)
        )

    df = join_lookups(facts, pre_agg_lookups).withColumns(measures)
    if post_agg_lookups:
        grain = [
            name
            for name in df.columns
            if name in columns or any(name in lookup.on for lookup in post_agg_lookups)
        ]
        df = join_lookups(roll_up(df, *grain).drop("avg_price"), post_agg_lookups)
    return df.select(*columns, *measures)
