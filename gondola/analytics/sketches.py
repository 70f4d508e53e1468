"""Approximate aggregations using bounded-size sketches, where exact results would shuffle every distinct value.

Estimates can vary within their error bounds depending on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.analytics.items import ITEM_KEY
from gondola.functions.dates import month_start
from gondola.functions.predicates import all_positive
from gondola.operators.joins import join_lookup
from gondola.reports.star import ATTRIBUTES, KEYS, star_join
from gondola.schemas import DAY, DIMENSIONS, FACTS, PRICE, STORE
from gondola.warehouse import Warehouse

VARIETY_SKETCHES = "variety_sketches"
# A HyperLogLog sketch with 2**14 registers takes at most 16 KiB and has a standard error of 0.8%.
SKETCH_BITS = 14
DECILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def estimate_column_cardinalities(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute each column's exact non-null count and approximate distinct count in a single scan.

    ``weight`` names an optional column holding the number of rows that each input row represents.
    """
    row_weight = F.col(weight) if weight else F.lit(1)

    def profile_column(name: str) -> Column:
        # Hash the values first, since HLL sketches support only a few types and skip empty strings.
        sketch = F.hll_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), SKETCH_BITS
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.coalesce(
                F.sum(F.when(F.col(name).isNotNull(), row_weight)), F.lit(0)
            ).alias("filled_rows"),
            F.hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    return df.agg(F.array(*map(profile_column, columns)).alias("profiles")).select(
        F.inline("profiles")
    )


def estimate_star_cardinalities(
    warehouse: Warehouse, columns: Sequence[str]
) -> DataFrame:
    """Estimate the star join's column cardinalities without joining dimension attributes to every fact.

    Facts are counted by each dimension's unique key, and the referenced members are weighted by those counts.
    """
    fact_columns = [name for name in columns if name not in ATTRIBUTES]
    facts = star_join(warehouse, list(dict.fromkeys([*KEYS, *fact_columns])))
    profiles = (
        [estimate_column_cardinalities(facts, fact_columns)] if fact_columns else []
    )
    for dimension in DIMENSIONS:
        if dimension_columns := [
            name for name in columns if name in dimension.attributes
        ]:
            fact_counts = facts.groupBy(dimension.key).agg(F.count("*").alias("facts"))
            members = fact_counts.join(
                warehouse.read(dimension.table).hint("merge"), dimension.key
            )
            profiles.append(
                estimate_column_cardinalities(
                    members, dimension_columns, weight="facts"
                )
            )
    return reduce(DataFrame.union, profiles)


def refresh_variety_sketches(warehouse: Warehouse) -> DataFrame:
    """Overwrite the sketch table with a fact count and an HLL sketch of products per company and month."""
    companies = warehouse.read(STORE.table).select(STORE.key, "ds_razao_social")
    facts = (
        warehouse.read(FACTS)
        .filter(all_positive("sk_produto"))
        .select(*ITEM_KEY, month_start(DAY))
    )
    sketches = (
        join_lookup(facts, companies, STORE.key)
        .groupBy("ds_razao_social", "month_start")
        .agg(
            F.count("*").alias("facts"),
            F.hll_sketch_agg("sk_produto", SKETCH_BITS).alias("products"),
        )
    )
    return warehouse.table(VARIETY_SKETCHES).replace(sketches).read()


def estimate_variety_from_sketches(sketches: DataFrame, period: Column) -> DataFrame:
    """Count facts and estimate distinct products per company and ``period`` (any expression of ``month_start``)."""
    return sketches.groupBy("ds_razao_social", period).agg(
        F.sum("facts").alias("facts"),
        F.hll_sketch_estimate(F.hll_union_agg("products")).alias("approx_products"),
    )


def estimate_category_quantiles(
    facts: DataFrame,
    products: DataFrame,
    quantiles: Mapping[str, float] = DECILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate positive-price quantiles per category and month. Each is an observed price, within ``rank_error``."""
    prices = facts.filter(all_positive(PRICE)).select(
        "sk_produto", month_start(DAY), PRICE
    )
    estimates = F.percentile_approx(
        PRICE, list(quantiles.values()), round(1 / rank_error)
    )
    quantile_columns = (
        estimates[index].alias(name) for index, name in enumerate(quantiles)
    )
    return (
        join_lookup(prices, products.select("sk_produto", "ds_categoria"), "sk_produto")
        .groupBy("ds_categoria", "month_start")
        .agg(F.count("*").alias("observations"), *quantile_columns)
    )
