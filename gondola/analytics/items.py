"""Item-level price series shared by most analyses.

An *item* is a product-store pair in which neither is a reserved member. Its *daily price* is the lowest
positive price recorded that day, so duplicate facts and double entries have no effect. An item has at most
one daily price per date, which bounds the size of item window partitions regardless of product or store skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.functions.predicates import all_positive
from gondola.operators.clustering import PART, Clustering
from gondola.operators.sizing import partitions_for
from gondola.schemas import DAY, PRICE

ITEM_KEY = ("sk_estabelecimento", "sk_produto")


def filter_valid_item_facts(facts: DataFrame) -> DataFrame:
    """Keep facts with a positive price whose store and product are not reserved dimension members."""
    return facts.filter(all_positive(*ITEM_KEY, PRICE))


def filter_valid_product_facts(facts: DataFrame) -> DataFrame:
    """Keep facts with a positive price whose product is not a reserved dimension member."""
    return facts.filter(all_positive("sk_produto", PRICE))


def aggregate_daily_prices(
    facts: DataFrame, clustering: Clustering | None = None
) -> DataFrame:
    """Aggregate facts to one row per item and survey date, with the lowest ``price``.

    Few facts share an item and date, so map-side aggregation would only buffer whole input splits in memory.
    Facts are first repartitioned by item into small partitions, which downstream item windows can reuse.
    If a ``clustering`` on item and date columns is given, its partitioning is used and ``PART`` is retained.
    """
    prices = filter_valid_item_facts(facts).select(*ITEM_KEY, DAY, PRICE)
    min_price = F.min(PRICE).alias("price")
    if clustering:
        return (
            clustering.placed(clustering.marked(prices))
            .groupBy(PART, *ITEM_KEY, DAY)
            .agg(min_price)
        )
    return (
        prices.repartition(partitions_for(facts), *ITEM_KEY)
        .groupBy(*ITEM_KEY, DAY)
        .agg(min_price)
    )


def latest_prices(facts: DataFrame, *periods: Column) -> DataFrame:
    """Return each item's latest date and daily ``price``, optionally grouped by ``periods``, in one aggregation."""
    sort_key = F.struct(DAY, (-F.col(PRICE)).alias("minus"))
    latest = (
        filter_valid_item_facts(facts)
        .groupBy(*ITEM_KEY, *periods)
        .agg(F.max(sort_key).alias("_last"))
    )
    return latest.withColumns(
        {DAY: F.col("_last")[DAY], "price": -F.col("_last.minus")}
    ).drop("_last")


def log_price_aggregates() -> list[Column]:
    """Return the aggregates needed for geometric means: the row count ``n`` and the sum of log prices ``logs``."""
    return [F.count("*").alias("n"), F.sum(F.ln(PRICE)).alias("logs")]


def last_survey_day(facts: DataFrame) -> Column:
    """Return the latest survey date in ``facts`` as a scalar subquery."""
    return facts.agg(F.max(DAY)).scalar()
