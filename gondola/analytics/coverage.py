"""Survey coverage: assortment changes and gaps between store visits, regardless of price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gondola.analytics.items import ITEM_KEY, last_survey_day
from gondola.functions.dates import month_start
from gondola.functions.predicates import all_positive
from gondola.operators.joins import join_lookup
from gondola.schemas import DAY


def _has_previous_month(window: WindowSpec) -> Column:
    return F.lag("month_start").over(window) == F.add_months("month_start", -1)


def compute_assortment_changes(facts: DataFrame) -> DataFrame:
    """Count the products each store retained, added and dropped between consecutive months that both had a visit."""
    item_window = Window.partitionBy(*ITEM_KEY).orderBy("month_start")
    store_window = Window.partitionBy("sk_estabelecimento").orderBy("month_start")
    product_count = F.col("size")
    retained_count = F.col("kept")
    return (
        facts.filter(all_positive(*ITEM_KEY))
        .select(*ITEM_KEY, month_start(DAY))
        .distinct()
        .withColumn("stayed", _has_previous_month(item_window))
        .groupBy("sk_estabelecimento", "month_start")
        .agg(F.count("*").alias("size"), F.count_if("stayed").alias("kept"))
        .withColumns(
            {
                "added": product_count - retained_count,
                "dropped": F.when(
                    _has_previous_month(store_window),
                    F.lag(product_count).over(store_window) - retained_count,
                ),
            }
        )
        .filter(F.col("dropped").isNotNull())
        .drop("size")
    )


def find_visit_gaps(
    facts: DataFrame, stores: DataFrame, max_gap_days: int = 30
) -> DataFrame:
    """Find gaps of more than ``max_gap_days`` between visits to a store, across all of its name variants.

    An open gap has a null ``next_visit`` and is measured up to the latest date in the fact table.
    """
    store_keys = ["cd_rede", "cd_filial"]
    store_codes = stores.filter(all_positive("sk_estabelecimento")).select(
        "sk_estabelecimento", *store_keys
    )
    visits = facts.select(
        "sk_estabelecimento", F.col(DAY).alias("last_visit")
    ).distinct()
    return (
        join_lookup(visits, store_codes, "sk_estabelecimento")
        .select(*store_keys, "last_visit")
        .distinct()
        .withColumn(
            "next_visit",
            F.lead("last_visit").over(
                Window.partitionBy(*store_keys).orderBy("last_visit")
            ),
        )
        .withColumn(
            "gap_days",
            F.datediff(F.coalesce("next_visit", last_survey_day(facts)), "last_visit"),
        )
        .filter(F.col("gap_days") > max_gap_days)
    )
