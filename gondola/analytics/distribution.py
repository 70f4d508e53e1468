"""Monthly price distributions and outlier detection per product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.analytics.items import ITEM_KEY, filter_valid_product_facts
from gondola.functions.dates import month_start
from gondola.functions.money import decimal_literal
from gondola.functions.predicates import all_positive
from gondola.operators.joins import join_lookup
from gondola.operators.quantiles import compute_price_quantiles
from gondola.schemas import DAY, PRICE

PRODUCT_MONTH = ("sk_produto", "month_start")
QUARTILES = {"q1_price": 0.25, "median_price": 0.5, "q3_price": 0.75}


def _select_prices_with_month(facts: DataFrame) -> DataFrame:
    return filter_valid_product_facts(facts).select(
        "sk_produto", month_start(DAY), PRICE
    )


def compute_monthly_dispersion(facts: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and exact quartiles of positive prices per product and month."""
    price_stats = compute_price_quantiles(
        _select_prices_with_month(facts), PRODUCT_MONTH, PRICE, QUARTILES
    )
    quartiles = (F.col(name).cast("double") for name in QUARTILES)
    return price_stats.select(
        *PRODUCT_MONTH, "observations", "min_price", *quartiles, "max_price"
    )


def compute_median_prices(
    facts: DataFrame, products: DataFrame, min_observations: int = 5
) -> DataFrame:
    """Compute the exact median (``usual_price``) per product code with at least ``min_observations`` positive prices."""
    prices = filter_valid_product_facts(facts).select("sk_produto", PRICE)
    prices_with_codes = join_lookup(
        prices, products.select("sk_produto", "cd_produto"), "sk_produto"
    )
    medians = compute_price_quantiles(
        prices_with_codes, ["cd_produto"], PRICE, {"usual_price": 0.5}
    )
    return medians.filter(F.col("observations") >= min_observations).select(
        "cd_produto", "usual_price"
    )


def classify_deviation(price: Column, baseline: Column, factor: float) -> Column:
    """Return ``high`` or ``low`` if the price deviates from ``baseline`` by more than ``factor`` times, else null."""
    return F.when(price > baseline * decimal_literal(factor), "high").when(
        price * decimal_literal(factor) < baseline, "low"
    )


def find_outliers(
    facts: DataFrame, factor: float = 3, min_observations: int = 5
) -> DataFrame:
    """Find facts priced more than ``factor`` times above or below the product's monthly median.

    Most outliers are misplaced decimal separators or zeros. Months with fewer than ``min_observations``
    positive prices for the product are skipped because their median is unreliable.
    """
    medians = compute_price_quantiles(
        _select_prices_with_month(facts), PRODUCT_MONTH, PRICE, {"median_price": 0.5}
    )
    medians = medians.filter(F.col("observations") >= min_observations).select(
        *PRODUCT_MONTH, "median_price"
    )
    priced_facts = facts.filter(
        all_positive("sk_produto") & F.col(PRICE).isNotNull()
    ).select(*ITEM_KEY, DAY, PRICE, month_start(DAY))
    median = F.col("median_price")
    return (
        join_lookup(priced_facts, medians, PRODUCT_MONTH)
        .withColumn("direction", classify_deviation(F.col(PRICE), median, factor))
        .filter(F.col("direction").isNotNull())
        .select(*ITEM_KEY, DAY, PRICE, median.cast("double"), "direction")
    )
