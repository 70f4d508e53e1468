"""Imputation of missing survey prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gondola.analytics.items import ITEM_KEY
from gondola.concurrency import run_in_parallel
from gondola.functions.dates import month_start
from gondola.functions.predicates import all_positive
from gondola.models.evaluation import Predictions, evaluate
from gondola.operators.joins import Lookup, join_lookup, join_lookups
from gondola.operators.quantiles import compute_price_quantiles
from gondola.schemas import DAY, PRICE
from gondola.sources.scratch import materialize


def _impute_from_adjacent_visits(daily_prices: DataFrame) -> DataFrame:
    """Return the rows without a ``known`` price, with an estimate from the same item's other visits, if any.

    Shelf prices are stable for weeks, so the previous and next visits usually agree. If they differ, one
    may be a promotion or a data entry error, so the one closer to the item's mean log price is used.
    """
    item_window = Window.partitionBy(*ITEM_KEY).orderBy(DAY)
    full_window = item_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prev_price = F.col("before")
    next_price = F.col("after")
    mean_log_price = F.col("typical")
    with_adjacent = daily_prices.withColumns(
        {
            "before": F.last("known", ignorenulls=True).over(item_window),
            "after": F.last("known", ignorenulls=True).over(
                Window.partitionBy(*ITEM_KEY).orderBy(F.desc(DAY))
            ),
            "typical": F.avg(F.ln("known")).over(full_window),
        }
    )
    next_is_closer = (
        F.abs(F.ln(next_price) - mean_log_price)
        < F.abs(F.ln(prev_price) - mean_log_price) - 1e-9
    )
    imputed_price = F.coalesce(
        F.when(next_is_closer, next_price), prev_price, next_price
    )
    return with_adjacent.filter(F.col("known").isNull()).select(
        *daily_prices.columns, imputed_price.alias("nearby")
    )


def _build_price_level_lookups(training: DataFrame) -> list[Lookup]:
    """Build lookups for each product's monthly mean log price and each store's mean deviation from those."""
    month_keys = ["sk_produto", "month_start"]
    month_levels = materialize(
        training.groupBy(*month_keys).agg(F.avg(F.ln("known")).alias("month_level"))
    )
    store_levels = join_lookup(training, month_levels, month_keys).groupBy(
        "sk_estabelecimento"
    )
    store_levels = materialize(
        store_levels.agg(
            F.avg(F.ln("known") - F.col("month_level")).alias("store_level")
        )
    )
    return [
        Lookup(month_levels, month_keys, "left"),
        Lookup(store_levels, ["sk_estabelecimento"], "left"),
    ]


def impute_prices(facts: DataFrame, test_day: int = 15) -> Predictions:
    """Impute a price for each store, product and day that has facts but no positive price (role ``missing``).

    Prices on the ``test_day`` of each month are held out and imputed too (role ``test``), with the
    product's median as the baseline. An item with no known price falls back to its product's monthly
    price level, adjusted for the store. Products with no known price are omitted.
    """
    actual = F.col("actual_price")
    daily_prices = materialize(
        facts.filter(all_positive(*ITEM_KEY))
        .groupBy(*ITEM_KEY, DAY)
        .agg(F.min(F.when(F.col(PRICE) > 0, F.col(PRICE))).alias("actual_price"))
    ).select(
        "*",
        month_start(DAY),
        F.when(F.dayofmonth(DAY) != test_day, actual).cast("double").alias("known"),
    )
    training = daily_prices.filter(F.col("known").isNotNull())
    targets, level_lookups, medians = run_in_parallel(
        facts.sparkSession,
        lambda: materialize(_impute_from_adjacent_visits(daily_prices)),
        lambda: _build_price_level_lookups(training),
        lambda: materialize(
            compute_price_quantiles(
                training, ["sk_produto"], "actual_price", {"median": 0.5}
            )
        ),
    )

    median = F.col("median").cast("double")
    fallback_price = F.coalesce(F.exp("month_level"), median) * F.exp(
        F.coalesce("store_level", F.lit(0))
    )
    predictions = materialize(
        join_lookups(
            targets,
            [
                Lookup(medians.select("sk_produto", "median"), ["sk_produto"]),
                *level_lookups,
            ],
        ).select(
            *ITEM_KEY,
            DAY,
            F.when(actual.isNull(), "missing").otherwise("test").alias("role"),
            actual,
            F.coalesce("nearby", fallback_price).alias("predicted_price"),
            "median",
        )
    )
    evaluation = evaluate(
        predictions.filter(actual.isNotNull()),
        "median relative error of imputed prices",
        lambda predicted: F.percentile_approx(F.abs(predicted - actual) / actual, 0.5),
        F.col("predicted_price"),
        median,
    )
    return Predictions(predictions.drop("median"), evaluation)
