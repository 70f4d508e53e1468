"""Weekly price forecasting per product.

Weekly prices are mostly stable, but promotions and data entry errors cause single-week outliers.
The forecast therefore applies robust exponential smoothing to the most recent log prices: they
are clipped to a band around their median, then averaged with exponentially decaying weights. The
band and the decay factor are selected by backtesting on every past week of every product.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gondola.analytics.items import filter_valid_product_facts
from gondola.concurrency import run_in_parallel
from gondola.functions.dates import date_literal, week_start
from gondola.models.evaluation import Predictions, evaluate
from gondola.operators.quantiles import compute_price_quantiles
from gondola.schemas import DAY, PRICE
from gondola.sources.scratch import materialize

log = logging.getLogger(__name__)

RECENT_WEEKS = 5


class SmoothingParams(NamedTuple):
    """Smoothing parameters: ``fade`` is the weight decay per lag, ``band`` the maximum deviation from the median."""

    fade: float
    band: float

    def log_price(self) -> Column:
        """Forecast the log price from the ``recent`` log prices (newest first) and their median, ``middle``."""
        lower_bound = F.col("middle") - self.band
        upper_bound = F.col("middle") + self.band
        weights = [self.fade**lag for lag in range(RECENT_WEEKS)]
        clipped = (
            F.least(F.greatest(F.col("recent")[lag], lower_bound), upper_bound)
            for lag in range(RECENT_WEEKS)
        )
        return sum(weight * price for weight, price in zip(weights, clipped)) / sum(
            weights
        )


SMOOTHING_GRID = [
    SmoothingParams(decay, band)
    for decay in (0.0, 0.2, 0.4, 0.7)
    for band in (0.05, 0.1, 0.2)
]


def _build_price_histories(weekly_prices: DataFrame, horizon: int) -> DataFrame:
    """Return weekly prices with their lag features and forecast targets (``outcomes``)."""
    product_window = Window.partitionBy("sk_produto").orderBy("week_start")
    log_price = F.col("log_price")
    week = F.col("week_start")

    def future_log_price(step: int) -> Column:
        within_horizon = (
            F.datediff(F.lead(week, step).over(product_window), week) <= 7 * horizon
        )
        return F.when(within_horizon, F.lead(log_price, step).over(product_window))

    return (
        weekly_prices.withColumn("log_price", F.ln("price"))
        .select(
            "sk_produto",
            "price",
            F.row_number().over(product_window).alias("weeks_seen"),
            F.lead(week).over(product_window).isNull().alias("is_latest"),
            F.array(
                *(
                    F.lag(log_price, lag).over(product_window)
                    for lag in range(RECENT_WEEKS)
                )
            ).alias("recent"),
            F.array(*map(future_log_price, range(1, horizon + 1))).alias("outcomes"),
        )
        .filter(F.col("weeks_seen") >= RECENT_WEEKS)
        .withColumn("middle", F.sort_array("recent")[RECENT_WEEKS // 2])
    )


def _select_best_params(histories: DataFrame) -> SmoothingParams:
    samples = histories.withColumn("outcome", F.explode("outcomes"))
    errors = samples.agg(
        *(
            F.avg(F.abs(params.log_price() - F.col("outcome")))
            for params in SMOOTHING_GRID
        )
    ).first()
    return min(zip((round(error or 0, 12) for error in errors), SMOOTHING_GRID))[1]


def forecast_prices(
    facts: DataFrame, horizon: int = 4, min_weeks: int = 8, *, hold_out: bool = True
) -> Predictions:
    """Forecast ``horizon`` weekly median prices for each product with at least ``min_weeks`` weeks of history.

    With ``hold_out``, the table's last weeks are excluded from training, forecast, and scored against
    the baseline ``naive_price``, the last price before them. Otherwise the forecast covers future weeks.
    """
    if min_weeks < RECENT_WEEKS:
        raise ValueError(f"a forecast needs at least {RECENT_WEEKS} earlier weeks")
    prices = filter_valid_product_facts(facts).select(
        "sk_produto", week_start(DAY), PRICE
    )
    medians = compute_price_quantiles(
        prices, ["sk_produto", "week_start"], PRICE, {"price": 0.5}
    )
    weekly_prices, (last_week,) = run_in_parallel(
        facts.sparkSession,
        lambda: materialize(
            medians.select("sk_produto", "week_start", F.col("price").cast("double"))
        ),
        facts.agg(week_start(F.max(DAY))).first,
    )
    forecast_start = F.date_add(
        date_literal(last_week), 7 * (1 - horizon if hold_out else 1)
    )

    histories = materialize(
        _build_price_histories(
            weekly_prices.filter(F.col("week_start") < forecast_start), horizon
        )
    )
    best_params = _select_best_params(histories)
    log.info("fitted %s", best_params)
    forecasts = histories.filter(
        F.col("is_latest") & (F.col("weeks_seen") >= min_weeks)
    ).select(
        "sk_produto",
        F.explode(
            F.array(*(F.date_add(forecast_start, 7 * step) for step in range(horizon)))
        ).alias("week_start"),
        F.col("price").alias("naive_price"),
        F.exp(best_params.log_price()).alias("forecast_price"),
    )
    predictions = materialize(
        forecasts.join(
            weekly_prices.withColumnRenamed("price", "actual_price"),
            ["sk_produto", "week_start"],
            "left",
        ).select(
            "sk_produto", "week_start", "actual_price", "naive_price", "forecast_price"
        )
    )
    evaluation = evaluate(
        predictions.filter(F.col("actual_price").isNotNull()),
        "mean absolute log error of forecast prices",
        lambda predicted: F.avg(F.abs(F.ln(predicted / F.col("actual_price")))),
        F.col("forecast_price"),
        F.col("naive_price"),
    )
    return Predictions(predictions, evaluation)
