"""Item-level price history: price spells, temporary discounts and month-end prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gondola.analytics.items import (
    ITEM_KEY,
    aggregate_daily_prices,
    last_survey_day,
    latest_prices,
)
from gondola.functions.dates import month_start
from gondola.functions.money import decimal_literal
from gondola.schemas import DAY


def _item_date_window() -> WindowSpec:
    return Window.partitionBy(*ITEM_KEY).orderBy(DAY)


def find_price_spells(facts: DataFrame) -> DataFrame:
    """Find each item's runs of consecutive equal daily prices. Unobserved days do not break a run."""
    price = F.col("price")
    previous_price = F.col("previous")
    price_changed = ~price.eqNullSafe(previous_price)
    return (
        aggregate_daily_prices(facts)
        .withColumn("previous", F.lag(price).over(_item_date_window()))
        .withColumn("spell", F.sum(price_changed.cast("int")).over(_item_date_window()))
        .groupBy(*ITEM_KEY, "spell")
        .agg(
            F.min(DAY).alias("first_date"),
            F.max(DAY).alias("last_date"),
            F.count("*").alias("observed_days"),
            F.min(price).alias("price"),
            F.min(F.when(price_changed, previous_price)).alias("previous_price"),
        )
        .drop("spell")
    )


def find_temporary_discounts(
    facts: DataFrame, max_price_ratio: float = 0.9, max_span_days: int = 60
) -> DataFrame:
    """Find single-visit discounts: daily prices at most ``max_price_ratio`` times both the previous and next price.

    Those two observations must be at most ``max_span_days`` apart, to exclude seasonal price drops.
    """
    price = F.col("price")
    price_before = F.col("price_before")
    price_after = F.col("price_after")
    item_window = _item_date_window()
    with_adjacent_prices = aggregate_daily_prices(facts).select(
        "*",
        F.lag(price).over(item_window).alias("price_before"),
        F.lead(price).over(item_window).alias("price_after"),
        F.datediff(F.lead(DAY).over(item_window), F.lag(DAY).over(item_window)).alias(
            "span"
        ),
    )
    is_discount = price <= decimal_literal(max_price_ratio) * F.least(
        price_before, price_after
    )
    discounts = with_adjacent_prices.filter(
        is_discount & (F.col("span") <= max_span_days)
    )
    return discounts.drop("span").withColumn(
        "discount", 1 - price.cast("double") / price_before.cast("double")
    )


def compute_month_end_prices(facts: DataFrame, max_age_days: int = 60) -> DataFrame:
    """Compute each item's price as of every month end, through the month of the latest fact.

    A month's last price is forward-filled until the next observation, for at most ``max_age_days``.
    Each price is exploded into the month ends it covers, which avoids a calendar join.
    """
    day, month_end = F.col(DAY), F.col("month_end")
    valid_until = F.least(
        F.date_add(day, max_age_days),
        F.date_sub(F.lead(day).over(_item_date_window()), 1),
        F.last_day(last_survey_day(facts)),
    )
    months_ahead = F.explode(F.lit(list(range(max_age_days // 28 + 1))))
    return (
        latest_prices(facts, month_start(DAY))
        .withColumn("until", valid_until)
        .withColumn("ahead", months_ahead)
        .withColumn("month_end", F.last_day(F.add_months("month_start", "ahead")))
        .filter(month_end <= F.col("until"))
        .select(
            *ITEM_KEY,
            month_end,
            "price",
            day.alias("observed_on"),
            F.datediff(month_end, day).alias("age_days"),
        )
    )
