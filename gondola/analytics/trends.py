"""Price trends over time. Facts are pre-aggregated by period before any window function is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gondola.analytics.items import (
    ITEM_KEY,
    filter_valid_item_facts,
    log_price_aggregates,
    filter_valid_product_facts,
)
from gondola.functions.dates import month_start
from gondola.functions.money import mean_from_total, mean_price
from gondola.functions.predicates import all_positive
from gondola.operators.joins import join_lookup
from gondola.schemas import DAY, PRICE


def compute_moving_average(facts: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute each product's mean price per survey date and over the ``window_days`` calendar days ending on it.

    The moving average weights each day by its number of observations.
    """
    trailing_window = (
        Window.partitionBy("sk_produto")
        .orderBy(F.unix_date(DAY))
        .rangeBetween(1 - window_days, 0)
    )
    daily_totals = (
        filter_valid_product_facts(facts)
        .groupBy("sk_produto", DAY)
        .agg(F.count("*").alias("n"), F.sum(PRICE).alias("total"))
    )
    return daily_totals.select(
        "sk_produto",
        DAY,
        F.col("n").alias("observations"),
        mean_from_total(F.col("total"), F.col("n")).alias("avg_price"),
        F.sum("n").over(trailing_window).alias("moving_observations"),
        mean_from_total(
            F.sum("total").over(trailing_window), F.sum("n").over(trailing_window)
        ).alias("moving_avg_price"),
    )


def fit_price_trends(facts: DataFrame, min_days: int = 10) -> DataFrame:
    """Fit a least-squares regression of log price on time for each product observed on at least ``min_days`` days.

    ``monthly_factor`` is the 30-day growth factor (1 if flat), and ``trend_price`` is the fitted price
    on the product's last observed date. Time is measured from that date to keep the sums well conditioned.
    """
    n = F.col("n")
    log_sum = F.col("logs")
    x = F.col("x")
    daily_totals = (
        filter_valid_product_facts(facts)
        .groupBy("sk_produto", DAY)
        .agg(*log_price_aggregates())
        .withColumn(
            "x",
            F.datediff(DAY, F.max(DAY).over(Window.partitionBy("sk_produto"))).cast(
                "double"
            ),
        )
    )
    mean_x = F.sum(n * x) / F.sum(n)
    mean_log = F.sum(log_sum) / F.sum(n)
    slope = F.try_divide(
        F.sum(x * log_sum) - mean_x * F.sum(log_sum),
        F.sum(n * x * x) - mean_x * F.sum(n * x),
    )
    fitted = daily_totals.groupBy("sk_produto").agg(
        F.count("*").alias("days"),
        F.sum(n).alias("observations"),
        F.max(DAY).alias("last_date"),
        F.exp(30 * slope).alias("monthly_factor"),
        F.exp(mean_log - slope * mean_x).alias("trend_price"),
    )
    return fitted.filter(F.col("days") >= min_days).drop("days")


def compute_category_index(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute a monthly chained price index per category, starting at 100.

    Each link is the geometric mean of the price ratios of the items priced in both months (a Jevons
    index), so stores and products entering or leaving the sample do not affect it.
    """
    item_window = Window.partitionBy(*ITEM_KEY).orderBy("month_start")
    has_previous_month = F.lag("month_start").over(item_window) == F.add_months(
        "month_start", -1
    )
    log_change = F.when(
        has_previous_month, F.ln(F.col("mean") / F.lag("mean").over(item_window))
    )
    item_changes = (
        filter_valid_item_facts(facts)
        .groupBy(*ITEM_KEY, month_start(DAY))
        .agg(mean_price(PRICE).alias("mean"))
        .select("sk_produto", "month_start", log_change.alias("change"))
    )
    monthly_links = (
        join_lookup(
            item_changes, products.select("sk_produto", "ds_categoria"), "sk_produto"
        )
        .groupBy("ds_categoria", "month_start")
        .agg(F.count("change").alias("matched_items"), F.avg("change").alias("link"))
    )
    log_index = F.sum(F.coalesce("link", F.lit(0))).over(
        Window.partitionBy("ds_categoria").orderBy("month_start")
    )
    return monthly_links.withColumns(
        {"monthly_ratio": F.exp("link"), "price_index": 100 * F.exp(log_index)}
    ).drop("link")


def compute_calendar_profile(
    facts: DataFrame, calendar: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each category's relative price by season and by weekday, normalizing each product's mean price to 1."""
    periods = {"season": "ds_estacao", "weekday": "ds_dia_da_semana"}
    period_columns = (F.col(name).alias(kind) for kind, name in periods.items())
    date_lookup = calendar.filter(all_positive("sk_data")).select(
        "sk_data", *period_columns
    )
    product_window = Window.partitionBy("sk_produto")
    product_mean = mean_from_total(
        F.sum("total").over(product_window), F.sum("n").over(product_window)
    )
    period_totals = (
        join_lookup(
            filter_valid_product_facts(facts).select("sk_produto", "sk_data", PRICE),
            date_lookup,
            "sk_data",
        )
        .groupBy("sk_produto", *periods)
        .agg(F.count("*").alias("n"), F.sum(PRICE).alias("total"))
        .withColumn("relative_total", F.col("total") / product_mean)
    )
    return (
        period_totals.join(products.select("sk_produto", "ds_categoria"), "sk_produto")
        .unpivot(
            ["ds_categoria", "n", "relative_total"],
            list(periods),
            "period_kind",
            "period_name",
        )
        .groupBy("ds_categoria", "period_kind", "period_name")
        .agg(
            F.sum("n").alias("observations"),
            (F.sum("relative_total") / F.sum("n")).alias("relative_price"),
        )
    )
