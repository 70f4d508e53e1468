"""Assemble the reports into two dashboards with shared filters."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gondola.functions.predicates import ALL, Selection
from gondola.reports import prices, variety
from gondola.warehouse import Warehouse


def build_market_dashboard(
    warehouse: Warehouse,
    categories: Selection = ALL,
    neighbourhoods: Selection = ALL,
    stores: Selection = ALL,
    products: Selection = ALL,
) -> dict[str, DataFrame]:
    """Build the market-wide price and variety reports. Each filter applies only to the reports that support it."""
    return {
        "categories": prices.mean_by_category(warehouse, categories, products),
        "neighbourhoods": prices.mean_by_neighbourhood_and_category(
            warehouse, categories, neighbourhoods
        ),
        "extreme_neighbourhoods": prices.extreme_neighbourhoods(warehouse, categories),
        "packaging": variety.count_products_by_packaging(warehouse, categories),
        "companies": variety.count_products_by_company(warehouse, stores).orderBy(
            "position"
        ),
    }


def build_product_dashboard(
    warehouse: Warehouse,
    product: str,
    mode: prices.Extreme = prices.Extreme.HIGHEST,
    *,
    full_dates: bool = False,
) -> dict[str, DataFrame]:
    """Build the per-chain and daily price reports for one product."""
    day_column = "dt_referencia" if full_dates else "day_of_month"
    return {
        "chains": prices.extreme_by_chain(warehouse, product, mode).orderBy("position"),
        "days": prices.daily_series(warehouse, product, full_dates=full_dates).orderBy(
            day_column
        ),
    }
