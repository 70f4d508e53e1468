"""Analytics queries that run with default parameters against the warehouse in ``data_dir``."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola.analytics import (
    comparison,
    coverage,
    distribution,
    history,
    sketches,
    trends,
)
from gondola.schemas import (
    CALENDAR,
    FACTS,
    NEIGHBOURHOOD,
    PRODUCT,
    STORE,
    UNIT,
    Dimension,
)
from gondola.warehouse import Warehouse

MAX_PRICE_AGE_DAYS = 30
# The columns of the wide snapshot that dashboards filter or group by.
PROFILED_COLUMNS = (
    "dt_pesquisa",
    "vl_preco_pesquisado",
    "cd_produto",
    "ds_produto",
    "ds_categoria",
    "cd_estabelecimento",
    "ds_rede",
    "ds_razao_social",
    "cd_bairro",
    "ds_embalagem",
    "ds_unidade_medida",
)


def _read_star_tables(
    spark: SparkSession, data_dir: str, *dimensions: Dimension
) -> list[DataFrame]:
    """Read the fact table, followed by the given dimension tables."""
    warehouse = Warehouse(spark, data_dir)
    return [
        warehouse.read(FACTS),
        *(warehouse.read(dimension.table) for dimension in dimensions),
    ]


def basket_cost_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores each month by the cost of a basket of five common products."""
    return comparison.compute_basket_costs(*_read_star_tables(spark, data_dir))


def chain_price_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chain's price level relative to the market for the same products and months."""
    return comparison.compute_chain_price_levels(
        *_read_star_tables(spark, data_dir, STORE)
    )


def local_chain_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare chains pairwise on the same products in the neighbourhoods where they compete."""
    return comparison.compare_competing_chains(
        *_read_star_tables(spark, data_dir, STORE, NEIGHBOURHOOD)
    )


def unit_price_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's price per kilogram or litre and its ratio to the category median."""
    return comparison.compute_unit_prices(
        *_read_star_tables(spark, data_dir, PRODUCT, UNIT)
    )


def price_rollup_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up mean prices by category, city and neighbourhood, including a grand total."""
    return comparison.rollup_prices_by_location(
        *_read_star_tables(spark, data_dir, NEIGHBOURHOOD, PRODUCT)
    )


def product_price_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and exact quartiles of prices per product and month."""
    return distribution.compute_monthly_dispersion(*_read_star_tables(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that differ from the product's monthly median by more than a factor of three."""
    return distribution.find_outliers(*_read_star_tables(spark, data_dir))


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a product's price was unchanged at a store."""
    return history.find_price_spells(*_read_star_tables(spark, data_dir))


def temporary_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that drop by at least 10% for one visit and then recover."""
    return history.find_temporary_discounts(*_read_star_tables(spark, data_dir))


def month_end_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price per store and product as of every month end."""
    return history.compute_month_end_prices(*_read_star_tables(spark, data_dir))


def moving_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's daily mean price and four-week moving average."""
    return trends.compute_moving_average(*_read_star_tables(spark, data_dir))


def product_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price growth rate."""
    return trends.fit_price_trends(*_read_star_tables(spark, data_dir))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inflation per category as a monthly chained index."""
    return trends.compute_category_index(*_read_star_tables(spark, data_dir, PRODUCT))


def season_weekday_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's relative price level by season and by weekday."""
    return trends.compute_calendar_profile(
        *_read_star_tables(spark, data_dir, CALENDAR, PRODUCT)
    )


def assortment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products each store retains, adds and drops month over month."""
    return coverage.compute_assortment_changes(*_read_star_tables(spark, data_dir))


def survey_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 30 days in which a store was not visited."""
    return coverage.find_visit_gaps(*_read_star_tables(spark, data_dir, STORE))


def approx_snapshot_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for the main columns of the star join."""
    return sketches.estimate_star_cardinalities(
        Warehouse(spark, data_dir), PROFILED_COLUMNS
    )


def approx_variety_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products per company and quarter using only the stored monthly sketches."""
    monthly_sketches = sketches.refresh_variety_sketches(
        Warehouse(spark, data_dir).working_copy(FACTS, STORE.table)
    )
    return sketches.estimate_variety_from_sketches(
        monthly_sketches, F.trunc("month_start", "quarter").alias("quarter_start")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th price percentiles per category and month."""
    return sketches.estimate_category_quantiles(
        *_read_star_tables(spark, data_dir, PRODUCT)
    )
