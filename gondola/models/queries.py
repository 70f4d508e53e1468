"""Queries that fit each model to the warehouse in ``data_dir`` with default parameters. Test scores are logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gondola.models.categories import CATEGORY_MODEL, train_and_test
from gondola.models.forecast import forecast_prices
from gondola.models.imputation import impute_prices
from gondola.models.stores import estimate_price_levels, segment_stores_by_price
from gondola.schemas import FACTS, PRODUCT
from gondola.warehouse import Warehouse


def store_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's price level, controlling for product mix."""
    return estimate_price_levels(Warehouse(spark, data_dir).read(FACTS))


def store_price_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by their relative prices per category."""
    read = Warehouse(spark, data_dir).read
    return segment_stores_by_price(read(FACTS), read(PRODUCT.table))


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its description. The model is stored in a scratch warehouse."""
    products = Warehouse(spark, data_dir).read(PRODUCT.table)
    return train_and_test(products, Warehouse.empty(spark).table(CATEGORY_MODEL)).rows


def impute_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices, along with held-out prices for evaluation."""
    return impute_prices(Warehouse(spark, data_dir).read(FACTS)).rows


def forecast_product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's forecast, actual and naive baseline prices for the last four weeks."""
    return forecast_prices(Warehouse(spark, data_dir).read(FACTS)).rows
