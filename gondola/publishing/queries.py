"""Publishing jobs that read the tables in ``data_dir`` and write to the shared scratch directory."""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gondola.functions.predicates import all_except
from gondola.publishing.declared import load_declared_tables
from gondola.publishing.extracts import (
    export_prices,
    refresh_product_panels,
    refresh_snapshot,
)
from gondola.publishing.periods import ReportFilters, publish_period
from gondola.reports.queries import DRINKS, NEIGHBOURHOODS, PRODUCT, STORES
from gondola.sources.database import Database
from gondola.sources.scratch import new_scratch_path
from gondola.warehouse import Warehouse

REPORTED_MONTH = (date(2018, 7, 1), date(2018, 7, 31))


def refresh_wide_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a denormalised snapshot of the facts joined to all six dimensions."""
    return refresh_snapshot(Warehouse(spark, data_dir).working_copy())


def publish_product_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the chain and daily panels for every product."""
    return refresh_product_panels(Warehouse(spark, data_dir).working_copy())


def export_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest price per product and store as delimited files, and return the exported rows."""
    return export_prices(
        Warehouse(spark, data_dir), new_scratch_path(spark, "price-list")
    ).read()


def load_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the declared tables into a new catalog database, and count rows that pass and fail their constraints."""
    return load_declared_tables(
        Warehouse(spark, data_dir).working_copy(), f"design_{uuid4().hex}"
    )


def publish_period_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the six reports of both dashboards for one month."""
    filters = ReportFilters(
        PRODUCT,
        category_products=all_except(PRODUCT),
        stores=STORES,
        neighbourhood_categories=DRINKS,
        neighbourhoods=NEIGHBOURHOODS,
    )
    return publish_period(
        Warehouse(spark, data_dir).working_copy(), *REPORTED_MONTH, filters
    )
