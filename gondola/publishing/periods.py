"""Publish the six reports of both dashboards for one period as a single table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.concurrency import run_in_parallel
from gondola.functions.predicates import ALL, Selection
from gondola.reports import prices, variety
from gondola.sources.scratch import scratch_scope
from gondola.warehouse import Warehouse

_COMMON_COLUMN_TYPES = {
    "member": "string",
    "detail": "string",
    "cd_bairro": "long",
    "value": "double",
    "observations": "long",
    "position": "long",
    "average_line": "double",
    "is_lowest": "boolean",
    "is_highest": "boolean",
}
# The source columns of each report that map to member, detail and value.
_REPORT_COLUMN_MAPPINGS = {
    "avg_price_by_category": ("ds_categoria", None, "avg_price"),
    "packaging_usage": ("ds_embalagem", "ds_embalagem_sigla", "products"),
    "product_variety_by_company": ("ds_razao_social", None, "products"),
    "avg_price_by_neighbourhood_category": ("ds_bairro", "ds_categoria", "avg_price"),
    "price_extreme_by_chain": ("ds_rede", "ds_produto", "price"),
    "daily_price_series": ("day_of_month", "ds_produto", "avg_price"),
}


@dataclass(frozen=True)
class ReportFilters:
    """The ``product`` for the chain and daily reports, and the filters for the other four reports."""

    product: str
    extreme: prices.Extreme = prices.Extreme.HIGHEST
    categories: Selection = ALL
    category_products: Selection = ALL
    packaging_categories: Selection = ALL
    stores: Selection = ALL
    neighbourhood_categories: Selection = ALL
    neighbourhoods: Selection = ALL


def _to_common_schema(name: str, report: DataFrame) -> DataFrame:
    renames = {
        source: target
        for target, source in zip(
            ("member", "detail", "value"), _REPORT_COLUMN_MAPPINGS[name]
        )
        if source
    }
    report = report.withColumnsRenamed(renames)
    report = report.withColumns(
        {
            column: F.lit(None)
            for column in _COMMON_COLUMN_TYPES
            if column not in report.columns
        }
    )
    return report.select(
        F.lit(name).alias("report"),
        *(F.col(column).cast(dtype) for column, dtype in _COMMON_COLUMN_TYPES.items()),
    )


def publish_period(
    warehouse: Warehouse, start_date: date, end_date: date, filters: ReportFilters
) -> DataFrame:
    """Overwrite and return the period's reports, all built from the same snapshot of the star schema."""
    with scratch_scope(warehouse.spark):
        snapshot = warehouse.working_copy().during(start_date, end_date)
        reports = run_in_parallel(
            warehouse.spark,
            lambda: prices.mean_by_category(
                snapshot, filters.categories, filters.category_products
            ),
            lambda: variety.count_products_by_packaging(
                snapshot, filters.packaging_categories
            ),
            lambda: variety.count_products_by_company(snapshot, filters.stores),
            lambda: prices.mean_by_neighbourhood_and_category(
                snapshot, filters.neighbourhood_categories, filters.neighbourhoods
            ),
            lambda: prices.extreme_by_chain(snapshot, filters.product, filters.extreme),
            lambda: prices.daily_series(snapshot, filters.product),
        )
        table = warehouse.table(f"period_reports/{start_date}_{end_date}")
        return table.replace(
            reduce(
                DataFrame.union,
                map(_to_common_schema, _REPORT_COLUMN_MAPPINGS, reports),
            )
        ).read()
