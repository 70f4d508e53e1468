"""Monthly price summary per product, updated incrementally with each delivery."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.functions.dates import date_literal, month_start
from gondola.operators.joins import join_lookups
from gondola.plans.facts import date_mark, key_map
from gondola.plans.validation import get_loadable_rows
from gondola.schemas import (
    DATE,
    DAY,
    FACTS,
    LONG,
    MONEY,
    MONEY_SUM,
    PRICE,
    PRODUCT,
    UNKNOWN_KEY,
    struct,
)
from gondola.sources.scratch import materialize, scratch_scope
from gondola.sources.table import Table
from gondola.warehouse import Warehouse

MONTHLY_SUMMARY = "monthly_summary"
SUMMARY_SCHEMA = struct(
    sk_produto=LONG,
    month_start=DATE,
    observations=LONG,
    price_sum=MONEY_SUM,
    min_price=MONEY,
    max_price=MONEY,
)


def _get_summary_table(warehouse: Warehouse) -> Table:
    return warehouse.table(MONTHLY_SUMMARY, SUMMARY_SCHEMA, month_of="month_start")


def _aggregate_monthly_prices(prices: DataFrame, product_col: str) -> DataFrame:
    return prices.groupBy(product_col, month_start(DAY)).agg(
        F.count(PRICE).alias("observations"),
        F.sum(PRICE).alias("price_sum"),
        F.min(PRICE).alias("min_price"),
        F.max(PRICE).alias("max_price"),
        F.max(DAY).alias("last_date"),
    )


def _merge_summaries(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    return (
        existing.unionByName(incoming)
        .groupBy(PRODUCT.key, "month_start")
        .agg(
            F.sum("observations").alias("observations"),
            F.sum("price_sum").alias("price_sum"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )
    )


def build_summary(warehouse: Warehouse) -> None:
    """Build the summary from all stored facts. Run once initially, and again after a backfill or product key repair."""
    priced = warehouse.read(FACTS).filter(F.col(PRICE).isNotNull())
    _get_summary_table(warehouse).replace(
        _aggregate_monthly_prices(priced, PRODUCT.key),
        {"mark": date_mark(warehouse).isoformat()},
    )


def merge_delivery(warehouse: Warehouse, staged: DataFrame) -> None:
    """Merge a delivery's loadable prices into the summary, rewriting only the affected months.

    The summary has its own watermark, committed together with its rows. This makes the merge
    idempotent, and it can run either before or after the fact load.
    """
    table = _get_summary_table(warehouse)
    if not table.exists():
        raise FileNotFoundError(
            f"there is no summary at {table.location}; run build_summary first"
        )
    watermark = date_literal(date.fromisoformat(table.manifest().notes["mark"]))
    with scratch_scope(warehouse.spark):
        stats_by_code = materialize(
            _aggregate_monthly_prices(
                get_loadable_rows(staged, F.col(DAY) > watermark), "cd_produto"
            )
        )
        months, new_watermark = stats_by_code.agg(
            F.collect_set("month_start"), F.max("last_date")
        ).first()
        if not months:
            return
        priced = stats_by_code.filter(F.col("observations") > 0)
        keyed = join_lookups(priced, [key_map(PRODUCT, warehouse.read(PRODUCT.table))])
        incoming = keyed.fillna(UNKNOWN_KEY, [PRODUCT.key]).select(
            *SUMMARY_SCHEMA.names
        )
        table.rewrite_months(
            months,
            lambda existing: _merge_summaries(existing, incoming),
            {"mark": new_watermark.isoformat()},
        )
