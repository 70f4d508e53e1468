"""Dry runs of the maintenance jobs. Each works on a scratch copy of the tables in ``data_dir``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gondola.maintenance.backfill import backfill
from gondola.maintenance.keys import merge_duplicates, repair_dates
from gondola.maintenance.products import identify_unknown_products, upsert_products
from gondola.maintenance.rollback import roll_back
from gondola.maintenance.stores import refresh_store_history
from gondola.maintenance.summary import MONTHLY_SUMMARY, build_summary, merge_delivery
from gondola.schemas import (
    CALENDAR,
    FACTS,
    PRODUCT,
    STAGED_CATALOGUE,
    STAGED_SURVEY,
    STORE,
)
from gondola.warehouse import Warehouse

FIRST_FAULTY_LOAD = datetime(2019, 5, 15)


def upsert_product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the catalogue into the product dimension, and return it with the action taken on each row."""
    source = Warehouse(spark, data_dir)
    return upsert_products(
        source.working_copy(PRODUCT.table), source.read(STAGED_CATALOGUE)
    )


def repair_unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve unknown product keys from resent visits, and return the outcome per store, date and price."""
    source = Warehouse(spark, data_dir)
    working_copy = source.working_copy(FACTS, PRODUCT.table, STORE.table)
    return identify_unknown_products(
        working_copy, source.read(STAGED_SURVEY), source.read(STAGED_CATALOGUE)
    )


def store_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each store's address, phone and legal name."""
    return refresh_store_history(
        Warehouse.empty(spark), Warehouse(spark, data_dir).read(STAGED_SURVEY)
    )


def merge_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate members by natural key, and return the mapping from removed keys to surviving keys."""
    return merge_duplicates(Warehouse(spark, data_dir).working_copy())


def repair_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add missing calendar dates, remap facts with an incorrect date key, and return the changes per date."""
    return repair_dates(Warehouse(spark, data_dir).working_copy(FACTS, CALENDAR.table))


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the facts by product and month, merge in the staged delivery, and return the summary."""
    source = Warehouse(spark, data_dir)
    working_copy = source.working_copy(FACTS, PRODUCT.table)
    build_summary(working_copy)
    merge_delivery(working_copy, source.read(STAGED_SURVEY))
    return working_copy.read(MONTHLY_SUMMARY)


def roll_back_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the first faulty load and all later ones, and return monthly counts with the new watermark."""
    return roll_back(Warehouse(spark, data_dir).working_copy(FACTS), FIRST_FAULTY_LOAD)
