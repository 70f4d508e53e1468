"""Run the matching jobs with their default parameters on the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gondola.matching.products import group_equivalent_products, find_similar_names
from gondola.matching.stores import resolve_store_identities
from gondola.schemas import FACTS, PRODUCT, STAGED_CATALOGUE, STORE
from gondola.warehouse import Warehouse


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate duplicates: pairs of products with near-identical descriptions."""
    return find_similar_names(Warehouse(spark, data_dir).read(PRODUCT.table))


def match_equivalent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product code with its equivalence group, its median price and the group's lowest median price."""
    read = Warehouse(spark, data_dir).read
    return group_equivalent_products(
        read(PRODUCT.table), read(STAGED_CATALOGUE), read(FACTS)
    )


def store_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store with its group of records linked by shared codes, phone numbers or addresses."""
    return resolve_store_identities(Warehouse(spark, data_dir).read(STORE.table))
