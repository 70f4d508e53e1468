"""Data quality checks and audits for the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gondola.plans import members
from gondola.quality import constraints, deliveries, facts
from gondola.schemas import (
    FACTS,
    PRODUCT,
    STAGED_CATALOGUE,
    STAGED_SURVEY,
    STORE,
    SURVEY_FIELDS,
)
from gondola.warehouse import Warehouse


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate surrogate and natural keys in each dimension."""
    return constraints.find_duplicate_keys(Warehouse(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every required column."""
    return constraints.count_nulls(Warehouse(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the fact table with no matching dimension row."""
    return constraints.find_orphan_keys(Warehouse(spark, data_dir))


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the text values that exceed their column's declared width."""
    return constraints.count_length_violations(Warehouse(spark, data_dir))


def quarantine_bad_survey_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split staged rows into a typed table and a quarantine table, and return all validation errors."""
    staged = Warehouse(spark, data_dir).read(STAGED_SURVEY)
    target = Warehouse.empty(spark)
    return deliveries.split_by_validity(
        staged, target.table("typed_delivery"), target.quarantine("typed_delivery")
    )


def future_dated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged survey dates later than their arrival date, which would advance the watermark past valid prices."""
    return deliveries.find_future_dates(Warehouse(spark, data_dir).read(STAGED_SURVEY))


def ignored_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged changes to existing members' names, addresses and other attributes that will not be loaded."""
    warehouse = Warehouse(spark, data_dir)
    candidate_sets = [
        *members.extract_member_candidates(warehouse.read(STAGED_SURVEY)),
        members.products(warehouse.read(STAGED_CATALOGUE)),
    ]
    return deliveries.find_ignored_changes(warehouse, candidate_sets)


def catalogue_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalogue rows that reuse the product code of an earlier row."""
    return deliveries.find_code_collisions(
        Warehouse(spark, data_dir).read(STAGED_CATALOGUE)
    )


def unmatched_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find surveyed product codes that would load as the unknown product."""
    read = Warehouse(spark, data_dir).read
    return deliveries.find_unknown_product_codes(
        read(STAGED_SURVEY), read(STAGED_CATALOGUE), read(PRODUCT.table)
    )


def lookup_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fan-out from joining facts to every spelling variant of their dimension members."""
    warehouse = Warehouse(spark, data_dir)
    return deliveries.compute_lookup_fanout(warehouse.read(STAGED_SURVEY), warehouse)


def frequent_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product codes that account for at least 1% of the delivery, to identify data skew."""
    frequent = deliveries.find_frequent_products(
        Warehouse(spark, data_dir).read(STAGED_SURVEY)
    )
    return frequent.withColumnRenamed("staged_rows", "approx_rows")


def repeated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products priced more than once in the same store on the same day."""
    return facts.find_duplicate_prices(Warehouse(spark, data_dir).read(FACTS))


def load_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, date range and unknown key counts of each past load."""
    return facts.summarise_load_history(Warehouse(spark, data_dir).read(FACTS))


def audit_sample_by_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample twenty daily prices per chain for supervisors to verify."""
    read = Warehouse(spark, data_dir).read
    return facts.draw_audit_sample(read(FACTS), read(STORE.table))
