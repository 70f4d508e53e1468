"""Repair foreign keys in the fact table. Only the months that contain affected facts are rewritten."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.concurrency import run_in_parallel
from gondola.functions.dates import month_start
from gondola.operators.joins import Lookup, join_lookup, join_lookups
from gondola.operators.selection import collect_distinct_months
from gondola.plans.dimensions import insert_members
from gondola.plans.facts import key_map
from gondola.plans.members import build_calendar_for_days
from gondola.schemas import (
    CALENDAR,
    DAY,
    FACTS,
    NEIGHBOURHOOD,
    PACKAGING,
    STORE,
    UNIT,
    Dimension,
)
from gondola.sources.scratch import materialize
from gondola.warehouse import Warehouse

MERGED_KEYS = "merged_keys"


def _find_duplicate_members(dimension: Dimension, dimension_df: DataFrame) -> DataFrame:
    natural_key = list(dimension.natural_key.values())
    members = dimension_df.filter(F.col(dimension.key) > 0).select(
        *natural_key, F.col(dimension.key).alias("old_key")
    )
    survivors = members.groupBy(*natural_key).agg(
        F.min("old_key").alias("new_key"), F.count("*").alias("spellings")
    )
    return (
        join_lookup(members, survivors.filter(F.col("spellings") > 1), natural_key)
        .filter(F.col("old_key") != F.col("new_key"))
        .select(F.lit(dimension.table).alias("table_name"), "old_key", "new_key")
    )


def _get_key_mapping(mapping: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one dimension's mapping, with old keys aliased to its key column and new keys to its table name."""
    dimension_mapping = mapping.filter(F.col("table_name") == dimension.table)
    return dimension_mapping.select(
        F.col("old_key").alias(dimension.key), F.col("new_key").alias(dimension.table)
    )


def _count_facts_to_remap(
    facts: DataFrame, mapping: DataFrame, dimension: Dimension
) -> DataFrame:
    affected = join_lookup(
        facts.select(dimension.key, DAY),
        _get_key_mapping(mapping, dimension),
        dimension.key,
    )
    counts = affected.groupBy(
        F.col(dimension.key).alias("old_key"), month_start(DAY)
    ).count()
    return counts.withColumn("table_name", F.lit(dimension.table))


def _remap_foreign_keys(
    facts: DataFrame, mapping: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    lookups = [
        Lookup(_get_key_mapping(mapping, dimension), [dimension.key], "left")
        for dimension in dimensions
    ]
    remapped_keys = {
        dimension.key: F.coalesce(dimension.table, dimension.key)
        for dimension in dimensions
    }
    return join_lookups(facts, lookups).withColumns(remapped_keys)


def merge_duplicates(
    warehouse: Warehouse,
    dimensions: Sequence[Dimension] = (NEIGHBOURHOOD, PACKAGING, STORE, UNIT),
) -> DataFrame:
    """Deduplicate dimension members by natural key, keeping the lowest surrogate key and remapping facts to it.

    The key mapping is persisted first, then the facts are remapped, and the duplicates are deleted last.
    This order never orphans a fact, and lets the next run complete an interrupted one. Returns one row
    per removed member, with the number of facts remapped.
    """
    spark = warehouse.spark
    fact_table = warehouse.table(FACTS)
    duplicates = (
        _find_duplicate_members(dimension, warehouse.read(dimension.table))
        for dimension in dimensions
    )
    mapping = materialize(reduce(DataFrame.union, duplicates))
    affected_tables = {
        row.table_name for row in mapping.select("table_name").distinct().collect()
    }
    dimensions = [
        dimension for dimension in dimensions if dimension.table in affected_tables
    ]
    if not dimensions:
        return mapping.withColumn("facts_moved", F.lit(0).cast("long"))

    def remove_members(dimension: Dimension) -> None:
        table = warehouse.table(dimension.table)
        table.replace(
            table.read().join(
                _get_key_mapping(mapping, dimension), dimension.key, "left_anti"
            )
        )

    audit_table = warehouse.table(MERGED_KEYS, mapping.schema)
    counts = reduce(
        DataFrame.union,
        (
            _count_facts_to_remap(fact_table.read(), mapping, dimension)
            for dimension in dimensions
        ),
    )
    counts, _ = run_in_parallel(
        spark,
        partial(materialize, counts),
        partial(
            audit_table.append, mapping.subtract(audit_table.read(missing_ok=True))
        ),
    )
    if months := collect_distinct_months(counts, "month_start"):
        fact_table.rewrite_months(
            months, lambda facts: _remap_foreign_keys(facts, mapping, dimensions)
        )
    run_in_parallel(
        spark, *(partial(remove_members, dimension) for dimension in dimensions)
    )
    totals = counts.groupBy("table_name", "old_key").agg(
        F.sum("count").alias("facts_moved")
    )
    return mapping.join(totals, ["table_name", "old_key"], "left").fillna(
        0, ["facts_moved"]
    )


def repair_dates(warehouse: Warehouse) -> DataFrame:
    """Add missing survey dates to the calendar, and remap facts whose date key is unknown, dangling or incorrect.

    Returns one row per date and old key, with the new key and whether the date was inserted.
    """
    fact_table = warehouse.table(FACTS)
    counts = (
        fact_table.read()
        .groupBy(DAY, F.col(CALENDAR.key).alias("old_key"))
        .agg(F.count("*").alias("facts"))
    )
    counts = materialize(counts)
    survey_dates = build_calendar_for_days(counts.select(DAY).distinct())
    inserted_dates = insert_members(
        warehouse, CALENDAR, survey_dates, ignore_reserved=True
    ).new_members()
    date_keys = key_map(CALENDAR, warehouse.read(CALENDAR.table)).table

    repairs = materialize(
        counts.join(date_keys, DAY)
        .filter(F.col("old_key") != F.col(CALENDAR.key))
        .join(
            inserted_dates.select(CALENDAR.key, "dt_referencia"), CALENDAR.key, "left"
        )
        .select(
            DAY,
            "old_key",
            F.col(CALENDAR.key).alias("new_key"),
            F.col("dt_referencia").isNotNull().alias("day_added"),
            "facts",
        )
    )
    if months := collect_distinct_months(repairs, DAY):
        fact_table.rewrite_months(
            months,
            lambda facts: join_lookup(facts.drop(CALENDAR.key), date_keys, DAY, "left"),
        )
    return repairs
