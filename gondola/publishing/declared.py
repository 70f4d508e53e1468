"""Publish the declared schema as catalog tables, loading only the rows that satisfy its constraints.

The declared schema has five dimensions and the fact table, with no calendar dimension or load timestamp.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola.concurrency import run_in_parallel
from gondola.functions.predicates import any_of
from gondola.operators.joins import Lookup, join_lookups
from gondola.quality.constraints import (
    OPTIONAL_COLUMNS,
    REQUIRED_COLUMNS,
    COLUMN_WIDTHS,
)
from gondola.schemas import DIMENSIONS, FACTS, LONG, STAR_SCHEMAS, TEXT, struct
from gondola.sources import files
from gondola.sources.literals import create_literal_df
from gondola.sources.scratch import scratch_scope
from gondola.sources.table import Table
from gondola.warehouse import Warehouse

DECLARED_TABLES = tuple(REQUIRED_COLUMNS)


def _get_declared_columns(table: str) -> list[str]:
    return [
        name
        for name in STAR_SCHEMAS[table].names
        if table != FACTS or name not in OPTIONAL_COLUMNS[FACTS]
    ]


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _location_clause(spark: SparkSession, path: str) -> str:
    return (
        "LOCATION '"
        + files.resolve_uri(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )


def _column_type(table: str, column: str) -> str:
    width = COLUMN_WIDTHS.get(table, {}).get(column)
    return (
        f"VARCHAR({width})"
        if width
        else STAR_SCHEMAS[table][column].dataType.simpleString()
    )


def _register_table(database: str, name: str, table: Table) -> None:
    """Set the catalog table's location to the current data directory, creating the table if it does not exist."""
    spark = table.spark
    qualified_name = _quote_identifier(database, name)
    (folder,) = table.folders() or [files.make_folder(spark, f"{table.location}/empty")]
    if spark.catalog.tableExists(qualified_name):
        spark.sql(f"ALTER TABLE {qualified_name} SET {_location_clause(spark, folder)}")
    else:
        column_defs = ", ".join(
            f"{column} {_column_type(name, column)}"
            for column in _get_declared_columns(name)
        )
        spark.sql(
            f"CREATE TABLE {qualified_name} ({column_defs}) USING parquet {_location_clause(spark, folder)}"
        )


def _column_constraints(table: str) -> dict[str, Column]:
    """Map the name of each not-null and length constraint to its violation condition."""
    null_checks = {
        f"{name} not null": F.col(name).isNull() for name in REQUIRED_COLUMNS[table]
    }
    length_checks = {
        f"{name} at most {width} characters": F.col(name).isNotNull()
        & (F.length(name) > width)
        for name, width in COLUMN_WIDTHS.get(table, {}).items()
    }
    return null_checks | length_checks


def load_declared_tables(warehouse: Warehouse, database: str) -> DataFrame:
    """Load the declared tables into the catalog ``database`` and return accepted and rejected row counts.

    Values are never truncated or defaulted. Invalid rows are quarantined with the names of all violated
    constraints, as are facts that reference a rejected dimension member. Data files are stored in the
    warehouse, in a directory named after the database.
    """
    spark = warehouse.spark
    facts = warehouse.read(FACTS)
    db_location = _location_clause(spark, f"{warehouse.location}/{database}")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} {db_location}"
    )

    def load_table(
        name: str, df: DataFrame, violation_conditions: dict[str, Column]
    ) -> tuple[str, int, int]:
        target_table = warehouse.table(f"{database}/{name}")
        quarantine_table = warehouse.quarantine(f"{database}/{name}")
        has_violation = any_of(violation_conditions.values())
        violations = F.array_compact(
            F.array(
                *(
                    F.when(condition, rule)
                    for rule, condition in violation_conditions.items()
                )
            )
        )
        accepted, rejected = run_in_parallel(
            spark,
            lambda: target_table.replace(
                df.filter(~has_violation).select(*_get_declared_columns(name))
            ),
            lambda: quarantine_table.replace(
                df.filter(has_violation).select(
                    *STAR_SCHEMAS[name].names, violations.alias("broken")
                )
            ),
        )
        _register_table(database, name, target_table)
        return name, accepted.count, rejected.count

    dimensions = [
        dimension for dimension in DIMENSIONS if dimension.table in DECLARED_TABLES
    ]
    counts = run_in_parallel(
        spark,
        *(
            partial(
                load_table,
                dimension.table,
                warehouse.read(dimension.table),
                _column_constraints(dimension.table),
            )
            for dimension in dimensions
        ),
    )

    lookups = []
    constraints = _column_constraints(FACTS)
    for dimension in dimensions:
        accepted = warehouse.read(f"{database}/{dimension.table}")
        valid_keys = accepted.select(dimension.key, F.lit(True).alias(dimension.table))
        lookups.append(Lookup(valid_keys, [dimension.key], "left"))
        constraints[f"{dimension.key} in {dimension.table}"] = F.col(
            dimension.table
        ).isNull()
    with scratch_scope(spark):
        counts.append(load_table(FACTS, join_lookups(facts, lookups), constraints))
    return create_literal_df(
        spark, counts, struct(table_name=TEXT, accepted_rows=LONG, rejected_rows=LONG)
    )


def drop_declared_tables(spark: SparkSession, database: str) -> None:
    """Drop the declared tables from the catalog without deleting their data files."""
    for name in reversed(DECLARED_TABLES):
        spark.sql(f"DROP TABLE IF EXISTS {_quote_identifier(database, name)}")
