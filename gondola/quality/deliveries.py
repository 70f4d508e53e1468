"""Validation and profiling of staged rows before they are loaded."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.concurrency import run_in_parallel
from gondola.functions.dates import date_literal
from gondola.functions.money import decimal_literal
from gondola.functions.predicates import all_of
from gondola.operators.joins import Lookup, join_lookup, join_lookups
from gondola.operators.selection import first_per_key
from gondola.operators.sizing import spread
from gondola.plans.members import Offer
from gondola.plans.staging import malformed_lines
from gondola.plans.validation import (
    ALL_SURVEY_FIELDS,
    CHAIN_CODE,
    FACT_FIELDS,
    PRODUCT_CODE,
    SURVEY_DAY,
    get_invalid_rows,
    get_valid_rows,
    get_loadable_rows,
    raise_if_rejected,
    with_typed_columns,
)
from gondola.schemas import DAY, LONG, NEIGHBOURHOOD, PACKAGING, STORE, UNIT
from gondola.sources.delimited import is_record
from gondola.sources.table import Table
from gondola.warehouse import Warehouse


def split_by_validity(
    staged: DataFrame, valid_table: Table, quarantine: Table, *, strict: bool = False
) -> DataFrame:
    """Write typed valid rows to ``valid_table``, and full invalid rows with their errors to ``quarantine``.

    Both tables are overwritten, like the source staging table. Returns one row per validation error.
    With ``strict``, any invalid row fails the job before anything is written.
    """
    rejected = get_invalid_rows(staged, ALL_SURVEY_FIELDS)
    if strict:
        raise_if_rejected(rejected)
    accepted = get_valid_rows(spread(staged), ALL_SURVEY_FIELDS)
    run_in_parallel(
        valid_table.spark,
        lambda: valid_table.replace(accepted),
        lambda: quarantine.replace(rejected),
    )
    return quarantine.read().select("line_id", F.inline("faults"))


def count_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count the skipped, rejected and staged lines in each raw file. The three sum to the file's line count."""
    totals = lines.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(~is_record(fields)).alias("skipped_lines"),
    )
    rejected = (
        malformed_lines(lines, fields)
        .groupBy("file_name")
        .agg(F.count("*").alias("rejected_lines"))
    )
    counts = totals.join(rejected, "file_name", "left").fillna(0)
    return counts.withColumn(
        "staged_lines",
        F.col("lines") - F.col("skipped_lines") - F.col("rejected_lines"),
    )


def find_future_dates(staged: DataFrame) -> DataFrame:
    """Find survey dates on loadable rows that are later than the row's arrival date, e.g. from a mistyped year.

    A single such row advances the watermark into the future, so all valid prices up to that date are skipped.
    ``days_ahead`` is the length of that period.
    """
    days_ahead = F.datediff(DAY, F.to_date("received_at"))
    return (
        get_loadable_rows(staged, days_ahead > 0)
        .groupBy("file_name", DAY)
        .agg(
            F.count("*").alias("staged_rows"),
            F.min("line_id").alias("first_line_id"),
            F.max(days_ahead).alias("days_ahead"),
        )
    )


def find_ignored_changes(
    warehouse: Warehouse, candidate_sets: Sequence[Offer]
) -> DataFrame:
    """Find staged attribute changes that the insert-only load ignores because the dimension member already exists.

    Values are compared with the member that has the lowest surrogate key, which is the one new facts reference.
    """

    def pair_attribute_values(candidates: Offer) -> DataFrame:
        dimension = candidates.dimension
        compared_columns = [
            name for name in dimension.attributes if not name.startswith("cd_")
        ]
        members = warehouse.read(dimension.table).filter(F.col(dimension.key) > 0)
        members = members.select(
            *dimension.codes(),
            dimension.key,
            F.struct(*compared_columns).alias("stored"),
        )
        canonical_members = first_per_key(
            members, dimension.code_names, [dimension.key]
        )
        value_pairs = (
            F.struct(
                F.lit(name).alias("column_name"),
                F.col("stored")[name].cast("string").alias("stored_value"),
                F.col(name).cast("string").alias("staged_value"),
            )
            for name in compared_columns
        )
        id_columns = F.lit(dimension.table).alias("table_name"), F.col(
            dimension.key
        ).alias("member_key")
        return join_lookup(
            candidates.members, canonical_members, dimension.code_names
        ).select(*id_columns, F.inline(F.array(*value_pairs)))

    compared_values = reduce(
        DataFrame.union, map(pair_attribute_values, candidate_sets)
    )
    return compared_values.filter(
        ~F.col("stored_value").eqNullSafe(F.col("staged_value"))
    ).distinct()


def audit_files(staged: DataFrame, watermark: date) -> DataFrame:
    """Return each delivered file's date range, maximum delay and count of late rows that ``watermark`` would drop."""
    day = F.col(DAY)
    return (
        staged.select("file_name", "received_at", SURVEY_DAY.value())
        .groupBy("file_name")
        .agg(
            date_literal(watermark).alias("mark"),
            F.count("*").alias("staged_rows"),
            F.count_if(day.isNull()).alias("undated_rows"),
            F.count_if(day <= date_literal(watermark)).alias("late_rows"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            F.max(F.datediff(F.to_date("received_at"), day)).alias("max_delay_days"),
        )
    )


def find_code_collisions(catalogue: DataFrame) -> DataFrame:
    """Find catalogue rows that will not be loaded because they reuse an earlier row's product code.

    ``is_repeat`` flags harmless duplicates with the same description, category and pack size.
    """
    compared_columns = ["produto_descricao", "categoria_produto", "unidade"]
    valid_rows = get_valid_rows(catalogue, [PRODUCT_CODE]).select(
        "cd_produto", "line_id", *compared_columns
    )
    first_occurrences = (
        valid_rows.groupBy("cd_produto")
        .agg(
            F.min(F.struct("line_id", *compared_columns)).alias("first"),
            F.count("*").alias("uses"),
        )
        .filter(F.col("uses") > 1)
    )
    return (
        join_lookup(valid_rows, first_occurrences, "cd_produto")
        .filter(F.col("line_id") > F.col("first.line_id"))
        .select(
            "line_id",
            "cd_produto",
            F.col("first.line_id").alias("first_line_id"),
            F.col("first.produto_descricao").alias("first_description"),
            F.col("produto_descricao").alias("later_description"),
            all_of(
                F.col(name).eqNullSafe(F.col("first")[name])
                for name in compared_columns
            ).alias("is_repeat"),
        )
    )


def find_unknown_product_codes(
    staged: DataFrame, catalogue: DataFrame, products: DataFrame
) -> DataFrame:
    """Find surveyed product codes missing from both the catalogue and the product dimension."""
    known_codes = products.select("cd_produto").union(
        catalogue.select(PRODUCT_CODE.value())
    )
    valid_rows = get_valid_rows(
        staged.select(PRODUCT_CODE.source, CHAIN_CODE.source, SURVEY_DAY.source),
        [PRODUCT_CODE],
    )
    return (
        join_lookup(valid_rows, known_codes.distinct(), "cd_produto", "left_anti")
        .select("cd_produto", CHAIN_CODE.value(), SURVEY_DAY.value())
        .groupBy("cd_produto")
        .agg(
            F.count("*").alias("staged_rows"),
            F.count_distinct("chain").alias("chains"),
            F.min(DAY).alias("first_date"),
            F.max(DAY).alias("last_date"),
        )
    )


def compute_lookup_fanout(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Compute the join fan-out (``copies`` per staged row) of an ``every_spelling`` load without duplicating rows."""
    dimensions = (NEIGHBOURHOOD, PACKAGING, STORE, UNIT)
    match_count_lookups = [
        Lookup(
            warehouse.read(dimension.table)
            .filter(F.col(dimension.key) > 0)
            .groupBy(*dimension.codes())
            .agg(F.count("*").alias(dimension.table)),
            dimension.code_names,
            "left",
        )
        for dimension in dimensions
    ]
    join_keys = [name for dimension in dimensions for name in dimension.code_names]
    codes = with_typed_columns(
        staged, [field for field in FACT_FIELDS if field.name in join_keys]
    ).select(*join_keys)
    fanout = math.prod(
        F.coalesce(dimension.table, F.lit(1)) for dimension in dimensions
    )
    return (
        join_lookups(codes, match_count_lookups)
        .groupBy(fanout.cast(LONG).alias("copies"))
        .agg(F.count("*").alias("staged_rows"))
        .withColumn("joined_rows", F.col("copies") * F.col("staged_rows"))
    )


def find_frequent_products(staged: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find product codes that account for at least ``min_share`` of the staged rows with a valid code.

    Counts are exact. Each task shuffles one partial count per product, which costs little more than a sketch.
    """
    counts = (
        get_valid_rows(staged, [PRODUCT_CODE])
        .groupBy("cd_produto")
        .agg(F.count("*").alias("staged_rows"))
    )
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("staged_rows")).scalar()
    )
    return with_total.filter(
        F.col("staged_rows") >= decimal_literal(min_share) * F.col("total_rows")
    )
