"""Upsert products and resolve unknown product keys using a newer catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gondola.concurrency import run_in_parallel
from gondola.functions.dates import date_literal
from gondola.maintenance.backfill import find_missing_observations
from gondola.operators.joins import Lookup, join_lookup, join_lookups
from gondola.operators.selection import collect_distinct_months
from gondola.plans import members
from gondola.plans.dimensions import inserted_at, key_unseen, last_key, load_dimension
from gondola.plans.facts import date_mark, key_map
from gondola.plans.validation import (
    BRANCH_CODE,
    CHAIN_CODE,
    PRODUCT_CODE,
    SURVEY_DAY,
    SURVEY_PRICE,
    get_valid_rows,
    quarantine_invalid_rows,
)
from gondola.schemas import (
    DAY,
    FACTS,
    PRICE,
    PRODUCT,
    STAGED_CATALOGUE,
    STORE,
    UNKNOWN_KEY,
)
from gondola.sources.scratch import materialize
from gondola.warehouse import Warehouse

_VISIT_KEY = ("chain", "branch", DAY)


def upsert_products(warehouse: Warehouse, catalogue: DataFrame) -> DataFrame:
    """Insert new products and overwrite the attributes of existing ones (SCD Type 1) in a single write.

    Surrogate keys never change and no rows are deleted. Returns the full dimension, with the ``action``
    taken on each row: ``inserted``, ``updated`` or ``unchanged``.
    """
    table = warehouse.table(PRODUCT.table)
    existing = table.read()
    source = members.products(catalogue)
    incoming, max_key, _ = run_in_parallel(
        warehouse.spark,
        lambda: materialize(source.members),
        lambda: existing.agg(last_key(PRODUCT)).first()[0],
        lambda: quarantine_invalid_rows(
            warehouse.quarantine(STAGED_CATALOGUE),
            catalogue,
            {PRODUCT.table: source.fields},
        ),
    )

    attributes = F.struct("ds_produto", "ds_categoria", "qtd_medida")
    incoming_attributes = F.col("offered")
    is_changed = (
        (F.col(PRODUCT.key) > 0)
        & incoming_attributes.isNotNull()
        & (incoming_attributes != attributes)
    )
    updated = (
        join_lookup(
            existing,
            incoming.select("cd_produto", attributes.alias("offered")),
            "cd_produto",
            "left",
        )
        .select(
            PRODUCT.key,
            "cd_produto",
            F.when(is_changed, incoming_attributes).otherwise(attributes).alias("now"),
            F.when(is_changed, "updated").otherwise("unchanged").alias("action"),
        )
        .select(PRODUCT.key, "cd_produto", "now.*", "action")
    )
    merged = updated.unionByName(
        key_unseen(PRODUCT, incoming, existing, max_key).withColumn(
            "action", F.lit("inserted")
        )
    )
    if not merged.filter(F.col("action") != "unchanged").isEmpty():
        table.replace(merged)
    return merged


def _null_safe_price_key() -> Column:
    """Wrap the price in a struct so that null prices match each other in a join."""
    return F.struct(PRICE).alias("priced")


def _find_partially_resent_visits(warehouse: Warehouse, resent: DataFrame) -> DataFrame:
    """Return the resent visits that omit at least one known product already loaded for that visit."""
    code_lookups = [
        Lookup(
            warehouse.read(dimension.table).select(dimension.key, *dimension.codes()),
            [dimension.key],
        )
        for dimension in (STORE, PRODUCT)
    ]
    facts = (
        warehouse.table(FACTS)
        .read_months(collect_distinct_months(resent, DAY))
        .filter(F.col(PRODUCT.key) > 0)
    )
    loaded = (
        join_lookups(facts.select(STORE.key, PRODUCT.key, DAY), code_lookups)
        .select(*_VISIT_KEY, "cd_produto")
        .distinct()
    )
    omitted = loaded.join(resent, list(_VISIT_KEY), "left_semi").join(
        resent, [*_VISIT_KEY, "cd_produto"], "left_anti"
    )
    return omitted.select(*_VISIT_KEY, F.lit(True).alias("partly_sent")).distinct()


def _find_candidate_products(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Count the resent products that have no matching fact, and their ``rows``, per visit and price.

    The product code is set only when there is exactly one candidate. A visit may appear in several
    files, so each product's row count is its maximum in any single file.
    """
    late_rows = get_valid_rows(staged, [SURVEY_DAY]).filter(
        F.col(DAY) <= date_literal(date_mark(warehouse))
    )
    valid_rows = get_valid_rows(
        late_rows, [CHAIN_CODE, BRANCH_CODE, PRODUCT_CODE, SURVEY_PRICE]
    )
    counts_by_file = valid_rows.groupBy(
        *_VISIT_KEY, "cd_produto", _null_safe_price_key(), "file_name"
    ).count()
    resent = materialize(
        counts_by_file.groupBy(*_VISIT_KEY, "cd_produto", "priced").agg(
            F.max("count").alias("rows")
        )
    )
    candidates = (
        find_missing_observations(warehouse, resent)
        .groupBy(*_VISIT_KEY, "priced")
        .agg(
            F.count("*").alias("candidates"),
            F.sum("rows").alias("rows"),
            F.when(F.count("*") == 1, F.min("cd_produto")).alias("cd_produto"),
        )
    )
    candidates = candidates.join(
        _find_partially_resent_visits(warehouse, resent), list(_VISIT_KEY), "left"
    )
    return join_lookups(candidates, [key_map(PRODUCT, warehouse.read(PRODUCT.table))])


def identify_unknown_products(
    warehouse: Warehouse, staged: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Resolve unknown product keys in the fact table by matching against resent visits.

    Facts do not retain the product code, so they are matched on store, date and price. A fact is repaired
    only if the staged rows contain every known product of that visit, plus exactly one other product at
    that price, with one row per unknown fact. That product must have been inserted after the fact was
    loaded; otherwise the original lookup would have matched it. New catalogue products are inserted first.

    Returns one row per store, date and price with unknown facts, with its ``outcome``: ``repaired``,
    ``ambiguous``, ``not in catalogue`` or ``not sent again``.
    """
    load_dimension(warehouse, members.products(catalogue))
    fact_table = warehouse.table(FACTS)
    stores = (
        warehouse.read(STORE.table)
        .filter(F.col(STORE.key) > 0)
        .select(STORE.key, *STORE.codes())
    )
    is_unknown = F.col(PRODUCT.key) == UNKNOWN_KEY
    unknown_groups = (
        fact_table.read()
        .filter(is_unknown)
        .groupBy(STORE.key, DAY, _null_safe_price_key())
    )
    unknown_groups = unknown_groups.agg(
        F.count("*").alias("facts"), F.max("dt_carga").alias("loaded_at")
    )
    has_count_mismatch = F.col("rows") != F.sum("facts").over(
        Window.partitionBy(*_VISIT_KEY, "priced")
    )
    outcome = (
        F.when(F.col("candidates").isNull(), "not sent again")
        .when(
            (F.col("candidates") > 1) | has_count_mismatch | F.col("partly_sent"),
            "ambiguous",
        )
        .when(F.col(PRODUCT.key).isNull(), "not in catalogue")
        .when(inserted_at(warehouse, PRODUCT) > F.col("loaded_at"), "repaired")
        .otherwise("ambiguous")
    )
    results = materialize(
        join_lookup(unknown_groups, stores, STORE.key, "left")
        .join(
            _find_candidate_products(warehouse, staged), [*_VISIT_KEY, "priced"], "left"
        )
        .select(
            STORE.key,
            DAY,
            f"priced.{PRICE}",
            "facts",
            outcome.alias("outcome"),
            "cd_produto",
            PRODUCT.key,
        )
    )
    repairs = results.filter(F.col("outcome") == "repaired")
    repairs = repairs.select(
        STORE.key, DAY, _null_safe_price_key(), F.col(PRODUCT.key).alias("found")
    )

    def remap_product_keys(facts: DataFrame) -> DataFrame:
        unknown_facts = facts.filter(is_unknown).select("*", _null_safe_price_key())
        joined = join_lookup(unknown_facts, repairs, [STORE.key, DAY, "priced"], "left")
        repaired = joined.withColumn(PRODUCT.key, F.coalesce("found", PRODUCT.key))
        return facts.filter(~is_unknown).union(repaired.select(*facts.columns))

    if months := collect_distinct_months(repairs, DAY):
        fact_table.rewrite_months(months, remap_product_keys)
    return results
