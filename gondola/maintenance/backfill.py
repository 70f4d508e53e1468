"""Backfill late-arriving rows that the date watermark filters out."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.functions.dates import date_literal
from gondola.functions.predicates import all_positive
from gondola.operators.joins import Lookup, join_lookup, join_lookups
from gondola.operators.selection import last_per_key, collect_distinct_months
from gondola.plans.facts import date_mark, key_maps, to_facts
from gondola.plans.validation import get_loadable_rows
from gondola.schemas import DAY, FACT_SCHEMA, FACTS, SENTINEL_DATE, PRODUCT, STORE
from gondola.sources.scratch import materialize
from gondola.warehouse import Warehouse

log = logging.getLogger(__name__)

# Natural key of an observation: one product in one store on one day.
OBSERVATION_KEY = ("chain", "branch", "cd_produto", DAY)


@dataclass(frozen=True)
class BackfillResult:
    """The inserted facts with their source ``line_id``, and counts of late rows by outcome."""

    facts: DataFrame
    inserted_rows: int
    unknown_rows: int
    already_loaded_rows: int


def find_missing_observations(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Return rows whose observation key is not in the fact table, regardless of price or store and product spelling.

    Only the month partitions present in ``df`` are read, and a semi join prunes the facts before the final anti join.
    """
    code_lookups = [
        Lookup(
            warehouse.read(dimension.table).select(dimension.key, *dimension.codes()),
            [dimension.key],
        )
        for dimension in (STORE, PRODUCT)
    ]
    facts = (
        warehouse.table(FACTS)
        .read_months(collect_distinct_months(df, DAY))
        .select(STORE.key, PRODUCT.key, DAY)
    )
    existing_keys = join_lookups(facts, code_lookups).select(*OBSERVATION_KEY)
    matched_keys = join_lookup(
        existing_keys,
        df.select(*OBSERVATION_KEY).distinct(),
        OBSERVATION_KEY,
        "left_semi",
    )
    return join_lookup(df, matched_keys.distinct(), OBSERVATION_KEY, "left_anti")


def backfill(
    warehouse: Warehouse, staged: DataFrame, *, load_time: datetime | None = None
) -> BackfillResult:
    """Insert observations dated on or before the watermark that are missing from the fact table.

    Late rows are deduplicated by observation key, keeping the latest received and counting the rest
    as already loaded. Rows with an unknown store or product are skipped, because a later run could
    not match them and would insert duplicates.
    """
    table = warehouse.table(FACTS)
    watermark = date_literal(date_mark(warehouse))
    late_df = get_loadable_rows(
        staged, (F.col(DAY) > SENTINEL_DATE) & (F.col(DAY) <= watermark)
    )
    extra_columns = ["received_at", "line_id", *STORE.code_names, *PRODUCT.code_names]
    late_df = materialize(
        to_facts(late_df, key_maps(warehouse), load_time, extra_columns)
    )
    has_known_keys = all_positive(STORE.key, PRODUCT.key)
    late_count, known_count = late_df.agg(
        F.count("*"), F.count_if(has_known_keys)
    ).first()
    missing_df = last_per_key(
        find_missing_observations(warehouse, late_df.filter(has_known_keys)),
        OBSERVATION_KEY,
        ["received_at", "line_id"],
    )
    missing_df = materialize(missing_df.select("line_id", *FACT_SCHEMA.names))

    inserted_count = 0 if missing_df.isEmpty() else table.append(missing_df).count
    unknown_count = late_count - known_count
    already_loaded_count = known_count - inserted_count
    log.info(
        "late rows: %d inserted, %d of unknown members, %d already loaded",
        inserted_count,
        unknown_count,
        already_loaded_count,
    )
    return BackfillResult(
        missing_df, inserted_count, unknown_count, already_loaded_count
    )
