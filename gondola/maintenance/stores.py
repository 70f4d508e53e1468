"""SCD Type 2 history of store attribute changes, which the insert-only dimension does not track."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gondola.functions.text import clean_phone
from gondola.operators.selection import last_per_key
from gondola.plans.validation import (
    BRANCH_CODE,
    CHAIN_CODE,
    SURVEY_DAY,
    get_complete_rows,
)
from gondola.schemas import DAY
from gondola.warehouse import Warehouse

STORE_HISTORY = "store_history"
STORE_STATES = "store_states"


def _extract_store_states(staged: DataFrame) -> DataFrame:
    state = F.struct(
        F.col("endereco_estabelecimento").alias("ds_endereco"),
        clean_phone(F.col("telefone_estabelecimento")).alias("nu_telefone"),
        F.col("estabelecimento_razao_social").alias("ds_razao_social"),
    )
    complete_rows = get_complete_rows(staged, [CHAIN_CODE, BRANCH_CODE, SURVEY_DAY])
    return complete_rows.select(
        "chain", "branch", DAY, "received_at", "line_id", state.alias("state")
    )


def build_store_versions(daily_states: DataFrame) -> DataFrame:
    """Return one row per period in which a store's address, phone and legal name were unchanged.

    Versions are ordered by survey date, so late-arriving rows are sequenced correctly. ``valid_to`` is
    the start date of the next version, or null for the current one. The window functions expect one
    row per store and date: the latest one received.
    """
    store_window = Window.partitionBy("chain", "branch").orderBy(DAY)
    return (
        daily_states.withColumn(
            "unchanged", F.lag("state").over(store_window).eqNullSafe(F.col("state"))
        )
        .filter(~F.col("unchanged"))
        .select(
            "chain",
            "branch",
            F.row_number().over(store_window).alias("version"),
            "state.*",
            F.col(DAY).alias("valid_from"),
            F.lead(DAY).over(store_window).alias("valid_to"),
        )
    )


def refresh_store_history(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Merge a delivery into the stored daily states, then rebuild and return the history table."""
    table = warehouse.table(STORE_STATES)
    states = _extract_store_states(staged)
    if table.exists():
        states = states.unionByName(table.read())
    daily_states = table.replace(
        last_per_key(states, ["chain", "branch", DAY], ["received_at", "line_id"])
    ).read()
    return (
        warehouse.table(STORE_HISTORY)
        .replace(build_store_versions(daily_states))
        .read()
    )
