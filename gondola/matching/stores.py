"""Entity resolution for store records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.operators.components import build_edges_to_min_node, with_components
from gondola.operators.joins import join_lookup
from gondola.schemas import STORE
from gondola.sources.scratch import materialize


def _normalize_text(col_name: str) -> Column:
    return F.nullif(F.lower(F.trim(col_name)), F.lit(""))


def _build_match_key(kind: str, first: Column, second: Column) -> Column:
    is_complete = first.isNotNull() & second.isNotNull()
    return F.when(
        is_complete,
        F.struct(
            F.lit(kind).alias("kind"), first.alias("first"), second.alias("second")
        ),
    )


def resolve_store_identities(stores: DataFrame) -> DataFrame:
    """Group stores into connected components linked by shared codes, phone numbers or addresses.

    Phone numbers and addresses are trimmed and compared case-insensitively; blank values never match.
    ``group_key`` is the lowest surrogate key in the group.
    """
    members = stores.filter(F.col(STORE.key) > 0)
    match_keys = F.array(
        _build_match_key("codes", F.col("cd_rede"), F.col("cd_filial")),
        _build_match_key("phone", _normalize_text("nu_telefone"), F.lit("")),
        _build_match_key(
            "address", _normalize_text("ds_endereco"), _normalize_text("nu_endereco")
        ),
    )
    store_match_keys = members.select(
        STORE.key, F.explode(match_keys).alias("link")
    ).dropna()
    edges = build_edges_to_min_node(store_match_keys, STORE.key, "link")
    grouped = materialize(
        with_components(members.select(STORE.key), STORE.key, edges, "group_key")
    )
    group_sizes = grouped.groupBy("group_key").agg(F.count("*").alias("group_size"))
    return join_lookup(grouped, group_sizes, "group_key").select(
        STORE.key, "group_key", "group_size"
    )
