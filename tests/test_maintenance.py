"""Tests for the warehouse state after maintenance jobs. Their return values are compared with SQL elsewhere."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from gondola.maintenance.compaction import compact_star
from gondola.maintenance.keys import MERGED_KEYS, merge_duplicates, repair_dates
from gondola.maintenance.products import upsert_products
from gondola.quality.constraints import find_orphan_keys, find_duplicate_keys
from gondola.schemas import DAY, FACTS, PRICE, STAGED_CATALOGUE
from tests.support import fail_once_before_publish, list_paths, collect_sorted


def priced(day: int, product: int, price: str | None) -> dict:
    return {
        "data_pesquisa": f"{day}/7/2019",
        "codigo_produto": str(product),
        "preco_pesquisado": price,
    }


def test_upsert_persists_returned_rows_and_is_idempotent(odd_warehouse):
    catalogue_df = odd_warehouse.read(STAGED_CATALOGUE)
    merged_df = upsert_products(odd_warehouse, catalogue_df)
    assert {row.action for row in merged_df.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert collect_sorted(odd_warehouse.read("d_produto")) == collect_sorted(
        merged_df.drop("action")
    )
    paths_before = list_paths(odd_warehouse.location)
    assert {
        row.action for row in upsert_products(odd_warehouse, catalogue_df).collect()
    } == {"unchanged"}
    assert list_paths(odd_warehouse.location) == paths_before


def test_interrupted_merge_creates_no_orphan_keys_and_completes_on_retry(
    odd_warehouse, monkeypatch
):
    preserved_columns = ("sk_data", "sk_produto", DAY, PRICE, "dt_carga")
    facts_before = collect_sorted(odd_warehouse.read(FACTS), *preserved_columns)
    orphans_before = collect_sorted(find_orphan_keys(odd_warehouse))
    fail_once_before_publish(monkeypatch, "d_bairro")
    with pytest.raises(OSError):
        merge_duplicates(odd_warehouse)
    assert collect_sorted(find_orphan_keys(odd_warehouse)) == orphans_before

    assert collect_sorted(merge_duplicates(odd_warehouse)) == [("d_bairro", 2, 1, 0)]
    assert collect_sorted(odd_warehouse.read(FACTS), *preserved_columns) == facts_before
    assert collect_sorted(find_orphan_keys(odd_warehouse)) == orphans_before
    assert {row.table_name for row in find_duplicate_keys(odd_warehouse).collect()} == {
        "d_data",
        "d_produto",
    }
    assert odd_warehouse.read(MERGED_KEYS).count() == 5
    assert merge_duplicates(odd_warehouse).isEmpty()


def test_date_repair_changes_only_date_key(odd_warehouse):
    facts_before = collect_sorted(odd_warehouse.read(FACTS).drop("sk_data"))
    repair_dates(odd_warehouse)
    joined_df = odd_warehouse.read(FACTS).join(odd_warehouse.read("d_data"), "sk_data")
    assert joined_df.filter(F.col(DAY) == F.col("dt_referencia")).count() == len(
        facts_before
    )
    assert collect_sorted(odd_warehouse.read(FACTS).drop("sk_data")) == facts_before
    assert repair_dates(odd_warehouse).isEmpty()


def test_compaction_preserves_rows_and_skips_compacted_months(odd_warehouse):
    fact_table = odd_warehouse.table(FACTS)
    neighbourhood_table = odd_warehouse.table("d_bairro")
    neighbourhood_table.append(
        neighbourhood_table.read()
        .filter("sk_bairro = 5")
        .withColumn("sk_bairro", F.lit(6))
    )
    expected = collect_sorted(
        fact_table.read().union(fact_table.read().filter(F.month(DAY) == 6))
    ), collect_sorted(neighbourhood_table.read())
    compact_star(odd_warehouse)
    *closed_month_dirs, _ = fact_table.folders()
    fact_table.append(fact_table.read_months([date(2019, 6, 1)]))
    compact_star(odd_warehouse)
    assert (
        collect_sorted(fact_table.read()),
        collect_sorted(neighbourhood_table.read()),
    ) == expected
    assert (
        fact_table.folders()[:-1],
        len(closed_month_dirs),
        len(neighbourhood_table.folders()),
    ) == (closed_month_dirs, 5, 1)
