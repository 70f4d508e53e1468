"""Tests for inputs that could cause incorrect facts, incorrect groups or task skew. All test data is synthetic."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from gondola.maintenance.rollback import roll_back
from gondola.maintenance.stores import refresh_store_history
from gondola.matching.products import group_equivalent_products, find_similar_names
from gondola.operators.sizing import (
    get_broadcast_threshold,
    estimate_size_bytes,
    fits_broadcast,
)
from gondola.schemas import FACTS, PRICE, PRODUCT
from gondola.sources.database import to_database_schema
from gondola.sources.scratch import materialize
from gondola.streaming import load
from gondola.streaming.sinks import MicroBatch, UpsertTable
from tests.support import (
    SURVEY_ROW,
    make_fact,
    make_facts_df,
    make_df,
    collect_sorted,
    make_staged_catalogue_df,
    make_staged_survey_df,
)


def priced(day: int, product_code: int, price: str) -> dict:
    return {
        "data_pesquisa": f"{day}/7/2019",
        "codigo_produto": str(product_code),
        "preco_pesquisado": price,
    }


def make_csv_with_columns(columns) -> str:
    return (
        ";".join(columns).upper()
        + "\n"
        + ";".join(SURVEY_ROW.get(column) or "" for column in columns)
        + "\n"
    )


def test_database_types_depend_on_schema_and_dialect():
    schema = StructType.fromDDL("id bigint, size double")
    assert (
        to_database_schema(schema, "jdbc:derby:x").simpleString()
        == "struct<id:bigint,size:string>"
    )
    assert to_database_schema(schema, "jdbc:postgresql://db.example/x") == schema


def test_highly_compressed_text_is_not_broadcast(spark):
    df = materialize(spark.range(10_000).withColumn("name", F.lit("x" * 3_000)))
    assert estimate_size_bytes(df) < get_broadcast_threshold(spark)
    assert fits_broadcast(df.select("id")) and not fits_broadcast(df)


def test_skewed_name_pairs_are_spread_across_partitions_by_default(spark):
    rows = [
        (key, key, "Farinha Especial Moinho Velho" + "s" * (key % 2), None, 1.0)
        for key in range(1, 8_001)
    ]
    pairs_df = find_similar_names(make_df(spark, rows, PRODUCT.schema))
    partition_ids_df = pairs_df.select(
        F.col("similarity") == 1, F.spark_partition_id()
    ).toDF("equal", "task")
    counts = partition_ids_df.groupBy("equal", "task").count().collect()
    for is_exact_match, expected_total in [
        (True, 4_000 * 3_999),
        (False, 4_000 * 4_000),
    ]:
        partition_sizes = [
            row["count"] for row in counts if row.equal == is_exact_match
        ]
        assert (
            sum(partition_sizes) == expected_total
            and max(partition_sizes) < 0.3 * expected_total
        )


def test_incomplete_products_do_not_merge_groups_and_equal_names_require_similar_prices(
    spark,
):
    size_variants = [
        (str(code), "Doce Serra", None, size)
        for code, size in enumerate(["1KG", "1LT", "1GR"], 1)
    ]
    name_variants = [
        (str(code), f"Cafe Serra ({variant})", None, "1KG")
        for code, variant in enumerate(["a", "b", "c"], 5)
    ]
    products_df = make_df(
        spark,
        [(key, key, "Doce Serra", None, 1.0) for key in (4, 5, 6)],
        PRODUCT.schema,
    )
    facts_df = make_facts_df(
        spark,
        [make_fact(1, 5, "2019-06-01", "5"), make_fact(1, 6, "2019-06-01", "50")] * 5,
    )
    groups_df = group_equivalent_products(
        products_df,
        make_staged_catalogue_df(spark, *size_variants, *name_variants),
        facts_df,
    )
    assert collect_sorted(groups_df, "cd_produto", "group_code") == [
        (code, code) for code in range(1, 8)
    ]


def test_store_history_is_preserved_across_refreshes(spark, warehouse):
    refresh_store_history(warehouse, make_staged_survey_df(spark, {}))
    new_address_df = make_staged_survey_df(
        spark, {"data_pesquisa": "9/7/2019", "endereco_estabelecimento": "RUA DOIS"}
    )
    history = collect_sorted(
        refresh_store_history(warehouse, new_address_df),
        "version",
        "ds_endereco",
        "valid_to",
    )
    assert history == [(1, "RUA UM", date(2019, 7, 9)), (2, "RUA DOIS", None)]


def test_date_range_read_and_rollback_skip_other_month_partitions(spark, warehouse):
    loaded_at = datetime(2019, 8, 1)
    facts = [
        make_fact(1, 1, "2019-06-30", "1"),
        make_fact(1, 1, "2019-07-01", "2"),
        make_fact(1, 1, "2019-07-02", "3", dt_carga=loaded_at),
    ]
    table = warehouse.table(FACTS)
    table.append(make_facts_df(spark, facts))
    july_1_df = warehouse.during(date(2019, 7, 1), date(2019, 7, 1)).read(FACTS)
    assert collect_sorted(july_1_df, PRICE) == [(2,)] and all(
        "month=2019-07" in path for path in july_1_df.inputFiles()
    )
    june_dir = table.folders()[0]
    assert collect_sorted(roll_back(warehouse, loaded_at))[1] == (
        date(2019, 7, 1),
        1,
        1,
        2,
        date(2019, 7, 1),
    )
    assert (
        collect_sorted(roll_back(warehouse, loaded_at), "removed_facts") == [(0,), (0,)]
        and june_dir in table.folders()
    )


def test_small_batches_do_not_rewrite_large_upsert_table(spark, warehouse):
    upsert_table = UpsertTable(
        "live",
        StructType.fromDDL("id bigint"),
        lambda df: df.distinct(),
        3,
        sorted_by=["id"],
    )
    upsert_table.upsert(warehouse, MicroBatch("test", 0), spark.range(100_000))
    (large_batch_dir,) = upsert_table.stored(warehouse).folders()
    for batch_id in range(1, 5):
        upsert_table.upsert(
            warehouse, MicroBatch("test", batch_id), spark.range(-batch_id, 1)
        )
    assert (
        upsert_table.stored(warehouse).folders()[0] == large_batch_dir
        and len(upsert_table.stored(warehouse).folders()) <= 3
    )
    assert upsert_table.read(warehouse).count() == 100_004
