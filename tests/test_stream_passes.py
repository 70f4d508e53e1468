"""Tests that the streaming load and star join avoid redundant scans. All test data, valid or not, is synthetic."""

import pytest
from pyspark.sql import functions as F

from gondola.operators import clustering
from gondola.operators.clustering import join_clustered
from gondola.operators.joins import ROWS, Lookup, hot_keys
from gondola.operators.sizing import partitions_for
from gondola.plans.members import scan_survey
from gondola.schemas import STORE
from gondola.sources.scratch import materialize
from gondola.streaming import load
from tests.support import make_df, collect_sorted, make_staged_survey_df

INVALID_PRICE_FIELDS = {"preco_pesquisado": "caro", "codigo_bairro": "8"}
MISSING_DATE_FIELDS = {"data_pesquisa": None, "codigo_bairro": "9"}


def spy_on_calls(monkeypatch, module, func_name: str, capture) -> list:
    """Patch a function and return a list that records ``capture(*args)`` for each call."""
    captured = []
    original_func = getattr(module, func_name)

    def spy(*args, **kwargs):
        captured.append(capture(*args))
        return original_func(*args, **kwargs)

    monkeypatch.setattr(module, func_name, spy)
    return captured


def get_scanned_row_count(df) -> int:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_hot_keys_and_partition_sizing_use_preaggregated_counts(spark):
    chains = ["3", "3", "03", "3.0", *map(str, range(4, 30)), None]
    candidates, _ = scan_survey(
        make_staged_survey_df(
            spark, *({"codigo_estabelecimento": chain} for chain in chains)
        )
    )
    (counts_df,) = [
        candidate.tally for candidate in candidates if candidate.dimension is STORE
    ]
    assert collect_sorted(hot_keys(counts_df, STORE.code_names, 8, ROWS)) == [(3, 1, 3)]
    assert partitions_for(counts_df.withColumn(ROWS, F.col(ROWS) * 500_000), ROWS) == 30


def test_widest_lookup_uses_one_scan_to_count_and_one_to_join(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "20k")
    facts_df = materialize(
        spark.range(1000).selectExpr(
            "id % 7 AS store", "id % 90 AS product", "id AS price"
        )
    )
    stores_df = materialize(
        spark.range(1, 50_000).selectExpr("id AS store", "'a' AS street", "'b' AS city")
    )
    products_df = materialize(
        spark.range(80).selectExpr("id AS product", "id * 2 AS code")
    )

    def reads_fact_files(df, *_):
        return not set(facts_df.inputFiles()).isdisjoint(df.inputFiles())

    fact_scan_flags = [
        spy_on_calls(monkeypatch, clustering, func_name, reads_fact_files)
        for func_name in ("partitions_for", "hot_keys")
    ]
    joined_df = join_clustered(
        facts_df, [Lookup(stores_df, ["store"]), Lookup(products_df, ["product"])]
    )
    assert fact_scan_flags == [[False], [False]]
    assert (
        joined_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("struct<store:bigint,product:bigint")
        == 1
    )
    assert collect_sorted(joined_df) == collect_sorted(
        facts_df.join(stores_df, "store").join(products_df, "product"),
        *joined_df.columns,
    )


@pytest.mark.parametrize(
    "keys", [[], [None] * 40, [1] * 40, [1] * 30 + [None, 2, 3]], ids=len
)
def test_clustered_join_handles_empty_input_null_keys_and_skew(
    spark, as_if_large, keys
):
    facts_df = materialize(
        make_df(spark, list(enumerate(keys)), "product long, store long")
    )
    stores_df = make_df(
        spark, [(1, "a"), (1, "b"), (2, None), (None, "c")], "store long, street string"
    )
    joined_df = join_clustered(
        facts_df,
        [
            Lookup(stores_df, ["store"]),
            Lookup(spark.range(40).toDF("product"), ["product"]),
        ],
    )
    assert collect_sorted(joined_df) == collect_sorted(
        facts_df.join(stores_df, "store"), *joined_df.columns
    )
