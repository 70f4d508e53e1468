"""Tests that clustered joins shuffle narrow rows once, before adding wide lookup columns."""

import re

from pyspark.sql import functions as F

from gondola.operators.clustering import join_clustered
from gondola.operators.joins import Lookup
from gondola.reports.star import star_join
from gondola.schemas import PRICE
from gondola.sources.scratch import materialize
from tests.support import make_df, collect_sorted


def get_shuffle_columns(df) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", exchange))
        for exchange in re.findall(r"\) Exchange\nInput.*", plan)
    ]


def test_facts_are_shuffled_once_without_description_columns(
    odd_warehouse, as_if_large
):
    (columns,) = [
        names
        for names in get_shuffle_columns(star_join(odd_warehouse))
        if PRICE in names
    ]
    assert not any(name.startswith("ds_") for name in columns)


def test_clustered_join_matches_plain_joins_and_distributes_hot_key(spark, as_if_large):
    row_id = F.col("id")
    store_key = F.when(row_id % 2 == 0, 1).when(row_id % 10 != 1, row_id % 51)
    facts_df = materialize(
        spark.range(4000).select(
            store_key.alias("store"), (row_id % 97).alias("product")
        )
    )
    stores_df = make_df(
        spark,
        [(key, "a", "b") for key in [*range(45), 7, None]],
        "store long, street string, city string",
    )
    products_df = make_df(
        spark, [(key, str(key)) for key in [*range(90), 3]], "product long, name string"
    )
    joined_df = join_clustered(
        facts_df, [Lookup(products_df, ["product"]), Lookup(stores_df, ["store"])]
    )
    assert collect_sorted(joined_df) == collect_sorted(
        facts_df.join(stores_df, "store").join(products_df, "product"),
        *joined_df.columns
    )
    assert (
        joined_df.filter("store = 1").select(F.spark_partition_id()).distinct().count()
        == joined_df.rdd.getNumPartitions()
    )
