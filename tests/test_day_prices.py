"""Tests that daily price aggregation keeps partition sizes bounded as the fact table grows."""

from datetime import date

from pyspark.sql import functions as F

from gondola.analytics.history import find_temporary_discounts
from gondola.analytics.items import aggregate_daily_prices
from gondola.schemas import DAY, MONEY, PRICE


def test_partitioning_scales_with_fact_count_and_is_reused_by_windows(spark, configure):
    configure("spark.sql.shuffle.partitions", "1")
    columns = {
        "sk_estabelecimento": F.col("id") % 100 + 1,
        "sk_produto": F.col("id") % 7 + 1,
    }
    columns |= {
        DAY: F.date_add(F.lit(date(2019, 1, 1)), (F.col("id") % 3).cast("int")),
        PRICE: F.lit(2).cast(MONEY),
    }
    small_df, large_df = (
        spark.range(size).withColumns(columns) for size in (1000, 1_200_000)
    )
    assert [
        aggregate_daily_prices(facts_df).rdd.getNumPartitions()
        for facts_df in (small_df, large_df)
    ] == [1, 3]
    _, pre_shuffle_plan = (
        find_temporary_discounts(small_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Exchange")
    )
    assert "Aggregate" not in pre_shuffle_plan
