"""Audits of the fact table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gondola.analytics.items import ITEM_KEY, aggregate_daily_prices
from gondola.functions.predicates import all_positive
from gondola.operators.clustering import PART, Clustering
from gondola.operators.joins import join_lookup
from gondola.schemas import DAY, SENTINEL_DATE, PRICE, PRODUCT, STORE, UNKNOWN_KEY
from gondola.sources.scratch import materialize

UNKNOWN_COUNTS = {
    "unknown_dates": "sk_data",
    "unknown_products": "sk_produto",
    "unknown_neighbourhoods": "sk_bairro",
    "unknown_stores": "sk_estabelecimento",
    "unknown_units": "sk_unidade_medida",
    "unknown_packagings": "sk_embalagem",
}
# Target number of prices sorted per task during duplicate detection.
_PRICES_PER_TASK = 500_000
# Visits (store and day) are hashed into this many buckets to bound the number of counts collected to the driver.
_VISIT_BUCKETS = 1024


def _repeats_by_sorting(prices: DataFrame) -> DataFrame:
    """Find duplicates with a single sort, filtering out unique rows early. Expects input partitioned by visit."""
    price_window = Window.partitionBy(*ITEM_KEY, DAY).orderBy(PRICE)
    full_window = price_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    duplicates = prices.withColumn("facts", F.count("*").over(full_window)).filter(
        F.col("facts") > 1
    )
    # Null prices sort first and occupy one rank, which must not count as a distinct price.
    running_distinct_count = F.dense_rank().over(price_window) - F.first(PRICE).over(
        full_window
    ).isNull().cast("long")
    ranked = duplicates.select(
        *ITEM_KEY,
        DAY,
        "facts",
        running_distinct_count.alias("distinct_prices"),
        F.min(PRICE).over(full_window).alias("min_price"),
        F.max(PRICE).over(full_window).alias("max_price"),
        F.row_number().over(price_window).alias("place"),
    )
    return ranked.filter(F.col("place") == F.col("facts")).drop("place")


def _find_duplicates_by_grouping(prices: DataFrame) -> DataFrame:
    """Find duplicates in visits of any size by aggregating equal prices map-side, at the cost of two shuffles."""
    price_counts = prices.groupBy(*ITEM_KEY, DAY, PRICE).agg(
        F.count("*").alias("copies")
    )
    return (
        price_counts.groupBy(*ITEM_KEY, DAY)
        .agg(
            F.sum("copies").alias("facts"),
            F.count(PRICE).alias("distinct_prices"),
            F.min(PRICE).alias("min_price"),
            F.max(PRICE).alias("max_price"),
        )
        .filter(F.col("facts") > 1)
    )


def find_duplicate_prices(facts: DataFrame) -> DataFrame:
    """Find products priced more than once in the same store on the same day, with their price range.

    Duplicates are rare, so map-side aggregation saves nothing. Rows are instead shuffled once, unaggregated,
    by visit (store and day). An initial pass counts them to size the partitions and to detect skewed visits
    that would exceed the target partition size.
    """
    visit_key = [DAY, STORE.key]
    prices = facts.filter(all_positive(*ITEM_KEY)).select(
        *visit_key, PRODUCT.key, PRICE
    )
    bucket = F.pmod(F.xxhash64(*visit_key), F.lit(_VISIT_BUCKETS))
    bucket_sizes = dict(prices.groupBy(bucket).count().collect())
    total = sum(bucket_sizes.values())
    is_skewed = bucket.isin(
        [
            key
            for key, size in bucket_sizes.items()
            if size > total / _VISIT_BUCKETS + _PRICES_PER_TASK
        ]
    )
    num_partitions = max(
        facts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total / _PRICES_PER_TASK),
    )
    non_skewed = prices.filter(~is_skewed).repartition(num_partitions, *visit_key)
    return _repeats_by_sorting(non_skewed).unionByName(
        _find_duplicates_by_grouping(prices.filter(is_skewed))
    )


def summarise_load_history(facts: DataFrame) -> DataFrame:
    """Return one row per past load with its row count, date range, starting watermark and unknown key counts."""
    loads = facts.groupBy("dt_carga").agg(
        F.count("*").alias("facts"),
        F.min(DAY).alias("first_date"),
        F.max(DAY).alias("last_date"),
        F.count_if(F.col(PRICE).isNull()).alias("null_prices"),
        *(
            F.count_if(F.col(key) == UNKNOWN_KEY).alias(name)
            for name, key in UNKNOWN_COUNTS.items()
        ),
    )
    # An unpartitioned window is safe here: there is only one row per load, regardless of fact volume.
    previous_loads = Window.orderBy("dt_carga").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermark = F.coalesce(
        F.max("last_date").over(previous_loads), F.lit(SENTINEL_DATE)
    ).alias("mark_before")
    return loads.select(
        "dt_carga",
        "facts",
        "first_date",
        "last_date",
        watermark,
        "null_prices",
        *UNKNOWN_COUNTS,
    )


def draw_audit_sample(
    facts: DataFrame, stores: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of ``size`` daily prices per chain, each with its sampling ``weight``.

    Rows with the smallest seeded hashes are selected, so the sample is deterministic regardless of input order.
    A chain's smallest hashes are among its stores' smallest, so only ``size`` rows per store and partition are kept.
    """
    sort_columns = ["ticket", *ITEM_KEY, DAY]
    store_window = Window.partitionBy(STORE.key, PART).orderBy(*sort_columns)
    sample_rank = F.col("draw")
    full_store_window = store_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidates = materialize(
        aggregate_daily_prices(
            facts, Clustering.of(facts, [STORE.key], [PRODUCT.key, DAY])
        )
        .withColumn("ticket", F.xxhash64(F.lit(seed), *ITEM_KEY, DAY))
        .withColumns(
            {
                "draw": F.row_number().over(store_window),
                "prices": F.count("*").over(full_store_window),
            }
        )
        .filter(sample_rank <= size)
    )
    prices = join_lookup(candidates, stores.select(STORE.key, "cd_rede"), STORE.key)
    chain_window = Window.partitionBy("cd_rede").orderBy(*sort_columns)
    sampled = prices.withColumn("draw", F.row_number().over(chain_window)).filter(
        sample_rank <= size
    )
    weight = F.sum("prices") / F.least(F.sum("prices"), F.lit(size))
    weights = (
        prices.filter(sample_rank == 1).groupBy("cd_rede").agg(weight.alias("weight"))
    )
    return sampled.join(weights, "cd_rede").select(
        *ITEM_KEY, DAY, "cd_rede", "price", "weight"
    )
