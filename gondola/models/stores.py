"""Store price levels, overall and by category."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.analytics.items import (
    ITEM_KEY,
    filter_valid_item_facts,
    log_price_aggregates,
)
from gondola.operators.effects import fit_row_effects
from gondola.operators.joins import Lookup, join_lookup, join_lookups
from gondola.operators.numbering import number_rows
from gondola.schemas import PRICE, STORE
from gondola.sources.scratch import materialize

_STORES_PER_PARTITION = 100_000
_MIN_PARTITIONS = 4
# Profiles are rounded to this many decimals so that floating-point summation order cannot change them.
_PROFILE_DECIMALS = 12


def estimate_price_levels(facts: DataFrame) -> DataFrame:
    """Estimate each store's ``price_level`` (100 is average), controlling for product mix.

    The mean log price of every store and product pair is fitted as a store effect plus a product
    effect. Only stores connected through shared products are comparable; a store that shares none gets 100.
    """
    cells = (
        filter_valid_item_facts(facts)
        .groupBy(*ITEM_KEY)
        .agg(F.avg(F.ln(PRICE)))
        .toDF("row", "column", "value")
    )
    return (
        fit_row_effects(cells)
        .select("row", "cells", 100 * F.exp("effect"))
        .toDF(STORE.key, "products", "price_level")
    )


def build_category_profiles(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Build each store's ``profile``: per category, its mean log price deviation from the products' overall means.

    The array has one entry per category, in alphabetical order, and 0 where the store has no facts.
    """
    items = materialize(
        filter_valid_item_facts(facts).groupBy(*ITEM_KEY).agg(*log_price_aggregates())
    )
    product_means = items.groupBy("sk_produto").agg(
        (F.sum("logs") / F.sum("n")).alias("usual")
    )
    product_categories = products.select("sk_produto", "ds_categoria").dropna()
    deviation = F.round(
        F.sum(F.col("logs") - F.col("n") * F.col("usual")) / F.sum("n"),
        _PROFILE_DECIMALS,
    )
    category_deviations = materialize(
        join_lookups(
            items,
            [
                Lookup(product_categories, ["sk_produto"]),
                Lookup(product_means, ["sk_produto"]),
            ],
        )
        .groupBy(STORE.key, "ds_categoria")
        .agg(F.sum("n").alias("n"), deviation.alias("deviation"))
    )
    category_indices = number_rows(
        category_deviations.select("ds_categoria").distinct(), ["ds_categoria"], "axis"
    )
    all_indices = F.sequence(F.lit(1), F.lit(category_indices.count()))
    deviation_by_index = F.map_from_entries(
        F.collect_list(F.struct("axis", "deviation"))
    )
    profile = F.transform(
        all_indices,
        lambda index: F.coalesce(F.try_element_at("by_axis", index), F.lit(0)),
    )
    return (
        join_lookup(category_deviations, category_indices, "ds_categoria")
        .groupBy(STORE.key)
        .agg(F.sum("n").alias("facts"), deviation_by_index.alias("by_axis"))
        .select(STORE.key, "facts", profile.alias("profile"))
    )


def _with_centroid_distances(clustered: DataFrame) -> DataFrame:
    """Add each store's ``segment`` and its Euclidean ``distance`` from the cluster centroid."""
    centroid = vector_to_array(Summarizer.mean(array_to_vector(F.col("profile"))))
    centroids = clustered.groupBy("cluster").agg(
        F.min(STORE.key).alias("segment"), centroid.alias("mean")
    )
    squared_diffs = F.zip_with(
        "profile", "mean", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return clustered.join(F.broadcast(centroids), "cluster").withColumn(
        "distance", distance
    )


def _fill_empty_clusters(clustered: DataFrame, num_clusters: int) -> DataFrame:
    """Reseed each cluster that k-means left empty with the profile farthest from its centroid."""
    used_clusters = {
        row.cluster for row in clustered.select("cluster").distinct().collect()
    }
    for cluster in sorted(set(range(num_clusters)) - used_clusters):
        candidates = _with_centroid_distances(clustered).filter(
            F.col("distance") > 10.0**-_PROFILE_DECIMALS
        )
        if (
            farthest := candidates.orderBy(F.desc("distance"), STORE.key).first()
        ) is None:
            break
        reassigned = F.when(
            F.col("profile") == F.lit(farthest.profile), cluster
        ).otherwise(F.col("cluster"))
        clustered = clustered.withColumn("cluster", reassigned)
    return clustered


def segment_stores_by_price(
    facts: DataFrame, products: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster stores into ``num_segments`` segments using k-means on their category price profiles.

    A ``segment`` is identified by its lowest store key. There are fewer segments only if there are
    fewer distinct profiles.
    """
    profiles = materialize(build_category_profiles(facts, products))
    num_stores = profiles.count()
    clustered = profiles.withColumn("cluster", F.lit(0))
    if num_stores > 1 and num_segments > 1:
        # k-means initialization samples per partition. Partitioning that depends only on the stores is reproducible.
        num_partitions = max(num_stores // _STORES_PER_PARTITION, _MIN_PARTITIONS)
        points = profiles.repartition(num_partitions, STORE.key).sortWithinPartitions(
            STORE.key
        )
        points = points.withColumn("features", array_to_vector(F.col("profile")))
        model = KMeans(
            k=num_segments,
            seed=seed,
            initSteps=4,
            maxIter=200,
            tol=1e-6,
            predictionCol="cluster",
        ).fit(points)
        clustered = _fill_empty_clusters(
            materialize(model.transform(points).drop("features")), num_segments
        )
    return _with_centroid_distances(clustered).select(
        STORE.key, "facts", "segment", "distance"
    )
