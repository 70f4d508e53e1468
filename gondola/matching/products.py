"""Fuzzy matching of duplicate products entered under different codes and spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gondola.analytics.distribution import compute_median_prices
from gondola.concurrency import run_in_parallel
from gondola.functions.text import normalise_name
from gondola.functions.units import base_unit
from gondola.operators.components import with_components
from gondola.operators.joins import Lookup, join_lookup, join_lookups
from gondola.operators.pairs import find_matching_pairs
from gondola.operators.selection import first_per_key
from gondola.operators.similarity import find_similar_texts
from gondola.plans.members import deduplicate_catalogue
from gondola.schemas import PRODUCT
from gondola.sources.scratch import materialize


def find_similar_names(products: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return pairs of products with near-duplicate names, ignoring case, accents and punctuation.

    ``similarity`` is the exact Jaccard similarity of the names' trigrams. Names are deduplicated
    before comparison, and products with identical names are never missed.
    """
    name = normalise_name(F.col("ds_produto")).alias("text")
    product_names = products.filter(F.col(PRODUCT.key) > 0).select(PRODUCT.key, name)
    product_names = materialize(product_names).filter(F.length("text") >= 3)
    distinct_names = materialize(
        product_names.groupBy("text").agg(F.min(PRODUCT.key).alias("id"))
    )
    name_ids = join_lookup(product_names, distinct_names, "text").select(
        "id", PRODUCT.key
    )
    a = F.col("a.sk_produto")
    b = F.col("b.sk_produto")

    def find_fuzzy_pairs() -> DataFrame:
        endpoints = materialize(
            find_similar_texts(distinct_names, threshold)
        ).withColumn("id", F.explode(F.array("id_a", "id_b")))
        members = join_lookup(name_ids, endpoints, "id")
        return find_matching_pairs(
            members, ["id_a", "id_b"], F.lit(True), is_a=F.col("id") == F.col("id_a")
        )

    fuzzy_pairs, exact_pairs = run_in_parallel(
        products.sparkSession,
        find_fuzzy_pairs,
        lambda: find_matching_pairs(name_ids, ["id"], a < b),
    )
    return (
        exact_pairs.select(a, b, F.lit(1.0))
        .union(fuzzy_pairs.select(F.least(a, b), F.greatest(a, b), "a.similarity"))
        .toDF("sk_produto_a", "sk_produto_b", "similarity")
    )


def _build_product_features(
    products: DataFrame, catalogue: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return each product code with its median price (``usual_price``) and ``label`` (normalised name and pack size).

    The catalogue is newer and includes the pack unit, so the dimension is only a fallback for retired codes.
    """
    catalogue_products = deduplicate_catalogue(catalogue).withColumn(
        PRODUCT.key, F.lit(0)
    )
    all_products = catalogue_products.unionByName(
        products.filter(F.col(PRODUCT.key) > 0), allowMissingColumns=True
    )
    name = normalise_name(F.regexp_replace("ds_produto", r"\([^)]*\)?", " "))
    label = F.struct(
        name.alias("text"),
        F.col("qtd_medida").alias("quantity"),
        F.col("pack_unit").alias("unit"),
    )
    return (
        first_per_key(all_products, ["cd_produto"], [PRODUCT.key])
        .join(compute_median_prices(facts, products), "cd_produto", "left")
        .withColumn("label", F.when(name != "", label))
        .select(
            "cd_produto", "ds_produto", F.col("usual_price").cast("double"), "label"
        )
    )


def _single_value_or_null(col_name: str) -> Column:
    """Aggregate to the column's distinct non-null value if there is exactly one, otherwise null."""
    return F.when(F.min(col_name) == F.max(col_name), F.min(col_name))


def _group_label_families(labels: DataFrame, threshold: float) -> DataFrame:
    """Assign each ``label`` to a ``family``: a cluster of labels with similar names and equal pack amounts.

    Only labels with a unit are clustered. A label without one joins a family only if it matches exactly one.
    """
    # Block on scaled quantity: equal pack amounts have quantities that are equal or differ by a factor of 1000.
    quantity = F.col("label.quantity")
    base = base_unit(F.col("label.unit"))
    scaled = (
        F.when(quantity >= 1000, quantity / 1000)
        .when(quantity < 1, quantity * 1000)
        .otherwise(quantity)
    )
    matches = find_similar_texts(
        labels.select("id", "label.text", F.round(scaled, 6).alias("scaled")),
        threshold,
        ["scaled"],
    )

    amount = F.struct(
        F.round(quantity / F.coalesce(base.per, F.lit(1)), 9),
        F.coalesce(base.unit, "label.unit"),
    )
    pack = F.struct(
        "id",
        "label.quantity",
        F.when(F.col("label.unit").isNotNull(), amount).alias("amount"),
    )
    lookups = [
        Lookup(
            labels.select(F.col("id").alias(f"id_{side}"), pack.alias(side)),
            [f"id_{side}"],
        )
        for side in "ab"
    ]
    pairs = materialize(join_lookups(matches, lookups).select("a", "b"))
    a = F.col("a")
    b = F.col("b")
    edges = pairs.filter(a.amount == b.amount).select(
        a.id.alias("one"), b.id.alias("other")
    )
    families = materialize(with_components(labels, "id", edges, "family"))

    unitless_pairs = pairs.union(pairs.select(b, a)).filter(
        a.amount.isNull() & b.amount.isNotNull() & (a.quantity == b.quantity)
    )
    candidates = join_lookup(
        unitless_pairs.select(a.id.alias("loose"), "b.id"),
        families.select("id", "family"),
        "id",
    )
    assignments = candidates.groupBy(F.col("loose").alias("id")).agg(
        _single_value_or_null("family").alias("host")
    )
    return families.join(assignments, "id", "left").select(
        "label", F.coalesce("host", "family").alias("family")
    )


def _with_price_bands(features: DataFrame, max_price_ratio: float) -> DataFrame:
    """Add a ``band`` that increments within a family when the ratio of consecutive prices exceeds ``max_price_ratio``.

    A code without a price inherits its label's band, or else its family's, only if that band is unique,
    so it never links two bands.
    """
    price = F.col("usual_price")
    family_window = Window.partitionBy("family").orderBy("usual_price")
    prices = features.select("family", price).dropna().distinct()
    gaps = prices.withColumn(
        "jump", price > F.lag(price).over(family_window) * max_price_ratio
    )
    bands = gaps.select(
        "family", price, F.count_if("jump").over(family_window).alias("band")
    )
    banded = materialize(
        join_lookup(features, bands, ["family", "usual_price"], "left")
    )
    fallbacks = [
        Lookup(
            banded.groupBy(key).agg(_single_value_or_null("band").alias(f"{key}_band")),
            [key],
            "left",
        )
        for key in ("label", "family")
    ]
    return join_lookups(banded, fallbacks).withColumn(
        "band", F.coalesce("band", "label_band", "family_band")
    )


def group_equivalent_products(
    products: DataFrame,
    catalogue: DataFrame,
    facts: DataFrame,
    threshold: float = 0.7,
    max_price_ratio: float = 1.5,
) -> DataFrame:
    """Group equivalent product codes by name, pack amount and price.

    Codes match if they have the same pack amount (1KG equals 1000GR) and a name similarity of at least
    ``threshold``, ignoring text in parentheses. Even identical names are split where the ratio of
    consecutive median prices exceeds ``max_price_ratio``. A code without a unit or price joins at most one
    group. As in ``find_similar_texts``, one in a thousand name pairs exactly at the threshold may be missed.

    Returns one row per code, with the lowest code in its group as ``group_code``, the ``group_size``,
    its median price (``usual_price``) and the ``lowest_group_price``.
    """
    features = materialize(_build_product_features(products, catalogue, facts))
    labelled = features.filter(F.col("label").isNotNull())
    labels = materialize(labelled.groupBy("label").agg(F.min("cd_produto").alias("id")))
    features = materialize(
        join_lookup(features, _group_label_families(labels, threshold), "label", "left")
    )
    group_key = F.struct(
        F.coalesce("family", "cd_produto").alias("family"), "band"
    ).alias("goods")
    grouped = _with_price_bands(features, max_price_ratio).select(
        "cd_produto", "ds_produto", "usual_price", group_key
    )
    grouped = materialize(grouped)
    group_stats = grouped.groupBy("goods").agg(
        F.min("cd_produto").alias("group_code"),
        F.count("*").alias("group_size"),
        F.min("usual_price").alias("lowest_group_price"),
    )
    return join_lookup(grouped, group_stats, "goods").select(
        "cd_produto",
        "ds_produto",
        "group_code",
        "group_size",
        "usual_price",
        "lowest_group_price",
    )
