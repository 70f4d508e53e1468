"""Price comparisons across stores, chains, locations and pack sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gondola.analytics.items import (
    ITEM_KEY,
    filter_valid_item_facts,
    last_survey_day,
    latest_prices,
    log_price_aggregates,
    filter_valid_product_facts,
)
from gondola.functions.dates import month_start
from gondola.functions.money import mean_from_total
from gondola.functions.predicates import all_positive
from gondola.functions.units import base_unit
from gondola.operators.joins import Lookup, join_lookup, join_lookups
from gondola.operators.numbering import number_rows
from gondola.operators.pairs import find_matching_pairs
from gondola.operators.quantiles import compute_medians
from gondola.schemas import DAY, PRICE
from gondola.sources.scratch import materialize


def _chain_lookup(stores: DataFrame) -> Lookup:
    return Lookup(
        stores.select("sk_estabelecimento", "cd_rede"), ["sk_estabelecimento"]
    )


def find_cheapest_stores(
    facts: DataFrame, top_n: int = 3, max_age_days: int = 30
) -> DataFrame:
    """Return the ``top_n`` stores with the lowest current price per product, breaking ties by most recent date.

    A price is current if it is the item's latest and at most ``max_age_days`` older than the
    latest fact. Each task shuffles only its local top rows per product.
    """
    current_prices = latest_prices(
        facts.filter(F.col(DAY) >= F.date_sub(last_survey_day(facts), max_age_days))
    )
    rank_window = Window.partitionBy("sk_produto").orderBy(
        "price", F.desc(DAY), "sk_estabelecimento"
    )
    ranked = current_prices.withColumn("position", F.row_number().over(rank_window))
    return ranked.filter(F.col("position") <= top_n).select(
        "sk_produto", "position", "sk_estabelecimento", "price", DAY
    )


def compute_basket_costs(facts: DataFrame, basket_size: int = 5) -> DataFrame:
    """Rank stores each month by the total cost of the ``basket_size`` most widely stocked products.

    Uses each product's latest daily price in the month. Stores missing any basket product are
    excluded, since a partial basket would understate the cost. Stores with equal costs share a rank.
    """
    store_counts = (
        filter_valid_item_facts(facts)
        .groupBy("sk_produto")
        .agg(F.count_distinct("sk_estabelecimento").alias("stores"))
    )
    basket = [
        row.sk_produto
        for row in store_counts.orderBy(F.desc("stores"), "sk_produto").take(
            basket_size
        )
    ]
    costs = (
        latest_prices(facts.filter(F.col("sk_produto").isin(basket)), month_start(DAY))
        .groupBy("month_start", "sk_estabelecimento")
        .agg(F.sum("price").alias("basket_cost"), F.count("*").alias("found"))
        .filter(F.col("found") == len(basket))
    )
    # Rank with one distributed sort, since a window by month would put every store in a single partition.
    numbered = number_rows(
        costs, ["month_start", "basket_cost", "sk_estabelecimento"], "place"
    )
    cost_offsets = numbered.groupBy("month_start", "basket_cost").agg(
        F.min("place").alias("first_of_cost")
    )
    month_offsets = numbered.groupBy("month_start").agg(
        F.min("place").alias("first_of_month")
    )
    with_offsets = join_lookups(
        numbered,
        [
            Lookup(cost_offsets, ["month_start", "basket_cost"]),
            Lookup(month_offsets, ["month_start"]),
        ],
    )
    rank = F.col("first_of_cost") - F.col("first_of_month") + 1
    return with_offsets.select(
        "month_start", "sk_estabelecimento", "basket_cost", rank.alias("cost_rank")
    )


def compute_chain_price_levels(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute each chain's price level relative to the market for the same product and month (market = 100).

    Geometric means make the level independent of the chain's product mix.
    """
    market_keys = ["sk_produto", "month_start"]
    prices = join_lookups(
        filter_valid_item_facts(facts).select(*ITEM_KEY, month_start(DAY), PRICE),
        [_chain_lookup(stores)],
    )
    chain_totals = materialize(
        prices.groupBy("cd_rede", *market_keys).agg(*log_price_aggregates())
    )
    market_prices = chain_totals.groupBy(*market_keys).agg(
        (F.sum("logs") / F.sum("n")).alias("market_log")
    )
    log_ratio_sum = F.sum(F.col("logs") - F.col("n") * F.col("market_log"))
    return (
        join_lookup(chain_totals, market_prices, market_keys)
        .groupBy("cd_rede")
        .agg(
            F.sum("n").alias("observations"),
            F.count_distinct("sk_produto").alias("products"),
            (100 * F.exp(log_ratio_sum / F.sum("n"))).alias("price_level"),
        )
    )


def compare_competing_chains(
    facts: DataFrame, stores: DataFrame, neighbourhoods: DataFrame
) -> DataFrame:
    """Count how often each chain was cheaper, for every pair of competing chains.

    Chains compete when they offer the same product in the same neighbourhood and month. Facts are
    pre-aggregated to each chain's lowest price at that grain, and the pairs are counted as they
    are generated.
    """
    market_keys = ["cd_bairro", "sk_produto", "month_start"]
    prices = (
        filter_valid_item_facts(facts)
        .filter(all_positive("sk_bairro"))
        .select(*ITEM_KEY, "sk_bairro", month_start(DAY), PRICE)
    )
    neighbourhood_lookup = Lookup(
        neighbourhoods.select("sk_bairro", "cd_bairro"), ["sk_bairro"]
    )
    prices = join_lookups(prices, [_chain_lookup(stores), neighbourhood_lookup])
    offers = prices.groupBy(*market_keys, "cd_rede").agg(F.min(PRICE).alias("offer"))
    offer_a = F.col("a.offer")
    offer_b = F.col("b.offer")
    return (
        find_matching_pairs(
            offers, market_keys, F.col("a.cd_rede") < F.col("b.cd_rede")
        )
        .groupBy(
            F.col("a.cd_rede").alias("chain_a"), F.col("b.cd_rede").alias("chain_b")
        )
        .agg(
            F.count("*").alias("comparisons"),
            F.count_if(offer_a < offer_b).alias("a_cheaper"),
            F.count_if(offer_b < offer_a).alias("b_cheaper"),
            F.count_if(offer_a == offer_b).alias("same_price"),
        )
    )


def compute_unit_prices(
    facts: DataFrame, products: DataFrame, units: DataFrame
) -> DataFrame:
    """Compute each product's mean price per kilogram or litre and its ratio to the category median."""
    quantity = F.col("qtd_medida")
    products_with_quantity = products.filter((quantity > 0) & (quantity < float("inf")))
    conversion = base_unit(F.col("ds_unidade_medida_sigla"))
    convertible_units = units.select(
        "sk_unidade_medida", conversion.alias("base")
    ).filter(F.col("base").isNotNull())

    prices = filter_valid_product_facts(facts).select(
        "sk_produto", "sk_unidade_medida", PRICE
    )
    prices = join_lookup(prices, convertible_units, "sk_unidade_medida")
    unit_prices = materialize(
        prices.groupBy("sk_produto", F.col("base.unit").alias("base_unit"))
        .agg(
            F.count("*").alias("observations"),
            F.avg(F.col(PRICE).cast("double") * F.col("base.per")).alias("scaled"),
        )
        .join(products_with_quantity, "sk_produto")
        .select(
            "sk_produto",
            F.struct("base_unit", "ds_categoria").alias("shelf"),
            "observations",
            (F.col("scaled") / quantity).alias("unit_price"),
        )
    )
    relative_price = F.try_divide("unit_price", "median").alias("relative_price")
    with_medians = join_lookup(
        unit_prices, compute_medians(unit_prices, ["shelf"], "unit_price"), "shelf"
    )
    return with_medians.select(
        "sk_produto", "shelf.*", "observations", "unit_price", relative_price
    )


def rollup_prices_by_location(
    facts: DataFrame, neighbourhoods: DataFrame, products: DataFrame
) -> DataFrame:
    """Roll up mean prices and store counts at four nested grains: total, category, city and neighbourhood."""
    rollup_columns = ["ds_categoria", "no_cidade", "cd_bairro"]
    enriched_facts = join_lookups(
        facts.filter(F.col(PRICE).isNotNull()).select(*ITEM_KEY, "sk_bairro", PRICE),
        [
            Lookup(
                neighbourhoods.select("sk_bairro", "no_cidade", "cd_bairro"),
                ["sk_bairro"],
            ),
            Lookup(products.select("sk_produto", "ds_categoria"), ["sk_produto"]),
        ],
    )
    # Pre-aggregate by store, since rollup replicates its input once per grouping set.
    store_totals = enriched_facts.groupBy(*rollup_columns, "sk_estabelecimento").agg(
        F.count("*").alias("n"), F.sum(PRICE).alias("total")
    )
    grain = F.get(
        F.lit(["neighbourhood", "city", "category", "total"]),
        F.bit_count(F.grouping_id()),
    )
    return (
        store_totals.rollup(*rollup_columns)
        .agg(
            grain.alias("grain"),
            F.sum("n").alias("observations"),
            F.count_distinct("sk_estabelecimento").alias("stores"),
            mean_from_total(F.sum("total"), F.sum("n")).alias("avg_price"),
        )
        .select("grain", *rollup_columns, "observations", "stores", "avg_price")
    )
