"""Derived tables rebuilt by full refresh. Readers see the old version until the new one is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.analytics.items import ITEM_KEY, latest_prices
from gondola.functions.money import currency_text
from gondola.operators.joins import Lookup, join_lookups
from gondola.reports.prices import product_panels
from gondola.reports.star import star_join
from gondola.schemas import DAY, FACTS, PRICE, PRODUCT, STORE
from gondola.sources.delimited import DelimitedTable
from gondola.sources.table import MONTH, month_partition_value
from gondola.warehouse import Warehouse

WIDE_SNAPSHOT = "wide_snapshot"
PRODUCT_PANELS = "product_panels"


def refresh_snapshot(warehouse: Warehouse) -> DataFrame:
    """Rebuild and return the denormalized snapshot used by BI tools.

    ``chain_label``, used for chart labels, is the chain name, or an empty string when the price is null.
    Facts are sorted by month before the dimension joins, so the wide rows are written without another sort.
    """
    chain_label = F.when(F.col(PRICE).isNotNull(), F.col("ds_rede")).otherwise("")
    snapshot = warehouse.table(WIDE_SNAPSHOT, month_of=DAY)
    wide_df = star_join(
        warehouse, clustered=True, sorted_by={MONTH: month_partition_value(DAY)}
    )
    return snapshot.replace(wide_df.withColumn("chain_label", chain_label)).read()


def refresh_product_panels(warehouse: Warehouse) -> DataFrame:
    """Rebuild the dashboard panels for all products. Storing them in one table keeps them consistent."""
    return warehouse.table(PRODUCT_PANELS).replace(product_panels(warehouse)).read()


def price_list(warehouse: Warehouse) -> DataFrame:
    """Return the latest price per product and store, regardless of age, as a number and as a currency string."""
    prices = latest_prices(warehouse.read(FACTS))
    stores = warehouse.read(STORE.table).select(
        STORE.key, "cd_estabelecimento", "ds_rede"
    )
    products = warehouse.read(PRODUCT.table).select(PRODUCT.key, "ds_produto")
    enriched_df = join_lookups(
        prices, [Lookup(stores, [STORE.key]), Lookup(products, [PRODUCT.key])]
    )
    price_text = currency_text(F.col("price")).alias("price_text")
    return enriched_df.select(
        *ITEM_KEY,
        "cd_estabelecimento",
        "ds_rede",
        "ds_produto",
        DAY,
        "price",
        price_text,
    )


def export_prices(warehouse: Warehouse, output_path: str) -> DelimitedTable:
    """Write the price list as delimited files, overwriting any previous export.

    Call ``folders()`` on the returned table to locate the files.
    """
    export_table = DelimitedTable(warehouse.spark, output_path)
    export_table.replace(price_list(warehouse))
    return export_table
