"""Report queries that apply the saved filter values to the warehouse in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola.functions.predicates import ALL, all_except, only
from gondola.reports import filters, variety
from gondola.warehouse import Warehouse

# Default dashboard filter values.
PRODUCT = "Broa Tavolim"
SEARCH_TEXT = "broa"
DRINKS = only("SUCOS, CHÁS E AFINS")
FRESH_PRODUCE = only("HORTA E POMAR")
NEIGHBOURHOODS = all_except(43)
STORES = all_except("160032")
CATEGORY_COLUMNS = {
    "padaria": "PADARIA DA CASA",
    "sucos": "SUCOS, CHÁS E AFINS",
    "horta": "HORTA E POMAR",
    "graos": "GRÃOS E FARELOS",
    "acougue": "AÇOUGUE",
    "geladeira": "GELADEIRA",
    "despensa": "DESPENSA",
    "faxina": "CASA E FAXINA",
    "cuidado": "CUIDADO PESSOAL",
    "doces": "DOCES E PETISCOS",
    "temperos": "TEMPEROS",
    "sopas": "SOPAS E CALDOS",
    "festas": "FESTAS DO ANO",
}


def packaging_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct products observed for each packaging type."""
    return variety.count_products_by_packaging(Warehouse(spark, data_dir))


def product_variety_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by the number of distinct products observed in their selected stores."""
    return variety.count_products_by_company(Warehouse(spark, data_dir), STORES)


def filter_member_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values for the category, neighbourhood and product filters."""
    selections = {
        "ds_categoria": DRINKS,
        "cd_bairro": NEIGHBOURHOODS,
        "ds_produto": ALL,
    }
    return filters.get_member_domains(Warehouse(spark, data_dir), selections)
