"""Distinct product counts. Prices are ignored, and all unknown products count as a single product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.functions.predicates import ALL, Selection
from gondola.functions.text import label_with_abbreviation
from gondola.operators.numbering import number_rows
from gondola.reports.star import compute_partial_totals
from gondola.warehouse import Warehouse


def count_products_by_packaging(
    warehouse: Warehouse, categories: Selection = ALL
) -> DataFrame:
    """Return the exact distinct product count per packaging type, with a label for charts."""
    packaging_columns = ["ds_embalagem", "ds_embalagem_sigla"]
    return (
        compute_partial_totals(
            warehouse, [*packaging_columns, "cd_produto"], ds_categoria=categories
        )
        .groupBy(*packaging_columns)
        .agg(F.count_distinct("cd_produto").alias("products"))
        .select(
            *packaging_columns,
            label_with_abbreviation(*map(F.col, packaging_columns)).alias("label"),
            "products",
        )
    )


def count_products_by_company(
    warehouse: Warehouse, stores: Selection = ALL
) -> DataFrame:
    """Rank companies (by legal name) by exact distinct product count. ``stores`` filters by store code."""
    product_counts = (
        compute_partial_totals(
            warehouse, ["ds_razao_social", "cd_produto"], cd_estabelecimento=stores
        )
        .groupBy("ds_razao_social")
        .agg(F.count_distinct("cd_produto").alias("products"))
    )
    return number_rows(
        product_counts,
        [F.desc("products"), F.asc_nulls_last("ds_razao_social")],
        "position",
    )
