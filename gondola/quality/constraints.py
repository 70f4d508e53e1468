"""Checks for the constraints declared in the warehouse schema, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.schemas import DAY, DIMENSIONS, FACTS, STAR_SCHEMAS, Dimension
from gondola.warehouse import Warehouse

# The nullable columns of each declared table; all other columns are required.
OPTIONAL_COLUMNS = {
    "d_bairro": (),
    "d_embalagem": ("ds_embalagem_sigla",),
    "d_estabelecimento": (),
    "d_produto": ("ds_categoria",),
    "d_unidade_medida": ("ds_unidade_medida", "ds_unidade_medida_sigla"),
    "f_pesquisa": ("sk_data", "dt_carga"),
}
REQUIRED_COLUMNS = {
    table: [name for name in STAR_SCHEMAS[table].names if name not in optional]
    for table, optional in OPTIONAL_COLUMNS.items()
}
# The declared widths of text columns, in characters.
COLUMN_WIDTHS = {
    "d_bairro": {"ds_bairro": 20, "no_cidade": 30},
    "d_embalagem": {"ds_embalagem": 30, "ds_embalagem_sigla": 3},
    "d_estabelecimento": {
        "ds_endereco": 40,
        "nu_endereco": 5,
        "ds_complemento_endereco": 200,
        "nu_telefone": 15,
        "ds_rede": 15,
        "ds_razao_social": 50,
    },
    "d_produto": {"ds_produto": 80, "ds_categoria": 60},
    "d_unidade_medida": {"ds_unidade_medida": 30, "ds_unidade_medida_sigla": 2},
}


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _aggregate_per_column(
    warehouse: Warehouse, table: str, aggregations: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Return one row of aggregates per column, computed in a single table scan."""
    rows = F.array(
        *(
            F.struct(F.lit(name).alias("column_name"), *exprs)
            for name, exprs in aggregations.items()
        )
    )
    return (
        warehouse.read(table)
        .agg(rows.alias("rows"))
        .select(F.lit(table).alias("table_name"), F.inline("rows"))
    )


def find_duplicate_keys(warehouse: Warehouse) -> DataFrame:
    """Find duplicate surrogate and natural keys in each dimension.

    Reserved rows are excluded from the natural key check because those in the date dimension share one date.
    """

    def find_duplicates(
        df: DataFrame, table: str, key_kind: str, columns: Sequence[str]
    ) -> DataFrame:
        counts = (
            df.groupBy(*columns)
            .agg(F.count("*").alias("row_count"))
            .filter(F.col("row_count") > 1)
        )
        value = F.concat_ws("/", *(F.col(name).cast("string") for name in columns))
        return counts.select(
            F.lit(table).alias("table_name"),
            F.lit(key_kind).alias("key_kind"),
            value.alias("key_value"),
            "row_count",
        )

    duplicates = []
    for dimension in DIMENSIONS:
        df = warehouse.read(dimension.table)
        members = df.filter(F.col(dimension.key) > 0)
        duplicates.append(
            find_duplicates(df, dimension.table, "surrogate", [dimension.key])
        )
        duplicates.append(
            find_duplicates(
                members,
                dimension.table,
                "natural",
                list(dimension.natural_key.values()),
            )
        )
    return _union_all(duplicates)


def count_nulls(
    warehouse: Warehouse, required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return the row count and null count for every required column."""

    def build_aggregations(name: str) -> list[Column]:
        return [
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
        ]

    return _union_all(
        _aggregate_per_column(
            warehouse, table, {name: build_aggregations(name) for name in columns}
        )
        for table, columns in required.items()
    )


def count_length_violations(
    warehouse: Warehouse, widths: Mapping[str, Mapping[str, int]] = COLUMN_WIDTHS
) -> DataFrame:
    """Count the values that exceed each text column's declared width, and report the maximum length."""

    def build_aggregations(name: str, width: int) -> list[Column]:
        length = F.length(name)
        return [
            F.lit(width).alias("max_allowed"),
            F.count_if(length > width).alias("too_long"),
            F.max(length).alias("longest"),
        ]

    return _union_all(
        _aggregate_per_column(
            warehouse,
            table,
            {
                name: build_aggregations(name, width)
                for name, width in column_widths.items()
            },
        )
        for table, column_widths in widths.items()
    )


def find_orphan_keys(warehouse: Warehouse) -> DataFrame:
    """Find foreign keys missing from their dimension, with the count and date range of the affected facts.

    A two-column scan per dimension is faster than unpivoting all keys in a single scan. Facts are
    aggregated to one row per key first, so their volume and skew do not affect the joins.
    """
    tables = warehouse.read_star()

    def find_orphans(dimension: Dimension) -> DataFrame:
        return (
            tables[FACTS]
            .groupBy(F.col(dimension.key).alias("missing_key"))
            .agg(
                F.count("*").alias("facts"),
                F.min(DAY).alias("first_date"),
                F.max(DAY).alias("last_date"),
            )
            .join(
                tables[dimension.table],
                F.col("missing_key") == F.col(dimension.key),
                "left_anti",
            )
            .select(F.lit(dimension.table).alias("table_name"), "*")
        )

    return _union_all(map(find_orphans, DIMENSIONS))
