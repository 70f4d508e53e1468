"""Dry runs of the loads over a directory of tables. Each uses a scratch warehouse and never modifies ``data_dir``."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola.operators.selection import extract
from gondola.plans import members
from gondola.schemas import (
    CALENDAR,
    DATE,
    LONG,
    PRODUCT,
    STAGED_CATALOGUE,
    STAGED_SURVEY,
    SURVEY_FIELDS,
    TEXT,
    struct,
)
from gondola.sources.literals import create_literal_df
from gondola.sources.scratch import new_scratch_path
from gondola.warehouse import Warehouse

SLICED_MONTH = (date(2019, 7, 1), date(2019, 7, 31))


def _parquet_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def extract_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw chain, branch and product codes of staged rows with a non-null price."""
    column_mapping = {
        "codigo_estabelecimento": "cd_rede",
        "codigo_estabelecimento_filial": "cd_filial",
        "codigo_produto": "cd_produto",
    }
    staged = Warehouse(spark, data_dir).read(STAGED_SURVEY)
    return extract(
        staged,
        column_mapping,
        where=F.col("preco_pesquisado").isNotNull(),
        distinct=True,
    )
