"""Helpers for building small test tables and comparing Spark results with DuckDB."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from gondola.schemas import CATALOGUE_FIELDS, LINES_SCHEMA, TABLE_SCHEMAS
from gondola.sources.table import Table

INPUT_SCHEMAS = {
    "csv_pesquisa": LINES_SCHEMA,
    "csv_produto": LINES_SCHEMA,
    **TABLE_SCHEMAS,
}
DUCKDB_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}
LOAD_TIME = datetime(2020, 1, 20, 6)
RICE_PRODUCT = ("7", "Arroz", "GRÃOS", "5KG")
CATALOGUE_TEXT = ";".join(CATALOGUE_FIELDS).upper() + "\n7;Arroz;GRÃOS;SC;5KG\n"

# A valid survey row. The store, phone number and all names are synthetic.
SURVEY_ROW = {
    "data_pesquisa": "01/07/2019",
    "preco_pesquisado": "4,59",
    "codigo_produto": "7",
    "codigo_estabelecimento": "3",
    "codigo_estabelecimento_filial": "1",
    "endereco_estabelecimento": "RUA UM",
    "numero_endereco_estabelecimento": "10",
    "complemento_endereco_estabelecimento": None,
    "telefone_estabelecimento": "1000000001",
    "estabelecimento_rede": "REDE A",
    "estabelecimento_razao_social": "EMPRESA A",
    "codigo_bairro": "5",
    "descricao_bairro": "CENTRO",
    "cidade_estabelecimento": "VILA NOVA",
    "codigo_tipo_embalagem_produto": "1",
    "tipo_embalagem_produto_descricao": "SACO",
    "tipo_embalagem_produto_sigla": "SC",
    "codigo_tipo_unidade_medida_produto": "2",
    "tipo_unidade_medida_produto_descricao": "QUILO",
    "tipo_unidade_medida_produto_sigla": "KG",
}


def get_sample_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(rows: list, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Build a DataFrame from tuples or dicts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_survey_rows(*overrides: dict) -> list[dict]:
    """Build one staged row per dict of ``SURVEY_ROW`` overrides, with line IDs starting at 1."""
    file_metadata = {
        "file_name": "delivery.csv",
        "received_at": datetime(2019, 7, 2, 18),
    }
    return [
        {"line_id": line_id, **file_metadata, **SURVEY_ROW, **override}
        for line_id, override in enumerate(overrides, 1)
    ]


def make_fact(
    store: int, product: int, day: date | str, price: str | None, **overrides
) -> dict:
    default_keys = dict.fromkeys(
        ["sk_data", "sk_bairro", "sk_unidade_medida", "sk_embalagem"], 1
    )
    return {
        **default_keys,
        "sk_estabelecimento": store,
        "sk_produto": product,
        "dt_pesquisa": date.fromisoformat(day) if isinstance(day, str) else day,
        "vl_preco_pesquisado": None if price is None else Decimal(price),
        "dt_carga": datetime(2019, 7, 1, 6),
        **overrides,
    }


def sort_rows(rows) -> list[tuple]:
    """Sort rows as tuples, nulls first. Floats only break ties, since they may differ by rounding error."""

    def sort_key(row: tuple):
        exact_key = [
            (0, 0) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def list_paths(directory: Path | str) -> set[Path]:
    return set(Path(directory).rglob("*"))


def run_sql(statement: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB statement over the Parquet tables in ``data_dir`` and return its Spark-style dtypes and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        result = connection.sql(statement)
        type_names = [str(dtype).lower() for dtype in result.types]
        dtypes = [
            (name, DUCKDB_TYPE_NAMES.get(dtype, dtype))
            for name, dtype in zip(result.columns, type_names)
        ]
        return dtypes, result.fetchall()


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        for left, right in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(left, float) and isinstance(right, float)
            assert (
                math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
                if both_floats
                else left == right
            ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(statement, data_dir)
    assert df.dtypes == expected_dtypes, (df.dtypes, expected_dtypes)
    assert_same_rows(df.collect(), expected_rows)


def make_staged_survey_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    return make_df(spark, make_survey_rows(*overrides), TABLE_SCHEMAS["stg_pesquisa"])


def make_staged_catalogue_df(spark: SparkSession, *products: tuple) -> DataFrame:
    """Build a staged catalogue from (code, description, category, pack size) tuples, numbered in input order."""
    rows = [
        (line_id, *product[:3], None, product[3])
        for line_id, product in enumerate(products, 1)
    ]
    return make_df(spark, rows, TABLE_SCHEMAS["stg_produto"])


def make_facts_df(spark: SparkSession, facts: list[dict]) -> DataFrame:
    return make_df(spark, facts, TABLE_SCHEMAS["f_pesquisa"])


def make_survey_csv(*rows: dict | str) -> str:
    """Build survey CSV text with a header. Each argument is a dict of ``SURVEY_ROW`` overrides or a literal line."""
    lines = [
        (
            row
            if isinstance(row, str)
            else ";".join(value or "" for value in {**SURVEY_ROW, **row}.values())
        )
        for row in rows
    ]
    return "\n".join([";".join(SURVEY_ROW).upper(), *lines, ""])


def fail_once_before_publish(monkeypatch, table_name: str) -> None:
    """Make the next non-empty write to a table fail after its files are written, but before they are published."""
    original_publish = Table._publish
    pending_failures = [True]

    def publish_or_fail(table, current, parts, *args):
        if (
            parts
            and table.location.endswith(f"warehouse/{table_name}")
            and pending_failures
            and pending_failures.pop()
        ):
            raise OSError("stopped by the test")
        original_publish(table, current, parts, *args)

    monkeypatch.setattr(Table, "_publish", publish_or_fail)
