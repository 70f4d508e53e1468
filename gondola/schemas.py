"""The data model: two raw inputs, six dimensions and one fact table.

Stored columns have Portuguese names; the README has a glossary.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)

# Reserved members of every dimension: not provided, not applicable and unknown.
RESERVED_LABELS = {-1: "Não informado", -2: "Não aplicável", -3: "Desconhecido"}
UNKNOWN_KEY = -3
# Date of the reserved calendar rows, and the high-water mark when the fact table is empty.
SENTINEL_DATE = date(1900, 1, 1)


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Fields of the price survey and catalogue files, in file order.
SURVEY_FIELDS = (
    "data_pesquisa",
    "preco_pesquisado",
    "codigo_produto",
    "codigo_estabelecimento",
    "codigo_estabelecimento_filial",
    "endereco_estabelecimento",
    "numero_endereco_estabelecimento",
    "complemento_endereco_estabelecimento",
    "telefone_estabelecimento",
    "estabelecimento_rede",
    "estabelecimento_razao_social",
    "codigo_bairro",
    "descricao_bairro",
    "cidade_estabelecimento",
    "codigo_tipo_embalagem_produto",
    "tipo_embalagem_produto_descricao",
    "tipo_embalagem_produto_sigla",
    "codigo_tipo_unidade_medida_produto",
    "tipo_unidade_medida_produto_descricao",
    "tipo_unidade_medida_produto_sigla",
)
CATALOGUE_FIELDS = (
    "codigo_produto",
    "produto_descricao",
    "categoria_produto",
    "tipo_embalagem_produto_sigla",
    "unidade",
)

LINES_SCHEMA = struct(line_id=LONG, file_name=TEXT, line_text=TEXT)

STAGED_SURVEY = "stg_pesquisa"
STAGED_SURVEY_SCHEMA = struct(
    line_id=LONG, file_name=TEXT, received_at=TIME, **dict.fromkeys(SURVEY_FIELDS, TEXT)
)
STAGED_CATALOGUE = "stg_produto"
STAGED_CATALOGUE_SCHEMA = struct(line_id=LONG, **dict.fromkeys(CATALOGUE_FIELDS, TEXT))


@dataclass(frozen=True, eq=False)
class Dimension:
    """An insert-only dimension table whose first column is its surrogate key.

    ``natural_key`` maps each natural key column of a typed survey row to the corresponding
    dimension column.
    """

    table: str
    schema: StructType
    natural_key: Mapping[str, str]

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def attributes(self) -> list[str]:
        return self.schema.names[1:]

    @property
    def code_names(self) -> list[str]:
        return list(self.natural_key)

    def codes(self) -> list[Column]:
        """Return the natural key columns aliased to match typed survey rows, casting zero-padded strings to long."""
        return [
            (
                F.col(dim_col).try_cast(LONG)
                if self.schema[dim_col].dataType == TEXT
                else F.col(dim_col)
            ).alias(name)
            for name, dim_col in self.natural_key.items()
        ]


CALENDAR = Dimension(
    "d_data",
    struct(
        sk_data=LONG,
        dt_referencia=DATE,
        dt_ano=INT,
        dt_trimestre=INT,
        dt_mes=INT,
        dt_dia=INT,
        nu_dia_do_ano=INT,
        ds_estacao=TEXT,
        nu_semana=INT,
        nu_dia_da_semana=INT,
        ds_dia_da_semana=TEXT,
    ),
    {"dt_pesquisa": "dt_referencia"},
)
NEIGHBOURHOOD = Dimension(
    "d_bairro",
    struct(sk_bairro=LONG, cd_bairro=LONG, ds_bairro=TEXT, no_cidade=TEXT),
    {"cd_bairro": "cd_bairro"},
)
PACKAGING = Dimension(
    "d_embalagem",
    struct(
        sk_embalagem=LONG, cd_embalagem=LONG, ds_embalagem=TEXT, ds_embalagem_sigla=TEXT
    ),
    {"cd_embalagem": "cd_embalagem"},
)
STORE = Dimension(
    "d_estabelecimento",
    struct(
        sk_estabelecimento=LONG,
        cd_estabelecimento=TEXT,
        cd_rede=TEXT,
        cd_filial=TEXT,
        ds_endereco=TEXT,
        nu_endereco=TEXT,
        ds_complemento_endereco=TEXT,
        nu_telefone=TEXT,
        ds_rede=TEXT,
        ds_razao_social=TEXT,
    ),
    {"chain": "cd_rede", "branch": "cd_filial"},
)
PRODUCT = Dimension(
    "d_produto",
    struct(
        sk_produto=LONG,
        cd_produto=LONG,
        ds_produto=TEXT,
        ds_categoria=TEXT,
        qtd_medida=DOUBLE,
    ),
    {"cd_produto": "cd_produto"},
)
UNIT = Dimension(
    "d_unidade_medida",
    struct(
        sk_unidade_medida=LONG,
        cd_unidade_medida=LONG,
        ds_unidade_medida=TEXT,
        ds_unidade_medida_sigla=TEXT,
    ),
    {"cd_unidade_medida": "cd_unidade_medida"},
)
DIMENSIONS = (CALENDAR, NEIGHBOURHOOD, PACKAGING, STORE, PRODUCT, UNIT)

FACTS = "f_pesquisa"
DAY = "dt_pesquisa"
PRICE = "vl_preco_pesquisado"
FACT_SCHEMA = struct(
    sk_data=LONG,
    sk_produto=LONG,
    sk_bairro=LONG,
    sk_estabelecimento=LONG,
    sk_unidade_medida=LONG,
    sk_embalagem=LONG,
    dt_pesquisa=DATE,
    vl_preco_pesquisado=MONEY,
    dt_carga=TIME,
)

STAR_SCHEMAS = {
    **{dimension.table: dimension.schema for dimension in DIMENSIONS},
    FACTS: FACT_SCHEMA,
}
STAR_TABLES = tuple(STAR_SCHEMAS)
TABLE_SCHEMAS = {
    STAGED_SURVEY: STAGED_SURVEY_SCHEMA,
    STAGED_CATALOGUE: STAGED_CATALOGUE_SCHEMA,
    **STAR_SCHEMAS,
}
