"""Parse staged strings into typed columns, and reject or quarantine invalid rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.errors import BadInputError
from gondola.functions.parsing import (
    parse_code,
    parse_day,
    parse_pack_quantity,
    parse_price,
)
from gondola.functions.predicates import any_of
from gondola.operators.joins import join_lookup
from gondola.schemas import DAY, PRICE
from gondola.sources.scratch import scratch_scope
from gondola.sources.table import Table


@dataclass(frozen=True)
class Field:
    """A staged string column ``source``, which ``parse`` converts to the typed column ``name``."""

    source: str
    name: str
    parse: Callable[[Column], Column] = parse_code
    required: bool = True

    def value(self) -> Column:
        return self.parse(F.col(self.source)).alias(self.name)

    def fails(self, *, typed: bool = True) -> Column:
        """Return a condition that is true if the value cannot be parsed, or is required but null.

        With ``typed=False``, parse the source column instead of reading the typed column.
        """
        parsed_is_null = (
            F.col(self.name) if typed else self.parse(F.col(self.source))
        ).isNull()
        return (
            parsed_is_null
            if self.required
            else parsed_is_null & F.col(self.source).isNotNull()
        )


SURVEY_DAY = Field("data_pesquisa", DAY, parse_day, required=False)
SURVEY_PRICE = Field("preco_pesquisado", PRICE, parse_price, required=False)
PRODUCT_CODE = Field("codigo_produto", "cd_produto")
# Despite its name, codigo_estabelecimento identifies the chain and not the store.
CHAIN_CODE = Field("codigo_estabelecimento", "chain")
BRANCH_CODE = Field("codigo_estabelecimento_filial", "branch")
STREET_NUMBER = Field("numero_endereco_estabelecimento", "street_number")
NEIGHBOURHOOD_CODE = Field("codigo_bairro", "cd_bairro")
PACKAGING_CODE = Field("codigo_tipo_embalagem_produto", "cd_embalagem")
UNIT_CODE = Field("codigo_tipo_unidade_medida_produto", "cd_unidade_medida")
PACK_QUANTITY = Field("unidade", "qtd_medida", parse_pack_quantity)

FACT_FIELDS = (
    SURVEY_DAY,
    SURVEY_PRICE,
    PRODUCT_CODE,
    CHAIN_CODE,
    BRANCH_CODE,
    NEIGHBOURHOOD_CODE,
    PACKAGING_CODE,
    UNIT_CODE,
)
ALL_SURVEY_FIELDS = (*FACT_FIELDS, STREET_NUMBER)
PRODUCT_FIELDS = (PRODUCT_CODE, PACK_QUANTITY)


def with_typed_columns(staged: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add a typed column for each field.

    A single-row ``inline`` generator ensures each value is parsed once. With a plain projection,
    the optimizer would copy the parse expressions into every filter and join condition that uses them.
    """
    return staged.select(
        "*", F.inline(F.array(F.struct(*(field.value() for field in fields))))
    )


def get_valid_rows(staged: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the rows whose fields are all valid, with typed columns replacing the source columns."""
    valid_df = with_typed_columns(staged, fields).filter(
        ~any_of(field.fails() for field in fields)
    )
    return valid_df.drop(*(field.source for field in fields))


def get_loadable_rows(staged: DataFrame, date_filter: Column) -> DataFrame:
    """Return the rows that are valid for the fact table and match ``date_filter``.

    The date is parsed and filtered first, so the other fields are parsed only for matching rows.
    """
    filtered_df = get_valid_rows(staged, [SURVEY_DAY]).filter(date_filter)
    return get_valid_rows(
        filtered_df, [field for field in FACT_FIELDS if field is not SURVEY_DAY]
    )


def get_complete_rows(staged: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Like ``get_valid_rows``, but treat every field as required."""
    return get_valid_rows(
        staged, [Field(field.source, field.name, field.parse) for field in fields]
    )


def get_invalid_rows(staged: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the raw invalid rows with a ``faults`` array holding each error's column name, problem and raw value.

    The filter is applied directly to the scan, so the remaining columns are decoded only for invalid rows.
    """
    failure_conditions = {field: field.fails(typed=False) for field in fields}

    def build_error(field: Field) -> Column:
        raw_value = F.col(field.source)
        problem = F.when(raw_value.isNull(), "missing").otherwise("invalid")
        column_name = F.lit(field.source).alias("column_name")
        return F.when(
            failure_conditions[field],
            F.struct(
                column_name, problem.alias("problem"), raw_value.alias("raw_value")
            ),
        )

    return staged.filter(any_of(failure_conditions.values())).withColumn(
        "faults", F.array_compact(F.array(*map(build_error, fields)))
    )


def raise_if_rejected(rejected: DataFrame) -> None:
    """Raise ``BadInputError`` if any row was rejected. Used by every loader in strict mode."""
    if (sample_row := rejected.first()) is not None:
        raise BadInputError(
            f"the input cannot be loaded in full; for example {sample_row.asDict(recursive=True)}"
        )


def validate_inputs(survey: DataFrame, catalogue: DataFrame) -> None:
    """Raise ``BadInputError`` if any loader would reject a row of either input."""
    raise_if_rejected(get_invalid_rows(catalogue, PRODUCT_FIELDS))
    raise_if_rejected(get_invalid_rows(survey, ALL_SURVEY_FIELDS))


def with_digest(rejected: DataFrame) -> DataFrame:
    """Add the SHA-256 ``digest`` used to detect rows that are already quarantined.

    The hash covers the row content and file name. Line numbers and arrival times are excluded
    because they change when a file is restaged.
    """
    hash_cols = [
        name for name in rejected.columns if name not in ("line_id", "received_at")
    ]
    return rejected.withColumn("digest", F.sha2(F.to_json(F.struct(*hash_cols)), 256))


def quarantine(table: Table, rejected: DataFrame) -> None:
    """Append rejected rows to a quarantine table, skipping those already quarantined from the same file."""
    new_rows = with_digest(rejected)
    with scratch_scope(table.spark):
        if table.exists():
            new_rows = join_lookup(
                new_rows,
                table.read().select("digest").distinct(),
                "digest",
                "left_anti",
            )
            if new_rows.isEmpty():
                return
        table.append(new_rows.select(*rejected.columns, "digest"))


def quarantine_invalid_rows(
    table: Table, staged: DataFrame, fields_by_loader: Mapping[str, Sequence[Field]]
) -> dict[str, int]:
    """Quarantine the rows rejected by any loader in a single scan, and return the rejected count per loader."""
    fields = list(
        dict.fromkeys(
            field
            for loader_fields in fields_by_loader.values()
            for field in loader_fields
        )
    )
    count_exprs = (
        F.count_if(
            F.arrays_overlap(
                "faults.column_name", F.lit([field.source for field in loader_fields])
            )
        ).alias(loader)
        for loader, loader_fields in fields_by_loader.items()
    )
    rejected = get_invalid_rows(staged, fields).persist()
    try:
        rejected_counts = rejected.agg(*count_exprs).first().asDict()
        if any(rejected_counts.values()):
            quarantine(table, rejected)
        return rejected_counts
    finally:
        rejected.unpersist()
