"""Extraction of candidate dimension members from staged rows.

Candidates are distinct, cleansed rows with the dimension's attributes and its typed natural key.
A key with two sets of attribute values yields two members, except in the catalogue, which is deduplicated by key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gondola.functions.dates import calendar_attributes
from gondola.functions.parsing import parse_pack_unit
from gondola.functions.text import clean_phone, squeeze_padding, zero_pad
from gondola.operators.joins import ROWS
from gondola.operators.selection import first_per_key
from gondola.operators.sizing import coalesce_small_scan
from gondola.plans.validation import (
    BRANCH_CODE,
    CHAIN_CODE,
    NEIGHBOURHOOD_CODE,
    PACKAGING_CODE,
    PRODUCT_FIELDS,
    STREET_NUMBER,
    UNIT_CODE,
    Field,
    get_valid_rows,
)
from gondola.schemas import (
    DAY,
    NEIGHBOURHOOD,
    PACKAGING,
    PRODUCT,
    RESERVED_LABELS,
    STORE,
    UNIT,
    Dimension,
)
from gondola.sources.scratch import materialize

# Used when a neighbourhood's city is null.
DEFAULT_CITY = "CURITIBA"
# Stored chain and branch codes are zero-padded to at least this many digits.
CHAIN_DIGITS = 2
BRANCH_DIGITS = 4


@dataclass(frozen=True)
class Offer:
    """A dimension's candidate ``members``, extracted from the ``staged`` rows whose ``fields`` are all valid.

    If row counts were computed, ``tally`` holds the natural key and row count (``ROWS``) of each
    distinct combination of source values.
    """

    dimension: Dimension
    members: DataFrame
    staged: DataFrame
    fields: Sequence[Field]
    tally: DataFrame | None = None


def build_calendar_for_days(days: DataFrame) -> DataFrame:
    """Build calendar members from a DataFrame of distinct survey dates."""
    return days.select(DAY).withColumns(calendar_attributes(F.col(DAY)))


def build_calendar_for_period(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Build calendar members for every day from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range(max((end_date - start_date).days + 1, 0), numPartitions=1)
    return build_calendar_for_days(
        offsets.select(
            F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(DAY)
        )
    )


@dataclass(frozen=True)
class _DimensionMapping:
    """Source-to-target mapping from staged survey rows to a dimension.

    ``texts`` maps staged columns to attributes, and ``cleansed`` then replaces or adds attributes.
    Rows are deduplicated before parsing, so the rules run once per distinct combination of source values.
    """

    dimension: Dimension
    fields: Sequence[Field]
    texts: Mapping[str, str]
    cleansed: dict[str, Column]

    @property
    def sources(self) -> list[str]:
        return [*(field.source for field in self.fields), *self.texts]

    def offer(self, staged: DataFrame, source_values: DataFrame | None = None) -> Offer:
        """Extract this dimension's candidate members from ``staged``.

        If given, ``source_values`` holds the precomputed distinct values of ``sources`` with their ``ROWS`` counts.
        """
        key_cols = self.dimension.code_names
        row_counts = (
            None
            if source_values is None
            else get_valid_rows(source_values, self.fields).select(*key_cols, ROWS)
        )
        source_values = (
            staged.select(*self.sources).distinct()
            if source_values is None
            else source_values.select(*self.sources)
        )
        members = (
            get_valid_rows(source_values, self.fields)
            .withColumnsRenamed(self.texts)
            .withColumns(self.cleansed)
        )
        columns = dict.fromkeys([*key_cols, *self.dimension.attributes])
        return Offer(
            self.dimension,
            members.select(*columns).distinct(),
            staged,
            self.fields,
            row_counts,
        )


_PACKAGING_MAPPING = _DimensionMapping(
    PACKAGING,
    [PACKAGING_CODE],
    {
        "tipo_embalagem_produto_descricao": "ds_embalagem",
        "tipo_embalagem_produto_sigla": "ds_embalagem_sigla",
    },
    {},
)
_UNIT_MAPPING = _DimensionMapping(
    UNIT,
    [UNIT_CODE],
    {
        "tipo_unidade_medida_produto_descricao": "ds_unidade_medida",
        "tipo_unidade_medida_produto_sigla": "ds_unidade_medida_sigla",
    },
    {},
)


def _build_neighbourhood_mapping(default_city: str) -> _DimensionMapping:
    column_mapping = {
        "descricao_bairro": "ds_bairro",
        "cidade_estabelecimento": "no_cidade",
    }
    cleansing_rules = {
        "ds_bairro": squeeze_padding(
            F.coalesce("ds_bairro", F.lit(RESERVED_LABELS[-1]))
        ),
        "no_cidade": F.coalesce("no_cidade", F.lit(default_city)),
    }
    return _DimensionMapping(
        NEIGHBOURHOOD, [NEIGHBOURHOOD_CODE], column_mapping, cleansing_rules
    )


def _build_store_mapping() -> _DimensionMapping:
    chain = zero_pad(F.col("chain"), CHAIN_DIGITS)
    branch = zero_pad(F.col("branch"), BRANCH_DIGITS)
    column_mapping = {
        "endereco_estabelecimento": "ds_endereco",
        "complemento_endereco_estabelecimento": "ds_complemento_endereco",
        "telefone_estabelecimento": "nu_telefone",
        "estabelecimento_rede": "ds_rede",
        "estabelecimento_razao_social": "ds_razao_social",
    }
    cleansing_rules = {
        "cd_estabelecimento": F.concat(chain, branch),
        "cd_rede": chain,
        "cd_filial": branch,
        "nu_endereco": F.col("street_number").cast("string"),
        "nu_telefone": clean_phone(F.col("nu_telefone")),
    }
    return _DimensionMapping(
        STORE, [CHAIN_CODE, BRANCH_CODE, STREET_NUMBER], column_mapping, cleansing_rules
    )


def neighbourhoods(staged: DataFrame, default_city: str = DEFAULT_CITY) -> Offer:
    """Extract neighbourhoods, filling null names and cities with defaults and removing padding from names."""
    return _build_neighbourhood_mapping(default_city).offer(staged)


def packagings(staged: DataFrame) -> Offer:
    """Extract packaging types, leaving their text attributes unchanged."""
    return _PACKAGING_MAPPING.offer(staged)


def units(staged: DataFrame) -> Offer:
    """Extract units of measure, leaving their text attributes unchanged."""
    return _UNIT_MAPPING.offer(staged)


def stores(staged: DataFrame) -> Offer:
    """Extract stores. The store code concatenates the zero-padded chain and branch codes."""
    return _build_store_mapping().offer(staged)


def _build_dimension_mappings(default_city: str) -> list[_DimensionMapping]:
    return [
        _build_neighbourhood_mapping(default_city),
        _PACKAGING_MAPPING,
        _build_store_mapping(),
        _UNIT_MAPPING,
    ]


def get_dimension_fields() -> dict[str, Sequence[Field]]:
    """Map each survey-derived dimension table to the fields that must be valid for a row to yield a member."""
    return {
        mapping.dimension.table: mapping.fields
        for mapping in _build_dimension_mappings(DEFAULT_CITY)
    }


def get_dimension_source_columns() -> set[str]:
    """Return the staged columns used to build the survey-derived dimensions."""
    return {
        name
        for mapping in _build_dimension_mappings(DEFAULT_CITY)
        for name in mapping.sources
    }


def extract_member_candidates(
    staged: DataFrame, default_city: str = DEFAULT_CITY
) -> list[Offer]:
    """Extract candidate members for all four survey-derived dimensions."""
    return [
        mapping.offer(staged) for mapping in _build_dimension_mappings(default_city)
    ]


def scan_survey(
    staged: DataFrame, default_city: str = DEFAULT_CITY
) -> tuple[list[Offer], int]:
    """Return the same candidates as ``extract_member_candidates``, plus the staged row count.

    A single scan materializes the distinct source values of every dimension.
    """
    mappings = _build_dimension_mappings(default_city)
    grouping_sets = [mapping.sources for mapping in mappings]
    dimension_table = F.coalesce(
        *(
            F.when(F.grouping(mapping.sources[0]) == 0, mapping.dimension.table)
            for mapping in mappings
        )
    )
    source_values = staged.groupingSets(
        grouping_sets, *(name for names in grouping_sets for name in names)
    )
    source_values = source_values.agg(
        dimension_table.alias("described"), F.count("*").alias(ROWS)
    )
    observation = Observation()
    source_values = coalesce_small_scan(
        materialize(source_values.observe(observation, F.sum(ROWS).alias("rows")))
    )
    candidates = [
        mapping.offer(
            staged, source_values.filter(F.col("described") == mapping.dimension.table)
        )
        for mapping in mappings
    ]
    return candidates, (observation.get["rows"] or 0) // len(grouping_sets)


def deduplicate_catalogue(catalogue: DataFrame) -> DataFrame:
    """Keep the first valid row per product code, since catalogues reuse codes for seasonal goods."""
    valid_df = get_valid_rows(
        catalogue.withColumn("pack_unit", parse_pack_unit(F.col("unidade"))),
        PRODUCT_FIELDS,
    ).select(
        "line_id",
        "cd_produto",
        F.col("produto_descricao").alias("ds_produto"),
        F.col("categoria_produto").alias("ds_categoria"),
        "qtd_medida",
        "pack_unit",
    )
    return first_per_key(valid_df, ["cd_produto"], ["line_id"]).drop("line_id")


def products(catalogue: DataFrame) -> Offer:
    """Extract products from the catalogue. The dimension stores the pack quantity but not its unit."""
    return Offer(
        PRODUCT,
        deduplicate_catalogue(coalesce_small_scan(catalogue)).drop("pack_unit"),
        catalogue,
        PRODUCT_FIELDS,
    )
