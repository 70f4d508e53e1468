"""DuckDB reference queries for the expected output of each check and audit, run on views named after the tables."""

from gondola.functions.sql import code_sql
from gondola.plans.sql import (
    WATERMARK,
    CANDIDATE_MEMBERS,
    STAGE_SURVEY_FILES,
    typed_survey_sql,
)
from gondola.quality.constraints import REQUIRED_COLUMNS, COLUMN_WIDTHS
from gondola.schemas import DIMENSIONS, Dimension

_UNION = "\nUNION ALL\n"

CHECK_UNIQUE_KEYS = _UNION.join(
    f"""SELECT '{dimension.table}' AS table_name, '{kind}' AS key_kind, concat_ws('/', {columns}) AS key_value,
        count(*) AS row_count
    FROM {dimension.table} WHERE {condition} GROUP BY {columns} HAVING count(*) > 1"""
    for dimension in DIMENSIONS
    for kind, columns, condition in (
        ("surrogate", dimension.key, "true"),
        ("natural", ", ".join(dimension.natural_key.values()), f"{dimension.key} > 0"),
    )
)

CHECK_NOT_NULL = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({name} IS NULL) AS null_count
    FROM {table}""" for table, columns in REQUIRED_COLUMNS.items() for name in columns
)

CHECK_FOREIGN_KEYS = _UNION.join(
    f"""SELECT '{dimension.table}' AS table_name, {dimension.key} AS missing_key, count(*) AS facts,
        min(dt_pesquisa) AS first_date, max(dt_pesquisa) AS last_date
    FROM f_pesquisa ANTI JOIN {dimension.table} USING ({dimension.key}) GROUP BY {dimension.key}"""
    for dimension in DIMENSIONS
)

CHECK_LENGTHS = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {width} AS max_allowed,
        count(*) FILTER (length({name}) > {width}) AS too_long, CAST(max(length({name})) AS INT) AS longest
    FROM {table}"""
    for table, widths in COLUMN_WIDTHS.items()
    for name, width in widths.items()
)

_VALIDATION_ERRORS = _UNION.join(
    f"""SELECT line_id, '{raw_column}' AS column_name, if({raw_column} IS NULL, 'missing', 'invalid') AS problem,
        {raw_column} AS raw_value
    FROM typed WHERE {error_condition}"""
    for raw_column, error_condition in {
        "data_pesquisa": "dt_pesquisa IS NULL AND data_pesquisa IS NOT NULL",
        "preco_pesquisado": "price IS NULL AND preco_pesquisado IS NOT NULL",
        "codigo_produto": "cd_produto IS NULL",
        "codigo_estabelecimento": "chain IS NULL",
        "codigo_estabelecimento_filial": "branch IS NULL",
        "numero_endereco_estabelecimento": "street_number IS NULL",
        "codigo_bairro": "cd_bairro IS NULL",
        "codigo_tipo_embalagem_produto": "cd_embalagem IS NULL",
        "codigo_tipo_unidade_medida_produto": "cd_unidade_medida IS NULL",
    }.items()
)

QUARANTINE_BAD_SURVEY_ROWS = (
    f"WITH typed AS ({typed_survey_sql()}) {_VALIDATION_ERRORS}"
)

DELIVERY_AUDIT = f"""
SELECT file_name, {WATERMARK} AS mark, count(*) AS staged_rows, count(*) - count(dt_pesquisa) AS undated_rows,
    count(*) FILTER (dt_pesquisa <= {WATERMARK}) AS late_rows, min(dt_pesquisa) AS first_date, max(dt_pesquisa) AS last_date,
    CAST(max(CAST(received_at AS DATE) - dt_pesquisa) AS INT) AS max_delay_days
FROM ({typed_survey_sql()})
GROUP BY file_name"""

RAW_FILE_AUDIT = f"""
SELECT file_name, lines, skipped_lines, lines - skipped_lines - coalesce(staged, 0) AS rejected_lines,
    coalesce(staged, 0) AS staged_lines
FROM (
    SELECT file_name, count(*) AS lines,
        count(*) FILTER (line_text = '' OR starts_with(line_text, 'DATA_PESQUISA;')) AS skipped_lines
    FROM csv_pesquisa GROUP BY ALL
)
LEFT JOIN (SELECT file_name, count(*) AS staged FROM ({STAGE_SURVEY_FILES}) GROUP BY ALL) USING (file_name)"""

FUTURE_DATED_ROWS = f"""
SELECT file_name, dt_pesquisa, count(*) AS staged_rows, min(line_id) AS first_line_id,
    CAST(dt_pesquisa - CAST(min(received_at) AS DATE) AS INT) AS days_ahead
FROM ({typed_survey_sql()})
WHERE loadable AND dt_pesquisa > received_at
GROUP BY file_name, dt_pesquisa"""


def _natural_key_match_sql(dimension: Dimension) -> str:
    return " AND ".join(
        f"TRY_CAST(d.{stored} AS BIGINT) = s.{code}"
        for code, stored in dimension.natural_key.items()
    )


def _cast_to_text_sql(table: str, column: str) -> str:
    cast_expr = f"CAST({table}.{column} AS VARCHAR)"
    return (
        f"replace({cast_expr}, 'inf', 'Infinity')"
        if column == "qtd_medida"
        else cast_expr
    )


_COMPARED_VALUES = _UNION.join(
    f"""SELECT '{dimension.table}' AS table_name, min({dimension.key}) AS member_key, '{name}' AS column_name,
        first({_cast_to_text_sql("d", name)} ORDER BY {dimension.key}) AS stored_value, {_cast_to_text_sql("s", name)} AS staged_value
    FROM ({candidates_sql}) s JOIN {dimension.table} d ON {dimension.key} > 0 AND {_natural_key_match_sql(dimension)}
    GROUP BY s.{name}, s.{", s.".join(dimension.code_names)}"""
    for dimension, candidates_sql in CANDIDATE_MEMBERS.items()
    for name in dimension.attributes
    if not name.startswith("cd_")
)

IGNORED_ATTRIBUTE_CHANGES = f"""
WITH typed AS ({typed_survey_sql()})
SELECT DISTINCT * FROM ({_COMPARED_VALUES}) WHERE stored_value IS DISTINCT FROM staged_value"""

CATALOGUE_CODE_COLLISIONS = f"""
WITH coded AS (SELECT *, {code_sql("codigo_produto")} AS cd_produto FROM stg_produto),
firsts AS (SELECT * FROM coded QUALIFY row_number() OVER (PARTITION BY cd_produto ORDER BY line_id) = 1)
SELECT c.line_id, cd_produto, f.line_id AS first_line_id, f.produto_descricao AS first_description,
    c.produto_descricao AS later_description,
    c.produto_descricao IS NOT DISTINCT FROM f.produto_descricao
        AND c.categoria_produto IS NOT DISTINCT FROM f.categoria_produto
        AND c.unidade IS NOT DISTINCT FROM f.unidade AS is_repeat
FROM coded c JOIN firsts f USING (cd_produto)
WHERE c.line_id <> f.line_id"""

UNMATCHED_PRODUCT_CODES = f"""
SELECT cd_produto, count(*) AS staged_rows, count(DISTINCT chain) AS chains,
    min(dt_pesquisa) AS first_date, max(dt_pesquisa) AS last_date
FROM ({typed_survey_sql()})
ANTI JOIN d_produto USING (cd_produto)
ANTI JOIN (SELECT {code_sql("codigo_produto")} AS cd_produto FROM stg_produto) USING (cd_produto)
WHERE cd_produto IS NOT NULL
GROUP BY cd_produto"""

LOOKUP_FANOUT_AUDIT = f"""
SELECT copies, count(*) AS staged_rows, CAST(sum(copies) AS BIGINT) AS joined_rows
FROM (
    SELECT line_id, count(*) AS copies
    FROM ({typed_survey_sql()}) s
    LEFT JOIN d_bairro b ON sk_bairro > 0 AND b.cd_bairro = s.cd_bairro
    LEFT JOIN d_embalagem e ON sk_embalagem > 0 AND e.cd_embalagem = s.cd_embalagem
    LEFT JOIN d_unidade_medida u ON sk_unidade_medida > 0 AND u.cd_unidade_medida = s.cd_unidade_medida
    LEFT JOIN d_estabelecimento
        ON sk_estabelecimento > 0 AND TRY_CAST(cd_rede AS BIGINT) = chain AND TRY_CAST(cd_filial AS BIGINT) = branch
    GROUP BY line_id
)
GROUP BY copies"""

FREQUENT_PRODUCT_CODES = f"""
SELECT cd_produto, count(*) AS approx_rows, CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM ({typed_survey_sql()})
WHERE cd_produto IS NOT NULL
GROUP BY cd_produto
QUALIFY 100 * approx_rows >= total_rows"""

REPEATED_OBSERVATIONS = """
SELECT sk_estabelecimento, sk_produto, dt_pesquisa, count(*) AS facts,
    count(DISTINCT vl_preco_pesquisado) AS distinct_prices,
    min(vl_preco_pesquisado) AS min_price, max(vl_preco_pesquisado) AS max_price
FROM f_pesquisa
WHERE sk_estabelecimento > 0 AND sk_produto > 0
GROUP BY ALL
HAVING count(*) > 1"""

LOAD_HISTORY_AUDIT = """
SELECT dt_carga, count(*) AS facts, min(dt_pesquisa) AS first_date, max(dt_pesquisa) AS last_date,
    (SELECT coalesce(max(e.dt_pesquisa), DATE '1900-01-01') FROM f_pesquisa e WHERE e.dt_carga < f.dt_carga)
        AS mark_before,
    count(*) - count(vl_preco_pesquisado) AS null_prices,
    count(*) FILTER (sk_data = -3) AS unknown_dates, count(*) FILTER (sk_produto = -3) AS unknown_products,
    count(*) FILTER (sk_bairro = -3) AS unknown_neighbourhoods,
    count(*) FILTER (sk_estabelecimento = -3) AS unknown_stores,
    count(*) FILTER (sk_unidade_medida = -3) AS unknown_units, count(*) FILTER (sk_embalagem = -3) AS unknown_packagings
FROM f_pesquisa f
GROUP BY dt_carga"""
