"""DuckDB reference queries for the expected output of each load, run against views named after the tables."""

from gondola.functions.sql import (
    code_sql,
    day_sql,
    mean_sql,
    month_sql,
    padded_sql,
    price_sql,
    quantity_sql,
)
from gondola.schemas import (
    CATALOGUE_FIELDS,
    DIMENSIONS,
    NEIGHBOURHOOD,
    PACKAGING,
    PRODUCT,
    STORE,
    SURVEY_FIELDS,
    UNIT,
)


def _parse_records_sql(lines_table: str, fields: tuple[str, ...]) -> str:
    columns = ", ".join(
        f"field[{index}] AS {name}" for index, name in enumerate(fields, 1)
    )
    return f"""
    SELECT line_id, file_name, {columns}
    FROM (
        SELECT *,
            regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1) AS raw,
            [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END FOR f IN raw] AS unquoted,
            [CASE WHEN f NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN f END FOR f IN unquoted] AS field
        FROM {lines_table}
        WHERE line_text <> '' AND NOT starts_with(line_text, '{fields[0].upper()};')
    )
    WHERE len(field) = {len(fields)}"""


def typed_survey_sql(staged: str = "stg_pesquisa") -> str:
    """Build SQL that adds typed columns to staged rows and flags those the fact loader accepts as ``loadable``."""
    return f"""
    SELECT *,
        {day_sql("data_pesquisa")} AS dt_pesquisa,
        {price_sql("preco_pesquisado")} AS price,
        {code_sql("codigo_produto")} AS cd_produto,
        {code_sql("codigo_estabelecimento")} AS chain,
        {code_sql("codigo_estabelecimento_filial")} AS branch,
        {code_sql("numero_endereco_estabelecimento")} AS street_number,
        {code_sql("codigo_bairro")} AS cd_bairro,
        {code_sql("codigo_tipo_embalagem_produto")} AS cd_embalagem,
        {code_sql("codigo_tipo_unidade_medida_produto")} AS cd_unidade_medida,
        list_count([cd_produto, chain, branch, cd_bairro, cd_embalagem, cd_unidade_medida]) = 6
            AND (dt_pesquisa IS NOT NULL OR data_pesquisa IS NULL)
            AND (price IS NOT NULL OR preco_pesquisado IS NULL) AS loadable
    FROM {staged}"""


def deduplicated_catalogue_sql(staged: str = "stg_produto") -> str:
    """Build SQL that keeps the first valid catalogue row per product code."""
    return f"""
    SELECT * FROM (
        SELECT line_id, {code_sql("codigo_produto")} AS cd_produto, produto_descricao AS ds_produto,
            categoria_produto AS ds_categoria, {quantity_sql("unidade")} AS qtd_medida
        FROM {staged}
    )
    WHERE cd_produto IS NOT NULL AND qtd_medida IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY cd_produto)"""


def next_key_sql(table: str, key: str, order_by: str) -> str:
    """Build a SQL expression that assigns sequential surrogate keys after the maximum key in ``table``."""
    return f"(SELECT greatest(max({key}), 0) FROM {table}) + row_number() OVER (ORDER BY {order_by}) AS {key}"


def keyed_survey_sql(suffix: str = "") -> str:
    """Build SQL that looks up the six surrogate keys of loadable rows in the dimension tables ending in ``suffix``."""
    return f"""
    SELECT s.*, TIMESTAMP '2020-01-20 06:00:00' AS dt_carga, price AS vl_preco_pesquisado,
        coalesce((SELECT min(sk_data) FROM d_data{suffix} d
            WHERE sk_data > 0 AND d.dt_referencia = s.dt_pesquisa), -3) AS sk_data,
        coalesce((SELECT min(sk_produto) FROM d_produto{suffix} d
            WHERE sk_produto > 0 AND d.cd_produto = s.cd_produto), -3) AS sk_produto,
        coalesce((SELECT min(sk_bairro) FROM d_bairro{suffix} d
            WHERE sk_bairro > 0 AND d.cd_bairro = s.cd_bairro), -3) AS sk_bairro,
        coalesce((SELECT min(sk_estabelecimento) FROM d_estabelecimento{suffix} d
            WHERE sk_estabelecimento > 0 AND TRY_CAST(cd_rede AS BIGINT) = s.chain
            AND TRY_CAST(cd_filial AS BIGINT) = s.branch), -3) AS sk_estabelecimento,
        coalesce((SELECT min(sk_unidade_medida) FROM d_unidade_medida{suffix} d
            WHERE sk_unidade_medida > 0 AND d.cd_unidade_medida = s.cd_unidade_medida), -3) AS sk_unidade_medida,
        coalesce((SELECT min(sk_embalagem) FROM d_embalagem{suffix} d
            WHERE sk_embalagem > 0 AND d.cd_embalagem = s.cd_embalagem), -3) AS sk_embalagem
    FROM ({typed_survey_sql()}) s
    WHERE loadable"""


WATERMARK = "(SELECT coalesce(max(dt_pesquisa), DATE '1900-01-01') FROM f_pesquisa)"
FACT_COLUMNS = """sk_data, sk_produto, sk_bairro, sk_estabelecimento, sk_unidade_medida, sk_embalagem,
    dt_pesquisa, vl_preco_pesquisado, dt_carga"""

_SURVEY_RECORDS = _parse_records_sql("csv_pesquisa", SURVEY_FIELDS)
_CATALOGUE_RECORDS = _parse_records_sql("csv_produto", CATALOGUE_FIELDS)

STAGE_SURVEY_FILES = f"SELECT * EXCLUDE (line_id) FROM ({_SURVEY_RECORDS})"

STAGE_CATALOGUE_FILE = f"""
SELECT row_number() OVER (ORDER BY line_id) AS ordinal, * EXCLUDE (line_id, file_name) FROM ({_CATALOGUE_RECORDS})"""

EXTRACT_TABLE = """
SELECT DISTINCT codigo_estabelecimento AS cd_rede, codigo_estabelecimento_filial AS cd_filial,
    codigo_produto AS cd_produto
FROM stg_pesquisa
WHERE preco_pesquisado IS NOT NULL"""

LOAD_DIM_DATE = f"""
SELECT {next_key_sql("d_data", "sk_data", "d")}, d AS dt_referencia, CAST(year(d) AS INT) AS dt_ano,
    CAST(quarter(d) AS INT) AS dt_trimestre, CAST(month(d) AS INT) AS dt_mes, CAST(day(d) AS INT) AS dt_dia,
    CAST(dayofyear(d) AS INT) AS nu_dia_do_ano,
    CASE WHEN dayofyear(d) NOT BETWEEN 80 AND 354 THEN 'Verão' WHEN dayofyear(d) <= 171 THEN 'Outono'
        WHEN dayofyear(d) <= 263 THEN 'Inverno' ELSE 'Primavera' END AS ds_estacao,
    CAST(weekofyear(d) AS INT) AS nu_semana, CAST(isodow(d) - 1 AS INT) AS nu_dia_da_semana,
    ['Segunda-Feira', 'Terça-Feira', 'Quarta-Feira', 'Quinta-Feira', 'Sexta-Feira', 'Sábado', 'Domingo'][isodow(d)]
        AS ds_dia_da_semana
FROM (SELECT DATE '2019-01-01' + CAST(range AS INT) AS d FROM range(365))
WHERE d NOT IN (SELECT dt_referencia FROM d_data)"""

_NEIGHBOURHOODS = """
    SELECT DISTINCT cd_bairro, replace(coalesce(descricao_bairro, 'Não informado'), repeat(' ', 6), ' ') AS ds_bairro,
        coalesce(cidade_estabelecimento, 'CURITIBA') AS no_cidade
    FROM typed WHERE cd_bairro IS NOT NULL"""
_PACKAGINGS = """
    SELECT DISTINCT cd_embalagem, tipo_embalagem_produto_descricao AS ds_embalagem,
        tipo_embalagem_produto_sigla AS ds_embalagem_sigla
    FROM typed WHERE cd_embalagem IS NOT NULL"""
_UNITS = """
    SELECT DISTINCT cd_unidade_medida, tipo_unidade_medida_produto_descricao AS ds_unidade_medida,
        tipo_unidade_medida_produto_sigla AS ds_unidade_medida_sigla
    FROM typed WHERE cd_unidade_medida IS NOT NULL"""
_STORES = f"""
    SELECT DISTINCT chain, branch, {padded_sql("chain", 2)} || {padded_sql("branch", 4)} AS cd_estabelecimento,
        {padded_sql("chain", 2)} AS cd_rede, {padded_sql("branch", 4)} AS cd_filial,
        endereco_estabelecimento AS ds_endereco, CAST(street_number AS VARCHAR) AS nu_endereco,
        complemento_endereco_estabelecimento AS ds_complemento_endereco,
        regexp_replace(telefone_estabelecimento, '[.]0$', '') AS nu_telefone,
        estabelecimento_rede AS ds_rede, estabelecimento_razao_social AS ds_razao_social
    FROM typed WHERE chain IS NOT NULL AND branch IS NOT NULL AND street_number IS NOT NULL"""
CANDIDATE_MEMBERS = {
    NEIGHBOURHOOD: _NEIGHBOURHOODS,
    PACKAGING: _PACKAGINGS,
    STORE: _STORES,
    PRODUCT: deduplicated_catalogue_sql(),
    UNIT: _UNITS,
}
_STORE_ORDER = """chain, branch, ds_endereco NULLS FIRST, nu_endereco, ds_complemento_endereco NULLS FIRST,
    nu_telefone NULLS FIRST, ds_rede NULLS FIRST, ds_razao_social NULLS FIRST"""


def _new_coded_members_sql(
    candidates_sql: str, dim_name: str, first_attribute: str, second_attribute: str
) -> str:
    order_by = (
        f"cd_{dim_name}, {first_attribute} NULLS FIRST, {second_attribute} NULLS FIRST"
    )
    return f"""
    WITH typed AS ({typed_survey_sql()})
    SELECT {next_key_sql(f"d_{dim_name}", f"sk_{dim_name}", order_by)}, *
    FROM ({candidates_sql})
    WHERE cd_{dim_name} NOT IN (SELECT cd_{dim_name} FROM d_{dim_name})"""


LOAD_DIM_NEIGHBOURHOOD = _new_coded_members_sql(
    _NEIGHBOURHOODS, "bairro", "ds_bairro", "no_cidade"
)

LOAD_DIM_PACKAGING = _new_coded_members_sql(
    _PACKAGINGS, "embalagem", "ds_embalagem", "ds_embalagem_sigla"
)

LOAD_DIM_UNIT = _new_coded_members_sql(
    _UNITS, "unidade_medida", "ds_unidade_medida", "ds_unidade_medida_sigla"
)

LOAD_DIM_STORE = f"""
WITH typed AS ({typed_survey_sql()})
SELECT {next_key_sql("d_estabelecimento", "sk_estabelecimento", _STORE_ORDER)}, * EXCLUDE (chain, branch)
FROM ({_STORES}) s
WHERE NOT EXISTS (
    SELECT 1 FROM d_estabelecimento d
    WHERE TRY_CAST(d.cd_rede AS BIGINT) = s.chain AND TRY_CAST(d.cd_filial AS BIGINT) = s.branch)"""

LOAD_DIM_PRODUCT = f"""
SELECT {next_key_sql("d_produto", "sk_produto", "cd_produto")}, * EXCLUDE (line_id)
FROM ({deduplicated_catalogue_sql()})
WHERE cd_produto NOT IN (SELECT cd_produto FROM d_produto)"""

BOOTSTRAP_DIM_PRODUCT = f"""
SELECT row_number() OVER (ORDER BY cd_produto) AS sk_produto, * EXCLUDE (line_id) FROM ({deduplicated_catalogue_sql()})
UNION ALL
SELECT k, k, label, label, k
    FROM (VALUES (-1, 'Não informado'), (-2, 'Não aplicável'), (-3, 'Desconhecido')) t(k, label)"""

LOAD_FACT_PRICES = (
    f"SELECT {FACT_COLUMNS} FROM ({keyed_survey_sql()}) WHERE dt_pesquisa > {WATERMARK}"
)

LOAD_FACTS_EVERY_SPELLING = f"""
SELECT coalesce(sk_data, -3) AS sk_data, coalesce(sk_produto, -3) AS sk_produto, coalesce(sk_bairro, -3) AS sk_bairro,
    coalesce(sk_estabelecimento, -3) AS sk_estabelecimento, coalesce(sk_unidade_medida, -3) AS sk_unidade_medida,
    coalesce(sk_embalagem, -3) AS sk_embalagem, dt_pesquisa, price AS vl_preco_pesquisado,
    TIMESTAMP '2020-01-20 06:00:00' AS dt_carga
FROM ({typed_survey_sql()}) s
LEFT JOIN d_data ON sk_data > 0 AND dt_referencia = dt_pesquisa
LEFT JOIN d_produto p ON sk_produto > 0 AND p.cd_produto = s.cd_produto
LEFT JOIN d_bairro b ON sk_bairro > 0 AND b.cd_bairro = s.cd_bairro
LEFT JOIN d_embalagem e ON sk_embalagem > 0 AND e.cd_embalagem = s.cd_embalagem
LEFT JOIN d_unidade_medida u ON sk_unidade_medida > 0 AND u.cd_unidade_medida = s.cd_unidade_medida
LEFT JOIN d_estabelecimento
    ON sk_estabelecimento > 0 AND TRY_CAST(cd_rede AS BIGINT) = chain AND TRY_CAST(cd_filial AS BIGINT) = branch
WHERE loadable AND dt_pesquisa > {WATERMARK}"""

_NEW_MEMBERS = (
    LOAD_DIM_DATE,
    LOAD_DIM_NEIGHBOURHOOD,
    LOAD_DIM_PACKAGING,
    LOAD_DIM_STORE,
    LOAD_DIM_PRODUCT,
    LOAD_DIM_UNIT,
)
_EXTENDED_DIMENSIONS = ", ".join(
    f"{dimension.table}_extended AS (SELECT * FROM {dimension.table} UNION ALL SELECT * FROM ({new_members_sql}))"
    for dimension, new_members_sql in zip(DIMENSIONS, _NEW_MEMBERS)
)

LOAD_WAREHOUSE_INCREMENTAL = f"""
WITH {_EXTENDED_DIMENSIONS}
SELECT {FACT_COLUMNS} FROM ({keyed_survey_sql("_extended")}) WHERE dt_pesquisa > {WATERMARK}"""

LOAD_FACTS_BY_DELIVERY = f"""
WITH typed AS (SELECT *, {month_sql("received_at")} AS delivery_month FROM ({typed_survey_sql()})),
marks AS (
    SELECT delivery_month, greatest({WATERMARK}, max(max(dt_pesquisa) FILTER (loadable)) OVER (
        ORDER BY delivery_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark_before
    FROM typed GROUP BY delivery_month
)
SELECT delivery_month, mark_before, count(*) FILTER (loaded) AS loaded_rows,
    count(*) FILTER (loadable AND NOT loaded) AS skipped_rows, count(*) FILTER (NOT loadable) AS rejected_rows,
    min(dt_pesquisa) FILTER (loaded) AS first_date, max(dt_pesquisa) FILTER (loaded) AS last_date
FROM (SELECT *, coalesce(loadable AND dt_pesquisa > mark_before, false) AS loaded
    FROM typed JOIN marks USING (delivery_month))
GROUP BY ALL"""

LOAD_WAREHOUSE = f"""
WITH typed AS ({typed_survey_sql(f"({_SURVEY_RECORDS})")}),
catalogue AS ({_CATALOGUE_RECORDS}),
products AS ({deduplicated_catalogue_sql("catalogue")}),
stores AS ({_STORES}),
facts AS (
    SELECT year(dt_pesquisa) <> 2019 AS no_day, cd_produto NOT IN (SELECT cd_produto FROM products) AS no_product,
        NOT EXISTS (SELECT 1 FROM stores s WHERE s.chain = t.chain AND s.branch = t.branch) AS no_store
    FROM typed t WHERE loadable AND dt_pesquisa > DATE '1900-01-01'
)
SELECT *, CAST(0 AS BIGINT) AS rerun_added FROM (VALUES
    ('d_data', 368, 0, (SELECT count(*) FROM facts WHERE no_day)),
    ('d_bairro', (SELECT count(*) + 3 FROM ({_NEIGHBOURHOODS})), (SELECT count(*) - count(cd_bairro) FROM typed), 0),
    ('d_embalagem', (SELECT count(*) + 3 FROM ({_PACKAGINGS})), (SELECT count(*) - count(cd_embalagem) FROM typed), 0),
    ('d_unidade_medida', (SELECT count(*) + 3 FROM ({_UNITS})),
        (SELECT count(*) - count(cd_unidade_medida) FROM typed), 0),
    ('d_estabelecimento', (SELECT count(*) + 3 FROM stores),
        (SELECT count(*) FROM typed WHERE chain IS NULL OR branch IS NULL OR street_number IS NULL),
        (SELECT count(*) FROM facts WHERE no_store)),
    ('d_produto', (SELECT count(*) + 3 FROM products),
        (SELECT count(*) FROM catalogue
            WHERE {code_sql("codigo_produto")} IS NULL OR {quantity_sql("unidade")} IS NULL),
        (SELECT count(*) FROM facts WHERE no_product)),
    ('f_pesquisa', (SELECT count(*) FROM facts), (SELECT count(*) FROM typed WHERE NOT loadable),
        (SELECT count(*) FROM facts WHERE no_day OR no_product OR no_store))
) t(table_name, row_count, rejected_rows, unknown_facts)"""

SLICE_PERIOD = f"""
SELECT strftime(d, '%d/%m/%Y') AS data_pesquisa, {", ".join(SURVEY_FIELDS[1:])}
FROM (
    SELECT *, regexp_replace(trim(data_pesquisa, ' '), ' ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$', '') AS written,
        CASE WHEN written LIKE '% ' THEN NULL
            WHEN regexp_full_match(written, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(written AS DATE)
            ELSE {day_sql("written")} END AS d
    FROM ({_SURVEY_RECORDS})
)
WHERE d BETWEEN DATE '2019-07-01' AND DATE '2019-07-31'"""

MONTH_REPORT_FROM_DUMP = f"""
SELECT CASE WHEN p.cd_produto IS NULL THEN 'Desconhecido' ELSE ds_categoria END AS ds_categoria,
    count(price) AS observations, {mean_sql("price")} AS avg_price
FROM ({typed_survey_sql(f"({SLICE_PERIOD})")}) s
LEFT JOIN ({deduplicated_catalogue_sql(f"({_CATALOGUE_RECORDS})")}) p ON p.cd_produto = s.cd_produto
WHERE loadable
GROUP BY 1"""
