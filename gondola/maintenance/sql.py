"""DuckDB reference queries for the expected output of each maintenance job, over views named after the tables."""

from gondola.functions.sql import month_sql
from gondola.plans.sql import (
    FACT_COLUMNS,
    LOAD_DIM_PRODUCT,
    WATERMARK,
    deduplicated_catalogue_sql,
    keyed_survey_sql,
    next_key_sql,
    typed_survey_sql,
)

_LOADED_OBSERVATIONS = """
    SELECT TRY_CAST(cd_rede AS BIGINT) AS chain, TRY_CAST(cd_filial AS BIGINT) AS branch, cd_produto, dt_pesquisa
    FROM f_pesquisa JOIN d_estabelecimento USING (sk_estabelecimento) JOIN products USING (sk_produto)"""

BACKFILL_LATE_ROWS = f"""
WITH products AS (SELECT * FROM d_produto)
SELECT line_id, {FACT_COLUMNS}
FROM ({keyed_survey_sql()}) ANTI JOIN ({_LOADED_OBSERVATIONS}) USING (chain, branch, cd_produto, dt_pesquisa)
WHERE dt_pesquisa > DATE '1900-01-01' AND dt_pesquisa <= {WATERMARK} AND sk_estabelecimento <> -3 AND sk_produto <> -3
QUALIFY row_number() OVER (
    PARTITION BY chain, branch, cd_produto, dt_pesquisa ORDER BY received_at DESC, line_id DESC) = 1"""

UPSERT_PRODUCT_ATTRIBUTES = f"""
WITH compared AS (
    SELECT d, w, d.sk_produto > 0 AND w.cd_produto IS NOT NULL AND (d.ds_produto IS DISTINCT FROM w.ds_produto
        OR d.ds_categoria IS DISTINCT FROM w.ds_categoria OR d.qtd_medida <> w.qtd_medida) AS differs
    FROM d_produto d LEFT JOIN ({deduplicated_catalogue_sql()}) w ON d.cd_produto = w.cd_produto
)
SELECT d.*, 'unchanged' AS action FROM compared WHERE NOT differs
UNION ALL
SELECT d.sk_produto, d.cd_produto, w.ds_produto, w.ds_categoria, w.qtd_medida, 'updated' FROM compared WHERE differs
UNION ALL
SELECT *, 'inserted' FROM ({LOAD_DIM_PRODUCT})"""

REPAIR_UNKNOWN_PRODUCTS = f"""
WITH products AS (SELECT * FROM d_produto UNION ALL SELECT * FROM ({LOAD_DIM_PRODUCT})),
resent AS (
    SELECT chain, branch, cd_produto, dt_pesquisa, price, max(copies) AS copies FROM (
        SELECT chain, branch, cd_produto, dt_pesquisa, price, file_name, count(*) AS copies FROM ({typed_survey_sql()})
        WHERE cd_produto IS NOT NULL AND (price IS NOT NULL OR preco_pesquisado IS NULL) GROUP BY ALL
    ) GROUP BY ALL
),
unexplained AS (SELECT * FROM resent ANTI JOIN ({_LOADED_OBSERVATIONS}) USING (chain, branch, cd_produto, dt_pesquisa)),
absent AS (
    SELECT DISTINCT chain AS absent_chain, branch AS absent_branch, dt_pesquisa AS absent_day
    FROM ({_LOADED_OBSERVATIONS} WHERE sk_produto > 0) ANTI JOIN resent USING (chain, branch, cd_produto, dt_pesquisa)
),
cells AS (
    SELECT f.*, count(DISTINCT cd_produto) AS candidates,
        if(count(DISTINCT cd_produto) = 1, min(cd_produto), NULL) AS code, chain, branch,
        sum(copies) AS sent, count(absent_day) > 0 AS partly_sent
    FROM (
        SELECT sk_estabelecimento, dt_pesquisa, vl_preco_pesquisado, count(*) AS facts
        FROM f_pesquisa WHERE sk_produto = -3 GROUP BY ALL
    ) f
    LEFT JOIN d_estabelecimento d ON d.sk_estabelecimento = f.sk_estabelecimento AND d.sk_estabelecimento > 0
    LEFT JOIN unexplained u ON chain = TRY_CAST(cd_rede AS BIGINT) AND branch = TRY_CAST(cd_filial AS BIGINT)
        AND u.dt_pesquisa = f.dt_pesquisa AND price IS NOT DISTINCT FROM vl_preco_pesquisado
    LEFT JOIN absent ON absent_chain = chain AND absent_branch = branch AND absent_day = f.dt_pesquisa
    GROUP BY ALL
),
keyed AS (SELECT *, (SELECT min(sk_produto) FROM products WHERE sk_produto > 0 AND cd_produto = code) AS found
    FROM cells)
SELECT sk_estabelecimento, dt_pesquisa, vl_preco_pesquisado, facts,
    CASE WHEN candidates = 0 THEN 'not sent again'
        WHEN candidates > 1 OR partly_sent
            OR sent <> sum(facts) OVER (PARTITION BY chain, branch, dt_pesquisa, vl_preco_pesquisado) THEN 'ambiguous'
        WHEN found IS NULL THEN 'not in catalogue'
        WHEN found IN (SELECT sk_produto FROM d_produto) THEN 'ambiguous' ELSE 'repaired' END AS outcome,
    code AS cd_produto, found AS sk_produto
FROM keyed"""

STORE_ATTRIBUTE_HISTORY = f"""
WITH days AS (
    SELECT chain, branch, dt_pesquisa, [endereco_estabelecimento, regexp_replace(telefone_estabelecimento, '[.]0$', ''),
        estabelecimento_razao_social] AS state
    FROM ({typed_survey_sql()})
    WHERE chain IS NOT NULL AND branch IS NOT NULL AND dt_pesquisa IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY chain, branch, dt_pesquisa ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT chain, branch, CAST(row_number() OVER w AS INT) AS version, state[1] AS ds_endereco, state[2] AS nu_telefone,
    state[3] AS ds_razao_social, dt_pesquisa AS valid_from, lead(dt_pesquisa) OVER w AS valid_to
FROM (SELECT * FROM days
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY chain, branch ORDER BY dt_pesquisa))
WINDOW w AS (PARTITION BY chain, branch ORDER BY dt_pesquisa)"""

MERGE_DUPLICATE_MEMBERS = "\nUNION ALL\n".join(
    f"""SELECT 'd_{name}' AS table_name, *, (SELECT count(*) FROM f_pesquisa WHERE sk_{name} = old_key) AS facts_moved
    FROM (SELECT sk_{name} AS old_key, min(sk_{name}) OVER (PARTITION BY {natural_key}) AS new_key
        FROM d_{name} WHERE sk_{name} > 0)
    WHERE old_key <> new_key"""
    for name, natural_key in {
        "bairro": "cd_bairro",
        "embalagem": "cd_embalagem",
        "estabelecimento": "cd_rede, cd_filial",
        "unidade_medida": "cd_unidade_medida",
    }.items()
)

REPAIR_DATE_KEYS = f"""
WITH known AS (SELECT dt_referencia AS dt_pesquisa, min(sk_data) AS new_key FROM d_data WHERE sk_data > 0 GROUP BY ALL),
days AS (
    SELECT *, false AS day_added FROM known
    UNION ALL
    SELECT dt_pesquisa, {next_key_sql("d_data", "sk_data", "dt_pesquisa")}, true
    FROM (SELECT dt_pesquisa FROM f_pesquisa EXCEPT SELECT dt_pesquisa FROM known)
)
SELECT dt_pesquisa, sk_data AS old_key, new_key, day_added, count(*) AS facts
FROM f_pesquisa JOIN days USING (dt_pesquisa)
WHERE sk_data <> new_key
GROUP BY ALL"""

REFRESH_MONTHLY_SUMMARY = f"""
SELECT sk_produto, {month_sql()} AS month_start, count(*) AS observations,
    CAST(sum(price) AS DECIMAL(28, 2)) AS price_sum,
    min(price) AS min_price, max(price) AS max_price
FROM (
    SELECT sk_produto, dt_pesquisa, vl_preco_pesquisado AS price FROM f_pesquisa
    UNION ALL
    SELECT coalesce((SELECT min(sk_produto) FROM d_produto d WHERE sk_produto > 0 AND d.cd_produto = s.cd_produto), -3),
        dt_pesquisa, price
    FROM ({typed_survey_sql()}) s WHERE loadable AND dt_pesquisa > {WATERMARK}
)
WHERE price IS NOT NULL
GROUP BY ALL"""

ROLL_BACK_LOADS = f"""
WITH facts AS (SELECT *, dt_carga >= TIMESTAMP '2019-05-15' IS TRUE AS undone FROM f_pesquisa)
SELECT {month_sql()} AS month_start, count(*) FILTER (NOT undone) AS kept_facts,
    count(*) FILTER (undone) AS removed_facts,
    CAST(sum(vl_preco_pesquisado) FILTER (NOT undone) AS DECIMAL(28, 2)) AS price_sum,
    (SELECT coalesce(max(dt_pesquisa), DATE '1900-01-01') FROM facts WHERE NOT undone) AS mark
FROM facts GROUP BY 1"""
