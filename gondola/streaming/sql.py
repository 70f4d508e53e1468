"""Reference batch DuckDB SQL for each stream's expected final output, over views named after the tables."""

from gondola.functions.sql import cents_sql, padded_sql
from gondola.plans.sql import deduplicated_catalogue_sql, typed_survey_sql

_OBSERVATIONS = f"""
    SELECT * FROM ({typed_survey_sql()})
    WHERE list_count([chain, branch, cd_produto]) = 3 AND dt_pesquisa IS NOT NULL AND price IS NOT NULL"""

STREAM_LOAD_WAREHOUSE = f"""
SELECT if(year(dt_pesquisa) = 2019, dt_pesquisa, DATE '1900-01-01') AS dt_referencia,
    if(cd_produto IN (SELECT cd_produto FROM ({deduplicated_catalogue_sql()})), cd_produto, -3) AS cd_produto, cd_bairro,
    {padded_sql("chain", 2)} AS cd_rede, {padded_sql("branch", 4)} AS cd_filial, cd_unidade_medida, cd_embalagem,
    dt_pesquisa, price AS vl_preco_pesquisado
FROM ({typed_survey_sql()})
WHERE loadable AND street_number IS NOT NULL AND dt_pesquisa IS NOT NULL"""

STREAM_DAILY_CATEGORY_PRICES = f"""
SELECT dt_pesquisa, if(sk_produto IS NULL, 'Desconhecido', ds_categoria) AS ds_categoria, count(*) AS observations,
    avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM ({typed_survey_sql()})
LEFT JOIN (SELECT DISTINCT ON (cd_produto) * FROM d_produto WHERE sk_produto > 0 ORDER BY sk_produto) USING (cd_produto)
WHERE cd_produto IS NOT NULL AND dt_pesquisa IS NOT NULL AND price IS NOT NULL
GROUP BY 1, 2"""

STREAM_WEEKLY_CHAIN_COVERAGE = f"""
SELECT chain, CAST(date_trunc('week', dt_pesquisa) AS DATE) AS week_start,
    count(*) FILTER (delay <= 7) AS on_time_rows, count(*) FILTER (delay > 7) AS late_rows,
    count(DISTINCT branch) FILTER (delay <= 7) AS branches, count(DISTINCT cd_produto) FILTER (delay <= 7) AS products
FROM (SELECT *, CAST(received_at AS DATE) - dt_pesquisa AS delay FROM ({typed_survey_sql()}))
WHERE list_count([chain, branch, cd_produto, delay]) = 4
GROUP BY ALL"""

STREAM_LATEST_PRICES = f"""
SELECT chain, branch, cd_produto, dt_pesquisa, price, line_id
FROM ({_OBSERVATIONS})
QUALIFY row_number() OVER (
    PARTITION BY chain, branch, cd_produto ORDER BY dt_pesquisa DESC, received_at DESC, line_id DESC) = 1"""

STREAM_DROP_RESENT_ROWS = f"SELECT DISTINCT chain, branch, cd_produto, dt_pesquisa, price FROM ({_OBSERVATIONS})"

STREAM_PRICE_CHANGES = f"""
WITH used AS (SELECT *, row_number() OVER (ORDER BY received_at, line_id) AS arrival FROM ({_OBSERVATIONS}))
SELECT line_id, chain, branch, cd_produto, dt_pesquisa, price,
    lag(dt_pesquisa) OVER w AS previous_date, lag(price) OVER w AS previous_price
FROM used u
WHERE NOT EXISTS (
    SELECT 1 FROM used e WHERE e.chain = u.chain AND e.branch = u.branch AND e.cd_produto = u.cd_produto
        AND e.arrival < u.arrival AND e.dt_pesquisa >= u.dt_pesquisa)
WINDOW w AS (PARTITION BY chain, branch, cd_produto ORDER BY arrival)
QUALIFY price <> previous_price"""

STREAM_PRICE_ALERTS = f"""
SELECT line_id, cd_produto, price, cents / 100 AS usual_price, if(own > cents, 'high', 'low') AS direction
FROM (SELECT *, {cents_sql("price")} AS own FROM ({typed_survey_sql()}))
JOIN (
    SELECT cd_produto, median({cents_sql()}) AS cents
    FROM f_pesquisa JOIN d_produto USING (sk_produto)
    WHERE sk_produto > 0 AND vl_preco_pesquisado > 0 GROUP BY ALL HAVING count(*) >= 5
) USING (cd_produto)
WHERE own > 2 * cents OR 2 * own < cents"""
