"""DuckDB reference queries for the exact analyses, run against views named after the warehouse tables."""

from gondola.functions.sql import cents_sql, month_sql

PRODUCT_PRICES = f"""
    SELECT *, vl_preco_pesquisado AS price, {month_sql()} AS month_start
    FROM f_pesquisa WHERE vl_preco_pesquisado > 0 AND sk_produto > 0"""
ITEM_PRICES = f"{PRODUCT_PRICES} AND sk_estabelecimento > 0"
DAILY_PRICES = f"""
    SELECT sk_estabelecimento, sk_produto, dt_pesquisa, min(price) AS price FROM ({ITEM_PRICES}) GROUP BY ALL"""
_LAST_DAY = "(SELECT max(dt_pesquisa) FROM f_pesquisa)"
_ITEM_DATE_WINDOW = "(PARTITION BY sk_estabelecimento, sk_produto ORDER BY dt_pesquisa)"

CHEAPEST_STORES_PER_PRODUCT = f"""
SELECT sk_produto,
    CAST(row_number() OVER (PARTITION BY sk_produto ORDER BY price, dt_pesquisa DESC, sk_estabelecimento) AS INT)
        AS position,
    sk_estabelecimento, price, dt_pesquisa
FROM (SELECT * FROM ({DAILY_PRICES}) QUALIFY lead(dt_pesquisa) OVER {_ITEM_DATE_WINDOW} IS NULL)
WHERE {_LAST_DAY} - dt_pesquisa <= 30
QUALIFY position <= 3"""

BASKET_COST_BY_STORE = f"""
WITH days AS ({DAILY_PRICES}),
basket AS (SELECT sk_produto FROM days GROUP BY ALL
    ORDER BY count(DISTINCT sk_estabelecimento) DESC, sk_produto LIMIT 5),
latest AS (
    SELECT {month_sql()} AS month_start, sk_estabelecimento, sk_produto, arg_max(price, dt_pesquisa) AS price
    FROM days JOIN basket USING (sk_produto) GROUP BY ALL
)
SELECT month_start, sk_estabelecimento, CAST(sum(price) AS DECIMAL(28, 2)) AS basket_cost,
    rank() OVER (PARTITION BY month_start ORDER BY sum(price)) AS cost_rank
FROM latest
GROUP BY month_start, sk_estabelecimento
HAVING count(*) = (SELECT count(*) FROM basket)"""

CHAIN_PRICE_LEVEL = f"""
SELECT cd_rede, count(*) AS observations, count(DISTINCT sk_produto) AS products, 100 * exp(avg(excess)) AS price_level
FROM (
    SELECT *, ln(price) - avg(ln(price)) OVER (PARTITION BY sk_produto, month_start) AS excess
    FROM ({ITEM_PRICES}) JOIN d_estabelecimento USING (sk_estabelecimento)
)
GROUP BY cd_rede"""

LOCAL_CHAIN_RIVALS = f"""
WITH offers AS (
    SELECT cd_bairro, sk_produto, month_start, cd_rede, min(price) AS offer
    FROM ({ITEM_PRICES}) JOIN d_estabelecimento USING (sk_estabelecimento) JOIN d_bairro USING (sk_bairro)
    WHERE sk_bairro > 0 GROUP BY ALL
)
SELECT a.cd_rede AS chain_a, b.cd_rede AS chain_b, count(*) AS comparisons,
    count(*) FILTER (a.offer < b.offer) AS a_cheaper,
    count(*) FILTER (a.offer > b.offer) AS b_cheaper, count(*) FILTER (a.offer = b.offer) AS same_price
FROM offers a JOIN offers b USING (cd_bairro, sk_produto, month_start)
WHERE a.cd_rede < b.cd_rede
GROUP BY ALL"""

UNIT_PRICE_BY_PRODUCT = f"""
SELECT *, unit_price / median(unit_price) OVER (PARTITION BY ds_categoria, base_unit) AS relative_price
FROM (
    SELECT sk_produto, if(ds_unidade_medida_sigla IN ('GR', 'KG'), 'KG', 'LT') AS base_unit, ds_categoria,
        count(*) AS observations,
        avg(price / qtd_medida * if(ds_unidade_medida_sigla IN ('GR', 'ML'), 1000, 1)) AS unit_price
    FROM ({PRODUCT_PRICES}) JOIN d_produto USING (sk_produto) JOIN d_unidade_medida USING (sk_unidade_medida)
    WHERE qtd_medida > 0 AND isfinite(qtd_medida) AND ds_unidade_medida_sigla IN ('GR', 'KG', 'ML', 'LT')
    GROUP BY ALL
)"""

PRICE_ROLLUP_BY_PLACE = """
SELECT CASE grouping(ds_categoria, no_cidade, cd_bairro)
        WHEN 0 THEN 'neighbourhood' WHEN 1 THEN 'city' WHEN 3 THEN 'category' ELSE 'total' END AS grain,
    ds_categoria, no_cidade, cd_bairro, count(*) AS observations, count(DISTINCT sk_estabelecimento) AS stores,
    avg(vl_preco_pesquisado) AS avg_price
FROM f_pesquisa JOIN d_bairro USING (sk_bairro) JOIN d_produto USING (sk_produto)
WHERE vl_preco_pesquisado IS NOT NULL
GROUP BY ROLLUP (ds_categoria, no_cidade, cd_bairro)
HAVING count(*) > 0"""

PRODUCT_PRICE_DISPERSION = f"""
SELECT sk_produto, month_start, count(*) AS observations, min(price) AS min_price,
    quantile_cont(CAST(price AS DOUBLE), 0.25) AS q1_price, quantile_cont(CAST(price AS DOUBLE), 0.5) AS median_price,
    quantile_cont(CAST(price AS DOUBLE), 0.75) AS q3_price, max(price) AS max_price
FROM ({PRODUCT_PRICES})
GROUP BY ALL"""

PRICE_OUTLIERS = f"""
WITH usual AS (
    SELECT sk_produto, month_start, median({cents_sql("price")}) AS cents
    FROM ({PRODUCT_PRICES}) GROUP BY ALL HAVING count(*) >= 5
)
SELECT sk_estabelecimento, sk_produto, dt_pesquisa, vl_preco_pesquisado, cents / 100 AS median_price,
    if(own > cents, 'high', 'low') AS direction
FROM (SELECT *, {month_sql()} AS month_start, {cents_sql()} AS own FROM f_pesquisa)
JOIN usual USING (sk_produto, month_start)
WHERE own > 3 * cents OR 3 * own < cents"""

PRICE_SPELLS = f"""
SELECT * EXCLUDE (island),
    lag(price) OVER (PARTITION BY sk_estabelecimento, sk_produto ORDER BY first_date) AS previous_price
FROM (
    SELECT sk_estabelecimento, sk_produto, min(dt_pesquisa) AS first_date, max(dt_pesquisa) AS last_date,
        count(*) AS observed_days, price, island
    FROM (
        SELECT *, row_number() OVER {_ITEM_DATE_WINDOW}
            - row_number() OVER (PARTITION BY sk_estabelecimento, sk_produto, price ORDER BY dt_pesquisa) AS island
        FROM ({DAILY_PRICES})
    )
    GROUP BY ALL
)"""

TEMPORARY_DISCOUNTS = f"""
SELECT *, lag(price) OVER w AS price_before, lead(price) OVER w AS price_after, 1 - price / price_before AS discount
FROM ({DAILY_PRICES})
WINDOW w AS {_ITEM_DATE_WINDOW}
QUALIFY 10 * price <= 9 * price_before AND 10 * price <= 9 * price_after
    AND lead(dt_pesquisa) OVER w - lag(dt_pesquisa) OVER w <= 60"""

MONTH_END_PRICES = f"""
WITH days AS ({DAILY_PRICES}),
ends AS (SELECT DISTINCT last_day(dt_pesquisa + CAST(unnest(range(61)) AS INT)) AS month_end FROM days)
SELECT sk_estabelecimento, sk_produto, month_end, arg_max(price, dt_pesquisa) AS price, max(dt_pesquisa) AS observed_on,
    CAST(month_end - max(dt_pesquisa) AS INT) AS age_days
FROM days JOIN ends ON month_end BETWEEN dt_pesquisa AND dt_pesquisa + 60
WHERE month_end <= last_day({_LAST_DAY})
GROUP BY sk_estabelecimento, sk_produto, month_end"""

MOVING_AVERAGE_PRICE = f"""
SELECT DISTINCT sk_produto, dt_pesquisa, count(*) OVER d AS observations, avg(price) OVER d AS avg_price,
    count(*) OVER w AS moving_observations, avg(price) OVER w AS moving_avg_price
FROM ({PRODUCT_PRICES})
WINDOW d AS (PARTITION BY sk_produto, dt_pesquisa),
    w AS (PARTITION BY sk_produto ORDER BY dt_pesquisa RANGE INTERVAL 27 DAYS PRECEDING)"""

PRODUCT_PRICE_TREND = f"""
SELECT sk_produto, count(*) AS observations, max(dt_pesquisa) AS last_date,
    exp(30 * regr_slope(ln(price), x)) AS monthly_factor,
    exp(regr_intercept(ln(price), x) + regr_slope(ln(price), x) * max(x)) AS trend_price
FROM (SELECT *, dt_pesquisa - DATE '2019-01-01' AS x FROM ({PRODUCT_PRICES}))
GROUP BY sk_produto
HAVING count(DISTINCT dt_pesquisa) >= 10"""

CATEGORY_PRICE_INDEX = f"""
WITH items AS (
    SELECT ds_categoria, sk_estabelecimento, sk_produto, month_start, avg(price) AS mean
    FROM ({ITEM_PRICES}) JOIN d_produto USING (sk_produto) GROUP BY ALL
)
SELECT *, 100 * product(coalesce(monthly_ratio, 1)) OVER (PARTITION BY ds_categoria ORDER BY month_start) AS price_index
FROM (
    SELECT i.ds_categoria, i.month_start, count(p.mean) AS matched_items, geomean(i.mean / p.mean) AS monthly_ratio
    FROM items i LEFT JOIN items p ON p.sk_estabelecimento = i.sk_estabelecimento AND p.sk_produto = i.sk_produto
        AND p.month_start + INTERVAL 1 MONTH = i.month_start
    GROUP BY i.ds_categoria, i.month_start
)"""

SEASON_WEEKDAY_PRICE_PROFILE = f"""
WITH facts AS (
    SELECT *, price / avg(price) OVER (PARTITION BY sk_produto) AS ratio
    FROM ({PRODUCT_PRICES}) JOIN d_data USING (sk_data) JOIN d_produto USING (sk_produto)
    WHERE sk_data > 0
)
SELECT ds_categoria, 'season' AS period_kind, ds_estacao AS period_name, count(*) AS observations,
    avg(ratio) AS relative_price
FROM facts GROUP BY ALL
UNION ALL
SELECT ds_categoria, 'weekday', ds_dia_da_semana, count(*), avg(ratio) FROM facts GROUP BY ALL"""

ASSORTMENT_CHANGES = f"""
WITH shelves AS (
    SELECT sk_estabelecimento, {month_sql()} AS month_start, list(DISTINCT sk_produto) AS products
    FROM f_pesquisa WHERE sk_estabelecimento > 0 AND sk_produto > 0 GROUP BY ALL
)
SELECT s.sk_estabelecimento, s.month_start, len(list_intersect(s.products, p.products)) AS kept,
    len(s.products) - kept AS added, len(p.products) - kept AS dropped
FROM shelves s JOIN shelves p
    ON p.sk_estabelecimento = s.sk_estabelecimento AND p.month_start + INTERVAL 1 MONTH = s.month_start"""

SURVEY_COVERAGE_GAPS = f"""
SELECT *, lead(last_visit) OVER (PARTITION BY cd_rede, cd_filial ORDER BY last_visit) AS next_visit,
    CAST(coalesce(next_visit, {_LAST_DAY}) - last_visit AS INT) AS gap_days
FROM (
    SELECT DISTINCT cd_rede, cd_filial, dt_pesquisa AS last_visit
    FROM f_pesquisa JOIN d_estabelecimento USING (sk_estabelecimento) WHERE sk_estabelecimento > 0
)
QUALIFY coalesce(next_visit, {_LAST_DAY}) - last_visit > 30"""
