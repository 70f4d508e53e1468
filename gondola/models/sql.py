"""DuckDB SQL for each model's expected rows, excluding predictions. The queries read views named after the tables."""

CATEGORY_ROLES = """
SELECT sk_produto,
    CASE WHEN ds_categoria IS NULL THEN 'unlabelled' WHEN cd_produto % 5 = 0 THEN 'test' ELSE 'train' END AS role,
    ds_categoria
FROM d_produto
WHERE sk_produto > 0 AND ds_produto IS NOT NULL"""

CELLS_TO_IMPUTE = """
WITH cells AS (
    SELECT sk_estabelecimento, sk_produto, dt_pesquisa,
        CASE WHEN price IS NULL THEN 'missing' WHEN day(dt_pesquisa) = 15 THEN 'test' END AS role, price AS actual_price
    FROM (
        SELECT sk_estabelecimento, sk_produto, dt_pesquisa,
            min(vl_preco_pesquisado) FILTER (vl_preco_pesquisado > 0) AS price
        FROM f_pesquisa WHERE sk_estabelecimento > 0 AND sk_produto > 0 GROUP BY ALL
    )
)
SELECT * FROM cells WHERE role IS NOT NULL AND sk_produto IN (SELECT sk_produto FROM cells WHERE role IS NULL)"""

WEEKS_TO_FORECAST = """
WITH weekly AS (
    SELECT sk_produto, CAST(date_trunc('week', dt_pesquisa) AS DATE) AS week_start,
        median(CAST(vl_preco_pesquisado AS DOUBLE)) AS price
    FROM f_pesquisa WHERE sk_produto > 0 AND vl_preco_pesquisado > 0 GROUP BY ALL
),
cut AS (SELECT CAST(date_trunc('week', max(dt_pesquisa)) AS DATE) - 21 AS first_week FROM f_pesquisa),
targets AS (
    SELECT sk_produto, arg_max(price, week_start) AS naive_price,
        (SELECT first_week FROM cut) + unnest([0, 7, 14, 21]) AS target_week
    FROM weekly WHERE week_start < (SELECT first_week FROM cut) GROUP BY sk_produto HAVING count(*) >= 8
)
SELECT t.sk_produto, target_week AS week_start, price AS actual_price, naive_price
FROM targets t LEFT JOIN weekly w ON w.sk_produto = t.sk_produto AND w.week_start = target_week"""
