"""Reference DuckDB SQL for each report's expected result, run against views named after the tables."""

from gondola.functions.sql import mean_sql
from gondola.reports.queries import CATEGORY_COLUMNS

STAR_JOIN = """f_pesquisa JOIN d_data USING (sk_data) JOIN d_bairro USING (sk_bairro) JOIN d_embalagem USING (sk_embalagem)
    JOIN d_estabelecimento USING (sk_estabelecimento) JOIN d_produto USING (sk_produto)
    JOIN d_unidade_medida USING (sk_unidade_medida)"""
_COUNT_AND_MEAN = (
    f"count(vl_preco_pesquisado) AS observations, {mean_sql()} AS avg_price"
)

AVG_PRICE_BY_CATEGORY = (
    f"SELECT ds_categoria, {_COUNT_AND_MEAN} FROM {STAR_JOIN} GROUP BY ALL"
)

AVG_PRICE_BY_NEIGHBOURHOOD_CATEGORY = f"""
SELECT cd_bairro, ds_bairro, ds_categoria, {_COUNT_AND_MEAN}
FROM {STAR_JOIN}
WHERE ds_categoria = 'SUCOS, CHÁS E AFINS' AND cd_bairro <> 43
GROUP BY ALL"""

_PIVOT_COLUMNS = ", ".join(
    f"avg(vl_preco_pesquisado) FILTER (ds_categoria = '{category}') AS {name}"
    for name, category in CATEGORY_COLUMNS.items()
)

NEIGHBOURHOOD_CATEGORY_CROSSTAB = f"""
SELECT cd_bairro, ds_bairro, {_PIVOT_COLUMNS},
    avg(vl_preco_pesquisado)
        FILTER (ds_categoria IS NULL OR ds_categoria NOT IN {tuple(CATEGORY_COLUMNS.values())}) AS outras
FROM {STAR_JOIN}
WHERE cd_bairro <> 43
GROUP BY ALL"""


def _extreme_by_chain_sql(agg_func: str) -> str:
    return f"""
    SELECT *, row_number() OVER (ORDER BY price NULLS LAST, ds_rede NULLS LAST) AS position
    FROM (
        SELECT ds_produto, ds_rede, {agg_func}(vl_preco_pesquisado) AS price
        FROM {STAR_JOIN} WHERE ds_produto = 'Broa Tavolim' GROUP BY ALL
    )"""


PRICE_EXTREME_BY_CHAIN = _extreme_by_chain_sql("max")

LOWEST_PRICE_BY_CHAIN = _extreme_by_chain_sql("min")


def _price_series_sql(day_expr: str) -> str:
    return f"""
    SELECT *, avg(avg_price) OVER () AS average_line,
        coalesce(avg_price = min(avg_price) OVER (), false) AS is_lowest,
        coalesce(avg_price = max(avg_price) OVER (), false) AS is_highest
    FROM (SELECT ds_produto, {day_expr}, {_COUNT_AND_MEAN} FROM {STAR_JOIN} WHERE ds_produto = 'Broa Tavolim' GROUP BY ALL)"""


DAILY_PRICE_SERIES = _price_series_sql(
    "CAST(day(dt_referencia) AS INT) AS day_of_month"
)

DATED_PRICE_SERIES = _price_series_sql("dt_referencia")


def _neighbourhood_means_sql(condition: str) -> str:
    return f"""
    SELECT cd_bairro, ds_bairro, {_COUNT_AND_MEAN}
    FROM {STAR_JOIN} WHERE sk_bairro >= 0 AND vl_preco_pesquisado IS NOT NULL AND {condition} GROUP BY ALL"""


CHEAPEST_DEAREST_NEIGHBOURHOOD = f"""
WITH means AS ({_neighbourhood_means_sql("true")})
SELECT 'lowest' AS side, * FROM means WHERE avg_price = (SELECT min(avg_price) FROM means)
UNION ALL
SELECT 'highest', * FROM means WHERE avg_price = (SELECT max(avg_price) FROM means)"""

CHEAPEST_NEIGHBOURHOOD_FOR_CATEGORY = f"""
SELECT * FROM ({_neighbourhood_means_sql("ds_categoria = 'HORTA E POMAR'")}) QUALIFY avg_price = min(avg_price) OVER ()"""

PRODUCT_SEARCH_PRICES = f"""
SELECT sk_produto, cd_produto, ds_produto, {_COUNT_AND_MEAN},
    min(vl_preco_pesquisado) AS min_price, max(vl_preco_pesquisado) AS max_price
FROM {STAR_JOIN}
WHERE ds_produto ILIKE '%broa%'
GROUP BY ALL"""

PACKAGING_USAGE = f"""
SELECT ds_embalagem, ds_embalagem_sigla, concat_ws(' - ', ds_embalagem, ds_embalagem_sigla) AS label,
    count(DISTINCT cd_produto) AS products
FROM {STAR_JOIN}
GROUP BY ALL"""

PRODUCT_VARIETY_BY_COMPANY = f"""
SELECT *, row_number() OVER (ORDER BY products DESC, ds_razao_social NULLS LAST) AS position
FROM (
    SELECT ds_razao_social, count(DISTINCT cd_produto) AS products
    FROM {STAR_JOIN} WHERE cd_estabelecimento <> '160032' GROUP BY ALL
)"""

FILTER_MEMBER_DOMAINS = f"""
WITH facts AS (
    SELECT ds_categoria, cd_bairro, ds_produto,
        ds_categoria IS NOT DISTINCT FROM 'SUCOS, CHÁS E AFINS' AS category_passes,
        cd_bairro <> 43 AS place_passes
    FROM {STAR_JOIN}
)
SELECT 'ds_categoria' AS filter_name, ds_categoria AS member_value, category_passes AS selected,
    bool_or(place_passes) AS relevant
FROM facts GROUP BY ALL
UNION ALL
SELECT 'cd_bairro', CAST(cd_bairro AS VARCHAR), place_passes, bool_or(category_passes) FROM facts GROUP BY ALL
UNION ALL
SELECT 'ds_produto', ds_produto, true, bool_or(category_passes AND place_passes) FROM facts GROUP BY ds_produto"""
