"""DuckDB reference queries for each publishing job's expected output, run on views named after the tables."""

from gondola.analytics.sql import DAILY_PRICES
from gondola.quality.constraints import REQUIRED_COLUMNS, COLUMN_WIDTHS
from gondola.reports import sql as reports
from gondola.reports.sql import STAR_JOIN
from gondola.schemas import STAR_SCHEMAS, TEXT

_UNION = "\nUNION ALL\n"

REFRESH_WIDE_SNAPSHOT = f"SELECT *, if(vl_preco_pesquisado IS NULL, '', ds_rede) AS chain_label FROM {STAR_JOIN}"

PUBLISH_PRODUCT_DASHBOARDS = f"""
WITH priced AS (SELECT *, CAST(vl_preco_pesquisado AS DOUBLE) AS amount
    FROM {STAR_JOIN} WHERE vl_preco_pesquisado IS NOT NULL)
SELECT ds_produto, 'highest' AS panel, ds_rede, NULL AS dt_referencia, count(*) AS observations, max(amount) AS price
FROM priced GROUP BY ds_produto, ds_rede
UNION ALL
SELECT ds_produto, 'lowest', ds_rede, NULL, count(*), min(amount) FROM priced GROUP BY ds_produto, ds_rede
UNION ALL
SELECT ds_produto, 'daily', NULL, dt_referencia, count(*), avg(amount) FROM priced GROUP BY ds_produto, dt_referencia"""

EXPORT_PRICE_LIST = f"""
SELECT sk_estabelecimento, sk_produto, cd_estabelecimento, ds_rede, ds_produto, dt_pesquisa, price,
    'R$ ' || replace(format('{{:,}}', CAST(floor(price) AS BIGINT)), ',', '.')
        || ',' || right(CAST(price AS VARCHAR), 2) AS price_text
FROM ({DAILY_PRICES}) JOIN d_estabelecimento USING (sk_estabelecimento) JOIN d_produto USING (sk_produto)
QUALIFY dt_pesquisa = max(dt_pesquisa) OVER (PARTITION BY sk_estabelecimento, sk_produto)"""


def _meets_constraints_sql(table: str) -> str:
    conditions = [f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS[table]]
    conditions += [
        f"coalesce(length({name}), 0) <= {width}"
        for name, width in COLUMN_WIDTHS.get(table, {}).items()
    ]
    if table == "f_pesquisa":
        foreign_keys = {
            dimension: STAR_SCHEMAS[dimension].names[0] for dimension in COLUMN_WIDTHS
        }
        conditions += [
            f"{key} IN (SELECT {key} FROM {name} WHERE {_meets_constraints_sql(name)})"
            for name, key in foreign_keys.items()
        ]
    return " AND ".join(conditions)


LOAD_DECLARED_SCHEMA = _UNION.join(
    f"""SELECT '{table}' AS table_name, count(*) FILTER (fits) AS accepted_rows,
        count(*) FILTER (NOT fits) AS rejected_rows
    FROM (SELECT {_meets_constraints_sql(table)} AS fits FROM {table})"""
    for table in REQUIRED_COLUMNS
)


def _concat_text_columns_sql(table: str) -> str:
    text_columns = [
        column.name for column in STAR_SCHEMAS[table] if column.dataType == TEXT
    ]
    return f"concat({', '.join(text_columns)})" if text_columns else "''"


PUBLISH_TO_DATABASE = _UNION.join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
        {len(schema)} * count(*) - {" - ".join(f"count({name})" for name in schema.names)} AS null_cells,
        CAST(coalesce(sum(length({_concat_text_columns_sql(table)})), 0) AS BIGINT) AS text_chars,
        CAST({"sum(vl_preco_pesquisado)" if table == "f_pesquisa" else "NULL"} AS DECIMAL(28, 2)) AS price_sum
    FROM {table}""" for table, schema in STAR_SCHEMAS.items()
)


def _filter_to_july_sql(query: str, condition: str = "true") -> str:
    july_filter = "dt_pesquisa BETWEEN DATE '2018-07-01' AND DATE '2018-07-31'"
    return f"({query.replace(STAR_JOIN, f'(SELECT * FROM {STAR_JOIN} WHERE {july_filter} AND {condition})')})"


PUBLISH_PERIOD_REPORTS = f"""
SELECT report, member, detail, cd_bairro, value::DOUBLE AS value, observations, position, average_line, is_lowest,
    is_highest
FROM (
    SELECT 'avg_price_by_category' AS report, ds_categoria AS member, avg_price AS value, *
    FROM {_filter_to_july_sql(reports.AVG_PRICE_BY_CATEGORY, "ds_produto IS DISTINCT FROM 'Broa Tavolim'")}
    UNION ALL BY NAME
    SELECT 'packaging_usage' AS report, ds_embalagem AS member, ds_embalagem_sigla AS detail, products AS value, *
    FROM {_filter_to_july_sql(reports.PACKAGING_USAGE)}
    UNION ALL BY NAME
    SELECT 'product_variety_by_company' AS report, ds_razao_social AS member, products AS value, *
    FROM {_filter_to_july_sql(reports.PRODUCT_VARIETY_BY_COMPANY)}
    UNION ALL BY NAME
    SELECT 'avg_price_by_neighbourhood_category' AS report, ds_bairro AS member, ds_categoria AS detail,
        avg_price AS value, *
    FROM {_filter_to_july_sql(reports.AVG_PRICE_BY_NEIGHBOURHOOD_CATEGORY)}
    UNION ALL BY NAME
    SELECT 'price_extreme_by_chain' AS report, ds_rede AS member, ds_produto AS detail, price::DOUBLE AS value, *
    FROM {_filter_to_july_sql(reports.PRICE_EXTREME_BY_CHAIN)}
    UNION ALL BY NAME
    SELECT 'daily_price_series' AS report, day_of_month::VARCHAR AS member, ds_produto AS detail, avg_price AS value, *
    FROM {_filter_to_july_sql(reports.DAILY_PRICE_SERIES)}
)"""
