"""DuckDB equivalents of the parsing rules, for the ``sql`` modules that independently reimplement each query."""


def code_sql(column: str) -> str:
    return f"""CASE WHEN regexp_full_match(trim({column}, ' '), '[0-9]{{1,18}}([.]0)?')
        THEN CAST(split_part(trim({column}, ' '), '.', 1) AS BIGINT) END"""


def day_sql(column: str) -> str:
    return f"""CASE WHEN regexp_full_match(trim({column}, ' '), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        AND {column} NOT LIKE '%/0000%' THEN CAST(try_strptime(trim({column}, ' '), '%d/%m/%Y') AS DATE) END"""


def price_sql(column: str) -> str:
    return f"""CASE WHEN regexp_full_match(trim({column}, ' '), '-?[0-9]{{1,15}}([.,][0-9]+)?')
        THEN CAST(replace(trim({column}, ' '), ',', '.') AS DECIMAL(18, 2)) END"""


def quantity_sql(column: str) -> str:
    quantity = f"left(trim({column}, ' ' || chr(9)), -2)"
    return f"CASE WHEN regexp_full_match({quantity}, '[0-9]+([.][0-9]+)?') THEN CAST({quantity} AS DOUBLE) END"


def padded_sql(number: str, width: int) -> str:
    return f"printf('%0{width}d', {number})"


def month_sql(date_col: str = "dt_pesquisa") -> str:
    return f"CAST(date_trunc('month', {date_col}) AS DATE)"


def cents_sql(price: str = "vl_preco_pesquisado") -> str:
    return f"CAST(CAST({price} AS DECIMAL(28, 2)) * 100 AS BIGINT)"


def mean_sql(price: str = "vl_preco_pesquisado") -> str:
    return f"CAST(sum({price}) * 100 AS HUGEINT) / nullif(100 * count({price}), 0)"
