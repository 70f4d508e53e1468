import re
import unicodedata
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gondola.functions import dates, money, parsing, predicates
from gondola.plans.members import build_calendar_for_period
from tests.support import make_df, collect_sorted


def assert_column_function(spark, column_fn, input_type, cases):
    input_df = make_df(spark, [(value,) for value in cases], f"value {input_type}")
    assert dict(input_df.select("value", column_fn(F.col("value"))).collect()) == cases


def test_parse_code(spark):
    valid = {"12": 12, "12.0": 12, "0012": 12, " 12 ": 12, "0": 0, "9" * 18: 10**18 - 1}
    invalid = [
        None,
        "",
        "abc",
        "12A",
        "12.00",
        "-1",
        "+1",
        "1e3",
        "\t1",
        "1\n",
        "1 2",
        "9" * 19,
    ]
    assert_column_function(
        spark, parsing.parse_code, "string", valid | dict.fromkeys(invalid)
    )


def test_parse_price_rounds_half_up(spark):
    valid = {
        "4,59": "4.59",
        "4.59": "4.59",
        "10": "10",
        "4,595": "4.60",
        "-4,595": "-4.60",
        "0,004" + "9" * 60: "0",
    }
    invalid = [None, "", "1.234,56", "R$ 4,59", "4,", ",5", "1e2", "1" * 16]
    cases = {
        raw_price: Decimal(amount) for raw_price, amount in valid.items()
    } | dict.fromkeys(invalid)
    assert_column_function(spark, parsing.parse_price, "string", cases)


def test_parse_day_accepts_only_valid_day_first_dates(spark):
    valid = dict.fromkeys(["01/07/2019", "1/7/2019", " 1/07/2019 "], date(2019, 7, 1))
    invalid = [
        None,
        "31/02/2019",
        "29/02/1900",
        "7/25/2019",
        "1/7/19",
        "2019-07-01",
        "1/7/2019 08:00",
        "1/1/0000",
    ]
    assert_column_function(
        spark, parsing.parse_day, "string", valid | dict.fromkeys(invalid)
    )


def test_parse_dump_day_accepts_iso_dates_and_optional_time(spark):
    valid = ["1/7/2019", "2019-07-01", "01/07/2019 23:59", " 2019-07-01 08:00:59 "]
    invalid = [
        "2019-7-1",
        "2019-02-30",
        "2019-07-01T08:00",
        "2019-07-01 24:00",
        "1/7/2019 8:00",
        "2019-07",
    ]
    assert_column_function(
        spark,
        parsing.parse_dump_day,
        "string",
        dict.fromkeys(valid, date(2019, 7, 1)) | dict.fromkeys(invalid),
    )


def test_parse_pack_quantity(spark):
    cases = {"500GR": 500.0, "\t5KG ": 5.0, "1.5LT": 1.5} | dict.fromkeys(
        ["KG", "1,5LT", "5 KG", "7", "", None]
    )
    assert_column_function(spark, parsing.parse_pack_quantity, "string", cases)


def test_currency_formatting(spark):
    cases = {
        "1234.5": "R$ 1.234,50",
        "0.05": "R$ 0,05",
        "9999999999999999.99": "R$ 9.999.999.999.999.999,99",
    }
    assert_column_function(
        spark,
        money.currency_text,
        "decimal(18,2)",
        {Decimal(amount): label for amount, label in cases.items()},
    )


def test_calendar_attributes_for_2019(spark):
    rows_by_date = {
        row.dt_referencia: row
        for row in build_calendar_for_period(
            spark, date(2019, 1, 1), date(2019, 12, 31)
        ).collect()
    }
    assert Counter(row.ds_estacao for row in rows_by_date.values()) == {
        "Verão": 90,
        "Outono": 92,
        "Inverno": 92,
        "Primavera": 91,
    }
    boundary_seasons = [
        rows_by_date[date(2018, 12, 31) + timedelta(day_of_year)].ds_estacao
        for day_of_year in (79, 80, 171, 172, 263, 264, 354, 355)
    ]
    assert boundary_seasons == [
        "Verão",
        "Outono",
        "Outono",
        "Inverno",
        "Inverno",
        "Primavera",
        "Primavera",
        "Verão",
    ]
    monday = rows_by_date[date(2019, 12, 30)]
    assert (monday.dt_ano, monday.nu_semana) == (2019, 1)
    assert (monday.nu_dia_da_semana, monday.ds_dia_da_semana) == (0, "Segunda-Feira")


def test_load_time_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "America/Sao_Paulo")
    dst_gap_timestamp = datetime(2018, 11, 4, 0, 30)
    assert (
        spark.range(1).select(dates.timestamp_ntz_literal(dst_gap_timestamp)).first()[0]
        == dst_gap_timestamp
    )


def test_mean_price_has_no_floating_point_drift(spark):
    prices_df = make_df(
        spark,
        [(group, Decimal("0.10")) for group in (1, 2, 2, 2)],
        "id int, price decimal(18,2)",
    )
    assert collect_sorted(prices_df.groupBy("id").agg(money.mean_price("price"))) == [
        (1, 0.1),
        (2, 0.1),
    ]


@pytest.mark.parametrize(
    ("selection", "kept"),
    [
        (predicates.ALL, {1, 43, None}),
        (predicates.all_except(43), {1, None}),
        (predicates.all_except(None), {1, 43}),
        (predicates.only(43, None), {43, None}),
        (predicates.only(), set()),
    ],
)
def test_selections_are_null_safe(spark, selection, kept):
    assert_column_function(
        spark,
        lambda _: selection.keeps("value"),
        "int",
        {value: value in kept for value in (1, 43, None)},
    )


def test_text_search_treats_wildcards_as_literals(spark):
    cases = {"Mel 100% puro": True, "MEL 100%": True, "mel 1000": False, None: False}
    assert_column_function(
        spark,
        lambda column: predicates.contains_ignoring_case(column, "mel 100%"),
        "string",
        cases,
    )
