"""Calendar attributes and period boundaries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from gondola.schemas import DATE, TIME

# Weekday names, Monday first.
WEEKDAYS = (
    "Segunda-Feira",
    "Terça-Feira",
    "Quarta-Feira",
    "Quinta-Feira",
    "Sexta-Feira",
    "Sábado",
    "Domingo",
)
# Southern-hemisphere seasons as inclusive day-of-year ranges. All remaining days are summer.
SEASONS = {"Outono": (80, 171), "Inverno": (172, 263), "Primavera": (264, 354)}
SUMMER = "Verão"


def season(date_col: Column) -> Column:
    """Return the season based on the day of the year. Seasons start one calendar day earlier in leap years."""
    day_of_year = F.dayofyear(date_col)
    return F.coalesce(
        *(
            F.when(day_of_year.between(*bounds), name)
            for name, bounds in SEASONS.items()
        ),
        F.lit(SUMMER),
    )


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Return all calendar dimension columns except the key. Weeks are ISO weeks, and Monday is day 0."""
    return {
        "dt_referencia": date_col,
        "dt_ano": F.year(date_col),
        "dt_trimestre": F.quarter(date_col),
        "dt_mes": F.month(date_col),
        "dt_dia": F.dayofmonth(date_col),
        "nu_dia_do_ano": F.dayofyear(date_col),
        "ds_estacao": season(date_col),
        "nu_semana": F.weekofyear(date_col),
        "nu_dia_da_semana": F.weekday(date_col),
        "ds_dia_da_semana": F.get(F.lit(list(WEEKDAYS)), F.weekday(date_col)),
    }


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month, aliased as ``month_start``."""
    return F.trunc(date_col, "month").alias("month_start")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date, aliased as ``week_start``."""
    return F.trunc(date_col, "week").alias("week_start")


def date_literal(value: date | None) -> Column:
    """Build a literal for a date read from the data. Plain ``lit`` fails on a mistyped year such as 0219."""
    return F.lit(value and value.isoformat()).cast(DATE)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal that is independent of the session and system time zones."""
    return F.lit(value.replace(tzinfo=None).isoformat()).cast(TIME)
