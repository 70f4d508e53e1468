"""Helpers to avoid name collisions between input columns and an operator's internal columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def pack_row() -> Column:
    """Pack all columns into a single struct named ``row``."""
    return F.struct("*").alias("row")


def unpack_row(
    column_names: Sequence[str], results: Mapping[str, Column] | None = None
) -> list[Column]:
    """Unpack the ``row`` struct and add the ``results`` columns, replacing any column with the same name."""
    columns = {name.lower(): F.col("row")[name].alias(name) for name in column_names}
    columns.update(
        {name.lower(): result.alias(name) for name, result in (results or {}).items()}
    )
    return list(columns.values())
