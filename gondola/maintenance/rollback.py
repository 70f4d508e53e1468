"""Roll back faulty fact table loads so that corrected deliveries can be loaded."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.functions.dates import date_literal, month_start, timestamp_ntz_literal
from gondola.operators.selection import collect_distinct_months
from gondola.plans.facts import date_mark
from gondola.schemas import DAY, FACTS, PRICE
from gondola.sources.scratch import materialize
from gondola.warehouse import Warehouse


def roll_back(warehouse: Warehouse, since: datetime) -> DataFrame:
    """Delete the facts loaded at or after ``since`` in a single write, which also rewinds the watermark.

    Only the affected months are rewritten. Returns, for each month that had facts, the ``kept_facts``
    and ``removed_facts`` counts, the remaining ``price_sum`` and the new watermark (``mark``).
    """
    fact_table = warehouse.table(FACTS)
    should_delete = F.col("dt_carga") >= timestamp_ntz_literal(since)
    removed = materialize(
        fact_table.read()
        .filter(should_delete)
        .groupBy(month_start(DAY))
        .agg(F.count("*").alias("removed"))
    )
    if months := collect_distinct_months(removed, "month_start"):
        fact_table.rewrite_months(
            months, lambda facts: facts.filter(~should_delete | should_delete.isNull())
        )
    combined = (
        fact_table.read()
        .select(month_start(DAY), PRICE)
        .unionByName(removed, allowMissingColumns=True)
    )
    return combined.groupBy("month_start").agg(
        F.count_if(F.col("removed").isNull()).alias("kept_facts"),
        F.coalesce(F.sum("removed"), F.lit(0)).alias("removed_facts"),
        F.sum(PRICE).alias("price_sum"),
        date_literal(date_mark(warehouse)).alias("mark"),
    )
