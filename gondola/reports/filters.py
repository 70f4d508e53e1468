"""Available values for dashboard filters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.functions.predicates import Selection, all_of
from gondola.reports.star import compute_partial_totals
from gondola.warehouse import Warehouse


def get_member_domains(
    warehouse: Warehouse, filters: Mapping[str, Selection]
) -> DataFrame:
    """Return the distinct values of each filter column that occur in the facts, using a single scan.

    ``selected`` is true if the value passes its own filter. ``relevant`` is true if any fact with
    that value passes all the other filters, so selecting it would return results.
    """
    predicates = {name: selection.keeps(name) for name, selection in filters.items()}
    member_structs = (
        F.struct(
            F.lit(name).alias("filter_name"),
            F.col(name).cast("string").alias("member_value"),
            is_selected.alias("selected"),
            all_of(
                predicate
                for other_name, predicate in predicates.items()
                if other_name != name
            ).alias("relevant"),
        )
        for name, is_selected in predicates.items()
    )
    return (
        compute_partial_totals(warehouse, list(filters))
        .select(F.inline(F.array(*member_structs)))
        .groupBy("filter_name", "member_value")
        .agg(
            F.bool_or("selected").alias("selected"),
            F.bool_or("relevant").alias("relevant"),
        )
    )
