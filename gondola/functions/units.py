"""Units of measure."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each weight or volume unit to (base unit, units per base unit).
BASE_UNITS = {"GR": ("KG", 1000), "KG": ("KG", 1), "ML": ("LT", 1000), "LT": ("LT", 1)}


def base_unit(abbreviation: Column) -> Column:
    """Return a struct of the base ``unit`` and the input units ``per`` base unit, or null for unsupported units."""
    return F.coalesce(
        *(
            F.when(
                abbreviation == unit,
                F.struct(F.lit(base).alias("unit"), F.lit(units_per_base).alias("per")),
            )
            for unit, (base, units_per_base) in BASE_UNITS.items()
        )
    )
