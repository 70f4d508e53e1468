"""Two-way fixed effects: a least-squares fit of ``value = row effect + column effect`` to a sparse table of any size.

Eliminating the column effects leaves one linear equation per row. The system is solved by conjugate
gradients with a diagonal preconditioner, using the Chronopoulos and Gear (1989) variant, which needs
one Spark action per iteration. All vectors stay distributed; only three scalars reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gondola.concurrency import run_in_parallel
from gondola.operators.components import build_edges_to_min_node, with_components
from gondola.operators.joins import join_lookup, repeated_join
from gondola.sources.scratch import materialize, new_scratch_path, scratch_scope


def _solve_conjugate_gradient(
    equations: DataFrame,
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    """Solve ``A @ effect = residual``, given A's ``diagonal`` and a ``matvec`` that adds ``image = A @ scaled``."""
    residual = F.col("residual")
    scaled_residual = F.col("scaled")
    matvec_result = F.col("image")
    state = equations.withColumns(
        dict.fromkeys(["effect", "direction", "direction_image"], F.lit(0.0))
    )
    alpha = rho = None
    for _ in range(max_iterations):
        observation = Observation()
        state = matvec(
            state.withColumn("scaled", residual / F.col("diagonal"))
        ).observe(
            observation,
            F.sum(residual * scaled_residual).alias("energy"),
            F.sum(matvec_result * scaled_residual).alias("curvature"),
            F.max(F.abs(scaled_residual)).alias("largest"),
        )
        state = materialize(state)
        metrics = observation.get
        if (metrics["largest"] or 0) <= tolerance:
            return state

        beta = metrics["energy"] / rho if rho else 0.0
        rho = metrics["energy"]
        alpha = rho / (metrics["curvature"] - (beta * rho / alpha if alpha else 0))
        direction = scaled_residual + beta * F.col("direction")
        direction_image = matvec_result + beta * F.col("direction_image")
        state = state.withColumns(
            {
                "effect": F.col("effect") + alpha * direction,
                "residual": residual - alpha * direction_image,
                "direction": direction,
                "direction_image": direction_image,
            }
        ).drop("image")
    raise RuntimeError(f"the effects did not converge in {max_iterations} iterations")


def _solve_row_effects(
    cells: DataFrame, tolerance: float, max_iterations: int
) -> DataFrame:
    """Solve for the row effects. The solution is unique only up to a constant per connected component."""
    spark = cells.sparkSession
    solution_path = new_scratch_path(spark, "effects")
    with (
        scratch_scope(spark),
        repeated_join(cells, "row") as join_on_row,
        repeated_join(cells, "column") as join_on_column,
    ):
        column_means = cells.groupBy("column").agg(
            F.avg("value").alias("mean"), F.count("*").alias("size")
        )
        equations = (
            join_on_column(column_means)
            .groupBy("row")
            .agg(
                F.count("*").alias("cells"),
                F.sum(1 - 1 / F.col("size")).alias("diagonal"),
                F.sum(F.col("value") - F.col("mean")).alias("residual"),
            )
        )

        def matvec(state: DataFrame) -> DataFrame:
            means = (
                join_on_row(state.select("row", "scaled"))
                .groupBy("column")
                .agg(F.avg("scaled").alias("mean"))
            )
            row_sums = (
                join_on_column(means)
                .groupBy("row")
                .agg(F.sum("mean").alias("image"))
                .hint("merge")
            )
            return state.join(row_sums, "row").withColumn(
                "image", F.col("cells") * F.col("scaled") - F.col("image")
            )

        # A row that shares no column has an all-zero equation. Any nonzero diagonal leaves its effect at zero.
        equations = materialize(
            equations.withColumn("diagonal", F.greatest("diagonal", F.lit(0.5)))
        )
        solution = _solve_conjugate_gradient(
            equations, matvec, tolerance, max_iterations
        )
        return materialize(solution.select("row", "cells", "effect"), solution_path)


def fit_row_effects(
    cells: DataFrame, tolerance: float = 1e-10, max_iterations: int = 10_000
) -> DataFrame:
    """Return each row's fitted ``effect`` and number of ``cells``, given one ``value`` per ``row`` and ``column``.

    Effects are centred to zero mean within each component of rows connected by shared columns. Iteration
    stops when every row's mean residual is within ``tolerance``.
    """
    cells = materialize(cells.select("row", "column", "value"))
    row_keys = cells.select("row").distinct()
    effects, components = run_in_parallel(
        cells.sparkSession,
        lambda: _solve_row_effects(cells, tolerance, max_iterations),
        lambda: with_components(
            row_keys,
            "row",
            build_edges_to_min_node(cells, "row", "column"),
            "component",
        ),
    )
    effects = materialize(effects.join(components, "row"))
    component_means = effects.groupBy("component").agg(F.avg("effect").alias("centre"))
    centred_effect = (F.col("effect") - F.col("centre")).alias("effect")
    return join_lookup(effects, component_means, "component").select(
        "row", "cells", centred_effect
    )
