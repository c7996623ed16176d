"""Conjugate gradient solver for sparse, symmetric, positive definite linear systems."""

from pyspark.sql import DataFrame

from rollbook.operators.frames import aggregate_by
from rollbook.operators.skew import lookup_join
from rollbook.scratch import (
    IterationCheckpointer,
    materialize,
    materialise_with_metrics,
)

_TOLERANCE = 1e-11
_MAX_ITERATIONS = 10_000
_STATE_COLUMNS = ("solution", "residual", "direction")


def solve_linear_system(matrix_df: DataFrame) -> DataFrame:
    """Solve a linear system and return the ``solution`` for each ``unknown``.

    ``matrix_df`` has one row per matrix entry, with ``unknown``, ``other`` and ``weight``. Diagonal
    entries also hold the right-hand side as ``target``. Each iteration runs one join and one
    aggregation, and collects its sums during the write. Only the latest checkpoint stays on disk.
    """
    matrix_df = materialize(matrix_df)
    checkpointer = IterationCheckpointer()
    initial_error = None
    state_df = matrix_df.filter("unknown = other").selectExpr(
        "other", "0D AS solution", "target AS residual", "target / weight AS direction"
    )
    # Carry each unknown's state through the aggregation via its diagonal entry.
    diagonal_aggs = {
        name: f"sum(if(unknown = other, {name}, 0))"
        for name in (*_STATE_COLUMNS, "weight")
    }
    for _ in range(_MAX_ITERATIONS):
        joined_df = lookup_join(matrix_df, state_df, ["other"])
        state_df, error, curvature, cross_term, image_norm_sq = (
            materialise_with_metrics(
                aggregate_by(
                    joined_df,
                    ["unknown"],
                    image="sum(weight * direction)",
                    **diagonal_aggs,
                ),
                "coalesce(sum(residual * residual / weight), 0D)",
                "sum(direction * image)",
                "sum(residual * image / weight)",
                "sum(image * image / weight)",
                store=checkpointer.store,
            )
        )
        initial_error = error if initial_error is None else initial_error
        if error <= initial_error * _TOLERANCE**2:
            return state_df.selectExpr("unknown", "solution")
        alpha = error / curvature
        beta = max(1 - (2 * alpha * cross_term - alpha**2 * image_norm_sq) / error, 0.0)
        residual_expr = f"(residual - {alpha!r}D * image)"
        state_df = state_df.selectExpr(
            "unknown AS other",
            f"solution + {alpha!r}D * direction AS solution",
            f"{residual_expr} AS residual",
            f"{residual_expr} / weight + {beta!r}D * direction AS direction",
        )
    raise ArithmeticError(f"no solution after {_MAX_ITERATIONS} steps")
