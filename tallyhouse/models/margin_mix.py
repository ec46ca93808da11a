"""Daily profit margins adjusted for changes in product mix.

Each sale's margin is modelled as a per-date level plus a product effect, fitted by least squares
with an L2 penalty on the effects. Given the levels, each effect has a closed form. Substituting it
leaves one linear equation per date, whose coefficients are sums over products:

    (diag(n_d) - sum_p c_p c_p' / (n_p + penalty)) levels = s_d - sum_p c_p s_p / (n_p + penalty)

where n and s are counts and summed margins, and c_p holds product p's number of sales per date.
The system is solved with matrix-free conjugate gradients. Each matrix-vector product is one pass
over the (date, product) aggregates, and the vectors are columns of a DataFrame keyed by date.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from tallyhouse.operators.enrich import filter_not_null
from tallyhouse.operators.joins import can_broadcast, join_lookup
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import stage

# The solver fails after this many iterations without improving on the best residual.
PATIENCE = 50

_RELATIVE_RESIDUAL = 1e-13


def compute_mix_adjusted_margins(sales: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Return each date's costed sales count, mean margin and fitted level (``adjusted_margin``).

    Raises ``ArithmeticError`` if there is no finite minimum, e.g. when a cost is infinite.
    """
    if penalty <= 0:
        raise ValueError("the levels are only unique with a positive penalty")
    staged = stage(
        filter_not_null(sales, "date", "product_id", "profit_margin")
        .groupBy("date", "product_id")
        .agg(F.count("*").alias("n"), F.sum("profit_margin").alias("s"))
    )
    # Cache this partitioning for all iterations; lost partitions are recomputed from staged data.
    by_product = staged.repartition(
        get_shuffle_partitions(sales.sparkSession), "product_id"
    )
    aggregates = by_product.sortWithinPartitions("product_id").persist()
    try:
        solution = _solve(aggregates, penalty)
    finally:
        aggregates.unpersist()
    level = col("level").alias("adjusted_margin")
    return solution.select("date", "costed_count", "avg_profit_margin", level)


def _solve(aggregates: DataFrame, penalty: float) -> DataFrame:
    """Solve for the levels with conjugate gradients, preconditioned by daily sales counts."""
    product_window = Window.partitionBy("product_id")

    def remove_product_effects(
        df: DataFrame, value: Column, output_col: str
    ) -> DataFrame:
        effect = F.sum(value).over(product_window) / (
            F.sum("n").over(product_window) + penalty
        )
        adjusted = df.select("date", (value - col("n") * effect).alias(output_col))
        return adjusted.groupBy("date").agg(F.sum(output_col).alias(output_col))

    daily = aggregates.groupBy("date").agg(
        F.sum("n").alias("costed_count"),
        (F.sum("s") / F.sum("n")).alias("avg_profit_margin"),
    )
    level, residual, direction, matvec = map(
        col, ("level", "residual", "direction", "image")
    )
    count = col("costed_count")
    state = stage(
        daily.join(remove_product_effects(aggregates, col("s"), "residual"), "date")
    )
    state = state.withColumns({"level": lit(0.0), "direction": residual / count})
    if state.isEmpty():
        return state
    use_broadcast = can_broadcast(state.select("date", "direction"))

    errors: list[float] = []
    while True:
        vector = state.select("date", "direction")
        if use_broadcast:
            joined = aggregates.join(broadcast(vector), "date")
        else:
            joined = join_lookup(aggregates, vector, ["date"])
        state, (error, curvature, cross_term, matvec_sq_norm) = _stage_with_sums(
            state.join(
                remove_product_effects(joined, col("n") * direction, "image"), "date"
            ),
            [
                residual**2 / count,
                direction * matvec,
                residual * matvec / count,
                matvec**2 / count,
            ],
        )
        errors.append(error)
        if error <= errors[0] * _RELATIVE_RESIDUAL**2:
            return state
        if curvature <= 0 or len(errors) - errors.index(min(errors)) > PATIENCE:
            raise ArithmeticError(
                f"the levels have not settled after {len(errors)} steps"
            )
        step_size = error / curvature
        next_error = max(
            error - 2 * step_size * cross_term + step_size**2 * matvec_sq_norm, 0
        )
        next_residual = residual - step_size * matvec
        state = state.withColumns(
            {
                "level": level + step_size * direction,
                "residual": next_residual,
                "direction": next_residual / count + next_error / error * direction,
            }
        ).drop("image")


def _stage_with_sums(
    df: DataFrame, exprs: list[Column]
) -> tuple[DataFrame, list[float]]:
    observation = Observation()
    sums = (F.sum(expr).alias(str(i)) for i, expr in enumerate(exprs))
    staged = stage(df.observe(observation, *sums))
    totals = [observation.get[str(i)] for i in range(len(exprs))]
    if not all(map(math.isfinite, totals)):
        raise ArithmeticError("the margins are not all finite, so no levels fit them")
    return staged, totals
