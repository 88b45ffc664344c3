"""Ridge regression of an order's leakage on its channel, device and payment method.

The normal equations are solved by conjugate gradients with a diagonal preconditioner, using the
Chronopoulos and Gear (1989) variant that needs one pass per iteration. Vectors are stored as columns
of a DataFrame with one row per factor level, and only a few sums are collected to the driver.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwatch.operators.totals import aggregate_order_totals
from tillwatch.scale.joins import find_hot_keys, join_lookup, join_null_safe
from tillwatch.scale.lineage import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

FACTORS = ("source", "device", "payment_method")

_LEVEL_KEY = ("factor", "factor_value")
# The solver stops once the residual norm falls to this fraction of its initial value.
_CONVERGENCE_TOLERANCE = 1e-10


def estimate_factor_effects(
    audited_orders: DataFrame, factors: Sequence[str] = FACTORS, penalty: float = 0.001
) -> DataFrame:
    """Estimate each factor level's effect on order leakage, controlling for the other factors.

    The model minimizes the mean squared error plus ``penalty`` times the sum of squared effects,
    with an unpenalized intercept. Orders are scanned once and aggregated per combination of
    levels. The penalty bounds the number of iterations regardless of factor cardinality.
    """
    if penalty <= 0:
        raise ValueError("without a penalty the effects are not unique")
    valid_orders = audited_orders.filter(col("discount_diff_usd").isNotNull())
    cells, totals = materialize_with_metrics(
        aggregate_order_totals(valid_orders, *factors).select(
            *factors, "total_orders", col("leakage").cast("double")
        ),
        orders=F.sum("total_orders"),
        leakage=F.sum("leakage"),
    )
    levels = _sum_by_level(cells, factors, "total_orders", "leakage")
    if not totals["orders"]:
        return levels.withColumnRenamed("leakage", "effect_usd")
    effects = _solve_conjugate_gradient(
        cells, factors, levels, penalty * totals["orders"], **totals
    )

    # The residuals sum to zero at the optimum, which determines the intercept.
    explained_leakage = F.sum(col("effect_usd") * col("total_orders"))
    intercept = effects.select(
        lit("intercept").alias("factor"),
        lit(totals["orders"]).cast("long").alias("total_orders"),
        ((totals["leakage"] - explained_leakage) / totals["orders"]).alias(
            "effect_usd"
        ),
    )
    return effects.unionByName(intercept, allowMissingColumns=True)


def _solve_conjugate_gradient(
    cells: DataFrame,
    factors: Sequence[str],
    levels: DataFrame,
    ridge: float,
    orders: int,
    leakage: float,
) -> DataFrame:
    """Solve the normal equations for the effect of each level.

    The ``guess`` column is the preconditioned residual, and ``image`` columns hold matrix-vector
    products.
    """
    hot_keys = {factor: find_hot_keys(cells, [factor]) for factor in factors}
    order_count = col("total_orders")
    residual = col("residual")
    precond_residual = col("guess")
    zero_columns = dict.fromkeys(
        ("effect_usd", "direction", "direction_image"), lit(0.0)
    )
    initial_state = levels.withColumns(
        {"residual": col("leakage") - order_count * leakage / orders, **zero_columns}
    )
    state = materialized = materialize(initial_state)
    squared_norms, alpha = [], 1.0
    while True:
        previous = materialized
        state = state.withColumn(
            "guess", residual / (order_count * (1 - order_count / orders) + ridge)
        )
        materialized, metrics = materialize_with_metrics(
            _with_image(state, cells, factors, hot_keys),
            norm=F.sum(residual * precond_residual),
            mean=F.sum(order_count * precond_residual) / orders,
            energy=F.sum(precond_residual * (col("image") + ridge * precond_residual)),
        )
        release_materialized(previous)
        squared_norm = metrics["norm"]
        if (
            squared_norm
            <= _CONVERGENCE_TOLERANCE**2 * (squared_norms or [squared_norm])[0]
        ):
            return materialized.select(*_LEVEL_KEY, order_count, "effect_usd")

        # The unpenalized intercept centers the matrix, so remove the mean from image and energy.
        beta = squared_norm / squared_norms[-1] if squared_norms else 0.0
        alpha = squared_norm / (
            metrics["energy"]
            - orders * metrics["mean"] ** 2
            - beta * squared_norm / alpha
        )
        direction = precond_residual + beta * col("direction")
        matvec = col("image") + ridge * precond_residual - order_count * metrics["mean"]
        direction_matvec = matvec + beta * col("direction_image")
        squared_norms.append(squared_norm)
        state = materialized.withColumns(
            {
                "effect_usd": col("effect_usd") + alpha * direction,
                "residual": residual - alpha * direction_matvec,
                "direction": direction,
                "direction_image": direction_matvec,
            }
        ).drop("image")


def _with_image(
    levels: DataFrame, cells: DataFrame, factors: Sequence[str], hot: Mapping[str, dict]
) -> DataFrame:
    """Add ``image``: each level's total predicted leakage, using ``guess`` as the coefficients."""
    for factor in factors:
        factor_levels = levels.filter(col("factor") == factor).select(
            "factor_value", "guess"
        )
        lookup = factor_levels.toDF(factor, f"{factor}_guess")
        cells = join_lookup(
            cells, lookup, [factor], "inner", null_safe=True, hot=hot[factor]
        )
    predicted = col("total_orders") * sum(col(f"{factor}_guess") for factor in factors)
    matvec = _sum_by_level(cells.withColumn("image", predicted), factors, "image")
    return join_null_safe(levels, matvec, _LEVEL_KEY)


def _sum_by_level(
    cells: DataFrame, factors: Sequence[str], *value_columns: str
) -> DataFrame:
    by_level = cells.unpivot(list(value_columns), list(factors), *_LEVEL_KEY).groupBy(
        *_LEVEL_KEY
    )
    return by_level.agg(*(F.sum(name).alias(name) for name in value_columns))
