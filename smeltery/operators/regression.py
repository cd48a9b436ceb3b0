"""Logistic regression on a few features, deterministic for any partitioning or row order."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Terms are summed in fixed point at this scale, because integer sums are order-independent.
_FIXED_POINT_SCALE = 1 << 22
_MAX_ITERATIONS = 20


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, l2_penalty: float = 0.1
) -> Column:
    """Fit a model on all rows and return an expression for the probability that ``label`` is true.

    ``features`` must be non-null SQL expressions with magnitudes not much above 1. Each iteration
    of Newton's method runs one aggregation and collects only the gradient and Hessian.
    ``l2_penalty`` keeps the weights finite when there are few rows or they are all alike.
    """
    terms = ["1D", *(f"double({feature})" for feature in features)]
    weights, (row_indices, col_indices) = np.zeros(len(terms)), np.triu_indices(
        len(terms)
    )
    products = [f"(p - y) * x{i}" for i in range(len(terms))]
    products += [f"p * (1 - p) * x{i} * x{j}" for i, j in zip(row_indices, col_indices)]
    sum_exprs = [
        f"ifnull(sum(bigint(rint({product} * {_FIXED_POINT_SCALE}))), 0) / {_FIXED_POINT_SCALE}"
        for product in products
    ]
    training_df = df.selectExpr(
        f"int({label}) AS y", *(f"{term} AS x{i}" for i, term in enumerate(terms))
    )

    def predict_probability(inputs: Sequence[str]) -> Column:
        logit = " + ".join(
            f"{weight!r}D * {x}" for weight, x in zip(weights.tolist(), inputs)
        )
        return expr(f"1 / (1 + exp(-({logit})))")

    for _ in range(_MAX_ITERATIONS):
        scored_df = training_df.withColumn(
            "p", predict_probability(training_df.columns[1:])
        )
        row_count, *totals = scored_df.selectExpr("count(*)", *sum_exprs).first()
        gradient = totals[: len(terms)] + l2_penalty * weights
        hessian = np.zeros((len(terms),) * 2)
        hessian[row_indices, col_indices] = hessian[col_indices, row_indices] = totals[
            len(terms) :
        ]
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(terms)), gradient)
        weights -= step
        if gradient @ step <= 1e-4 * row_count:
            break
    return predict_probability(terms)
