"""Linear and logistic regression, fitted on the cluster and applied as native column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A small ridge penalty keeps the fit well-defined when features are collinear, as they are with a short history.
RIDGE_PENALTY = 1e-4
# The order of a distributed sum affects the last digits, so weights are rounded to make the model reproducible.
WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: dict[str, float]

    @classmethod
    def of(
        cls, intercept: float, feature_cols: Sequence[str], weights: np.ndarray
    ) -> "LinearModel":
        rounded_weights = weights.round(WEIGHT_DECIMALS).tolist()
        return cls(
            round(float(intercept), WEIGHT_DECIMALS),
            dict(zip(feature_cols, rounded_weights, strict=True)),
        )

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of the feature columns."""
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.score()))


def fit_linear(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel | None:
    """Fit a ridge regression, or return None if `df` is empty. The columns must not contain nulls.

    A single aggregation builds the normal equations, so hourly examples are scanned once within whole-stage codegen.
    """
    terms = ["1D", *feature_cols, label_col]
    upper_indices = np.triu_indices(len(terms))
    product_sums_sql = ", ".join(
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(*upper_indices, strict=True)
    )
    sums = df.selectExpr(f"array({product_sums_sql})").first()[0]
    if sums[0] is None:
        return None
    moments = np.zeros((len(terms), len(terms)))
    moments[upper_indices] = moments.T[upper_indices] = np.divide(sums, sums[0])
    coefficients = np.linalg.solve(
        moments[:-1, :-1] + RIDGE_PENALTY * np.eye(len(terms) - 1), moments[:-1, -1]
    )
    return LinearModel.of(coefficients[0], feature_cols, coefficients[1:])


def fit_logistic(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel | None:
    """Fit a logistic regression on a boolean label, or return None unless both classes are present."""
    if not df.agg(F.min(label_col) < F.max(label_col)).first()[0]:
        return None
    feature_vector = array_to_vector(F.array(*feature_cols))
    train_df = df.select(
        F.col(label_col).cast("double").alias("label"), feature_vector.alias("features")
    )
    model = LogisticRegression(regParam=RIDGE_PENALTY, maxIter=100).fit(train_df)
    return LinearModel.of(model.intercept, feature_cols, model.coefficients.toArray())
