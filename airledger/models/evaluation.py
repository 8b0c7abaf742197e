"""Metrics for comparing a model with a naive baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mean_absolute_errors(
    df: DataFrame, actual_col: str, *prediction_cols: str
) -> DataFrame:
    """Return one row with the MAE of each prediction column, skipping rows with a null actual or any null prediction."""
    mae_exprs = [
        F.avg(F.abs(F.col(name) - F.col(actual_col))).alias(name)
        for name in prediction_cols
    ]
    all_not_null = F.lit(True)
    for column in (actual_col, *prediction_cols):
        all_not_null &= F.col(column).isNotNull()
    return df.where(all_not_null).agg(*mae_exprs)
