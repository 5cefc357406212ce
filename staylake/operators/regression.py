"""Ordinary least squares regression with collinearity detection."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
COLLINEARITY_TOLERANCE = 1e-11

FIT_SCHEMA = pa.schema(
    {
        "term": pa.string(),
        "coefficient": pa.float64(),
        "rows": pa.int64(),
        "r_squared": pa.float64(),
    }
)


def fit_least_squares(
    df: DataFrame, target_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Fit an OLS model and return one row per feature, plus one for the "intercept".

    Computes means and covariances in a single pass, then solves the normal equations on the driver.
    Returns no rows for constant or collinear features, where MLlib would silently pick one of many
    solutions. ``r_squared`` is null for a constant target.
    """
    columns = [*feature_cols, target_col]
    column_pairs = combinations_with_replacement(columns, 2)
    row_count, means, has_variance, pair_covariances = df.agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(*(F.min(column) < F.max(column) for column in columns)),
        F.array(*(F.covar_pop(left, right) for left, right in column_pairs)),
    ).first()

    records = []
    if all(has_variance[:-1]):
        covariance = np.zeros((len(columns), len(columns)))
        upper_indices = np.triu_indices(len(columns))
        covariance[upper_indices] = covariance.T[upper_indices] = pair_covariances
        cov_xx = covariance[:-1, :-1]
        cov_xy = covariance[:-1, -1]
        stddevs = np.sqrt(cov_xx.diagonal())
        if (
            np.linalg.eigvalsh(cov_xx / np.outer(stddevs, stddevs))[0]
            > COLLINEARITY_TOLERANCE
        ):
            slopes = np.linalg.solve(cov_xx, cov_xy)
            intercept = means[-1] - slopes @ means[:-1]
            coefficients = {"intercept": intercept, **dict(zip(feature_cols, slopes))}
            r_squared = (
                slopes @ cov_xy / covariance[-1, -1] if has_variance[-1] else None
            )
            records = [
                {
                    "term": term,
                    "coefficient": value,
                    "rows": row_count,
                    "r_squared": r_squared,
                }
                for term, value in coefficients.items()
            ]
    return df.sparkSession.createDataFrame(pa.Table.from_pylist(records, FIT_SCHEMA))
