"""Linear regression of customer satisfaction on the network measures."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, covar_pop

from mastwatch.functions.health import (
    NETWORK_MEASURES,
    has_scored_satisfaction,
    reading_count,
)
from mastwatch.session import create_small_df

_SCHEMA = (
    "reading_count bigint, intercept double, signal_weight double, drop_rate_weight double, "
    "speed_weight double, r_squared double"
)
# Measures are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
_COLLINEARITY_TOLERANCE = 1e-11


def satisfaction_regression(silver: DataFrame) -> DataFrame:
    """Fit an ordinary least squares regression of satisfaction on signal, drop rate and speed, returning one row.

    A single scan computes the means and covariances, leaving three normal equations to solve. Returns nulls when
    the solution is not unique, unlike MLlib, which would pick one of many equally good fits.
    """
    variables = [*NETWORK_MEASURES, "customer_satisfaction"]
    moments = (
        silver.filter(has_scored_satisfaction())
        .agg(
            reading_count(),
            array(*(F.min(name) < F.max(name) for name in variables)).alias("varies"),
            array(*map(avg, variables)).alias("means"),
            array(
                *(covar_pop(*sorted([a, b])) for a in variables for b in variables)
            ).alias("covariances"),
        )
        .first()
    )
    fit = None
    if all(moments.varies):
        fit = _solve_least_squares(
            np.array(moments.means),
            np.reshape(moments.covariances, (len(variables), -1)),
        )
    return create_small_df(
        silver.sparkSession, [(moments.reading_count, *(fit or [None] * 5))], _SCHEMA
    )


def _solve_least_squares(
    means: np.ndarray, covariances: np.ndarray
) -> list[float] | None:
    """Return the intercept, weights and R-squared with the last variable as target, solving on standardised variables."""
    stddevs = np.sqrt(np.diag(covariances))
    correlations = covariances / np.outer(stddevs, stddevs)
    predictor_corr = correlations[:-1, :-1]
    target_corr = correlations[:-1, -1]
    if np.linalg.eigvalsh(predictor_corr).min() < _COLLINEARITY_TOLERANCE:
        return None
    standardised_weights = np.linalg.solve(predictor_corr, target_corr)
    weights = standardised_weights * stddevs[-1] / stddevs[:-1]
    return [
        float(means[-1] - weights @ means[:-1]),
        *weights.tolist(),
        float(standardised_weights @ target_corr),
    ]
