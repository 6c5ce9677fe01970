"""Fit one linear model per daily series, in parallel."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative singular value cutoff below which standardized features are treated as collinear.
_RANK_TOLERANCE = 1e-10


def fit_series(
    daily_df: DataFrame, key: str, target: str, ridge: float = 0.0
) -> DataFrame:
    """Fit a least-squares regression of ``target`` on the ``features`` array for each ``key``.

    Each group is one series with one row per date, so the date range bounds its size. Dates with a
    missing feature are dropped. Returns the key, the number of ``days`` used, ``intercept``,
    ``weights`` and ``r_squared``. Without a ``ridge`` penalty, a rank-deficient fit is null.
    """
    model_schema = (
        "days bigint, intercept double, weights array<double>, r_squared double"
    )

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.array(pdf["features"].to_list(), float)
        y = pdf[target].to_numpy(float)
        valid_mask = np.isfinite(x).all(axis=1) & np.isfinite(y)
        model = _fit_least_squares(x[valid_mask], y[valid_mask], ridge)
        return pd.DataFrame([(pdf[key].iloc[0], valid_mask.sum(), *model)])

    grouped = daily_df.select(key, target, "features").groupBy(key)
    return grouped.applyInPandas(
        fit_group, f"`{key}` {dict(daily_df.dtypes)[key]}, {model_schema}"
    )


def linear_prediction() -> Column:
    """Predict from a row's ``features`` using the joined ``weights`` and ``intercept``."""
    terms = F.zip_with("weights", "features", lambda weight, feature: weight * feature)
    return F.aggregate(terms, F.col("intercept"), lambda acc, term: acc + term)


def _fit_least_squares(x: np.ndarray, y: np.ndarray, ridge: float) -> tuple:
    if not len(y):
        return None, None, None
    n_features = x.shape[1]
    scale = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)
    design_matrix = np.vstack(
        [(x - x.mean(axis=0)) / scale, np.sqrt(ridge) * np.eye(n_features)]
    )
    y_centred = np.concatenate([y - y.mean(), np.zeros(n_features)])
    solution, _, rank, _ = np.linalg.lstsq(
        design_matrix, y_centred, rcond=_RANK_TOLERANCE
    )
    if rank < n_features:
        return None, None, None
    weights = solution / scale
    intercept = y.mean() - x.mean(axis=0) @ weights
    residuals = y - intercept - x @ weights
    r_squared = (
        1 - (residuals @ residuals) / (y_centred @ y_centred) if np.ptp(y) > 0 else None
    )
    return intercept, weights, r_squared
