"""Ordinary least squares regression from a single aggregation.

Spark computes the means and covariances in one pass, reducing the fit to a linear system with one
equation per feature. R-squared is derived from the same statistics. Constant features, collinear
features and empty input all occur in real extracts and produce well-defined results.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    col,
    count,
    covar_pop,
    explode,
    lit,
    pmod,
    xxhash64,
)

from tallyworks.functions.numeric import spread

# Features that are linearly dependent to within this fraction of their variance are collinear.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. For empty input, every term is ``None`` and predictions are null."""

    row_count: int
    intercept: float | None
    coefficients: Mapping[str, float | None]
    r2: float | None

    def prediction(self) -> Column:
        """Return an expression that computes the prediction from the model's feature columns."""
        terms = (
            col(name) * _double_lit(coef) for name, coef in self.coefficients.items()
        )
        return sum(terms, _double_lit(self.intercept))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize to one row: ``row_count``, ``intercept``, ``<feature>_coef`` and ``r2``."""
        return spark.range(0, 1, numPartitions=1).select(
            lit(self.row_count).cast("bigint").alias("row_count"),
            _double_lit(self.intercept).alias("intercept"),
            *(
                _double_lit(coef).alias(f"{name}_coef")
                for name, coef in self.coefficients.items()
            ),
            _double_lit(self.r2).alias("r2"),
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> LinearModel:
        """Deserialize a model from the output of :meth:`to_frame`."""
        record = df.first().asDict()
        coefficients = {
            name.removesuffix("_coef"): coef
            for name, coef in record.items()
            if name.endswith("_coef")
        }
        return cls(record["row_count"], record["intercept"], coefficients, record["r2"])


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Regress ``label`` on ``features`` with an intercept, skipping rows with missing values.

    ``r2`` is computed on the training rows, and is ``None`` unless the label varies.
    """
    columns = [*features, label]
    return _build_model(
        features, df.dropna(subset=columns).agg(*_moment_exprs(columns)).first()
    )


def with_out_of_fold_prediction(
    df: DataFrame, key: str, features: Sequence[str], label: str, folds: int
) -> DataFrame:
    """Hash complete rows into folds by ``key`` and score each fold with a model fit on the rest.

    Adds ``fold`` and ``prediction`` columns. All fold models are fitted in a single pass.
    """
    if folds < 2:
        raise ValueError(f"At least two folds are needed, got {folds}.")
    columns = [*features, label]
    folds_df = df.dropna(subset=columns).withColumn("fold", pmod(xxhash64(key), folds))
    other_folds = explode(array_remove(lit(list(range(folds))), col("fold")))
    moments_df = (
        folds_df.withColumn("fold", other_folds)
        .groupBy("fold")
        .agg(*_moment_exprs(columns))
    )
    fold_exprs = {
        row.fold: _build_model(features, row).prediction()
        for row in moments_df.collect()
    }
    predictions = array(
        *(fold_exprs.get(fold, _double_lit(None)) for fold in range(folds))
    )
    return folds_df.withColumn("prediction", predictions[col("fold")])


def _moment_exprs(columns: Sequence[str]) -> list[Column]:
    pairs = itertools.combinations(columns, 2)
    return [
        count("*").alias("row_count"),
        array(*map(avg, columns)).alias("means"),
        array(*map(spread, columns)).alias("spreads"),
        array(*(covar_pop(*pair) for pair in pairs)).alias("covariances"),
    ]


def _build_model(features: Sequence[str], moments: Row) -> LinearModel:
    if moments.row_count == 0:
        return LinearModel(0, None, dict.fromkeys(features), None)
    stddevs = np.array([stddev or 0.0 for stddev in moments.spreads])
    coefs, r2 = _solve_normal_equations(stddevs, moments.covariances)
    intercept = moments.means[-1] - float(coefs @ moments.means[:-1])
    return LinearModel(
        moments.row_count, intercept, dict(zip(features, coefs.tolist())), r2
    )


def _solve_normal_equations(
    stddevs: np.ndarray, covariances: Sequence[float]
) -> tuple[np.ndarray, float | None]:
    """Return the coefficients and R-squared.

    The label is the last variable, and ``covariances`` is the row-major upper triangle of the
    covariance matrix, excluding the diagonal. Solving on the correlation matrix keeps the result
    numerically stable when features have very different scales.
    """
    size = len(stddevs)
    inv_stddevs = np.divide(1.0, stddevs, out=np.zeros(size), where=stddevs > 0)
    upper = np.zeros((size, size))
    upper[np.triu_indices(size, 1)] = covariances
    corr_matrix = (upper + upper.T) * np.outer(inv_stddevs, inv_stddevs) + np.eye(size)
    label_corr = corr_matrix[:-1, -1]
    scaled_coefs = np.linalg.lstsq(
        corr_matrix[:-1, :-1], label_corr, rcond=_COLLINEARITY_TOLERANCE
    )[0]
    r2 = min(float(scaled_coefs @ label_corr), 1.0) if stddevs[-1] else None
    return scaled_coefs * inv_stddevs[:-1] * stddevs[-1], r2


def _double_lit(value: float | None) -> Column:
    return lit(value).cast("double")
