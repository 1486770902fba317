"""Z-score feature standardization."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, lit

from tallyworks.functions.numeric import spread


@dataclass(frozen=True)
class FeatureScaler:
    """Per-feature mean and population standard deviation (``None`` for a constant feature)."""

    row_count: int
    means: Mapping[str, float | None]
    deviations: Mapping[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> FeatureScaler:
        """Compute the feature statistics in a single pass."""
        row_count, means, stddevs = df.agg(
            count("*"), array(*map(avg, features)), array(*map(spread, features))
        ).first()
        return cls(row_count, dict(zip(features, means)), dict(zip(features, stddevs)))

    def z_scores(self) -> list[Column]:
        """Return one ``<feature>_z`` column per feature. Constant features have a z-score of 0."""
        return [self._z_score(feature).alias(f"{feature}_z") for feature in self.means]

    def _z_score(self, feature: str) -> Column:
        stddev = self.deviations[feature]
        return (col(feature) - self.means[feature]) / stddev if stddev else lit(0.0)
