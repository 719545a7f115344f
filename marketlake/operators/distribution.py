"""Approximate distribution of returns across all assets and days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)

# percentile_approx's rank error is at most n / accuracy.
DEFAULT_ACCURACY = 10_000


def return_quantiles(
    features: DataFrame,
    column: str = "return_1d",
    quantiles: tuple[float, ...] = DEFAULT_QUANTILES,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """One row per quantile q: an input value whose rank is within n/accuracy of q*n.

    A mergeable sketch per task, combined once; NULL values when the column is empty.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    sketch = features.agg(F.percentile_approx(column, qs, accuracy).alias("_values"))
    return sketch.select(
        F.posexplode(qs).alias("_i", "q"),
        F.col("_values"),
    ).select("q", F.col("_values")[F.col("_i")].alias("value"))
