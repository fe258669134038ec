"""Fit and apply per-group residual corrections to a baseline estimate.

A correction table has one ``correction`` per combination of a few discrete, non-null features. Each value is
shrunk towards zero as if there were ``prior_rows`` extra rows with no residual, so rare combinations get a small
correction and unseen ones get none.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.ranking import compute_exact_quantiles


def fit_mean_correction(
    examples: DataFrame,
    features: Sequence[str],
    residual: Column,
    weight: Column,
    prior_rows: float,
) -> DataFrame:
    """Fit the weighted mean of ``residual`` for each feature combination."""
    return examples.groupBy(*features).agg(
        (F.sum(residual * weight) / (F.sum(weight) + prior_rows)).alias("correction")
    )


def fit_median_correction(
    examples: DataFrame,
    features: Sequence[str],
    residual: Column,
    resolution: float,
    prior_rows: float,
) -> DataFrame:
    """Fit the median of a bounded ``residual``, rounded to ``resolution``. The median minimises absolute error."""
    residuals = examples.select(
        *features, (F.rint(residual / resolution) * resolution).alias("error")
    )
    medians = compute_exact_quantiles(
        residuals, features, "error", {"median": 0.5}, few_values=True
    )
    shrinkage_factor = F.col("group_rows") / (F.col("group_rows") + prior_rows)
    return medians.select(
        *features, (F.col("median") * shrinkage_factor).alias("correction")
    )


def corrected(df: DataFrame, estimate_col: str, corrections: DataFrame) -> DataFrame:
    """Look up the correction for each row's features and add it to ``estimate_col``."""
    features = [name for name in corrections.columns if name != "correction"]
    joined = df.join(corrections, features, "left")
    return joined.withColumn(
        estimate_col, F.col(estimate_col) + F.coalesce("correction", F.lit(0.0))
    ).drop("correction")
