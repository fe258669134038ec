"""Exact quantiles and ranks without sorting a whole group in one task.

Rows are first counted per distinct value. The values are then binned into narrow bands on a logarithmic scale,
which keeps the number of bands small for any distribution. One window runs over a group's band totals and
another over the values within a single band.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlake.operators.joins import null_safe_join

# Each band is about 0.4 % wide.
_BANDS_PER_LOG_UNIT = 256


def _band(value_col: str) -> Column:
    return F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BANDS_PER_LOG_UNIT
    ).alias("_band")


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        column
    )


def _compute_band_offsets(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each group and band, count the rows in the band, in all lower bands, and in the whole group."""
    window = Window.partitionBy(*keys)
    bands = counts.groupBy(*keys, "_band").agg(F.sum("_rows").alias("_band_rows"))
    return bands.withColumns(
        {
            "_below_band": _exclusive_running_sum(
                "_band_rows", window.orderBy("_band")
            ),
            "group_rows": F.sum("_band_rows").over(window),
        }
    )


def _with_rows_below(
    counts: DataFrame, bands: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Restrict ``counts`` to ``bands`` and add ``_below``, the number of rows in the group with a smaller value."""
    band_keys = [*keys, "_band"]
    offset_in_band = _exclusive_running_sum(
        "_rows", Window.partitionBy(band_keys).orderBy(value_col)
    )
    return null_safe_join(counts, bands, band_keys).withColumn(
        "_below", F.col("_below_band") + offset_in_band
    )


def quantile_rank(row_count: Column, probability: float) -> Column:
    """Return a quantile's 1-based rank, ``ceil(probability * row_count)``, using integer arithmetic."""
    ratio = Fraction(str(probability))
    return F.call_function(
        "div",
        row_count * ratio.numerator + (ratio.denominator - 1),
        F.lit(ratio.denominator),
    )


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    few_values: bool = False,
) -> DataFrame:
    """Return each group's size ``group_rows`` and, for each named probability p, its ceil(p*n)-th smallest value.

    ``value_col`` must not contain nulls. Set ``few_values`` to skip banding when each group is known to have a
    bounded number of distinct values.
    """
    ranks = {
        name: quantile_rank(F.col("group_rows"), probability)
        for name, probability in probabilities.items()
    }

    def contains_rank(rank: Column, offset_col: str, count_col: str) -> Column:
        return (rank - F.col(offset_col)).between(1, F.col(count_col))

    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_rows"))
    if few_values:
        window = Window.partitionBy(*keys)
        ranked_counts = counts.withColumns(
            {
                "_below": _exclusive_running_sum("_rows", window.orderBy(value_col)),
                "group_rows": F.sum("_rows").over(window),
            }
        )
    else:
        counts = counts.select("*", _band(value_col))
        has_quantile = F.array_contains(
            F.array(
                [contains_rank(r, "_below_band", "_band_rows") for r in ranks.values()]
            ),
            True,
        )
        ranked_counts = _with_rows_below(
            counts,
            _compute_band_offsets(counts, keys).filter(has_quantile),
            keys,
            value_col,
        )

    quantiles = [
        F.max(F.when(contains_rank(rank, "_below", "_rows"), F.col(value_col))).alias(
            name
        )
        for name, rank in ranks.items()
    ]
    return ranked_counts.groupBy(*keys, "group_rows").agg(*quantiles)


def with_descending_rank(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows with a greater non-null ``value_col``. ``df`` is read twice."""
    df = df.withColumn("_negated", -F.col(value_col))
    counts = (
        df.groupBy("_negated")
        .agg(F.count("*").alias("_rows"))
        .select("*", _band("_negated"))
    )
    ranks = _with_rows_below(counts, _compute_band_offsets(counts, []), [], "_negated")
    return df.join(
        ranks.select("_negated", (F.col("_below") + 1).alias(rank_col)), "_negated"
    ).drop("_negated")
