"""Spike detection: flag counts more than a given number of standard deviations above the mean.

Baselines store exact integer sums. With floating point, whether a count exactly at the
threshold is flagged would depend on summation order.
"""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT_DECIMAL_TYPE = "decimal(38, 0)"


def compute_baseline(count_col: str) -> Column:
    """Aggregate a count column into a struct of baseline statistics."""
    value = F.col(count_col).cast(_EXACT_DECIMAL_TYPE)
    return F.struct(
        F.count(count_col).alias("size"),
        F.sum(value).alias("total"),
        (F.count(count_col) * F.sum(value * value) - F.sum(value) * F.sum(value)).alias(
            "scatter"
        ),
    )


def mean(baseline: Column) -> Column:
    """Return the mean, or null for an empty baseline."""
    return F.try_divide(baseline["total"].cast("double"), baseline["size"])


def baseline_stddev(baseline: Column) -> Column:
    """Return the population standard deviation, or null for an empty baseline."""
    return F.try_divide(F.sqrt(baseline["scatter"]), baseline["size"])


def spike_threshold(baseline: Column, sigmas: float) -> Column:
    """Return the spike threshold (mean + sigmas * stddev), for display only."""
    return mean(baseline) + sigmas * baseline_stddev(baseline)


def is_spike(count_col: str, baseline: Column, sigmas: float) -> Column:
    """Check if `count_col` strictly exceeds the threshold, avoiding division and square roots."""
    if sigmas < 0:
        raise ValueError(f"sigmas must not be negative, got {sigmas}")
    sigmas_squared = Fraction(sigmas).limit_denominator(1000) ** 2
    excess = (
        F.col(count_col).cast(_EXACT_DECIMAL_TYPE) * baseline["size"]
        - baseline["total"]
    )
    return (excess > 0) & (
        excess * excess * sigmas_squared.denominator
        > baseline["scatter"] * sigmas_squared.numerator
    )
