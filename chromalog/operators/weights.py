"""Training weights from per-batch uncertainty.

The threshold ``u0`` and the normalising mean are global values.  Each is a
one-row aggregate attached as a scalar subquery: Spark computes it once with
partial aggregation and inlines it, instead of moving rows to one task as an
unpartitioned window would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromalog.operators.quantiles import approx_quantiles, exact_quantiles
from chromalog.session import materialize

THRESHOLD_QUANTILE = 0.7
# (k, floor) pairs the training presets use.
STEEP_WEIGHTS = (25.0, 0.05)
GENTLE_WEIGHTS = (12.0, 0.01)


def uncertainty_threshold(batches: DataFrame, q: float = THRESHOLD_QUANTILE,
                          column: str = "u_sample") -> DataFrame:
    """One row: batch count ``n`` and ``u0``, the exact ``q``-quantile of ``u_sample``."""
    return exact_quantiles(batches, column, [q], names=["u0"]).select(
        F.col("n").cast("bigint").alias("n"), "u0")


def approx_uncertainty_threshold(batches: DataFrame, q: float = THRESHOLD_QUANTILE,
                                 column: str = "u_sample", accuracy: int = 10000) -> DataFrame:
    """As :func:`uncertainty_threshold` with a mergeable sketch (rank error <= n / accuracy)."""
    return approx_quantiles(batches, column, [q], names=["u0"], accuracy=accuracy).select(
        F.col("n").cast("bigint").alias("n"), "u0")


def logistic_weights(batches: DataFrame, k: float = GENTLE_WEIGHTS[0],
                     floor: float = GENTLE_WEIGHTS[1], q: float = THRESHOLD_QUANTILE) -> DataFrame:
    """``w_min + (1 - w_min) / (1 + exp(k (u_sample - u0)))``, divided by its mean.

    Low-uncertainty batches approach weight 1 before normalisation, noisy ones
    fall to the floor; ``u0`` is the ``q``-quantile of ``u_sample`` over the set.
    """
    # The threshold, the mean and the weights all read the batch set: compute it once.
    batches = materialize(batches)
    u0 = uncertainty_threshold(batches, q).select("u0").scalar()
    raw = F.lit(floor) + F.lit(1.0 - floor) / (1 + F.exp(F.lit(k) * (F.col("u_sample") - u0)))
    with_raw = batches.withColumn("raw_weight", raw)
    mean_raw = with_raw.agg(F.avg("raw_weight")).scalar()
    return with_raw.withColumn("weight", F.col("raw_weight") / mean_raw).drop("raw_weight")


def inverse_variance_weights(batches: DataFrame, lo: float = 0.001, hi: float = 10.0) -> DataFrame:
    """``1 / (u_sample^2 + 1e-9)`` divided by its mean, then clipped to ``[lo, hi]``."""
    batches = materialize(batches)
    raw = F.lit(1.0) / (F.col("u_sample") * F.col("u_sample") + F.lit(1e-9))
    with_raw = batches.withColumn("raw_weight", raw)
    mean_raw = with_raw.agg(F.avg("raw_weight")).scalar()
    weight = F.least(F.greatest(F.col("raw_weight") / mean_raw, F.lit(lo)), F.lit(hi))
    return with_raw.withColumn("weight", weight).drop("raw_weight")


def weight_summary(weighted: DataFrame, column: str = "weight") -> DataFrame:
    """Count, mean, sample spread, min, exact quartiles and max of the weights."""
    moments = weighted.agg(F.struct(
        F.avg(column).alias("mean"), F.stddev_samp(column).alias("std"),
        F.min(column).alias("min"), F.max(column).alias("max"))).scalar()
    quart = exact_quantiles(weighted, column, [0.25, 0.5, 0.75], names=["q25", "q50", "q75"])
    return quart.select(F.col("n").cast("bigint").alias("n"), moments["mean"].alias("mean"),
                        moments["std"].alias("std"), moments["min"].alias("min"),
                        "q25", "q50", "q75", moments["max"].alias("max"))
