"""Response curves and distance calibration.

The signal of a lit target falls with distance roughly as an inverse square,
so ``ln(signal)`` is close to linear in ``ln(distance)`` with slope near -2.
Fits are closed-form least squares (``regr_slope`` / ``regr_intercept``), one
aggregate per curve; applying a calibration is a join with the small
calibration table and column arithmetic.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chromalog.functions.numeric import safe_div, safe_ln, safe_sqrt
from chromalog.schema import BATCH_KEY, CONDITION, MEASURED

FORMS = ["loglog", "quadratic"]


def response_curves(points: DataFrame) -> DataFrame:
    """Mean signal per condition pooled over sessions and repeats (no physical filter)."""
    return points.groupBy(*CONDITION).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"{c}_mean") for c in MEASURED],
        F.avg(F.col("R") + F.col("G") + F.col("B")).alias("total_mean"))


def ordered_curves(curves: DataFrame, current: float = 8000.0) -> DataFrame:
    """Points of each target's curve at one current, numbered in distance order."""
    w = Window.partitionBy("target_id").orderBy("distance_mm")
    return (curves.filter(F.col("current_uA") == F.lit(float(current)))
            .select("target_id", "distance_mm", F.row_number().over(w).cast("int").alias("point"),
                    "total_mean"))


def calibration_points(curves: DataFrame, lo: float = 20.0, hi: float = 200.0) -> DataFrame:
    """Curve points inside the inclusive distance band with a positive mean total."""
    return curves.filter(F.col("distance_mm").between(lo, hi) & (F.col("total_mean") > 0))


def fit_power_law(points: DataFrame, by: list[str]) -> DataFrame:
    """Least-squares line of ``ln(total_mean)`` on ``ln(distance_mm)`` per group.

    Slope and intercept are NULL with fewer than two distinct distances.
    """
    y, x = F.ln("total_mean"), F.ln("distance_mm")
    fitted = points.groupBy(*by).agg(
        F.count(F.lit(1)).alias("points"),
        F.count_distinct("distance_mm").alias("_distances"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"))
    ok = F.col("_distances") >= 2
    return fitted.select(*by, "points", F.when(ok, F.col("slope")).alias("slope"),
                         F.when(ok, F.col("intercept")).alias("intercept"))


def lines_without(readings: DataFrame, group: str = "session_id", lo: float = 20.0,
                  hi: float = 200.0) -> DataFrame:
    """The power-law line of each colour and current, fitted without the readings of one group at a time.

    A group only moves the points at its own distances. So every line follows from sums over all
    points by taking those points out and putting them back without the group, and nothing is
    fitted again for each group. Readings without a group are left out. A slope below 1e-12
    counts as 0, because the sums leave that much rounding error.
    """
    key = ["target_id", "current_uA"]
    own = (readings.filter(F.col(group).isNotNull() & F.col("distance_mm").between(lo, hi))
           .groupBy(*key, "distance_mm", group).agg(F.sum("total").alias("s"), F.count(F.lit(1)).alias("n")))
    every = own.groupBy(*key, "distance_mm").agg(F.sum("s").alias("all_s"), F.sum("n").alias("all_n"))
    # Logs are taken from the middle of the band, which keeps the sums small.
    middle = F.lit(0.5 * (math.log(lo) + math.log(hi)))
    x, y = F.ln("distance_mm") - middle, F.ln(F.col("all_s") / F.col("all_n"))
    rest = F.when(F.col("all_n") > F.col("n"), F.ln((F.col("all_s") - F.col("s")) / (F.col("all_n") - F.col("n"))))
    gone = F.when(rest.isNull(), 1).otherwise(0)
    change = F.coalesce(rest, F.lit(0.0)) - y
    total = every.groupBy(*key).agg(F.count(F.lit(1)).alias("p"), F.sum(x).alias("x"), F.sum(y).alias("y"),
                                    F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy"))
    moved = own.join(every, [*key, "distance_mm"]).groupBy(*key, group).agg(
        F.sum(gone).alias("dp"), F.sum(gone * x).alias("dx"), F.sum(change).alias("dy"),
        F.sum(gone * x * x).alias("dxx"), F.sum(x * change).alias("dxy"))
    left = moved.join(total, key).select(*key, group, (F.col("p") - F.col("dp")).alias("points"), *[
        (F.col(c) - F.col(f"d{c}") if c in ("x", "xx") else F.col(c) + F.col(f"d{c}")).alias(c) for c in ("x", "y", "xx", "xy")])
    p = F.col("points")
    slope = (p * F.col("xy") - F.col("x") * F.col("y")) / (p * F.col("xx") - F.col("x") * F.col("x"))
    lines = left.withColumn("slope", F.when(p >= 2, F.when(F.abs(slope) < 1e-12, 0.0).otherwise(slope)))
    intercept = (F.col("y") - F.col("slope") * F.col("x")) / p - F.col("slope") * middle
    return lines.select(*key, group, "points", "slope", F.when(p >= 2, intercept).alias("intercept"))


def fitted_curves(points: DataFrame, coeffs: DataFrame) -> DataFrame:
    """Observed and fitted log signal side by side, with the residual."""
    key = ["target_id", "current_uA"]
    joined = points.join(coeffs.select(*key, "slope", "intercept"), key, "left")
    log_fit = F.col("slope") * F.ln("distance_mm") + F.col("intercept")
    return joined.select("target_id", "current_uA", "distance_mm",
                         F.ln("total_mean").alias("log_observed"),
                         log_fit.alias("log_fitted"),
                         (F.ln("total_mean") - log_fit).alias("residual"))


def loglog_distance(signal: Column, a0: Column, a1: Column) -> Column:
    """Invert ``ln(signal) = a0 ln(d) + a1``: ``exp((ln(signal) - a1) / a0)``."""
    return F.exp(safe_div(safe_ln(signal) - a1, a0))


def quadratic_distance(signal: Column, a0: Column, a1: Column, a2: Column) -> Column:
    """The + root of ``a2 d^2 + a1 d + a0 = ln(signal)``; NULL without a real root."""
    s = safe_ln(signal)
    disc = a1 * a1 - F.lit(4.0) * a2 * (a0 - s)
    return F.when(a2 != 0, safe_div(-a1 + safe_sqrt(disc), F.lit(2.0) * a2))


def estimate_distance(batches: DataFrame, calibrations: DataFrame, form: str) -> DataFrame:
    """Apply every stored calibration of ``form`` to each batch's mean total.

    A batch without a calibration for its target and current keeps one row with
    NULL ``calib_id`` and estimate.
    """
    key = ["target_id", "current_uA"]
    calib = calibrations.filter(F.col("form") == form).select("calib_id", *key, "a0", "a1", "a2")
    joined = batches.select(*BATCH_KEY, "total_mean").join(calib, key, "left")
    if form == "loglog":
        est = loglog_distance(F.col("total_mean"), F.col("a0"), F.col("a1"))
    else:
        est = quadratic_distance(F.col("total_mean"), F.col("a0"), F.col("a1"), F.col("a2"))
    return joined.select(*BATCH_KEY, "calib_id", est.alias("estimated_mm"),
                         (est - F.col("distance_mm")).alias("error_mm"))


def calibration_coverage(batches: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Conditions without a calibration and calibrations matching nothing measured."""
    key = ["target_id", "current_uA"]
    measured = batches.groupBy(*key).agg(F.count(F.lit(1)).alias("batches"))
    measured = measured.withColumn("form", F.explode(F.array(*[F.lit(f) for f in FORMS])))
    stored = (calibrations.filter(F.col("form").isin(*FORMS)).groupBy("form", *key)
              .agg(F.count(F.lit(1)).alias("calibrations")))
    both = measured.join(stored, ["form"] + key, "full_outer")
    b = F.coalesce(F.col("batches"), F.lit(0))
    c = F.coalesce(F.col("calibrations"), F.lit(0))
    status = F.when((b > 0) & (c == 0), "uncalibrated").when((b == 0) & (c > 0), "unused") \
        .otherwise("ok")
    return both.select("form", *key, b.cast("bigint").alias("batches"),
                       c.cast("bigint").alias("calibrations"), status.alias("status"))
