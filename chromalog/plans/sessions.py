"""How measurements, calibrations and models carry over to capture sessions they have never seen.

Readings of one session share the rig, the ambient light and the sensor's temperature. A check
on other batches of the same session therefore flatters a model or a calibration; these jobs
keep whole sessions apart.
"""

from __future__ import annotations

import posixpath
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromalog.operators import calibration as cal
from chromalog.operators import evaluation as ev
from chromalog.operators.batches import BATCH_TABLE_SQL_CTE
from chromalog.operators.models import at_once
from chromalog.operators.splits import group_folds, group_split, split_hash
from chromalog.plans.log_store import batches, folder_tag, readings
from chromalog.plans.training import PRESETS, fit, predict
from chromalog.schema import BATCH_KEY
from chromalog.session import materialize, output_path
from chromalog.sources.sensor_log import READINGS_CTE_SQL

BAND = (20.0, 200.0)
COLOUR = replace(PRESETS["colour_plain"], band=BAND)
DISTANCE = PRESETS["distance_colour"]


def session_holdout_split(spark: SparkSession, folder: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Every batch on the side, train or test, that its whole capture session is on."""
    return group_split(batches(spark, folder), "session_id", test_share, seed).select(*BATCH_KEY, "split")


def _out_of_fold(units: DataFrame, count: int, folds: list[int]) -> DataFrame:
    """Colour and distance of the units of each fold, by models fitted on all the other folds."""
    if count < 2:
        return units.withColumns({"predicted": F.lit(None).cast("string"), "predicted_mm": F.lit(None).cast("double")})
    others = [units.filter(F.col("fold") != k) for k in folds]
    models = at_once(units.sparkSession, [partial(fit, rows, recipe) for rows in others for recipe in (COLOUR, DISTANCE)])

    def scored(k: int, colour, distance) -> DataFrame:
        own = predict(units.filter(F.col("fold") == k), distance, DISTANCE, units.columns)
        return predict(own, colour, COLOUR, [*units.columns, "predicted_mm"])

    return reduce(DataFrame.unionByName, [scored(k, *models[2 * i : 2 * i + 2]) for i, k in enumerate(folds)])


def _scores(predicted: DataFrame, split: str) -> DataFrame:
    """Accuracy and distance errors of each fold."""
    errors = ev.regression_metrics(predicted, by="fold").select("fold", "mae", "rmse")
    return ev.accuracy(predicted, by="fold").join(errors, "fold", "left").select(F.lit(split).alias("split"), "fold", "rows", "accuracy", "mae", "rmse")


def cross_session_predictions(spark: SparkSession, folder: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Colour and distance of every batch by models that never saw its session.

    Writes the scores of each fold below ``reports``, and beside them those of a split that deals
    single batches instead: the difference is what a session's own batches give away.
    """
    units = batches(spark, folder).filter(F.col("distance_mm").between(*BAND))
    units = materialize(group_folds(units, "session_id", folds, seed))
    count = (units.agg(F.max("fold")).first()[0] or 0) + 1
    result = materialize(_out_of_fold(units, count, list(range(count))))
    by_batch = units.withColumn("fold", F.pmod(split_hash(BATCH_KEY, seed), F.lit(folds)))
    one = _out_of_fold(by_batch, folds if count > 1 else 1, [0]).filter("fold = 0")
    path = posixpath.join(output_path(spark, "reports", "cross_session", folder_tag(folder)), "scores")
    _scores(result, "session").unionByName(_scores(one, "batch")).write.mode("overwrite").parquet(path)
    return result.select(*BATCH_KEY, "fold", "predicted", "predicted_mm")


def calibration_carryover(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of every batch by a power-law calibration fitted without its session.

    Writes the mean and the mean absolute error of each session below ``reports``.
    """
    key = ["target_id", "current_uA", "session_id"]
    lines = cal.lines_without(readings(spark, folder), "session_id", *BAND)
    rows = batches(spark, folder).filter(F.col("distance_mm").between(*BAND)).join(lines, key)
    estimate = cal.loglog_distance(F.col("total_mean"), F.col("slope"), F.col("intercept"))
    rows = rows.withColumn("estimated_mm", estimate)
    rows = rows.withColumn("estimated_mm", F.when(F.col("estimated_mm") < float("inf"), F.col("estimated_mm")))
    result = materialize(rows.select(*BATCH_KEY, "points", "slope", "intercept", "estimated_mm",
                                     (F.col("estimated_mm") - F.col("distance_mm")).alias("error_mm")))
    path = output_path(spark, "reports", "calibration_carryover", folder_tag(folder))
    result.groupBy("session_id").agg(F.count("error_mm").alias("batches"), F.avg("error_mm").alias("mean_error"),
                                     F.avg(F.abs("error_mm")).alias("mae")).write.mode("overwrite").parquet(path)
    return result


# --- The same results in SQL (DuckDB over sensor_log). ----------------------------

# Fits every session's calibration anew from the readings of all others.
CALIBRATION_CARRYOVER_SQL = f"""{READINGS_CTE_SQL},
{BATCH_TABLE_SQL_CTE.strip()},
own AS (SELECT * FROM batches WHERE distance_mm BETWEEN 20 AND 200),
points AS (
  SELECT s.session_id, r.target_id, r.current_uA, r.distance_mm, ln(avg(r.total)) AS y, ln(r.distance_mm) AS x
  FROM (SELECT DISTINCT session_id, target_id, current_uA FROM own) s
  JOIN readings r ON r.target_id = s.target_id AND r.current_uA = s.current_uA AND r.session_id <> s.session_id
  WHERE r.distance_mm BETWEEN 20 AND 200 GROUP BY ALL),
lines AS (
  SELECT session_id, target_id, current_uA, count(*) AS points,
    CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope, CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) END AS intercept
  FROM points GROUP BY ALL),
estimates AS (
  SELECT o.session_id, o.repeat_id, o.target_id, o.distance_mm, o.current_uA, coalesce(points, 0) AS points, slope, intercept,
    exp((ln(total_mean) - intercept) / nullif(slope, 0)) AS estimated_mm
  FROM own o LEFT JOIN lines USING (session_id, target_id, current_uA))
SELECT *, estimated_mm - distance_mm AS error_mm FROM estimates"""
