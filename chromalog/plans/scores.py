"""Jobs over archived model outputs: top class, classification and distance metrics.

``*_SQL`` constants give the same results for DuckDB over ``model_scores``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chromalog.operators import evaluation as ev
from chromalog.sources.tables import read_table


def scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_scores")


def scored(spark: SparkSession, folder: str) -> DataFrame:
    """Archived scores with their most probable class."""
    return ev.with_top_class(scores(spark, folder))


def top_class(spark: SparkSession, folder: str) -> DataFrame:
    return ev.top_class(scores(spark, folder))


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return ev.accuracy(scored(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return ev.classification_report(scored(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return ev.confusion_matrix(scored(spark, folder))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return ev.regression_metrics(scores(spark, folder))


def distance_exceedance(spark: SparkSession, folder: str) -> DataFrame:
    return ev.distance_exceedance(scores(spark, folder))


def relative_exceedance(spark: SparkSession, folder: str) -> DataFrame:
    return ev.relative_exceedance(scores(spark, folder))


def residual_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ev.residual_profile(scores(spark, folder))


def flag_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return ev.flag_predictions(scores(spark, folder))


def split_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return ev.split_coverage(scores(spark, folder))


# --- The same results in SQL (DuckDB over model_scores). -------------------------

_TOP = """
WITH s AS (
  SELECT *, greatest(p_black, p_blue, p_orange, p_yellow) AS p_max,
    CASE WHEN p_black = greatest(p_black, p_blue, p_orange, p_yellow) THEN 'black'
         WHEN p_blue = greatest(p_black, p_blue, p_orange, p_yellow) THEN 'blue'
         WHEN p_orange = greatest(p_black, p_blue, p_orange, p_yellow) THEN 'orange'
         ELSE 'yellow' END AS predicted
  FROM model_scores)"""

TOP_CLASS_SQL = _TOP + "\nSELECT score_id, predicted, p_max FROM s"

ACCURACY_SQL = _TOP + """
SELECT split, CAST(count(*) AS BIGINT) AS rows, CAST(sum(CASE WHEN predicted = target_id THEN 1 ELSE 0 END) AS BIGINT)
  AS correct, sum(CASE WHEN predicted = target_id THEN 1 ELSE 0 END) / count(*) AS accuracy FROM s GROUP BY split"""

_GRID = _TOP + """,
classes AS (SELECT target_id AS c FROM s UNION SELECT predicted FROM s),
grid AS (SELECT sp.split, t.c AS true_class, p.c AS predicted_class
         FROM (SELECT DISTINCT split FROM s) sp, classes t, classes p),
cm AS (
  SELECT g.split, g.true_class, g.predicted_class, CAST(count(s.score_id) AS BIGINT) AS count
  FROM grid g LEFT JOIN s ON s.split = g.split AND s.target_id = g.true_class
    AND s.predicted = g.predicted_class
  GROUP BY ALL)"""

CONFUSION_MATRIX_SQL = _GRID + "\nSELECT * FROM cm"

CLASSIFICATION_REPORT_SQL = _GRID + """,
pc AS (
  SELECT split, true_class AS class,
    sum(CASE WHEN true_class = predicted_class THEN count ELSE 0 END) AS tp,
    sum(count) AS support FROM cm GROUP BY ALL),
pp AS (SELECT split, predicted_class AS class, sum(count) AS predicted_n FROM cm GROUP BY ALL),
st AS (
  SELECT pc.split, pc.class,
    coalesce(tp / NULLIF(predicted_n, 0), 0) AS precision,
    coalesce(tp / NULLIF(support, 0), 0) AS recall, CAST(support AS BIGINT) AS support
  FROM pc JOIN pp USING (split, class)),
st2 AS (SELECT split, class, precision, recall,
  coalesce(2 * precision * recall / NULLIF(precision + recall, 0), 0) AS f1, support FROM st)
SELECT * FROM st2
UNION ALL SELECT split, 'macro avg', avg(precision), avg(recall), avg(f1),
  CAST(sum(support) AS BIGINT) FROM st2 GROUP BY split
UNION ALL SELECT split, 'weighted avg', sum(precision * support) / sum(support),
  sum(recall * support) / sum(support), sum(f1 * support) / sum(support),
  CAST(sum(support) AS BIGINT) FROM st2 GROUP BY split"""

REGRESSION_METRICS_SQL = """
SELECT split, CAST(count(*) AS BIGINT) AS n, avg(abs(predicted_mm - distance_mm)) AS mae,
  sqrt(avg((predicted_mm - distance_mm) * (predicted_mm - distance_mm))) AS rmse,
  avg(predicted_mm - distance_mm) AS bias
FROM model_scores WHERE predicted_mm IS NOT NULL GROUP BY split"""

DISTANCE_EXCEEDANCE_SQL = """
SELECT split, CAST(count(*) AS BIGINT) AS scored,
  CAST(sum(CASE WHEN distance_mm BETWEEN 0 AND 120 THEN 1 ELSE 0 END) AS BIGINT) AS in_band,
  CAST(sum(CASE WHEN distance_mm BETWEEN 0 AND 120 AND abs(predicted_mm - distance_mm) > 10 THEN 1 ELSE 0 END)
    AS BIGINT) AS exceed,
  sum(CASE WHEN distance_mm BETWEEN 0 AND 120 AND abs(predicted_mm - distance_mm) > 10 THEN 1 ELSE 0 END)
    / NULLIF(sum(CASE WHEN distance_mm BETWEEN 0 AND 120 THEN 1 ELSE 0 END), 0) AS share_band,
  sum(CASE WHEN distance_mm BETWEEN 0 AND 120 AND abs(predicted_mm - distance_mm) > 10 THEN 1 ELSE 0 END) / count(*)
    AS share_all
FROM model_scores WHERE predicted_mm IS NOT NULL GROUP BY split"""

RELATIVE_EXCEEDANCE_SQL = """
SELECT split, CAST(count(*) AS BIGINT) AS scored,
  CAST(sum(CASE WHEN abs(predicted_mm - distance_mm) / (abs(distance_mm) + 1e-9) > 0.1 THEN 1 ELSE 0 END) AS BIGINT)
    AS exceed,
  sum(CASE WHEN abs(predicted_mm - distance_mm) / (abs(distance_mm) + 1e-9) > 0.1 THEN 1 ELSE 0 END) / count(*) AS share
FROM model_scores WHERE predicted_mm IS NOT NULL GROUP BY split"""

RESIDUAL_PROFILE_SQL = """
SELECT split, distance_mm, CAST(count(*) AS BIGINT) AS n, avg(predicted_mm) AS mean_predicted,
  avg(predicted_mm - distance_mm) AS mean_error, avg(abs(predicted_mm - distance_mm)) AS mae,
  max(abs(predicted_mm - distance_mm)) AS max_abs_error
FROM model_scores WHERE predicted_mm IS NOT NULL GROUP BY split, distance_mm"""

FLAG_PREDICTIONS_SQL = """
SELECT score_id, predicted_mm,
  CASE WHEN predicted_mm IS NULL THEN 'unknown_class'
       WHEN predicted_mm < 20 OR predicted_mm > 140 THEN 'out_of_range' ELSE 'ok' END AS status
FROM model_scores"""

SPLIT_COVERAGE_SQL = """
SELECT split, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT session_id) AS BIGINT)
  AS sessions, list_sort(list(DISTINCT distance_mm)) AS distances, min(distance_mm) AS min_mm,
  max(distance_mm) AS max_mm, CAST(count(DISTINCT target_id) AS BIGINT) AS classes
FROM model_scores GROUP BY split"""
