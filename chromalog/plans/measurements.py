"""Jobs over the capture log: cleaning, batch summaries, features, uncertainty,
weights, calibration and quality reports.

Each job takes a session and the folder holding the input tables and returns a
DataFrame; jobs that persist a table write it below the shared output folder
(see :mod:`chromalog.session`) and return what they wrote.  The ``*_SQL``
constants state the same results for DuckDB over the raw tables; tests compare
the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromalog.operators import batches as bt
from chromalog.operators import calibration as cal
from chromalog.operators import features as ft
from chromalog.operators import quality as ql
from chromalog.operators import uncertainty as un
from chromalog.operators import weights as wt
from chromalog.operators.quantiles import approx_quantiles, exact_quantiles
from chromalog.operators.splits import range_split as _range_split
from chromalog.operators.splits import stratified_split as _stratified_split
from chromalog.plans.log_store import batches, folder_tag, parsed_log, readings
from chromalog.schema import BATCH_KEY, CONDITION, MEASURED, READING_COLUMNS
from chromalog.session import output_path
from chromalog.sources import sensor_log as sl
from chromalog.sources.tables import read_table

def uncertain_batches(spark: SparkSession, folder: str, with_ambient: bool = False) -> DataFrame:
    """Batch table with every propagated term and ``u_sample``."""
    return un.with_uncertainty_terms(batches(spark, folder), with_ambient)


# --- ingest ------------------------------------------------------------------


def ingest_sensor_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw text log into the typed, clean readings table shared by later jobs.

    Replaces what an earlier run of the same input wrote, so a rerun or a restart
    after a failure never adds a row twice.  Rejected rows are kept beside the
    readings (see :func:`quarantine_sensor_log`).
    """
    return readings(spark, folder, rebuild=True)


def quarantine_sensor_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw row that ingest rejects, with the first rule it fails."""
    return parsed_log(spark, folder).filter("NOT accepted").select("raw_line", "reason", "copies")


def export_readings_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean readings as a headerless 12-column text log and read it back."""
    path = output_path(spark, "readings_csv", folder_tag(folder))
    sl.export_readings_csv(readings(spark, folder), path, mode="overwrite")
    back = sl.parse_log(sl.read_exported_csv(spark, path))
    return back.filter(F.col("reason").isNull()).select(*READING_COLUMNS)


# --- batch summaries ---------------------------------------------------------


def summarise_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce readings to the shared batch table and persist it, partitioned by session."""
    return batches(spark, folder, rebuild=True)


def batch_means(spark: SparkSession, folder: str) -> DataFrame:
    return bt.batch_means(readings(spark, folder))


def batch_total_spread(spark: SparkSession, folder: str) -> DataFrame:
    return bt.batch_total_spread(readings(spark, folder))


def standard_errors(spark: SparkSession, folder: str) -> DataFrame:
    return bt.standard_errors(batches(spark, folder))


def total_uncertainty(spark: SparkSession, folder: str) -> DataFrame:
    return bt.total_uncertainty(batches(spark, folder))


# --- features ------------------------------------------------------------------


def batch_features(spark: SparkSession, folder: str) -> DataFrame:
    return ft.batch_features(batches(spark, folder))


def reading_features(spark: SparkSession, folder: str) -> DataFrame:
    return ft.reading_features(readings(spark, folder))


def log_share_features(spark: SparkSession, folder: str) -> DataFrame:
    return ft.log_share_features(batches(spark, folder))


def snr_features(spark: SparkSession, folder: str) -> DataFrame:
    return ft.snr_features(bt.batch_total_spread(readings(spark, folder)))


def drive_current_codes(spark: SparkSession, folder: str) -> DataFrame:
    return ft.drive_current_codes(readings(spark, folder))


def colour_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    return ft.colour_one_hot(batches(spark, folder))


def label_encoding(spark: SparkSession, folder: str) -> DataFrame:
    return ft.label_encoding(batches(spark, folder))


# --- uncertainty and weights ---------------------------------------------------


def feature_uncertainty(spark: SparkSession, folder: str) -> DataFrame:
    return un.feature_uncertainty(batches(spark, folder))


def systematic_uncertainty(spark: SparkSession, folder: str) -> DataFrame:
    return un.systematic_uncertainty(batches(spark, folder))


def total_noise_terms(spark: SparkSession, folder: str) -> DataFrame:
    return un.total_noise_terms(batches(spark, folder))


def sample_uncertainty(spark: SparkSession, folder: str, with_ambient: bool = False) -> DataFrame:
    return un.sample_uncertainty(batches(spark, folder), with_ambient)


def uncertainty_threshold(spark: SparkSession, folder: str, q: float = 0.7) -> DataFrame:
    return wt.uncertainty_threshold(uncertain_batches(spark, folder), q)


def approx_uncertainty_threshold(spark: SparkSession, folder: str, q: float = 0.7) -> DataFrame:
    return wt.approx_uncertainty_threshold(uncertain_batches(spark, folder), q)


def logistic_weights(spark: SparkSession, folder: str, k: float = 12.0,
                     floor: float = 0.01) -> DataFrame:
    weighted = wt.logistic_weights(uncertain_batches(spark, folder), k, floor)
    return weighted.select(*BATCH_KEY, "u_sample", "weight")


def inverse_variance_weights(spark: SparkSession, folder: str, lo: float = 0.001,
                             hi: float = 10.0) -> DataFrame:
    weighted = wt.inverse_variance_weights(uncertain_batches(spark, folder), lo, hi)
    return weighted.select(*BATCH_KEY, "weight")


def weight_summary(spark: SparkSession, folder: str) -> DataFrame:
    return wt.weight_summary(wt.logistic_weights(uncertain_batches(spark, folder)))


def attach_batch_uncertainty(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean reading with its batch's ``u_total``, ``u_sample`` and weight.

    A many-to-one join on the batch key; the batch side grows with the data, so
    no broadcast hint: adaptive execution picks the strategy and splits a
    skewed key's partition.
    """
    weights = wt.logistic_weights(uncertain_batches(spark, folder)).select(
        *BATCH_KEY, "u_total", "u_sample", "weight")
    rows = readings(spark, folder).select(*BATCH_KEY, "sample_index", "total")
    return rows.join(weights, BATCH_KEY, "left").select(
        *BATCH_KEY, "sample_index", "total", "u_total", "u_sample", "weight")


def training_slice(spark: SparkSession, folder: str, lo: float = 20.0, hi: float = 80.0,
                   exclude: tuple[str, ...] = ("black",), target: str | None = None,
                   current: float | None = None) -> DataFrame:
    """Batches a recipe trains on: inclusive distance band, excluded labels, optional condition."""
    df = batches(spark, folder).filter(F.col("distance_mm").between(lo, hi))
    if exclude:
        df = df.filter(~F.col("target_id").isin(*exclude))
    if target is not None:
        df = df.filter(F.col("target_id") == target)
    if current is not None:
        df = df.filter(F.col("current_uA") == float(current))
    return df.select(*BATCH_KEY, "n", "total_mean", "u_total")


def stratified_split(spark: SparkSession, folder: str, stratum: str = "target_id",
                     test_share: float = 0.2, seed: int = 42) -> DataFrame:
    split = _stratified_split(batches(spark, folder), stratum, BATCH_KEY, test_share, seed)
    return split.select(*BATCH_KEY, "split")


def range_split(spark: SparkSession, folder: str) -> DataFrame:
    return _range_split(batches(spark, folder)).select(*BATCH_KEY, "split")


# --- calibration ---------------------------------------------------------------


def curve_points(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct log rows whose label and numbers parse; no physical filter."""
    return parsed_log(spark, folder).filter(F.col("reason").isNull() | (F.col("reason") == "non_physical"))


def response_curves(spark: SparkSession, folder: str) -> DataFrame:
    return cal.response_curves(curve_points(spark, folder))


def ordered_curves(spark: SparkSession, folder: str, current: float = 8000.0) -> DataFrame:
    return cal.ordered_curves(response_curves(spark, folder), current)


def calibrate_power_law(spark: SparkSession, folder: str, lo: float = 20.0,
                        hi: float = 200.0) -> DataFrame:
    """Fit ln(signal) on ln(distance) per colour and current; persist the calibration table."""
    points = cal.calibration_points(response_curves(spark, folder), lo, hi)
    coeffs = cal.fit_power_law(points, ["target_id", "current_uA"])
    path = output_path(spark, "calibration", folder_tag(folder))
    coeffs.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fitted_curves(spark: SparkSession, folder: str, lo: float = 20.0,
                  hi: float = 200.0) -> DataFrame:
    points = cal.calibration_points(response_curves(spark, folder), lo, hi)
    return cal.fitted_curves(points, cal.fit_power_law(points, ["target_id", "current_uA"]))


def session_power_law(spark: SparkSession, folder: str, lo: float = 20.0,
                      hi: float = 200.0) -> DataFrame:
    """The log-log calibration fitted per capture session, to follow sensor drift."""
    key = ["session_id", "target_id", "current_uA", "distance_mm"]
    rows = readings(spark, folder).filter(F.col("session_id").isNotNull())
    points = rows.groupBy(*key).agg(F.avg("total").alias("total_mean"))
    points = points.filter(F.col("distance_mm").between(lo, hi) & (F.col("total_mean") > 0))
    return cal.fit_power_law(points, ["session_id", "target_id", "current_uA"])


def estimate_distance_loglog(spark: SparkSession, folder: str) -> DataFrame:
    return cal.estimate_distance(batches(spark, folder),
                                 read_table(spark, folder, "calibration_sets"), "loglog")


def estimate_distance_quadratic(spark: SparkSession, folder: str) -> DataFrame:
    return cal.estimate_distance(batches(spark, folder),
                                 read_table(spark, folder, "calibration_sets"), "quadratic")


def calibration_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return cal.calibration_coverage(batches(spark, folder),
                                    read_table(spark, folder, "calibration_sets"))


# --- signal distribution and quality -------------------------------------------


def condition_signal_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    q = exact_quantiles(readings(spark, folder), "total", [0.5, 0.9], CONDITION, ["p50", "p90"])
    return q.select(*CONDITION, F.col("n").alias("rows"), "p50", "p90")


def approx_signal_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    q = approx_quantiles(readings(spark, folder), "total", [0.5, 0.9], CONDITION, ["p50", "p90"])
    return q.select(*CONDITION, F.col("n").alias("rows"), "p50", "p90")


def saturation_report(spark: SparkSession, folder: str) -> DataFrame:
    return ql.saturation_report(readings(spark, folder))


def saturation_drift(spark: SparkSession, folder: str) -> DataFrame:
    return ql.saturation_drift(readings(spark, folder))


def daily_capture_volume(spark: SparkSession, folder: str) -> DataFrame:
    return ql.daily_capture_volume(readings(spark, folder))


def capture_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return ql.capture_quality_report(parsed_log(spark, folder), batches(spark, folder))


def repeated_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return ql.repeated_rows_report(parsed_log(spark, folder).filter("accepted"))


def expanded_uncertainty(spark: SparkSession, folder: str, k: float = ql.COVERAGE_95) -> DataFrame:
    """95% expanded uncertainty of each batch's channel means, total and u_sample."""
    return ql.expanded_uncertainty(uncertain_batches(spark, folder), k)


def capture_repeatability(spark: SparkSession, folder: str) -> DataFrame:
    """How well each condition repeats within a session: spread of its batch means."""
    return ql.capture_repeatability(batches(spark, folder))


def calibration_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Session-to-session change of the fitted power law per colour and current."""
    return ql.calibration_drift(session_power_law(spark, folder))


def outlier_readings(spark: SparkSession, folder: str, k: float = 3.0) -> DataFrame:
    """Readings more than k sample spreads from their batch mean, with the reason."""
    return ql.outlier_readings(readings(spark, folder), k)


# --- The same results in SQL (DuckDB over the raw tables). -----------------------

_K = ", ".join(BATCH_KEY)
_WITH_BATCHES = sl.READINGS_CTE_SQL + "," + bt.BATCH_TABLE_SQL_CTE

CLEAN_READINGS_SQL = sl.CLEAN_READINGS_SQL
QUARANTINE_SQL = sl.QUARANTINE_SQL

BATCH_TABLE_SQL = _WITH_BATCHES + f"\nSELECT {', '.join(bt.SUMMARY_COLUMNS)} FROM batches"

BATCH_MEANS_SQL = sl.READINGS_CTE_SQL + f"""
SELECT * FROM (
  SELECT {_K}, CAST(count(*) AS BIGINT) AS n,
    {', '.join(f'avg({c}) AS {c}_mean' for c in MEASURED)},
    avg(R) + avg(G) + avg(B) AS total_mean
  FROM readings WHERE session_id IS NOT NULL AND repeat_id IS NOT NULL GROUP BY {_K}
) WHERE total_mean > 0"""

BATCH_TOTAL_SPREAD_SQL = sl.READINGS_CTE_SQL + f"""
SELECT {_K}, CAST(count(*) AS BIGINT) AS n, avg(total) AS total_mean,
  coalesce(stddev_samp(total), 0) AS total_std,
  ln(coalesce(stddev_samp(total), 0) + 1e-9) AS log_total_std
FROM readings WHERE session_id IS NOT NULL AND repeat_id IS NOT NULL GROUP BY {_K}"""

STANDARD_ERRORS_SQL = _WITH_BATCHES + f"""
SELECT {_K}, {', '.join(f'u_{c}' for c in MEASURED)} FROM batches"""

TOTAL_UNCERTAINTY_SQL = _WITH_BATCHES + f"""
SELECT {_K}, u_total,
  sqrt(u_R * u_R + u_G * u_G + u_B * u_B + u_ambient * u_ambient) AS u_total_amb FROM batches"""

_SPECTRAL = ft.sql_spectral()
BATCH_FEATURES_SQL = _WITH_BATCHES + f"""
SELECT {_K}, {', '.join(f'{_SPECTRAL[n]} AS {n}' for n in ft.BASIC_FEATURES)} FROM batches"""

_ROW_SPECTRAL = ft.sql_spectral(ft.ROW_NAMES)
READING_FEATURES_SQL = sl.READINGS_CTE_SQL + f"""
SELECT {_K}, sample_index, {', '.join(f'{_ROW_SPECTRAL[n]} AS {n}' for n in ft.BASIC_FEATURES)}
FROM readings"""

LOG_SHARE_FEATURES_SQL = _WITH_BATCHES + f"""
SELECT {_K}, {', '.join(f'{v} AS {k}' for k, v in ft.sql_log_share().items())} FROM batches"""

SNR_FEATURES_SQL = f"""
WITH spread AS ({BATCH_TOTAL_SPREAD_SQL})
SELECT {_K}, total_mean / (total_std + 1e-9) AS snr_total,
  CASE WHEN total_mean / (total_std + 1e-9) + 1e-9 > 0
       THEN ln(total_mean / (total_std + 1e-9) + 1e-9) END AS log_snr_total
FROM spread"""

DRIVE_CURRENT_CODES_SQL = sl.READINGS_CTE_SQL + """
SELECT current_uA, CAST(floor(current_uA / 39.2157) AS INTEGER) AS code,
  floor(current_uA / 39.2157) * 39.2157 AS commanded_uA,
  floor(current_uA / 39.2157) / 255.0 * 10000.0 AS firmware_uA,
  CAST(count(*) AS BIGINT) AS rows
FROM readings GROUP BY current_uA"""

COLOUR_ONE_HOT_SQL = _WITH_BATCHES + f"""
SELECT {_K}, levels, list_transform(levels, lambda lv: CAST(lv = target_id AS INTEGER)) AS one_hot
FROM batches, (SELECT list_sort(list(DISTINCT target_id)) AS levels FROM batches)"""

LABEL_ENCODING_SQL = _WITH_BATCHES + """
SELECT target_id, CAST(row_number() OVER (ORDER BY target_id) - 1 AS INTEGER) AS class_index,
  batches FROM (SELECT target_id, CAST(count(*) AS BIGINT) AS batches FROM batches GROUP BY 1)"""

_FU = un.sql_feature_uncertainty()
FEATURE_UNCERTAINTY_SQL = _WITH_BATCHES + f"""
SELECT {_K}, {', '.join(f'{_FU[n]} AS {n}' for n in un.FEATURE_UNCERTAINTY)} FROM batches"""

_SYS = un.sql_systematic()
SYSTEMATIC_UNCERTAINTY_SQL = _WITH_BATCHES + f"""
SELECT {_K}, {', '.join(f'{_SYS[n]} AS {n}' for n in un.SYSTEMATIC)} FROM batches"""

TOTAL_NOISE_TERMS_SQL = _WITH_BATCHES + f"""
SELECT {_K}, 50.0 / (total_mean + 1e-9) AS u_total_inl, 11.0 / (total_mean + 1e-9) AS u_total_noise
FROM batches"""

_U_SAMPLE = un.sql_u_sample()
SAMPLE_UNCERTAINTY_SQL = _WITH_BATCHES + f"""
SELECT {_K}, {_U_SAMPLE} AS u_sample FROM batches"""

_WITH_U = _WITH_BATCHES + f""",
u AS (SELECT *, {_U_SAMPLE} AS u_sample FROM batches)"""

UNCERTAINTY_THRESHOLD_SQL = _WITH_U + """
SELECT CAST(count(u_sample) AS BIGINT) AS n, quantile_cont(u_sample, 0.7) AS u0 FROM u"""

_WITH_WEIGHTS = _WITH_U + """,
raw_w AS (
  SELECT *, 0.01 + 0.99 / (1 + exp(12.0 * (u_sample - (SELECT quantile_cont(u_sample, 0.7) FROM u))))
    AS raw_weight FROM u),
w AS (SELECT *, raw_weight / (SELECT avg(raw_weight) FROM raw_w) AS weight FROM raw_w)"""

LOGISTIC_WEIGHTS_SQL = _WITH_WEIGHTS + f"\nSELECT {_K}, u_sample, weight FROM w"

WEIGHT_SUMMARY_SQL = _WITH_WEIGHTS + """
SELECT CAST(count(weight) AS BIGINT) AS n, avg(weight) AS mean, stddev_samp(weight) AS std,
  min(weight) AS min, quantile_cont(weight, 0.25) AS q25, quantile_cont(weight, 0.5) AS q50,
  quantile_cont(weight, 0.75) AS q75, max(weight) AS max FROM w"""

INVERSE_VARIANCE_WEIGHTS_SQL = _WITH_U + f""",
raw_w AS (SELECT *, 1.0 / (u_sample * u_sample + 1e-9) AS raw_weight FROM u)
SELECT {_K}, least(greatest(raw_weight / (SELECT avg(raw_weight) FROM raw_w), 0.001), 10.0)
  AS weight FROM raw_w"""

ATTACH_BATCH_UNCERTAINTY_SQL = _WITH_WEIGHTS + f"""
SELECT r.session_id, r.repeat_id, r.target_id, r.distance_mm, r.current_uA, r.sample_index,
  r.total, w.u_total, w.u_sample, w.weight
FROM readings r LEFT JOIN w USING ({_K})"""

TRAINING_SLICE_SQL = _WITH_BATCHES + f"""
SELECT {_K}, n, total_mean, u_total FROM batches
WHERE distance_mm BETWEEN 20 AND 80 AND target_id <> 'black'"""

RANGE_SPLIT_SQL = _WITH_BATCHES + f"""
SELECT {_K}, CASE WHEN distance_mm >= 20 AND distance_mm < 60 THEN 'train' ELSE 'test' END AS split
FROM batches WHERE (distance_mm >= 20 AND distance_mm < 60) OR (distance_mm BETWEEN 80 AND 120)"""

_CURVE_CTE = sl.READINGS_CTE_SQL + """,
curves AS (
  SELECT target_id, distance_mm, current_uA, CAST(count(*) AS BIGINT) AS n,
    avg(ambient) AS ambient_mean, avg(R) AS R_mean, avg(G) AS G_mean, avg(B) AS B_mean,
    avg(R + G + B) AS total_mean
  FROM log_parsed WHERE reason IS NULL OR reason = 'non_physical'
  GROUP BY target_id, distance_mm, current_uA),
points AS (SELECT * FROM curves WHERE distance_mm BETWEEN 20 AND 200 AND total_mean > 0),
coeffs AS (
  SELECT target_id, current_uA, CAST(count(*) AS BIGINT) AS points,
    CASE WHEN count(DISTINCT distance_mm) >= 2 THEN regr_slope(ln(total_mean), ln(distance_mm)) END
      AS slope,
    CASE WHEN count(DISTINCT distance_mm) >= 2
      THEN regr_intercept(ln(total_mean), ln(distance_mm)) END AS intercept
  FROM points GROUP BY target_id, current_uA)"""

RESPONSE_CURVES_SQL = _CURVE_CTE + "\nSELECT * FROM curves"

ORDERED_CURVES_SQL = _CURVE_CTE + """
SELECT target_id, distance_mm,
  CAST(row_number() OVER (PARTITION BY target_id ORDER BY distance_mm) AS INTEGER) AS point,
  total_mean FROM curves WHERE current_uA = 8000"""

CALIBRATE_POWER_LAW_SQL = _CURVE_CTE + "\nSELECT * FROM coeffs"

FITTED_CURVES_SQL = _CURVE_CTE + """
SELECT p.target_id, p.current_uA, p.distance_mm, ln(p.total_mean) AS log_observed,
  c.slope * ln(p.distance_mm) + c.intercept AS log_fitted,
  ln(p.total_mean) - (c.slope * ln(p.distance_mm) + c.intercept) AS residual
FROM points p JOIN coeffs c USING (target_id, current_uA)"""

SESSION_POWER_LAW_SQL = sl.READINGS_CTE_SQL + """,
pts AS (
  SELECT session_id, target_id, current_uA, distance_mm, avg(total) AS total_mean
  FROM readings WHERE session_id IS NOT NULL GROUP BY ALL),
band AS (SELECT * FROM pts WHERE distance_mm BETWEEN 20 AND 200 AND total_mean > 0)
SELECT session_id, target_id, current_uA, CAST(count(*) AS BIGINT) AS points,
  CASE WHEN count(DISTINCT distance_mm) >= 2 THEN regr_slope(ln(total_mean), ln(distance_mm)) END
    AS slope,
  CASE WHEN count(DISTINCT distance_mm) >= 2
    THEN regr_intercept(ln(total_mean), ln(distance_mm)) END AS intercept
FROM band GROUP BY session_id, target_id, current_uA"""

_ESTIMATE = _WITH_BATCHES + """,
cal AS (SELECT calib_id, target_id, current_uA, a0, a1, a2 FROM calibration_sets WHERE form = '{form}')
SELECT b.session_id, b.repeat_id, b.target_id, b.distance_mm, b.current_uA, c.calib_id,
  {est} AS estimated_mm, {est} - b.distance_mm AS error_mm
FROM batches b LEFT JOIN cal c ON b.target_id = c.target_id AND b.current_uA = c.current_uA"""

ESTIMATE_DISTANCE_LOGLOG_SQL = _ESTIMATE.format(
    form="loglog",
    est="(CASE WHEN b.total_mean > 0 AND c.a0 <> 0 THEN exp((ln(b.total_mean) - c.a1) / c.a0) END)")

ESTIMATE_DISTANCE_QUADRATIC_SQL = _ESTIMATE.format(
    form="quadratic",
    est="(CASE WHEN b.total_mean > 0 AND c.a2 <> 0 AND c.a1 * c.a1 - 4 * c.a2 * (c.a0 - "
        "ln(b.total_mean)) >= 0 THEN (-c.a1 + sqrt(c.a1 * c.a1 - 4 * c.a2 * (c.a0 - "
        "ln(b.total_mean)))) / (2 * c.a2) END)")

CALIBRATION_COVERAGE_SQL = _WITH_BATCHES + """,
m AS (SELECT f.form, target_id, current_uA, count(*) AS batches
      FROM batches, (VALUES ('loglog'), ('quadratic')) f(form) GROUP BY ALL),
s AS (SELECT form, target_id, current_uA, count(*) AS calibrations FROM calibration_sets
      WHERE form IN ('loglog', 'quadratic') GROUP BY ALL)
SELECT coalesce(m.form, s.form) AS form, coalesce(m.target_id, s.target_id) AS target_id,
  coalesce(m.current_uA, s.current_uA) AS current_uA,
  CAST(coalesce(batches, 0) AS BIGINT) AS batches,
  CAST(coalesce(calibrations, 0) AS BIGINT) AS calibrations,
  CASE WHEN coalesce(batches, 0) > 0 AND coalesce(calibrations, 0) = 0 THEN 'uncalibrated'
       WHEN coalesce(batches, 0) = 0 AND coalesce(calibrations, 0) > 0 THEN 'unused'
       ELSE 'ok' END AS status
FROM m FULL OUTER JOIN s ON m.form = s.form AND m.target_id = s.target_id
  AND m.current_uA = s.current_uA"""

CONDITION_SIGNAL_QUANTILES_SQL = sl.READINGS_CTE_SQL + """
SELECT target_id, distance_mm, current_uA, CAST(count(*) AS BIGINT) AS rows,
  quantile_cont(total, 0.5) AS p50, quantile_cont(total, 0.9) AS p90
FROM readings GROUP BY target_id, distance_mm, current_uA"""

SATURATION_REPORT_SQL = sl.READINGS_CTE_SQL + """
SELECT target_id, distance_mm, current_uA, CAST(count(*) AS BIGINT) AS rows,
  CAST(sum(CASE WHEN ambient + R >= 16382.5 OR ambient + G >= 16382.5 OR ambient + B >= 16382.5 THEN 1 ELSE 0 END)
    AS BIGINT) AS saturated,
  sum(CASE WHEN ambient + R >= 16382.5 OR ambient + G >= 16382.5 OR ambient + B >= 16382.5 THEN 1 ELSE 0 END)
    / count(*) AS share
FROM readings GROUP BY target_id, distance_mm, current_uA"""

SATURATION_DRIFT_SQL = sl.READINGS_CTE_SQL + """,
hourly AS (
  SELECT session_id, date_trunc('hour', event_time) AS hour, CAST(count(*) AS BIGINT) AS readings,
    CAST(sum(CASE WHEN ambient + R >= 16382.5 OR ambient + G >= 16382.5 OR ambient + B >= 16382.5
      THEN 1 ELSE 0 END) AS BIGINT) AS saturated,
    avg(ambient) AS ambient_mean
  FROM readings WHERE session_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL)
SELECT session_id, hour, readings, saturated, saturated / readings AS saturated_share, ambient_mean,
  ambient_mean - lag(ambient_mean) OVER w AS ambient_step,
  ambient_mean - first_value(ambient_mean) OVER w AS ambient_drift
FROM hourly WINDOW w AS (PARTITION BY session_id ORDER BY hour)"""

DAILY_CAPTURE_VOLUME_SQL = sl.READINGS_CTE_SQL + """
SELECT session_id, CAST(event_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS readings,
  CAST(count(DISTINCT CASE WHEN repeat_id IS NOT NULL
    THEN (repeat_id, target_id, distance_mm, current_uA) END) AS BIGINT) AS batches,
  min(event_time) AS first_time, max(event_time) AS last_time
FROM readings WHERE event_time IS NOT NULL AND session_id IS NOT NULL GROUP BY ALL"""

CAPTURE_QUALITY_REPORT_SQL = _WITH_BATCHES + """,
s AS (
  SELECT session_id, sum(copies) AS raw_rows, sum(copies) - count(*) AS repeated_rows,
    sum(CASE WHEN reason IS NULL THEN 1 ELSE 0 END) AS accepted, sum(CASE WHEN reason = 'header' THEN 1 ELSE 0 END) AS rejected_header,
    sum(CASE WHEN reason = 'missing_label' THEN 1 ELSE 0 END) AS rejected_label,
    sum(CASE WHEN reason = 'missing_value' THEN 1 ELSE 0 END) AS rejected_value,
    sum(CASE WHEN reason = 'non_physical' THEN 1 ELSE 0 END) AS rejected_physical
  FROM log_parsed GROUP BY session_id),
bs AS (SELECT session_id, count(*) AS batches, sum(CASE WHEN n < 25 THEN 1 ELSE 0 END) AS short_batches
       FROM batches GROUP BY session_id)
SELECT s.session_id, CAST(raw_rows AS BIGINT) AS raw_rows,
  CAST(repeated_rows AS BIGINT) AS repeated_rows, CAST(accepted AS BIGINT) AS accepted,
  CAST(rejected_header AS BIGINT) AS rejected_header,
  CAST(rejected_label AS BIGINT) AS rejected_label,
  CAST(rejected_value AS BIGINT) AS rejected_value,
  CAST(rejected_physical AS BIGINT) AS rejected_physical,
  CAST(coalesce(batches, 0) AS BIGINT) AS batches,
  CAST(coalesce(short_batches, 0) AS BIGINT) AS short_batches
FROM s LEFT JOIN bs ON s.session_id IS NOT DISTINCT FROM bs.session_id"""

REPEATED_ROWS_REPORT_SQL = sl.READINGS_CTE_SQL + f"""
SELECT * FROM (
  SELECT {_K}, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
    CAST(sum(copies) - count(*) AS BIGINT) AS repeated
  FROM log_parsed WHERE reason IS NULL AND session_id IS NOT NULL AND repeat_id IS NOT NULL
  GROUP BY {_K}) WHERE repeated > 0"""

EXPANDED_UNCERTAINTY_SQL = _WITH_U + f"""
SELECT {_K}, 1.96 AS k, 1.96 * u_ambient AS U_ambient, 1.96 * u_R AS U_R, 1.96 * u_G AS U_G,
  1.96 * u_B AS U_B, 1.96 * u_total AS U_total, 1.96 * u_sample AS U_sample FROM u"""

CAPTURE_REPEATABILITY_SQL = _WITH_BATCHES + """
SELECT session_id, target_id, distance_mm, current_uA, CAST(count(*) AS BIGINT) AS repeats,
  avg(total_mean) AS mean_total, stddev_samp(total_mean) AS repeat_std,
  avg(u_total) AS mean_u_total, stddev_samp(total_mean) / NULLIF(avg(total_mean), 0) AS repeat_cv
FROM batches GROUP BY session_id, target_id, distance_mm, current_uA"""

CALIBRATION_DRIFT_SQL = f"""
WITH fits AS ({SESSION_POWER_LAW_SQL})
SELECT target_id, current_uA, session_id,
  lag(session_id) OVER w AS previous_session, slope, intercept,
  slope - lag(slope) OVER w AS slope_change, intercept - lag(intercept) OVER w AS intercept_change
FROM fits WHERE slope IS NOT NULL
WINDOW w AS (PARTITION BY target_id, current_uA ORDER BY session_id)"""

OUTLIER_READINGS_SQL = sl.READINGS_CTE_SQL + f""",
keyed AS (SELECT * FROM readings WHERE session_id IS NOT NULL AND repeat_id IS NOT NULL),
st AS (SELECT {_K}, CAST(count(*) AS BIGINT) AS batch_n, avg(total) AS batch_mean,
         stddev_samp(total) AS batch_std FROM keyed GROUP BY {_K}),
z AS (SELECT r.session_id, r.repeat_id, r.target_id, r.distance_mm, r.current_uA, r.sample_index,
        r.total, st.batch_n, st.batch_mean, st.batch_std,
        (r.total - st.batch_mean) / NULLIF(st.batch_std, 0) AS z
      FROM keyed r JOIN st USING ({_K}))
SELECT *, CASE WHEN z > 3 THEN 'high_total' WHEN z < -3 THEN 'low_total' END AS reason
FROM z WHERE z > 3 OR z < -3"""
