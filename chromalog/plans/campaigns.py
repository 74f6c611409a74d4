"""Jobs around a measurement campaign: choose the LED current, check the stated uncertainties and
the bench devices, and publish the data.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromalog.operators import live as lv
from chromalog.operators import quality as ql
from chromalog.operators import uncertainty as un
from chromalog.operators.batches import BATCH_TABLE_SQL_CTE
from chromalog.operators.quantiles import exact_quantiles
from chromalog.plans.live import STATS_CTE_SQL, live_readings
from chromalog.plans.log_store import batches, folder_tag, log_state, parsed_log, readings
from chromalog.plans.measurements import CALIBRATE_POWER_LAW_SQL, calibrate_power_law
from chromalog.schema import BATCH_KEY, CONDITION, MEASURED, SATURATION_COUNT
from chromalog.session import materialize, output_path
from chromalog.sources.sensor_log import READINGS_CTE_SQL
from chromalog.sources.tables import read_table
from chromalog.sources.versions import new_folder, put_in_service

COLUMN_NOTES = [
    ("session_id", "", "capture session"), ("repeat_id", "", "repeat of the condition within the session"),
    ("target_id", "", "colour of the target"), ("distance_mm", "mm", "true distance"), ("current_uA", "uA", "nominal LED current"),
    ("first_captured", "UTC", "time of the earliest reading"), ("n", "", "readings, doubtful ones included"),
    *[(f"{c}_mean", "ADC counts", f"mean {c} response") for c in (*MEASURED, "total")],
    *[(f"U_{c}", "ADC counts", f"expanded uncertainty of {c}_mean, coverage factor {ql.COVERAGE_95} (95 %)") for c in (*MEASURED, "total")],
    ("saturated", "", "readings with a channel at the top of the ADC range"),
    ("outliers", "", "readings whose total is over 3 sample standard deviations from the batch's mean"),
]


def publish_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Every batch with its 95% uncertainty, as a new version of the published dataset.

    The version also holds the readings behind the batches, each outlying or saturated reading
    with its reasons, the rejected log rows counted by reason, and a description of the columns.
    Doubtful readings stay in every mean and count.
    """
    stored = batches(spark, folder)
    known = readings(spark, folder).filter(" AND ".join(f"{k} IS NOT NULL" for k in BATCH_KEY))
    spread = known.groupBy(*BATCH_KEY).agg(F.avg("total").alias("mean"), F.stddev_samp("total").alias("std"), F.min("event_time").alias("first_captured"))
    # A batch of equal totals has no spread, and so no outliers.
    off = F.try_divide(F.col("total") - F.col("mean"), F.col("std"))
    reasons = F.array_compact(F.array(F.when(off > 3, "high_total").when(off < -3, "low_total"), F.when(ql.clipped(), "saturated")))
    doubtful = materialize(known.join(spread, BATCH_KEY).withColumn("reasons", reasons).filter(F.size("reasons") > 0).select(*known.columns, "reasons"))
    saturated = F.array_contains("reasons", "saturated")
    counts = doubtful.groupBy(*BATCH_KEY).agg(F.count_if(saturated).alias("saturated"), F.count_if(F.size("reasons") > F.when(saturated, 1).otherwise(0)).alias("outliers"))
    parts = ["ambient", "R", "G", "B", "total"]
    dataset = stored.join(spread, BATCH_KEY, "left").join(counts, BATCH_KEY, "left").fillna(0, ["saturated", "outliers"]).select(
        *BATCH_KEY, "first_captured", "n", *[f"{c}_mean" for c in parts],
        *[(ql.COVERAGE_95 * F.col(f"u_{c}")).alias(f"U_{c}") for c in parts], "saturated", "outliers")
    version = new_folder(output_path(spark, "dataset", folder_tag(folder)))
    tables = {
        "batches": dataset, "readings": known.join(stored.select(*BATCH_KEY), BATCH_KEY, "left_semi"), "doubtful_readings": doubtful,
        "rejected_rows": parsed_log(spark, folder).filter("NOT accepted").groupBy("reason").agg(F.count(F.lit(1)).alias("rows")),
        "columns": spark.createDataFrame(COLUMN_NOTES, "name string, unit string, meaning string").coalesce(1),
    }
    for name, rows in tables.items():
        rows.write.parquet(posixpath.join(version, name))
    put_in_service(spark, version, log_state(spark, folder))
    return spark.read.schema(dataset.schema).parquet(posixpath.join(version, "batches"))


def uncertainty_coverage(spark: SparkSession, folder: str, k: float = ql.COVERAGE_95) -> DataFrame:
    """Per condition, how often a batch agrees with the other sessions within its expanded uncertainty.

    A share well below 0.95 means that the stated uncertainties are too small.
    """
    stored = batches(spark, folder).select(*BATCH_KEY, "total_mean", "u_total")
    own = stored.groupBy(*CONDITION, "session_id").agg(F.sum("total_mean").alias("s"), F.count(F.lit(1)).alias("m"))
    every = own.groupBy(*CONDITION).agg(F.sum("s").alias("all_s"), F.sum("m").alias("all_m"), F.count(F.lit(1)).alias("sessions")).filter("sessions > 1")
    rows = stored.join(own, [*CONDITION, "session_id"]).join(every, CONDITION)
    difference = F.abs(F.col("total_mean") - (F.col("all_s") - F.col("s")) / (F.col("all_m") - F.col("m")))
    covered = difference <= F.greatest(k * F.col("u_total"), 1e-9 * F.col("total_mean"))
    return rows.groupBy(*CONDITION, "sessions").agg(F.count(F.lit(1)).alias("batches"), F.count_if(covered).alias("covered")).withColumn(
        "share", F.col("covered") / F.col("batches"))


def choose_drive_current(spark: SparkSession, folder: str) -> DataFrame:
    """For each colour and distance the LED current with the lowest median uncertainty that never saturates."""
    uncertain = un.sample_uncertainty(batches(spark, folder))
    median = exact_quantiles(uncertain, "u_sample", [0.5], CONDITION, ["u_sample"])
    clipped = ql.saturation_report(readings(spark, folder)).select(*CONDITION, (F.col("saturated") > 0).alias("clips"))
    target = ["target_id", "distance_mm"]
    usable = F.when(~F.col("clips") & F.col("u_sample").isNotNull(), F.struct("u_sample", "current_uA", "n"))
    best = median.join(clipped, CONDITION).groupBy(*target).agg(
        F.min(usable).alias("best"), F.count(F.lit(1)).alias("currents"), F.count_if("clips").alias("saturating"))
    return best.select(*target, "best.current_uA", "best.u_sample", F.coalesce("best.n", F.lit(0)).cast("bigint").alias("batches"), "currents", "saturating")


def verify_bench_devices(spark: SparkSession, folder: str, k: float = ql.COVERAGE_95) -> DataFrame:
    """Gain of every bench device against the log's calibration, from measurements of known colour and distance.

    The gain is above 1 if the device reads high. Its bounds hold the true gain in 95% of cases.
    """
    stats = lv.measurement_stats(live_readings(spark, folder)).select("measurement_id", "device_id", "current_uA", "total_mean", "status")
    noted = read_table(spark, folder, "live_labels").filter("target_id IS NOT NULL AND distance_mm BETWEEN 20 AND 200").select("measurement_id", "target_id", "distance_mm")
    lines = calibrate_power_law(spark, folder).filter("slope IS NOT NULL").select("target_id", "current_uA", "slope", "intercept")
    rows = stats.join(noted, "measurement_id", "left").join(lines, ["target_id", "current_uA"], "left")
    expected = F.col("slope") * F.ln("distance_mm") + F.col("intercept")
    deviation = F.when(F.col("status") == "ok", F.ln("total_mean") - expected)
    out = rows.withColumn("deviation", deviation).groupBy("device_id").agg(
        F.count("deviation").alias("measurements"), F.avg("deviation").alias("mean"), F.stddev_samp("deviation").alias("s"))
    half = k * F.col("s") / F.sqrt("measurements")
    return out.select("device_id", "measurements", F.exp("mean").alias("gain"), F.exp(F.col("mean") - half).alias("gain_low"), F.exp(F.col("mean") + half).alias("gain_high"))


# --- The same results in SQL (DuckDB over the raw tables). ------------------------

_K = ", ".join(BATCH_KEY)
_BATCHES = f"{READINGS_CTE_SQL},\n{BATCH_TABLE_SQL_CTE.strip()}"
_CLIPPED = " OR ".join(f"ambient + {c} >= {SATURATION_COUNT}" for c in "RGB")

PUBLISH_DATASET_SQL = f"""{_BATCHES},
flagged AS (
  SELECT {_K}, event_time, {_CLIPPED} AS clipped,
    abs(total - avg(total) OVER w) > 3 * stddev_samp(total) OVER w AND max(total) OVER w > min(total) OVER w AS outlier
  FROM readings WINDOW w AS (PARTITION BY {_K})),
counts AS (
  SELECT {_K}, min(event_time) AS first_captured, count(*) FILTER (clipped) AS saturated, count(*) FILTER (outlier) AS outliers FROM flagged GROUP BY {_K})
SELECT {_K}, first_captured, n, ambient_mean, R_mean, G_mean, B_mean, total_mean, {', '.join(f'1.96 * u_{c} AS U_{c}' for c in (*MEASURED, 'total'))},
  saturated, outliers
FROM batches JOIN counts USING ({_K})"""

UNCERTAINTY_COVERAGE_SQL = f"""{_BATCHES},
others AS (
  SELECT a.session_id, a.repeat_id, target_id, distance_mm, current_uA, any_value(a.total_mean) AS total_mean, any_value(a.u_total) AS u_total, avg(b.total_mean) AS reference
  FROM batches a JOIN batches b USING (target_id, distance_mm, current_uA) WHERE a.session_id <> b.session_id GROUP BY ALL)
SELECT target_id, distance_mm, current_uA, count(DISTINCT session_id) AS sessions, count(*) AS batches,
  count(*) FILTER (abs(total_mean - reference) <= greatest(1.96 * u_total, 1e-9 * total_mean)) AS covered,
  count(*) FILTER (abs(total_mean - reference) <= greatest(1.96 * u_total, 1e-9 * total_mean)) / count(*) AS share
FROM others GROUP BY ALL"""

CHOOSE_DRIVE_CURRENT_SQL = f"""{_BATCHES},
medians AS (SELECT target_id, distance_mm, current_uA, median({un.sql_u_sample()}) AS u, count(*) AS n FROM batches GROUP BY ALL),
clips AS (SELECT target_id, distance_mm, current_uA, bool_or({_CLIPPED}) AS clips FROM readings GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY target_id, distance_mm ORDER BY clips, u, current_uA) AS place FROM medians JOIN clips USING (target_id, distance_mm, current_uA))
SELECT target_id, distance_mm, max(current_uA) FILTER (place = 1 AND NOT clips) AS current_uA, max(u) FILTER (place = 1 AND NOT clips) AS u_sample,
  coalesce(max(n) FILTER (place = 1 AND NOT clips), 0) AS batches, count(*) AS currents, count(*) FILTER (clips) AS saturating
FROM ranked GROUP BY ALL"""

VERIFY_BENCH_DEVICES_SQL = f"""{STATS_CTE_SQL},
lines AS ({CALIBRATE_POWER_LAW_SQL}),
deviations AS (
  SELECT device_id, CASE WHEN status = 'ok' AND distance_mm BETWEEN 20 AND 200 THEN ln(total_mean) - (slope * ln(distance_mm) + intercept) END AS d
  FROM stats LEFT JOIN live_labels USING (measurement_id) LEFT JOIN lines USING (target_id, current_uA))
SELECT device_id, count(d) AS measurements, exp(avg(d)) AS gain, exp(avg(d) - 1.96 * stddev_samp(d) / sqrt(count(d))) AS gain_low,
  exp(avg(d) + 1.96 * stddev_samp(d) / sqrt(count(d))) AS gain_high
FROM deviations GROUP BY device_id"""
