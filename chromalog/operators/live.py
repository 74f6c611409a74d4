"""Live bench measurements: per-measurement summaries, delivery and reports.

These operators are shared by the batch jobs and the streaming jobs: a stream
ends in exactly the table these functions compute over all delivered rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chromalog.functions.numeric import rss
from chromalog.operators.uncertainty import live_sample_uncertainty_column
from chromalog.schema import CHANNELS, MEASURED

LATE_SECONDS = 60

STATS_COLUMNS = (["measurement_id", "device_id", "first_event_time", "n", "current_uA"]
                 + [f"{c}_mean" for c in MEASURED] + ["total_mean"]
                 + [f"{c}_std" for c in MEASURED] + [f"u_{c}" for c in MEASURED]
                 + ["u_total", "status"])

REPORT_COLUMNS = ["ambient_mean", "u_ambient", "R_mean", "u_R", "G_mean", "u_G", "B_mean", "u_B", "total_mean", "u_total"]


def distinct_readings(live: DataFrame) -> DataFrame:
    """One row per (measurement, sample): a reading delivered twice counts once."""
    return live.dropDuplicates(["measurement_id", "sample_index"])


def measurement_aggregates() -> list:
    """Aggregates of one measurement's distinct readings (mergeable, so usable in streams)."""
    return ([F.min("device_id").alias("device_id"),
             F.min("event_time").alias("first_event_time"),
             F.count(F.lit(1)).alias("n"),
             F.max("current_uA").alias("current_uA")]
            + [F.avg(c).alias(f"{c}_mean") for c in MEASURED]
            + [F.coalesce(F.stddev_samp(c), F.lit(0.0)).alias(f"{c}_std") for c in MEASURED])


def finish_stats(agg: DataFrame) -> DataFrame:
    """Totals, standard uncertainties and status from the per-measurement aggregates."""
    out = agg.withColumn("total_mean", sum(F.col(f"{c}_mean") for c in CHANNELS))
    out = out.withColumns({f"u_{c}": F.col(f"{c}_std") / F.sqrt(F.col("n")) for c in MEASURED})
    out = out.withColumn("u_total", rss(*[f"u_{c}" for c in CHANNELS]))
    out = out.withColumn("status", F.when(F.col("total_mean") <= 0, "invalid").otherwise("ok"))
    return out.select(*STATS_COLUMNS)


def measurement_stats(live: DataFrame) -> DataFrame:
    """Means, sample spreads and standard uncertainties per live measurement."""
    agg = distinct_readings(live).groupBy("measurement_id").agg(*measurement_aggregates())
    return finish_stats(agg)


def live_sample_uncertainty(stats: DataFrame) -> DataFrame:
    """Short live form of the combined uncertainty per measurement."""
    return stats.select("measurement_id", live_sample_uncertainty_column().alias("u_sample"))


def report_text() -> Column:
    """The total with its uncertainty, as a line to read."""
    return F.concat(F.lit("total: "), F.format_string("%.3f ± %.3f", F.col("total_mean"), F.col("u_total")))


def measurement_report(stats: DataFrame) -> DataFrame:
    """Value and uncertainty for ambient, each channel and the total, plus a text line."""
    return stats.select("measurement_id", "device_id", *REPORT_COLUMNS, report_text().alias("text"))


def delivery_report(live: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per measurement: rows delivered, distinct readings, duplicates, late ones, delay."""
    delay = (F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(1e6)
    late_index = F.when(delay > F.lit(float(late_seconds)), F.col("sample_index"))
    out = live.groupBy("measurement_id").agg(
        F.min("device_id").alias("device_id"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("sample_index").alias("distinct_readings"),
        F.max("sample_index").alias("max_index"),
        F.count_distinct(late_index).alias("late"),
        F.max(delay).alias("max_delay_s"))
    return out.select("measurement_id", "device_id", "rows", "distinct_readings",
                      (F.col("rows") - F.col("distinct_readings")).alias("duplicates"),
                      "max_index", "late", "max_delay_s")


def device_hourly(stats: DataFrame) -> DataFrame:
    """Completed measurements, readings and mean signal per device and event-time hour."""
    hour = F.date_trunc("hour", "first_event_time")
    return stats.groupBy("device_id", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("measurements"),
        F.sum("n").cast("bigint").alias("readings"),
        F.avg("total_mean").alias("mean_total"))
