"""Batch jobs over live bench readings: per-measurement summaries and delivery.

The streaming jobs in :mod:`chromalog.streaming.live` end in the same tables;
these batch versions state them over everything delivered so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chromalog.operators import live as lv
from chromalog.sources.tables import read_table


def live_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "live_readings")


def measurement_stats(spark: SparkSession, folder: str) -> DataFrame:
    return lv.measurement_stats(live_readings(spark, folder))


def live_sample_uncertainty(spark: SparkSession, folder: str) -> DataFrame:
    return lv.live_sample_uncertainty(measurement_stats(spark, folder))


def measurement_report(spark: SparkSession, folder: str) -> DataFrame:
    return lv.measurement_report(measurement_stats(spark, folder))


def live_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return lv.delivery_report(live_readings(spark, folder))


def live_device_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return lv.device_hourly(measurement_stats(spark, folder))


# --- The same results in SQL (DuckDB over live_readings). -------------------------

_MEASURED = ["ambient", "R", "G", "B"]

STATS_CTE_SQL = f"""
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY measurement_id, sample_index) AS k
                 FROM live_readings) WHERE k = 1),
a AS (
  SELECT measurement_id, min(device_id) AS device_id, min(event_time) AS first_event_time,
    CAST(count(*) AS BIGINT) AS n, max(current_uA) AS current_uA,
    {', '.join(f'avg({c}) AS {c}_mean' for c in _MEASURED)},
    {', '.join(f'coalesce(stddev_samp({c}), 0) AS {c}_std' for c in _MEASURED)}
  FROM d GROUP BY measurement_id),
st AS (
  SELECT *, R_mean + G_mean + B_mean AS total_mean,
    {', '.join(f'{c}_std / sqrt(n) AS u_{c}' for c in _MEASURED)}
  FROM a),
stats AS (
  SELECT measurement_id, device_id, first_event_time, n, current_uA,
    {', '.join(f'{c}_mean' for c in _MEASURED)}, total_mean,
    {', '.join(f'{c}_std' for c in _MEASURED)}, {', '.join(f'u_{c}' for c in _MEASURED)},
    sqrt(u_R * u_R + u_G * u_G + u_B * u_B) AS u_total,
    CASE WHEN total_mean <= 0 THEN 'invalid' ELSE 'ok' END AS status
  FROM st)"""

MEASUREMENT_STATS_SQL = STATS_CTE_SQL + "\nSELECT * FROM stats"

_REL = lambda u, x: f"({u} / NULLIF({x} + 1e-9, 0))"
_PAIRS = [("R", "G"), ("R", "B"), ("G", "B")]
LIVE_SAMPLE_UNCERTAINTY_SQL = STATS_CTE_SQL + f"""
SELECT measurement_id, sqrt(power({_REL('u_total', 'total_mean')}, 2) + {' + '.join(
    f"power({_REL(f'u_{x}', f'{x}_mean')}, 2) + power({_REL(f'u_{y}', f'{y}_mean')}, 2)"
    for x, y in _PAIRS)}) AS u_sample
FROM stats"""

MEASUREMENT_REPORT_SQL = STATS_CTE_SQL + """
SELECT measurement_id, device_id, ambient_mean, u_ambient, R_mean, u_R, G_mean, u_G, B_mean, u_B,
  total_mean, u_total, 'total: ' || printf('%.3f', total_mean) || ' ± ' || printf('%.3f', u_total)
    AS text
FROM stats"""

LIVE_DELIVERY_REPORT_SQL = """
SELECT measurement_id, min(device_id) AS device_id, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT sample_index) AS BIGINT) AS distinct_readings,
  CAST(count(*) - count(DISTINCT sample_index) AS BIGINT) AS duplicates,
  max(sample_index) AS max_index,
  CAST(count(DISTINCT CASE WHEN (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 > 60
    THEN sample_index END) AS BIGINT) AS late,
  max((epoch_us(arrival_time) - epoch_us(event_time)) / 1e6) AS max_delay_s
FROM live_readings GROUP BY measurement_id"""

LIVE_DEVICE_HOURLY_SQL = STATS_CTE_SQL + """
SELECT device_id, date_trunc('hour', first_event_time) AS hour,
  CAST(count(*) AS BIGINT) AS measurements, CAST(sum(n) AS BIGINT) AS readings,
  avg(total_mean) AS mean_total
FROM stats GROUP BY ALL"""

DISTINCT_LIVE_READINGS_SQL = """
SELECT device_id, measurement_id, sample_index, event_time, arrival_time, current_uA, ambient,
  R, G, B
FROM (SELECT *, row_number() OVER (PARTITION BY measurement_id, sample_index) AS k
      FROM live_readings) WHERE k = 1"""
