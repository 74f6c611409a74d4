"""Jobs over device-side tables: serial frames, waveforms, text dumps, capture
arrays and raw ADC bursts.

``*_SQL`` constants give the same results for DuckDB over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromalog.operators import bursts as bu
from chromalog.plans.log_store import folder_tag
from chromalog.session import materialize, output_path
from chromalog.sources import captures as cp
from chromalog.sources import dumps as dp
from chromalog.sources import frames as fr
from chromalog.sources.tables import read_table

DECODED_COLUMNS = ["frame_id", "device_id", "received_at", "ambient", "R", "G", "B", "total",
                   "reason"]


def set_aside(rows: DataFrame, name: str, folder: str) -> None:
    """Store input that a job cannot use, with the reason, below ``rejected/<name>``."""
    rows.write.mode("overwrite").parquet(output_path(rows.sparkSession, "rejected", name, folder_tag(folder)))


# --- serial reading frames -------------------------------------------------------


def decoded_frames(spark: SparkSession, folder: str) -> DataFrame:
    return fr.decode_reading_frames(read_table(spark, folder, "reading_frames")) \
        .select(*DECODED_COLUMNS)


def decode_reading_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Decode archived replies once, stored apart as good and rejected; rejected ones keep their bytes."""
    raw = read_table(spark, folder, "reading_frames").withColumn("frame", F.col("payload"))
    rejected = F.col("reason").isNotNull()
    rows = fr.decode_reading_frames(raw).select(
        *DECODED_COLUMNS, F.when(rejected, F.col("frame")).alias("frame"), rejected.alias("rejected"))
    path = output_path(spark, "frames", folder_tag(folder))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("rejected").parquet(path))
    return spark.read.schema(rows.schema).parquet(path).select(*DECODED_COLUMNS)


def frame_health_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Daily reject rates of serial frames per device, to spot failing rigs."""
    d = decoded_frames(spark, folder)
    out = d.groupBy("device_id", F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_if(F.col("reason").isNull()).alias("good"),
        F.count_if(F.col("reason") == "bad_length").alias("bad_length"),
        F.count_if(F.col("reason") == "bad_terminator").alias("bad_terminator"),
        F.count_if(F.col("reason") == "non_finite").alias("non_finite"))
    return out.withColumn("reject_share", (F.col("frames") - F.col("good")) / F.col("frames"))


# --- waveforms -------------------------------------------------------------------


def waveform_frame_check(spark: SparkSession, folder: str) -> DataFrame:
    return fr.waveform_check(read_table(spark, folder, "waveform_frames")).select(
        "capture_id", F.col("declared").cast("int"), F.col("bytes").cast("int"), "status")


def decode_waveforms(spark: SparkSession, folder: str) -> DataFrame:
    """Samples of all valid waveform frames; invalid frames are set aside with the reason."""
    frames = read_table(spark, folder, "waveform_frames")
    set_aside(fr.invalid_waveforms(frames), "waveforms", folder)
    return fr.decode_waveforms(frames)


def waveform_stats(spark: SparkSession, folder: str) -> DataFrame:
    return fr.waveform_stats(read_table(spark, folder, "waveform_frames"))


# --- text dumps --------------------------------------------------------------------


def read_adc_dumps(spark: SparkSession, folder: str) -> DataFrame:
    return dp.read_adc_dumps(read_table(spark, folder, "adc_dumps"))


def dump_burst_means(spark: SparkSession, folder: str) -> DataFrame:
    return dp.dump_burst_means(read_table(spark, folder, "adc_dumps"))


# --- capture arrays ------------------------------------------------------------------


def flatten_capture_batches(spark: SparkSession, folder: str) -> DataFrame:
    """One row per reading; captures with missing or unequal arrays are also listed apart."""
    captures = read_table(spark, folder, "capture_batches")
    set_aside(cp.capture_array_issues(captures), "captures", folder)
    return cp.flatten_capture_batches(captures)


def capture_spread(spark: SparkSession, folder: str) -> DataFrame:
    return cp.capture_spread(read_table(spark, folder, "capture_batches"))


def channel_traces(spark: SparkSession, folder: str) -> DataFrame:
    return cp.channel_traces(cp.flatten_capture_batches(read_table(spark, folder, "capture_batches")))


# --- ADC bursts ----------------------------------------------------------------------


def burst_means(spark: SparkSession, folder: str) -> DataFrame:
    return bu.burst_means(read_table(spark, folder, "adc_samples"))


def readings_from_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with all four bursts; those that lack one are listed apart with the bursts they have."""
    means = materialize(burst_means(spark, folder))
    set_aside(bu.readings_missing_bursts(means), "bursts", folder)
    return bu.readings_from_bursts(means)


# --- The same results in SQL (DuckDB). ---------------------------------------------


def _sql_byte(h: str, pos) -> str:
    return f"CAST(('0x' || substring({h}, ({pos}) * 2 + 1, 2)) AS INTEGER)"


def _sql_float(h: str, pos: int) -> str:
    bits = " + ".join(f"CAST({_sql_byte(h, pos + i)} AS BIGINT) * {256 ** i}" for i in range(4))
    e = f"((({bits}) >> 23) & 255)"
    m = f"CAST((({bits}) & 8388607) AS DOUBLE)"
    sign = f"(CASE WHEN (({bits}) >> 31) = 1 THEN -1.0 ELSE 1.0 END)"
    mag = f"(CASE WHEN {e} = 0 THEN {m} * pow(2.0, -149) ELSE (1.0 + {m} / 8388608.0) * pow(2.0, {e} - 127) END)"
    return f"(CASE WHEN {e} <> 255 THEN {sign} * {mag} END)"


_H = "hex(payload)"
_GOOD = f"(octet_length(payload) = 17 AND substring({_H}, 33, 2) = '0A')"
_VALS = {n: _sql_float(_H, 4 * i) for i, n in enumerate(["ambient", "R", "G", "B"])}

DECODE_READING_FRAMES_SQL = f"""
WITH d AS (
  SELECT frame_id, device_id, received_at,
    {', '.join(f'CASE WHEN {_GOOD} THEN {v} END AS {n}' for n, v in _VALS.items())},
    CASE WHEN octet_length(payload) <> 17 THEN 'bad_length'
         WHEN NOT {_GOOD} THEN 'bad_terminator'
         WHEN {' OR '.join(f'({v}) IS NULL' for v in _VALS.values())} THEN 'non_finite'
    END AS reason
  FROM reading_frames)
SELECT frame_id, device_id, received_at, ambient, R, G, B, R + G + B AS total, reason FROM d"""

FRAME_HEALTH_BY_DEVICE_SQL = f"""
WITH f AS ({DECODE_READING_FRAMES_SQL})
SELECT device_id, CAST(received_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS frames,
  CAST(sum(CASE WHEN reason IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS good,
  CAST(sum(CASE WHEN reason = 'bad_length' THEN 1 ELSE 0 END) AS BIGINT) AS bad_length,
  CAST(sum(CASE WHEN reason = 'bad_terminator' THEN 1 ELSE 0 END) AS BIGINT) AS bad_terminator,
  CAST(sum(CASE WHEN reason = 'non_finite' THEN 1 ELSE 0 END) AS BIGINT) AS non_finite,
  (count(*) - sum(CASE WHEN reason IS NULL THEN 1 ELSE 0 END)) / count(*) AS reject_share
FROM f GROUP BY ALL"""

_CHECK = f"""
WITH c AS (
  SELECT capture_id, received_at, payload, {_H} AS h, octet_length(payload) AS bytes,
    CASE WHEN octet_length(payload) >= 2
      THEN {_sql_byte('hex(payload)', 0)} + 256 * {_sql_byte('hex(payload)', 1)} END AS declared
  FROM waveform_frames),
s AS (
  SELECT *, CASE WHEN declared IS NULL OR bytes <> 2 * declared + 3 THEN 'bad_length'
                 WHEN substring(h, bytes * 2 - 1, 2) <> '0A' THEN 'bad_terminator'
                 ELSE 'ok' END AS status
  FROM c)"""

WAVEFORM_FRAME_CHECK_SQL = _CHECK + """
SELECT capture_id, CAST(declared AS INTEGER) AS declared, CAST(bytes AS INTEGER) AS bytes, status
FROM s"""

_SAMPLES = _CHECK + f""",
w AS (
  SELECT capture_id, received_at, CAST(i AS INTEGER) AS sample_index,
    {_sql_byte('h', 'i * 2 + 2')} + 256 * {_sql_byte('h', 'i * 2 + 3')} AS u
  FROM s, range(declared) t(i) WHERE status = 'ok'),
v AS (SELECT capture_id, received_at, sample_index,
        CAST(CASE WHEN u >= 32768 THEN u - 65536 ELSE u END AS INTEGER) AS adc FROM w)"""

DECODE_WAVEFORMS_SQL = _SAMPLES + "\nSELECT capture_id, sample_index, adc FROM v"

WAVEFORM_STATS_SQL = _SAMPLES + """
SELECT capture_id, received_at, CAST(count(*) AS INTEGER) AS n, avg(adc) AS mean_adc,
  stddev_samp(adc) AS std_adc, min(adc) AS min_adc, max(adc) AS max_adc
FROM v GROUP BY capture_id, received_at"""

_LINES = """
WITH l AS (
  SELECT dump_id, board, list_filter(
    list_transform(string_split(text, chr(10)), lambda x: regexp_replace(x, chr(13) || '$', '')),
    lambda x: trim(x, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) <> '') AS lines
  FROM adc_dumps),
p AS (
  SELECT dump_id, board, len(lines) AS total_lines, u.p - 1 AS p,
    TRY_CAST(trim(lines[u.p], chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) AS INTEGER)
      AS adc
  FROM l, unnest(range(1, len(lines) + 1)) u(p))"""

READ_ADC_DUMPS_SQL = _LINES + """
SELECT dump_id, board, CAST(p // 512 AS INTEGER) AS burst, CAST(p % 512 AS INTEGER) AS sample_index,
  adc, p // 512 < total_lines // 512 AS complete FROM p"""

DUMP_BURST_MEANS_SQL = _LINES + """
SELECT dump_id, CAST(p // 512 AS INTEGER) AS burst, board, CAST(count(adc) AS INTEGER) AS n,
  avg(adc) AS mean_adc, stddev_samp(adc) AS std_adc
FROM p WHERE p // 512 < total_lines // 512 GROUP BY ALL"""

_FLAT = """
WITH c AS (
  SELECT *, least(len(ambient), len(R), len(G), len(B)) AS n FROM capture_batches
  WHERE ambient IS NOT NULL AND R IS NOT NULL AND G IS NOT NULL AND B IS NOT NULL),
f AS (
  SELECT capture_id, captured_at AS event_time, session_id, repeat_id, distance_mm, target_id,
    current_uA, CAST(i - 1 AS BIGINT) AS sample_index, ambient[i] AS ambient, R[i] AS R,
    G[i] AS G, B[i] AS B, R[i] + G[i] + B[i] AS total
  FROM c, unnest(range(1, n + 1)) t(i))"""

FLATTEN_CAPTURE_BATCHES_SQL = _FLAT + "\nSELECT * FROM f"

CAPTURE_SPREAD_SQL = _FLAT + """
SELECT capture_id, CAST(count(*) AS BIGINT) AS n, avg(total) AS total_mean,
  coalesce(stddev_pop(total), 0) AS total_std_pop FROM f GROUP BY capture_id"""

CHANNEL_TRACES_SQL = _FLAT + """
SELECT capture_id, 'ambient' AS channel, sample_index, ambient AS value FROM f
UNION ALL SELECT capture_id, 'R', sample_index, R FROM f
UNION ALL SELECT capture_id, 'G', sample_index, G FROM f
UNION ALL SELECT capture_id, 'B', sample_index, B FROM f"""

_BURSTS = """
WITH d AS (SELECT DISTINCT reading_id, phase, sample_index, adc FROM adc_samples),
m AS (SELECT reading_id, phase, CAST(count(*) AS BIGINT) AS n, avg(adc) AS mean_adc
      FROM d GROUP BY reading_id, phase)"""

BURST_MEANS_SQL = _BURSTS + "\nSELECT * FROM m"

READINGS_FROM_BURSTS_SQL = _BURSTS + """,
pv AS (
  SELECT reading_id,
    max(CASE WHEN phase = 'OFF' THEN mean_adc END) AS off, max(CASE WHEN phase = 'R' THEN mean_adc END) AS r,
    max(CASE WHEN phase = 'G' THEN mean_adc END) AS g, max(CASE WHEN phase = 'B' THEN mean_adc END) AS b,
    least(max(CASE WHEN phase = 'OFF' THEN n END), max(CASE WHEN phase = 'R' THEN n END),
          max(CASE WHEN phase = 'G' THEN n END), max(CASE WHEN phase = 'B' THEN n END)) AS n_min
  FROM m GROUP BY reading_id)
SELECT reading_id, off AS ambient, r - off AS R, g - off AS G, b - off AS B,
  (r - off) + (g - off) + (b - off) AS total, n_min
FROM pv WHERE off IS NOT NULL AND r IS NOT NULL AND g IS NOT NULL AND b IS NOT NULL"""
