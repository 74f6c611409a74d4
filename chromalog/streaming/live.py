"""Structured Streaming over live bench readings.

* :func:`ingest_live` appends arriving readings to a table once each.  Each
  micro-batch drops copies within itself and anti-joins the table's partition
  of the same event day, so a copy delivered hours later, or a micro-batch
  replayed after a restart, adds nothing.  No unbounded state is kept.
* :func:`measurement_emissions` keeps the distinct readings of open measurements in
  state (``applyInPandasWithState``) and emits a summary as soon as the full count
  arrived, again when late readings change it, and on an event-time time-out for
  measurements that never complete.  A call into Python costs much more than the
  summary of one measurement, so each call handles a part of all measurements.
  Readings leave the state when their measurement times out.
* :func:`write_corrections` follows the ingested table and summarises a measurement
  again when readings of it land after its state is gone.
* Sinks write each micro-batch under its batch id with overwrite, so a replayed
  batch replaces its own output; the final table keeps the latest emission per
  measurement.
"""

from __future__ import annotations

import posixpath
from datetime import datetime, timedelta
from io import BytesIO

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from chromalog.operators.live import STATS_COLUMNS, measurement_stats
from chromalog.sources.tables import if_there, stream_table

KEY = ["measurement_id", "sample_index"]
LIVE_COLUMNS = ["device_id", "measurement_id", "sample_index", "event_time", "arrival_time",
                "current_uA", "ambient", "R", "G", "B"]
FULL_COUNT = 25
#: Readings of one day that a task writes in a micro-batch, on average.
ROWS_PER_FILE = 500_000
#: How far readings may be behind the newest one and still reach their measurement's state, and
#: how long a measurement that isn't complete waits for more.
LATENESS, TIMEOUT = timedelta(hours=3), timedelta(minutes=10)
#: Parts that measurements are dealt to; the readings of a part are summarised together.
#: A running stream's checkpoint depends on it.
PARTS = 1_024
CHANNELS = ["ambient", "R", "G", "B"]

STATS_SCHEMA = ("measurement_id bigint, device_id string, first_event_time timestamp, n bigint, "
                "current_uA double, ambient_mean double, R_mean double, G_mean double, "
                "B_mean double, total_mean double, ambient_std double, R_std double, "
                "G_std double, B_std double, u_ambient double, u_R double, u_G double, "
                "u_B double, u_total double, status string")
#: Readings of a part's open measurements as a Feather file, with how many of each measurement's were last summarised.
STATE_SCHEMA = "readings binary"


def live_source(spark: SparkSession, folder: str, name: str = "live_readings",
                files_per_trigger: int | None = None) -> DataFrame:
    """Stream the live-readings table of ``folder`` as its files land."""
    return stream_table(spark, folder, name, files_per_trigger).select(*LIVE_COLUMNS)


def _table(spark: SparkSession, path: str) -> DataFrame | None:
    return if_there(lambda: spark.read.parquet(path))


# --- ingest ----------------------------------------------------------------------


def _append_new_readings(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates(KEY).withColumn("day", F.to_date("event_time"))
        sizes = batch.groupBy(F.to_date("event_time").alias("day")).agg(F.count(F.lit(1)).alias("n")).collect()
        existing = _table(spark, table)
        if existing is not None:
            # Only the day partitions this micro-batch touches are read: the list
            # holds one value per distinct event day in the batch, so the scan of
            # the table prunes to them instead of growing with everything ingested.
            days = [r.day for r in sizes if r.day is not None]
            seen = existing.filter(F.col("day").isin(days)).select("day", *KEY)
            rows = rows.join(seen, ["day", *KEY], "left_anti")
        # Each day is written by one task, or a few if it is large, and not by every task.
        parts = 1 + max((r.n for r in sizes), default=0) // ROWS_PER_FILE
        rows = rows.repartition("day", F.pmod(F.xxhash64(*KEY), F.lit(parts)))
        rows.write.mode("append").partitionBy("day").parquet(table)
    return write


def ingest_live(source: DataFrame, table: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Append each live reading to ``table`` once, however late a copy arrives."""
    writer = (source.writeStream.foreachBatch(_append_new_readings(table))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*LIVE_COLUMNS)


# --- per-measurement summaries -----------------------------------------------------


def _summaries(readings: pd.DataFrame) -> pd.DataFrame:
    """One row for each measurement of distinct readings."""
    by = readings.groupby("measurement_id")
    n = by.size()
    out = {"n": n, "current_uA": by["current_uA"].max(),
           "first_event_time": pd.to_datetime(by["event_us"].min(), unit="us"),
           "device_id": readings.sort_values("device_id").groupby("measurement_id")["device_id"].first()}
    for c in CHANNELS:
        out[f"{c}_mean"] = by[c].mean()
        out[f"{c}_std"] = by[c].std().where(n > 1, 0.0)
        out[f"u_{c}"] = out[f"{c}_std"] / np.sqrt(n)
    out["total_mean"] = out["R_mean"] + out["G_mean"] + out["B_mean"]
    out["u_total"] = np.sqrt(out["u_R"] ** 2 + out["u_G"] ** 2 + out["u_B"] ** 2)
    stats = pd.DataFrame(out)
    stats["status"] = np.where(stats["total_mean"] <= 0, "invalid", "ok")
    return stats.reset_index()[STATS_COLUMNS]


def _epoch_micros(times: pd.Series) -> pd.Series:
    """Microseconds since the epoch of (UTC) timestamps."""
    times = pd.to_datetime(times)
    if times.dt.tz is not None:
        times = times.dt.tz_convert("UTC").dt.tz_localize(None)
    return times.astype("datetime64[us]").astype("int64")


def _arrived(readings: pd.DataFrame) -> pd.DataFrame:
    """New readings as the state keeps them."""
    kept = readings[["device_id", *KEY, *CHANNELS]].drop_duplicates(KEY)
    return kept.assign(event_us=_epoch_micros(readings["event_time"]), current_uA=readings["current_uA"].astype(float), emitted_n=0)


def _updater(full_count: int, timeout_ms: int):
    def update(key, pdfs, state):
        new = [] if state.hasTimedOut else [_arrived(p) for p in pdfs if len(p)]
        kept = [pd.read_feather(BytesIO(state.get[0]))] if state.exists else []
        # The first copy of a reading counts, so those in state come first.
        rows = pd.concat([*kept, *new], ignore_index=True).drop_duplicates(KEY)
        by = rows.groupby("measurement_id")
        n, emitted = by["event_us"].transform("size"), by["emitted_n"].transform("max")
        # A measurement times out once the watermark has passed its latest reading by ``timeout_ms``.
        deadline, now = by["event_us"].transform("max") // 1000 + timeout_ms, state.getCurrentWatermarkMs()
        over = (deadline < now) & ~rows["measurement_id"].isin({m for p in new for m in p["measurement_id"]})
        emit = (n != emitted) & ((n >= full_count) | (emitted > 0) | over)
        rows["emitted_n"] = emitted.where(~emit, n)
        if over.all():
            state.remove()
        else:
            file = BytesIO()
            rows[~over].reset_index(drop=True).to_feather(file, compression="zstd")
            state.update((file.getvalue(),))
            state.setTimeoutTimestamp(int(max(deadline[~over].min(), now + 1)))
        if emit.any():
            yield _summaries(rows[emit])
    return update


def measurement_emissions(source: DataFrame, lateness: timedelta = LATENESS, timeout: timedelta = TIMEOUT,
                          full_count: int = FULL_COUNT) -> DataFrame:
    """Streaming summaries of live measurements (update mode; see module doc)."""
    part = F.pmod(F.xxhash64("measurement_id"), F.lit(PARTS))
    keyed = source.drop("arrival_time").withColumn("part", part).withWatermark("event_time", f"{int(lateness.total_seconds())} seconds")
    return keyed.groupBy("part").applyInPandasWithState(
        _updater(full_count, int(timeout.total_seconds() * 1000)), STATS_SCHEMA, STATE_SCHEMA, "update",
        GroupStateTimeout.EventTimeTimeout)


def _write_batch(path: str, transform=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        (out.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .parquet(posixpath.join(path, f"batch_id={batch_id}")))
    return write


def write_emissions(emissions: DataFrame, path: str, checkpoint: str, transform=None,
                    available_now: bool = True) -> StreamingQuery:
    writer = (emissions.writeStream.outputMode("update")
              .foreachBatch(_write_batch(path, transform))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_emissions(spark: SparkSession, path: str, key: str = "measurement_id") -> DataFrame:
    """The row per measurement that covers most readings, the last of those."""
    df = spark.read.parquet(path)
    w = Window.partitionBy(key).orderBy(F.desc("n"), F.desc("batch_id"))
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "batch_id")


def _write_summaries(stored: DataFrame, touched: DataFrame, path: str, name: int, transform=None) -> None:
    """Summaries of the touched measurements from all their stored readings, under a batch id of their own.

    ``touched`` has measurement_id and day. The readings of a measurement are taken within
    minutes, so only those days and their neighbours are read.
    """
    days = {d.day + timedelta(days=k) for d in touched.select("day").distinct().collect() if d.day for k in (-1, 0, 1)}
    if days:
        rows = stored.filter(F.col("day").isin(sorted(days))).join(touched.select("measurement_id").distinct(), "measurement_id", "left_semi")
        stats = measurement_stats(rows.select(*LIVE_COLUMNS))
        out = transform(stats) if transform else stats
        out.withColumn("batch_id", F.lit(name)).write.mode("overwrite").parquet(posixpath.join(path, f"batch_id={name}"))


def _newest(stored: DataFrame) -> datetime:
    """Latest event time of the ingested readings, which only the last day is read for."""
    last = stored.agg(F.max("day")).first()[0]
    return stored.filter(F.col("day") == last).agg(F.max("event_time")).first()[0]


def write_corrections(spark: SparkSession, table: str, path: str, checkpoint: str, transform=None,
                      available_now: bool = True) -> StreamingQuery:
    """Follow the ingested table and summarise measurements again when readings land too late.

    :func:`measurement_emissions` drops readings that are more than LATENESS behind the newest,
    since their state is gone. The ingested table still has the others of their measurement, so
    those measurements alone are summarised from it, without a pass over the rest.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = batch.sparkSession.read.parquet(table)
        late = batch.filter(F.col("event_time") < F.lit(_newest(stored)) - F.lit(LATENESS))
        _write_summaries(stored, late.select("measurement_id", "day"), path, -2 - batch_id, transform)

    landed = spark.readStream.schema(spark.read.parquet(table).schema).parquet(table)
    writer = landed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def drain_open(spark: SparkSession, table: str, path: str, transform=None) -> None:
    """Summaries of the measurements that still wait when a bounded run ends.

    When the input stops, the watermark stops too, so the last measurements wait for a time-out
    that no later reading will trigger. They are summarised from the ingested table under batch
    id -1; where the stream has a summary with as many readings, that one stays.
    """
    stored = spark.read.parquet(table)
    waiting = stored.filter(F.col("event_time") >= F.lit(_newest(stored)) - F.lit(LATENESS + TIMEOUT))
    _write_summaries(stored, waiting.select("measurement_id", "day"), path, -1, transform)
