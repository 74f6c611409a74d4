"""Streams end in the batch result: split measurements, late copies, restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chromalog.operators import live as lv
from chromalog.plans import streams
from chromalog.streaming import frames as sf
from chromalog.streaming import live as sl
from chromalog.sources import frames as fr
from tests.compare import assert_same_rows

SCHEMA = ("device_id string, measurement_id bigint, event_time timestamp, "
          "arrival_time timestamp, sample_index bigint, current_uA double, ambient double, "
          "R double, G double, B double")


def _rows():
    # Made-up bench readings: measurement 1 has 25 readings, 2 has 10, 3 misses some;
    # measurement 4, five hours later, moves event time on so the others time out.
    t0 = dt.datetime(2026, 3, 1, 12, 0, 0)
    rows = []
    for mid, count, dev, minutes in [(1, 25, "bench-01", 5), (2, 10, "bench-02", 10),
                                     (3, 7, "bench-01", 15), (4, 25, "bench-03", 300)]:
        for i in range(count):
            ev = t0 + dt.timedelta(minutes=minutes, seconds=i)
            current = None if (mid, i) == (1, 3) else 8000.0
            rows.append((dev, mid, ev, ev + dt.timedelta(seconds=1), i, current,
                         100.0 + i, 300.0 + 2 * i, 200.0 - i, 50.0 + (i % 3)))
    return rows


def _land(spark, rows, folder, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{folder}/live_readings.parquet")


def test_each_day_of_live_readings_is_one_file_for_a_load(spark, tmp_path):
    # Made-up readings of three days, dealt to several tasks.
    rows = [("bench-01", m, t, t, i, 8000.0, 1.0, 2.0, 3.0, 4.0)
            for m in range(30) for i in range(5) for t in [dt.datetime(2026, 3, 1 + m % 3, 12, m, i)]]
    landing, table = str(tmp_path / "landing"), str(tmp_path / "ingested")
    _land(spark, rows, landing, "a")
    sl.ingest_live(sl.live_source(spark, landing), table, str(tmp_path / "cp")).awaitTermination()
    stored = spark.read.parquet(table)
    assert stored.count() == len(rows)
    assert len(stored.inputFiles()) == 3


def test_live_stream_matches_batch_across_files_and_restart(spark, tmp_path):
    rows = _rows()
    first, second = rows[:20], rows[20:]
    late_copy = [rows[5]]                      # a copy of an early reading delivered late
    landing = str(tmp_path / "landing")
    _land(spark, first, landing, "a")
    sink, cp = str(tmp_path / "stats"), str(tmp_path / "cp")
    table, cp2 = str(tmp_path / "ingested"), str(tmp_path / "cp2")

    def run():
        src = sl.live_source(spark, landing)
        sl.write_emissions(sl.measurement_emissions(src), sink, cp).awaitTermination()
        sl.ingest_live(sl.live_source(spark, landing), table, cp2).awaitTermination()

    run()
    _land(spark, second + late_copy, landing, "b")
    run()                                      # restart: only the new file is read
    run()                                      # nothing new: nothing changes
    got = sl.latest_emissions(spark, sink).select(*lv.STATS_COLUMNS)
    want = lv.measurement_stats(spark.createDataFrame(rows, SCHEMA))
    assert_same_rows(got.toPandas(), want.toPandas(), rel=1e-9)
    ingested = sl.read_ingested(spark, table)
    assert ingested.count() == len(rows)
    assert ingested.select("measurement_id", "sample_index").distinct().count() == len(rows)


def test_frame_stream_matches_batch(spark, tmp_path):
    good = bytes.fromhex("0000c8420000c843000048430000c0bf0a")
    now = dt.datetime(2026, 3, 1)
    rows = [(i, "rig-01", now, good if i % 3 else good[:9]) for i in range(12)]
    schema = "frame_id bigint, device_id string, received_at timestamp, payload binary"
    landing = str(tmp_path / "frames")
    df = spark.createDataFrame(rows, schema)
    df.filter("frame_id < 6").coalesce(1).write.parquet(f"{landing}/reading_frames.parquet")
    readings, rejects, cp = (str(tmp_path / x) for x in ("good", "bad", "cp"))
    sf.decode_frames_stream(sf.frame_source(spark, landing), readings, rejects, cp).awaitTermination()
    df.filter("frame_id >= 6").coalesce(1).write.mode("append").parquet(
        f"{landing}/reading_frames.parquet")
    sf.decode_frames_stream(sf.frame_source(spark, landing), readings, rejects, cp).awaitTermination()
    got = sf.read_decoded(spark, readings, rejects).toPandas()
    want = fr.decode_reading_frames(df).select(*sf.DECODED).toPandas()
    assert_same_rows(got[list(want.columns)], want)


def test_readings_that_land_days_later_count(spark, tmp_path):
    """The second half of a measurement lands long after event time has moved on."""
    folder = str(tmp_path)
    rows = _rows()
    half = [r for r in rows if r[1] == 2 and r[4] >= 6]
    later = [(*r[:1], r[1] + 10, *(t + dt.timedelta(days=3) for t in r[2:4]), *r[4:]) for r in rows]
    for k, part in enumerate([[r for r in rows if r not in half], later, half + half[:2]]):
        _land(spark, part, folder, f"part{k}")
        got = streams.stream_batch_stats(spark, folder).toPandas()
    # The late readings changed one measurement; the rest was not summarised again.
    path = streams._paths(spark, folder, "measurement_stats")[0]
    last = spark.read.parquet(path).groupBy().agg(F.min("batch_id")).first()[0]
    assert [r.measurement_id for r in spark.read.parquet(path).filter(F.col("batch_id") == last).collect()] == [2]
    want = lv.measurement_stats(spark.read.parquet(f"{folder}/live_readings.parquet").distinct())
    assert dict(zip(got["measurement_id"], got["n"]))[2] == 10
    assert_same_rows(got, want.select(*lv.STATS_COLUMNS).toPandas())


def test_measurements_wait_until_complete_or_timed_out(spark, tmp_path, monkeypatch):
    # Made-up readings; all measurements share one part of the state.
    monkeypatch.setattr(sl, "PARTS", 1)
    rows, landing, sink = _rows(), str(tmp_path / "landing"), str(tmp_path / "stats")

    def emitted(part):
        _land(spark, part, landing, "a")
        source = sl.live_source(spark, landing)
        sl.write_emissions(sl.measurement_emissions(source), sink, str(tmp_path / "cp")).awaitTermination()
        return sorted((r.measurement_id, r.n) for r in spark.read.parquet(sink).collect())

    assert emitted(rows[:28]) == [(1, 25)]                       # measurement 2 has 3 of its readings
    assert emitted(rows[28:42] + rows[:2]) == [(1, 25)]          # copies change nothing
    assert emitted(rows[42:]) == [(1, 25), (2, 10), (3, 7), (4, 25)]
