"""Stored log tables follow their input, and jobs list the input they cannot use."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chromalog.plans import devices, log_store
from chromalog.plans import measurements as m
from chromalog.schema import RAW_FIELDS
from chromalog.session import output_path
from chromalog.sources import sensor_log as sl
from tests.conftest import duck

TEXT = ", ".join(f"`{f}` string" for f in RAW_FIELDS)


def row(session: int, sample: int, label: str | None = "red", r: str = "10.5") -> tuple:
    """A made-up log row."""
    values = {"timestamp": "1700000000.5", "session_id": str(session), "repeat_id": "1", "distance_mm": "40",
              "target_id": label, "current_uA": "8000", "sample_index": str(sample), "ambient": "1", "R": r,
              "G": "20", "B": "30", "total": "0"}
    return tuple(values[f] for f in RAW_FIELDS)


def test_tables_follow_the_log(spark, tmp_path):
    folder, log = str(tmp_path), str(tmp_path / "sensor_log.parquet")
    spark.createDataFrame([row(1, 0), row(1, 0), row(1, 1), row(2, 0), row(3, 0, r="x")], TEXT).write.parquet(log)
    assert sorted((r.session_id, r.n) for r in m.batches(spark, folder).collect()) == [(1, 2), (2, 1)]
    assert [(r.reason, r.copies) for r in m.quarantine_sensor_log(spark, folder).collect()] == [("missing_value", 1)]
    # A corrected log without session 2: its rows leave both tables.
    spark.createDataFrame([row(1, 0), row(1, 1)], TEXT).write.mode("overwrite").parquet(log)
    assert [(r.session_id, r.n) for r in m.batches(spark, folder).collect()] == [(1, 2)]
    assert m.readings(spark, folder).count() == 2
    assert m.quarantine_sensor_log(spark, folder).count() == 0


def test_reports_read_stored_tables(spark, small_dir):
    root = output_path(spark)
    for job in (m.batch_features, m.reading_features, m.sample_uncertainty, m.response_curves, m.saturation_report):
        files = job(spark, small_dir).inputFiles()
        assert files and all(root.rstrip("/") in f for f in files), job.__name__


def test_interrupted_build_is_repeated(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([row(1, 0)], TEXT).write.parquet(str(tmp_path / "sensor_log.parquet"))
    by, path = ["session_id"], output_path(spark, "interrupted", log_store.folder_tag(folder))

    def broken():
        raise RuntimeError("lost")

    with pytest.raises(RuntimeError):
        log_store._built(spark, path, "a", broken, by, False)
    stored = log_store._built(spark, path, "a", lambda: m.readings(spark, folder), by, False)
    assert log_store._built(spark, path, "a", broken, by, False) == stored
    assert spark.read.parquet(stored).count() == 1


def test_results_opened_before_a_rebuild_still_read(spark, tmp_path):
    folder, log = str(tmp_path), str(tmp_path / "sensor_log.parquet")
    spark.createDataFrame([row(1, 0), row(1, 1)], TEXT).write.parquet(log)
    before = [m.reading_features(spark, folder), m.batch_features(spark, folder)]
    spark.createDataFrame([row(2, 0)], TEXT).write.mode("append").parquet(log)
    after = [m.ingest_sensor_log(spark, folder), m.summarise_batches(spark, folder)]
    assert [df.count() for df in before] == [2, 1]
    assert [df.count() for df in after] == [3, 2]


def test_new_rules_and_rebuilds_parse_again(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    spark.createDataFrame([row(1, 0)], TEXT).write.parquet(str(tmp_path / "sensor_log.parquet"))
    files = lambda: set(log_store.readings(spark, folder).inputFiles())
    first = files()
    assert files() == first
    m.summarise_batches(spark, folder)
    second = files()
    assert not second & first
    monkeypatch.setattr(log_store, "RULES", log_store.RULES + 1)
    assert not files() & second


def test_log_as_csv(spark, tmp_path):
    """Records as the capture program writes them: quotes only where a field needs them."""
    labels = ["dark, blue", None, 'say "red"', '"', "two\nlines", "two\r\nlines", " a\r", 'a",\n"b', "\n", "plain"]
    rows = [row(1, 0), row(1, 0), row(2, 1, r=""), *(row(1, i, x) for i, x in enumerate(labels, 2)), tuple(RAW_FIELDS)]
    spark.createDataFrame(rows, TEXT).write.parquet(str(tmp_path / "a" / "sensor_log.parquet"))
    quoted = lambda x: '"' + x.replace('"', '""') + '"' if set(x or "") & set(',"\r\n') else x or ""
    (tmp_path / "b" / "sensor_log.csv").mkdir(parents=True)
    for k in range(3):  # the last file repeats records of the others
        part = "".join(",".join(map(quoted, r)) + "\n" for r in (rows[k::2] if k < 2 else rows[3:9]))
        (tmp_path / "b" / "sensor_log.csv" / f"{k}.csv").write_bytes(part.encode())
    for job in (m.ingest_sensor_log, m.ingest_sensor_log, m.summarise_batches):
        parquet, csv = (sorted(map(str, job(spark, str(tmp_path / d)).collect())) for d in "ab")
        assert parquet == csv and parquet
    reasons = [sorted(r.reason for r in m.quarantine_sensor_log(spark, str(tmp_path / d)).collect()) for d in "ab"]
    assert reasons[0] == reasons[1] == ["header", "missing_label", "missing_label", "missing_value"]


def test_export_keeps_odd_labels(spark, tmp_path):
    # Labels made up to hold every character that CSV treats specially.
    labels = ["a\nb", "a\rb", "a\r\nb", 'a"b', '"', "a\\b", 'a\\"b', "a\\", "a,b", "a%0Ab", "%25", "a%b"]
    readings = sl.clean_readings(spark.createDataFrame([row(1, i, x) for i, x in enumerate(labels)], TEXT))
    path = str(tmp_path / "log")
    sl.export_readings_csv(readings, path)
    back = sl.parse_log(sl.read_exported_csv(spark, path)).select(*readings.columns)
    assert sorted(map(str, back.collect())) == sorted(map(str, readings.collect()))
    assert back.count() == len(labels)


def test_unusable_input_is_listed(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        read = lambda name, folder=folder: spark.read.parquet(output_path(spark, "rejected", name, log_store.folder_tag(folder)))
        devices.decode_waveforms(spark, folder)
        status = devices.waveform_frame_check(spark, folder)
        assert read("waveforms").count() == status.filter("status <> 'ok'").count()
        devices.flatten_capture_batches(spark, folder)
        bad = "R IS NULL OR G IS NULL OR B IS NULL OR ambient IS NULL"
        lengths = "len(R) <> len(G) OR len(R) <> len(B) OR len(R) <> len(ambient)"
        assert read("captures").count() == duck(folder).sql(
            f"SELECT count(*) FROM capture_batches WHERE {bad} OR {lengths}").fetchall()[0][0]
        whole = devices.readings_from_bursts(spark, folder).count()
        ids = devices.burst_means(spark, folder).select("reading_id").distinct().count()
        assert read("bursts").count() == ids - whole


def test_export_writes_one_file_for_a_small_session(spark, tmp_path):
    rows = spark.createDataFrame([row(s, i) for i in range(20) for s in (1, 2)], TEXT)
    path = str(tmp_path / "log")
    sl.export_readings_csv(sl.clean_readings(rows).repartition(4), path)
    assert len(sl.read_exported_csv(spark, path).inputFiles()) == 2


def test_each_number_of_the_log_is_matched_once(spark):
    # A made-up log row.
    rows = spark.createDataFrame([("1.5", "1", "2", "75", "red", "20", "3.0", "1", " 2", "3e0", "inf", "")], sl.RAW_SCHEMA)
    parsed = sl.parse_log(rows)
    assert parsed.select("session_id", "sample_index", "R", "G", "B", "total", "reason").first()[:] == (1, 3, 2.0, 3.0, None, None, "missing_value")
    numbers = [f for f in sl.RAW_FIELDS if f not in ("target_id", "total")]
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == len(numbers)


def test_a_longer_log_is_compared_in_more_parts():
    assert log_store.parts_for(1_000, 24) == 24
    assert log_store.parts_for(11_000_000, 24) >= 70


def test_log_rows_move_once_to_be_compared_and_stored(spark, monkeypatch):
    monkeypatch.setattr(log_store, "ROWS_PER_PART", 20)
    # Made-up log rows: one session is larger than a part, and each row is logged twice.
    rows = [row(1, i) for i in range(90)] + [row(s, i) for s in (2, 3) for i in range(5)]
    found = log_store.distinct_by_session(spark.createDataFrame(rows * 2, TEXT), 4)
    assert {r.copies for r in found.collect()} == {2} and found.count() == len(rows)
    assert "hashpartitioning(_share" not in found.select("*")._jdf.queryExecution().executedPlan().toString()
    tasks = found.select("session_id", F.spark_partition_id().alias("task")).distinct().collect()
    count = lambda session: len([r for r in tasks if r.session_id == session])
    assert count("1") > 1 and count("2") == count("3") == 1
