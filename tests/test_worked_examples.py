"""Worked examples: small tables built here, with values worked out by hand."""

from __future__ import annotations

import math
import struct

import pytest
from pyspark.sql import functions as F

from chromalog.operators import batches as bt
from chromalog.operators import features as ft
from chromalog.operators import uncertainty as un
from chromalog.operators import weights as wt
from chromalog.operators.calibration import loglog_distance, quadratic_distance
from chromalog.operators.features import drive_current_codes
from chromalog.schema import BATCH_KEY
from chromalog.sources import frames as fr
from chromalog.sources import sensor_log as sl

# One batch at 8000 uA: (ambient, R, G, B) rows.
ROWS = [(99.0, 398.0, 199.0, 97.0), (100.0, 400.0, 200.0, 100.0), (101.0, 402.0, 201.0, 103.0)]


@pytest.fixture(scope="module")
def batch(spark):
    rows = [(1, 1, "orange", 50.0, 8000.0, i, a, r, g, b, r + g + b)
            for i, (a, r, g, b) in enumerate(ROWS)]
    df = spark.createDataFrame(rows, "session_id long, repeat_id long, target_id string, "
                                     "distance_mm double, current_uA double, sample_index long, "
                                     "ambient double, R double, G double, B double, total double")
    return df


def test_batch_stats(batch):
    b = bt.batch_stats(batch).first()
    assert (b.ambient_mean, b.R_mean, b.G_mean, b.B_mean) == (100, 400, 200, 100)
    assert (b.ambient_std, b.R_std, b.G_std, b.B_std) == pytest.approx((1, 2, 1, 3))
    assert b.total_mean == 700
    assert (b.u_ambient, b.u_R, b.u_G, b.u_B) == pytest.approx(
        (0.577350, 1.154701, 0.577350, 1.732051), abs=1e-6)
    assert b.u_total == pytest.approx(2.160247, abs=1e-6)


def test_total_spread(batch):
    s = bt.batch_total_spread(batch).first()
    assert s.total_std == pytest.approx(6.0)
    pop = batch.agg(F.stddev_pop("total")).first()[0]
    assert pop == pytest.approx(4.898979, abs=1e-6)


def test_features_and_uncertainty(batch):
    b = bt.batch_stats(batch)
    f = ft.with_spectral_features(b).withColumns(ft.log_share_columns()).first()
    assert f.log_total == pytest.approx(6.551080, abs=1e-6)
    assert f.R_log_norm == pytest.approx(0.914577, abs=1e-6)
    assert f.inv_sqrt_total == pytest.approx(0.037796, abs=1e-6)
    u = un.with_uncertainty_terms(b).first()
    assert u.u_R_norm == pytest.approx(0.002415, abs=1e-6)
    assert (u.u_log_R_over_G, u.u_log_R_over_B, u.u_log_G_over_B) == pytest.approx(
        (0.004082, 0.017559, 0.017559), abs=1e-6)
    assert u.u_log_current == pytest.approx(0.005, abs=1e-9)
    assert u.u_inl == pytest.approx(0.060828, abs=1e-6)
    assert u.u_sample == pytest.approx(0.066341, abs=1e-6)
    with_amb = un.with_uncertainty_terms(b, with_ambient=True).first()
    assert with_amb.u_total == pytest.approx(2.236068, abs=1e-6)
    assert with_amb.u_sample == pytest.approx(0.066347, abs=1e-6)
    live = b.select(un.live_sample_uncertainty_column().alias("u")).first().u
    assert live == pytest.approx(0.025355, abs=1e-6)


@pytest.mark.parametrize("k,floor,expected", [
    (12.0, 0.01, [1.522563, 1.493809, 1.361730, 0.605594, 0.016304]),
    (25.0, 0.05, [1.497931, 1.496407, 1.472938, 0.457797, 0.074927]),
])
def test_logistic_weights(spark, k, floor, expected):
    # u0 is fixed at 0.36 by choosing the set so its 70th percentile is 0.36:
    # the weights formula is checked through the public operator on a set whose
    # threshold is known, then directly with u0 = 0.36.
    u = [0.05, 0.1, 0.2, 0.4, 1.0]
    raw = [floor + (1 - floor) / (1 + math.exp(k * (x - 0.36))) for x in u]
    mean = sum(raw) / len(raw)
    assert [r / mean for r in raw] == pytest.approx(expected, abs=1e-6)
    df = spark.createDataFrame([(i, x) for i, x in enumerate(u)], "id long, u_sample double")
    # The 70th percentile of these five values is 0.2 + 0.8 * 0.2 = 0.36.
    got = [r.weight for r in wt.logistic_weights(df, k, floor).orderBy("id").collect()]
    assert got == pytest.approx(expected, abs=1e-6)


def test_drive_current_codes(spark):
    df = spark.createDataFrame([(c,) for c in [500.0, 1000.0, 2000.0, 4000.0, 8000.0]],
                               "current_uA double")
    codes = {r.current_uA: r.code for r in drive_current_codes(df).collect()}
    assert codes == {500.0: 12, 1000.0: 25, 2000.0: 50, 4000.0: 101, 8000.0: 203}


def test_reading_frame(spark):
    good = bytes.fromhex("0000c8420000c843000048430000c0bf0a")
    short = good[:10]
    wrong_end = good[:-1] + b"\r"
    nan = struct.pack("<4f", 1.0, float("nan"), 2.0, 3.0) + b"\n"
    rows = [(1, good), (2, short), (3, wrong_end), (4, nan)]
    df = spark.createDataFrame(rows, "frame_id long, payload binary")
    out = {r.frame_id: r for r in fr.decode_reading_frames(df).collect()}
    assert (out[1].ambient, out[1].R, out[1].G, out[1].B) == (100.0, 400.0, 200.0, -1.5)
    assert out[1].reason is None and out[1].total == 598.5
    assert out[2].reason == "bad_length" and out[2].R is None
    assert out[3].reason == "bad_terminator"
    assert out[4].reason == "non_finite" and out[4].R is None and out[4].ambient == 1.0


def test_waveform_frame(spark):
    # Made-up frames: a valid one whose samples contain byte 0x0A, a count of zero,
    # a truncated one and one with a wrong final byte.
    valid = bytes.fromhex("03000a00ff03ffff0a")
    rows = [(1, valid), (2, bytes.fromhex("00000a")), (3, valid[:5]), (4, valid[:-1] + b"\x0d"),
            (5, b"\x01")]
    df = spark.createDataFrame(rows, "capture_id long, payload binary")
    samples = [(r.capture_id, r.sample_index, r.adc) for r in
               fr.decode_waveforms(df).orderBy("capture_id", "sample_index").collect()]
    assert samples == [(1, 0, 10), (1, 1, 1023), (1, 2, -1)]
    check = {r.capture_id: (r.declared, r.bytes, r.status)
             for r in fr.waveform_check(df).collect()}
    assert check == {1: (3, 9, "ok"), 2: (0, 3, "ok"), 3: (3, 5, "bad_length"),
                     4: (3, 9, "bad_terminator"), 5: (None, 1, "bad_length")}


def test_distance_solvers(spark):
    df = spark.createDataFrame([(math.exp(-2 * math.log(50.0) + 15.0),)], "s double")
    d = df.select(loglog_distance(F.col("s"), F.lit(-2.0), F.lit(15.0)).alias("d")).first().d
    assert d == pytest.approx(50.0)
    # ln(s) = 0.001 d^2 - 0.5 d + 20 at d = 30; the + root of the stored form.
    s = math.exp(0.001 * 900 - 0.5 * 30 + 20)
    q = spark.createDataFrame([(s,)], "s double").select(
        quadratic_distance(F.col("s"), F.lit(20.0), F.lit(-0.5), F.lit(0.001)).alias("d")).first().d
    disc = 0.25 - 4 * 0.001 * (20 - math.log(s))
    assert q == pytest.approx((0.5 + math.sqrt(disc)) / 0.002)
    none = spark.createDataFrame([(s,)], "s double").select(
        quadratic_distance(F.col("s"), F.lit(20.0), F.lit(-0.5), F.lit(0.0)).alias("d")).first().d
    assert none is None


def test_log_parsing_edge_cases(spark):
    # Made-up log rows covering the dirty forms the capture log carries.
    raw = [
        ("1768347713.5", "1", "2", "80", "orange", "8000", "0", "100", "400", "200", "100", "9"),
        ("1768347713.5", "1", "2", "80", "orange", "8000", "0", "100", "400", "200", "100", "9"),
        ("1768347713.5", "1.0", " 2", "8e1", "\ufeffyellow\r", "8000 ", "1", "1e2", "4e2", "2e2",
         "1e2", ""),
        ("timestamp", "session_id", "repeat_id", "distance_mm", "target_id", "led_current_uA",
         "sample_index", "ambient", "R_response", "G_response", "B_response", "total"),
        ("1", "1", "1", "80", "nan", "8000", "0", "1", "1", "1", "1", "3"),
        ("1", "1", "1", "80", "blue", "8000", "0", "1", "inf", "1", "1", "3"),
        ("1", "1", "1", "0", "blue", "8000", "0", "1", "1", "1", "1", "3"),
        ("1", "1", "1", "80", "blue", "8000", "0", "1", "-5", "1", "1", "-3"),
        ("-1", "1.5", None, "80", "blue", "8000", "0", "1", "2", "1", "1", "0"),
    ]
    df = spark.createDataFrame(raw, sl.RAW_SCHEMA)
    clean = sl.clean_readings(df).collect()
    assert len(clean) == 3
    labels = sorted(r.target_id for r in clean)
    assert labels == ["blue", "orange", "yellow"]
    odd = [r for r in clean if r.target_id == "blue"][0]
    assert odd.event_time is None and odd.session_id is None and odd.repeat_id is None
    assert odd.total == 4.0
    reasons = sorted(r.reason for r in sl.rejected_rows(df).collect())
    assert reasons == ["header", "missing_label", "missing_value", "non_physical", "non_physical"]
    copies = {r.raw_line.split(",")[6]: r.copies for r in sl.rejected_rows(df).collect()}
    assert set(copies.values()) == {1}
    keys = bt.batch_stats(sl.clean_readings(df)).select(*BATCH_KEY).collect()
    assert len(keys) == 2


def test_dump_files_split_into_bursts(spark, tmp_path):
    from chromalog.sources.dumps import read_adc_dumps, read_dump_files
    # Made-up dumps: one full burst plus three values with CRLF and a blank line,
    # and a short file without a final line break.
    (tmp_path / "a.txt").write_text("\r\n".join(str(i) for i in range(512)) + "\r\n\r\n7\r\n8\r\n9")
    (tmp_path / "b.txt").write_text("1\n2\n3")
    dumps = read_dump_files(spark, str(tmp_path / "*.txt"), board="uno")
    by_file = {r.source_file.rsplit("/", 1)[-1]: r.dump_id for r in dumps.collect()}
    rows = read_adc_dumps(dumps).collect()
    assert len(rows) == 515 + 3
    a = sorted((r.burst, r.sample_index, r.adc, r.complete) for r in rows if r.dump_id == by_file["a.txt"])
    assert a[:512] == [(0, i, i, True) for i in range(512)]
    assert a[512:] == [(1, 0, 7, False), (1, 1, 8, False), (1, 2, 9, False)]
    b = sorted((r.burst, r.sample_index, r.adc, r.complete) for r in rows if r.dump_id == by_file["b.txt"])
    assert b == [(0, 0, 1, False), (0, 1, 2, False), (0, 2, 3, False)]
