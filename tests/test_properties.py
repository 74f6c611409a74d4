"""Properties of the operators on small tables built here, including odd rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chromalog.operators import calibration as cal
from chromalog.operators import features as ft
from chromalog.operators import weights as wt
from chromalog.operators.quantiles import approx_quantiles, exact_quantiles, range_partitioned
from chromalog.operators.splits import stratified_split
from chromalog.session import materialize
from chromalog.sources import sensor_log as sl


def _skewed(spark, seed=7):
    rnd = random.Random(seed)
    rows = []
    # One hot group with most rows, small groups, a NULL group, NULL values and ties.
    for _ in range(3000):
        rows.append(("hot", float(rnd.randint(0, 500))))
    for g in ["a", "b", "c"]:
        for _ in range(rnd.randint(1, 40)):
            rows.append((g, rnd.gauss(0, 1)))
    rows += [(None, 1.0), (None, 2.0), ("a", None), ("single", 5.0)]
    return spark.createDataFrame(rows, "g string, v double"), rows


def test_exact_quantiles_match_numpy(spark):
    df, rows = _skewed(spark)
    probs = [0.0, 0.25, 0.5, 0.7, 0.9, 1.0]
    got = {r.g: r for r in exact_quantiles(df, "v", probs, ["g"], partitions=7).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        want = np.percentile(np.array(values), [p * 100 for p in probs])
        assert got[g].n == len(values)
        assert [got[g][f"q{i}"] for i in range(len(probs))] == pytest.approx(list(want))


def test_exact_quantiles_with_a_run_of_one_value(spark):
    # A hot group whose values are all equal (a clipped channel) next to a spread group.
    rows = [("clipped", 16383.0)] * 4000 + [("spread", float(i)) for i in range(101)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, "v", [0.1, 0.5, 0.9], ["g"], partitions=8)
           .collect()}
    assert got["clipped"].n == 4000
    assert [got["clipped"].q0, got["clipped"].q1, got["clipped"].q2] == [16383.0] * 3
    assert [got["spread"].q0, got["spread"].q1, got["spread"].q2] == [10.0, 50.0, 90.0]
    # The run is cut over several range partitions rather than held by one task.
    base = materialize(df.select("g", F.col("v").alias("_v")))
    ranged = range_partitioned(base, ["g"], 8).filter(F.col("g") == "clipped")
    sizes = [r["count"] for r in ranged.groupBy("_pid").count().collect()]
    assert sum(sizes) == 4000 and len(sizes) > 1 and max(sizes) < 4000


def test_exact_quantiles_move_few_rows(spark):
    # Large enough for the sketch: ties, a skewed spread, infinity, NaN (the largest of all) and a NULL group.
    x = np.random.default_rng(3).lognormal(8, 1, 60_000).round()
    x[:9000], x[9000:9010], x[9010:9015] = 16383.0, np.inf, np.nan
    df = spark.createDataFrame([(None if i % 3 == 0 else "g", float(v)) for i, v in enumerate(x)], "g string, v double").repartition(8)
    probs = [0.0, 0.25, 0.5, 0.9, 0.999]
    result = exact_quantiles(df, "v", probs, ["g"])
    for r in result.collect():
        values = np.sort(x[::3] if r.g is None else np.delete(x, np.s_[::3]))
        assert r.n == len(values)
        for i, p in enumerate(probs):
            k, rest = divmod(p * (len(values) - 1), 1)
            low, high = values[int(k)], values[min(int(k) + 1, len(values) - 1)]
            assert r[f"q{i}"] == pytest.approx(low + rest * (high - low), nan_ok=True)
    # Only values near a quantile are ranked, not the whole column.
    assert "rangepartitioning" not in result._jdf.queryExecution().toString()


def test_global_quantile_and_sketch(spark):
    df, rows = _skewed(spark)
    values = np.array([v for _, v in rows if v is not None])
    exact = exact_quantiles(df, "v", [0.7], names=["u0"]).first()
    assert exact.u0 == pytest.approx(np.percentile(values, 70))
    approx = approx_quantiles(df, "v", [0.7], names=["u0"]).first()
    rank = (values < approx.u0).sum()
    assert abs(rank - 0.7 * len(values)) <= 0.01 * len(values) + 1


def test_stratified_split_sizes_and_determinism(spark):
    df, _ = _skewed(spark)
    df = df.withColumn("id", F.monotonically_increasing_id()).filter(F.col("v").isNotNull())
    a = stratified_split(df, "g", ["id"], 0.2, 42)
    b = stratified_split(df.repartition(5), "g", ["id"], 0.2, 42)
    counts = {r.g: (r.n, r.test) for r in a.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "test").alias("test")).collect()}
    for n, test in counts.values():
        assert abs(test - 0.2 * n) <= 1
    sa = {r.id: r.split for r in a.collect()}
    sb = {r.id: r.split for r in b.collect()}
    assert sa == sb
    other = {r.id: r.split for r in stratified_split(df, "g", ["id"], 0.2, 7).collect()}
    assert other != sa


def test_weights_mean_one_and_monotone(spark):
    rnd = random.Random(3)
    u = [rnd.uniform(0.01, 1.0) for _ in range(200)] + [0.5, 0.5]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(u)], "id long, u_sample double")
    for out in [wt.logistic_weights(df, 12.0, 0.01), wt.logistic_weights(df, 25.0, 0.05)]:
        rows = sorted((r.u_sample, r.weight) for r in out.collect())
        assert sum(w for _, w in rows) / len(rows) == pytest.approx(1.0)
        assert all(w1 >= w2 - 1e-12 for (_, w1), (_, w2) in zip(rows, rows[1:]))
    inv = [r.weight for r in wt.inverse_variance_weights(df).collect()]
    assert min(inv) >= 0.001 and max(inv) <= 10.0


def test_shares_sum_to_one(spark):
    rows = [(100.0, 400.0, 200.0, 100.0), (5.0, 1.0, 0.0, 2.0), (10.0, -3.0, 5.0, 6.0)]
    df = spark.createDataFrame([(a, r, g, b, r + g + b, 8000.0) for a, r, g, b in rows],
                               "ambient double, R double, G double, B double, total double, "
                               "current_uA double")
    out = ft.with_spectral_features(df, ft.ROW_NAMES).collect()
    for r in out:
        assert r.R_norm + r.G_norm + r.B_norm == pytest.approx(1.0, abs=1e-6)
    zero_g = out[1]
    assert zero_g.R_over_G == pytest.approx(1e9)
    assert out[2].log_R_over_G is None and out[2].log_R_over_B is None


def test_calibration_inverts_fitted_curve(spark):
    # Made-up inverse-square curve: total = exp(12) / d^2 at several distances.
    pts = [("blue", 8000.0, d, math.exp(12.0) / d ** 2) for d in [20.0, 35.0, 50.0, 80.0, 120.0]]
    pts.append(("blue", 4000.0, 50.0, 10.0))   # one point only: no fit
    df = spark.createDataFrame(pts, "target_id string, current_uA double, distance_mm double, "
                                    "total_mean double")
    coeffs = {r.current_uA: r for r in cal.fit_power_law(df, ["target_id", "current_uA"]).collect()}
    assert coeffs[8000.0].slope == pytest.approx(-2.0)
    assert coeffs[8000.0].intercept == pytest.approx(12.0)
    assert coeffs[4000.0].slope is None and coeffs[4000.0].points == 1
    est = df.filter("current_uA = 8000").select(
        "distance_mm", cal.loglog_distance(F.col("total_mean"), F.lit(coeffs[8000.0].slope),
                                           F.lit(coeffs[8000.0].intercept)).alias("est"))
    for r in est.collect():
        assert r.est == pytest.approx(r.distance_mm)


def _log_rows(n_batches, copies_of=()):
    # Made-up capture-log rows: five readings per batch, plus repeated copies.
    rows = []
    for b in range(n_batches):
        for i in range(5):
            rows.append(("1768347713", "1", str(b % 3 + 1), str(20 + 10 * b), "blue", "8000",
                         str(i), "100", str(300 + i), "200", str(50 + b), ""))
    for r in copies_of:
        rows.append(rows[r])
    return rows


def test_csv_export_round_trip(spark, tmp_path):
    # The extra made-up row has a NULL session and a label with a comma and a control byte.
    rows = _log_rows(2) + [("1768347713.25", "", "1", "30", "a,b \x1b", "8000", "9", "1", "2",
                            "3", "4", "")]
    readings = sl.clean_readings(spark.createDataFrame(rows, sl.RAW_SCHEMA))
    path = str(tmp_path / "csv")
    sl.export_readings_csv(readings, path, mode="append")
    back = sl.parse_log(sl.read_exported_csv(spark, path)).filter("reason IS NULL")
    assert sorted(map(tuple, back.select(*sl.READING_COLUMNS).collect()), key=str) == \
        sorted(map(tuple, readings.collect()), key=str)
    sl.export_readings_csv(readings, path, mode="append")
    assert sl.read_exported_csv(spark, path).count() == 2 * readings.count()


def test_exact_quantiles_without_exchange_reuse(spark):
    """Counting and picking see one partitioning even if Spark shares no exchange."""
    values = np.random.default_rng(8).normal(size=200_000)
    rows = spark.createDataFrame(pd.DataFrame({"x": values}))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = exact_quantiles(rows, "x", [0.1, 0.5, 0.7, 0.99], names=["a", "b", "c", "d"]).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert [got[c] for c in "abcd"] == pytest.approx(np.quantile(values, [0.1, 0.5, 0.7, 0.99]))
