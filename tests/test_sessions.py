"""Whole sessions are held out, and calibrations without a session equal plain refits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chromalog.operators.splits import group_folds, group_split
from chromalog.plans import sessions
from tests.compare import assert_same_rows
from tests.conftest import duck


def dealt(df, column: str) -> dict[int, set]:
    found: dict[int, set] = {}
    for r in df.collect():
        found.setdefault(r.session_id, set()).add(r[column])
    assert all(len(sides) == 1 for sides in found.values())
    return {k: next(iter(v)) for k, v in found.items()}


@pytest.mark.parametrize("n", [1, 2, 4, 23])
def test_sessions_are_dealt_whole(spark, n):
    rows = spark.range(n * 40).select((F.col("id") % n * 7).alias("session_id"), "id")
    sides = dealt(group_split(rows, "session_id"), "split")
    test = sum(x == "test" for x in sides.values())
    assert abs(test - 0.2 * n) <= 1 and (0 < test < n or n == 1)
    # Neither order nor repeats matter, but the seed does.
    again = group_split(rows.union(rows).orderBy(F.desc("id")).repartition(3), "session_id")
    assert dealt(again, "split") == sides
    folds = dealt(group_folds(rows, "session_id"), "fold")
    assert set(folds.values()) == set(range(min(5, n)))
    if n == 23:
        assert dealt(group_split(rows, "session_id", seed=7), "split") != sides
        assert {list(folds.values()).count(k) for k in range(5)} == {4, 5}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_calibrations_without_a_session_equal_refits(spark, folder, request):
    folder = request.getfixturevalue(folder)
    got = sessions.calibration_carryover(spark, folder).toPandas()
    want = duck(folder).sql(sessions.CALIBRATION_CARRYOVER_SQL).df()
    assert_same_rows(got, want[list(got.columns)], rel=1e-7)


def test_holdout_covers_every_batch(spark, small_dir):
    split = sessions.session_holdout_split(spark, small_dir)
    assert split.count() == sessions.batches(spark, small_dir).count()
    assert set(dealt(split, "split").values()) == {"train", "test"}
