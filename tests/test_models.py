"""Every recipe meets its bar on held-out batches, and scoring knows where its models end."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from chromalog.operators import models as md
from chromalog.operators.features import MEAN_NAMES
from chromalog.plans import scoring
from chromalog.plans import training as tr
from chromalog.plans.log_store import batches
from chromalog.schema import BATCH_KEY
from chromalog.sources.bundle import Bundle, Manifest, load_bundle

#: Boosted trees for each colour, beside the forest of the same recipe.
BOOSTED = replace(tr.PRESETS["colour_plain"], name="colour_boosted", algorithm="boosted", depth=3, rate=0.4, rounds=15)


@pytest.fixture(scope="module")
def results(spark, small_dir, tmp_path_factory) -> dict[str, tr.TrainingResult]:
    batches(spark, small_dir)
    recipes = [*tr.PRESETS.values(), BOOSTED, replace(BOOSTED, name="colour_boosted_weighted", weights=(25.0, 0.05))]
    folder = tmp_path_factory.mktemp("models")
    runs = [partial(tr.run_recipe, spark, small_dir, r, save_to=str(folder / r.name)) for r in recipes]
    return dict(zip([r.name for r in recipes], md.at_once(spark, runs), strict=True))


@pytest.mark.parametrize("name", [*tr.PRESETS, "colour_boosted", "colour_boosted_weighted"])
def test_recipe_meets_its_bar(results, name):
    result = results[name]
    rows = result.held_out.toPandas()
    assert len(rows) > 50
    if result.recipe.weights:
        assert rows.weight.notnull().all()
    if result.recipe.task == "class":
        assert (rows.predicted == rows.target_id).mean() >= 0.8
        assert all(sum(p.values()) == pytest.approx(1.0, abs=1e-6) for p in rows.probability)
        assert all(p[c] == max(p.values()) for p, c in zip(rows.probability, rows.predicted, strict=True))
    else:
        assert (rows.predicted_mm > 0).all() or not result.recipe.log_target
        error = np.abs(rows.predicted_mm - rows.distance_mm).mean()
        assert error < 0.5 * np.abs(rows.distance_mm.mean() - rows.distance_mm).mean()
        assert 0 < result.bundle.manifest.rounds <= result.recipe.rounds


def test_boosted_colours_equal_the_forest(results):
    right = {n: results[n].held_out.filter("predicted = target_id").count() for n in ("colour_plain", "colour_boosted")}
    assert right["colour_boosted"] >= right["colour_plain"] - 2


def test_models_survive_a_round_trip(spark, small_dir, results):
    stored = batches(spark, small_dir)
    for b in stored.filter("distance_mm <= 200").groupBy("target_id").count().collect():
        held = results["colour_plain"].held_out.filter(F.col("target_id") == b.target_id).count()
        assert abs(held - 0.2 * b["count"]) <= 1
    for name in ("colour_plain", "colour_boosted"):
        loaded = load_bundle(spark, results[name].path)
        assert loaded.manifest == results[name].bundle.manifest
        units = md.with_features(stored, MEAN_NAMES, loaded.manifest.features)
        a, b = (md.predict_class(units, x, BATCH_KEY).toPandas().sort_values(BATCH_KEY) for x in (results[name].bundle, loaded))
        assert list(a.predicted) == list(b.predicted)


def test_cascade_marks_signals_that_the_distance_model_never_saw(spark, small_dir, results):
    colour, distance = results["colour_plain"].bundle, results["distance_colour"].bundle
    seen = {(c, i): (lo, hi) for c, i, lo, hi in distance.manifest.signal_ranges}
    rows = batches(spark, small_dir).withColumn("total_mean", F.when(F.col("repeat_id") == 1, None).otherwise(F.col("total_mean")))
    found = md.predict_cascade(rows, colour, distance, MEAN_NAMES, keep=[*BATCH_KEY, "total_mean"]).toPandas()
    assert set(found.status) == {"ok", "out_of_range", "invalid"}
    for r in found.itertuples():
        assert (r.status == "invalid") == np.isnan(r.total_mean) == (r.predicted is None)
        lo, hi = seen.get((r.predicted, r.current_uA), (1, 0))
        if r.status == "ok":
            assert lo <= r.total_mean <= hi and 20 <= r.predicted_mm <= 140
        elif r.status == "out_of_range":
            assert not lo <= r.total_mean <= hi or not 20 <= r.predicted_mm <= 140


def test_a_colour_never_trained_on_has_no_distance(spark, small_dir, results):
    bundle = results["distance_weighted"].bundle  # without black
    rows = batches(spark, small_dir)
    hot = [f for f in bundle.manifest.features if f.startswith("color_")]
    aligned = md.align_features(rows, bundle, MEAN_NAMES, F.lit("black")).select(hot).first()
    assert hot and all(x is None for x in aligned)
    assert md.distances(rows, bundle, MEAN_NAMES, F.lit("black"), BATCH_KEY).filter("predicted_mm IS NOT NULL").count() == 0
    assert md.distances(rows, bundle, MEAN_NAMES, F.lit("blue"), BATCH_KEY).filter("predicted_mm IS NULL").count() == 0


def test_labelled_measurements(spark, small_dir, results, monkeypatch):
    models = {"colour_weighted": results["colour_weighted"].bundle, "distance_colour": results["distance_colour"].bundle}
    monkeypatch.setattr(scoring, "load_full_bundle", None)
    monkeypatch.setattr(scoring, "models_of", lambda spark, folder, *names, load: [models[n] for n in names])
    rows = scoring.score_labelled_live(spark, small_dir).toPandas()
    known = rows[rows.target_id.notna()]
    assert (known.target_id == known.predicted).mean() >= 0.8
    ok = rows[(rows.status == "ok") & rows.distance_mm.notna()]
    assert len(ok) > 50 and np.abs(ok.predicted_mm - ok.distance_mm).mean() < 0.5 * np.abs(ok.distance_mm - ok.distance_mm.mean()).mean()
    assert rows.measurement_id.is_unique


def test_models_follow_the_log(spark, tmp_path, monkeypatch):
    folder, log = str(tmp_path), str(tmp_path / "sensor_log.parquet")
    spark.range(3).write.parquet(log)
    trained = []

    def train(spark, folder, recipe):
        trained.append(recipe.name)
        path = tr.new_folder(tr.model_path(spark, folder, recipe.name))
        tr.put_in_service(spark, path, tr.model_state(spark, folder, recipe))
        return tr.TrainingResult(recipe, Bundle(None, Manifest("class", ["a"])), None, path)

    monkeypatch.setattr(tr, "run_recipe", train)
    monkeypatch.setattr(tr, "load_bundle", lambda spark, path: path)
    tr.load_recipe_bundle(spark, folder, "colour_plain")
    first = tr.load_recipe_bundle(spark, folder, "colour_plain")
    spark.range(5).write.mode("append").parquet(log)
    tr.load_recipe_bundle(spark, folder, "colour_plain")
    assert trained == ["colour_plain"] * 2 and tr.load_recipe_bundle(spark, folder, "colour_plain") != first


def test_large_fits_take_larger_partitions():
    assert [tr.fit_parts(n) for n in (10, 50_000, 7_000_000, 50_000_000)] == [1, 3, 32, 101]
