"""Scoring jobs: saved bundles applied to stored batches and live measurements."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromalog.operators import evaluation as ev
from chromalog.operators import live as lv
from chromalog.operators import models as md
from chromalog.operators.features import MEAN_NAMES
from chromalog.plans.live import live_readings
from chromalog.plans.log_store import batches, folder_tag
from chromalog.plans.training import PRESETS, load_full_bundle, load_recipe_bundle, run_recipe
from chromalog.schema import BATCH_KEY
from chromalog.session import materialize, output_path
from chromalog.sources.bundle import Bundle, load_bundle, save_bundle
from chromalog.sources.tables import read_table
from chromalog.sources.versions import new_folder

# The colour model and the distance model the cascade uses by default. The distance
# model covers the widest range, since trees do not predict beyond what they have seen.
CASCADE_COLOUR = "colour_plain"
CASCADE_DISTANCE = "distance_colour"

LIVE_NAMES = dict(MEAN_NAMES)

#: Models for measurements of known truth, trained on everything their recipes cover.
CHECKED_COLOUR = "colour_weighted"
CHECKED_DISTANCE = "distance_colour"


def models_of(spark: SparkSession, folder: str, *names: str, load=load_recipe_bundle) -> list[Bundle]:
    """Models in service for the log as it is now; those that are missing are trained side by side."""
    batches(spark, folder)  # stored once, not by each of them
    return md.at_once(spark, [partial(load, spark, folder, name) for name in names])


def score_batches_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Colour of every stored batch, then its distance given that colour, with a status.

    Uses the saved colour and distance bundles for this input (training them
    first if missing, or if the log has changed since).  A colour the distance model
    never saw gets a NULL distance and status ``unknown_class``.
    """
    colour, distance = models_of(spark, folder, CASCADE_COLOUR, CASCADE_DISTANCE)
    scored = md.predict_cascade(batches(spark, folder), colour, distance, MEAN_NAMES,
                                keep=BATCH_KEY)
    return scored.select(*BATCH_KEY, "predicted", "probability", "predicted_mm", "status")


def feature_importance(spark: SparkSession, folder: str,
                       recipe: str = CASCADE_DISTANCE) -> DataFrame:
    """Features of a trained model by descending importance."""
    bundle = load_recipe_bundle(spark, folder, recipe)
    rows = [(recipe, i, f, float(v)) for i, (f, v) in enumerate(md.feature_importance(bundle))]
    df = spark.createDataFrame(rows, "model string, position int, feature string, importance double")
    return df.orderBy(F.desc("importance"), "position")


def save_load_bundle(spark: SparkSession, folder: str, recipe: str = "colour_plain") -> DataFrame:
    """Train, save, reload and score: reloaded predictions beside the originals.

    ``same`` is true on every held-out unit when the round trip preserved the model,
    its class list and its feature order.
    """
    result = run_recipe(spark, folder, PRESETS[recipe])
    copy_path = new_folder(output_path(spark, "models", recipe + "_copy", folder_tag(folder)))
    save_bundle(spark, result.bundle, copy_path)
    loaded = load_bundle(spark, copy_path)
    units = batches(spark, folder).filter(F.col("distance_mm").between(0.0, 200.0))
    units = md.with_features(units, MEAN_NAMES, result.bundle.manifest.features)
    a = md.predict_class(units, result.bundle, BATCH_KEY)
    b = md.predict_class(units, loaded, BATCH_KEY).select(
        *BATCH_KEY, F.col("predicted").alias("reloaded"),
        F.col("probability").alias("reloaded_probability"))
    joined = a.join(b, BATCH_KEY)
    same = (F.col("predicted") == F.col("reloaded")) & F.aggregate(
        F.map_keys("probability"), F.lit(True),
        lambda acc, k: acc & (F.abs(F.col("probability")[k] - F.col("reloaded_probability")[k])
                              < F.lit(1e-12)))
    return joined.select(*BATCH_KEY, "predicted", "reloaded",
                         F.lit(",".join(loaded.manifest.classes)).alias("classes"),
                         F.lit(",".join(loaded.manifest.features)).alias("features"),
                         same.alias("same"))


def align_live_features(spark: SparkSession, folder: str) -> DataFrame:
    """Distance-model input rows for live measurements, built from the stored feature
    list and the colour predicted for each measurement.

    ``known`` is false where the distance model wasn't trained on that colour; the colour
    columns are then NULL.
    """
    colour, distance = models_of(spark, folder, CASCADE_COLOUR, CASCADE_DISTANCE)
    stats = lv.measurement_stats(live_readings(spark, folder))
    with_cf = md.with_features(stats, LIVE_NAMES, colour.manifest.features)
    classified = md.predict_class(with_cf, colour, list(stats.columns))
    aligned = md.align_features(classified, distance, LIVE_NAMES, F.col("predicted"))
    return aligned.select("measurement_id", "device_id", "predicted",
                          F.col("predicted").isin(distance.manifest.levels).alias("known"),
                          *distance.manifest.features)


def live_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form of the live cascade: colour, distance and status per measurement."""
    colour, distance = models_of(spark, folder, CASCADE_COLOUR, CASCADE_DISTANCE)
    stats = lv.measurement_stats(live_readings(spark, folder))
    return md.predict_cascade(stats, colour, distance, LIVE_NAMES,
                              keep=["measurement_id", "device_id"])


def score_labelled_live(spark: SparkSession, folder: str) -> DataFrame:
    """Colour, distance and status of the bench measurements whose truth was noted by hand.

    The noted colour and distance stand beside the predictions and never enter them. Writes the
    accuracy of the colours, and the distance error for each status, below ``reports``.
    """
    colour, distance = models_of(spark, folder, CHECKED_COLOUR, CHECKED_DISTANCE, load=load_full_bundle)
    noted = read_table(spark, folder, "live_labels").select("measurement_id", "target_id", "distance_mm")
    live = live_readings(spark, folder).join(noted.select("measurement_id"), "measurement_id", "left_semi")
    scored = md.predict_cascade(lv.measurement_stats(live), colour, distance, LIVE_NAMES,
                                keep=["measurement_id", "current_uA", "total_mean"])
    result = materialize(noted.join(scored, "measurement_id").select(
        "measurement_id", "target_id", "distance_mm", "current_uA", "total_mean", "predicted", "predicted_mm", "status"))
    reports = output_path(spark, "reports", "labelled_live", folder_tag(folder))
    seen = result.filter("target_id IS NOT NULL AND predicted IS NOT NULL").withColumn("part", F.lit("all"))
    ev.accuracy(seen, by="part").write.mode("overwrite").parquet(f"{reports}/colour_accuracy")
    ev.regression_metrics(result.filter("distance_mm IS NOT NULL"), by="status").write.mode("overwrite").parquet(f"{reports}/distance_errors")
    return result
