"""Training recipes: one runner, eleven presets.

Every training job is the same pipeline with different settings: choose the
grain (batch means, batch means with the spread of the total, or single
readings), a distance band and excluded colours, a feature set, a target
(colour, distance or log distance) and optional quality weights; split 80/20
per stratum with a seed; fit; score the held-out units; save a bundle and
write the evaluation reports beside it.

Each preset also records, as ``design_size``, the boosted-tree size (rounds,
depth, learning rate) its recipe was first designed with.  ``rounds`` is only the
most that a fit may take: a trial on a part of the units sets how many it does.
"""

from __future__ import annotations

import posixpath
import zlib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromalog.operators import evaluation as ev
from chromalog.operators import models as md
from chromalog.operators import uncertainty as un
from chromalog.operators import weights as wt
from chromalog.operators.batches import batch_stats
from chromalog.operators.features import MEAN_NAMES, ROW_NAMES, one_hot_columns
from chromalog.operators.splits import split_hash, stratified_split
from chromalog.plans.log_store import batches, folder_tag, log_state, readings
from chromalog.schema import BATCH_KEY, READING_COLUMNS
from chromalog.session import materialize, output_path
from chromalog.sources.bundle import Bundle, Manifest, load_bundle, save_bundle
from chromalog.sources.versions import in_service, new_folder, put_in_service

#: Fewest units on either side of the trial that sets the rounds of boosting; with less, all rounds run.
MIN_CHECKED = 20
#: Units in each partition while fitting, up to FIT_PARTS partitions; these then grow to MOST_PER_PART units.
UNITS_PER_PART, FIT_PARTS, MOST_PER_PART = 20_000, 32, 500_000


@dataclass(frozen=True)
class Recipe:
    name: str
    task: str                                  # "class" or "distance"
    grain: str                                 # "batch", "spread" or "reading"
    features: str                              # key of models.FEATURE_SETS
    band: tuple[float, float] | None = None    # inclusive distance band
    exclude: tuple[str, ...] = ()
    one_hot: bool = False
    log_target: bool = True
    weights: tuple[float, float] | None = None  # (k, floor) of logistic weights
    weights_with_ambient: bool = False
    save: bool = True
    algorithm: str = "boosted"                 # classifiers also: "forest"
    rounds: int = 40
    depth: int = 5
    rate: float = 0.2
    design_size: dict = field(default_factory=dict)  # rounds / depth / rate first designed

    @property
    def names(self) -> dict[str, str]:
        """Columns that hold a unit's measured values."""
        return ROW_NAMES if self.grain == "reading" else MEAN_NAMES

    @property
    def unit(self) -> list[str]:
        return READING_COLUMNS if self.grain == "reading" else BATCH_KEY

    @property
    def stratum(self) -> str:
        return "target_id" if self.task == "class" else "distance_mm"


PRESETS = {
    "colour_plain": Recipe("colour_plain", "class", "batch", "CLS11", band=(0.0, 200.0),
                           algorithm="forest", depth=8, design_size={"rounds": 2500, "depth": 8, "rate": 0.05}),
    "colour_uncertainty": Recipe("colour_uncertainty", "class", "batch", "CLS22",
                                 algorithm="forest", depth=8, design_size={"rounds": 1500, "depth": 8, "rate": 0.05}),
    "colour_weighted": Recipe("colour_weighted", "class", "batch", "CLS11", band=(20.0, 160.0),
                              weights=wt.STEEP_WEIGHTS, algorithm="forest", depth=8,
                              design_size={"rounds": 2500, "depth": 8, "rate": 0.05}),
    "distance_plain": Recipe("distance_plain", "distance", "batch", "BASE9",
                             design_size={"rounds": 100000, "depth": 16, "rate": 0.01}),
    "distance_spread": Recipe("distance_spread", "distance", "spread", "STD10",
                              log_target=False, save=False,
                              design_size={"rounds": 20000, "depth": 10, "rate": 0.003}),
    "distance_spread_log": Recipe("distance_spread_log", "distance", "spread", "STD10",
                                  design_size={"rounds": 100000, "depth": 50, "rate": 0.001}),
    "distance_colour": Recipe("distance_colour", "distance", "batch", "REG13", band=(20.0, 200.0),
                              one_hot=True, design_size={"rounds": 2000, "depth": 6, "rate": 0.05}),
    "distance_colour_raw": Recipe("distance_colour_raw", "distance", "reading", "REG13",
                                  band=(20.0, 80.0), one_hot=True,
                                  design_size={"rounds": 2000, "depth": 6, "rate": 0.05}),
    "distance_uncertainty": Recipe("distance_uncertainty", "distance", "batch", "REG24",
                                   band=(20.0, 160.0), one_hot=True,
                                   design_size={"rounds": 10000, "depth": 2, "rate": 0.05}),
    "distance_weighted": Recipe("distance_weighted", "distance", "batch", "REG13",
                                band=(20.0, 80.0), exclude=("black",), one_hot=True,
                                weights=wt.GENTLE_WEIGHTS, weights_with_ambient=True,
                                design_size={"rounds": 2000, "depth": 6, "rate": 0.05}),
    "distance_weighted_raw": Recipe("distance_weighted_raw", "distance", "reading", "REG13",
                                    band=(20.0, 80.0), exclude=("black",), one_hot=True,
                                    weights=wt.GENTLE_WEIGHTS, weights_with_ambient=True,
                                    design_size={"rounds": 2000, "depth": 6, "rate": 0.05}),
}


@dataclass
class TrainingResult:
    recipe: Recipe
    bundle: Bundle
    held_out: DataFrame        # key columns, label, predictions (and weight)
    path: str                  # folder of the reports, and of the bundle if the recipe keeps it


def _in_band(df: DataFrame, recipe: Recipe) -> DataFrame:
    if recipe.band is not None:
        df = df.filter(F.col("distance_mm").between(*recipe.band))
    if recipe.exclude:
        df = df.filter(~F.col("target_id").isin(*recipe.exclude))
    return df


def _weighted_batches(batches: DataFrame, recipe: Recipe) -> DataFrame:
    """Batches of the recipe with logistic weights fixed over all of them (before the split)."""
    k, floor = recipe.weights
    u = un.with_uncertainty_terms(batches, recipe.weights_with_ambient)
    return wt.logistic_weights(u, k, floor)


def training_units(clean: DataFrame, stored: DataFrame, recipe: Recipe) -> DataFrame:
    """Units a recipe is fitted on, batches or readings, with their weight if it has one.

    ``clean`` are readings and ``stored`` the batches summarised from them.
    """
    if recipe.grain == "spread":
        return _in_band(batch_stats(clean, keep_non_positive=True, with_total_spread=True), recipe)
    units = _in_band(stored, recipe)
    if recipe.weights:
        units = _weighted_batches(units, recipe)
    if recipe.grain == "batch":
        return units
    rows = _in_band(clean, recipe)
    # Readings whose batch key has a NULL part find no batch and are not trained on.
    return rows.join(units.select(*BATCH_KEY, "weight"), BATCH_KEY) if recipe.weights else rows


def fit_parts(units: int) -> int:
    """Partitions to fit on.

    For every level of every tree, each partition shuffles statistics of all open nodes and
    reports to the driver, however few units it holds. More units so need larger partitions first.
    """
    return min(1 + units // UNITS_PER_PART, max(FIT_PARTS, 1 + units // MOST_PER_PART))


def fit(units: DataFrame, recipe: Recipe, seed: int = 42) -> Bundle:
    """Fit a recipe on all the units given.

    A fifth of the batches first decides how many rounds of boosting do best.
    """
    names, features = recipe.names, list(md.FEATURE_SETS[recipe.features])
    levels: list[str] = []
    if recipe.one_hot:
        levels = sorted(r[0] for r in units.select("target_id").distinct().collect())
    hot = one_hot_columns(F.col("target_id"), levels)
    weight = "weight" if recipe.weights else None
    columns = {**md.feature_columns(names, features), **hot, "_checked": split_hash(BATCH_KEY, seed + 1) % 5 == 0}
    if recipe.task == "distance":
        columns[md.TARGET] = md.distance_target(recipe.log_target)
    features += list(hot)
    rows = units.select("target_id", "distance_mm", F.col(names["total"]).alias("_total"),
                        F.col("current_uA").alias("_current"), *([weight] if weight else []),
                        *[c.alias(n) for n, c in columns.items()])
    # Every level of every tree is a job over all units: compute them once, in no more parts than they fill.
    rows = materialize(rows.repartition(fit_parts(units.count())))
    both = rows.agg(F.count_if("_checked"), F.count_if(~F.col("_checked"))).first()
    settings = {"depth": recipe.depth, "seed": seed}
    if recipe.algorithm == "forest":
        model = md.fit_forest(rows, features, weight, **settings)
    else:
        settings |= {"rate": recipe.rate, "rounds": recipe.rounds, "checked": "_checked" if min(both) >= MIN_CHECKED else None}
        model = (md.fit_boosted_classes if recipe.task == "class" else md.fit_regressor)(rows, features, weight, **settings)
    if recipe.task == "class":
        return Bundle(model, Manifest("class", features, classes=list(model.stages[0].labels), recipe=recipe.name))
    seen = rows.groupBy("target_id", "_current").agg(F.min("_total"), F.max("_total"), F.min("distance_mm"), F.max("distance_mm")).collect()
    band = recipe.band or (min(r[4] for r in seen), max(r[5] for r in seen))
    return Bundle(model, Manifest("distance", features, levels=levels, log_target=recipe.log_target, trained_range=band,
                                  signal_ranges=[tuple(r)[:4] for r in seen], rounds=model.stages[-1].getNumTrees, recipe=recipe.name))


def predict(units: DataFrame, bundle: Bundle, recipe: Recipe, keep: list[str]) -> DataFrame:
    """``keep`` and the prediction for each unit; a distance is predicted given the unit's colour."""
    if recipe.task == "class":
        return md.predict_class(md.with_features(units, recipe.names, bundle.manifest.features), bundle, keep)
    return md.distances(units, bundle, recipe.names, F.col("target_id"), keep)


def model_path(spark: SparkSession, folder: str, name: str) -> str:
    return output_path(spark, "models", name, folder_tag(folder))


def model_state(spark: SparkSession, folder: str, recipe: Recipe) -> str:
    """Changes with the log and with the recipe, so that a model is trained again after either."""
    return f"{log_state(spark, folder)}:{zlib.crc32(repr(recipe).encode()):08x}"


def run_recipe(spark: SparkSession, folder: str, recipe: Recipe, test_share: float = 0.2,
               seed: int = 42, save_to: str | None = None) -> TrainingResult:
    """Fit a preset on the folder's capture log and score its held-out units.

    The model is put in service for later scoring unless ``save_to`` names a folder for it.
    """
    state = model_state(spark, folder, recipe)
    units = training_units(readings(spark, folder), batches(spark, folder), recipe)
    # The fit, the scores and the reports all read the split: compute it once.
    units = materialize(stratified_split(units, recipe.stratum, recipe.unit, test_share, seed))
    bundle = fit(units.filter(F.col("split") == "train"), recipe, seed)
    keep = list(dict.fromkeys(BATCH_KEY + (["sample_index"] if recipe.grain == "reading" else [])
                              + (["weight"] if recipe.weights else [])))
    held_out = predict(units.filter(F.col("split") == "test"), bundle, recipe, keep)
    path = save_to or new_folder(model_path(spark, folder, recipe.name))
    if recipe.save:
        save_bundle(spark, bundle, path)
    write_reports(held_out, recipe, path, units)
    if not save_to:
        put_in_service(spark, path, state)
    return TrainingResult(recipe, bundle, held_out, path)


def write_reports(held_out: DataFrame, recipe: Recipe, path: str, units: DataFrame) -> None:
    """Evaluation tables of the held-out units and what each side of the split covers."""
    scored = held_out.withColumn("split", F.lit("test"))
    if recipe.task == "class":
        reports = {"accuracy": ev.accuracy(scored),
                   "classification_report": ev.classification_report(scored),
                   "confusion_matrix": ev.confusion_matrix(scored)}
    else:
        reports = {"regression_metrics": ev.regression_metrics(scored),
                   "exceedance": ev.distance_exceedance(scored)}
    reports["split_coverage"] = ev.split_coverage(units)
    if recipe.weights:
        reports["weight_summary"] = wt.weight_summary(units)
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(posixpath.join(path, "reports", name))


def load_recipe_bundle(spark: SparkSession, folder: str, name: str) -> Bundle:
    """The model in service for a preset, trained first if there is none for the log as it is now."""
    found = in_service(spark, model_path(spark, folder, name))
    if found and found.state == model_state(spark, folder, PRESETS[name]):
        return load_bundle(spark, found.folder)
    return run_recipe(spark, folder, PRESETS[name]).bundle


def load_full_bundle(spark: SparkSession, folder: str, name: str) -> Bundle:
    """As :func:`load_recipe_bundle`, but trained on every unit of the recipe, none held out."""
    path, state = model_path(spark, folder, f"{name}_full"), model_state(spark, folder, PRESETS[name])
    found = in_service(spark, path)
    if found and found.state == state:
        return load_bundle(spark, found.folder)
    units = training_units(readings(spark, folder), batches(spark, folder), PRESETS[name])
    bundle, saved = fit(units, PRESETS[name]), new_folder(path)
    save_bundle(spark, bundle, saved)
    put_in_service(spark, saved, state)
    return bundle


# --- jobs ------------------------------------------------------------------------


def _classifier_rows(result: TrainingResult) -> DataFrame:
    return result.held_out.select(*BATCH_KEY, "predicted", "probability")


def train_colour_plain(spark: SparkSession, folder: str) -> DataFrame:
    """Colour classifier on batch-mean spectral features, 0 to 200 mm; held-out predictions."""
    return _classifier_rows(run_recipe(spark, folder, PRESETS["colour_plain"]))


def train_colour_uncertainty(spark: SparkSession, folder: str) -> DataFrame:
    """Colour classifier on batch features plus their propagated uncertainties."""
    return _classifier_rows(run_recipe(spark, folder, PRESETS["colour_uncertainty"]))


def train_colour_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Quality-weighted colour classifier, 20 to 160 mm."""
    r = run_recipe(spark, folder, PRESETS["colour_weighted"])
    return r.held_out.select(*BATCH_KEY, "weight", "predicted", "probability")


def _distance_rows(result: TrainingResult) -> DataFrame:
    return result.held_out.select(*BATCH_KEY, "predicted_mm")


def train_distance_plain(spark: SparkSession, folder: str) -> DataFrame:
    return _distance_rows(run_recipe(spark, folder, PRESETS["distance_plain"]))


def train_distance_spread(spark: SparkSession, folder: str) -> DataFrame:
    return _distance_rows(run_recipe(spark, folder, PRESETS["distance_spread"]))


def train_distance_spread_log(spark: SparkSession, folder: str) -> DataFrame:
    return _distance_rows(run_recipe(spark, folder, PRESETS["distance_spread_log"]))


def train_distance_colour(spark: SparkSession, folder: str) -> DataFrame:
    return _distance_rows(run_recipe(spark, folder, PRESETS["distance_colour"]))


def train_distance_colour_raw(spark: SparkSession, folder: str) -> DataFrame:
    r = run_recipe(spark, folder, PRESETS["distance_colour_raw"])
    return r.held_out.select(*BATCH_KEY, "sample_index", "predicted_mm")


def train_distance_uncertainty(spark: SparkSession, folder: str) -> DataFrame:
    return _distance_rows(run_recipe(spark, folder, PRESETS["distance_uncertainty"]))


def train_distance_weighted(spark: SparkSession, folder: str) -> DataFrame:
    r = run_recipe(spark, folder, PRESETS["distance_weighted"])
    return r.held_out.select(*BATCH_KEY, "weight", "predicted_mm")


def train_distance_weighted_raw(spark: SparkSession, folder: str) -> DataFrame:
    r = run_recipe(spark, folder, PRESETS["distance_weighted_raw"])
    return r.held_out.select(*BATCH_KEY, "sample_index", "weight", "predicted_mm")
