"""Colour classifiers and distance regressors on MLlib, and scoring with them.

Models are MLlib pipelines: missing features are imputed with training
medians (a log ratio of a non-positive channel is NULL), the ordered feature
columns are assembled into a vector only at the model, and trees are fitted
distributed.  Scoring is ``transform`` plus column arithmetic, so classifying
and then regressing on the predicted colour is one plan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import Imputer, Normalizer, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chromalog.functions.numeric import ln_eps
from chromalog.operators.features import log_share_columns, one_hot_columns, spectral_columns
from chromalog.operators.uncertainty import feature_uncertainty_columns
from chromalog.session import materialize
from chromalog.sources.bundle import Bundle

SHARES = ["R_norm", "G_norm", "B_norm"]
RATIOS = ["R_over_G", "R_over_B", "G_over_B"]
LOG_RATIOS = ["log_R_over_G", "log_R_over_B", "log_G_over_B"]
SHARE_U = ["u_R_norm", "u_G_norm", "u_B_norm"]
RATIO_U = ["u_R_over_G", "u_R_over_B", "u_G_over_B"]
LOG_RATIO_U = ["u_log_R_over_G", "u_log_R_over_B", "u_log_G_over_B"]

# Named feature sets, each an ordered column list.
FEATURE_SETS = {
    "CLS11": ["log_total", "log_current"] + SHARES + RATIOS + LOG_RATIOS,
    "CLS22": (["log_total", "log_current"] + SHARES + RATIOS + LOG_RATIOS
              + ["u_total", "u_log_total"] + SHARE_U + RATIO_U + LOG_RATIO_U),
    "BASE9": ["log_total", "log_current", "R_log_norm", "G_log_norm", "B_log_norm"] + RATIOS
             + ["log_ambient"],
    "STD10": ["log_total", "log_current"] + SHARES + RATIOS + ["log_ambient", "log_total_std"],
    "REG12": ["log_total", "log_current", "log_ambient"] + SHARES + RATIOS + LOG_RATIOS,
    "REG13": (["log_total", "log_current", "log_ambient"] + SHARES + RATIOS + LOG_RATIOS
              + ["inv_sqrt_total"]),
    "REG24": (["log_total", "log_current", "log_ambient"] + SHARES + RATIOS + LOG_RATIOS
              + ["u_total", "u_log_total", "u_log_ambient"] + SHARE_U + RATIO_U + LOG_RATIO_U),
}

T = TypeVar("T")

#: Models fitted side by side.
PARALLEL_FITS = 6

LABEL_INDEX = "_label_index"
TARGET = "_target"


def feature_columns(names: dict[str, str], wanted: list[str]) -> dict[str, Column]:
    """Expressions for the wanted features, from values named by ``names``."""
    pool: dict[str, Column] = {}
    pool.update(spectral_columns(names))
    pool.update(log_share_columns(names))
    if "log_total_std" in wanted:
        pool["log_total_std"] = ln_eps("total_std")
    if any(w.startswith("u_") for w in wanted):
        pool.update(feature_uncertainty_columns())
        pool["u_total"] = F.col("u_total")
    return {w: pool[w] for w in wanted}


def with_features(df: DataFrame, names: dict[str, str], wanted: list[str]) -> DataFrame:
    return df.withColumns(feature_columns(names, wanted))


def _imputed(features: list[str]) -> tuple[Imputer, list[str]]:
    out = [f"_imp_{f}" for f in features]
    return Imputer(inputCols=features, outputCols=out, strategy="median"), out


def _prepared(features: list[str]) -> list:
    """Stages that turn feature columns into one vector, missing ones as training medians."""
    imputer, cols = _imputed(features)
    return [imputer, VectorAssembler(inputCols=cols, outputCol="_features", handleInvalid="keep")]


def _label_index() -> StringIndexer:
    return StringIndexer(inputCol="target_id", outputCol=LABEL_INDEX, stringOrderType="alphabetAsc",
                         handleInvalid="error")


def fit_forest(units: DataFrame, features: list[str], weight: str | None = None, trees: int = 60,
               depth: int = 8, seed: int = 42) -> PipelineModel:
    """Colour classifier: one random forest over all classes."""
    forest = RandomForestClassifier(featuresCol="_features", labelCol=LABEL_INDEX, numTrees=trees,
                                    maxDepth=depth, maxBins=64, subsamplingRate=0.8, seed=seed,
                                    featureSubsetStrategy="sqrt")
    if weight:
        forest.setWeightCol(weight)
    return Pipeline(stages=[_label_index(), *_prepared(features), forest]).fit(units)


def fit_boosted(estimator, rows: DataFrame, weight: str | None, checked: str | None):
    """Fit boosted trees to all rows, with as many rounds as the data bear.

    A trial fit leaves out the rows that the boolean column ``checked`` marks. The final number
    of rounds is the smallest whose error on them is within 1 % of the least.
    """
    estimator.setParams(featuresCol="_features", subsamplingRate=0.8, maxBins=64, checkpointInterval=10)
    if weight:
        estimator.setWeightCol(weight)
    if checked:
        trial = estimator.fit(rows.filter(~F.col(checked)))
        loss = ["squared"] if isinstance(estimator, GBTRegressor) else []
        errors = trial.evaluateEachIteration(rows.filter(checked), *loss)
        estimator.setMaxIter(next(i for i, e in enumerate(errors, 1) if e <= 1.01 * min(errors)))
    return estimator.fit(rows)


def at_once(spark: SparkSession, jobs: list[Callable[[], T]]) -> list[T]:
    """Results of jobs that Spark runs side by side: small fits leave most cores idle alone."""
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]


def fit_boosted_classes(units: DataFrame, features: list[str], weight: str | None = None,
                        rounds: int = 40, depth: int = 4, rate: float = 0.2,
                        checked: str | None = None, seed: int = 42) -> PipelineModel:
    """Colour classifier: boosted trees tell each class from the rest.

    The classes' probabilities are scaled to sum to 1. The result is a plain pipeline, so it
    is saved, loaded and applied like a forest.
    """
    first = Pipeline(stages=[_label_index(), *_prepared(features)]).fit(units)
    rows = materialize(first.transform(units))
    classes = range(len(first.stages[0].labels))

    def fit(k: int):
        one = GBTClassifier(labelCol=f"_is_{k}", predictionCol=f"_predicted_{k}", maxIter=rounds, maxDepth=depth,
                            stepSize=rate, seed=seed)
        one.setRawPredictionCol(f"_raw_{k}").setProbabilityCol(f"_both_{k}")
        own = rows.withColumn(f"_is_{k}", (F.col(LABEL_INDEX) == k).cast("double"))
        return fit_boosted(one, own, weight, checked)

    models = at_once(units.sparkSession, [partial(fit, k) for k in classes])
    slices = [VectorSlicer(inputCol=f"_both_{k}", outputCol=f"_one_{k}", indices=[1]) for k in classes]
    together = VectorAssembler(inputCols=[f"_one_{k}" for k in classes], outputCol="_every")
    return PipelineModel([*first.stages, *models, *slices, together,
                          Normalizer(inputCol="_every", outputCol="probability", p=1.0)])


def fit_regressor(units: DataFrame, features: list[str], weight: str | None = None, rounds: int = 60,
                  depth: int = 6, rate: float = 0.15, checked: str | None = None,
                  seed: int = 42) -> PipelineModel:
    """Distance regressor: boosted trees on ``_target``."""
    first = Pipeline(stages=_prepared(features)).fit(units)
    trees = GBTRegressor(labelCol=TARGET, maxIter=rounds, maxDepth=depth, stepSize=rate, seed=seed)
    return PipelineModel([*first.stages, fit_boosted(trees, first.transform(units), weight, checked)])


def distance_target(log_target: bool) -> Column:
    return ln_eps("distance_mm") if log_target else F.col("distance_mm")


def class_labels(bundle: Bundle) -> list[str]:
    return list(bundle.manifest.classes)


def predict_class(df: DataFrame, bundle: Bundle, keep: list[str]) -> DataFrame:
    """Predicted label and a label->probability map; ties go to the first label."""
    out = bundle.model.transform(df)
    labels = F.array(*[F.lit(c) for c in class_labels(bundle)])
    probs = vector_to_array("probability")
    out = out.withColumn("_p", probs)
    best = F.array_position("_p", F.array_max("_p")).cast("int")
    return out.select(*keep, F.element_at(labels, best).alias("predicted"),
                      F.map_from_arrays(labels, F.col("_p")).alias("probability"))


def predict_distance(df: DataFrame, bundle: Bundle, keep: list[str]) -> DataFrame:
    """Distance in mm; a log-distance model is mapped back with ``exp`` (no bias correction)."""
    out = bundle.model.transform(df)
    pred = F.exp("prediction") if bundle.manifest.log_target else F.col("prediction")
    return out.select(*keep, pred.alias("predicted_mm"))


def align_features(df: DataFrame, bundle: Bundle, names: dict[str, str], label: Column) -> DataFrame:
    """Build a distance model's inputs from its stored feature list and a colour label.

    The model has no answer for a colour that it wasn't trained on, so the colour columns of
    such a row are NULL and not all 0, which would read as a colour of its own.
    """
    m = bundle.manifest
    hot = one_hot_columns(label, m.levels)
    cols = feature_columns(names, [f for f in m.features if f not in hot])
    return df.withColumns({**cols, **{k: F.when(label.isin(m.levels), v) for k, v in hot.items()}})


def distances(df: DataFrame, bundle: Bundle, names: dict[str, str], label: Column,
              keep: list[str]) -> DataFrame:
    """``keep`` and the distance of each row given its colour; NULL for a colour never trained on."""
    scored = predict_distance(align_features(df.withColumn("_colour", label), bundle, names, F.col("_colour")),
                              bundle, [*keep, "_colour"])
    if bundle.manifest.levels:
        known = F.col("_colour").isin(bundle.manifest.levels)
        scored = scored.withColumn("predicted_mm", F.when(known, F.col("predicted_mm")))
    return scored.drop("_colour")


def predict_cascade(df: DataFrame, colour: Bundle, distance: Bundle, names: dict[str, str],
                    keep: list[str], lo: float = 20.0, hi: float = 140.0) -> DataFrame:
    """Classify, then regress distance given the predicted colour; add a status.

    The first that applies: ``invalid`` if the mean total or the current is missing or not
    above 0 (both predictions NULL), ``unknown_class`` if the distance model doesn't know the
    colour (distance NULL), ``out_of_range`` if the distance lies outside [lo, hi] or the
    signal outside what the distance model saw for this colour and current, else ``ok``. Trees
    never predict beyond the distances they were trained on, so only the signal gives away a
    target that is nearer or further than all of them.
    """
    total, current = names["total"], names["current"]
    classified = predict_class(with_features(df, names, colour.manifest.features), colour, df.columns)
    carried = list(dict.fromkeys([*keep, "predicted", "probability", total, current]))
    scored = distances(classified, distance, names, F.col("predicted"), carried)
    seen = df.sparkSession.createDataFrame(
        distance.manifest.signal_ranges, "_colour string, _current double, _low double, _high double")
    # One row for each colour and current of the model, which don't grow with the data.
    scored = scored.join(F.broadcast(seen), (F.col("predicted") == F.col("_colour"))
                         & (F.col(current) == F.col("_current")), "left")
    valid = F.coalesce((F.col(total) > 0) & (F.col(current) > 0), F.lit(False))
    within = F.coalesce(F.col(total).between(F.col("_low"), F.col("_high")), F.lit(False))
    status = (F.when(~valid, "invalid")
              .when(F.col("predicted_mm").isNull(), "unknown_class")
              .when(~F.col("predicted_mm").between(lo, hi) | ~within, "out_of_range")
              .otherwise("ok"))
    return scored.select(*keep, *[F.when(valid, F.col(c)).alias(c) for c in ("predicted", "probability", "predicted_mm")],
                         status.alias("status"))


def feature_importance(bundle: Bundle) -> list[tuple[str, float]]:
    """(feature, importance) of the fitted trees, in manifest order."""
    trees = [s for s in bundle.model.stages if hasattr(s, "featureImportances")]
    values = sum(s.featureImportances.toArray() for s in trees) / len(trees)
    return list(zip(bundle.manifest.features, values.tolist()))
