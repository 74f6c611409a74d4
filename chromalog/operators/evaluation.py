"""Evaluation of class probabilities and distance predictions.

All metrics are aggregates grouped by split (and class or distance), so they
run as partial aggregates with one small shuffle.  Class grids are built by
exploding the (small) class list, never by joining rows with rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chromalog.schema import SCORE_CLASSES


def top_class_columns(classes: list[str] = SCORE_CLASSES, prefix: str = "p_") -> dict[str, Column]:
    """Most probable class and its probability; ties go to the first class in order."""
    probs = F.array(*[F.col(f"{prefix}{c}") for c in classes])
    best = F.array_max(probs)
    names = F.array(*[F.lit(c) for c in classes])
    return {"predicted": F.element_at(names, F.array_position(probs, best).cast("int")),
            "p_max": best}


def top_class(scores: DataFrame, classes: list[str] = SCORE_CLASSES) -> DataFrame:
    cols = top_class_columns(classes)
    return scores.select("score_id", cols["predicted"].alias("predicted"),
                         cols["p_max"].alias("p_max"))


def with_top_class(scores: DataFrame, classes: list[str] = SCORE_CLASSES) -> DataFrame:
    return scores.withColumns(top_class_columns(classes))


def accuracy(scored: DataFrame, truth: str = "target_id", predicted: str = "predicted",
             by: str = "split") -> DataFrame:
    """Rows, correct predictions and their share per split; unweighted."""
    out = scored.groupBy(by).agg(F.count(F.lit(1)).alias("rows"),
                                 F.count_if(F.col(truth) == F.col(predicted)).alias("correct"))
    return out.withColumn("accuracy", F.col("correct") / F.col("rows"))


def _class_grid(scored: DataFrame, truth: str, predicted: str, by: str) -> DataFrame:
    """Every (split, true class, predicted class) over the labels seen in the table."""
    labels = scored.select(F.col(truth).alias("c")).union(scored.select(F.col(predicted)
                                                                        .alias("c")))
    classes = labels.agg(F.array_sort(F.collect_set("c"))).scalar()
    splits = scored.select(by).distinct()
    return (splits.select(by, F.explode(classes).alias("true_class"))
            .select(by, "true_class", F.explode(classes).alias("predicted_class")))


def confusion_matrix(scored: DataFrame, truth: str = "target_id", predicted: str = "predicted",
                     by: str = "split") -> DataFrame:
    """Counts of true by predicted class per split, zero cells included."""
    counts = scored.groupBy(by, F.col(truth).alias("true_class"),
                            F.col(predicted).alias("predicted_class")).agg(
        F.count(F.lit(1)).alias("count"))
    grid = _class_grid(scored, truth, predicted, by)
    key = [by, "true_class", "predicted_class"]
    return (grid.join(counts, key, "left")
            .select(*key, F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def classification_report(scored: DataFrame, truth: str = "target_id",
                          predicted: str = "predicted", by: str = "split") -> DataFrame:
    """Precision, recall, F1 and support per class, then macro and support-weighted means."""
    cells = confusion_matrix(scored, truth, predicted, by)
    per_class = cells.groupBy(by, F.col("true_class").alias("class")).agg(
        F.sum(F.when(F.col("true_class") == F.col("predicted_class"), F.col("count"))
              .otherwise(0)).alias("tp"),
        F.sum("count").alias("support"))
    predicted_counts = cells.groupBy(by, F.col("predicted_class").alias("class")).agg(
        F.sum("count").alias("predicted_n"))
    stats = per_class.join(predicted_counts, [by, "class"])
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted_n")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    stats = stats.select(by, "class", precision.cast("double").alias("precision"),
                         recall.cast("double").alias("recall"), "support")
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    stats = stats.withColumn("f1", f1).select(by, "class", "precision", "recall", "f1",
                                              F.col("support").cast("bigint").alias("support"))
    total = F.sum("support")
    macro = stats.groupBy(by).agg(
        F.lit("macro avg").alias("class"), F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
        total.cast("bigint").alias("support"))
    weighted = stats.groupBy(by).agg(
        F.lit("weighted avg").alias("class"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("f1"),
        total.cast("bigint").alias("support"))
    return stats.unionByName(macro).unionByName(weighted)


def _errors(scored: DataFrame, predicted: str, truth: str) -> DataFrame:
    return (scored.filter(F.col(predicted).isNotNull())
            .withColumn("_e", F.col(predicted) - F.col(truth)))


def regression_metrics(scored: DataFrame, predicted: str = "predicted_mm",
                       truth: str = "distance_mm", by: str = "split") -> DataFrame:
    """Unweighted MAE, RMSE and bias per split over rows with a prediction."""
    e = F.col("_e")
    return _errors(scored, predicted, truth).groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(e).alias("bias"))


def distance_exceedance(scored: DataFrame, tol: float = 10.0, band: tuple[float, float] = (0, 120),
                        predicted: str = "predicted_mm", truth: str = "distance_mm",
                        by: str = "split") -> DataFrame:
    """In-band predictions missing the truth by more than ``tol``, with both denominators."""
    in_band = F.col(truth).between(float(band[0]), float(band[1]))
    out = _errors(scored, predicted, truth).groupBy(by).agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(in_band).alias("in_band"),
        F.count_if(in_band & (F.abs("_e") > F.lit(float(tol)))).alias("exceed"))
    return out.select(by, "scored", "in_band", "exceed",
                      F.try_divide(F.col("exceed"), F.col("in_band")).cast("double")
                      .alias("share_band"),
                      (F.col("exceed") / F.col("scored")).alias("share_all"))


def relative_exceedance(scored: DataFrame, tol: float = 0.10, predicted: str = "predicted_mm",
                        truth: str = "distance_mm", by: str = "split") -> DataFrame:
    """Predictions whose error exceeds ``tol`` of the true distance."""
    rel = F.abs("_e") / (F.abs(F.col(truth)) + F.lit(1e-9))
    out = _errors(scored, predicted, truth).groupBy(by).agg(
        F.count(F.lit(1)).alias("scored"), F.count_if(rel > F.lit(float(tol))).alias("exceed"))
    return out.withColumn("share", F.col("exceed") / F.col("scored"))


def residual_profile(scored: DataFrame, predicted: str = "predicted_mm",
                     truth: str = "distance_mm", by: str = "split") -> DataFrame:
    """Error profile per split and true distance: the data of residual plots."""
    e = F.col("_e")
    return _errors(scored, predicted, truth).groupBy(by, truth).agg(
        F.count(F.lit(1)).alias("n"), F.avg(predicted).alias("mean_predicted"),
        F.avg(e).alias("mean_error"), F.avg(F.abs(e)).alias("mae"),
        F.max(F.abs(e)).alias("max_abs_error"))


def prediction_status(predicted: Column, lo: float = 20.0, hi: float = 140.0) -> Column:
    """'unknown_class' without a prediction, 'out_of_range' outside [lo, hi], else 'ok'."""
    return (F.when(predicted.isNull(), "unknown_class")
            .when((predicted < F.lit(float(lo))) | (predicted > F.lit(float(hi))), "out_of_range")
            .otherwise("ok"))


def flag_predictions(scores: DataFrame, lo: float = 20.0, hi: float = 140.0) -> DataFrame:
    return scores.select("score_id", "predicted_mm",
                         prediction_status(F.col("predicted_mm"), lo, hi).alias("status"))


def split_coverage(scored: DataFrame, by: str = "split") -> DataFrame:
    """Rows, sessions, distances seen, label range and class count on each side of a split."""
    return scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("session_id").alias("sessions"),
        F.array_sort(F.collect_set("distance_mm")).alias("distances"),
        F.min("distance_mm").alias("min_mm"), F.max("distance_mm").alias("max_mm"),
        F.count_distinct("target_id").alias("classes"))
