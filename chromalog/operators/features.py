"""Spectral features of a reading or a batch, shared by training, scoring and streams.

One copy of the feature code serves every grain: pass the column names of the
values to use (batch means or a single reading's own values).  Everything is
column arithmetic inside one projection, so it fuses into the scan's
whole-stage-codegen stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chromalog.functions.numeric import col, ln_eps, over_eps, safe_div, safe_sqrt
from chromalog.schema import BATCH_KEY, CHANNELS, CURRENT_STEP_UA, EPS, FULL_SCALE_UA, PAIRS

MEAN_NAMES = {"ambient": "ambient_mean", "R": "R_mean", "G": "G_mean", "B": "B_mean",
              "total": "total_mean", "current": "current_uA"}
ROW_NAMES = {"ambient": "ambient", "R": "R", "G": "G", "B": "B", "total": "total",
             "current": "current_uA"}

BASIC_FEATURES = ["log_total", "log_current", "log_ambient", "R_norm", "G_norm", "B_norm",
                  "R_over_G", "R_over_B", "G_over_B", "log_R_over_G", "log_R_over_B",
                  "log_G_over_B", "inv_sqrt_total"]


def spectral_columns(names: dict[str, str] = MEAN_NAMES) -> dict[str, Column]:
    """Feature expressions: logs, channel shares, ratios, log ratios, 1/sqrt(total)."""
    total = col(names["total"])
    out = {
        "log_total": ln_eps(total),
        "log_current": ln_eps(names["current"]),
        "log_ambient": ln_eps(names["ambient"]),
    }
    for c in CHANNELS:
        out[f"{c}_norm"] = over_eps(names[c], total)
    for x, y in PAIRS:
        out[f"{x}_over_{y}"] = over_eps(names[x], names[y])
    for x, y in PAIRS:
        out[f"log_{x}_over_{y}"] = ln_eps(over_eps(names[x], names[y]))
    out["inv_sqrt_total"] = safe_div(F.lit(1.0), safe_sqrt(total + F.lit(EPS)))
    return out


def log_share_columns(names: dict[str, str] = MEAN_NAMES) -> dict[str, Column]:
    """Log-domain shares ``ln(X + eps) / (ln(total + eps) + eps)``."""
    log_total = ln_eps(names["total"])
    return {f"{c}_log_norm": safe_div(ln_eps(names[c]), log_total + F.lit(EPS)) for c in CHANNELS}


def with_spectral_features(df: DataFrame, names: dict[str, str] = MEAN_NAMES) -> DataFrame:
    return df.withColumns(spectral_columns(names))


def batch_features(batches: DataFrame) -> DataFrame:
    """Spectral features of each batch from its means."""
    cols = spectral_columns(MEAN_NAMES)
    return batches.select(*BATCH_KEY, *[cols[n].alias(n) for n in BASIC_FEATURES])


def reading_features(readings: DataFrame) -> DataFrame:
    """The batch features computed from every single reading's own values."""
    cols = spectral_columns(ROW_NAMES)
    return readings.select(*BATCH_KEY, "sample_index", *[cols[n].alias(n) for n in BASIC_FEATURES])


def log_share_features(batches: DataFrame) -> DataFrame:
    cols = log_share_columns(MEAN_NAMES)
    return batches.select(*BATCH_KEY, *[v.alias(k) for k, v in cols.items()])


def snr_features(spread: DataFrame) -> DataFrame:
    """Signal-to-noise ratio of each batch's total and its log."""
    snr = over_eps("total_mean", "total_std")
    return spread.select(*BATCH_KEY, snr.alias("snr_total"), ln_eps(snr).alias("log_snr_total"))


def drive_current_codes(readings: DataFrame) -> DataFrame:
    """Nominal LED current against the 8-bit drive code and the current really commanded.

    The capture program truncates ``uA / 39.2157`` to a code and the firmware
    turns the code back into ``code / 255 * 10 mA``.
    """
    counted = readings.groupBy("current_uA").agg(F.count(F.lit(1)).alias("rows"))
    code = F.floor(F.col("current_uA") / F.lit(CURRENT_STEP_UA))
    return counted.select(
        "current_uA",
        code.cast("int").alias("code"),
        (code * F.lit(CURRENT_STEP_UA)).alias("commanded_uA"),
        (code / F.lit(255.0) * F.lit(FULL_SCALE_UA)).alias("firmware_uA"),
        "rows")


def one_hot_columns(label: Column, levels: list[str], prefix: str = "color_") -> dict[str, Column]:
    """One 0/1 column per stored level (levels come from the trained model)."""
    return {f"{prefix}{lv}": (label == F.lit(lv)).cast("int") for lv in levels}


def colour_one_hot(batches: DataFrame) -> DataFrame:
    """Sorted label levels and a 0/1 array aligned with them, per batch.

    The level list is a one-row aggregate attached as a scalar subquery: one
    entry per colour, computed once, never a join of batch rows.
    """
    levels = batches.agg(F.array_sort(F.collect_set("target_id"))).scalar()
    with_levels = batches.select(*BATCH_KEY, levels.alias("levels"))
    one_hot = F.transform("levels", lambda lv: (lv == F.col("target_id")).cast("int"))
    return with_levels.select(*BATCH_KEY, "levels", one_hot.alias("one_hot"))


def label_encoding(batches: DataFrame) -> DataFrame:
    """Class index of each label: its 0-based rank in code-point order."""
    counts = batches.groupBy("target_id").agg(F.count(F.lit(1)).alias("batches"))
    levels = counts.agg(F.array_sort(F.collect_list("target_id"))).scalar()
    index = (F.array_position(levels, F.col("target_id")) - 1).cast("int")
    return counts.select("target_id", index.alias("class_index"), "batches")


# --- DuckDB renderings, over a relation with the named value columns. -------

def _sql_ln_eps(x: str) -> str:
    return f"(CASE WHEN ({x}) + 1e-9 > 0 THEN ln(({x}) + 1e-9) END)"


def _sql_over_eps(a: str, b: str) -> str:
    return f"(({a}) / NULLIF(({b}) + 1e-9, 0))"


def sql_spectral(names: dict[str, str] = MEAN_NAMES) -> dict[str, str]:
    t = names["total"]
    out = {"log_total": _sql_ln_eps(t), "log_current": _sql_ln_eps(names["current"]),
           "log_ambient": _sql_ln_eps(names["ambient"])}
    for c in CHANNELS:
        out[f"{c}_norm"] = _sql_over_eps(names[c], t)
    for x, y in PAIRS:
        out[f"{x}_over_{y}"] = _sql_over_eps(names[x], names[y])
    for x, y in PAIRS:
        out[f"log_{x}_over_{y}"] = _sql_ln_eps(_sql_over_eps(names[x], names[y]))
    out["inv_sqrt_total"] = f"(CASE WHEN {t} + 1e-9 > 0 THEN 1 / sqrt({t} + 1e-9) END)"
    return out


def sql_log_share(names: dict[str, str] = MEAN_NAMES) -> dict[str, str]:
    lt = _sql_ln_eps(names["total"])
    return {f"{c}_log_norm": f"({_sql_ln_eps(names[c])} / NULLIF({lt} + 1e-9, 0))" for c in CHANNELS}
