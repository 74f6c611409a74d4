"""Propagating batch standard uncertainties to features, and combining them.

All terms are column arithmetic on the batch table (first-order propagation,
channels treated as independent).  ``rel(X) = u_X / (X_mean + eps)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chromalog.functions.numeric import over_eps, rel, rss
from chromalog.schema import BATCH_KEY, CHANNELS, MEASURED, PAIRS

# Assumed standard uncertainty of the LED drive current, in uA.
CURRENT_UNCERTAINTY_UA = 40.0
# ADC integral non-linearity, in counts.
INL_COUNTS = 4.0
# Alternative whole-signal terms, in counts: non-linearity and ADC noise.
TOTAL_INL_COUNTS = 50.0
TOTAL_NOISE_COUNTS = 11.0

FEATURE_UNCERTAINTY = (["u_log_total", "u_log_ambient"] + [f"u_{c}_norm" for c in CHANNELS]
                       + [f"u_{x}_over_{y}" for x, y in PAIRS]
                       + [f"u_log_{x}_over_{y}" for x, y in PAIRS])
SYSTEMATIC = ["u_log_current"] + [f"u_{c}_inl" for c in CHANNELS] + ["u_ambient_inl", "u_inl"]
TRAINING_TERMS = (["u_log_total", "u_log_current", "u_log_ambient"]
                  + [f"u_log_{x}_over_{y}" for x, y in PAIRS] + ["u_inl"])
LIVE_TERMS = ["u_log_total"] + [f"u_log_{x}_over_{y}" for x, y in PAIRS]


def feature_uncertainty_columns(u_total: str = "u_total") -> dict[str, Column]:
    """Uncertainty of the log total, log ambient, shares, ratios and log ratios."""
    r = {c: rel(f"u_{c}", f"{c}_mean") for c in MEASURED}
    r_total = rel(u_total, "total_mean")
    out = {"u_log_total": r_total, "u_log_ambient": r["ambient"]}
    for c in CHANNELS:
        out[f"u_{c}_norm"] = over_eps(f"{c}_mean", "total_mean") * rss(r[c], r_total)
    for x, y in PAIRS:
        out[f"u_{x}_over_{y}"] = over_eps(f"{x}_mean", f"{y}_mean") * rss(r[x], r[y])
    for x, y in PAIRS:
        out[f"u_log_{x}_over_{y}"] = rss(r[x], r[y])
    return out


def systematic_columns() -> dict[str, Column]:
    """Relative current uncertainty and per-channel ADC non-linearity."""
    out = {"u_log_current": over_eps(F.lit(CURRENT_UNCERTAINTY_UA), "current_uA")}
    for c in CHANNELS + ["ambient"]:
        out[f"u_{c}_inl"] = over_eps(F.lit(INL_COUNTS), f"{c}_mean")
    out["u_inl"] = rss(*[out[f"u_{c}_inl"] for c in CHANNELS + ["ambient"]])
    return out


def with_uncertainty_terms(batches: DataFrame, with_ambient: bool = False) -> DataFrame:
    """Add every propagated and systematic term and the combined ``u_sample``.

    With ``with_ambient`` the ambient term joins ``u_total`` before the log
    total's uncertainty is formed.
    """
    df = batches
    if with_ambient:
        df = df.withColumn("u_total", rss("u_R", "u_G", "u_B", "u_ambient"))
    df = df.withColumns(feature_uncertainty_columns())
    df = df.withColumns(systematic_columns())
    return df.withColumn("u_sample", rss(*TRAINING_TERMS))


def feature_uncertainty(batches: DataFrame) -> DataFrame:
    cols = feature_uncertainty_columns()
    return batches.select(*BATCH_KEY, *[cols[n].alias(n) for n in FEATURE_UNCERTAINTY])


def systematic_uncertainty(batches: DataFrame) -> DataFrame:
    cols = systematic_columns()
    return batches.select(*BATCH_KEY, *[cols[n].alias(n) for n in SYSTEMATIC])


def total_noise_terms(batches: DataFrame) -> DataFrame:
    """Alternative whole-signal terms: non-linearity and ADC noise over the total."""
    return batches.select(*BATCH_KEY,
                          over_eps(F.lit(TOTAL_INL_COUNTS), "total_mean").alias("u_total_inl"),
                          over_eps(F.lit(TOTAL_NOISE_COUNTS), "total_mean").alias("u_total_noise"))


def sample_uncertainty(batches: DataFrame, with_ambient: bool = False) -> DataFrame:
    return with_uncertainty_terms(batches, with_ambient).select(*BATCH_KEY, "u_sample")


def live_sample_uncertainty_column() -> Column:
    """Short live form: log total and the three log-ratio terms only."""
    cols = feature_uncertainty_columns()
    return rss(*[cols[n] for n in LIVE_TERMS])


# --- DuckDB renderings over ``batches``. ------------------------------------

def _sql_rel(u: str, x: str) -> str:
    return f"({u} / NULLIF({x} + 1e-9, 0))"


def sql_feature_uncertainty(u_total: str = "u_total") -> dict[str, str]:
    r = {c: _sql_rel(f"u_{c}", f"{c}_mean") for c in MEASURED}
    rt = _sql_rel(u_total, "total_mean")
    rss2 = lambda a, b: f"sqrt(power({a}, 2) + power({b}, 2))"
    out = {"u_log_total": rt, "u_log_ambient": r["ambient"]}
    for c in CHANNELS:
        out[f"u_{c}_norm"] = f"({c}_mean / NULLIF(total_mean + 1e-9, 0)) * {rss2(r[c], rt)}"
    for x, y in PAIRS:
        out[f"u_{x}_over_{y}"] = f"({x}_mean / NULLIF({y}_mean + 1e-9, 0)) * {rss2(r[x], r[y])}"
    for x, y in PAIRS:
        out[f"u_log_{x}_over_{y}"] = rss2(r[x], r[y])
    return out


def sql_systematic() -> dict[str, str]:
    out = {"u_log_current": "(40.0 / NULLIF(current_uA + 1e-9, 0))"}
    for c in CHANNELS + ["ambient"]:
        out[f"u_{c}_inl"] = f"(4.0 / NULLIF({c}_mean + 1e-9, 0))"
    out["u_inl"] = "sqrt(" + " + ".join(f"power({out[f'u_{c}_inl']}, 2)"
                                        for c in CHANNELS + ["ambient"]) + ")"
    return out


def sql_u_sample(u_total: str = "u_total") -> str:
    terms = {**sql_feature_uncertainty(u_total), **sql_systematic()}
    return "sqrt(" + " + ".join(f"power({terms[t]}, 2)" for t in TRAINING_TERMS) + ")"
