"""Batch summaries: one row per batch of repeated readings.

All aggregates here are algebraic (count, mean, sample variance), so Spark
computes them with a partial aggregate before the shuffle on the batch key.
A key that holds a large share of all rows (a long session re-running the
same settings) is therefore combined map-side and never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromalog.functions.numeric import ln_eps, rss
from chromalog.schema import BATCH_KEY, CHANNELS, MEASURED


def _keyed(readings: DataFrame, keys: list[str]) -> DataFrame:
    # Grouping keeps NULL keys; a reading without a session or repeat is in no batch.
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return readings.filter(cond)


def _std(c: str):
    # Sample standard deviation, 0 for a single reading.
    return F.coalesce(F.stddev_samp(c), F.lit(0.0))


def batch_stats(readings: DataFrame, keys: list[str] = BATCH_KEY,
                channels: list[str] = MEASURED, keep_non_positive: bool = False,
                with_total_spread: bool = False) -> DataFrame:
    """Means, sample spreads, counts and standard uncertainties per batch.

    ``u_X = X_std / sqrt(n)``; ``total_mean`` is the sum of the channel means and
    ``u_total`` the root sum of squares of the channel uncertainties (ambient
    excluded).  Batches whose ``total_mean`` is not positive are dropped unless
    ``keep_non_positive``.  ``with_total_spread`` adds ``total_std``, the sample
    spread of the row-level total, in the same aggregate.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"{c}_mean") for c in channels]
    aggs += [_std(c).alias(f"{c}_std") for c in channels]
    if with_total_spread:
        aggs.append(_std("total").alias("total_std"))
    out = _keyed(readings, keys).groupBy(*keys).agg(*aggs)
    out = out.withColumn("total_mean", sum(F.col(f"{c}_mean") for c in CHANNELS))
    if not keep_non_positive:
        out = out.filter(F.col("total_mean") > 0)
    out = out.withColumns({f"u_{c}": F.col(f"{c}_std") / F.sqrt(F.greatest(F.col("n"), F.lit(1)))
                           for c in channels})
    out = out.withColumn("u_total", rss(*[f"u_{c}" for c in CHANNELS]))
    return out


SUMMARY_COLUMNS = (BATCH_KEY + ["n"] + [f"{c}_mean" for c in MEASURED] + ["total_mean"]
                   + [f"{c}_std" for c in MEASURED] + [f"u_{c}" for c in MEASURED] + ["u_total"])


def summarise_batches(readings: DataFrame) -> DataFrame:
    """The shared batch table: means, spreads, counts and standard uncertainties."""
    return batch_stats(readings).select(*SUMMARY_COLUMNS)


def batch_means(readings: DataFrame, keys: list[str] = BATCH_KEY) -> DataFrame:
    """Mean of every measured column per batch (positive total only)."""
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"{c}_mean") for c in MEASURED]
    out = _keyed(readings, keys).groupBy(*keys).agg(*aggs)
    out = out.withColumn("total_mean", sum(F.col(f"{c}_mean") for c in CHANNELS))
    return out.filter(F.col("total_mean") > 0)


def batch_total_spread(readings: DataFrame, keys: list[str] = BATCH_KEY) -> DataFrame:
    """Mean and sample spread of the row-level total per batch, no filter.

    Unlike ``u_total`` this spread keeps correlation between the channels.
    """
    out = _keyed(readings, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("total").alias("total_mean"),
        _std("total").alias("total_std"))
    return out.withColumn("log_total_std", ln_eps("total_std"))


def standard_errors(batches: DataFrame) -> DataFrame:
    """Standard uncertainty of each channel mean: ``X_std / sqrt(max(n, 1))``."""
    return batches.select(*BATCH_KEY, *[
        (F.col(f"{c}_std") / F.sqrt(F.greatest(F.col("n"), F.lit(1)))).alias(f"u_{c}")
        for c in MEASURED])


def total_uncertainty(batches: DataFrame) -> DataFrame:
    """Uncertainty of the mean total without and with the ambient term."""
    return batches.select(*BATCH_KEY, rss("u_R", "u_G", "u_B").alias("u_total"),
                          rss("u_R", "u_G", "u_B", "u_ambient").alias("u_total_amb"))


# --- SQL statements of the same summaries (DuckDB), over ``readings``. ------

def _sql_std(c: str) -> str:
    return f"coalesce(stddev_samp({c}), 0)"


BATCH_TABLE_SQL_CTE = f"""
batch_raw AS (
  SELECT {', '.join(BATCH_KEY)}, CAST(count(*) AS BIGINT) AS n,
    {', '.join(f'avg({c}) AS {c}_mean' for c in MEASURED)},
    {', '.join(f'{_sql_std(c)} AS {c}_std' for c in MEASURED)}
  FROM readings WHERE session_id IS NOT NULL AND repeat_id IS NOT NULL
  GROUP BY {', '.join(BATCH_KEY)}
),
batches AS (
  SELECT *, R_mean + G_mean + B_mean AS total_mean,
    {', '.join(f'{c}_std / sqrt(n) AS u_{c}' for c in MEASURED)},
    sqrt(power(R_std / sqrt(n), 2) + power(G_std / sqrt(n), 2) + power(B_std / sqrt(n), 2)) AS u_total
  FROM batch_raw WHERE R_mean + G_mean + B_mean > 0
)"""
