"""Capture rows holding one array per channel, flattened to readings.

A capture row carries the batch metadata and four parallel arrays.  Flattening
is a ``posexplode`` of the zipped arrays inside the row's own task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromalog.schema import MEASURED

META = ["capture_id", "session_id", "repeat_id", "distance_mm", "target_id", "current_uA"]


def _usable_length():
    # Positions present in all four arrays; a NULL array makes the capture unusable.
    return F.least(*[F.size(c) for c in MEASURED])


def _complete():
    cond = None
    for c in MEASURED:
        ok = F.col(c).isNotNull()
        cond = ok if cond is None else cond & ok
    return cond


def flatten_capture_batches(captures: DataFrame) -> DataFrame:
    """One reading row per capture and position present in all four arrays."""
    usable = captures.filter(_complete())
    n = _usable_length()
    zipped = F.arrays_zip(*[F.slice(c, 1, n).alias(c) for c in MEASURED])
    out = usable.select(*META, F.col("captured_at").alias("event_time"),
                        F.posexplode(zipped).alias("sample_index", "_r"))
    return out.select(
        "capture_id", "event_time", "session_id", "repeat_id", "distance_mm", "target_id",
        "current_uA", F.col("sample_index").cast("bigint"),
        *[F.col(f"_r.{c}").alias(c) for c in MEASURED],
        (F.col("_r.R") + F.col("_r.G") + F.col("_r.B")).alias("total"))


def capture_array_issues(captures: DataFrame) -> DataFrame:
    """Captures with a NULL channel array or arrays of unequal length."""
    sizes = {c: F.size(c) for c in MEASURED}
    unequal = F.greatest(*sizes.values()) != F.least(*sizes.values())
    issue = F.when(~_complete(), "null_array").when(unequal, "unequal_length")
    return (captures.select("capture_id", *[F.when(F.col(c).isNotNull(), sizes[c])
                                            .alias(f"{c}_len") for c in MEASURED],
                            issue.alias("issue"))
            .filter(F.col("issue").isNotNull()))


def capture_spread(captures: DataFrame) -> DataFrame:
    """Population spread of the reading total per capture, from its own arrays (no shuffle)."""
    usable = captures.filter(_complete())
    n = _usable_length()
    totals = F.zip_with(F.zip_with(F.slice("R", 1, n), F.slice("G", 1, n), lambda a, b: a + b),
                        F.slice("B", 1, n), lambda a, b: a + b)
    t = usable.select("capture_id", totals.alias("_t")).filter(F.size("_t") >= 1)
    t = t.withColumn("_n", F.size("_t")).withColumn(
        "_mean", F.aggregate("_t", F.lit(0.0), lambda acc, x: acc + x) / F.col("_n"))
    sq = F.aggregate("_t", F.lit(0.0), lambda acc, x: acc + (x - F.col("_mean")) * (x - F.col("_mean")))
    return t.select("capture_id", F.col("_n").cast("bigint").alias("n"),
                    F.col("_mean").alias("total_mean"),
                    F.sqrt(sq / F.col("_n")).alias("total_std_pop"))


def channel_traces(flat: DataFrame) -> DataFrame:
    """Long table of every reading's channel values: one row per capture, channel, sample."""
    return flat.unpivot(["capture_id", "sample_index"], MEASURED, "channel", "value") \
        .select("capture_id", "channel", "sample_index", "value")
