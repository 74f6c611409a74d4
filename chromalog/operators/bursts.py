"""ADC bursts behind single readings: burst means and ambient-subtracted readings.

Each reading is four bursts of samples: dark (``OFF``) and lit by the red,
green and blue LED.  Repeated sample rows are identical copies; they collapse
in the map-side part of the aggregate, so a burst sent many times costs no
extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PHASES = ["OFF", "R", "G", "B"]


def burst_means(samples: DataFrame) -> DataFrame:
    """Distinct sample count and mean ADC count per (reading, phase)."""
    uniq = F.collect_set(F.struct("sample_index", "adc"))
    per = samples.groupBy("reading_id", "phase").agg(uniq.alias("_s"))
    total = F.aggregate("_s", F.lit(0).cast("bigint"), lambda acc, x: acc + x["adc"])
    n = F.size("_s")
    return per.select("reading_id", "phase", n.cast("bigint").alias("n"),
                      (total / n).alias("mean_adc"))


def readings_from_bursts(means: DataFrame) -> DataFrame:
    """One reading per id with all four bursts: ambient = dark mean, X = lit mean - ambient."""
    pivot = means.groupBy("reading_id").agg(
        *[F.max(F.when(F.col("phase") == p, F.col("mean_adc"))).alias(f"_m{p}") for p in PHASES],
        *[F.max(F.when(F.col("phase") == p, F.col("n"))).alias(f"_n{p}") for p in PHASES])
    complete = None
    for p in PHASES:
        c = F.col(f"_m{p}").isNotNull()
        complete = c if complete is None else complete & c
    out = pivot.filter(complete).select(
        "reading_id", F.col("_mOFF").alias("ambient"),
        *[(F.col(f"_m{p}") - F.col("_mOFF")).alias(p) for p in ["R", "G", "B"]],
        F.least(*[F.col(f"_n{p}") for p in PHASES]).alias("n_min"))
    return out.select("reading_id", "ambient", "R", "G", "B",
                      (F.col("R") + F.col("G") + F.col("B")).alias("total"), "n_min")


def readings_missing_bursts(means: DataFrame) -> DataFrame:
    """Reading ids lacking at least one of the four bursts, with the phases present."""
    present = means.groupBy("reading_id").agg(F.array_sort(F.collect_set("phase")).alias("phases"))
    return present.filter(F.size(F.array_intersect("phases", F.array(*[F.lit(p) for p in PHASES])))
                          < len(PHASES))
