"""Text dumps of ADC bursts: one integer per line, 512 lines per burst.

Each dump is split and numbered inside its own row with array functions, so
a dump never leaves the task that read it and no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BURST_SAMPLES = 512
WHITESPACE = " \t\n\r\f\x0b"


def dump_lines(dumps: DataFrame, text: str = "text") -> DataFrame:
    """Non-empty lines of each dump as an array, trailing CR removed."""
    lines = F.split(F.col(text), "\n")
    lines = F.transform(lines, lambda x: F.regexp_replace(x, "\r$", ""))
    lines = F.filter(lines, lambda x: F.btrim(x, F.lit(WHITESPACE)) != "")
    return dumps.withColumn("_lines", lines)


def read_adc_dumps(dumps: DataFrame, burst: int = BURST_SAMPLES) -> DataFrame:
    """One row per sample: burst number, index in the burst, value, and whether
    its burst is complete (a final partial burst is kept, flagged incomplete)."""
    lined = dump_lines(dumps)
    full = F.floor(F.size("_lines") / F.lit(burst))
    out = lined.select("dump_id", "board", full.alias("_full"),
                       F.posexplode("_lines").alias("_p", "_line"))
    return out.select(
        "dump_id", "board",
        F.floor(F.col("_p") / burst).cast("int").alias("burst"),
        (F.col("_p") % burst).cast("int").alias("sample_index"),
        F.btrim(F.col("_line"), F.lit(WHITESPACE)).try_cast("int").alias("adc"),
        (F.floor(F.col("_p") / burst) < F.col("_full")).alias("complete"))


def dump_burst_means(dumps: DataFrame, burst: int = BURST_SAMPLES) -> DataFrame:
    """Mean and sample spread of each complete burst, computed per dump row."""
    lined = dump_lines(dumps)
    full = F.floor(F.size("_lines") / F.lit(burst)).cast("int")
    numbers = F.when(full > 0, F.sequence(F.lit(0), full - 1))
    bursts = lined.select("dump_id", "board", "_lines", F.explode(numbers).alias("burst"))
    values = F.transform(F.slice("_lines", F.col("burst") * burst + 1, burst),
                         lambda x: F.btrim(x, F.lit(WHITESPACE)).try_cast("int"))
    b = bursts.select("dump_id", F.col("burst").cast("int"), "board", values.alias("_v"))
    n = F.size(F.filter("_v", lambda x: x.isNotNull()))
    total = F.aggregate("_v", F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0)))
    b = b.withColumn("_n", n).withColumn("_mean", total / F.col("_n"))
    sq = F.aggregate("_v", F.lit(0.0), lambda acc, x: acc + F.coalesce(
        (x - F.col("_mean")) * (x - F.col("_mean")), F.lit(0.0)))
    return b.select("dump_id", "burst", "board", F.col("_n").cast("int").alias("n"),
                    F.col("_mean").alias("mean_adc"),
                    F.when(F.col("_n") > 1, F.sqrt(sq / (F.col("_n") - 1))).alias("std_adc"))


def read_dump_files(spark, path: str, board: str = "") -> DataFrame:
    """Text dump files (one integer per line) as a dumps table, one row per file.

    Each file is read whole, so its lines keep their order; files are read in
    parallel.  ``dump_id`` is a stable hash of the file path.
    """
    files = spark.read.text(path, wholetext=True).withColumn("_file", F.input_file_name())
    return files.select(F.xxhash64("_file").alias("dump_id"), F.lit(board).alias("board"),
                        F.col("value").alias("text"), F.col("_file").alias("source_file"))
