"""Exact and approximate quantiles that scale with the table.

Spark's exact ``percentile`` aggregate keeps every value of a group in one
buffer, so a group holding a third of all rows would sit in one task.
:func:`exact_quantiles` ranks only the values close to a quantile.  For any other
ranks, :func:`order_statistics` selects them:

1. range-partition the values on ``(group, value, tie-break)``: a large
   group is cut into many value ranges, each in its own task, and a long run
   of one value is cut too;
2. count rows per (partition, group) block, a table of at most
   ``partitions + groups`` rows, and turn the counts into each block's
   starting rank;
3. keep only the blocks that hold a wanted rank, number their rows, and pick
   the wanted ones.

Every step is a DataFrame operation.  The small tables in steps 2 and 3 join
without a hint; adaptive execution broadcasts them once their measured size
proves small.  Quantiles are interpolated linearly between the order statistics at
position ``q * (n - 1)``, which matches NumPy's default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chromalog.session import materialize

# Seed of the tie-break among equal values.
TIE_SEED = 17

# A sketch's ranks are off by n / SKETCH at most; quantiles are looked for within MARGIN * n of theirs,
# which is ten times as much.  Groups of up to FEW values need no sketch.
SKETCH, MARGIN, FEW = 10_000, 0.001, 10_000
# Groups whose sketched values every task may hold.
MOST_SENT = 100_000


def _on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    # NULL-safe equality: a NULL group is a group like any other.
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def _renamed(df: DataFrame, cols: list[str], prefix: str) -> DataFrame:
    """Copy of ``df`` with the named columns prefixed, so joins of related frames stay unambiguous."""
    return df.select(*[F.col(c).alias(prefix + c) if c in cols else F.col(c) for c in df.columns])


def _keys_on(left: DataFrame, right: DataFrame, keys: list[str], prefix: str) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[prefix + k])
    return cond


def range_partitioned(base: DataFrame, by: list[str], parts: int) -> DataFrame:
    """``base`` (group columns and ``_v``) range-partitioned on group, value and a tie-break.

    A random tie-break spreads a run of equal values (a clipped channel, say)
    over several range partitions instead of one; the value at a rank does not
    depend on the order among equal values.  ``base`` must be checkpointed, so a
    retried task draws the same numbers.  Adds ``_tie`` and ``_pid``.
    """
    return (base.withColumn("_tie", F.rand(TIE_SEED))
            .repartitionByRange(parts, *[F.col(b) for b in by], F.col("_v"), F.col("_tie"))
            .withColumn("_pid", F.spark_partition_id()))


def order_statistics(df: DataFrame, value: str, wanted: DataFrame,
                     by: list[str] | None = None, partitions: int | None = None,
                     materialized: bool = False) -> DataFrame:
    """Values at given 0-based ranks of ``value`` within each group.

    ``wanted`` has the group columns, an id column ``_i`` and ``_rank``; the
    result adds ``_v``, the value at that rank in ascending order (NULLs left
    out).  Ranks outside ``[0, n)`` give no row.
    """
    by = list(by or [])
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = df.select(*by, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    if not materialized:
        # The selection reads the values in several branches: compute them once.
        base = materialize(base)

    # Each run of a range partitioning samples its own borders, so the partition ids are
    # stored with the rows: counting and picking must see the same ones.
    ranged = materialize(range_partitioned(base, by, parts))
    blocks = ranged.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_cnt"))
    # A group spans at most all partitions, so each window partition is small.
    order = Window.partitionBy(*by).orderBy("_pid") if by else Window.orderBy("_pid")
    blocks = blocks.withColumn("_start", F.sum("_cnt").over(order) - F.col("_cnt"))

    bl = _renamed(blocks, by + ["_pid"], "_b")
    hit = wanted.join(bl, _keys_on(wanted, bl, by, "_b")
                      & (wanted["_rank"] >= bl["_start"])
                      & (wanted["_rank"] < bl["_start"] + bl["_cnt"]))
    hit = hit.select(*by, "_i", F.col("_b_pid").alias("_pid"),
                     (F.col("_rank") - F.col("_start")).alias("_local"))

    needed = _renamed(hit.select("_pid", *by).distinct(), by + ["_pid"], "_n")
    rows = ranged.join(needed, _keys_on(ranged, needed, ["_pid"] + by, "_n"), "left_semi")
    local = Window.partitionBy("_pid", *by).orderBy("_v", "_tie")
    rows = rows.withColumn("_local", F.row_number().over(local) - 1)
    rows = _renamed(rows, by + ["_pid", "_local"], "_r")
    picked = hit.join(rows, _keys_on(hit, rows, ["_pid", "_local"] + by, "_r"))
    return picked.select(*by, "_i", "_v")


def exact_quantiles(df: DataFrame, value: str, probs: list[float], by: list[str] | None = None,
                    names: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """One row per group: ``n`` (non-NULL values) and one column per probability.

    Reads ``df`` twice and moves few of its rows.  A sketch first says between which two
    values each quantile lies.  Values below are then only counted, and those between are
    ranked, in ``partitions`` tasks if given; all values of a group of up to FEW are.
    """
    by = list(by or [])
    names = names or [f"q{i}" for i in range(len(probs))]
    base = df.select(*by, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    # NaN comes after infinity in the order of values; sketches only know numbers.
    rough = F.nanvl(F.col("_v").cast("double"), F.lit(float("inf")))
    ends = [min(max(p + d, 0.0), 1.0) for p in probs for d in (-MARGIN, MARGIN)]
    near = materialize(base.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                             F.percentile_approx(rough, ends, SKETCH).alias("_ends")))
    near = _renamed(near, by, "_n")
    rows = base.join(F.broadcast(near) if near.count() <= MOST_SENT else near, _keys_on(base, near, by, "_n"))

    def placed(j: int) -> Column:
        """The value if it may be the j-th quantile, NULL if it is below; nothing if it is above."""
        low, high, few = F.col("_ends")[2 * j], F.col("_ends")[2 * j + 1], F.col("n") <= FEW
        return F.when(few | (rough <= high), F.struct(F.lit(j).alias("_j"), F.when(few | (rough >= low), F.col("_v")).alias("_x")))

    at = F.explode(F.filter(F.array(*[placed(j) for j in range(len(probs))]), lambda x: x.isNotNull()))
    counts = rows.select(*by, "n", at.alias("_at")).groupBy(*by, "n", "_at._j", "_at._x").agg(F.count(F.lit(1)).alias("_cnt"))
    if partitions:
        counts = counts.repartition(partitions, *by, "_j")
    upto = F.sum("_cnt").over(Window.partitionBy(*by, "_j").orderBy(F.asc_nulls_first("_x")))
    counts = counts.withColumn("_upto", upto)

    def ranked(j: int, rank: Column) -> Column:
        hit = (F.col("_j") == j) & (rank < F.col("_upto")) & (rank >= F.col("_upto") - F.col("_cnt"))
        return F.max(F.when(hit, F.col("_x")))

    def quantile(j: int) -> Column:
        """Linear interpolation between the neighbouring order statistics."""
        position = F.lit(float(probs[j])) * (F.col("n") - 1)
        first = F.floor(position)
        v0, v1 = ranked(j, first), ranked(j, F.least(first + 1, F.col("n") - 1))
        return v0 + (position - first) * (v1 - v0)

    return counts.groupBy(*by, "n").agg(*[quantile(j).alias(name) for j, name in enumerate(names)])


def approx_quantiles(df: DataFrame, value: str, probs: list[float], by: list[str] | None = None,
                     names: list[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """Sketch-based quantiles: rank error at most ``n / accuracy``, exact ``n``.

    The sketch merges partial aggregates, so a hot group never collects in one task.
    """
    by = list(by or [])
    names = names or [f"q{i}" for i in range(len(probs))]
    agg = F.percentile_approx(value, [float(p) for p in probs], accuracy).alias("_qs")
    out = df.filter(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), agg)
    return out.select(*by, "n", *[F.col("_qs")[i].alias(n) for i, n in enumerate(names)])
