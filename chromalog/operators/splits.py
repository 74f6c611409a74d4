"""Train/test splits that are reproducible and exact in size per stratum.

Each unit (a batch, or a reading) gets a seeded 64-bit hash of its key.  In a
stratum of ``n`` units, the ``round(share * n)`` units with the smallest hash
are the test side.  The cut-off is the value at one rank of the hash within
the stratum, found with :func:`order_statistics`, so no stratum is ever sorted
in one task; the split itself is a join of one cut-off row per stratum.

Splits by group put all units of a capture session on one side.  Scores then show
how a model does on sessions it has never seen, not on repeats of seen ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromalog.operators.quantiles import order_statistics


def split_hash(unit: list[str], seed: int) -> F.Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in unit])


def stratified_split(df: DataFrame, stratum: str, unit: list[str], test_share: float = 0.2,
                     seed: int = 42, column: str = "split") -> DataFrame:
    """Add ``split`` = 'test' for ``round(test_share * n)`` units per stratum, else 'train'."""
    hashed = df.withColumn("_h", split_hash(unit, seed))
    counts = hashed.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n"))
    k = F.floor(F.lit(float(test_share)) * F.col("_n") + F.lit(0.5))
    wanted = counts.select(stratum, F.lit(0).alias("_i"), (k - 1).alias("_rank"), k.alias("_k"))
    cut = order_statistics(hashed, "_h", wanted.select(stratum, "_i", "_rank"), [stratum])
    cut = cut.select(F.col(stratum).alias("_stratum"), F.col("_v").alias("_cut"))
    joined = hashed.join(cut, hashed[stratum].eqNullSafe(cut["_stratum"]), "left")
    joined = joined.select(*hashed.columns, "_cut")
    is_test = F.coalesce(F.col("_h") <= F.col("_cut"), F.lit(False))
    return joined.withColumn(column, F.when(is_test, "test").otherwise("train")).drop("_h", "_cut")


def group_parts(df: DataFrame, group: str, sizes: Callable[[int], list[int]], seed: int = 42,
                column: str = "part") -> DataFrame:
    """Deal whole groups to parts 0, 1, ... in the order of a seeded hash of the group.

    ``sizes(n)`` says how many of n groups go to each part.  Which part a group gets depends on
    the set of groups and the seed alone.  A few cut-off hashes are all that reaches the driver,
    and rows get their part without a shuffle.
    """
    groups = df.select(group).distinct().withColumn("_h", split_hash([group], seed))
    ends, placed = [], 0
    for size in sizes(groups.count())[:-1]:
        placed += size
        ends.append(placed - 1)
    wanted = df.sparkSession.createDataFrame([(i, r) for i, r in enumerate(ends) if r >= 0], "_i int, _rank long")
    last = {r["_i"]: r["_v"] for r in order_statistics(groups, "_h", wanted).collect()} if ends else {}
    own = split_hash([group], seed)
    part = sum((F.when(own > last[i], 1).otherwise(0) if i in last else F.lit(1) for i in range(len(ends))), F.lit(0))
    return df.withColumn(column, part.cast("bigint"))


def group_split(df: DataFrame, group: str, test_share: float = 0.2, seed: int = 42,
                column: str = "split") -> DataFrame:
    """Add ``split``: a share of the groups goes to 'test', at least one unless there is only one."""

    def sizes(n: int) -> list[int]:
        test = min(max(1, round(test_share * n)), n - 1) if n > 1 else 0
        return [test, n - test]

    parts = group_parts(df, group, sizes, seed, "_part")
    return parts.withColumn(column, F.when(F.col("_part") == 0, "test").otherwise("train")).drop("_part")


def group_folds(df: DataFrame, group: str, folds: int = 5, seed: int = 42, column: str = "fold") -> DataFrame:
    """Add ``fold``: the groups in ``folds`` parts of almost equal size, fewer if there are fewer groups."""

    def sizes(n: int) -> list[int]:
        k = max(1, min(folds, n))
        return [n * (i + 1) // k - n * i // k for i in range(k)]

    return group_parts(df, group, sizes, seed, column)


def range_split(df: DataFrame, train: tuple[float, float] = (20.0, 60.0),
                test: tuple[float, float] = (80.0, 120.0), column: str = "split") -> DataFrame:
    """Extrapolation split: train on ``[train)``, test on ``[test]``; others left out."""
    d = F.col("distance_mm")
    label = (F.when((d >= train[0]) & (d < train[1]), "train")
             .when((d >= test[0]) & (d <= test[1]), "test"))
    return df.withColumn(column, label).filter(F.col(column).isNotNull())
