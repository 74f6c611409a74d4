"""Stored intermediate results."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from chromalog.session import materialize


def _shuffle_files(spark) -> set[str]:
    jvm = spark._jvm
    files = jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {f.getName() for f in jvm.scala.jdk.javaapi.CollectionConverters.asJava(files) if f.getName().startswith("shuffle_")}


def test_materialize_leaves_no_shuffle_files(spark):
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    before = _shuffle_files(spark)
    stored = materialize(counts)
    until = time.time() + 10
    while _shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before
    # Both the stored rows and the query they came from can still be read.
    assert sorted(stored.collect()) == sorted(counts.collect()) == [(k, 100) for k in range(10)]
