"""Running numpy code over documents in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromalog.llm.text import slices, texts_of

#: Rows Spark hands to Python at once; texts of a batch are then taken a few MB at a time.
BATCH_ROWS = 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def map_texts(rows: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str, text: str = "text", most: int = 4 << 20) -> DataFrame:
    """Apply ``work`` to record batches whose texts take about ``most`` bytes together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = texts_of(batch.column(batch.schema.get_field_index(text))).at
            for i, j in slices(at, most):
                out = work(batch.slice(i, j - i))
                if out is not None and out.num_rows:
                    yield out

    return rows.mapInArrow(run, schema)


def held_out(doc_id: str, parts: int, part: int):
    """Whether crc32 of the id, as text, leaves ``part`` when divided by ``parts``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, parts: int, part: int, most: int) -> DataFrame:
    """(doc_id, text, label) of up to ``most`` labelled documents outside the held-out part.

    The documents are those whose id has the smallest hashes, so the choice is the same in
    every run and independent of order. Repeated labels of one id count once; an id
    labelled both 0 and 1 counts as 1. ``most`` bounds the broadcast side of the join.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id", parts, part))
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    return documents.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
