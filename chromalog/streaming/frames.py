"""Decoding serial reply frames continuously as they land.

Decoding is stateless, so each micro-batch is decoded on its own; good
readings and rejected frames go to two tables, each written under the batch id
with overwrite so a batch replayed after a restart replaces its own output.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chromalog.sources.frames import decode_reading_frames
from chromalog.sources.tables import if_there, stream_table

DECODED = ["frame_id", "device_id", "received_at", "ambient", "R", "G", "B", "total", "reason"]


def frame_source(spark: SparkSession, folder: str, name: str = "reading_frames",
                 files_per_trigger: int | None = None) -> DataFrame:
    """Stream the serial-frame table of ``folder`` as its files land."""
    return stream_table(spark, folder, name, files_per_trigger)


def _write(readings: str, rejects: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_reading_frames(batch).select(*DECODED).withColumn(
            "batch_id", F.lit(batch_id))
        decoded.persist()
        try:
            (decoded.filter(F.col("reason").isNull()).write.mode("overwrite")
             .parquet(posixpath.join(readings, f"batch_id={batch_id}")))
            (decoded.filter(F.col("reason").isNotNull()).write.mode("overwrite")
             .parquet(posixpath.join(rejects, f"batch_id={batch_id}")))
        finally:
            decoded.unpersist()
    return write


def decode_frames_stream(source: DataFrame, readings: str, rejects: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    writer = (source.writeStream.foreachBatch(_write(readings, rejects))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_decoded(spark: SparkSession, readings: str, rejects: str) -> DataFrame:
    """All decoded frames written so far: good readings and rejects."""
    # One side doesn't exist yet where nothing has landed.
    parts = [if_there(lambda path=path: spark.read.parquet(path).select(*DECODED)) for path in (readings, rejects)]
    return reduce(DataFrame.unionByName, [p for p in parts if p is not None])
