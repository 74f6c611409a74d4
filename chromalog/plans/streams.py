"""Streaming jobs run to completion over what has landed, restartable.

Each job starts a Structured Streaming query with a checkpoint below the shared
output folder, processes every file available now, stops, and returns the
final table.  Measurement summaries that still wait for an event-time time-out
when the input ends are drained (see ``streaming.live.drain_open``).  Running a job
again resumes from its checkpoint: files already processed are not read again, no
row is written twice, and only measurements with new readings are summarised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chromalog.operators import live as lv
from chromalog.operators import models as md
from chromalog.plans.log_store import folder_tag
from chromalog.plans.scoring import CASCADE_COLOUR, CASCADE_DISTANCE, LIVE_NAMES, models_of
from chromalog.plans.training import load_recipe_bundle
from chromalog.session import output_path
from chromalog.streaming import frames as sf
from chromalog.streaming import live as sl


#: Columns that a classified measurement keeps from its summary.
CLASSIFIED = ["measurement_id", "device_id", "n", "status", *lv.REPORT_COLUMNS, "text", "u_sample"]


def _paths(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    tag = folder_tag(folder)
    return output_path(spark, "streams", tag, name), output_path(spark, "streams", tag,
                                                                 "_checkpoints", name)


def stream_ingest_live(spark: SparkSession, folder: str) -> DataFrame:
    """Append live bench readings to a table once each, surviving restarts."""
    table, checkpoint = _paths(spark, folder, "live_readings")
    source = sl.live_source(spark, folder)
    sl.ingest_live(source, table, checkpoint).awaitTermination()
    return sl.read_ingested(spark, table)


def _emissions(spark: SparkSession, folder: str, name: str, transform=None) -> DataFrame:
    """Latest summary of each measurement, corrected for readings that landed too late for the stream."""
    stream_ingest_live(spark, folder)
    # The state of a checkpoint can't change its form, so this form has a checkpoint of its own.
    path, checkpoint = _paths(spark, folder, name)[0], _paths(spark, folder, f"{name}_by_part")[1]
    table, corrections = _paths(spark, folder, "live_readings")[0], _paths(spark, folder, f"{name}_corrections")[1]
    source = sl.live_source(spark, folder)
    sl.write_emissions(sl.measurement_emissions(source), path, checkpoint, transform).awaitTermination()
    sl.write_corrections(spark, table, path, corrections, transform).awaitTermination()
    sl.drain_open(spark, table, path, transform)
    return sl.latest_emissions(spark, path)


def stream_batch_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of each live measurement, emitted when complete or timed out."""
    return _emissions(spark, folder, "measurement_stats").select(*lv.STATS_COLUMNS)


def live_device_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Completed measurements and mean signal per device and event-time hour."""
    return lv.device_hourly(stream_batch_stats(spark, folder))


def stream_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Colour and class probabilities of each live measurement with its value report."""
    colour = load_recipe_bundle(spark, folder, CASCADE_COLOUR)

    def classify(stats: DataFrame) -> DataFrame:
        known = md.with_features(stats, LIVE_NAMES, colour.manifest.features)
        known = known.withColumns({"u_sample": lv.live_sample_uncertainty_column(), "text": lv.report_text()})
        return md.predict_class(known, colour, CLASSIFIED).select(
            "measurement_id", "device_id", "n", "status", "predicted", "probability", *CLASSIFIED[4:])

    return _emissions(spark, folder, "classified", classify)


def stream_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Colour, then distance given that colour, with a status, per live measurement."""
    colour, distance = models_of(spark, folder, CASCADE_COLOUR, CASCADE_DISTANCE)

    def cascade(stats: DataFrame) -> DataFrame:
        return md.predict_cascade(stats, colour, distance, LIVE_NAMES,
                                  keep=["measurement_id", "device_id", "n"])

    return _emissions(spark, folder, "cascade", cascade)


def stream_decode_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Decode serial reply frames as they land; readings and rejects to two tables."""
    readings, checkpoint = _paths(spark, folder, "frame_readings")
    rejects, _ = _paths(spark, folder, "frame_rejects")
    source = sf.frame_source(spark, folder)
    sf.decode_frames_stream(source, readings, rejects, checkpoint).awaitTermination()
    return sf.read_decoded(spark, readings, rejects)

