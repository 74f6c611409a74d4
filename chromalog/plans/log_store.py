"""The capture log as stored tables that all reports share.

The text log is parsed once into a table with every distinct row: typed values, the reason
of a rejection and how often the row was logged. Batch summaries are stored beside it.
Both are built again only when the log's files or the parsing rules have changed, as new
versions: a result opened before a rebuild still reads afterwards.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chromalog.operators import batches as bt
from chromalog.schema import RAW_FIELDS, READING_COLUMNS
from chromalog.session import output_path
from chromalog.sources import sensor_log as sl
from chromalog.sources.tables import if_there, table_path
from chromalog.sources.versions import in_service, new_folder, put_in_service

PARSED_SCHEMA = T.StructType([*sl.READINGS_SCHEMA, T.StructField("reason", T.StringType()),
                              T.StructField("copies", T.LongType()), T.StructField("raw_line", T.StringType()),
                              T.StructField("accepted", T.BooleanType())])


#: Log rows that one task compares with each other, on average.
ROWS_PER_PART = 75_000

#: Raise this when the parsing rules change, so that stored tables are built again.
RULES = 1


def parts_for(rows: int, least: int) -> int:
    """Parts to compare log rows in: as many as keep a task's memory the same however long the log is."""
    return max(least, -(-rows // ROWS_PER_PART))


def folder_tag(folder: str) -> str:
    """Stable short name for an input folder, so outputs of different inputs never mix."""
    base = posixpath.basename(folder.rstrip("/")) or "root"
    return f"{base}-{hashlib.sha1(folder.encode()).hexdigest()[:8]}"


def log_source(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    """Path and raw rows of the log: ``sensor_log.parquet``, else the CSV file or files ``sensor_log.csv``."""
    path = table_path(folder, "sensor_log")
    rows = if_there(lambda: spark.read.parquet(path))
    if rows is None:
        path = posixpath.join(folder.rstrip("/"), "sensor_log.csv")
        rows = sl.read_log_csv(spark, path)
    return path, rows


def files_state(spark: SparkSession, path: str) -> str:
    """Changes with RULES, and when a file below ``path`` is added, removed or written again; reads no contents."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    mark = F.xxhash64("path", "modificationTime", "length").cast("decimal(20,0)")
    return "{}:{}:{}".format(RULES, *files.agg(F.count(F.lit(1)), F.sum(mark)).first())


def _built(spark: SparkSession, path: str, state: str, rows: Callable[[], DataFrame], by: list[str],
           rebuild: bool) -> str:
    """Folder that holds ``rows``, partitioned by the columns ``by``; built unless ``state`` is in service."""
    found = in_service(spark, path)
    if found and found.state == state and not rebuild:
        return found.folder
    folder = new_folder(path)
    rows().write.partitionBy(*by).parquet(folder)
    put_in_service(spark, folder, state)
    return folder


def log_state(spark: SparkSession, folder: str) -> str:
    """State of the capture log of ``folder``; what is made from the log is out of date once it changes."""
    return files_state(spark, log_source(spark, folder)[0])


def distinct_by_session(raw: DataFrame, least: int) -> DataFrame:
    """Distinct log rows with their ``copies``, each session in one task, or a few if it is large.

    A stored log is so well compressed that one task may read many millions of rows. They are
    dealt out before they are compared, so that no task holds all distinct ones it has read.
    Dealt by session, they are written by session without moving again.
    """
    sizes = raw.groupBy("session_id").count()
    rows = sizes.agg(F.sum("count")).first()[0] or 0
    # Sessions larger than a part, so at most one for each part.
    large = sizes.filter(F.col("count") > ROWS_PER_PART).select(
        F.col("session_id").alias("_large"), F.ceil(F.col("count") / ROWS_PER_PART).alias("_shares"))
    dealt = raw.join(F.broadcast(large), F.col("session_id").eqNullSafe(F.col("_large")), "left").select(
        *RAW_FIELDS, F.pmod(F.xxhash64(*RAW_FIELDS), F.coalesce("_shares", F.lit(1))).alias("_share"))
    dealt = dealt.repartition(parts_for(rows, least), "session_id", "_share")
    return dealt.groupBy("_share", *RAW_FIELDS).agg(F.count(F.lit(1)).alias("copies")).drop("_share")


def parsed_log(spark: SparkSession, folder: str, rebuild: bool = False) -> DataFrame:
    """Every distinct row of the log, by acceptance and session; ``raw_line`` is kept for rejected rows."""
    source, raw = log_source(spark, folder)
    path = output_path(spark, "readings", folder_tag(folder))

    def rows() -> DataFrame:
        counted = distinct_by_session(raw, int(spark.conf.get("spark.sql.shuffle.partitions")))
        accepted = F.col("reason").isNull()
        return sl.parse_log(counted, keep=("copies",)).select(
            *READING_COLUMNS, "reason", "copies", F.when(~accepted, sl.raw_line("raw_")).alias("raw_line"),
            accepted.alias("accepted"))

    stored = _built(spark, path, files_state(spark, source), rows, ["accepted", "session_id"], rebuild)
    return spark.read.schema(PARSED_SCHEMA).parquet(stored)


def readings(spark: SparkSession, folder: str, rebuild: bool = False) -> DataFrame:
    """Clean readings, one per distinct accepted log row."""
    return parsed_log(spark, folder, rebuild).filter("accepted").select(*READING_COLUMNS)


def batches(spark: SparkSession, folder: str, rebuild: bool = False) -> DataFrame:
    """The batch table: means, spreads, counts and standard uncertainties, by session."""
    rows = bt.summarise_batches(readings(spark, folder, rebuild))
    path = output_path(spark, "batches", folder_tag(folder))
    stored = _built(spark, path, log_state(spark, folder), lambda: rows.hint("rebalance", F.col("session_id")), ["session_id"], rebuild)
    return spark.read.schema(rows.schema).parquet(stored).select(*bt.SUMMARY_COLUMNS)
