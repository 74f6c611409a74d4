"""Reading the stored input tables by name."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def if_there(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None where its path does not exist. Other errors stay errors."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored Parquet table; filters and projections push into the scan."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """The named table as a file stream with its stored schema.

    A table stored as a folder of files streams that folder (new files are new
    data).  A table stored as one file streams its parent folder filtered to that
    file name, since a file stream source watches folders.
    """
    path = table_path(folder, name)
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    files = static.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)
