"""Stored results in versions, so that readers keep what they have opened.

A build writes to a new folder and never changes it afterwards. Once it is whole, a line in
the list of builds names that folder and the state of the input it was made from; the newest
line is in service. Lines are only ever added, so a reader always finds a whole version, a
build that stops half-way is never seen, and two builds at once don't disturb each other.
Earlier versions stay until whoever runs the store removes their folders.
"""

from __future__ import annotations

import posixpath
import time
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

from chromalog.sources.tables import if_there

BUILDS = "built bigint, name string, state string"


class Version(NamedTuple):
    folder: str
    state: str


def new_folder(path: str) -> str:
    """A folder below ``path`` that no other build uses."""
    return posixpath.join(path, f"version-{uuid.uuid4().hex}")


def put_in_service(spark: SparkSession, folder: str, state: str) -> None:
    """Make a finished build the one that readers open from now on."""
    path, name = posixpath.split(folder)
    line = spark.createDataFrame([(time.time_ns(), name, state)], BUILDS)
    line.coalesce(1).write.mode("append").json(posixpath.join(path, "builds"))


def in_service(spark: SparkSession, path: str) -> Version | None:
    """The newest finished build below ``path``, if there is one."""
    builds = if_there(lambda: spark.read.schema(BUILDS).json(posixpath.join(path, "builds")))
    newest = builds and builds.orderBy("built", ascending=False).first()
    return Version(posixpath.join(path, newest["name"]), newest["state"]) if newest else None
