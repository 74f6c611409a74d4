"""Model bundles: a fitted MLlib pipeline plus a JSON manifest.

The manifest records what scoring needs besides the pipeline itself: the task,
the ordered feature list, class labels, one-hot levels, whether the target is
log distance, the trained distance range, and the range of signals seen per colour
and current.  Both parts are written through Spark, so a bundle lives on whatever
file system the cluster shares.
"""

from __future__ import annotations

import json
import posixpath
from dataclasses import asdict, dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

MANIFEST_VERSION = 2


@dataclass
class Manifest:
    task: str                      # "class" or "distance"
    features: list[str]            # model input columns, in assembler order
    classes: list[str] = field(default_factory=list)   # class labels, index order
    levels: list[str] = field(default_factory=list)    # one-hot levels (distance models)
    log_target: bool = False
    trained_range: tuple[float, float] | None = None
    # Colour, current, lowest and highest mean total of the units trained on.
    signal_ranges: list[tuple[str, float, float, float]] = field(default_factory=list)
    rounds: int = 0                # boosting rounds, 0 for a forest
    recipe: str = ""
    version: int = MANIFEST_VERSION

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "Manifest":
        data = json.loads(text)
        if data.get("version") != MANIFEST_VERSION:
            raise ValueError(f"unsupported bundle manifest version {data.get('version')}")
        if data.get("task") not in ("class", "distance"):
            raise ValueError(f"bad bundle task {data.get('task')!r}")
        if not data.get("features"):
            raise ValueError("bundle manifest lists no features")
        if data.get("trained_range") is not None:
            data["trained_range"] = tuple(data["trained_range"])
        data["signal_ranges"] = [tuple(r) for r in data["signal_ranges"]]
        return Manifest(**data)


@dataclass
class Bundle:
    model: PipelineModel
    manifest: Manifest


def save_bundle(spark: SparkSession, bundle: Bundle, path: str) -> None:
    """Write the pipeline and its manifest below ``path`` (one folder per bundle)."""
    bundle.model.write().overwrite().save(posixpath.join(path, "model"))
    (spark.createDataFrame([(bundle.manifest.to_json(),)], "manifest string").coalesce(1)
     .write.mode("overwrite").text(posixpath.join(path, "manifest")))


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Restore a bundle and validate its manifest."""
    text = spark.read.text(posixpath.join(path, "manifest")).first()[0]
    manifest = Manifest.from_json(text)
    return Bundle(PipelineModel.load(posixpath.join(path, "model")), manifest)
