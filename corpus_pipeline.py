"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder with the other tables) and returns the documents
it keeps; the last returns their pieces by sequence. Stages are written as Parquet below the
shared checkpoint folder, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from chromalog.llm import decontamination, near_duplicates, packing, quality, repeated_spans
from chromalog.llm.tasks import read_table
from chromalog.session import output_path

#: Documents with a lower score are dropped.
MIN_QUALITY = 0.3


def unused(documents: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``documents`` has it."""
    taken = {c.lower() for c in documents.columns}
    while name in taken:
        name += "_"
    return name


def keep_good(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model accepts."""
    model = quality.learn(documents, read_table(spark, folder, "labels"))
    score = unused(documents, "score")
    return quality.with_quality(documents, model, score).where(f"{score} >= {MIN_QUALITY}").drop(score)


def keep_one_of_each(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_of_each(documents)


def remove_repeats(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Texts without passages that an earlier document holds; n_chars follows the text."""
    removed = unused(documents, "removed")
    return repeated_spans.without_repeats(documents, removed).selectExpr(
        *(f"if({removed} > 0, char_length(text), n_chars) AS n_chars" if c == "n_chars" else f"`{c}`" for c in documents.columns)
    )


def remove_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.without_leaks(documents, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents by training sequence."""
    return packing.pack(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", remove_repeats),
    ("benchmark_leaks", remove_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    rows, root = read_table(spark, folder, "documents"), output_path(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, rows, folder).write.parquet(f"{root}/{name}")
        rows = spark.read.parquet(f"{root}/{name}")
    return rows
