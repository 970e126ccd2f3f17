"""Prepare a folder's documents for training: five steps, each written before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.byte_repeats import with_repeats_removed
from starmart.llm.language import with_known_language
from starmart.llm.near_copies import one_of_each_group
from starmart.llm.phrase_index import without_benchmark_text
from starmart.llm.piece_encoding import as_pieces
from starmart.llm.storage import stored

STAGES = [
    ("language", with_known_language),
    ("near copies", one_of_each_group),
    ("repeated strings", with_repeats_removed),
    ("benchmark text", without_benchmark_text),
    ("piece encoding", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All steps over the ``documents`` table of a folder: piece ids of what is kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stored(step(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
