"""Removal of word sequences that already occurred earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.columns import unpacked_slices, utf8
from starmart.llm.repeat_index import Units, covered, repeated_windows, texts_of
from starmart.llm.repeats import WindowShape

#: Words of the gram that anchors are chosen by.
GRAM_WORDS = 8


def words_of(column: pa.Array) -> list[list[bytes]]:
    """Words of each text as bytes, parted by ASCII white space."""
    data, offsets = utf8(column)
    return [bytes(data[a:b]).split() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]


def word_hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and where each text begins among them."""
    words = words_of(batch.column("text"))
    offsets = np.append(0, np.cumsum([len(x) for x in words]))
    flat = np.empty(offsets[-1], object)
    flat[:] = [w for x in words for w in x]
    return pd.util.hash_array(flat, categorize=False), offsets


def remove_repeated_words(docs: DataFrame, length: int = 20) -> DataFrame:
    """Remove each word covered by ``length`` consecutive words that also start earlier: in a
    document of smaller ``doc_id``, or earlier in the same document.

    Returns doc_id, n_words, ``kept`` (the remaining words joined by one space) and ``spans``
    (the maximal removed runs: begin and end in words). A null or empty text has no words; a
    row without doc_id is kept whole; equal rows give equal results; other columns are
    ignored. ``length`` must be at least 9."""
    if length <= GRAM_WORDS:
        raise ValueError(f"length must be over {GRAM_WORDS}")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in unpacked_slices(batch):
                kept, spans, sizes = [], [], []
                for row, words in enumerate(words_of(some.column("text"))):
                    begin, end = covered(some.column("repeats"), row, length)
                    edges = [0, *np.column_stack([begin, end]).ravel().tolist(), len(words)]
                    kept.append(b" ".join(w for a, b in zip(edges[::2], edges[1::2], strict=True) for w in words[a:b]))
                    spans.append([{"begin": a, "end": b} for a, b in zip(edges[1:-1:2], edges[2:-1:2], strict=True)])
                    sizes.append(len(words))
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))],
                    ["doc_id", "n_words", "kept", "spans"],
                )

    repeats = repeated_windows(texts_of(docs), WindowShape(length, GRAM_WORDS), Units(word_hashes, np.copy), within=True)
    return repeats.mapInArrow(cut, "doc_id long, n_words long, kept string, spans array<struct<begin:long,end:long>>")


def corpus_without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once runs of 20 words that occurred earlier are gone:
    doc_id, n_words, n_removed and the SHA-256 of the remaining words."""
    cleaned = remove_repeated_words(spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["begin"])
    return cleaned.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
