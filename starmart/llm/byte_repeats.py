"""Suffix-array removal of byte strings that earlier documents already have."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.llm.columns import unpacked_slices, utf8
from starmart.llm.repeat_index import Units, covered, repeated_windows, texts_of
from starmart.llm.repeats import WindowShape, scramble

#: Bytes of the gram that anchors are chosen by. A longer one is rarer by chance, but leaves
#: fewer positions to choose from, so more of them are indexed.
GRAM_BYTES = 24


def text_bytes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8(batch.column("text"))
    return np.frombuffer(data, np.uint8), offsets


def hashed_eights(data: np.ndarray) -> np.ndarray:
    """Hash of the eight bytes that start at each byte."""
    words = np.empty(max(0, len(data) - 7), np.uint64)
    for at in range(min(8, len(words))):
        words[at::8] = np.frombuffer(data, "<u8", -(-(len(words) - at) // 8), at)
    return scramble(words)


def remove_repeated_bytes(docs: DataFrame, length: int = 50, carried: Column | None = None, whole: bool = False) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts in a document
    of smaller ``doc_id``.

    Returns doc_id, n_bytes, ``kept`` (the remaining bytes, which may end inside a character)
    and ``spans`` (the maximal removed runs: begin and end in bytes). A null or empty text has no
    bytes; a row without doc_id is kept whole; equal rows give equal results; of other columns only the
    expression ``carried`` is returned, under that name. With ``whole``, characters that a cut
    leaves incomplete go too. ``length`` must be at least 32."""
    if length < GRAM_BYTES + 8:
        raise ValueError(f"length must be at least {GRAM_BYTES + 8}")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in unpacked_slices(batch):
                data, offsets = utf8(some.column("text"))
                kept, spans = [], []
                for row in range(some.num_rows):
                    begin, end = covered(some.column("repeats"), row, length)
                    text = data[offsets[row] : offsets[row + 1]]
                    edges = [0, *np.column_stack([begin, end]).ravel().tolist(), len(text)]
                    left = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                    kept.append(left.decode("utf-8", "ignore").encode() if whole and len(begin) else left)
                    spans.append([{"begin": a, "end": b} for a, b in zip(edges[1:-1:2], edges[2:-1:2], strict=True)])
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), pa.array(np.diff(offsets)), pa.array(kept, pa.binary()), pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))), *(some.column(c) for c in names)],
                    ["doc_id", "n_bytes", "kept", "spans", *names],
                )

    texts = texts_of(docs, *([] if carried is None else [carried.alias("carried")]))
    names = texts.columns[2:]
    schema = StructType.fromDDL("doc_id long, n_bytes long, kept binary, spans array<struct<begin:long,end:long>>")
    schema = StructType([*schema, *texts.schema[2:]])
    return repeated_windows(texts, WindowShape(length, GRAM_BYTES, 8), Units(text_bytes, hashed_eights), within=False).mapInArrow(cut, schema)


def corpus_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once strings of 50 bytes from earlier documents are gone:
    doc_id, n_bytes, n_removed, n_spans and the SHA-256 of the remaining bytes."""
    cleaned = remove_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def with_repeats_removed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with repeated strings of 50 bytes cut out of their text. Characters that a cut
    leaves incomplete go too; ``n_chars``, if there is such a column, is counted anew."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    carried = F.struct(F.struct("doc_id", *others).alias("row"), F.col("text").isNull().alias("missing"))
    cleaned = remove_repeated_bytes(docs, carried=carried, whole=True)
    text = F.when(~F.col("carried.missing"), F.col("kept").cast("string"))
    fields = {c: F.col("carried.row").getField(c) for c in ("doc_id", *others)} | {"text": text}
    if "n_chars" in fields:
        fields["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*(fields[c].alias(c) for c in docs.columns))
