"""SentencePiece encoding and decoding, equal to the model's own.

No piece of the vocabulary has a space after another character, so merges never cross such a place: a
text is cut before each run of spaces, and each part is encoded by itself. Equal parts are encoded
once a task.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starmart.llm.columns import lists_of, text_slices
from starmart.llm.pieces import SPACE, vocabulary_path

#: Spaces with the word after them, or at the end of the text.
PART = re.compile(" +[^ ]*")
#: Parts whose pieces a task remembers; beyond it, it forgets them all and starts anew.
REMEMBERED = 400_000


def with_literal_marks(part: str, model: SentencePieceProcessor) -> list[int]:
    """Pieces of a part that has a ``▁`` of its own. The model would read it as a space, so it is
    written as its bytes: a character that the part and the vocabulary lack holds its place."""
    zero = model.piece_to_id("<0x00>")
    as_bytes = lambda c: [zero + b for b in c.encode()]
    other = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in part and model.encode(c)[-3:] == as_bytes(c))
    ids, held, mark, at = model.encode(part.replace(SPACE, other)), as_bytes(other), as_bytes(SPACE), 0
    while at < len(ids):
        if ids[at : at + 3] == held:
            ids[at : at + 3] = mark
            at += 2
        at += 1
    return ids


def encode_parts(parts: list[str], model: SentencePieceProcessor) -> list[list[int]]:
    """Piece ids of each part; a part begins with a space, which the model adds by itself."""
    found = model.encode([p[1:] for p in parts], num_threads=1)
    for i, part in enumerate(parts):
        if part == " ":
            found[i] = [model.piece_to_id(SPACE)]
        elif SPACE in part:
            found[i] = with_literal_marks(part[1:], model)
    return found


def encode_texts(docs: DataFrame, model_path: str, read_back: bool = False) -> DataFrame:
    """doc_id and ``ids``, the pieces that the model cuts each text into; a null text has null ids, an
    empty one none. Only a ``▁`` in a text is written otherwise, as its bytes, so that it isn't read
    back as a space. With ``read_back`` also ``text``, decoded from the ids in the same task, a few texts at a
    time. Other columns are ignored."""
    with open(model_path, "rb") as file:
        proto = file.read()

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = SentencePieceProcessor(model_proto=proto), {}
        for batch in batches:
            for some in text_slices(batch):
                texts = some.column("text").to_pylist()
                parts = [PART.findall(" " + t) if t else [] for t in texts]
                if len(known) > REMEMBERED:
                    known.clear()
                new = [*{p for own in parts for p in own if p not in known}]
                known.update(zip(new, map(tuple, encode_parts(new, model)), strict=True))
                ids = [[*chain.from_iterable(map(known.__getitem__, own))] for own in parts]
                decoded = [pa.array([None if t is None else model.decode(i) if i else "" for t, i in zip(texts, ids, strict=True)], pa.string())] if read_back else []
                lists = lists_of(np.fromiter(chain.from_iterable(ids), np.int32), np.array([*map(len, ids)], np.int64))
                ids = pa.ListArray.from_arrays(lists.offsets, lists.values, mask=pa.array([t is None for t in texts], pa.bool_()))
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), ids, *decoded], ["doc_id", "ids", "text"][: 2 + read_back])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(task, "doc_id long, ids array<int>" + ", text string" * read_back)


def text_of(ids: str | Column, model_path: str) -> Column:
    """The text that piece ids stand for; null for null. Ids outside the vocabulary raise an error."""
    with open(model_path, "rb") as file:
        proto = file.read()

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = SentencePieceProcessor(model_proto=proto)
        for batch in batches:
            yield pa.array([None if own is None else model.decode(own) if own else "" for own in batch.to_pylist()], pa.string())

    return decoded(ids)


def decode_texts(encoded: DataFrame, model_path: str) -> DataFrame:
    """doc_id and the ``text`` that ids stand for; the inverse of encode_texts."""
    return encoded.select("doc_id", text_of("ids", model_path).alias("text"))


def corpus_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Piece ids of every document, and the text decoded from them: doc_id, ids, n_pieces and text."""
    docs, model = spark.read.parquet(f"{folder}/documents.parquet"), vocabulary_path(tokenizers)
    return encode_texts(docs, model, read_back=True).select("doc_id", "ids", F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_pieces"), "text")


def as_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as training input: doc_id and the piece ids of the text."""
    return encode_texts(docs, vocabulary_path())
