"""Token ids of a corpus in binary files, and constant-time access to a document by its key.

Documents are dealt out by ranges of doc_id, and each task writes one shard: a file with nothing but ids, end to end,
and a file with the shard's index. The index is a minimal perfect hash from a document's key to its place in
the ids, with a fingerprint for each key. A table beside the shards lists them with their ranges of keys; Spark
commits it, so a shard that a lost or repeated task left behind is never listed.

Finding a document takes one look at the list of shards, a fixed number of steps in one index, and one read of ids.
"""

from __future__ import annotations

import io
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.columns import SLICE_BYTES, text_slices, utf8
from starmart.llm.key_index import KeyIndex, build, find
from starmart.llm.token_counts import tokenizer_path
from starmart.session import new_workspace

#: Parts of texts, and ids of them, that a Python worker remembers; beyond either, it forgets them all and starts anew.
REMEMBERED = 1_000_000
REMEMBERED_IDS = 8_000_000
#: Texts with white space beyond ASCII's are encoded whole, as are those with special strings.
RARE_SPACE = r"[\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: 0: digit or sign, 1: letter, 2: blank, 3: other white space, 4: part of a character beyond ASCII, 5: apostrophe.
KINDS = bytes(4 if b > 127 else 2 if b == 32 else 3 if 9 <= b < 14 else 5 if b == 39 else int(chr(b).isalpha()) for b in range(256))
#: Kinds of a byte and the next between which a token always ends, as 8 times the first plus the second.
ENDS = bytes(pair in {1, 2, 3, 8, 10, 11, 13, 24, 25, 28, 29, 34, 35, 42, 43} for pair in range(256))
SHARD_TYPES = "part int, name string, first_key long, last_key long, n_docs long, n_ids long"


def pieces_of(pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``sizes[i]`` values of the pool from ``starts[i]`` on, for each i, end to end."""
    before = np.cumsum(sizes) - sizes
    return pool[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]


class TextEncoder:
    """Ids of whole texts by a byte-level tokenizer that keeps words, numbers and signs apart. Texts are cut
    where a token always ends, and each distinct part is encoded once."""

    def __init__(self, settings: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(settings)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        (self.line_end,) = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.whole = "|".join([RARE_SPACE, *(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())])
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.pool, self.starts, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def ids_of(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts end to end, and how many each has. Words are encoded together, a line each: a line end is
        a token of its own there."""
        every = pa.array(parts, pa.large_string())
        lines = pc.and_not(pc.match_substring_regex(every, r"^ ?[^\s\x0b]+$"), pc.match_substring_regex(every, self.whole)).to_numpy(zero_copy_only=False)
        texts = ["\n".join([*every.filter(pa.array(lines)).to_pylist(), ""]), *every.filter(pa.array(~lines)).to_pylist()]
        together, *others = (np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        ends = np.flatnonzero(together == self.line_end)
        sizes, starts = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        starts[lines] = np.append(-1, ends)[:-1] + 1 if len(ends) else 0
        sizes[lines] = ends - starts[lines]
        sizes[~lines] = [len(i) for i in others]
        starts[~lines] = len(together) + np.cumsum(sizes[~lines]) - sizes[~lines]
        return pieces_of(np.concatenate([together, *others]), starts, sizes), sizes

    def places_of(self, parts: list[str]) -> np.ndarray:
        """Where the pool lists each of the distinct parts; new ones are encoded."""
        new = [p for p in parts if p not in self.places]
        for at in range(0, len(new), 20_000):
            some = new[at : at + 20_000]
            ids, sizes = self.ids_of(some)
            self.starts = np.append(self.starts, len(self.pool) + np.cumsum(sizes) - sizes)
            self.sizes = np.append(self.sizes, sizes)
            self.pool = np.append(self.pool, ids)
            self.places.update(zip(some, range(len(self.places), len(self.places) + len(some)), strict=True))
        return np.fromiter(map(self.places.__getitem__, parts), np.int64, len(parts))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each has; null is empty."""
        if len(self.places) > REMEMBERED or len(self.pool) > REMEMBERED_IDS:
            self.forget()
        texts = texts.fill_null("")
        data, offsets = utf8(texts)
        offsets, data = offsets - offsets[0], bytes(data[offsets[0] : offsets[-1]])
        kinds = np.frombuffer(data.translate(KINDS), np.uint8)
        cut = np.zeros(len(data), bool)
        cut[1:] = np.frombuffer((8 * kinds[:-1] + kinds[1:]).tobytes().translate(ENDS), bool)
        white = (kinds == 2) | (kinds == 3)
        cut[2:] &= ~(white[:-2] & white[1:-1])  # how several blanks are read depends on what follows
        cut &= ~np.repeat(pc.match_substring_regex(texts, self.whole).to_numpy(zero_copy_only=False), np.diff(offsets))
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        begins = np.flatnonzero(cut)
        edges = pa.py_buffer(np.append(begins, len(data)).astype(np.int64))
        parts = pa.Array.from_buffers(pa.large_string(), len(begins), [None, edges, pa.py_buffer(data)]).dictionary_encode()
        places = self.places_of(parts.dictionary.to_pylist())[parts.indices.to_numpy()]
        total = np.append(0, np.cumsum(self.sizes[places]))
        return pieces_of(self.pool, self.starts[places], self.sizes[places]), np.diff(total[np.searchsorted(begins, offsets)])


@lru_cache(maxsize=1)
def text_encoder(settings: str) -> TextEncoder:
    """The encoder of this worker, with what it remembers from earlier tasks."""
    return TextEncoder(settings)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int = 0) -> str:
    """Write the ids of each whole text and the id ``end`` after it, in ascending order of doc_id, to a new ``folder`` that
    all executors share; returns the folder.

    A null text is empty. Rows with the same doc_id stand one after another. Rows without doc_id come first; no key leads to
    them. Special tokens aren't added; their strings in a text are handled as the tokenizer does by default. Ids take two
    bytes each if the vocabulary allows it, else four. Other columns are ignored."""
    with open(tokenizer, encoding="utf-8") as file:
        settings = file.read()
    width = "<u2" if max(end, *Tokenizer.from_str(settings).get_vocab().values()) < 1 << 16 else "<u4"
    store, inside = fs.FileSystem.from_uri(folder)
    store.create_dir(inside)

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, keys, sizes = text_encoder(settings), None, [], []
        store, inside = fs.FileSystem.from_uri(folder)
        name = uuid.uuid4().hex
        for batch in batches:
            for some in text_slices(batch):
                ids, counts = encoder.encode(some.column("text"))
                out = out or store.open_output_stream(f"{inside}/{name}.ids")
                out.write(np.insert(ids, np.cumsum(counts), end).astype(width).tobytes())
                keys.append(some.column("doc_id"))
                sizes.append(counts + 1)
        if out:
            out.close()
            every = pa.chunked_array(keys, pa.int64())
            held, starts = every.drop_null().to_numpy(), np.append(0, np.cumsum(np.concatenate(sizes)))
            distinct, first = np.unique(held, return_index=True)
            index, slots = build(distinct)
            documents = np.zeros(len(distinct), np.int64)
            documents[slots] = every.null_count + first
            with io.BytesIO() as packed, store.open_output_stream(f"{inside}/{name}.index") as file:
                np.savez(packed, **index._asdict(), documents=documents, keys=held, starts=starts, width=np.array(width))
                file.write(packed.getvalue())
            lowest, highest = (int(distinct[0]), int(distinct[-1])) if len(distinct) else (None, None)
            row = (TaskContext.get().partitionId(), name, lowest, highest, len(every), int(starts[-1]))
            yield pa.RecordBatch.from_pylist([dict(zip((c.split()[0] for c in SHARD_TYPES.split(", ")), row, strict=True))], pa.schema([("part", pa.int32()), ("name", pa.string()), *((c, pa.int64()) for c in ("first_key", "last_key", "n_docs", "n_ids"))]))

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    ordered.mapInArrow(task, SHARD_TYPES).write.parquet(f"{folder}/shards")
    return folder


class Shard:
    """One shard's index, and its ids as they are asked for."""

    def __init__(self, store: fs.FileSystem, path: str):
        with store.open_input_file(f"{path}.index") as file, np.load(io.BytesIO(file.read())) as held:
            self.index = KeyIndex(*(held[f] for f in KeyIndex._fields))
            self.documents, self.keys, self.starts, self.width = held["documents"], held["keys"], held["starts"], np.dtype(str(held["width"]))
        self.ids = store.open_input_file(f"{path}.ids")

    def documents_of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The key and the number, within the shard, of each document that has one of the distinct keys."""
        slots = find(self.index, keys)
        keys, first = keys[slots >= 0], self.documents[slots[slots >= 0]]
        without_key = len(self.starts) - 1 - len(self.keys)
        same = self.keys[first - without_key] == keys
        keys, first = keys[same], first[same]
        many = np.searchsorted(self.keys, keys, "right") + without_key - first if len(self.keys) > len(self.documents) else np.ones(len(keys), np.int64)
        return np.repeat(keys, many), np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())

    def read(self, document: int) -> bytes:
        begin, end = self.starts[document : document + 2].tolist()
        self.ids.seek(begin * self.width.itemsize)
        return np.frombuffer(self.ids.read((end - begin) * self.width.itemsize), self.width).astype("<u4").tobytes()


def look_up(folder: str, keys: DataFrame) -> DataFrame:
    """The documents that token files in ``folder`` hold under each distinct doc_id of ``keys``: doc_id, ``start`` (ids of
    all documents before it) and ``ids`` (little-endian, four bytes each). A key that isn't there gives no row, and
    neither does null; one that several documents share gives a row for each. Other columns are ignored."""
    spark = keys.sparkSession
    listed = spark.read.parquet(f"{folder}/shards").orderBy("part").collect()  # a row for each file
    before = np.append(0, np.cumsum([s.n_ids for s in listed], dtype=np.int64))
    shards = [(s.name, s.first_key, s.last_key, int(b)) for s, b in zip(listed, before, strict=False) if s.first_key is not None]
    lows, highs = (np.array([s[i] for s in shards], np.int64) for i in (1, 2))

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inside = fs.FileSystem.from_uri(folder)
        opened, shard = None, None

        def row_batch(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.binary()), strict=True)], ["doc_id", "start", "ids"])

        for batch in batches:
            asked = batch.column(0).to_numpy()
            for number in range(np.searchsorted(highs, asked[0]), np.searchsorted(lows, asked[-1], "right")) if len(asked) else ():
                name, low, high, base = shards[number]
                own = asked[np.searchsorted(asked, low) : np.searchsorted(asked, high, "right")]
                if not len(own):
                    continue
                if name != opened:
                    opened, shard = name, Shard(store, f"{inside}/{name}")
                rows, held = [], 0
                for key, document in zip(*(a.tolist() for a in shard.documents_of(own)), strict=True):
                    rows.append((key, base + int(shard.starts[document]), shard.read(document)))
                    held += len(rows[-1][2])
                    if held > SLICE_BYTES:
                        yield row_batch(rows)
                        rows, held = [], 0
                if rows:
                    yield row_batch(rows)

    distinct = keys.select(F.col("doc_id").cast("long")).where("doc_id IS NOT NULL").distinct()
    return distinct.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(task, "doc_id long, start long, ids binary")


def corpus_token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ids of all documents, then look each document up in the files: where it starts, its number of ids with the
    end id, and their CRC-32."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    files = write_token_files(docs, new_workspace(spark, "token-ids"), tokenizer_path(tokenizers))
    return look_up(files, docs).select("doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
