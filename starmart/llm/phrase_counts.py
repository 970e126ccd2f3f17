"""Counts of all phrases of up to a few words, from one stream of word windows in prefix order.

Each word of a text opens a window: itself and the words after it, up to the longest phrase or the end of its piece.
Sorted word by word, the windows that begin with a phrase stand together, so a single pass counts phrases of every
length. Tasks sort and sum up their own windows first and deal them out by ranges of that order, as packed runs with a word list
each; the runs of a range are then merged. Only the first and last phrases of a range can go on in the next
one: their parts are always passed on and added up, so even a phrase that opens a third of all windows is shared out.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import text_slices, utf8

#: Words that a task sorts at once.
RUN_WORDS = 4_000_000
#: Bytes of text whose windows make up a range, and windows sampled for each range to place its limits.
RANGE_BYTES = 16 << 20
SAMPLED = 100
#: 0: part of a word, 1: blank, 2: end of a piece.
KINDS = np.zeros(256, np.uint8)
KINDS[[0x20, 0x09]] = 1
KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2

RUN_TYPES = "range int, lang string, words binary, windows binary"
COUNT_TYPES = "lang string, phrase string, n_words int, n long"


def word_stream(texts: pa.Array) -> tuple[np.ndarray, list[bytes]]:
    """The words of the texts as numbers from 1 on, with a 0 after each piece, and the distinct words."""
    data, offsets = utf8(pc.binary_join_element_wise(pc.ascii_lower(texts.fill_null("")), "", "\n"))
    letters = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    kinds = KINDS[letters]
    inside = kinds == 0
    edges = np.flatnonzero(np.diff(np.concatenate(([0], inside.view(np.int8), [0]))))
    begins, sizes = edges[::2], edges[1::2] - edges[::2]
    words = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(np.append(0, np.cumsum(sizes)).astype(np.int64)), pa.py_buffer(letters[inside])]).dictionary_encode()
    pieces = np.searchsorted(np.flatnonzero(kinds == 2), begins)
    ends = np.flatnonzero(np.diff(pieces, append=-1)) + 1
    return np.insert(words.indices.to_numpy().astype(np.int32) + 1, ends, 0), words.dictionary.to_pylist()


def windows_of(stream: np.ndarray, longest: int) -> np.ndarray:
    """A column for each word place; 0 beyond the end of the piece."""
    padded = np.append(stream, np.zeros(longest, np.int32))
    columns = [stream]
    for place in range(1, longest):
        columns.append(np.where(columns[-1] == 0, 0, padded[place : place + len(stream)]))
    return np.stack(columns)[:, stream > 0]


def in_order(windows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct windows, sorted column by column, and the sum of each one's counts."""
    bits = int(windows.max(initial=1)).bit_length()
    together = 63 // bits
    keys = []
    for at in range(0, len(windows), together):
        key = windows[at].astype(np.int64)
        for column in windows[at + 1 : at + together]:
            key = key << bits | column
        keys.append(key)
    order = np.lexsort(keys[::-1])
    windows = windows[:, order]
    first = np.flatnonzero(np.append(True, (windows[:, 1:] != windows[:, :-1]).any(axis=0))[: len(order)])
    return windows[:, first], np.add.reduceat(counts[order], first) if len(first) else counts


def ranked(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The new number of each word, in the order of their bytes, with 0 left as it is; and the words in that order."""
    order = pc.sort_indices(words)
    ranks = np.zeros(len(words) + 1, np.int32)
    ranks[order.to_numpy() + 1] = np.arange(1, len(words) + 1)
    return ranks, words.take(order)


def texts_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    for some in text_slices(batch):
        langs = some.column("lang")
        for lang in langs.unique().to_pylist():
            yield lang, some.column("text").filter(pc.equal(langs, lang))


def range_limits(docs: DataFrame, longest: int) -> list[tuple[str, tuple[bytes, ...]]]:
    """Windows that part all windows into ranges of about equal number, from a sample of texts. They only decide which task
    counts what."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = size // RANGE_BYTES + 1
    if ranges == 1:
        return []
    share = min(1.0, SAMPLED * ranges * 10_000 / size)
    step = max(1, int(size * share / 6 / (SAMPLED * ranges)))

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, texts in texts_by_language(batch):
                stream, words = word_stream(texts)
                some = windows_of(stream, longest)[:, step // 2 :: step]
                rows = [b" ".join(words[w - 1] if w else b"" for w in window) for window in some.T.tolist()]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(rows), pa.string()), pa.array(rows, pa.binary())], ["lang", "window"])

    rows = docs.sample(share, seed=1).mapInArrow(task, "lang string, window binary").collect()
    found = sorted((r.lang.encode(), r.lang, tuple(bytes(r.window).split(b" "))) for r in rows)
    return [found[len(found) * i // ranges][1:] for i in range(1, ranges)] if found else []


def sorted_runs(docs: DataFrame, limits: list[tuple[str, tuple[bytes, ...]]], longest: int) -> DataFrame:
    """The windows of each task, summed up and dealt out by range."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        streams: dict[str, list[np.ndarray]] = {}
        known: dict[str, dict[bytes, int]] = {}

        def runs() -> Iterator[pa.RecordBatch]:
            for lang, parts in streams.items():
                ranks, words = ranked(pa.array(known[lang], pa.large_binary()))
                windows, counts = windows_of(ranks[np.concatenate(parts)], longest), None
                windows, counts = in_order(windows, np.ones(windows.shape[1], np.int64))
                spelled = lambda i: tuple(words[w - 1].as_py() if w else b"" for w in windows[:, i].tolist())
                places = range(len(counts))
                cuts = [0]
                for other, limit in limits:
                    cuts.append(bisect_left(places, limit, key=spelled) if other == lang else 0 if other.encode() < lang.encode() else len(counts))
                for number, (begin, end) in enumerate(zip(cuts, [*cuts[1:], len(counts)], strict=True)):
                    if begin < end:
                        own, codes = np.unique(windows[:, begin:end], return_inverse=True)
                        codes = codes.reshape(longest, -1) + (own[0] > 0)
                        listed = b" ".join(words.take(pa.array(own[own > 0] - 1)).to_pylist())
                        packed = pack(np.vstack([codes, counts[begin:end]]).astype(np.uint32).tobytes())
                        yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([lang]), pa.array([pack(listed)], pa.binary()), pa.array([packed], pa.binary())], ["range", "lang", "words", "windows"])
            streams.clear()
            known.clear()

        held = 0
        for batch in batches:
            for lang, texts in texts_by_language(batch):
                stream, words = word_stream(texts)
                numbers = known.setdefault(lang, {})
                own = np.array([0, *(numbers.setdefault(w, len(numbers) + 1) for w in words)], np.int32)
                streams.setdefault(lang, []).append(own[stream])
                held += len(stream)
                if held > RUN_WORDS:
                    yield from runs()
                    held = 0
        yield from runs()

    return docs.mapInArrow(task, RUN_TYPES)


def merged(runs: list[tuple[bytes, bytes]], longest: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All windows of one range, in order, with their counts and the words they are numbered by."""
    unpack = zstandard.ZstdDecompressor().decompress
    lists = [unpack(words).split(b" ") if words else [] for words, _ in runs]
    every = pa.array([w for own in lists for w in own], pa.large_binary()).dictionary_encode()
    ranks, words = ranked(every.dictionary)
    codes, at, parts = every.indices.to_numpy() + 1, 0, []
    for own, (_, windows) in zip(lists, runs, strict=True):
        table = np.frombuffer(unpack(windows), np.uint32).reshape(longest + 1, -1)
        parts.append(np.vstack([ranks[np.append(0, codes[at : at + len(own)])][table[:-1]], table[-1]]))
        at += len(own)
    table = np.concatenate(parts, axis=1)
    return *in_order(table[:-1].astype(np.int32), table[-1].astype(np.int64)), words


def phrase_counts(docs: DataFrame, longest: int = 4, least: int = 30) -> DataFrame:
    """How often each phrase of up to ``longest`` words occurs in the texts of its language, if at least ``least`` times: lang,
    phrase (words joined by a space), n_words and n. The phrase without words has the number of all words.

    Texts are lower-cased (A-Z) and parted at ``.,;:!?`` and line ends; words are what blanks and tabs part. Phrases don't reach over the
    end of a piece. A null text is empty, a null lang is ``und``. Other columns are ignored."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    limits = range_limits(texts, longest)

    def counts_of(lang: str, runs: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
        windows, counts, words = merged(runs, longest)
        rows = [("", 0, int(counts.sum()))]
        fresh = np.zeros(len(counts), bool)
        fresh[0] = True
        for length in range(1, longest + 1):
            column = windows[length - 1]
            fresh[1:] |= column[1:] != column[:-1]
            begins = np.flatnonzero(fresh)
            sums = np.add.reduceat(counts, begins)
            kept = sums >= least
            kept[[0, -1]] = True
            kept &= column[begins] > 0
            spelled = [words.take(pa.array(windows[i][begins[kept]] - 1)).to_pylist() for i in range(length)]
            rows += [(b" ".join(phrase).decode(), length, n) for *phrase, n in zip(*spelled, sums[kept].tolist(), strict=True)]
        phrases, lengths, totals = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(rows)), pa.array(phrases), pa.array(lengths, pa.int32()), pa.array(totals, pa.int64())], ["lang", "phrase", "n_words", "n"])

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, runs = None, []
        for batch in batches:
            for number, lang, words, windows in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != (number, lang):
                    if runs:
                        yield counts_of(key[1], runs)
                    key, runs = (number, lang), []
                runs.append((words, windows))
        if runs:
            yield counts_of(key[1], runs)

    runs = sorted_runs(texts, limits, longest).repartitionById(len(limits) + 1, "range").sortWithinPartitions("range", "lang")
    return runs.mapInArrow(task, COUNT_TYPES).groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("n_words") == 0))
