"""Exact token counts of texts and of their beginnings.

A byte-level tokenizer never joins bytes over a single space between two other characters, so a text
can be cut there and each part counted by itself. The count at the end of a part is the count before it
plus its own. Within a part, a beginning that ends with one of the part's tokens has just the tokens up to
there, unless it ends with white space. So a prefix table has an entry at each such place, also in texts
without spaces, and how much fits a budget is read without encoding again. Equal parts are encoded
once a task.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.columns import lists_of, text_slices, utf8

#: Parts whose counts a task remembers; beyond it, it forgets them all and starts anew.
REMEMBERED = 400_000


def tokenizer_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer's file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def cut_at_spaces(text: str) -> list[str]:
    """The text in parts that are tokenized by themselves; each but the first begins with a space
    that has no other white space beside it."""
    parts = text.split(" ")
    if "" not in parts and not any(map(str.isspace, {*map(itemgetter(0), parts), *map(itemgetter(-1), parts)})):
        return [parts[0], *[" " + p for p in parts[1:]]]
    joined = [parts[0]]
    for part in parts[1:]:
        if part and not part[0].isspace() and joined[-1] and not joined[-1][-1].isspace():
            joined.append(" " + part)
        else:
            joined[-1] += " " + part
    return joined


def steps_of(part: str, widths: list[int]) -> tuple[tuple[int, ...], tuple[int, ...]]:
    """Characters and tokens from each place where the part may end to the next, for tokens of
    ``widths`` bytes: not within a character, nor after white space but at the part's end."""
    if len(widths) == 1:
        return (len(part),), (1,)
    if part.isascii() and widths[0] > 1 and sum(widths) == len(part) and part[1:].split() == [part[1:]]:
        return tuple(widths), (1,) * len(widths)
    data = part.encode()
    if sum(widths) != len(data):  # the tokenizer changed the text
        return (len(part),), (len(widths),)
    characters, tokens, at, chars, last, seen = [], [], 0, 0, 0, 0
    for n, width in enumerate(widths, 1):
        piece = data[at : at + width]
        at += width
        chars += len(piece) - sum(b & 0xC0 == 0x80 for b in piece)
        if at == len(data) or data[at] & 0xC0 != 0x80 and not part[chars - 1].isspace():
            characters.append(chars - last)
            tokens.append(n - seen)
            last, seen = chars, n
    return tuple(characters), tuple(tokens)


def prefix_counts(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, n_bytes, and the prefix table of each text: ``ends`` (characters up to
    each place where a token ends) and ``counts`` (tokens up to there). Special tokens aren't added; their strings in a
    text are handled as the tokenizer does by default. A null or empty text has an empty table. Other columns are ignored."""
    with open(path, encoding="utf-8") as file:
        settings = file.read()

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(settings)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        widths = [0] * (max(tokenizer.get_vocab().values(), default=0) + 1)
        for token, number in tokenizer.get_vocab().items():  # byte-level tokens have a character a byte
            widths[number] = len(token)
        # Known parts by number: how many places each has, and the steps to them, of all parts end to end.
        known: dict[str, int] = {}
        places, steps = np.empty(0, np.int64), np.empty((2, 0), np.int64)
        for batch in batches:
            for some in text_slices(batch):
                _, offsets = utf8(some.column("text"))
                texts = [cut_at_spaces(t) if t else [] for t in some.column("text").to_pylist()]
                parts = [*chain.from_iterable(texts)]
                if len(known) > REMEMBERED:
                    known.clear()
                    places, steps = places[:0], steps[:, :0]
                new, found = [*set(parts).difference(known)], []
                for at in range(0, len(new), 20_000):
                    asked = new[at : at + 20_000]
                    encoded = tokenizer.encode_batch_fast(asked, add_special_tokens=False)
                    found += [steps_of(part, [widths[i] for i in e.ids]) for part, e in zip(asked, encoded, strict=True)]
                known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
                places = np.append(places, np.fromiter((len(tokens) for _, tokens in found), np.int64, len(found)))
                steps = np.hstack([steps, [np.fromiter(chain.from_iterable(map(itemgetter(kind), found)), np.int64) for kind in (0, 1)]])

                numbers = np.fromiter(map(known.__getitem__, parts), np.int64, len(parts))
                held = places[numbers]
                before = np.append(0, np.cumsum(held))
                at = np.arange(before[-1]) + np.repeat((np.cumsum(places) - places)[numbers] - before[:-1], held)
                edges = before[np.cumsum([0, *map(len, texts)])]
                sizes = np.diff(edges)
                columns = []
                for kind in steps:
                    total = np.append(0, np.cumsum(kind[at]))
                    columns.append(lists_of((total[1:] - np.repeat(total[edges[:-1]], sizes)).astype(np.int32), sizes))
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array(np.diff(offsets)), *columns], ["doc_id", "n_bytes", "ends", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(task, "doc_id long, n_bytes long, ends array<int>, counts array<int>")


def token_count() -> Column:
    """Tokens of the whole text, from its prefix table."""
    return F.coalesce(F.try_element_at("counts", F.lit(-1)), F.lit(0)).cast("long")


def characters_within(budget: int) -> Column:
    """Length of the longest beginning in the prefix table that has ``budget`` tokens or fewer."""
    fitting = F.size(F.filter("counts", lambda n: n <= budget))
    return F.when(fitting > 0, F.try_element_at("ends", fitting)).otherwise(0)


def corpus_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes, n_tokens, over_limit and the characters that fit the limit, of every document."""
    table = prefix_counts(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path(tokenizers))
    return table.select("doc_id", "n_bytes", token_count().alias("n_tokens"), (token_count() > limit).alias("over_limit"), characters_within(limit).cast("long").alias("n_chars_within"))
