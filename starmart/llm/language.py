"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. The probability of a
word is the sum over all ways to cut it into pieces, which a forward pass finds without listing
them; that of a text is the product over its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starmart.llm.columns import text_slices
from starmart.llm.pieces import CHUNK, SPACE, Pieces, by_length, numbered, padded, vocabulary_path

#: What a text without any letter gets.
UNDETERMINED = "und"
#: Documents a language that piece probabilities are learned from, about.
SAMPLE_DOCUMENTS = 1500


class Languages(NamedTuple):
    """What prediction needs: the languages' names, and a row of probabilities for each piece."""

    names: list[str]
    pieces: Pieces
    chances: np.ndarray  # one more row, for characters outside the vocabulary


def learn_languages(docs: DataFrame, model_path: str, sample: int = SAMPLE_DOCUMENTS) -> Languages:
    """Piece probabilities from documents with text and ``lang``, about ``sample`` of each language
    chosen by a hash of doc_id. Rows where any of the three is null teach nothing."""
    labelled = docs.select("doc_id", "text", "lang").where("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL")
    share = {lang: sample / n for lang, n in labelled.groupBy("lang").count().collect()}
    pieces = Pieces.load(model_path)
    if not share:
        return Languages([], pieces, np.zeros((pieces.size + 1, 0)))
    with open(model_path, "rb") as file:
        model = file.read()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter, counts = SentencePieceProcessor(model_proto=model), {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                counts.setdefault(lang, Counter()).update(cutter.encode(text.lower()))
        for lang, own in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(own), pa.string()), pa.array([*own], pa.int64()), pa.array([*own.values()], pa.int64())], ["lang", "piece", "n"])

    limits = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in share.items()], "lang string, share double")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    chosen = labelled.join(F.broadcast(limits), "lang").where(place < F.col("share")).select("lang", "text")
    rows = chosen.mapInArrow(count, "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect()
    names = sorted({row.lang for row in rows})
    counts = np.full((pieces.size + 1, len(names)), 0.1)
    for lang, piece, n in rows:
        counts[piece, names.index(lang)] += n
    return Languages(names, pieces, counts / counts.sum(axis=0))


#: A factor for each character that keeps long products within the range of floats.
LIFT = 100.0


def long_word_chances(word: str, languages: Languages) -> np.ndarray:
    """What word_chances gives for one word of any length: the sums of the last characters are carried
    from chunk to chunk, scaled anew each time."""
    reach, total = languages.pieces.longest, np.zeros(len(languages.names))
    carried = np.ones((1, len(languages.names)))
    for at in range(0, len(word), CHUNK):
        back = len(carried) - 1
        edges = languages.pieces.edges(padded([word[at - back : at + CHUNK]])[0])
        size = back + min(CHUNK, len(word) - at)
        ending: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]
        for length, row in enumerate(edges, 1):
            for start in np.flatnonzero(row[0] >= 0).tolist() if length > 1 else range(size):
                ending[start + length].append((start, int(row[0][start])))
        reached = np.zeros((size + 1, len(languages.names)))
        reached[: back + 1] = carried
        for end in range(back + 1, size + 1):
            starts, pieces = map(list, zip(*ending[end], strict=True))
            reached[end] = (reached[starts] * languages.chances[pieces] * LIFT ** (end - np.array(starts))[:, None]).sum(axis=0)
        scale = np.maximum(reached[-1], 1e-300)
        total += np.log(scale)
        carried = reached[-min(reach, size + 1) :] / scale
    return total - len(word) * np.log(LIFT)


def word_chances(words: list[str], languages: Languages) -> np.ndarray:
    """Log probability of each word in each language, summed over its segmentations. Long words are
    cut where no piece reaches over, which leaves the sum as it is."""
    out = np.zeros((len(words), len(languages.names)))
    long = [i for i, w in enumerate(words) if len(w) > CHUNK]
    if long:
        parts = [languages.pieces.separate(words[i]) for i in long]
        code, distinct = numbered(p for own in parts for p in own)
        chances = np.zeros((len(distinct), len(languages.names)))
        short = [i for i, p in enumerate(distinct) if len(p) <= CHUNK]
        chances[short] = word_chances([distinct[i] for i in short], languages)
        for i, part in enumerate(distinct):
            if len(part) > CHUNK:
                chances[i] = long_word_chances(part, languages)
        np.add.at(out, np.repeat(long, [*map(len, parts)]), chances[code])
        words = ["" if len(w) > CHUNK else w for w in words]
    for rows in by_length(words):
        codes, lengths = padded([words[i] for i in rows])
        edges = languages.pieces.edges(codes)
        reached = np.zeros((codes.shape[1] + 1, len(rows), len(languages.names)))
        reached[0] = 1
        for end in range(1, codes.shape[1] + 1):
            for length in range(1, min(end, len(edges)) + 1):
                piece = edges[length - 1][:, end - length]
                known = np.flatnonzero(piece >= 0) if length > 1 else slice(None)
                reached[end, known] += reached[end - length, known] * languages.chances[piece[known]] * LIFT**length
        total = reached[lengths, np.arange(len(rows))]
        out[rows] += np.log(np.maximum(total, 1e-300)) - lengths[:, None] * np.log(LIFT)
    return out


def language_of(text: str | Column, languages: Languages) -> Column:
    """A struct of lang_pred and score (the probability of that language among those learned) for
    each whole text. A text that is null or has no letter is ``und`` with score 0; so is every
    text if no language was learned."""

    def scored(own: list[str]) -> tuple[np.ndarray, np.ndarray]:
        letters = np.array([any(map(str.isalpha, t)) for t in own], bool)
        if not languages.names or not len(own):
            return np.full(len(own), UNDETERMINED, object), np.zeros(len(own))
        split = [t.lower().split() for t in own]
        code, distinct = numbered(w for words in split for w in words)
        chances = word_chances([SPACE + w for w in distinct], languages)
        doc = np.repeat(np.arange(len(own)), [len(x) for x in split])
        total = np.column_stack([np.bincount(doc, chances[code, i], len(own)) for i in range(len(languages.names))])
        score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        names = np.array(languages.names, object)[total.argmax(axis=1)]
        return np.where(letters, names, UNDETERMINED), np.where(letters, score, 0.0)

    @F.arrow_udf("lang_pred string, score double")
    def language(texts: pa.Array) -> pa.Array:
        slices = text_slices(pa.RecordBatch.from_arrays([texts], ["text"]))
        found = [scored([t or "" for t in some.column("text").to_pylist()]) for some in slices]
        names, scores = map(np.concatenate, zip(*found, strict=True)) if found else ([], [])
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return language(text)


def is_held_out():
    """Every fifth document, by a checksum of its id, is kept out of the training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def corpus_languages(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them: doc_id,
    held_out, lang_pred and score."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    languages = learn_languages(docs.where(~is_held_out()), vocabulary_path(tokenizers))
    return docs.select("doc_id", is_held_out().alias("held_out"), language_of("text", languages).alias("language")).select("doc_id", "held_out", "language.*")


def with_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose text has a language; those without any letter go, and only those if no
    document tells its language."""
    languages = learn_languages(docs, vocabulary_path())
    if not languages.names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    name = "l" * (1 + max(map(len, docs.columns)))  # longer than any of the documents' own columns
    return docs.withColumn(name, language_of("text", languages)).where(F.col(f"{name}.lang_pred") != UNDETERMINED).drop(name)
