"""Benchmark decontamination with a positional inverted index of the training documents.

The index holds a posting (term, document, position) for each place where a document has one of
the terms asked for. Every benchmark window is looked up through its two rarest terms: their
posting lists, each moved back by the term's offset in the item, are intersected, which
leaves few places to compare word by word. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import stored

#: What parts words: every ASCII character but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Up to so many terms a table of terms is broadcast; a larger one is joined by a shuffle.
BROADCAST_TERMS = 500_000


def words(text: str | Column) -> Column:
    """Words of a text with A-Z in lower case; the first or last may be empty."""
    return F.split(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), BETWEEN_WORDS)


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """item_id, ``item`` (its words) and ``width`` of its windows, for items with any word. Items
    without an id or text are left out; equal rows count once."""
    own = items.select(F.col("item_id").cast("string"), F.array_remove(words("text"), "").alias("item")).where("item_id IS NOT NULL AND size(item) > 0").distinct()
    return own.withColumn("width", F.least(F.size("item"), F.lit(window)))


def bounded(terms: DataFrame) -> DataFrame:
    """The terms, marked for broadcast if they are few enough."""
    return F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """term, doc_id and position of each place where a document has one of ``terms``."""
    placed = docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(words("text")).alias("position", "term"))
    return placed.join(bounded(terms), "term")


def rarest_terms(own: DataFrame, counts: DataFrame) -> DataFrame:
    """The two rarest terms of each window that the documents can hold: item_id, ``pair`` (their
    places in the item), and term and place of each. A window of one term has it alone."""
    placed = own.select("item_id", "item", "width", F.posexplode("item").alias("place", "term"))
    ranked = placed.join(counts, "term", "left").groupBy("item_id", "item", "width").agg(F.sort_array(F.collect_list(F.struct("place", F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("terms"))
    starts = F.sequence(F.lit(0), F.size("item") - F.col("width"))
    chosen = F.transform(starts, lambda at: F.slice(F.array_sort(F.transform(F.slice("terms", at + 1, F.col("width")), lambda x: F.struct(x["n"].alias("n"), x["place"].alias("place"), x["term"].alias("term")))), 1, 2))
    windows = ranked.select("item_id", F.explode(F.array_distinct(chosen)).alias("rare")).where("rare[0].n > 0")
    return windows.select("item_id", F.col("rare.place").alias("pair"), F.explode("rare").alias("one")).select("item_id", "pair", "one.term", "one.place").distinct()


def phrase_places(index: DataFrame, rare: DataFrame) -> DataFrame:
    """doc_id, item_id and ``begin``, where in the document the item would begin, for each place where
    both of a window's rarest terms stand at their offsets."""
    lists = index.join(bounded(rare), "term").select("doc_id", "item_id", "pair", "place", (F.col("position") - F.col("place")).alias("begin"))
    met = lists.groupBy("doc_id", "item_id", "pair", "begin").agg(F.count("*").alias("n")).where("n >= size(pair)")
    return met.select("doc_id", "item_id", "begin").distinct()


def near_places(index: DataFrame, rare: DataFrame, slack: int = 5) -> DataFrame:
    """doc_id and item_id where both of a window's rarest terms stand within ``slack`` words of
    their distance in the item: the phrase may have been reworded."""
    lists = index.join(bounded(rare.where("size(pair) = 2")), "term").select("doc_id", "item_id", "pair", (F.col("place") == F.col("pair")[0]).alias("rarest"), (F.col("position") - F.col("place")).alias("begin"))
    step = F.floor(F.col("begin") / (slack + 1))
    first = lists.where("rarest").select("doc_id", "item_id", "pair", F.col("begin").alias("one"), F.explode(F.array(step - 1, step, step + 1)).alias("step"))
    second = lists.where("NOT rarest").select("doc_id", "item_id", "pair", F.col("begin").alias("other"), step.alias("step")).distinct()
    return first.join(second, ["doc_id", "item_id", "pair", "step"]).where(F.abs(F.col("one") - F.col("other")) <= slack).select("doc_id", "item_id").distinct()


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 13, slack: int = 5) -> DataFrame:
    """How far each document repeats benchmark items.

    A document word is hit if it stands inside an occurrence of ``window`` consecutive words of an
    item; an item of fewer words is one window. Returns doc_id, n_words, n_hit, ``items`` (sorted
    ids of items with occurring windows), n_near (items whose rarest terms stand close together,
    exact ones included) and ``contaminated``: a twentieth of the words or more are hit. A null text has no words.
    Documents without an id have their words counted but aren't searched. Documents that share an id
    share their places. Other columns are ignored."""
    texts = docs.select("doc_id", "text")
    own = item_windows(items, window)
    vocabulary = own.select(F.explode("item").alias("term")).distinct()
    counts = postings(texts, vocabulary).groupBy("term").agg(F.count("*").alias("n"))
    rare = stored(rarest_terms(own, counts), "rare-terms")
    index = stored(postings(texts, rare.select("term").distinct()), "phrase-index")

    places = phrase_places(index, rare).join(own, "item_id").groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "begin", "item", "width")).alias("places"))
    near = near_places(index, rare, slack).groupBy("doc_id").agg(F.count("*").alias("n_near"))
    found = texts.join(places, "doc_id", "left").join(near, "doc_id", "left")

    def occurrences(place: Column) -> Column:
        """Where windows of the item begin in the document."""
        width, begin, item = place["width"], place["begin"], place["item"]
        fits = F.filter(F.sequence(F.lit(0), F.size(item) - width), lambda at: (begin + at >= 0) & (F.slice("words", F.greatest(begin + at, F.lit(0)) + 1, width) == F.slice(item, at + 1, width)))
        return F.transform(fits, lambda at: F.struct((begin + at).alias("first"), (begin + at + width - 1).alias("last")))

    searched = found.where("places IS NOT NULL").withColumn("words", words("text"))
    searched = searched.withColumn("met", F.filter(F.transform("places", lambda p: F.struct(p["item_id"].alias("item_id"), occurrences(p).alias("at"))), lambda m: F.size(m["at"]) > 0))
    covered = F.array_distinct(F.flatten(F.transform(F.flatten(F.transform("met", lambda m: m["at"])), lambda w: F.sequence(w["first"], w["last"]))))
    hit = searched.select("doc_id", F.size(F.array_remove("words", "")).alias("n_words"), F.size(covered).alias("n_hit"), F.array_sort(F.array_distinct(F.transform("met", lambda m: m["item_id"]))).alias("items"), "n_near")
    pieces = F.split("text", BETWEEN_WORDS)
    clean = found.where("places IS NULL").select("doc_id", F.coalesce(F.size(pieces) - F.when(pieces[0] == "", 1).otherwise(0) - F.when((F.size(pieces) > 1) & (F.element_at(pieces, -1) == ""), 1).otherwise(0), F.lit(0)).alias("n_words"), F.lit(0).alias("n_hit"), F.array().cast("array<string>").alias("items"), "n_near")
    return hit.unionByName(clean).select(
        "doc_id", F.greatest("n_words", F.lit(0)).cast("long").alias("n_words"), F.col("n_hit").cast("long"), "items", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit").cast("long") >= F.col("n_words"))).alias("contaminated"),
    )


def corpus_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of every document with the benchmark items, by windows of 13 words: doc_id, n_words,
    n_hit, n_items, items_sha256 (of the comma-joined item ids), contaminated and n_near."""
    found = benchmark_overlap(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), "contaminated", "n_near")


def without_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that aren't contaminated by the items in the folder's ``benchmark`` table."""
    found = benchmark_overlap(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(found.where("contaminated").select("doc_id").distinct(), "doc_id", "left_anti")
