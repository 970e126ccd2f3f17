"""Phrases whose words belong together: they occur almost as often as their parts do.

All counts come from one stream of word windows (``phrase_counts``). Each phrase is cut after its first words in every way. The
phrases are then kept in two orders, by their first part and by their rest, and merge-joined with the counts in step: no part can
be rarer than the whole, so each one has its count among the phrases that are frequent enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.phrase_counts import phrase_counts
from starmart.llm.storage import stored


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words in each language that occur ``least`` times or more, by score.

    A cut of a phrase that occurs a times, into parts that occur l and r times, scores 2,000,000 * a / (l + r), rounded down; the
    phrase has the score of its weakest cut. It is dropped if a longer phrase of the table holds it and occurs in at least ``covered``
    percent as many places. Returns lang, rank, phrase, a, l, r, n (words of the language) and score. Ties in
    score go to the more frequent phrase, then in the order of bytes. See ``phrase_counts`` for words, nulls and other columns."""
    counts = stored(phrase_counts(docs, longest, least), "phrase-counts")
    known = counts.where("n_words > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    phrases = counts.where("n_words > 1").select("lang", "phrase", "n_words", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    part = lambda begin, size: F.array_join(F.slice("words", begin, size), " ")
    cuts = phrases.select("lang", "phrase", "a", "n_words", "words", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"), part(F.col("cut") + 1, F.col("n_words") - F.col("cut")).alias("rest"))
    by_first = known.select("lang", F.col("part").alias("first"), F.col("times").alias("l"))
    by_rest = known.select("lang", F.col("part").alias("rest"), F.col("times").alias("r"))
    both = cuts.join(by_first.hint("merge"), ["lang", "first"]).join(by_rest.hint("merge"), ["lang", "rest"])
    score = F.expr("CAST(CAST(2000000 AS decimal(10,0)) * CAST(a AS decimal(20,0)) div (CAST(l AS decimal(20,0)) + r) AS long)")
    weakest = both.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
    inner = phrases.where("n_words > 2").select("lang", "a", "words", "n_words", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)).alias("size"))
    inner = inner.select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("size") + 1)).alias("begin"))
    longer = inner.groupBy("lang", part(F.col("begin"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer").cast("decimal(38,0)") * 100 < F.col("a").cast("decimal(38,0)") * covered))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase"))
    totals = counts.where("n_words = 0").select("lang", F.col("n"))
    best = kept.withColumn("rank", place).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2,000 collocations of each language in the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
