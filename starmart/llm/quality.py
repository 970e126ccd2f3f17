"""Quality rules whose cutoffs are certified on labelled documents.

Each rule rejects a document whose measure is over a cutoff. Steps from loose to strict cutoffs are tried in one fixed
order, each on top of the ones before it. In each stratum (the language) a step is taken as long as an exact binomial
bound says that all steps so far reject no more than the allowed share of good documents; the first
one that fails ends the stratum's sequence. Testing in a fixed order needs no correction over steps, so the
risk is divided over the strata alone. A stratum with too few labels certifies nothing, so its rules reject nothing.

Words of toxic documents are learned on one half of the labels, steps are certified on the other.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.columns import text_slices
from starmart.llm.storage import stored

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Measures that the rules compare with a cutoff, and the cutoffs tried, loosest first.
RULES = {
    "toxic_words": [0.1, 0.05, 0.02, 0.01, 0.005, 0.002, 0.001, 0.0],
    "symbols_per_word": [3.0, 2.5, 2.0, 1.5, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1],
    "duplicate_lines": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3],
    "repeated_words": [0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3],
    "upper_case": [0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3],
    "word_length": [15.0, 12.0, 10.0, 9.0],
}
#: The order of the steps: toxic words first, then the other rules in turn.
STEPS = sorted(((rule, cutoff) for rule in RULES for cutoff in RULES[rule]), key=lambda step: (step[0] != "toxic_words", RULES[step[0]].index(step[1])))
#: Largest share of good documents that all rules together may reject, and the risk of being wrong.
FALSE_REJECTIONS, RISK = 0.03, 0.05
#: Labelled documents of each class that toxic words are learned from, about.
SAMPLE_DOCUMENTS = 5000
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_upper long, n_toxic long"


def repeated_words(words: list[str]) -> int:
    """Words that stand in a run of three words which the text has at least twice."""
    runs = [*zip(words, words[1:], words[2:])]
    counts = Counter(runs)
    if len(counts) == len(runs):
        return 0
    total, until = 0, 0
    for at, run in enumerate(runs):
        if counts[run] > 1:
            total += at + 3 - max(at, until)
            until = at + 3
    return total


def measures(text: str, toxic: frozenset[str]) -> tuple[int, ...]:
    """The numbers named by MEASURES."""
    words = [w.decode() for w in text.encode().split()]
    seen, duplicates, lines = set(), 0, 0
    if "\n" in text:
        for line in text.split("\n"):
            if line.strip(SPACES):
                lines += 1
                duplicates += line in seen
                seen.add(line)
    upper = sum(w.isupper() and len(w) > 1 for w in words)
    found = sum(w.lower().strip(".,!?#*$%&|") in toxic for w in words) if toxic else 0
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), duplicates, repeated_words(words), max(lines, 1), upper, found)


def measured(docs: DataFrame, toxic: frozenset[str] = frozenset()) -> DataFrame:
    """doc_id, lang and the measures of each whole text; a null text has no words."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in MEASURES.split(", ")]
        for batch in batches:
            for some in text_slices(batch):
                rows = [measures(text or "", toxic) for text in some.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), some.column("lang"), *(pa.array(c, pa.int64()) for c in zip(*rows, strict=True))], ["doc_id", "lang", *names])

    return docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), "text").mapInArrow(task, f"doc_id long, lang string, {MEASURES}")


def learn_toxic_words(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> frozenset[str]:
    """Words that at least five toxic documents of the sample have and, nearly always, only toxic ones."""
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", (F.col("toxic") > 0).alias("toxic")).distinct()
    share = {toxic: sample / n for toxic, n in known.groupBy("toxic").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    chosen = F.broadcast(known.where(place < F.when(F.col("toxic"), share.get(True, 0.0)).otherwise(share.get(False, 0.0))))  # bounded by ``sample``
    words = F.array_distinct(F.transform(F.split("text", r"\s+"), lambda w: F.lower(F.regexp_replace(w, r"^[^\p{L}]+|[^\p{L}]+$", ""))))
    counts = docs.join(chosen, "doc_id").select("toxic", F.explode(words).alias("word")).where("word <> ''").groupBy("word").agg(F.count_if("toxic").alias("bad"), F.count("*").alias("n"))
    return frozenset(row.word for row in counts.where("bad >= 5 AND bad >= 0.95 * n").collect())


def at_most(rejected: int, n: int, risk: float) -> float:
    """Exact (Clopper-Pearson) upper bound on a share of which ``rejected`` of ``n`` were seen."""
    if rejected >= n:
        return 1.0

    def chance(share: float) -> float:  # of seeing so few or fewer
        logs = [math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(share) + (n - k) * math.log1p(-share) for k in range(rejected + 1)]
        return math.fsum(math.exp(x) for x in logs)

    low, high = rejected / n, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if chance(middle) > risk else (low, middle)
    return high


def rule_values() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "duplicate_lines": F.col("n_dup_lines") / F.col("n_lines"),
        "repeated_words": F.col("n_repeat_words") / words,
        "upper_case": F.col("n_upper") / words,
        "word_length": F.col("word_chars") / words,
        "toxic_words": F.col("n_toxic") / words,
    }


def certified_cutoffs(rows: DataFrame, labels: DataFrame, allowed: float = FALSE_REJECTIONS, risk: float = RISK) -> dict[tuple[str, str], float]:
    """The strictest certified cutoff of each stratum and rule, from documents that are labelled
    good (quality 1) and not toxic."""
    good = labels.where("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id").distinct()
    values = rule_values()
    rejected_at = F.coalesce(*[F.when(values[rule] > cutoff, number) for number, (rule, cutoff) in enumerate(STEPS)], F.lit(len(STEPS)))
    counts: dict[str, Counter] = {}
    for row in rows.join(good, "doc_id").groupBy(F.coalesce("lang", F.lit("")).alias("stratum"), rejected_at.alias("step")).count().collect():
        counts.setdefault(row.stratum, Counter())[row.step] = row["count"]
    chosen = {}
    for stratum, by_step in counts.items():
        n, rejected = by_step.total(), 0
        for number, (rule, cutoff) in enumerate(STEPS):
            rejected += by_step[number]
            if rejected > allowed * n or at_most(rejected, n, risk / len(counts)) > allowed:
                break
            chosen[stratum, rule] = cutoff
    return chosen


def judged(rows: DataFrame, cutoffs: dict[tuple[str, str], float]) -> DataFrame:
    """Adds ``failed``, the names of the rules that reject the document."""
    by_rule = []
    for name, value in rule_values().items():
        own = {stratum: cutoff for (stratum, rule), cutoff in cutoffs.items() if rule == name}
        limit = F.lit(math.inf)
        for stratum, cutoff in own.items():
            limit = F.when(F.coalesce("lang", F.lit("")) == stratum, cutoff).otherwise(limit)
        by_rule.append(F.when(value > limit, F.lit(name)))
    return rows.withColumn("failed", F.array_compact(F.array(*by_rule)))


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The measures of each document, ``base_failed`` (fewer than 50 words, or over half of them
    repeated), ``failed`` (certified rules that reject it) and ``kept``. Documents with a null text
    fail; those with null language are a stratum of their own; labels with nulls are ignored. Of
    ``docs`` only doc_id, lang and text count."""
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    toxic = learn_toxic_words(docs, labels.where(half == 0))
    rows = stored(measured(docs, toxic), "text-measures")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged(rows, certified_cutoffs(rows, labels.where(half == 1))).withColumn("base_failed", failed).withColumn("kept", ~failed & (F.size("failed") == 0))


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document: cutoffs come from the folder's ``labels``."""
    found = quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")
