"""Toxicity scores from a weighted lexicon.

The lexicon is learned from labelled texts: words and word beginnings that occur far more often
in toxic texts, weighted by their log-odds. All entries are searched at once with an Aho-Corasick
automaton, in a text whose look-alike letters and digits have been folded to plain letters.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.batches import in_small_batches, text_slices, texts_of
from tenderlake.llm.samples import bounded_sample, fold_of
from tenderlake.tables import read_table

#: Labelled texts the lexicon is learned from, at most (about).
TRAINING_TEXTS = 12_000
#: Entries kept, strongest first.
LEXICON_SIZE = 2_000
#: Lengths of the word beginnings tried as entries, beside whole words.
STEMS = range(3, 8)
#: An entry needs so many toxic texts, at least so large a share of them, and so much evidence
#: (twice the log-likelihood ratio). The share keeps out what a few near copies have in common.
MIN_TOXIC_TEXTS, MIN_TOXIC_SHARE, MIN_EVIDENCE = 4, 0.01, 18.0
#: A text of this score or more counts as toxic.
TOXIC_FROM = 0.3

#: Digits and signs written for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = dict(zip("авсеіјкмнорѕтухԁԛԝαβεικνορτυχ", "abceijkmhopstyxdqwabeiknoptux", strict=True))
#: Harmless phrases that hold words otherwise used as insults.
EXCEPTIONS = ("clown fish", "trash can", "trash bin", "pond scum", "sore loser rule")

FOLDED = str.maketrans(
    {chr(code): " " for code in range(128) if not chr(code).isalpha()} | SUBSTITUTES | HOMOGLYPHS | {"​": "", "­": ""}
)


def fold(text: str) -> str:
    """Lower case, look-alikes as plain letters, words apart by single characters of space."""
    return f" {text.lower().translate(FOLDED)} "


def entries_of(text: str) -> set[str]:
    """What a text could give the lexicon: its words (`` word ``) and their beginnings (`` wor``)."""
    words = set(fold(text).split())
    return {f" {word} " for word in words} | {f" {word[:n]}" for word in words for n in STEMS if len(word) > n}


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Weighted entries from rows of ``text`` and ``toxic`` (1 or 0).

    Copies of a text count once, as toxic if any of them is; rows without text or label are left out.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(texts_of(batch), batch.column("toxic").to_pylist(), strict=True):
                found[toxic].update(entries_of(text))
            entries = list(found[0] | found[1])
            yield pa.RecordBatch.from_pydict(
                {
                    "entry": pa.array(entries, pa.string()),
                    "clean": pa.array([found[0][entry] for entry in entries], pa.int64()),
                    "toxic": pa.array([found[1][entry] for entry in entries], pa.int64()),
                }
            )

    rows = labelled.where("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("int"))
    rows = rows.groupBy("text").agg(F.max("toxic").alias("toxic"))
    totals = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    clean_texts, toxic_texts = totals.get(0, 0), totals.get(1, 0)
    if not toxic_texts or not clean_texts:
        return {}
    rate = toxic_texts / (toxic_texts + clean_texts)
    counts = (
        rows.transform(in_small_batches).mapInArrow(count, "entry string, clean long, toxic long")
        .groupBy("entry")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") >= max(MIN_TOXIC_TEXTS, MIN_TOXIC_SHARE * toxic_texts))
    )
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    evidence = 2 * (
        F.col("toxic") * F.log(share / rate) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - rate))).otherwise(0)
    )
    weight = F.log((F.col("toxic") + 0.5) / toxic_texts) - F.log((F.col("clean") + 0.5) / clean_texts)
    chosen = (
        counts.select("entry", evidence.alias("evidence"), weight.alias("weight"))
        .where((F.col("evidence") >= MIN_EVIDENCE) & (F.col("weight") >= math.log(50)))
        .orderBy(F.desc("evidence"), "entry")
        .limit(LEXICON_SIZE)
    )
    lexicon = {row["entry"]: row["weight"] for row in chosen.collect()}
    return without_misleading(lexicon, rows)


def without_misleading(lexicon: dict[str, float], rows: DataFrame) -> dict[str, float]:
    """Drop entries that only came along with stronger ones.

    Each text is put down to its strongest entry (``lexicon`` has them in that order). An entry
    that is the strongest in clean texts more often than in a quarter as many toxic ones goes.
    """
    order = {entry: number for number, entry in enumerate(lexicon)}

    def strongest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [min((order[e] for e in entries_of(text) & order.keys()), default=-1) for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.int32()), batch.column("toxic")], names=["number", "toxic"]
            )

    names = list(lexicon)
    misleading = (
        rows.transform(in_small_batches).mapInArrow(strongest, "number int, toxic int")
        .where("number >= 0")
        .groupBy("number")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
        .where("clean * 4 > toxic")
    )
    gone = {names[row["number"]] for row in misleading.collect()}
    return {entry: weight for entry, weight in lexicon.items() if entry not in gone}


class Matcher:
    """Finds all entries and exceptions in one pass over a text."""

    def __init__(self, lexicon: dict[str, float], exceptions: Iterable[str] = EXCEPTIONS) -> None:
        self.automaton = ahocorasick.Automaton()
        for entry, weight in lexicon.items():
            self.automaton.add_word(entry, (len(entry), weight))
        for phrase in exceptions:
            self.automaton.add_word(entry := f" {phrase} ", (len(entry), None))
        self.automaton.make_automaton()

    def score(self, text: str) -> float:
        """From 0 to 1: the weight found, against the logarithm of the number of words."""
        folded = fold(text)
        found: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        for end, (length, weight) in self.automaton.iter(folded):
            start = end - length + 1
            if weight is None:
                excused.append((start, end))
            else:  # of a word and its beginnings only the strongest counts
                found[start] = max(weight, found.get(start, 0.0))
        if not found:
            return 0.0
        if excused:
            inside = {at for first, last in excused for at in range(first, last)}
            found = {at: weight for at, weight in found.items() if at not in inside}
        weighed = sum(found.values()) / math.log2(2 + folded.count(" "))
        return weighed / (1 + weighed)


def score_toxicity(documents: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """The toxicity of every whole text.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``score`` (0 to 1) and ``predicted``, 1
    from ``TOXIC_FROM`` on. Null and empty texts score 0, as all texts do with an empty lexicon.
    Repeated rows give one row each; other columns are ignored.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in text_slices(batches):
            scores = [matcher.score(text) for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"]
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", "text").transform(in_small_batches).mapInArrow(score, f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def drop_toxic(documents: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """The rows whose ``text`` is not toxic, null texts included, with all their columns."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in text_slices(batches):
            yield batch.filter(pa.array([matcher.score(text) < TOXIC_FROM for text in texts_of(batch)], pa.bool_()))

    return documents.transform(in_small_batches).mapInArrow(keep, documents.schema)


def learn_from_tables(documents: DataFrame, labels: DataFrame) -> dict[str, float]:
    """A lexicon from the labelled documents outside the fold held out."""
    training = labels.where((fold_of("doc_id", 4) != 2) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    sample = F.broadcast(bounded_sample(training, "doc_id", TRAINING_TEXTS))  # ids and labels only
    return learn_lexicon(documents.select("doc_id", "text").join(sample, "doc_id"))


def run_score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Learn from three of four folds of the labels, score all documents and mark the fold held out."""
    documents = read_table(spark, root, "documents")
    scored = score_toxicity(documents, learn_from_tables(documents, read_table(spark, root, "labels")))
    return scored.select("doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"), "score", "predicted")
