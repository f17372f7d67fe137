"""How filters of a corpus interact: what each one removes, depending on those before it.

Every filter has a relation of the documents that fail it. Semi and anti joins with these sort the
documents by the filters they fail. Filters applied in any order leave and remove whole such
classes, and semi and anti joins between classes and orders tell which. So all orders together
cost two joins per filter over the documents.
"""

from __future__ import annotations

from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.expressions import let, words_of
from tenderlake.tables import read_table, written

#: What tells a document from others: rows that agree in both fail the same filters.
KEY = ["doc_id", "text_key"]


def text_filters(text: str | Column = "text") -> dict[str, Column]:
    """Four filters of single texts; each column is true where a text fails.

    A: fewer than 50 words. B: fewer than 65 distinct ones of 100 words. C: more than 5 capital
    letters A to Z of 100 characters. D: any of the characters ``#$%&*|``.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    capitals = F.char_length(text) - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words_of(text)) < 50,
        "B": let(words_of(text), lambda words: 100 * F.size(F.array_distinct(words)) < 65 * F.size(words)),
        "C": 100 * capitals > 5 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def same_document(rows: DataFrame, others: DataFrame) -> Column:
    return rows["doc_id"].eqNullSafe(others["doc_id"]) & (rows["text_key"] == others["text_key"])


def later_copies(rows: DataFrame) -> DataFrame:
    """The documents whose text a smaller id has too: all but the first of each text.

    Documents without an id count as later than all others. Joined on id and text together, so a
    text that fills a third of the table is no hot key.
    """
    firsts = rows.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
    return rows.join(firsts, same_document(rows, firsts), "left_anti").select(KEY)


def failed_filters(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """The rows with ``failed``, the letters of the filters whose relation names them."""
    rows = rows.withColumn("failed", F.lit(""))
    for letter, ids in failing.items():
        hit = rows.join(ids, same_document(rows, ids), "left_semi").withColumn("failed", F.concat("failed", F.lit(letter)))
        rows = written(hit.unionByName(rows.join(ids, same_document(rows, ids), "left_anti")), "failed-filters")
    return rows


def outcomes(spark: SparkSession, letters: str) -> DataFrame:
    """What becomes of each class of documents at each step of each order of the filters.

    Returns ``failed``, ``filter_order``, ``step`` (from 1), ``filter``, and ``kept``, ``removed``
    and ``redundant`` (true when the filter fails documents that are already gone).
    """
    classes = ["".join(chosen) for size in range(len(letters) + 1) for chosen in combinations(letters, size)]
    steps = [
        (failed, "".join(order), step, letter)
        for order in permutations(letters)
        for step, letter in enumerate(order, 1)
        for failed in classes
    ]
    steps = spark.createDataFrame(steps, "failed string, filter_order string, step int, filter string")
    hits = steps.where(F.expr("contains(failed, filter)")).select(
        F.col("failed").alias("of"), F.col("filter_order").alias("in_order"), F.col("step").alias("hit")
    )
    same = (F.col("failed") == F.col("of")) & (F.col("filter_order") == F.col("in_order"))
    now, earlier = same & (F.col("step") == F.col("hit")), same & (F.col("hit") < F.col("step"))
    alive, gone = steps.join(hits, earlier, "left_anti"), steps.join(hits, earlier, "left_semi")

    def marked(rows: DataFrame, kept: bool = False, removed: bool = False, redundant: bool = False) -> DataFrame:
        return rows.withColumns({"kept": F.lit(kept), "removed": F.lit(removed), "redundant": F.lit(redundant)})

    return (
        marked(alive.join(hits, now, "left_anti"), kept=True)
        .unionByName(marked(alive.join(hits, now, "left_semi"), removed=True))
        .unionByName(marked(gone.join(hits, now, "left_semi"), redundant=True))
        .unionByName(marked(gone.join(hits, now, "left_anti")))
    )


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What the filters of :func:`text_filters`, and E against repeated texts, do in every order.

    Takes ``doc_id``, ``source`` and ``text``, and ``labels`` with ``doc_id``, ``quality`` and
    ``toxic``. Returns one row per ``part`` (the source), ``filter_order`` and ``step`` with the
    numbers of documents that are ``kept`` after the step, ``removed`` by it, and ``redundant``
    (they fail its filter, but are gone already); ``unique_fails`` (they fail this filter only),
    ``good_lost`` and ``toxic_lost`` (removed here, by their label); and ``shapley``, what the
    filter removes in all orders together.

    Null texts count as empty, null sources as the empty name. Rows that repeat an id count each;
    a label given several times counts when any of them is 1. Other columns are ignored; an
    empty table gives no rows.
    """
    spark, filters = documents.sparkSession, text_filters()
    text_key = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    rows = written(
        documents.select("doc_id", text_key.alias("text_key"), F.coalesce("source", F.lit("")).alias("part"),
                         *[failed.alias(f"fails_{letter}") for letter, failed in filters.items()]),
        "filtered-documents",
    )
    failing = {letter: written(rows.where(f"fails_{letter}").select(KEY), f"failing-{letter}") for letter in filters}
    failing["E"] = written(later_copies(rows), "failing-E")

    known = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    labelled = rows.join(known, rows["doc_id"] == known["labelled"], "left").select(*KEY, "part", "good", "toxic")
    classes = failed_filters(labelled, failing).groupBy("part", "failed").agg(
        F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )

    def total(amount: str, condition: str | Column) -> Column:
        return F.sum(F.when(F.expr(condition) if isinstance(condition, str) else condition, F.col(amount)).otherwise(0))

    steps = classes.join(outcomes(spark, "".join(failing)), "failed").groupBy("part", "filter_order", "step", "filter").agg(
        total("documents", "kept").alias("kept"),
        total("documents", "removed").alias("removed"),
        total("documents", "redundant").alias("redundant"),
        total("documents", "failed = filter").alias("unique_fails"),
        total("good", "removed").alias("good_lost"),
        total("toxic", "removed").alias("toxic_lost"),
    )
    steps = written(steps, "filter-steps")
    shares = steps.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return steps.join(shares, ["part", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def run_audit_filters(spark: SparkSession, root: str) -> DataFrame:
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
