"""Filter audits against brute force, and the shares of mixed sources."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tenderlake.llm.filter_audit import audit_filters
from tenderlake.llm.mixing import cycling_weights, mix_sources, with_texts, words_taken

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def sourced(spark, texts):
    """The texts dealt over sources of very different size, one of them without a name."""
    names = ["big", "big", "big", "small", None, "", "é"]
    rows = [(i, text, names[i % 7] if i != 11 else "big", "x", 1) for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, part string, slot int").repartition(3)


def expected_audit(rows, labels) -> dict:
    def fails(doc_id, text):
        words, size = WORDS.findall(text), len(text)
        return "".join(
            letter for letter, failed in {
                "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 5 * size, "D": bool(re.search(r"[#$%&*|]", text)),
                "E": any(other == text and i < doc_id for i, other, _ in rows),
            }.items() if failed
        )

    failed = {i: fails(i, text) for i, text, _ in rows}
    found, shapley = {}, Counter()
    for part in {source for *_, source in rows}:
        docs = [i for i, _, source in rows if source == part]
        for order in map("".join, permutations("ABCDE")):
            alive = set(docs)
            for step, letter in enumerate(order, 1):
                hit = {i for i in docs if letter in failed[i]}
                out = alive & hit
                found[part, order, step] = [
                    len(alive - hit), len(out), len(hit - alive), sum(failed[i] == letter for i in docs),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in out), sum(labels.get(i, (0, 0))[1] == 1 for i in out),
                ]
                shapley[part, letter] += len(out)
                alive -= hit
    return {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in found.items()}


def test_audit_of_all_orders(spark, sourced):
    rows = [(row["doc_id"], row["text"] or "", row["source"] or "") for row in sourced.collect()]
    labels = {i: (i % 2, int(i % 5 == 0)) for i, *_ in rows if i % 3}
    table = spark.createDataFrame([(i, *marks) for i, marks in labels.items()] + [(1, None, None)], "doc_id long, quality int, toxic int")
    found = {(row["part"], row["filter_order"], row["step"]): tuple(row)[3:] for row in audit_filters(sourced, table).collect()}
    assert found == expected_audit(rows, labels)
    assert audit_filters(sourced.where("false"), table).count() == 0


def test_documents_without_an_id_fail_by_themselves(spark):
    rows = [(None, "same"), (None, "same"), (1, "other"), (None, "other")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("a"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    row = audit_filters(documents, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (row["kept"], row["removed"]) == (3, 1)


def test_sources_come_near_their_targets(spark, sourced):
    rows = words_taken(sourced, cycling_weights(sourced)).collect()
    sizes = {row["doc_id"]: len(WORDS.findall(row["text"] or "")) for row in sourced.collect()}
    assert {row["doc_id"]: row["size"] for row in rows} == sizes
    source_of = {row["doc_id"]: row["source"] for row in sourced.collect()}
    held, taken, target = Counter(), Counter(), {}
    for row in rows:
        source = source_of[row["doc_id"]]
        held[source] += row["size"]
        taken[source] += row["taken"]
        target[source] = row["target"]
        assert row["taken"] <= 3 * row["size"]
    # By weight: "" 1, big 2, small 3, é 1, no name 2. What a source can't give in three passes is shared again.
    weights, total, full = {"": 1, "big": 2, "small": 3, "é": 1, None: 2}, sum(held.values()), set()
    while True:
        level = (total - 3 * sum(held[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        more = {s for s, w in weights.items() if s not in full and level * w > 3 * held[s]}
        if not more:
            break
        full |= more
    for source, weight in weights.items():
        assert target[source] == pytest.approx(3 * held[source] if source in full else level * weight)
        assert taken[source] == pytest.approx(target[source], rel=0.01, abs=2)
    again = words_taken(sourced.repartition(5), cycling_weights(sourced)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_every_stretch_of_the_mix_has_its_shares(spark):
    documents = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 3000, "a").otherwise("b").alias("source"),
        F.array_join(F.transform(F.sequence(F.lit(1), F.lit(50)), lambda n: F.concat("id", F.lit("_"), n.cast("string"))), " ").alias("text"),
    )
    pieces = mix_sources(documents, cycling_weights(documents)).orderBy("slot").collect()
    of_a, words = 0, 0
    for number, piece in enumerate(pieces):
        of_a += piece["length"] * (piece["doc_id"] < 3000)
        words += piece["length"]
        if number % 1000 == 999:
            assert of_a / words == pytest.approx(1 / 3, abs=0.02)


def test_pieces_carry_their_text(spark, sourced, texts):
    mix = with_texts(mix_sources(sourced, cycling_weights(sourced), passes=1), sourced).collect()
    found = {}
    for piece in mix:
        found[piece["doc_id"], piece["start"]] = piece["text"]
        assert len(WORDS.findall(piece["text"])) == piece["length"]
    for doc_id in {doc_id for doc_id, _ in found}:
        starts = sorted(start for i, start in found if i == doc_id)
        if sum(len(WORDS.findall(found[doc_id, start])) for start in starts) == len(WORDS.findall(texts[doc_id])):
            assert "".join(found[doc_id, start] for start in starts) == texts[doc_id].lstrip(" \t\n\v\f\r")


def test_an_empty_table_gives_an_empty_mix(spark, sourced):
    nothing = sourced.where("false")
    assert mix_sources(nothing, cycling_weights(nothing)).count() == 0
    assert words_taken(nothing, cycling_weights(nothing)).count() == 0
