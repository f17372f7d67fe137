"""Near duplicates, repeated lines and fingerprints against brute force."""

from __future__ import annotations

import hashlib
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tenderlake.llm import line_duplicates, near_duplicates
from tenderlake.functions.components import connected_components
from tenderlake.llm.fingerprints import compare_with_edits, containment, distinct_shingles, fingerprint, smaller_bounds
from tenderlake.llm.line_duplicates import drop_duplicate_lines, find_duplicate_lines

LOWER = {code: code + 32 for code in range(65, 91)}


def shingles(text: str | None, lower: bool = True) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER if lower else {}))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(nodes, links) -> dict:
    found = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def expected_groups(texts) -> dict:
    sets = {i: shingles(text) for i, text in texts.items()}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), low) for i, low in smallest_reachable(sets, links).items()}


def test_near_duplicate_groups(documents, texts, no_documents):
    rows = near_duplicates.group_near_duplicates(documents).collect()
    assert len(rows) == len(texts) + 1
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in rows} == expected_groups(texts)
    assert near_duplicates.group_near_duplicates(no_documents).count() == 0


def test_counting_shared_hashes_takes_little_memory():
    sets, size = 200, 2_000
    hashes = np.random.default_rng(1).integers(0, 1 << 62, (sets, size))
    hashes[:, 0] = 7  # the only one that all sets have
    owners = np.repeat(np.arange(sets // 2, dtype=np.uint32), size)
    halves = [slice(0, sets // 2), slice(sets // 2, sets)]
    block = pa.table(
        {
            "hashes": [hashes[half].tobytes() for half in halves],
            "owners": [owners.tobytes()] * 2,
            "keys": [np.arange(sets)[half].tobytes() for half in halves],
            "sizes": [np.full(sets // 2, size, dtype=np.int32).tobytes()] * 2,
        }
    )
    tracemalloc.start()
    try:
        found = near_duplicates.in_several_sets(block)
        assert tracemalloc.get_traced_memory()[1] < 3 * block.nbytes
    finally:
        tracemalloc.stop()
    assert found.to_pylist() == [{"set_key": key, "n": size, "hash": 7, "sets": sets} for key in range(sets)]


def test_large_groups_are_searched_in_parts(spark, monkeypatch):
    words = [f"w{i}" for i in range(60)]
    texts = {i: " ".join([*words[:i], "new", *words[i + 1 :]]) for i in range(60)}
    monkeypatch.setattr(near_duplicates, "SEARCHED", 7)
    monkeypatch.setattr(near_duplicates, "COUNTED", 100)
    monkeypatch.setattr(near_duplicates, "SENT", 100)
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in found.collect()} == expected_groups(texts)


def test_large_groups_of_texts_of_many_lengths(spark, monkeypatch):
    words = [f"w{i}" for i in range(400)]
    texts = {n: " ".join(words[: 5 + n * n // 8]) for n in range(56)}  # each text goes on where a shorter one ends
    monkeypatch.setattr(near_duplicates, "SEARCHED", 4)
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in found.collect()} == expected_groups(texts)


def test_linked_sizes_meet_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SEARCHED", 20)
    groups = spark.createDataFrame([(n, 0, n) for n in range(1, 300)], "node long, component long, n long")
    tasks = {}
    for row in near_duplicates.search_tasks(groups).collect():
        tasks[row["node"]] = {(row["task"], pair) for pair in row["pairs"]}
    pairs = combinations(tasks, 2)
    assert all(tasks[a] & tasks[b] for a, b in pairs if 4 * min(a, b) >= 3 * max(a, b))
    assert not tasks[100] & tasks[299]  # sets of very different size need no comparison


@pytest.mark.parametrize("seed", range(4))
def test_linked_sets_connect_what_links_connect(seed):
    numbers = np.random.default_rng(seed)
    sets = [np.arange(size, dtype=np.uint64) for size in numbers.integers(1, 60, 20)]
    sets += [np.unique(numbers.integers(0, 60, 50).astype(np.uint64)) for _ in range(40)]
    pairs = [(a, b) for a, b in combinations(range(60), 2) if 7 * len(np.intersect1d(sets[a], sets[b])) >= 3 * (len(sets[a]) + len(sets[b]))]
    assert smallest_reachable(range(60), near_duplicates.linked_sets(sets)) == smallest_reachable(range(60), pairs)


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 120)] + [(5, 5), (101, 100)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {row["node"]: row["component"] for row in rows} == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 120)}


def expected_lines(texts) -> set:
    seen, found = [], set()
    for doc_id in sorted(texts):
        for number, line in enumerate((texts[doc_id] or "").split("\n")):
            words = re.findall(r"[^\x20\x09-\x0D]+", line)
            if len(words) >= 5:
                own = set(words)
                if any(7 * len(own & other) >= 3 * (len(own) + len(other)) for other in seen):
                    found.add((doc_id, number))
                seen.append(own)
    return found


def test_duplicate_lines(documents, texts, no_documents):
    some = {i: text for i, text in texts.items() if i not in (11, 12)}  # brute force is slow on long ones
    table = documents.where("doc_id not in (11, 12)")
    expected = expected_lines(some)
    rows = find_duplicate_lines(table).collect()
    assert {(row["doc_id"], row["line"]) for row in rows} == expected
    assert all((row["earlier_doc_id"], row["earlier_line"]) < (row["doc_id"], row["line"]) for row in rows)
    left = {row["doc_id"]: row["text"] for row in drop_duplicate_lines(table).collect()}
    for doc_id, text in some.items():
        gone = {number for doc, number in expected if doc == doc_id}
        if not gone:
            assert left[doc_id] == text
        else:
            rest = "\n".join(line for number, line in enumerate(text.split("\n")) if number not in gone)
            assert left.get(doc_id) == (rest if rest.strip() else None)
    assert find_duplicate_lines(no_documents).count() == 0


def test_a_line_with_one_changed_word_is_a_duplicate(spark):
    words = [f"w{i}" for i in range(20)]
    lines = [" ".join(words), " ".join([*words[:10], "new", *words[11:]])]
    found = find_duplicate_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert [tuple(row) for row in found.collect()] == [(1, 0, 0, 0)]


@pytest.mark.parametrize("bounds", [[0], [3, 5], [-4, 0, 7], [1, 2, 4, 8, 16, 32, 64], list(range(0, 90, 3))])
def test_blocks_by_halving(spark, bounds):
    found = spark.range(-10, 100).select("id", smaller_bounds(bounds, "id").alias("block")).collect()
    assert all(row["block"] == sum(bound < row["id"] for bound in bounds) for row in found)


def test_fingerprints_estimate_likeness(documents, texts, no_documents):
    rows = {row["doc_id"]: row for row in compare_with_edits(documents.dropDuplicates(["doc_id"])).collect()}
    order = sorted(texts, reverse=True)
    for place, doc_id in enumerate(order):
        text, after = texts[doc_id] or "", texts[order[(place + 1) % len(order)]] or ""
        edited = text[: len(text) - len(text) // 3] + after[: len(text) // 3]
        row = rows[doc_id]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        for other, estimate in ((edited, row["near_edited"]), (after, row["near_next"])):
            one, two = shingles(text, lower=False), shingles(other, lower=False)
            assert abs(estimate - (len(one & two) / len(one | two) if one | two else 1)) < 0.2
    assert rows[0]["fingerprint"] == rows[7]["fingerprint"]
    assert compare_with_edits(no_documents).count() == 0


def test_sketches_estimate_size_and_containment(documents, texts):
    size = distinct_shingles(fingerprint(F.col("text"))).alias("size")
    for row in documents.select("doc_id", size).collect():
        assert row["size"] == pytest.approx(len(shingles(texts[row["doc_id"]], lower=False)), rel=0.35)
    row = documents.limit(1).select(
        containment(fingerprint(F.lit(texts[0])), fingerprint(F.lit(texts[9]))).alias("share")
    )
    assert row.first()["share"] > 0.85


def test_lines_that_share_many_rare_words_are_paired_once(spark):
    words = [f"w{i}" for i in range(40)]
    variants = {i: {*words[:i], *words[i + 1 :], f"new{i}"} for i in range(0, 40, 2)}
    lines = line_duplicates.lines_of(spark.createDataFrame([(i, " ".join(v)) for i, v in variants.items()], "doc_id long, text string"))
    levels = line_duplicates.frequency_levels(lines)
    signed = line_duplicates.signed_lines(line_duplicates.hashed_words(lines, 5), levels)
    meeting = line_duplicates.meeting_lines(signed)
    number = {row["set_key"]: row["at"]["doc_id"] for row in signed.collect()}
    pairs = [(number[row["earlier"]], number[row["set_key"]]) for row in line_duplicates.possible_pairs(meeting, meeting).collect()]
    assert sorted(pairs) == list(combinations(variants, 2))
