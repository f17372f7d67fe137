"""Mended conversations against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from tenderlake.llm.conversation_repair import audit_conversations, audit_with_digests, repair_conversations

WORD = re.compile(r"[^\x20\x09-\x0D]")
SCHEMA = "conv_id long, turn long, role string, text string, audit int, cost string"


def faults_of(rows) -> list[str | None]:
    found, seen = [], set()
    for role, text in rows:
        marks = WORD.findall(text)
        found.append("blank" if not marks else "duplicate" if (role, text) in seen else "truncated" if marks[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(rows) -> tuple[int, str, list]:
    """The least (cost, edits) by a search over all ways to edit the rows in turn."""
    faults = faults_of(rows)
    queue = [(0, "", 0, "", ())]
    done = set()
    while queue:
        cost, edits, at, roles, made = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, list(made)
        state = (at, roles[-1:])
        if state in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, edits + "I", at, roles + role[0], (*made, (role, ""))))
        if at == len(rows):
            continue
        role, text = rows[at]
        heapq.heappush(queue, (cost + 2, edits + "D", at + 1, roles, made))
        if faults[at] in ("blank", "duplicate"):
            continue
        extra = 5 * (faults[at] == "truncated")
        if role:
            heapq.heappush(queue, (cost + extra, edits + "K", at + 1, roles + role[0], (*made, (role, text))))
        for new in ("user", "assistant"):
            heapq.heappush(queue, (cost + extra + 1, edits + "R", at + 1, roles + new[0], (*made, (new, text))))


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats with faults of every kind, among them empty, long and repeated rows and unknown roles."""
    pick = random.Random(4)
    texts = ["Yes.", "No!", "Why?  \n", "and then", "", " \n", "é\U0001f600.", "word " * 2000 + "."]
    found = {}
    for conv_id in range(120):
        roles = ["system", "user", "assistant", "user", "assistant", "tool", ""]
        length = pick.randrange(1, 9)
        rows = [(pick.choice(roles), pick.choice(texts) if pick.random() < 0.4 else f"Line {turn}.") for turn in range(length)]
        found[conv_id] = rows
    return found


def test_cheapest_edits_of_every_conversation(spark, conversations):
    table = [
        (conv_id, 2 * turn if turn else None, role or None, text or None, 1, "x")
        for conv_id, rows in conversations.items() for turn, (role, text) in enumerate(rows)
    ]
    random.Random(1).shuffle(table)
    rows = audit_with_digests(spark.createDataFrame(table, SCHEMA)).collect()
    assert len(rows) == len(conversations)
    for row in rows:
        said = conversations[row["conv_id"]]
        cost, edits, made = cheapest(said)
        assert (row["cost"], row["audit"]) == (cost, edits), said
        faults = faults_of(said)
        assert [row[name] for name in ("blank", "duplicate", "truncated")] == [faults.count(n) for n in ("blank", "duplicate", "truncated")]
        pairs = [a[:1] + b[:1] for (a, _), (b, _) in zip(said, said[1:])]
        assert row["illegal"] == sum(pair not in ("su", "ua", "au") for pair in pairs)
        assert row["gaps"] == max(0, len(said) - 2)  # turns are 2, 4, 6, ...; the first has none
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest()


def test_edits_give_conversations_in_turns(spark):
    rows = [(1, 1, "user", "Hi."), (1, 2, "user", "Hi."), (1, 3, "user", "Are you there?"), (2, 1, "user", ""), (None, 1, "assistant", "Hm.")]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    audits = audit_conversations(table)
    assert {row["conv_id"]: row["audit"] for row in audits.collect()} == {1: "KDR", 2: "D", None: "D"}
    repaired = repair_conversations(table, audits).collect()
    assert [tuple(row) for row in repaired] == [(1, 0, "user", "Hi."), (1, 1, "assistant", "Are you there?")]


def test_a_long_conversation_and_none(spark):
    long = spark.range(30_000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat("id", F.lit(".")).alias("text"),
    )
    row = audit_with_digests(long).first()
    assert (row["cost"], row["audit"], row["gaps"], row["illegal"]) == (0, "K" * 30_000, 0, 0)
    assert audit_with_digests(long.where("false")).count() == 0
