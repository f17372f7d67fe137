"""Repairing conversations so that user and assistant take turns, at the least cost of edits.

A conversation's rows become a signature with one letter each, for role and fault. Signatures are
sorted from their ends, which puts those with equal endings side by side: a walk over them meets
every node of the automaton that shares endings once, in the order of a depth-first search. For a
node, the least cost from there to the end and the edit to begin with are worked out once for each
state of the grammar, however many conversations lead there. Rows are walked as a stream, so a
long conversation takes one byte a row, not its texts.

The grammar allows an optional system message, then user and assistant in turn; a conversation may
also end up empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.llm.batches import in_small_batches
from tenderlake.tables import written

#: Costs of the edits, and of leaving a truncated text in.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Letters of a signature by role (system, user, assistant, other) for each fault.
SOUND, CUT_OFF, BLANK, REPEATED = "suao", "SUAO", "1234", "5678"
#: States of the grammar: what the repaired rows so far end with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: From each state, the state after a row of each role that may follow.
FOLLOWS = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: From each state, the state after an inserted row or one with a new role, which is never a system message.
TURN = [USER, USER, ASSISTANT, USER]
ROLES = {USER: "user", ASSISTANT: "assistant"}

Choice = tuple[float, str]


def with_insertions(choices: list[Choice]) -> list[Choice]:
    """The cheapest first edits of a node by state, rows inserted before it considered too.

    Of equally cheap edits the least letter wins. Different first edits have different letters,
    so this gives the least sequence of all.
    """
    user = min(choices[USER], (INSERT + choices[ASSISTANT][0], "I"))
    assistant = min(choices[ASSISTANT], (INSERT + choices[USER][0], "I"))
    before_user = (INSERT + user[0], "I")
    return [min(choices[NOTHING], before_user), min(choices[SYSTEM], before_user), user, assistant]


#: The node at the end of every conversation: nothing is left to do, or only insertions.
END = with_insertions([(0, ""), (float("inf"), ""), (float("inf"), ""), (0, "")])


def node_before(letter: str, after: list[Choice]) -> list[Choice]:
    """The node of a row with this letter, from the node that follows it."""
    choices = []
    for state in range(4):
        options = [(DELETE + after[state][0], "D")]
        if letter != "x":
            extra = TRUNCATED if letter.isupper() else 0
            options.append((REROLE + extra + after[TURN[state]][0], "R"))
            if (kept := FOLLOWS[state].get(letter.lower())) is not None:
                options.append((extra + after[kept][0], "K"))
        choices.append(min(options))
    return with_insertions(choices)


def edits_along(letters: str, nodes: list[list[Choice]]) -> str:
    """The best edits from the first row on; ``nodes`` are those after 0, 1, 2 rows from the end."""
    state, left, edits = NOTHING, len(letters), []
    while edit := nodes[left][state][1]:
        edits.append(edit)
        if edit == "K":
            state = FOLLOWS[state][letters[-left].lower()]
        elif edit != "D":
            state = TURN[state]
        left -= edit != "I"
    return "".join(edits)


def cheapest_edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``cost`` and ``audit`` of signatures that come in the order of their reversed letters."""
    nodes, last = [END], ""
    for batch in batches:
        costs, audits = [], []
        for reverse in batch.column("reversed").to_pylist():
            shared = len(commonprefix([last, reverse]))
            del nodes[shared + 1 :]
            for letter in reverse[shared:]:
                nodes.append(node_before(letter, nodes[-1]))
            last = reverse
            costs.append(int(nodes[-1][NOTHING][0]))
            audits.append(edits_along(reverse[::-1], nodes))
        yield pa.RecordBatch.from_arrays(
            [batch.column("reversed"), pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
            names=["reversed", "cost", "audit"],
        )


def with_letters(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text_key`` and the ``letter`` of every row, without its text."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    rows = conversations.select("conv_id", "turn", role.alias("role"), F.md5(text).alias("text_key"), last.alias("last"))
    # Equal rows differ in their number only, so any of them may be the first.
    earlier = Window.partitionBy("conv_id", "role", "text_key").orderBy(F.col("turn").asc_nulls_first())
    initial = F.substring("role", 1, 1)
    number = F.when(initial.isin("s", "u", "a"), F.position(initial, F.lit("sua"))).otherwise(4)

    def letter(letters: str) -> Column:
        return F.substring(F.lit(letters), number, F.lit(1))

    rows = rows.withColumn("copy", F.row_number().over(earlier))
    fault = (
        F.when(F.col("last") == "", letter(BLANK))
        .when(F.col("copy") > 1, letter(REPEATED))
        .when(~F.col("last").isin(".", "!", "?"), letter(CUT_OFF))
        .otherwise(letter(SOUND))
    )
    return rows.select("conv_id", "turn", "role", "text_key", "copy", fault.alias("letter"))


def in_turns(rows: DataFrame, *order: str) -> DataFrame:
    """The rows of each conversation in one partition, one after the other."""
    turns = [F.col(c).asc_nulls_first() for c in ("conv_id", *order)]
    return rows.repartition("conv_id").sortWithinPartitions(*turns)


def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches where the conversation changes."""
    for batch in batches:
        if batch.num_rows:
            ends = pc.run_end_encode(batch.column("conv_id")).run_ends.to_pylist()
            for first, end in zip([0, *ends[:-1]], ends, strict=True):
                yield batch.slice(first, end - first)


def join_letters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One ``signature`` per conversation from rows that come in order."""
    ids, signatures, letters, of = [], [], [], None

    def found() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.concat_arrays(ids), pa.array(signatures, pa.string())], names=["conv_id", "signature"])

    for run in runs(batches):
        conv_id = run.column("conv_id").slice(0, 1)
        if of is not None and not conv_id.equals(of):
            ids.append(of)
            signatures.append("".join(letters))
            letters = []
            if len(ids) == 1000:
                yield found()
                ids, signatures = [], []
        of = conv_id
        letters.append("".join(run.column("letter").to_pylist()))
    if of is not None:
        ids.append(of)
        signatures.append("".join(letters))
        yield found()


def schema_with(rows: DataFrame, rest: str) -> str:
    return f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {rest}"


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Faults of every conversation and the cheapest edits that mend it.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; rows count in the order of ``turn``, nulls
    first. Returns per ``conv_id``: ``gaps`` (turn numbers that are missing), the rows whose first
    fault is to be ``blank``, a ``duplicate`` (role and text as in an earlier row) or ``truncated``
    (no full stop, question or exclamation mark at the end), ``illegal`` (neighbours whose roles
    may not follow each other), ``cost``, and ``audit``, one letter for each edit: keep, rerole,
    delete or insert.

    Blank and repeated rows must go. Null texts are blank, null roles are no known role, and a
    null id is a conversation like any other. Rows of one turn stand in a fixed order. Other
    columns are ignored; an empty table gives no rows.
    """
    rows = with_letters(conversations)
    turns = rows.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    signatures = in_turns(rows, "turn", "role", "text_key", "copy").select("conv_id", "letter").mapInArrow(
        join_letters, schema_with(rows, "signature string")
    )
    edit_letters = F.translate("signature", BLANK + REPEATED, "x" * 8)
    signatures = written(signatures.withColumn("reversed", F.reverse(edit_letters)), "signatures")
    edits = signatures.select("reversed").distinct().repartitionByRange("reversed").sortWithinPartitions("reversed")
    edits = edits.mapInArrow(cheapest_edits, "reversed string, cost long, audit string")

    roles = F.translate("signature", CUT_OFF + BLANK + REPEATED, SOUND * 3)
    counts = {
        name: F.regexp_count("signature", F.lit(f"[{letters}]")).cast("long")
        for name, letters in (("blank", BLANK), ("duplicate", REPEATED), ("truncated", CUT_OFF))
    }
    illegal = F.char_length("signature") - 1 - F.regexp_count(roles, F.lit("(?=su|ua|au)"))
    found = signatures.join(edits, "reversed").select(
        F.col("conv_id").alias("of"), *[count.alias(name) for name, count in counts.items()],
        illegal.cast("long").alias("illegal"), "cost", "audit",
    )
    return turns.join(found, turns["conv_id"].eqNullSafe(found["of"])).drop("of")


class Repair:
    """Applies the edits of one conversation, row by row."""

    def __init__(self, audit: str):
        self.audit, self.at, self.state = audit, 0, NOTHING

    def insertions(self) -> Iterator[tuple[str, str]]:
        """The rows to insert here."""
        while self.audit.startswith("I", self.at):
            self.at += 1
            self.state = TURN[self.state]
            yield ROLES[self.state], ""

    def edited(self, role: str, text: str) -> Iterator[tuple[str, str]]:
        """What becomes of the next row, and the rows to insert after it."""
        edit = self.audit[self.at]
        self.at += 1
        if edit == "K":
            self.state = FOLLOWS[self.state][role[0]]
            yield role, text
        elif edit == "R":
            self.state = TURN[self.state]
            yield ROLES[self.state], text
        yield from self.insertions()


def apply_edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired rows from rows in order; before those of a conversation comes one with its ``audit``."""
    repair, place = Repair(""), 0
    for run in runs(batches):
        made = []
        for row in zip(*(run.column(c).to_pylist() for c in ("audit", "role", "text")), strict=True):
            audit, role, text = row
            if audit is None:
                made += repair.edited(role, text)
            else:
                repair, place = Repair(audit), 0
                made += repair.insertions()
        yield pa.RecordBatch.from_arrays(
            [
                run.column("conv_id").take(pa.array([0] * len(made), pa.int64())),
                pa.array(range(place, place + len(made)), pa.int64()),
                pa.array([role for role, _ in made], pa.string()),
                pa.array([text for _, text in made], pa.string()),
            ],
            names=["conv_id", "place", "role", "text"],
        )
        place += len(made)


def repair_conversations(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The mended conversations: ``conv_id``, ``place`` (from 0), ``role`` and ``text``.

    Takes the same conversations as :func:`audit_conversations`, and its result. The rows of a
    conversation come one after the other, in order, all in one partition. A conversation of which
    nothing is left has no rows.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = conversations.select(
        "conv_id", F.lit(True).alias("is_row"), "turn", role.alias("role"), F.md5(text).alias("text_key"),
        text.alias("text"), F.lit(None).cast("string").alias("audit"),
    )
    first = audits.select("conv_id", F.lit(False).alias("is_row"), "audit")
    ordered = in_turns(rows.unionByName(first, allowMissingColumns=True), "is_row", "turn", "role", "text_key")
    ordered = ordered.select("conv_id", "audit", "role", "text").transform(in_small_batches)
    return ordered.mapInArrow(apply_edits, schema_with(rows, "place long, role string, text string"))


def digest_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``repaired_sha256`` per conversation, of ``role:text`` lines that come in order."""
    of, digest = None, hashlib.sha256()

    def found() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([of, pa.array([digest.hexdigest()])], names=["conv_id", "repaired_sha256"])

    for run in runs(batches):
        lines = "\n".join(map(":".join, zip(run.column("role").to_pylist(), run.column("text").to_pylist(), strict=True)))
        if run.column("place")[0].as_py() == 0:
            if of is not None:
                yield found()
            of, digest = run.column("conv_id").slice(0, 1), hashlib.sha256()
        else:
            digest.update(b"\n")
        digest.update(lines.encode())
    if of is not None:
        yield found()


def audit_with_digests(conversations: DataFrame) -> DataFrame:
    """The result of :func:`audit_conversations` with the SHA-256 of each mended conversation.

    It is that of its ``role:text`` lines, joined by line breaks; of nothing where no row is left.
    """
    audits = written(audit_conversations(conversations), "conversation-audits")
    repaired = repair_conversations(conversations, audits)
    digests = repaired.mapInArrow(digest_rows, schema_with(repaired, "repaired_sha256 string"))
    digests = digests.withColumnRenamed("conv_id", "of")
    return audits.join(digests, audits["conv_id"].eqNullSafe(digests["of"]), "left").drop("of").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256))
    )
