"""Small documents with odd rows, and tables of them."""

from __future__ import annotations

import random

import pytest

WORDS = "amber bridge candle drift ember forest garden harbor island jungle kettle lantern meadow needle orchard".split()
SCHEMA = "doc_id long, text string, lang string, block int, score double, hash string"


def prose(seed: int, words: int) -> str:
    """Random words in lines of up to twelve."""
    pick = random.Random(seed)
    chosen = [pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(words)]
    return "\n".join(" ".join(chosen[i : i + 12]) for i in range(0, words, 12))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Texts by id: nulls, blanks, copies, near copies, repeated lines, one long text."""
    base, long = prose(1, 200), prose(2, 30_000)
    edited = base.replace(base.split()[100], "changed", 1)
    found: dict[int, str | None] = {
        0: base, 1: None, 2: "", 3: " \n\t ", 4: "one", 5: "one two three four", 6: "ONE two three four",
        7: base, 8: edited, 9: base + " and a little more", 10: base[: len(base) // 2] + prose(3, 100),
        11: long, 12: long + " end", 13: "a b é́ 漢字 \U0001f600 <|endoftext|> \x1c \x00 x", 14: base.upper(),
        15: "same same same same " * 30, 16: "1 2 3",
    }
    return found | {20 + i: prose(100 + i, 5 + 9 * i) for i in range(40)}


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as a table, with columns named like those that operators add, and one row twice."""
    rows = [(i, text, "en", 1, 0.5, "x") for i, text in texts.items()]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
