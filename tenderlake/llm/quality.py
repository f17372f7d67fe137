"""Quality rules for texts: measures and thresholds compiled into one Spark projection."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.expressions import let, words_of
from tenderlake.tables import read_table

SYMBOLS = r"[#*$%&|<>]"
#: Words of a window whose repetition counts against a text.
WINDOW = 8
#: Common words of English, French, German and Spanish.
STOP_WORDS = """
a an and are as at be by for from in is it of on or that the this to was with
au aux avec dans de des du en est et la le les par pas pour que qui sur un une
auf das dem den der die ein eine für im ist mit nicht sich und von zu
al con del el las los no para por se su una y
""".split()


class Rule(NamedTuple):
    """A text fails if ``measure`` lies outside ``least`` and ``most``."""

    measure: str
    least: float | None
    most: float | None


#: Rules every kept text passes.
BASE_RULES = [Rule("n_words", 20, None), Rule("repeated_words_pct", None, 30)]
#: Further rules. They are wide: they shall catch junk, not judge style.
RULES = [
    Rule("mean_word_chars", 2, 14),
    Rule("symbols_per_word", None, 0.25),
    Rule("stop_word_share", 0.02, None),
    Rule("duplicate_line_share", None, 0.4),
]


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of ``WINDOW`` words that occur twice or more in the text."""

    def joined(hashes: Column, apart: int) -> Column:
        return F.transform(hashes, lambda x, i: F.xxhash64(x, F.get(hashes, i + apart)))

    def positions(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("window"), i.alias("at"))))
        again = let(
            placed,
            lambda s: F.filter(
                s, lambda x, i: (x["window"] == F.get(s, i - 1)["window"]) | (x["window"] == F.get(s, i + 1)["window"])
            ),
        )
        return F.sort_array(F.transform(again, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    # Hashes of 1, 2, 4 and 8 words in a row, each from two of the hashes before.
    single = F.transform(words, lambda word: F.xxhash64(word))
    eight = let(single, lambda a: let(joined(a, 1), lambda b: let(joined(b, 2), lambda c: joined(c, 4))))
    windows = F.slice(eight, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
    return let(
        windows,
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(let(positions(w), covered)),
    )


def measure_texts(documents: DataFrame) -> DataFrame:
    """Lengths, symbols, stop words and repetitions of every whole text, in native expressions.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines``,
    ``n_repeat_words`` and ``n_stop_words``; only lines with a word count. A null text has zeros.
    """
    text = F.coalesce("text", F.lit(""))
    spellings = sorted({form for word in STOP_WORDS for form in (word, word.capitalize(), word.upper())})
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = let(
        words_of(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda word: word.isin(spellings))).cast("long").alias("n_stop_words"),
        ),
    )
    of_lines = let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    symbols = F.regexp_count(text, F.lit(SYMBOLS)).cast("long")
    return documents.select(
        "doc_id", of_words.alias("words"), of_lines.alias("lines"), symbols.alias("n_symbols")
    ).select("doc_id", "words.*", "lines.*", "n_symbols")


def passes(rules: list[Rule]) -> Column:
    """All rules as one condition over the columns of :func:`measure_texts`."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    measures = {
        "n_words": F.col("n_words"),
        "repeated_words_pct": 100 * F.col("n_repeat_words") / words,
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": F.col("n_stop_words") / words,
        "duplicate_line_share": F.col("n_dup_lines") / lines,
    }
    condition = F.lit(True)
    for rule in rules:
        if rule.least is not None:
            condition &= measures[rule.measure] >= rule.least
        if rule.most is not None:
            condition &= measures[rule.measure] <= rule.most
    return condition


def judge_quality(documents: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Measures of every text, ``base_failed`` and ``kept``.

    Takes ``doc_id`` and ``text``. Null, empty and very short texts fail the base rules; repeated
    rows give one row each; other columns are ignored; an empty table gives an empty one.
    """
    measured = measure_texts(documents)
    return measured.withColumns({"base_failed": ~passes(BASE_RULES), "kept": passes(BASE_RULES + rules)})


def run_judge_quality(spark: SparkSession, root: str) -> DataFrame:
    judged = judge_quality(read_table(spark, root, "documents"))
    return judged.select(
        *["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
        *["n_lines", "n_stop_words"],
    )
