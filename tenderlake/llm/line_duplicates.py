"""Removing lines that repeat an earlier line of the corpus, exactly or nearly.

An exact set-similarity join in native Spark operations. The tokens of a line are its distinct
words, rarest first. Two lines whose Jaccard index is 0.75 or more must share a token among the
first ``n - ceil(0.75 * n) + 1`` of both, so only lines that meet in such a rare token are
compared. Lengths, places of the token and bitmaps of the lines rule out nearly all further pairs;
a line of which none is left is done, before anything is read again.

Lines that are left are first compared with the earliest one that they meet. That settles the many
variants of one passage with one comparison each; only lines left over are compared with all others.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.functions.membership import likely_among
from tenderlake.llm.expressions import SPACE
from tenderlake.tables import Intermediates, read_table, written

#: Lines of fewer words are too short to tell and stay.
MIN_WORDS = 5
#: Counters of word frequencies. Words share one where their hashes agree; this can only blur
#: the order of tokens, not the result.
COUNTERS = 1 << 20
#: The character of level 0.
LEVEL_0 = 32
#: Bits of a token below its frequency.
TOKEN_BITS = 56


def line_words(line: str) -> Column:
    """The words of a line. Splitting at single blanks is fast, and right for lines without other white space."""
    other = F.lit(False)
    for space in "\t\x0b\x0c\r":
        other = other | F.contains(F.col(line), F.lit(space))
    return F.array_remove(F.when(other, F.split(line, SPACE)).otherwise(F.split(line, " ")), "")


def lines_of(documents: DataFrame) -> DataFrame:
    """``at`` (document and line number, from 0) and text of every ``line``."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("number", "line"))
    return lines.select(F.struct("doc_id", F.col("number").alias("line")).alias("at"), "line")


def hashed_words(lines: DataFrame, min_words: int) -> DataFrame:
    """``at`` and hashed ``words`` of the lines that are long enough to compare."""
    words = lines.select("at", F.explode(F.array(line_words("line"))).alias("words")).where(F.size("words") >= min_words)
    return words.withColumn("words", F.transform("words", lambda word: F.xxhash64(word)))


def frequency_levels(lines: DataFrame) -> Column:
    """The binary logarithm of each counter's word count, as a constant with one character for each."""
    words = lines.select(F.explode(line_words("line")).alias("word"))
    counts = words.groupBy(F.xxhash64("word").bitwiseAND(F.lit(COUNTERS - 1)).alias("counter")).count()
    held = counts.select(F.col("counter").cast("int"), F.ceil(F.log2("count")).cast("int").alias("level")).toArrow()
    levels = np.full(COUNTERS, LEVEL_0, dtype=np.uint8)  # at most COUNTERS rows of 8 bytes were fetched
    levels[held.column("counter").to_numpy()] += held.column("level").to_numpy().astype(np.uint8)
    return F.lit(bytearray(levels.tobytes()))


def tokens_of(words: Column, levels: Column) -> Column:
    """Distinct words as numbers, rarest first."""

    def number(h: Column) -> Column:
        place = h.bitwiseAND(F.lit(COUNTERS - 1)).cast("int") + 1
        level = F.ascii(F.substr(levels, place, F.lit(1)).cast("string")).cast("long")
        return F.shiftleft(level, TOKEN_BITS).bitwiseOR(F.shiftrightunsigned(h, 64 - TOKEN_BITS))

    return F.sort_array(F.array_distinct(F.transform(words, number)))


def bitmap(tokens: str, half: int) -> Column:
    """Half of a line's bitmap: a bit is set when an odd number of tokens falls on it.

    Each token that only one of two lines has changes one bit at most, so their bitmaps differ in
    no more bits than the lines do in tokens.
    """

    def flip(bits: Column, token: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), token.bitwiseAND(F.lit(63)).cast("int"))
        return bits.bitwiseXOR(F.when(token.bitwiseAND(F.lit(64)) == 64 * half, bit).otherwise(F.lit(0).cast("long")))

    return F.aggregate(tokens, F.lit(0).cast("long"), flip)


def signed_lines(lines: DataFrame, levels: Column) -> DataFrame:
    """``at``, ``set_key``, ``n``, ``prefix`` and the bitmap ``low``, ``high`` of every line.

    The prefix has the tokens of which a line must share one with each like it, hashed to
    integers: the rare clash only adds a comparison.
    """
    tokens = lines.select("at", F.explode(F.array(tokens_of(F.col("words"), levels))).alias("tokens"))
    prefix = F.slice("tokens", 1, F.size("tokens") - F.ceil(F.size("tokens") * 0.75).cast("int") + 1)
    return tokens.select(
        "at",
        F.xxhash64("tokens").alias("set_key"),
        F.size("tokens").alias("n"),
        F.transform(prefix, lambda token: F.hash(token)).alias("prefix"),
        bitmap("tokens", 0).alias("low"),
        bitmap("tokens", 1).alias("high"),
    )


def prefix_tokens(sets: DataFrame, *columns: str) -> DataFrame:
    """One row per ``token`` of each prefix, with its place and the line's length in one number, ``placed``."""
    tokens = sets.select(*columns, "n", "low", "high", F.posexplode("prefix").alias("place", "token"))
    placed = F.call_function("shiftleft", F.col("n").cast("long"), F.lit(32)).bitwiseOR(F.col("place").cast("long"))
    return tokens.select(*columns, "token", placed.alias("placed"), "low", "high")


def could_match(one: str, other: str) -> Column:
    """Whether two lines can be alike that share the token at these places and none before."""
    (n, here), (m, there) = (
        (F.shiftright(f"{side}placed", 32), F.col(f"{side}placed").bitwiseAND(F.lit((1 << 32) - 1))) for side in (one, other)
    )
    rest = F.least(n - here, m - there)
    differing = F.lit(0)
    for half in ("low", "high"):
        differing = differing + F.bit_count(F.col(f"{one}{half}").bitwiseXOR(F.col(f"{other}{half}")))
    # With shared tokens s the index is s / (n + m - s), and n + m - 2 * s tokens differ.
    return (7 * rest >= 3 * (n + m)) & (7 * differing <= n + m)


def sets_with_a_partner(sets: DataFrame) -> DataFrame:
    """The keys of token sets that lengths, places and bitmaps leave a possible partner.

    A semi join: a set counts once, however many partners it has.
    """
    held = prefix_tokens(sets, "set_key")
    one, other = held.alias("one"), held.alias("other")
    another = (F.col("one.token") == F.col("other.token")) & (F.col("one.set_key") != F.col("other.set_key"))
    return one.join(other, another & could_match("one.", "other."), "left_semi").select("set_key").distinct()


def meeting_lines(sets: DataFrame) -> DataFrame:
    """Prefix tokens that several different token sets share.

    Returns the columns of :func:`prefix_tokens` with ``set_key`` and ``at``, the set's first line,
    the tokens ``before`` this one, and ``head``, the earliest set with this token.
    """
    distinct = sets.withColumn("prefix", F.array_distinct("prefix"))  # hashes of two tokens may be equal
    held = prefix_tokens(distinct, "at", "set_key", "prefix")
    before = F.slice("prefix", F.lit(1), F.array_position("prefix", F.col("token")).cast("int") - 1)
    held = held.withColumn("before", before).drop("prefix")
    same_token = Window.partitionBy("token")
    shared = held.withColumn("sets", F.count("*").over(same_token)).where("sets > 1")
    return shared.drop("sets").withColumn("head", F.min(F.struct("at", "set_key", "placed", "low", "high")).over(same_token))


def possible_pairs(later: DataFrame, meeting: DataFrame) -> DataFrame:
    """Each set of ``later`` (``set_key``) with every ``earlier`` one that it could be like.

    A pair is made where its lines first meet, not once for every token that they share.
    """
    first_shared = ~F.arrays_overlap("later.before", "sooner.before")
    pairs = later.alias("later").join(meeting.alias("sooner"), "token").where(
        (F.col("sooner.at") < F.col("later.at")) & could_match("later.", "sooner.") & first_shared
    )
    return pairs.select(F.col("later.set_key").alias("set_key"), F.col("sooner.set_key").alias("earlier"))


def alike(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Of pairs (``set_key``, ``earlier``), those with a Jaccard index of 0.75 or more."""
    one = words.select("set_key", F.col("words").alias("own"))
    other = words.select(F.col("set_key").alias("earlier"), F.col("words").alias("others"))
    shared = F.size(F.array_intersect("own", "others"))
    enough = 7 * shared >= 3 * (F.size("own") + F.size("others"))
    return pairs.join(one, "set_key").join(other, "earlier").where(enough).select("set_key", "earlier")


def find_duplicate_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every line that is like an earlier one: ``doc_id``, ``line`` (from 0), ``earlier_doc_id``, ``earlier_line``.

    Takes ``doc_id`` and ``text``. Earlier means a smaller ``doc_id`` or, within a document, a
    line further up; the earliest match found is named. Lines of fewer than ``min_words`` words
    never count, nor do null and empty texts. Equal rows with one id count as one document; other
    columns are ignored; an empty table gives an empty one.
    """
    lines, min_words = lines_of(documents), max(1, min_words)
    work = Intermediates()
    signed = work.write(signed_lines(hashed_words(lines, min_words), frequency_levels(lines)), "signed-lines")
    first = F.min(F.struct("at", "n", "low", "high", "prefix")).alias("first")
    sets = work.write(signed.groupBy("set_key").agg(first).select("set_key", "first.*"), "line-sets")
    keyed = written(signed.select("at", "set_key"), "keyed-lines")
    work.delete(signed)
    partnered = work.write(sets_with_a_partner(sets), "partnered-sets")
    left = likely_among(sets, partnered, "set_key").join(partnered, "set_key", "left_semi")
    meeting = work.write(meeting_lines(left), "meeting-lines")

    chosen = meeting.select("at", "set_key").distinct()
    words = hashed_words(likely_among(lines, chosen, "at"), min_words).join(chosen, "at")
    words = words.select("set_key", F.array_distinct("words").alias("words"))
    words = work.write(words.dropDuplicates(["set_key"]), "shared-lines")

    with_head = meeting.where((F.col("set_key") != F.col("head.set_key")) & could_match("", "head."))
    heads = alike(with_head.select("set_key", F.col("head.set_key").alias("earlier")).distinct(), words)
    settled = work.write(heads, "like-the-first")

    # Written one by one, so that the disk never holds the shuffles of more than one of these steps.
    later = work.write(meeting.join(settled, "set_key", "left_anti"), "later-lines")
    pairs = work.write(possible_pairs(later, meeting).distinct(), "possible-pairs")
    work.delete(meeting, later)
    others = alike(pairs, words)
    matches = (
        settled.unionByName(others)
        .join(sets.select(F.col("set_key").alias("earlier"), F.col("at").alias("match")), "earlier")
        .groupBy("set_key")
        .agg(F.min("match").alias("match"))
    )
    earliest = sets.select("set_key", F.col("at").alias("first")).join(matches, "set_key", "left")
    earliest = written(earliest, "earliest-lines")
    work.delete(sets, partnered, words, settled, pairs)
    found = keyed.select("at", "set_key").join(earliest, "set_key")
    source = F.coalesce("match", "first")
    return found.where(source < F.col("at")).select(
        "at.doc_id", "at.line", source["doc_id"].alias("earlier_doc_id"), source["line"].alias("earlier_line")
    ).distinct()


def drop_duplicate_lines(documents: DataFrame) -> DataFrame:
    """The documents without the lines of :func:`find_duplicate_lines`.

    Documents of which nothing but white space is left go; all others keep their columns, and
    those without a duplicate line their text.
    """
    found = find_duplicate_lines(documents).groupBy(F.col("doc_id").alias("of_doc")).agg(
        F.collect_set("line").alias("repeated_lines")
    )
    joined = documents.join(found, documents["doc_id"] == found["of_doc"], "left")
    left = F.array_join(
        F.filter(F.split(documents["text"], "\n"), lambda line, at: ~F.array_contains(found["repeated_lines"], at)), "\n"
    )
    text = F.when(found["repeated_lines"].isNull(), documents["text"]).otherwise(left)
    columns = [text.alias(c) if c == "text" else documents[c] for c in documents.columns]
    return joined.where(found["repeated_lines"].isNull() | left.rlike(r"[^\x20\x09-\x0D]")).select(columns)


def run_find_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    return find_duplicate_lines(read_table(spark, root, "documents"))
