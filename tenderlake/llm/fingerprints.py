"""Fingerprints of texts: the smallest hashes of their word shingles.

A fingerprint holds the ``k`` smallest distinct hashes. The fingerprint of two texts together
follows from their fingerprints alone, and the share of hashes that two texts have in common
there estimates how alike they are. Everything is a native Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.llm.expressions import let, words_of
from tenderlake.tables import read_table

#: Hashes of a fingerprint: likeness is estimated within about 0.04 (one standard deviation).
HASHES = 128
#: Bits of a hash, and words of a shingle.
BITS, SHINGLE = 40, 5


def fingerprint(text: Column, k: int = HASHES) -> Column:
    """The ``k`` smallest shingle hashes of a text in order.

    A text of fewer words than a shingle gives one hash of them all, one without words none.
    """

    def shingles(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(hashes) - SHINGLE, F.lit(0))),
            lambda at: F.shiftrightunsigned(F.xxhash64(*[F.get(hashes, at + n) for n in range(SHINGLE)]), 64 - BITS),
        )

    def smallest(words: Column) -> Column:
        hashes = F.transform(words, lambda word: F.xxhash64(word))
        return F.slice(F.sort_array(F.array_distinct(let(hashes, shingles))), 1, k)

    return let(words_of(text), lambda words: F.when(F.size(words) > 0, smallest(words)).otherwise(F.array().cast("array<bigint>")))


def merged(one: Column, other: Column, k: int = HASHES) -> Column:
    """The fingerprint of two texts, or sets of texts, together."""
    return F.slice(F.sort_array(F.array_union(one, other)), 1, k)


def resemblance(one: Column, other: Column, k: int = HASHES) -> Column:
    """Estimated share of all shingles of two texts that both have; 1 if neither has any."""
    return let(
        merged(one, other, k),
        lambda both: F.when(F.size(both) == 0, 1.0).otherwise(
            F.size(F.array_intersect(F.array_intersect(both, one), other)) / F.size(both)
        ),
    )


def distinct_shingles(print_: Column, k: int = HASHES) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    return F.when(F.size(print_) < k, F.size(print_).cast("double")).otherwise(
        (k - 1) * F.lit(float(1 << BITS)) / F.element_at(print_, -1)
    )


def containment(part: Column, whole: Column, k: int = HASHES) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has too; 1 if ``part`` has none."""
    shared = resemblance(part, whole, k) * distinct_shingles(merged(part, whole, k), k)
    own = distinct_shingles(part, k)
    return F.when(own == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / own))


def as_text(print_: Column) -> Column:
    """A fingerprint in hexadecimal digits."""
    return F.array_join(F.transform(print_, lambda x: F.lpad(F.hex(x), BITS // 4, "0")), "")


def smaller_bounds(bounds: list[int], value: str) -> Column:
    """How many of the sorted ``bounds`` are below a value, found by halving the range; 0 for a null."""
    limits = F.lit(bounds)
    steps = F.lit([1 << n for n in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda found, step: F.when(F.get(limits, found + step - 1) < F.col(value), found + step).otherwise(found),
    )


def with_next(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the row that follows by descending ``doc_id``; the first follows the last.

    Rows are dealt into blocks of neighbouring ids, cut at quantiles, so no task sorts the whole
    table. Each block also gets a copy of the row that follows its last one: that is the largest
    id of the block below, which is the block's own bound.
    """
    spark = rows.sparkSession
    blocks = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [(n + 1) / blocks for n in range(blocks)]
    cuts = rows.agg(F.percentile_approx("doc_id", shares, max(10_000, 20 * blocks))).first()[0]
    bounds = sorted(set(cuts or [0]))
    limits = F.lit(bounds)
    block = smaller_bounds(bounds, "doc_id")
    places = let(
        block,
        lambda own: F.when(
            F.get(limits, own) == F.col("doc_id"),
            F.array(
                F.struct(own.alias("block"), F.lit(False).alias("copy")),
                F.struct(((own + 1) % len(bounds)).alias("block"), F.lit(True).alias("copy")),
            ),
        ).otherwise(F.array(F.struct(own.alias("block"), F.lit(False).alias("copy")))),
    )
    order = Window.partitionBy("place.block").orderBy("place.copy", F.desc("doc_id"), *columns)
    return (
        rows.withColumn("place", F.explode(places))
        .withColumns({f"next_{name}": F.lead(name).over(order) for name in columns})
        .where(~F.col("place.copy"))
        .drop("place")
    )


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare them.

    The edit replaces the last third of a text by the beginning of the next document's text.
    Takes ``doc_id`` (an integer) and ``text``; a null text counts as empty, and empty texts are
    alike. Repeated rows give one row each; other columns are ignored; an empty table gives an
    empty one.
    """
    own = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(own.withColumn("print", fingerprint(F.col("text"))), ["text", "print"])
    n_chars = F.char_length("text")
    replaced = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.left("text", n_chars - replaced), F.left("next_text", replaced))
    compared = paired.select(
        "doc_id", n_chars.cast("long").alias("n_chars"), edited.alias("edited"), "print", "next_print"
    ).withColumn("edited_print", fingerprint(F.col("edited")))
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        resemblance(F.col("print"), F.col("edited_print")).alias("near_edited"),
        resemblance(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def run_compare_with_edits(spark: SparkSession, root: str) -> DataFrame:
    return compare_with_edits(read_table(spark, root, "documents"))
