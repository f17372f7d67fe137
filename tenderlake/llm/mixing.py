"""Mixing the sources of a corpus to target weights.

A schedule of slots says which source comes next, and each slot takes one block of that source's
shuffled text. The slots follow the van der Corput sequence: its points, mapped through the
sources' cumulative weights, are spread so evenly that any stretch of the mix, not only the whole,
has each source near its weight. The n-th slot of a source takes its n-th block, and starts again
from the first when all are used.

Everything is native Spark. A source may hold most of the corpus: running numbers within a source
are counted in parts, and only one row per part meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.llm.expressions import SPACE
from tenderlake.tables import read_table, written

#: Words of a block. A small source has shorter ones, so that it has ``LEAST_BLOCKS`` of them.
BLOCK_WORDS = 4096
LEAST_BLOCKS = 1000
#: How often a document is taken at most.
PASSES = 3
#: Rows that are numbered by one task.
PART_ROWS = 100_000
#: Points of the schedule that look for their source together.
SPAN = 1024


def source_key(source: str | Column = "source") -> Column:
    """A source's name as a join key that isn't null: sources without a name are one, the last."""
    column = F.col(source) if isinstance(source, str) else source
    return F.coalesce(F.concat(F.lit("0"), column.cast("string")), F.lit("1"))


def cycling_weights(documents: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, up to ``cycle`` and again from 1, for the sources in the order of their names."""
    sources = documents.select(source_key().alias("source_key")).distinct()
    number = F.row_number().over(Window.orderBy("source_key"))
    return sources.withColumn("weight", ((number - 1) % cycle + 1).cast("double"))


def running_total(rows: DataFrame, group: str, part: str, order: list[str], amount: Column) -> DataFrame:
    """Adds ``before``: the sum of ``amount`` over the group's rows that come earlier.

    Parts come one after the other, rows within them by ``order``.
    """
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    above = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(group, part).agg(F.sum(amount).alias("in_part"))
    parts = parts.select(group, part, F.coalesce(F.sum("in_part").over(earlier), F.lit(0)).alias("in_earlier_parts"))
    summed = rows.withColumn("before", F.coalesce(F.sum(amount).over(above), F.lit(0)))
    return summed.join(parts, [group, part]).withColumn("before", F.col("before") + F.col("in_earlier_parts")).drop(
        "in_earlier_parts"
    )


def measured(documents: DataFrame) -> DataFrame:
    """One row per document: ``row`` (a number of its own), ``doc_id``, ``source_key``, ``size`` in words, ``shuffle``."""
    size = F.coalesce(F.regexp_count("text", F.lit(SPACE.replace("[", "[^"))), F.lit(0)).cast("long")
    return documents.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        source_key().alias("source_key"),
        size.alias("size"),
        F.xxhash64("doc_id", "text", F.lit(11)).alias("shuffle"),
    )


def plan_sources(sizes: DataFrame, weights: DataFrame, passes: int) -> DataFrame:
    """How much each source gives: ``target``, and its ``block_words``, ``blocks``, ``slots`` and ``first_point``.

    Takes one row per source. The weights share the size of all sources. A source gives ``passes``
    times its size at most; what is left is shared by the others. Taken in the order in which they
    fill up, the first source that its share doesn't fill shows the level for all after it.
    """
    sources = sizes.join(weights.where("weight > 0"), "source_key").withColumn("limit", F.col("source_size") * passes)
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "source_key")
    filled = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everyone = Window.partitionBy()
    sources = sources.withColumn("level", (F.sum("source_size").over(everyone) - filled) / weight_left)
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    target = F.least(F.col("limit").cast("double"), F.max(open_level).over(everyone) * F.col("weight"))
    size, length = F.col("source_size"), F.col("block_words")
    blocks = F.ceil(size / length).cast("long")
    full_passes = F.floor(F.col("target") / size)
    slots = full_passes * blocks + F.round((F.col("target") - full_passes * size) / length).cast("long")
    sources = (
        sources.withColumn("target", target)
        .withColumn("block_words", F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(size / LEAST_BLOCKS))))
        .withColumn("blocks", blocks)
        .withColumn("slots", F.when(size > 0, slots).otherwise(0))
    )
    before = Window.orderBy("source_key").rowsBetween(Window.unboundedPreceding, -1)
    return sources.withColumn("first_point", F.coalesce(F.sum("slots").over(before), F.lit(0))).select(
        "source_key", "source_size", "target", "block_words", "blocks", "slots", "first_point"
    )


def schedule(sources: DataFrame) -> DataFrame:
    """The slots of the mix: ``slot`` (its place, with gaps), ``source_key`` and the ``block`` to take.

    Of ``2**bits`` points each slot number gives one, its bits in reverse. The points from
    ``first_point`` on belong to a source, so each gets exactly its number of slots.
    """
    points = sources.agg(F.sum("slots")).first()[0] or 0
    bits = max(1, (points - 1).bit_length())
    last = F.col("first_point") + F.col("slots") - 1
    spans = sources.where("slots > 0").select(
        "source_key", "blocks", "first_point", last.alias("last_point"),
        F.explode(F.sequence(F.floor(F.col("first_point") / SPAN), F.floor(last / SPAN))).alias("span"),
    )
    drawn = sources.sparkSession.range(points).select(F.col("id").alias("point"), F.floor(F.col("id") / SPAN).alias("span"))
    reverse = F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long")
    slots = drawn.join(spans, "span").where("point between first_point and last_point").select(
        "source_key", "blocks", reverse.alias("slot")
    )
    slots = slots.withColumn("part", F.floor(F.col("slot") / PART_ROWS))
    ranked = running_total(slots, "source_key", "part", ["slot"], F.lit(1))
    return ranked.select("slot", "source_key", (F.col("before") % F.col("blocks")).alias("block"))


def blocks_of(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """The blocks of all sources as pieces of documents: ``source_key``, ``block``, ``row``, ``doc_id``, ``start``, ``length``.

    The documents of a source stand one after the other in shuffled order and are cut every
    ``block_words`` words.
    """
    parts = 1 + rows.count() // PART_ROWS
    rows = rows.where("size > 0").withColumn("part", F.pmod("shuffle", F.lit(parts)))
    placed = running_total(rows, "source_key", "part", ["shuffle", "doc_id", "size", "row"], F.col("size"))
    placed = placed.join(sources.select("source_key", "block_words"), "source_key")
    length, before, size = F.col("block_words"), F.col("before"), F.col("size")
    cut = placed.withColumn("block", F.explode(F.sequence(F.floor(before / length), F.floor((before + size - 1) / length))))
    start = F.greatest(F.lit(0), F.col("block") * length - before)
    end = F.least(size, (F.col("block") + 1) * length - before)
    return cut.select("source_key", "block", "row", "doc_id", start.alias("start"), (end - start).alias("length"))


def source_table(rows: DataFrame, weights: DataFrame, passes: int) -> DataFrame:
    sizes = rows.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    return written(plan_sources(sizes, weights, passes), "mixed-sources")


def mix_of(rows: DataFrame, sources: DataFrame) -> DataFrame:
    return schedule(sources).join(blocks_of(rows, sources), ["source_key", "block"])


def mix_sources(documents: DataFrame, weights: DataFrame, passes: int = PASSES) -> DataFrame:
    """The mix: ``slot``, ``doc_id``, and ``start`` and ``length`` of the piece to take, in words.

    Takes ``doc_id``, ``source`` and ``text``, and ``weights`` with a ``source_key`` and a
    ``weight`` for each source; sources without a weight above 0 are left out. In the order of
    ``slot`` the pieces are the mix. Null and empty texts have no piece. Documents without a
    source are a source of their own. Rows that repeat an id are documents of their own; other
    columns are ignored; an empty table gives an empty mix.
    """
    rows = written(measured(documents), "measured-documents")
    return mix_of(rows, source_table(rows, weights, passes)).select("slot", "doc_id", "start", "length")


def with_texts(mix: DataFrame, documents: DataFrame) -> DataFrame:
    """The mix with the ``text`` of each piece, white space between its words kept. Ids must be unique."""
    trimmed = F.regexp_replace("text", rf"\A{SPACE}", "")
    words = F.split(trimmed, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")  # each with the space after it
    texts = documents.select("doc_id", words.alias("words"))
    piece = F.array_join(F.slice("words", (F.col("start") + 1).cast("int"), F.col("length").cast("int")), "")
    return mix.join(texts, "doc_id").select(mix.columns + [piece.alias("text")])


def words_taken(documents: DataFrame, weights: DataFrame, passes: int = PASSES) -> DataFrame:
    """How much of every document is in the mix of :func:`mix_sources`.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (words that its source should give)
    and ``taken`` (words of the document in the mix, repeats counted).
    """
    rows = written(measured(documents), "measured-documents")
    sources = source_table(rows, weights, passes)
    taken = mix_of(rows, sources).groupBy("row").agg(F.sum("length").alias("taken"))
    return rows.join(taken, "row", "left").join(sources, "source_key", "left").select(
        "doc_id", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"), F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
    )


def run_mix_documents(spark: SparkSession, root: str) -> DataFrame:
    documents = read_table(spark, root, "documents")
    return words_taken(documents, cycling_weights(documents))
