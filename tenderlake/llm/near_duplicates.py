"""Groups of near-duplicate documents: an exact similarity join on word shingles.

Two documents link when the Jaccard index of their shingle sets is 0.75 or more. The join works
in steps that each leave little for the next one:

1. Documents with the same set are one: the smallest id stands for all.
2. Linked sets must share some of their smallest hashes. So only these prefixes are compared,
   to find the hashes that several sets have. Most documents have too few of them and are done.
3. The rarest shared hashes of the others tie them into groups that no link leaves.
4. In each group an inverted index finds the linked sets (the T-occurrence search): short lists
   are merged, and what they leave is looked up in the long lists.

With a similarity t, a set of n hashes and a partner at least share ceil(t * n) hashes. Hence the
first ``n - ceil(t * n) + m`` hashes of each hold ``m`` common ones. Which ``m`` doesn't matter for
the result; a larger one compares longer prefixes but rules out more documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.llm.batches import in_small_batches, text_slices
from tenderlake.functions.components import connected_components
from tenderlake.llm.shingles import HASHED_BYTES, set_key, shingle_sets
from tenderlake.tables import Intermediates, read_table, written

#: The similarity as a fraction: 3 / 4.
ABOVE, BELOW = 3, 4
#: Common hashes demanded of the prefixes: one for so many of the set.
PER_COMMON = 8
#: Hashes counted at once, about, and sets searched by one task.
COUNTED, SEARCHED = 500_000, 2_000
#: Hashes that a task gathers before it sends them, so that blocks don't get small as ranges get many.
SENT = 500_000
#: Bits of the filter that keeps most other documents from being hashed again (8 MB).
FILTER_BITS = 1 << 26


def least_shared(n: int | np.ndarray) -> int | np.ndarray:
    """The fewest hashes that a set of ``n`` shares with a linked one: the ceiling of t * n."""
    return -(-ABOVE * n // BELOW)


def common_in_prefix(n: int | np.ndarray) -> int | np.ndarray:
    """Common hashes that the prefixes of two linked sets hold at least, ``n`` being the smaller size."""
    return 1 + n // PER_COMMON


def summarise(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_key``, equal for equal sets and null for empty ones."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=HASHED_BYTES):
            sets = shingle_sets(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_key(s) for s in sets], pa.int64()),
                ],
                names=["doc_id", "n_shingles", "set_key"],
            )

    return documents.select("doc_id", "text").transform(in_small_batches).mapInArrow(hash_batches, "doc_id long, n_shingles long, set_key long")


def in_several_sets(block: pa.Table) -> pa.Table:
    """The hashes of a block that different sets have, with these sets.

    Needs about twice the memory of the block.
    """

    def joined(column: str, kind: type) -> list[np.ndarray]:
        return [np.frombuffer(data.as_buffer(), dtype=kind) for data in block.column(column)]

    hashes = np.concatenate(joined("hashes", np.int64))
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    again = np.zeros(len(hashes) + 1, dtype=bool)
    again[1:-1] = hashes[1:] == hashes[:-1]
    again = again[1:] | again[:-1]
    hashes, order = hashes[again], order[again]  # most hashes occur once and are done
    owners, keys = joined("owners", np.uint32), joined("keys", np.int64)
    first = np.cumsum([0, *map(len, keys)])
    owners = np.concatenate([own + start for own, start in zip(owners, first[:-1], strict=True)])[order]
    keys, sizes = np.concatenate(keys)[owners], np.concatenate(joined("sizes", np.int32))[owners]
    order = np.lexsort((keys, hashes))
    hashes, keys, sizes = hashes[order], keys[order], sizes[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (np.diff(hashes) != 0) | (np.diff(keys) != 0)  # copies in other tasks count once
    hashes, keys, sizes = hashes[new], keys[new], sizes[new]
    first = np.flatnonzero(np.diff(hashes, prepend=hashes[:1] ^ 1))
    sets = np.diff(np.append(first, len(hashes)))
    sets = np.repeat(sets, sets)
    several = sets > 1
    return pa.table(
        {
            "set_key": keys[several],
            "n": sizes[several].astype(np.int64),
            "hash": hashes[several],
            "sets": sets[several].astype(np.int64),
        }
    )


def shared_hashes(documents: DataFrame, total: int) -> DataFrame:
    """The prefix hashes that two or more different sets have: ``set_key``, ``n``, ``hash``, ``sets``.

    Tasks send their hashes in blocks by range, so sorting them is left to numpy.
    """
    ranges = max(1, total // COUNTED)

    def by_range(sets: dict[int, tuple[int, np.ndarray]]) -> pa.RecordBatch:
        sizes = np.array([size for size, _ in sets.values()], dtype=np.int32)
        hashes = np.concatenate([prefix for _, prefix in sets.values()])
        owners = np.repeat(np.arange(len(sets)), [len(prefix) for _, prefix in sets.values()])
        place = ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        cuts = np.searchsorted(place[order], np.arange(ranges + 1))
        keys = np.array(list(sets), dtype=np.int64)
        rows = []
        for number in np.flatnonzero(np.diff(cuts)).tolist():
            part = order[cuts[number] : cuts[number + 1]]
            present, local = np.unique(owners[part], return_inverse=True)
            held = (hashes[part], local.astype(np.uint32), keys[present], sizes[present])
            rows.append((number, *(values.tobytes() for values in held)))
        columns = [pa.array(column) for column in zip(*rows, strict=True)]
        columns[0] = columns[0].cast(pa.int32())
        return pa.RecordBatch.from_arrays(columns, names=["range", "hashes", "owners", "keys", "sizes"])

    def prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held = {}, 0
        for batch in text_slices(batches, limit=HASHED_BYTES):
            for hashes in shingle_sets(batch.column("text")):
                size = len(hashes)
                if size and (key := set_key(hashes)) not in sets:
                    taken = min(size, size - least_shared(size) + common_in_prefix(size))
                    sets[key] = size, hashes[:taken].copy()  # a view would keep the whole set
                    held += taken
            if held >= SENT:
                yield by_range(sets)
                sets, held = {}, 0
        if sets:
            yield by_range(sets)

    blocks = documents.select("text").transform(in_small_batches).mapInArrow(
        prefixes, "range int, hashes binary, owners binary, keys binary, sizes binary"
    )
    return blocks.groupBy("range").applyInArrow(in_several_sets, "set_key long, n long, hash long, sets long")


def candidate_groups(shared: DataFrame, representatives: DataFrame) -> DataFrame:
    """Groups (``node``, ``component``) that hold both ends of every link.

    A partner of a set of ``n`` has ``ceil(t * n)`` hashes or more. So a linked set has ``m``
    shared hashes in its prefix, ``m`` being that of the smallest partner, and of the common ones
    the rarest is not among its ``m - 1`` most frequent. These can be left out: they are mostly
    passages that many documents quote.
    """
    smallest = F.ceil(F.col("n") * ABOVE / BELOW)
    needed = 1 + F.floor(smallest / PER_COMMON)
    of_set = Window.partitionBy("set_key")
    ranked = shared.withColumns(
        {"found": F.count("*").over(of_set), "place": F.row_number().over(of_set.orderBy("sets", "hash"))}
    )
    kept = ranked.where(F.col("place") <= F.col("found") - needed + 1).select("set_key", "hash")
    work = Intermediates()
    kept = work.write(kept.join(representatives, "set_key").select("node", "hash"), "shared-hashes")
    hubs = kept.groupBy("hash").agg(F.min("node").alias("hub"))
    groups = connected_components(kept.join(hubs, "hash").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    work.delete(kept)
    return groups


def possible(nodes: DataFrame) -> np.ndarray:
    """A filter of fixed size that has the bits of all nodes."""
    place = F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS)) + 1  # these functions count from 1
    bitmaps = nodes.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in bitmaps.collect():  # at most FILTER_BITS / 32768 rows of 4 KB
        first = (row["bucket"] - 1) * 4096
        part = np.frombuffer(row["bits"], dtype=np.uint8)[: len(bits) - first]
        bits[first : first + len(part)] |= part
    return bits


def sets_of(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """The whole shingle sets of the given documents, with the columns of ``nodes``."""
    bits = documents.sparkSession.sparkContext.broadcast(possible(nodes))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=HASHED_BYTES):
            at = batch.column("place").to_numpy()
            batch = batch.filter(pa.array((bits.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1))
            sets = shingle_sets(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "hashes"]
            )

    chosen = documents.select("doc_id", "text", place.alias("place")).transform(in_small_batches).mapInArrow(hash_batches, "node long, hashes binary")
    return chosen.join(nodes, "node")


def linked_sets(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of linked sets that connect all sets which links connect.

    For each set, lists of the sets that share its hashes are searched for those that occur often
    enough. The longest lists are set aside: a partner must still occur often enough in the
    others, and only such candidates are looked up in the long ones. Sets that are connected
    already need no look-up.
    """
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    hashes = np.concatenate(sets)
    order = np.argsort(hashes, kind="stable")
    owners_by_hash = owners[order]
    first = np.flatnonzero(np.diff(hashes[order], prepend=hashes[order][:1] ^ np.uint64(1)))
    length = np.diff(np.append(first, len(order)))
    list_of = np.empty(len(order), dtype=np.int64)  # the list of each hash of each set
    list_of[order] = np.repeat(np.arange(len(first)), length)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    group, links = np.arange(len(sets)), []
    for one in range(len(sets)):
        lists = list_of[bounds[one] : bounds[one + 1]]
        lists = lists[length[lists] > 1]
        needed = int(least_shared(sizes[one]))
        if len(lists) < needed:
            continue
        lists = lists[np.argsort(length[lists], kind="stable")]
        long = int(needed / (0.01 * np.log2(length[lists[-1]]) + 1))
        short, long_lists = lists[: len(lists) - long], lists[len(lists) - long :]
        merged = np.concatenate([owners_by_hash[first[k] : first[k] + length[k]] for k in short] or [owners[:0]])
        seen = np.bincount(merged, minlength=len(sets))
        enough = np.maximum(1, -(-3 * (sizes[one] + sizes) // 7))  # 7 * shared >= 3 * (both sizes)
        others = np.flatnonzero((seen + long >= enough) & (group != group[one]) & (np.minimum(sizes, sizes[one]) >= enough))
        shared = seen[others]
        for number, k in enumerate(long_lists):
            still = shared + (long - number) >= enough[others]
            others, shared = others[still], shared[still]
            if not len(others):
                break
            members = owners_by_hash[first[k] : first[k] + length[k]]
            at = np.minimum(np.searchsorted(members, others), len(members) - 1)
            shared = shared + (members[at] == others)
        for other in others[shared >= enough[others]].tolist():
            if group[other] != group[one]:
                links.append((one, other))
                group[group == group[other]] = group[one]
    return links


def search_tasks(groups: DataFrame) -> DataFrame:
    """The tasks in which each ``node`` is searched: ``task``, and ``one`` and ``other`` part of its group.

    Takes ``node``, ``component`` and the size ``n`` of its set. Small groups share a task. The
    sets of a large one are put into classes whose sizes grow by a third, so linked sets lie in
    the same class or in two neighbours. Classes are cut into parts, and each pair of parts that
    may hold a link is a task, so memory stays bounded however large the group is.
    """
    size_class = F.floor(F.log(F.col("n")) / float(np.log(BELOW / ABOVE))).cast("int")
    nodes = groups.select("node", "component", size_class.alias("class"))
    classes = nodes.groupBy("component", "class").agg(F.count("*").alias("sets"))
    parts = F.struct("class", F.ceil(F.col("sets") / SEARCHED).cast("int"))
    sizes = classes.groupBy("component").agg(  # a group has a few dozen classes
        F.sum("sets").alias("sets"), F.map_from_entries(F.collect_list(parts)).alias("parts")
    )
    tasks = max(1, groups.count() // SEARCHED)

    def place(number: Column, part: Column) -> Column:
        return F.struct(number.alias("class"), part.cast("int").alias("part"))

    def parts_of(number: Column) -> Column:
        count = F.coalesce(F.try_element_at("parts", number), F.lit(0))
        all_parts = F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), lambda part: place(number, part - 1))
        return F.slice(all_parts, F.lit(1), count)

    own = place(F.col("class"), F.pmod(F.xxhash64("node"), F.try_element_at("parts", F.col("class"))))
    near = F.concat(*[parts_of(F.col("class") + step) for step in (-1, 0, 1)])
    pairs = F.transform(near, lambda other: F.struct(F.least(own, other).alias("one"), F.greatest(own, other).alias("other")))
    alone = place(F.lit(-1), F.lit(0))
    small = F.col("sets") <= SEARCHED
    return nodes.join(sizes, "component").select(
        "node",
        F.when(small, F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(F.col("component")).alias("task"),
        F.when(small, F.array(F.struct(alone.alias("one"), alone.alias("other")))).otherwise(pairs).alias("pairs"),
    )


def find_links(groups: DataFrame, documents: DataFrame) -> DataFrame:
    """Links between representatives: pairs ``a``, ``b`` that connect all near duplicates."""
    sets = sets_of(documents, search_tasks(groups)).select("node", "hashes", "task", F.explode("pairs").alias("pair"))

    def search(rows: pa.Table) -> pa.Table:
        nodes = rows.column("node").to_numpy()
        sets = [np.frombuffer(data, dtype=np.uint64) for data in rows.column("hashes").to_pylist()]
        found = np.array(linked_sets(sets), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[found[:, 0]], "b": nodes[found[:, 1]]})

    return (
        sets.select("node", "hashes", "task", "pair.one", "pair.other")
        .groupBy("task", "one", "other")
        .applyInArrow(search, "a long, b long")
    )


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """The group of near duplicates of every document.

    Takes ``doc_id`` (an integer) and ``text``; returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that links lead to. Null texts and texts without words have
    no shingles and stand alone. Equal texts are one group; rows that repeat an id give one row
    each; other columns are ignored; an empty table gives an empty one.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    summary = written(summarise(documents), "set-keys")
    keyed = summary.where("set_key is not null")
    representatives = keyed.groupBy("set_key").agg(F.min("doc_id").alias("node"), F.min("n_shingles").alias("n"))
    representatives = written(representatives, "representatives")
    total = summary.agg(F.sum("n_shingles")).first()[0] or 0
    groups = candidate_groups(shared_hashes(documents, total * 3 // 8), representatives.select("set_key", "node"))
    work = Intermediates()
    groups = work.write(groups.join(representatives.select("node", "n"), "node"), "groups")
    found = connected_components(find_links(groups, documents))
    work.delete(groups)
    classes = representatives.join(found, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component_id")
    )
    return summary.join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def run_group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return group_near_duplicates(read_table(spark, root, "documents"))
