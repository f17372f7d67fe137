"""Packing token pieces of documents into training sequences of fixed length."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.batches import in_small_batches, text_slices, texts_of
from tenderlake.llm.encoding import vocabulary_path
from tenderlake.llm.vocabulary import Vocabulary, worker_encoder
from tenderlake.tables import fresh_folder, read_table

#: Tokens of one sequence.
CAPACITY = 2048
#: The id that ends every document.
END_ID = 0
#: Pieces packed together by one task. More tasks leave at most one loose sequence each.
BLOCK_PIECES = 20_000
#: Fillings tried for one sequence, and steps back allowed in one block, before the best packing
#: found so far stands.
FILLINGS, STEPS_BACK = 6, 2_000


class Lengths:
    """The lengths still to pack, with their counts; ``mask`` has the bit of each length there is."""

    def __init__(self, lengths: np.ndarray, capacity: int) -> None:
        self.counts = np.bincount(lengths, minlength=capacity + 1).tolist()
        self.mask = sum(1 << n for n, count in enumerate(self.counts) if count)

    def take(self, length: int) -> None:
        self.counts[length] -= 1
        if not self.counts[length]:
            self.mask ^= 1 << length

    def put_back(self, length: int) -> None:
        if not self.counts[length]:
            self.mask ^= 1 << length
        self.counts[length] += 1

    def largest(self, room: int) -> int:
        """The largest length that fits, 0 if none does."""
        return (self.mask & ((2 << room) - 1)).bit_length() - 1 if self.mask & ((2 << room) - 1) else 0

    def best_fit(self, room: int) -> tuple[int, ...]:
        """Fill ``room`` with the largest length that fits, again and again; nothing stays taken."""
        filling = []
        while length := self.largest(room):
            self.take(length)
            filling.append(length)
            room -= length
        for length in filling:
            self.put_back(length)
        return tuple(filling)

    def fillings(self, room: int) -> list[tuple[int, ...]]:
        """Undominated fillings of ``room``, fullest first.

        A filling that holds no more than the largest single length that fits could be swapped
        for that one, so it is left out. Each kept filling starts with another length.
        """
        single = self.largest(room)
        found, first = {}, single
        while first and len(found) < FILLINGS:
            self.take(first)
            filling = (first, *self.best_fit(room - first))
            self.put_back(first)
            if sum(filling) > single or first == single:
                found.setdefault(tuple(sorted(filling)), filling)
            if sum(filling) == room:
                break
            first = self.largest(first - 1)
        return sorted(found.values(), key=lambda filling: (-sum(filling), len(filling)))


def best_fit_packing(lengths: np.ndarray, capacity: int) -> list[tuple[int, ...]]:
    """Largest piece first, each sequence filled with the best fit: the first packing to beat."""
    left, packed = Lengths(lengths, capacity), []
    while largest := left.largest(capacity):
        left.take(largest)
        filling = left.best_fit(capacity - largest)
        for length in filling:
            left.take(length)
        packed.append((largest, *filling))
    return packed


def complete_bins(lengths: np.ndarray, capacity: int) -> list[tuple[int, ...]]:
    """Pack lengths into few sequences by branch and bound over bin completions.

    Each step completes the sequence of the largest piece left with one of its undominated
    fillings, fullest first. A branch ends once its waste leaves no room to need fewer sequences
    than the best packing so far. The search ends at the lower bound or after ``STEPS_BACK``
    steps back; the best packing found then stands.
    """
    best = best_fit_packing(lengths, capacity)
    total = int(lengths.sum())
    least = max(-(-total // capacity), int(np.count_nonzero(lengths * 2 > capacity)))
    left = Lengths(lengths, capacity)
    path: list[tuple[int, ...]] = []
    choices: list[list[tuple[int, ...]]] = []
    waste, back = 0, 0
    while len(best) > least:
        spare = (len(best) - 1) * capacity - total  # waste of a packing with one sequence less
        largest = left.largest(capacity) if waste <= spare else 0
        if not largest and waste <= spare:
            best = list(path)
        if largest:
            left.take(largest)
            fillings = left.fillings(capacity - largest) or [()]
            choices.append([(largest, *filling) for filling in reversed(fillings)])
        else:
            while choices and not choices[-1]:  # both are undone: this choice and those with no other filling
                choices.pop()
                undone = path.pop()
                waste -= capacity - sum(undone)
                for length in undone:
                    left.put_back(length)
            back += 1
            if not choices or back > STEPS_BACK:
                break
            undone = path.pop()
            waste -= capacity - sum(undone)
            for length in undone[1:]:
                left.put_back(length)
        chosen = choices[-1].pop()
        for length in chosen[1:]:
            left.take(length)
        path.append(chosen)
        waste += capacity - sum(chosen)
    return best


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset of every piece."""
    packed = complete_bins(lengths, capacity)
    sizes = np.array([len(filling) for filling in packed], dtype=np.int64)
    flat = np.array([length for filling in packed for length in filling], dtype=np.int64)
    sequence = np.repeat(np.arange(len(packed)), sizes)
    before = np.cumsum(flat) - flat
    offset = before - np.repeat(before[np.cumsum(sizes) - sizes], sizes)
    # Pieces of one length are alike: give the slots of that length to them in order.
    sequences, offsets = np.empty_like(flat), np.empty_like(flat)
    pieces, slots = np.argsort(lengths, kind="stable"), np.argsort(flat, kind="stable")
    sequences[pieces], offsets[pieces] = sequence[slots], offset[slots]
    return sequences, offsets


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut every document's ids, closed by ``END_ID``, into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids`` as little-endian
    unsigned 32-bit integers. A null or empty text is one piece that holds only the closing id.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer))

    def cut_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer, shared.value)
        for batch in text_slices(batches):
            rows, pieces, lengths, data = [], [], [], []
            for row, ids in enumerate(encoder.encode(texts_of(batch))):
                closed = np.append(ids, END_ID).astype("<u4")
                for piece, start in enumerate(range(0, len(closed), capacity)):
                    part = closed[start : start + capacity]
                    rows.append(row)
                    pieces.append(piece)
                    lengths.append(len(part))
                    data.append(part.tobytes())
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())),
                "piece": pa.array(pieces, pa.int32()),
                "start": pa.array([piece * capacity for piece in pieces], pa.int64()),
                "length": pa.array(lengths, pa.int64()),
                "ids": pa.array(data, pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    kind = documents.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, piece int, start long, length long, ids binary"
    return documents.select("doc_id", "text").transform(in_small_batches).mapInArrow(cut_batches, fields)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a place: adds ``sequence_id`` and ``offset``.

    Pieces are dealt at random into blocks of about ``BLOCK_PIECES``, so each block has the
    lengths of the whole and packs as well as the whole would; only lengths are sent there.
    ``pieces`` must be a written table, as it is read to count it and again to pack it.
    """
    blocks = max(1, round(pieces.count() / BLOCK_PIECES))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def pack_block(block: pa.Table) -> pa.Table:
        sequences, offsets = place(block.column("length").to_numpy(), capacity)
        numbers = sequences + (block.column("block")[0].as_py() << 32)
        return block.drop_columns(["block"]).append_column("sequence_id", pa.array(numbers)).append_column(
            "offset", pa.array(offsets)
        )

    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks))
    return (
        pieces.withColumn("block", block)
        .groupBy("block")
        .applyInArrow(pack_block, f"{fields}, sequence_id long, offset long")
    )


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    Takes ``doc_id`` and ``text``; returns one row per piece with its place and its ``ids``;
    :func:`sequences` puts them together. Only documents longer than a sequence are cut. Null and
    empty texts take one token; repeated rows are packed as often as they occur; other columns are
    ignored; an empty table packs into nothing. The pieces are written to the shared work folder,
    so texts are encoded once and a lost executor costs only its own tasks.
    """
    folder = fresh_folder(documents.sparkSession, "token-pieces")
    # Ids of documents may be null or repeated, so each piece gets a number of its own.
    numbered = token_pieces(documents, tokenizer, capacity).withColumn("number", F.monotonically_increasing_id())
    numbered.write.parquet(folder)
    pieces = documents.sparkSession.read.parquet(folder)
    return pack_pieces(pieces.drop("ids"), capacity).join(pieces.select("number", "ids"), "number").drop("number")


def sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences themselves, from placed pieces with their ``ids``."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most one sequence's tokens
    joined = F.aggregate(ordered, F.lit(b"").cast("binary"), lambda ids, part: F.concat(ids, part["ids"]))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))


def run_pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece, its ids as a checksum."""
    placed = pack_documents(read_table(spark, root, "documents"), vocabulary_path("word_bpe_49k.json"))
    return placed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
