"""Language identification by hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. Rotating a letter's vector by its place and
multiplying the three vectors of a trigram binds them into one that is almost orthogonal to the
vector of any other trigram. The sum over a text is its profile, the sum over a language's texts
that language's prototype, and the text gets the language whose prototype has the largest cosine
with its profile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.batches import in_small_batches, text_slices, texts_of
from tenderlake.llm.samples import bounded_sample, fold_of
from tenderlake.tables import read_table

#: Components of a vector: two unrelated trigrams have a cosine of about 1 / sqrt(1024) = 0.03.
DIMENSIONS = 1024
SYMBOLS = 128
SEED = 20_240
#: Labelled texts the prototypes are made of, at most (about).
TRAINING_TEXTS = 10_000
#: Texts whose profiles are computed in one matrix product.
PROFILED = 64
#: Trigrams whose vectors are held at once, in 4 bytes for each dimension.
BOUND = 8192


def symbol_of(code: int) -> int:
    """The symbol of a code point: 0 for what is no letter.

    Letters of basic Latin and Latin-1 have symbols of their own; all others share the rest.
    """
    if not chr(code).isalpha():
        return 0
    return code - 96 if 97 <= code <= 122 else code - 196 if 223 <= code < 256 else 60 + code % 68


class Profiler:
    """Turns texts into profiles; holds the letters' vectors."""

    def __init__(self) -> None:
        letters = np.random.default_rng(SEED).choice(np.array([-1, 1], dtype=np.int8), (SYMBOLS, DIMENSIONS))
        letters[0] = 1  # a word's edge leaves the other letters' vectors as they are
        self.places = [np.roll(letters, place, axis=1) for place in range(3)]
        self.symbols = np.array([symbol_of(code) for code in range(1 << 16)], dtype=np.int32)

    def profiles(self, texts: list[str]) -> np.ndarray:
        """One row for each text: the sum of its trigrams' bound vectors."""
        lowered = [text.lower() for text in texts]
        # Two breaks around every text: its profile doesn't depend on the texts beside it.
        joined = "\0\0".join(["", *lowered, ""])
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        symbols = self.symbols[np.minimum(codes, 0xFFFF)]
        for place in np.flatnonzero(codes > 0xFFFF):
            symbols[place] = symbol_of(int(codes[place]))
        owner = np.repeat(np.arange(len(texts)), [len(text) + 2 for text in lowered])
        owner = np.append(0, owner)[: len(symbols) - 2]  # by the place of a trigram's first character
        trigrams = (symbols[:-2] << 14) | (symbols[1:-1] << 7) | symbols[2:]
        inside = (trigrams & 0x3F80) != 0  # the middle one is a letter
        present, number = np.unique(trigrams[inside], return_inverse=True)
        cells = np.bincount(owner[inside] * len(present) + number, minlength=len(texts) * len(present))
        counts = cells.reshape(len(texts), len(present)).astype(np.float32)
        found = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
        for first in range(0, len(present), BOUND):
            some = present[first : first + BOUND]
            bound = self.places[2][some >> 14] * self.places[1][(some >> 7) & 127] * self.places[0][some & 127]
            found += counts[:, first : first + BOUND] @ bound.astype(np.float32)
        return found


_profiler: list[Profiler] = []


def worker_profiler() -> Profiler:
    """This Python worker's profiler, made once."""
    if not _profiler:
        _profiler.append(Profiler())
    return _profiler[0]


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; rows of zeros stay."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def learn_prototypes(labelled: DataFrame) -> dict[str, list[float]]:
    """The prototype of every language in ``lang``, from the whole texts of the given rows.

    Tasks send one partial sum per language; rows without text or language are left out.
    """

    def bundle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in text_slices(batches):
            for first in range(0, batch.num_rows, PROFILED):
                part = batch.slice(first, PROFILED)
                rows = unit(worker_profiler().profiles(texts_of(part)))
                for lang, row in zip(part.column("lang").to_pylist(), rows, strict=True):
                    sums[lang] = sums.get(lang, 0) + row
        yield pa.RecordBatch.from_pydict(
            {
                "lang": pa.array(list(sums), pa.string()),
                "profile": pa.array([row.tolist() for row in sums.values()], pa.list_(pa.float64())),
            }
        )

    known = labelled.where("text is not null and lang is not null").select("text", "lang")
    parts = known.transform(in_small_batches).mapInArrow(bundle, "lang string, profile array<double>")
    summed = parts.select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    rows = summed.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "value"))).alias("profile"))
    return {row["lang"]: [x["value"] for x in row["profile"]] for row in rows.collect()}


def identify_languages(documents: DataFrame, prototypes: dict[str, list[float]]) -> DataFrame:
    """The language of every whole text.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``lang_pred`` and ``score``, the cosine
    with that language's prototype, at least 0. A text that is null or has no letter gets ``und``
    and 0, as all texts do without prototypes; of equal cosines the first language by name wins.
    Repeated rows give one row each; other columns are ignored.
    """
    languages = sorted(prototypes)
    columns = unit(np.array([prototypes[lang] for lang in languages], dtype=np.float32).reshape(-1, DIMENSIONS)).T

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            for first in range(0, batch.num_rows, PROFILED):
                part = batch.slice(first, PROFILED)
                profiles = worker_profiler().profiles(texts_of(part))
                found, score = ["und"] * part.num_rows, np.zeros(part.num_rows)
                if languages:
                    cosines = unit(profiles) @ columns
                    best = cosines.argmax(axis=1)
                    lettered = profiles.any(axis=1)
                    found = [languages[k] if ok else "und" for k, ok in zip(best, lettered, strict=True)]
                    score = np.where(lettered, np.clip(cosines.max(axis=1), 0, 1), 0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(found, pa.string()), pa.array(score.astype(float))],
                    names=["doc_id", "lang_pred", "score"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").transform(in_small_batches).mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double")


def run_identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Learn from two of three folds, predict all documents and mark the fold held out."""
    documents = read_table(spark, root, "documents")
    held_out = fold_of("doc_id", 3) == 1
    training = documents.where(~held_out & F.col("lang").isNotNull())
    prototypes = learn_prototypes(bounded_sample(training, "doc_id", TRAINING_TEXTS))
    predicted = identify_languages(documents, prototypes)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
