"""Byte-pair encoding of texts into token ids, and back."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.batches import in_small_batches, text_slices, texts_of
from tenderlake.llm.vocabulary import Vocabulary, worker_encoder
from tenderlake.tables import read_table


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """The token ids of every text.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n_tokens`` and ``ids``, the ids as
    little-endian unsigned 32-bit integers in a row. The ids are those of the ``tokenizers``
    library with the same file; the vocabulary is read on the driver and broadcast (a few MB).

    A null or empty text has no ids. Repeated rows and ids give one row each; other columns are
    ignored; an empty table gives an empty one. A long text is encoded whole.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer))

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer, shared.value)
        for batch in text_slices(batches):
            ids = encoder.encode(texts_of(batch))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                ],
                names=["doc_id", "n_tokens", "ids"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").transform(in_small_batches).mapInArrow(encode_batches, f"doc_id {kind}, n_tokens long, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``, the text of the token ids in ``ids``, to the rows of :func:`encode`.

    Special tokens are written out. Null ids give the empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer))

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in text_slices(batches, "ids"):
            texts = [
                vocabulary.decode(np.frombuffer(ids or b"", dtype="<u4")).decode("utf-8", "replace")
                for ids in batch.column("ids").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"]
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.transform(in_small_batches).mapInArrow(decode_batches, f"{fields}, decoded string")


def run_encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    tokenizer = vocabulary_path("word_bpe_49k.json")
    coded = decode(encode(read_table(spark, root, "documents"), tokenizer), tokenizer)
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
