"""Token counts of texts, for length limits and budgets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.batches import in_small_batches, text_slices, texts_of
from tenderlake.llm.encoding import vocabulary_path
from tenderlake.llm.vocabulary import Vocabulary, worker_encoder
from tenderlake.tables import read_table

#: Tokens that fit one context window.
CONTEXT_TOKENS = 1024


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """How many tokens and bytes every text has, and whether it exceeds ``limit`` tokens.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``.
    Words are merged in numpy arrays, all words of a batch at once; only the number of symbols
    that survive is summed per text.

    A null text counts as empty: 0 bytes, 0 tokens. Repeated rows give one row each; other
    columns are ignored; an empty table gives an empty one. Long texts are counted whole.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer))

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer, shared.value)
        for batch in text_slices(batches):
            size = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            counts = pa.array(encoder.count(texts_of(batch)), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), size, counts], names=["doc_id", "n_bytes", "n_tokens"]
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    counted = documents.select("doc_id", "text").transform(in_small_batches).mapInArrow(count_batches, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    return count_tokens(read_table(spark, root, "documents"), vocabulary_path("byte_bpe_50k.json"))
