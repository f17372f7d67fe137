"""The corpus pipeline's stages and its result."""

from __future__ import annotations

import re

import numpy as np

from pyspark.sql import functions as F

import corpus_pipeline
from tenderlake.llm.encoding import vocabulary_path
from tenderlake.llm.packing import END_ID
from tenderlake.llm.secret_scan import REDACTED
from tests.llm.conftest import prose
from tokenizers import Tokenizer


def test_the_last_stage_gives_the_training_sequences(spark, documents, texts):
    library = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    short = documents.where("doc_id not in (11, 12)")  # the others fit into one sequence each
    rows = corpus_pipeline.pack(spark, short, "").collect()
    found = []
    for row in rows:
        ids = np.frombuffer(row["ids"], "<u4")
        assert len(ids) == row["n_tokens"] <= 2048
        found += [part.tolist() for part in np.split(ids, np.flatnonzero(ids == END_ID) + 1)[:-1]]
    held = [text or "" for i, text in texts.items() if i not in (11, 12)]
    expected = [[*e.ids, END_ID] for e in library.encode_batch([*held, texts[0]], add_special_tokens=False)]
    # A text may hold the closing id itself, so compare what lies between these ids.
    expected = [p.tolist() for e in map(np.array, expected) for p in np.split(e, np.flatnonzero(e == END_ID) + 1)[:-1]]
    assert sorted(found) == sorted(expected)


def test_documents_without_an_id_stay(spark, texts):
    rows = [(0, texts[0]), (7, texts[7]), (None, texts[20]), (None, texts[59]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert {tuple(row) for row in left} == set(rows) - {(7, texts[7])} and len(left) == 4


def test_one_of_repeated_rows_stays(spark, texts):
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[0]), (2, texts[0]), (3, texts[20])], "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(row["doc_id"] for row in left) == [1, 3]


def plain(text: str) -> str:
    """A text without what the vocabulary changes: white space, ends of words and capitals."""
    return re.sub(r"\s|</w>", "", text).lower()


def test_all_stages_over_a_folder(spark, texts, tmp_path):
    # Made up for the test: two words stand for insults, and a credential that is none.
    insult, secret = "grumblor snarfwit", "password=Hunter2Hunter2"
    rows = [(i, f"{prose(500 + i, 60)} {insult if i % 4 == 0 else 'fine'}") for i in range(200)]
    rows += [(1000, rows[1][1]), (1001, f"{prose(900, 50)} {secret}"), (1002, None), (1003, "")]
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.lit(0).cast("long")).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(i % 4 == 0)) for i in range(150)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    library = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    sequences = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = [np.frombuffer(row["ids"], "<u4").tolist() for row in sequences]
    text = plain("".join(library.decode(one, skip_special_tokens=False) for one in ids))
    assert plain(insult) not in text and plain(secret) not in text and plain(REDACTED) in text
    assert text.count(plain(rows[1][1][:100])) == 1
    assert all(plain(kept[:50]) in text for i, kept in rows[:200] if i % 4)
    nothing = tmp_path / "nothing"
    for name in ("documents", "labels"):
        spark.read.parquet(str(tmp_path / f"{name}.parquet")).where("false").write.parquet(str(nothing / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(nothing)).count() == 0
