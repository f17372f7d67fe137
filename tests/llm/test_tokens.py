"""Encoding, counting and packing against the tokenizers library."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tenderlake.llm import vocabulary
from tenderlake.llm.encoding import decode, encode, vocabulary_path
from tenderlake.llm.packing import END_ID, best_fit_packing, complete_bins, pack_documents, pack_pieces, place, sequences, token_pieces
from tenderlake.llm.token_counts import count_tokens
from tenderlake.llm.vocabulary import Encoder, Vocabulary

WORD, BYTE = "word_bpe_49k.json", "byte_bpe_50k.json"
PARTS = [
    *(" ", "  ", "\n", "\t", "a", "the", "The", "'s", "'LL", "é", "é", "ß", "ΑΣ", "İ", "1", "12", "½", "漢字", "😀"),
    *("<|endoftext|>", "<|", "\x1c", "\x85", "\xa0", "　", "...", "!!", "_", "aaaaaaa", "=====", "\x00", "ſ", "\r\n"),
]


@pytest.mark.parametrize("name", [WORD, BYTE])
def test_ids_equal_the_librarys(name):
    pick = random.Random(4)
    texts = ["".join(pick.choice(PARTS) for _ in range(pick.randrange(15))) for _ in range(3000)]
    expected = [e.ids for e in Tokenizer.from_file(vocabulary_path(name)).encode_batch(texts, add_special_tokens=False)]
    encoder = Encoder(Vocabulary(vocabulary_path(name)))
    assert [ids.tolist() for ids in encoder.encode(texts)] == expected
    assert encoder.count(texts).tolist() == [len(ids) for ids in expected]


def test_common_words_stay_known(monkeypatch):
    monkeypatch.setattr(vocabulary, "KEPT_CHUNKS", 20)
    library, encoder = Tokenizer.from_file(vocabulary_path(WORD)), Encoder(Vocabulary(vocabulary_path(WORD)))
    learn, learned = encoder._learn, Counter()
    monkeypatch.setattr(encoder, "_learn", lambda chunks: (learned.update(chunks), learn(chunks)))
    for number in range(30):
        text = "the common words and " + " ".join(f"rare{number}x{i}" for i in range(8)) + " the common words and"
        assert encoder.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids
        assert len(encoder.known) <= 20 + 12
    assert set(learned.values()) == {1}


def test_encode_and_decode(documents, texts, no_documents):
    path = vocabulary_path(WORD)
    library = Tokenizer.from_file(path)
    rows = decode(encode(documents, path), path).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        expected = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == expected
        assert row["n_tokens"] == len(expected)
        assert row["decoded"] == library.decode(expected, skip_special_tokens=False)
    assert decode(encode(no_documents, path), path).count() == 0


def test_token_counts(documents, texts, no_documents):
    path = vocabulary_path(BYTE)
    library = Tokenizer.from_file(path)
    for row in count_tokens(documents, path, limit=100).collect():
        text = texts[row["doc_id"]] or ""
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), expected, expected > 100)
    assert count_tokens(no_documents, path).count() == 0


@pytest.mark.parametrize("seed", range(8))
def test_packings_are_whole_and_tight(seed):
    numbers = np.random.default_rng(seed)
    lengths = numbers.integers(1, [101, 60, 101, 30][seed % 4], size=300)
    packed = complete_bins(lengths, 100)
    assert Counter(n for filling in packed for n in filling) == Counter(lengths.tolist())
    assert all(sum(filling) <= 100 for filling in packed)
    least = max(-(-int(lengths.sum()) // 100), int((lengths > 50).sum()))
    assert len(packed) <= least + 2 + least // 50


def test_search_beats_best_fit():
    lengths = np.array([4, 4, 3, 3, 3, 3])  # best fit puts both fours together and needs three sequences
    assert len(best_fit_packing(lengths, 10)) == 3
    assert len(complete_bins(lengths, 10)) == 2


def test_places_have_no_gaps():
    lengths = np.array([7, 3, 3, 5, 10, 1])
    numbers, offsets = place(lengths, 10)
    for number in set(numbers.tolist()):
        inside = sorted(zip(offsets[numbers == number], lengths[numbers == number], strict=True))
        assert [start for start, _ in inside] == np.cumsum([0, *(n for _, n in inside)])[:-1].tolist()


def test_pack_documents(documents, texts, no_documents):
    path = vocabulary_path(WORD)
    library = Tokenizer.from_file(path)
    rows = pack_documents(documents, path, 512).collect()
    held = Counter()
    for row in rows:
        ids = [*library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, END_ID]
        part = np.array(ids[row["start"] : row["start"] + row["length"]], "<u4")
        assert row["ids"] == part.tobytes()
        assert row["start"] == 512 * row["piece"] and (row["length"] == 512 or row["start"] + row["length"] == len(ids))
        held[row["sequence_id"]] += row["length"]
    assert len({(row["sequence_id"], row["offset"]) for row in rows}) == len(rows)
    assert sum(row["piece"] == 0 for row in rows) == len(texts) + 1
    assert max(held.values()) <= 512
    assert pack_documents(no_documents, path).count() == 0


def test_sequences_hold_their_tokens(spark, documents):
    pieces = token_pieces(documents, vocabulary_path(WORD), 512)
    rows = sequences(pack_pieces(pieces, 512)).collect()
    assert all(len(row["ids"]) == 4 * row["n_tokens"] <= 4 * 512 for row in rows)
    assert sum(row["n_tokens"] for row in rows) == pieces.agg({"length": "sum"}).first()[0]
