"""Byte-pair vocabularies and their merge rounds over ragged numpy arrays.

A vocabulary file is a ``tokenizers`` JSON with a BPE model over byte characters. A text is
encoded in three steps:

1. It is cut into chunks that no token crosses (a word with the white space before it).
2. Each chunk not met before is normalised and split into words.
3. The symbols of all these words lie in one flat array. In each round every word merges its
   pair of lowest rank, wherever it stands in the word; a binary search over the sorted pair
   keys finds the ranks. Words without a known pair leave the array.

Chunks met before come from a dictionary of bounded size, so a text costs one look-up per word.
"""

from __future__ import annotations

import json
import re
import unicodedata
from itertools import repeat

import numpy as np
import regex

from tenderlake.llm.batches import ragged_ranges

#: Known chunks kept in a Python worker; beyond it all go but the most used ones.
KEPT_CHUNKS = 250_000

NO_RANK = np.iinfo(np.int32).max

#: Split patterns by the model's pre-tokenizer: words of the byte-level one as published with it.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: A space inside or at the end of a run of white space: such a run must stay in one chunk.
INNER_SPACE = re.compile(r" (?:\s|\Z)")
#: Control characters that Python's ``split`` takes for white space and Unicode does not.
SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100 in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """The tables of one vocabulary file, small enough to broadcast (a few MB)."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*vocab.values(), *self.specials.values()]) + 1
        self.tokens = [b""] * self.size
        for token, number in [*vocab.items(), *self.specials.items()]:
            self.tokens[number] = token.encode()

        self.inner = np.zeros(256, dtype=np.int64)
        self.final = np.zeros(256, dtype=np.int64)
        for character, byte in byte_characters().items():
            self.inner[byte] = vocab[character]
            self.final[byte] = vocab[character + suffix]

        # A pair's left and right ids form one sortable key.
        keys, merged = [], []
        for left, right in spec["model"]["merges"]:
            keys.append(vocab[left] * self.size + vocab[right])
            merged.append(vocab[left + right])
        order = np.argsort(np.array(keys, dtype=np.int64), kind="stable")
        self.pair_keys = np.array(keys, dtype=np.int64)[order]
        self.pair_ranks = order.astype(np.int32)
        self.merged_by_rank = np.array(merged, dtype=np.int64)

        self.lower_case = spec["normalizer"] is not None
        self.word_pattern = (
            spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] if self.lower_case else BYTE_LEVEL_WORDS
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of some ids in UTF-8: tokens joined with spaces, as a file without a decoder asks."""
        return b" ".join(map(self.tokens.__getitem__, ids.tolist()))

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, ``NO_RANK`` where the vocabulary doesn't merge it."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, wanted), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == wanted, self.pair_ranks[at], NO_RANK)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words to the end; returns the ids and each word's number of ids."""
        words = np.arange(len(lengths))
        done_ids, done_words, done_lengths = [], [], []
        ranks = np.full(len(symbols), NO_RANK, dtype=np.int32)  # of each symbol with the next one
        if len(symbols) > 1:
            ranks[:-1] = self.pair_rank(symbols[:-1], symbols[1:])
        ranks[np.cumsum(lengths) - 1] = NO_RANK
        while len(words):
            starts = np.cumsum(lengths) - lengths
            lowest = np.minimum.reduceat(ranks, starts)
            busy = lowest != NO_RANK
            if np.count_nonzero(busy) * 4 < 3 * len(words):  # take the finished words out
                held = np.repeat(busy, lengths)
                done_ids.append(symbols[~held])
                done_words.append(words[~busy])
                done_lengths.append(lengths[~busy])
                symbols, ranks = symbols[held], ranks[held]
                words, lengths, lowest = words[busy], lengths[busy], lowest[busy]
                if not len(words):
                    break
            chosen = np.flatnonzero((ranks == np.repeat(lowest, lengths)) & (ranks != NO_RANK))
            # In a run such as "aaaa" the pairs overlap: take every other one, from the left.
            new_run = np.ones(len(chosen), dtype=bool)
            new_run[1:] = np.diff(chosen) != 1
            if not new_run.all():
                at = np.arange(len(chosen))
                chosen = chosen[(at - np.maximum.accumulate(np.where(new_run, at, 0))) % 2 == 0]
            symbols[chosen] = self.merged_by_rank[ranks[chosen]]
            word_ends = np.cumsum(lengths)
            lengths = lengths - np.diff(np.searchsorted(chosen, word_ends), prepend=0)
            keep = np.ones(len(symbols), dtype=bool)
            keep[chosen + 1] = False
            symbols, ranks = symbols[keep], ranks[keep]
            merged_at = chosen - np.arange(len(chosen))
            # Only pairs with a merged symbol have changed.
            last = np.zeros(len(symbols) + 1, dtype=bool)
            last[np.cumsum(lengths) - 1] = True
            last[-1] = True
            for changed in (merged_at, merged_at[merged_at > 0] - 1):
                inside = changed[~last[changed]]
                ranks[inside] = self.pair_rank(symbols[inside], symbols[inside + 1])
                ranks[changed[last[changed]]] = NO_RANK
        if not done_ids:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        ids, words, lengths = map(np.concatenate, (done_ids, done_words, done_lengths))
        order = np.argsort(words, kind="stable")
        starts = np.cumsum(lengths) - lengths
        return ids[ragged_ranges(starts[order], lengths[order])], lengths[order]


class Encoder:
    """Encodes texts with one vocabulary; keeps the ids of chunks it has met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.words = regex.compile(vocabulary.word_pattern)
        self.marked_words = regex.compile(vocabulary.word_pattern + r"|\n")
        self.special = re.compile("(" + "|".join(map(re.escape, vocabulary.specials)) + ")")
        self.known: dict[str, int] = {}
        self.uses = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int32)
        self.starts = np.zeros(0, dtype=np.int64)
        self.lengths = np.zeros(0, dtype=np.int64)

    def forget(self) -> None:
        """Keep the chunks met more than once, at most half of ``KEPT_CHUNKS``; the most used stay."""
        used = np.flatnonzero(self.uses > 1)
        kept = np.sort(used[np.argsort(-self.uses[used], kind="stable")[: KEPT_CHUNKS // 2]])
        chunks = list(self.known)  # in the order of their numbers
        self.known = {chunks[old]: number for number, old in enumerate(kept.tolist())}
        self.uses = self.uses[kept] // 2  # so that chunks no longer met go in time
        self.ids = self.ids[ragged_ranges(self.starts[kept], self.lengths[kept])]
        self.lengths = self.lengths[kept]
        self.starts = np.cumsum(self.lengths) - self.lengths

    def chunks(self, text: str) -> list[str]:
        """Cut a text where no token can cross; their ids, joined, are the text's."""
        if self.vocabulary.lower_case:
            if SEPARATORS.search(text):
                return regex.split(r"\s+", text)
            return text.split()
        if "<|" in text and self.special.search(text):
            parts = self.special.split(text)
            return [c for i, p in enumerate(parts) for c in ([p] if i % 2 else regex.findall(r"\s*\S+|\s+", p))]
        if INNER_SPACE.search(text):
            return regex.findall(r"\s*\S+|\s+", text)
        first, *others = text.split(" ")
        return [first, *map(" ".__add__, others)]

    def _words(self, chunks: list[str]) -> tuple[list[str], np.ndarray]:
        """The words of all chunks, found in one pass, and the number of each word's chunk."""
        if self.vocabulary.lower_case:  # words hold no white space, so a line break can part the chunks
            found = self.marked_words.findall(self._normal("\n".join(chunks)))
            marks = np.fromiter(map("\n".__eq__, found), dtype=bool, count=len(found))
            return [word for word in found if word != "\n"], np.cumsum(marks)[~marks]
        found = self.words.findall("".join(chunks))
        ends = np.cumsum(np.fromiter(map(len, found), dtype=np.int64, count=len(found)))
        return found, np.searchsorted(np.cumsum(np.fromiter(map(len, chunks), dtype=np.int64, count=len(chunks))), ends)

    def _normal(self, text: str) -> str:
        if not self.vocabulary.lower_case:
            return text
        # Each character by itself: a final sigma stays a plain one.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _alone(self, chunk: str) -> bool:
        """Whether a chunk must be split by itself: it could grow together with the one before it."""
        if "<|" in chunk:
            return True
        return not self.vocabulary.lower_case and (chunk[:1] != " " or not chunk[1:2] or chunk[1:2].isspace())

    def _learn(self, chunks: list[str]) -> None:
        """Encode new chunks: split them into words, merge all words at once, store the ids."""
        chunks = sorted(chunks, key=self._alone)
        joined = len(chunks) - sum(map(self._alone, chunks))
        words, owners = self._words(chunks[:joined])
        owners = owners.tolist()
        specials: list[tuple[int, int]] = []
        for number, chunk in enumerate(chunks[joined:], joined):
            for i, part in enumerate(self.special.split(chunk)):
                found = ["?"] if i % 2 else self.words.findall(self._normal(part))
                if i % 2:
                    specials.append((len(words), self.vocabulary.specials[part]))
                words += found
                owners += [number] * len(found)
        data = np.frombuffer("".join(words).encode(), dtype=np.uint8)
        characters = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))  # where each one begins
        word_ends = characters[np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)))]
        symbols = self.vocabulary.inner[data]
        symbols[word_ends - 1] = self.vocabulary.final[data[word_ends - 1]]
        ids, lengths = self.vocabulary.merge(symbols, np.diff(word_ends, prepend=0))
        starts = np.cumsum(lengths) - lengths
        for word, number in specials:
            ids[starts[word]] = number
        per_chunk = np.bincount(np.array(owners, dtype=np.int64), weights=lengths, minlength=len(chunks)).astype(np.int64)
        known, held = len(self.known), len(self.ids)
        self.known.update(zip(chunks, range(known, known + len(chunks)), strict=True))
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.starts = np.concatenate([self.starts, held + np.cumsum(per_chunk) - per_chunk])
        self.lengths = np.concatenate([self.lengths, per_chunk])
        self.uses = np.concatenate([self.uses, np.zeros(len(chunks), dtype=np.int64)])

    def _numbers(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of every chunk of all texts, and how many chunks each text has."""
        if len(self.known) > KEPT_CHUNKS:
            self.forget()
        cut = [self.chunks(text) for text in texts]
        counts = np.fromiter(map(len, cut), dtype=np.int64, count=len(cut))
        flat = [chunk for chunks in cut for chunk in chunks]
        numbers = np.fromiter(map(self.known.get, flat, repeat(-1)), dtype=np.int64, count=len(flat))
        missing = np.flatnonzero(numbers < 0).tolist()
        if missing:
            self._learn(list(dict.fromkeys(flat[i] for i in missing)))
            numbers[missing] = [self.known[flat[i]] for i in missing]
        self.uses += np.bincount(numbers, minlength=len(self.uses))
        return numbers, counts

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        numbers, counts = self._numbers(texts)
        lengths = self.lengths[numbers]
        ids = self.ids[ragged_ranges(self.starts[numbers], lengths)]
        totals = np.concatenate([[0], np.cumsum(lengths)])
        return np.split(ids, totals[np.cumsum(counts)[:-1]]) if len(texts) else []

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of ids of each text, without putting the ids together."""
        numbers, counts = self._numbers(texts)
        totals = np.concatenate([[0], np.cumsum(self.lengths[numbers])])
        ends = np.cumsum(counts)
        return totals[ends] - totals[ends - counts]


_encoders: dict[str, Encoder] = {}


def worker_encoder(key: str, vocabulary: Vocabulary) -> Encoder:
    """This Python worker's encoder; later tasks of the worker find its known chunks."""
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(vocabulary)
    return _encoders[key]
