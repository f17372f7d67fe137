"""Sets of word shingles, hashed with numpy straight from Arrow's text buffers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Words of a shingle.
WORDS = 5
#: Bytes of text hashed at once: some 40 bytes of memory for each.
HASHED_BYTES = 2 << 20

_random = np.random.default_rng(5)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
PLACE_VALUES = _random.integers(1, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z in lower case.

    A text of fewer words than a shingle has one hash of them all; one without words, or null,
    has none.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return []
    places = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[places[0] : places[-1]]
    places = places - places[0]
    letter = ~IS_SPACE[data]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    edges = places[:-1][places[:-1] < len(data)]
    begins[edges] = letter[edges]  # a text's first word ends the last one of the text before
    starts = np.flatnonzero(begins)
    words_before = np.searchsorted(starts, places)
    if not len(starts):
        return [np.zeros(0, dtype=np.uint64)] * len(texts)

    # A word's hash: the sum of its bytes' values times a power of the base for their place.
    at = np.flatnonzero(letter)
    first = np.flatnonzero(begins[at])
    lengths = np.diff(np.append(first, len(at)))
    powers = np.cumprod(np.full(int(lengths.max()), BASE))
    place = np.arange(len(at)) - np.repeat(first, lengths)
    words = mixed(np.add.reduceat(BYTE_VALUES[LOWER[data[at]]] * powers[place], first))

    per_text = np.diff(words_before)
    left = np.repeat(words_before[1:], per_text) - np.arange(len(words))  # words from here to the text's end
    padded = np.append(words, np.zeros(WORDS - 1, dtype=np.uint64))
    hashes = np.zeros(len(words), dtype=np.uint64)
    for k in range(WORDS):
        hashes += np.where(left > k, padded[k : k + len(words)] * PLACE_VALUES[k], np.uint64(0))
    hashes = mixed(hashes)
    ends = words_before[:-1] + np.where(per_text > 0, np.maximum(per_text - WORDS + 1, 1), 0)
    return [np.unique(hashes[a:b]) for a, b in zip(words_before[:-1], ends, strict=True)]


def set_key(hashes: np.ndarray) -> int | None:
    """One signed 64-bit hash of a whole set; None for the empty set."""
    if not len(hashes):
        return None
    total = hashes.sum(dtype=np.uint64) + np.uint64(len(hashes))
    return int(mixed(np.array([total]))[0].astype(np.int64))
