"""Fingerprints of words and word n-grams of whole texts, computed on arrays of bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Texts are UTF-8, where those bytes
never occur inside another character.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
EXACT = np.arange(256, dtype=np.int64)
_LOWER = EXACT.copy()
_LOWER[65:91] += 32
_END = re.compile(rb"[ \t\n\v\f\r]")

_SLICE = 4 << 20  # bytes hashed at a time
_TABLE = 64  # positions in a word with precomputed values


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_STEP = np.uint64(0x9E3779B97F4A7C15)
_VALUES = mix(np.arange(1, 256 * _TABLE + 1, dtype=np.uint64) * _STEP)


def hash_words(data: np.ndarray, breaks: np.ndarray = _WHITE, letters: np.ndarray = _LOWER) -> tuple[np.ndarray, np.ndarray]:
    """(start, fingerprint) of every word in an array of bytes.

    ``breaks`` says which of the 256 bytes end a word, ``letters`` what each
    one counts as (``EXACT`` keeps capitals apart).
    """
    white = breaks[data]
    first = ~white
    first[1:] &= white[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    code = letters[data[starts[0]:]] + 256 * place
    values = _VALUES[np.minimum(code, 256 * _TABLE - 1)]
    far = np.flatnonzero(place >= _TABLE)
    values[far] = mix((code[far] + 1).astype(np.uint64) * _STEP)
    values[white[starts[0]:]] = 0
    return starts, mix(np.add.reduceat(values, starts - starts[0]))


def word_hashes(texts: pa.Array, letters: np.ndarray = _LOWER) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words of ``texts`` in order, and where each text's words begin and end.

    Text ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``; a null text has none.
    Memory beyond the result stays within a few slices of the input.
    """
    hashes, counts, batch, size = [], np.zeros(len(texts), np.int64), [], 0

    def flush() -> None:
        nonlocal batch, size
        if batch:
            lengths = np.array([len(t) + 1 for _, t in batch])
            starts, found = hash_words(np.frombuffer(b" ".join(t for _, t in batch) + b" ", np.uint8), letters=letters)
            owner = np.searchsorted(np.cumsum(lengths), starts, side="right")
            np.add.at(counts, np.array([i for i, _ in batch])[owner], 1)
            hashes.append(found)
        batch, size = [], 0

    for i, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        text = text or b""
        at = 0
        while len(text) - at > _SLICE:  # a long text is cut between words
            end = _END.search(text, at + _SLICE)
            if end is None:
                break
            batch.append((i, text[at:end.start()]))
            at = end.end()
            flush()
        batch.append((i, text[at:] if at else text))
        size += len(text) - at
        if size > _SLICE:
            flush()
    flush()
    joined = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    return joined, np.concatenate([[0], np.cumsum(counts)])


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Fingerprints of the ``len(words) - n + 1`` runs of ``n`` words, given the words' fingerprints."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k:len(words) - n + 1 + k]
    return mix(total)


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``n`` words, ascending.

    A text of fewer words has one shingle, its whole sequence; a text without
    words has none.
    """
    words, bounds = word_hashes(texts)
    runs = ngram_hashes(words, n)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= n:
            sets.append(np.unique(runs[a:b - n + 1]))
        elif b > a:
            sets.append(ngram_hashes(np.append(words[a:b], np.uint64(b - a)), int(b - a) + 1))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
