"""Texts as flat byte arrays, so that tasks work on numpy arrays, not on one object per word.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  A null text counts as an empty one.  Hashes have
64 bits, so two different words or shingles of one text are practically never
taken for the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_BYTES = np.arange(256)
IS_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
# Also drops ASCII punctuation, so that words match whatever mark is attached to them.
PLAIN = np.array([b if b >= 128 or chr(b).isalnum() or IS_SPACE[b] else 32 for b in LOWER.tolist()], np.uint8)
_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[IS_SPACE] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finaliser of splitmix64)."""
    x = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, part) pairs holding about ``max_bytes`` of text each; a longer text comes whole, alone."""
    if not len(column):
        return
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64)
    ends = np.cumsum(sizes)
    first = 0
    while first < len(column):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield first, column.slice(first, last - first)
        first = last


class Flat:
    """The bytes of several texts in one array, each text followed by a line feed; ``table`` replaces bytes."""

    def __init__(self, column: pa.Array, table: np.ndarray | None = None):
        large = pa.large_string()
        joined = pc.binary_join_element_wise(pc.fill_null(column.cast(large), ""), pa.scalar("", large), pa.scalar("\n", large))
        offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
        data = np.frombuffer(joined.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        self.data = data if table is None else table[data]
        self.offsets = offsets - offsets[0]
        self.count = len(column)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of every word."""
        inside = np.zeros(len(self.data) + 1, bool)
        np.logical_not(IS_SPACE[self.data], out=inside[1:])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        return edges[::2], edges[1::2]

    def word_hashes(self, starts: np.ndarray) -> np.ndarray:
        """A hash of each word, by its bytes and their places in it."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        lengths = np.diff(starts, append=len(self.data))
        place = np.arange(starts[0], len(self.data)) - np.repeat(starts, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _STEP))
        return mix(np.add.reduceat(_CODES[self.data[starts[0]:]] * powers[place], starts - starts[0]))

    def owner(self, places: np.ndarray) -> np.ndarray:
        """The text that each byte position belongs to."""
        return np.searchsorted(self.offsets, places, side="right") - 1


def shingle_hashes(words: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and owners of every run of ``size`` words inside one text."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, owner.dtype)
    whole = np.flatnonzero(owner[:n] == owner[size - 1:])
    total = np.zeros(len(whole), np.uint64)
    for k in range(size):
        total = total * _STEP + words[whole + k]
    return mix(total), owner[whole]


def text_shingles(flat: Flat, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``size`` words of each text, as hashes and owners in text order.

    A text with fewer words has them all as one run; one without words has none.
    """
    starts, _ = flat.words()
    owner, words = flat.owner(starts), flat.word_hashes(starts)
    lengths = np.bincount(owner, minlength=flat.count)[owner]
    found = [shingle_hashes(words, owner, size)]
    found += [shingle_hashes(words[lengths == k], owner[lengths == k], k) for k in range(1, size)]
    hashes, owner = (np.concatenate(x) for x in zip(*found))
    _, first = np.unique(hashes ^ mix(owner.astype(np.uint64)), return_index=True)
    first = first[np.argsort(owner[first], kind="stable")]
    return hashes[first], owner[first]


def text_families(column: pa.Array) -> np.ndarray:
    """The smallest hash among each text's shingles: near copies mostly share it, other texts don't."""
    flat = Flat(column, LOWER)
    families = np.full(flat.count, np.iinfo(np.uint64).max, np.uint64)
    hashes, owner = text_shingles(flat)
    np.minimum.at(families, owner, hashes)
    return families.view(np.int64)
