"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Spark hands texts over in Arrow batches, whose text column is one buffer of
bytes with an offset per row. A word is a run of bytes other than ASCII white
space. Hashes of words, lines and word windows are differences of prefix sums
of ``code[byte] * BASE**position`` (modulo 2**64), so each costs one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes handled at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 19

WORD_BYTE = np.ones(256, bool)
WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
KEPT_POWERS = BLOCK_BYTES + 1
_CODES = np.random.default_rng(20240131).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64; kept for blocks of the usual size."""
    if n > KEPT_POWERS:
        return _steps(_BASE, n), _steps(_INVERSE, n)
    if not _powers:
        _powers.update(up=_steps(_BASE, KEPT_POWERS), down=_steps(_INVERSE, KEPT_POWERS))
    return _powers["up"][:n], _powers["down"][:n]


def _steps(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix(values: np.ndarray) -> np.ndarray:
    """Running sums with a leading zero."""
    out = np.zeros(len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64)
    np.cumsum(values, out=out[1:])
    return out


def window_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` consecutive words, by its first word."""
    count = len(word_hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    up, down = powers(len(word_hashes))
    sums = prefix(word_hashes * up)
    return mix((sums[n:] - sums[:count]) * down[:count])


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether an equal one comes before it, and whether it has any equal."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return later, shared


@dataclass
class Block:
    """Some texts of a batch: rows ``rows``, their bytes, and their words."""

    rows: slice
    data: np.ndarray  # bytes of all texts
    bounds: np.ndarray  # where each text begins, and the end
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    first: np.ndarray  # index of each text's first word, and the number of words

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), np.diff(self.first))

    def byte_sums(self) -> np.ndarray:
        return prefix(_CODES[self.data] * powers(len(self.data))[0])

    def span_hashes(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        down = powers(len(self.data) + 1)[1]
        return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))

    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(self.byte_sums(), self.start, self.end)

    def full_windows(self, n: int) -> np.ndarray:
        """Whether the ``n`` words from each word on lie in one text (one entry per window)."""
        count = max(0, len(self.start) - n + 1)
        text_end = np.repeat(self.first[1:], np.diff(self.first))[:count]
        return np.arange(count) + n <= text_end


def blocks(texts: pa.Array) -> Iterator[Block]:
    """Cut a column of texts into blocks of about ``BLOCK_BYTES``; a null text counts as empty."""
    column = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + BLOCK_BYTES, "right")) - 1)
        yield block(slice(low, high), data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        low = high


def block(rows: slice, data: np.ndarray, bounds: np.ndarray) -> Block:
    inside = WORD_BYTE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    left, right = edge[:-1].copy(), edge[1:].copy()
    left[1:] |= ~inside[:-1]
    right[:-1] |= ~inside[1:]
    start = np.flatnonzero(inside & left)
    return Block(rows, data, bounds, start, np.flatnonzero(inside & right) + 1, np.searchsorted(start, bounds))
