"""Benchmark decontamination: find documents that contain a benchmark item, whole or nearly.

Windows as long as the items slide over each document; a document shorter than
an item is one window, so an item that lost a few words is found too. A window's SimHash is
looked up in an index over blocks of the items' fingerprints, which returns
every item within a bit distance; the similarity of the two shingle lists, each
shingle weighted by how often it occurs, then decides. Only windows that share
enough shingles with the benchmark as a whole can reach that similarity, so no
others are fingerprinted. An item too short for a shingle is found where all its
words stand in a row.

Words are compared in lower case (A-Z) and without ASCII punctuation.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .words import block, blocks, window_hashes

SHINGLE = 5
SIMILARITY = 0.8
# Fingerprints of two texts at that similarity differ in about 10 of 64 bits; 23 leaves more than four deviations.
RADIUS = 23
BLOCK_BITS = 8
# Pairs of a window and an item that are compared at once.
PAIRS_AT_ONCE = 1 << 20
# Items that each pass over the documents looks for; more take further passes.
ITEMS_AT_ONCE = 20_000
TABLE_BITS = 22

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = [ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)]

FOUND = "array<struct<item_id: bigint, similarity: double, first_word: bigint, n_words: int>>"
_FOUND = pa.list_(pa.struct({"item_id": pa.int64(), "similarity": pa.float64(), "first_word": pa.int64(), "n_words": pa.int32()}))


@dataclass
class HammingIndex:
    """Finds all fingerprints within ``RADIUS`` bits.

    Of eight blocks, one differs in at most RADIUS // 8 bits, so each block's
    table holds, for every value, a bit for each fingerprint that nears it.
    """

    prints: np.ndarray

    def __post_init__(self):
        values = np.arange(1 << BLOCK_BITS, dtype=np.uint64)
        own = self._blocks(self.prints)
        self._tables = [np.packbits(np.bitwise_count(values[:, None] ^ b) <= RADIUS // len(own), axis=1) for b in own]

    @staticmethod
    def _blocks(prints: np.ndarray) -> list[np.ndarray]:
        return [(prints >> np.uint64(at)) & np.uint64((1 << BLOCK_BITS) - 1) for at in range(0, 64, BLOCK_BITS)]

    def find(self, wanted: np.ndarray) -> Iterator[tuple[int, int]]:
        """Each position in ``wanted`` with the position of a fingerprint in its reach, in order."""
        step = max(1, PAIRS_AT_ONCE // len(self.prints))
        for low in range(0, len(wanted), step):
            some = wanted[low : low + step]
            met = np.bitwise_or.reduce([table[b] for table, b in zip(self._tables, self._blocks(some))])
            row, at = np.nonzero(np.unpackbits(met, axis=1, count=len(self.prints)))
            near = np.bitwise_count(self.prints[at] ^ some[row]) <= RADIUS
            yield from zip((row[near] + low).tolist(), at[near].tolist())


class Benchmark:
    """Items by their number of words, ready to be looked for."""

    def __init__(self, items: list[tuple[int, str]]):
        self.seen = np.zeros(1 << TABLE_BITS, bool)
        self.phrases: dict[int, dict[int, set[int]]] = {}  # short items by number of words and hash
        by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item_id, text in items:
            words, shingles = next(_shingled(pa.array([text])))
            if len(shingles):
                self.seen[shingles & np.uint64(len(self.seen) - 1)] = True
                by_size.setdefault(len(shingles), []).append((item_id, shingles))
            elif len(words):
                phrase = int(window_hashes(words, len(words))[0])
                self.phrases.setdefault(len(words), {}).setdefault(phrase, set()).add(item_id)
        self.sizes = {
            n: (HammingIndex(np.array([window_prints(_bit_sums(s), np.zeros(1, int), n)[0] for _, s in of])), [(i, Counter(s.tolist())) for i, s in of])
            for n, of in sorted(by_size.items())
        }

    def find(self, words: np.ndarray, shingles: np.ndarray) -> Iterator[tuple[int, float, int, int]]:
        """Item, similarity, first word and number of words of the best window for each item in a text."""
        best = {}
        for n, phrases in self.phrases.items():
            runs, first = np.unique(window_hashes(words, n), return_index=True)
            for run, start in zip(runs.tolist(), first.tolist()):
                best.update(dict.fromkeys(phrases.get(run, ()), (1.0, start, n)))
        if len(shingles):
            self._find_windows(shingles, best)
        for item_id, found in best.items():
            yield item_id, *found

    def _find_windows(self, shingles: np.ndarray, best: dict[int, tuple[float, int, int]]) -> None:
        shared, sums = np.concatenate([[0], np.cumsum(self.seen[shingles & np.uint64(len(self.seen) - 1)])]), None
        for n, (index, items) in self.sizes.items():
            if shared[-1] < SIMILARITY * n:
                continue
            size = min(n, len(shingles))
            starts = np.flatnonzero(shared[size:] - shared[:-size] >= SIMILARITY * n)
            if not len(starts):
                continue
            sums = _bit_sums(shingles) if sums is None else sums
            for window, at in index.find(window_prints(sums, starts, size)):
                (item_id, wanted), start = items[at], int(starts[window])
                common = (wanted & Counter(shingles[start : start + size].tolist())).total()
                similarity = common / (n + size - common)
                if similarity >= SIMILARITY and similarity > best.get(item_id, (0,))[0]:
                    best[item_id] = similarity, start, size + SHINGLE - 1


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and benchmark item in it: ids, similarity, and where the best window lies.

    ``benchmark`` has ``item_id`` and ``text``; an id with several texts is found if one of them is. Null texts and
    those without a word are never found, and nothing is found in them. Repeated documents give their rows each.
    Other columns play no part.
    """
    found = []
    for search in _searches(benchmark):
        matches = documents.select("doc_id", search("text").alias("found")).select("doc_id", F.explode("found").alias("item"))
        found.append(stored(matches.select("doc_id", "item.*"), "benchmark-matches"))
    return reduce(DataFrame.unionByName, found)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that contain a benchmark item; all columns stay, and null texts too."""
    searches = _searches(benchmark)
    kept = documents.where(F.size(next(searches)("text")) == 0)
    for search in searches:
        kept = stored(kept, "clean-documents").where(F.size(search("text")) == 0)
    return kept


def _searches(benchmark: DataFrame) -> Iterator[Callable[[str], Column]]:
    """Functions that look for one block of the items each; there is always one.

    Only a block is held at a time: the caller stores what it finds before it asks for the next.
    """
    held: list[tuple[int, str]] = []
    for item in benchmark.select("item_id", "text").where("text is not null").orderBy("item_id").toLocalIterator():
        if len(held) >= ITEMS_AT_ONCE and item.item_id != held[-1][0]:
            yield _search(Benchmark(held))
            held = []
        held.append((item.item_id, item.text))
    yield _search(Benchmark(held))


def _search(benchmark: Benchmark) -> Callable[[str], Column]:
    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        return _found(texts, benchmark)

    return search.asNondeterministic()  # else the optimizer copies the search into filters and runs it twice


def _found(texts: pa.Array, benchmark: Benchmark) -> pa.Array:
    found = [list(benchmark.find(*text)) for text in _shingled(texts)]
    names = [f.name for f in _FOUND.value_type]
    return pa.array([[dict(zip(names, item)) for item in items] for items in found], _FOUND)


def _shingled(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, the hashes of its words and of its shingles, in order."""
    for b in blocks(texts):
        b = block(b.rows, _FOLD[b.data], b.bounds)
        words = b.word_hashes()
        shingles = window_hashes(words, SHINGLE)
        for first, end in zip(b.first[:-1].tolist(), b.first[1:].tolist()):
            yield words[first:end], shingles[first : max(first, end - SHINGLE + 1)]


def _bit_sums(shingles: np.ndarray) -> np.ndarray:
    """Running counts of each hash bit, with a leading row of zeros."""
    bits = np.unpackbits(shingles.view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


def window_prints(sums: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """SimHash of the ``n`` shingles from each start on."""
    ones = sums[starts + n] - sums[starts]
    return np.packbits(2 * ones > n, axis=1, bitorder="little").view(np.uint64).ravel()
