"""Passage dedup: remove word sequences that an earlier document already has.

A window of ``WINDOW`` words is removed if it also starts in a document with a
smaller ``doc_id``. Equal windows have the same smallest run of ``ANCHOR``
words (by hash), so each document is cut into segments of neighbouring windows
with the same anchor, and only segments with equal anchors can share a window.

Segments with the same content are held once, with the first document that has
them: every later document loses them whole. What differs is matched by suffix
automata. The first documents' segments of an anchor are one reference shard;
they stream through its automaton in document order, and wherever the matching
statistics reach ``WINDOW`` words, an earlier document has that window. As the
reference is the corpus itself, its size has no bound: shards travel to their
documents' segments by key and are never broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .words import Block, blocks, mix, powers, prefix, window_hashes

WINDOW = 50
ANCHOR = 10

SEGMENT = "anchor long, content long, doc_id long, start long, windows long"
_SPANS = "_removed_spans"
_KEPT = pa.struct({"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()})


class SuffixAutomaton:
    """All word sequences of the texts added, each with the first document that had it."""

    def __init__(self):
        self._step: dict[tuple[int, int], int] = {}
        self._out: list[list[int]] = [[]]  # words that lead on from each state
        self._link, self._length, self._first = [-1], [0], [-1]

    def _state(self, length: int, link: int, first: int) -> int:
        self._out.append([])
        self._length.append(length)
        self._link.append(link)
        self._first.append(first)
        return len(self._length) - 1

    def _copy(self, at: int, word: int, state: int) -> int:
        """Split off the shorter sequences of ``state`` that are reached from ``at``."""
        step, link = self._step, self._link
        copy = self._state(self._length[at] + 1, link[state], self._first[state])
        self._out[copy] = list(self._out[state])
        step.update({(copy, w): step[state, w] for w in self._out[state]})
        link[state] = copy
        while at >= 0 and step.get((at, word)) == state:
            step[at, word] = copy
            at = link[at]
        return copy

    def add(self, words: list[int], document: int) -> None:
        """Documents must come in ascending order."""
        step, link, length = self._step, self._link, self._length
        last = 0
        for word in words:
            at, known = last, step.get((last, word))
            if known is not None:
                last = known if length[known] == length[at] + 1 else self._copy(at, word, known)
                continue
            last = self._state(length[at] + 1, 0, document)
            while at >= 0 and (at, word) not in step:
                step[at, word] = last
                self._out[at].append(word)
                at = link[at]
            if at >= 0:
                known = step[at, word]
                link[last] = known if length[known] == length[at] + 1 else self._copy(at, word, known)

    def seen_before(self, words: list[int], document: int, window: int) -> list[int]:
        """Starts of the windows that a smaller document has."""
        step, link, length = self._step, self._link, self._length
        state = matched = 0
        found = []
        for end, word in enumerate(words, 1):
            while state and (state, word) not in step:
                state = link[state]
                matched = length[state]
            if (state, word) in step:
                state, matched = step[state, word], matched + 1
            if matched >= window:
                while length[link[state]] >= window:
                    state = link[state]
                    matched = length[state]
                if self._first[state] < document:
                    found.append(end - window)
        return found


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Columns ``doc_id``, ``text`` (the kept words, joined by one space), ``n_words`` and ``n_removed`` for each row.

    Windows are judged on the input, not on what is left of it. Null and empty
    texts have no words. Rows without a ``doc_id`` have no place in the order: they
    stay whole and take nothing from others. Rows with the same ``doc_id`` don't
    take from each other. Other columns play no part.
    """
    cut, kept = _cut(documents.select("doc_id", "text"))
    return cut.select("doc_id", kept.alias("kept")).select("doc_id", "kept.*")


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages taken out of ``text``; a text without any stays as it is.

    A document of which nothing is left stays with an empty text.
    """
    cut, kept = _cut(documents)
    columns = [documents[f"`{name}`"] for name in documents.columns]
    changed = cut.select(*columns, kept.alias("_kept_words"))
    text = F.when(F.col("_kept_words.n_removed") > 0, F.col("_kept_words.text")).otherwise(F.col("text"))
    return changed.withColumn("text", text).drop("_kept_words")


def _cut(documents: DataFrame) -> tuple[DataFrame, Column]:
    """The documents with what to remove from each, and the column that removes it."""
    spans = _removed_spans(documents.select("doc_id", "text"))
    joined = documents.join(spans, documents["doc_id"] == spans["_spans_of"], "left")
    return joined, F.arrow_udf(_keep, "text string, n_words long, n_removed long")(documents["text"], spans[_SPANS])


def _removed_spans(documents: DataFrame) -> DataFrame:
    segments = stored(documents.where("doc_id is not null").mapInArrow(_segments, SEGMENT), "segments")
    shared = segments.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    met = stored(segments.join(shared, "anchor", "left_semi"), "shared-segments")
    first = met.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "start", "windows")).alias("at"))
    first = stored(first.select("anchor", "content", "at.*"), "first-segments")

    several = first.groupBy("anchor").agg(F.count(F.lit(1)).alias("contents")).where("contents > 1")
    reference = _words_of(documents, first.join(several, "anchor", "left_semi"))
    matched = reference.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "content").mapInArrow(
        _match, "at long, seen long, seen_by long, skip long, covered long"
    )
    owner = first.select(F.col("anchor").alias("at"), F.col("content").alias("seen"), F.col("doc_id").alias("owner"))
    same = (F.col("anchor") == F.col("at")) & (F.col("content") == F.col("seen"))
    whole = met.join(owner, same).where("doc_id > owner")
    whole = whole.select("doc_id", "start", "windows", "content", F.lit(0).cast("long").alias("skip"), F.col("windows").alias("covered"))
    part = met.join(matched, same & (F.col("doc_id") == F.col("seen_by")))
    part = part.select("doc_id", "start", "windows", "content", "skip", "covered")
    # A document's spans are no more than its words.
    return whole.union(part).groupBy(F.col("doc_id").alias("_spans_of")).agg(
        F.collect_list(F.struct("start", "windows", "content", "skip", "covered")).alias(_SPANS)
    )


def _words_of(documents: DataFrame, segments: DataFrame) -> DataFrame:
    """The segments with their words, as hashes, from the documents that have them."""
    wanted = segments.groupBy(F.col("doc_id").alias("of")).agg(
        F.collect_list(F.struct("anchor", "content", "start", "windows")).alias("wanted")
    )
    texts = documents.join(wanted, F.col("doc_id") == F.col("of")).select("doc_id", "text", "wanted")
    return texts.mapInArrow(_extract, "anchor long, content long, doc_id long, words binary")


def _word_sums(hashes: np.ndarray) -> np.ndarray:
    return prefix(hashes * powers(len(hashes) + 1)[0][:-1])


def _content(sums: np.ndarray, start: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """A hash of each segment's words, from the running sums of word hashes."""
    words = windows + (WINDOW - 1)
    return mix((sums[start + words] - sums[start]) * powers(len(sums))[1][start] + words.astype(np.uint64)).view(np.int64)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for b in blocks(batch.column(1)):
            at = np.flatnonzero(b.full_windows(WINDOW))
            if not len(at):
                continue
            hashes = b.word_hashes()
            anchors = _least(window_hashes(hashes, ANCHOR), WINDOW - ANCHOR + 1)[at]
            opens = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (anchors[1:] != anchors[:-1])))
            start, windows = at[opens], np.diff(np.append(opens, len(at)))
            text = np.searchsorted(b.first, start, "right") - 1
            # Texts without words share their first word's index with the next text; the last one owns it.
            columns = [
                anchors[opens].view(np.int64), _content(_word_sums(hashes), start, windows),
                batch.column(0).take(pa.array(text + b.rows.start)), start - b.first[text], windows,
            ]
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=["anchor", "content", "doc_id", "start", "windows"]
            )


def _least(values: np.ndarray, n: int) -> np.ndarray:
    """The least of each ``n`` neighbouring values."""
    span = 1
    while 2 * span <= n:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (n - span)], values[n - span :])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for b in blocks(batch.column(1)):
            hashes = b.word_hashes()
            sums, rows = _word_sums(hashes), []
            for at, wanted in enumerate(batch.column(2).slice(b.rows.start, b.texts)):
                for s in wanted.as_py():
                    if _has(b, sums, at, s):
                        low = int(b.first[at]) + s["start"]
                        words = hashes[low : low + s["windows"] + WINDOW - 1]
                        rows.append((s["anchor"], s["content"], batch.column(0)[b.rows.start + at].as_py(), words.tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["anchor", "content", "doc_id", "words"])


def _has(b: Block, sums: np.ndarray, at: int, segment: dict) -> bool:
    """Whether a text has the segment there; of rows with the same ``doc_id``, only one may."""
    low, windows = int(b.first[at]) + segment["start"], segment["windows"]
    return low + windows + WINDOW - 1 <= b.first[at + 1] and (
        int(_content(sums, np.array([low]), np.array([windows]))[0]) == segment["content"]
    )


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard, automaton = None, SuffixAutomaton()
    for batch in batches:
        rows = []
        for anchor, content, doc_id, words in zip(*(column.to_pylist() for column in batch.columns)):
            if anchor != shard:
                shard, automaton = anchor, SuffixAutomaton()
            words = np.frombuffer(words, np.uint64).tolist()
            starts = np.array(automaton.seen_before(words, doc_id, WINDOW), np.int64)
            if len(starts) < len(words) - WINDOW + 1:
                automaton.add(words, doc_id)
            if len(starts):
                runs = np.split(starts, np.flatnonzero(np.diff(starts) != 1) + 1)
                rows += [(anchor, content, doc_id, int(run[0]), len(run)) for run in runs]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["at", "seen", "seen_by", "skip", "covered"])


def _keep(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for b in blocks(texts):
        sums = None
        for at, removed in enumerate(spans.slice(b.rows.start, b.texts)):
            words = b.data[b.bounds[at] : b.bounds[at + 1]].tobytes().split()
            kept = words
            if removed.is_valid:
                sums = _word_sums(b.word_hashes()) if sums is None else sums
                depth = np.zeros(len(words) + 1, np.int64)
                for s in removed.as_py():
                    if _has(b, sums, at, s):
                        low = s["start"] + s["skip"]
                        depth[low] += 1
                        depth[low + s["covered"] + WINDOW - 1] -= 1
                kept = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]
            out.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
    columns = zip(*out) if out else ([], [], [])
    return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _KEPT)], fields=list(_KEPT))
