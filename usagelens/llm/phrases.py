"""Collocations: phrases whose words stand together more often than their parts would by chance.

Texts are parsed into a dictionary. A new chunk begins wherever the next words
have a certain hash, so equal passages are cut alike wherever they stand, and
neighbouring chunks share those words. Each distinct chunk is kept once with
its frequency, and phrases are counted inside distinct chunks, as often as the
chunk occurs. A phrase belongs to the chunk that it begins in, before the words
shared with the next one, so none is counted twice.

Only phrases made of frequent shorter ones can be frequent. A bitmap of fixed
size tells which those are; where it errs, a rare phrase is counted in vain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .words import Block, block, blocks, mix, prefix, window_hashes

LONGEST = 5  # words of a phrase
SHARED = LONGEST - 1  # words that neighbouring chunks have in common
CHUNK_WORDS = 32  # words in a chunk on average, unless punctuation ends it
LEAST_COUNT = 100
BEST = 2_000
MERGE_GROUPS = 64
UNKNOWN = "und"
FILTER_BITS = 1 << 26
# Short keys shuffle fewer bytes. Runs of words that share one only pass the filter together, and keys are still
# far more than the filter's bits.
KEY_MASK = np.uint64((1 << 32) - 1)

# Lower case for A-Z; a line break for whatever ends a piece of text, and a space for a tab.
_SIGN = np.arange(256, dtype=np.uint8)
_SIGN[ord("A") : ord("Z") + 1] += 32
_SIGN[list(b".,;:!?\n\x0b\x0c\r")] = 10
_SIGN[9] = 32

CHUNKS = "lang string, goes_on boolean, chunk string"
COUNTS = "lang string, phrase string, found long"


def collocations(documents: DataFrame, least_count: int = LEAST_COUNT, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of two to five words of each language, by how much their parts attract each other.

    Columns: ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of the two parts
    at the cut that explains the phrase best), ``n`` (all words) and ``score`` (1000 * a * n / (l * r), rounded down).
    Phrases with fewer than ``least_count`` occurrences don't take part, nor do those that only occur inside a longer
    one. A null language is ``und``. Null and empty texts have no words; repeated rows count each; other columns play
    no part.
    """
    parsed = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").mapInArrow(_chunks, CHUNKS)
    chunks = stored(parsed.groupBy("lang", "goes_on", "chunk").agg(F.count(F.lit(1)).alias("times")), "chunks")
    words = _frequent_keys(chunks, 1, None, least_count)
    pairs = _frequent_keys(chunks, 2, words, least_count)
    counts = chunks.mapInArrow(partial(_count_phrases, words=words, pairs=pairs), COUNTS)
    counts = counts.groupBy("lang", "phrase").agg(F.sum("found").alias("found"))
    frequent = counts.where(F.col("found") >= least_count).withColumn("words", F.size(F.split("phrase", " ")))
    frequent = stored(frequent, "frequent-phrases")
    own = F.expr(f"length(chunk) - length(replace(chunk, ' ', '')) + 1 - if(goes_on, {SHARED}, 0)")
    sizes = chunks.groupBy("lang").agg(F.sum(own * F.col("times")).alias("n"))
    return _rank(frequent, sizes, best)


def _frequent_keys(chunks: DataFrame, n: int, words: np.ndarray | None, least_count: int) -> np.ndarray:
    """A bitmap of the frequent runs of ``n`` words; at most ``FILTER_BITS`` / 64 rows come back, however many there are."""
    keys = chunks.mapInArrow(partial(_count_keys, n=n, words=words), "key long, found long").groupBy("key").agg(F.sum("found").alias("found"))
    slot = F.expr(f"cast(pmod(key, {FILTER_BITS}) as int)").alias("slot")
    slots = keys.where(F.col("found") >= least_count).select(slot)
    rows = slots.groupBy(F.expr("slot div 64").alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, slot % 64)")).alias("bits")).toPandas()
    bitmap = np.zeros(FILTER_BITS // 64, np.uint64)
    bitmap[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def _has(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys & np.uint64(FILTER_BITS - 1)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _rank(frequent: DataFrame, sizes: DataFrame, best: int) -> DataFrame:
    phrases = frequent.where("words > 1").select("lang", "phrase", "words", F.col("found").alias("a"), F.split("phrase", " ").alias("parts"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).selectExpr(
        "lang", "phrase", "a", "k", "array_join(slice(parts, 1, k), ' ') as left_part",
        "array_join(slice(parts, k + 1, words - k), ' ') as right_part",
    )
    part = lambda side, count: frequent.select("lang", F.col("phrase").alias(side), F.col("found").alias(count))
    cuts = cuts.join(part("left_part", "l"), ["lang", "left_part"]).join(part("right_part", "r"), ["lang", "right_part"]).join(sizes, "lang")
    exact = {name: f"cast({name} as decimal(18, 0))" for name in "anlr"}
    score = F.expr("(1000 * {a} * {n}) div ({l} * {r})".format(**exact))
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inside = phrases.where("words > 2").selectExpr(
        "lang", "a as longer",
        "explode(flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1),"
        " first -> array_join(slice(parts, first, size), ' '))))) as phrase",
    )
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    own = scored.join(inside, ["lang", "phrase"], "left").where("longer is null or longer < a")
    # The best of each group meet, so that one task never sorts all phrases of a language.
    for group in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(MERGE_GROUPS))], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        own = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return own.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _strings(b: Block, low: np.ndarray, high: np.ndarray) -> pa.Array:
    """Runs of words, from ``low`` to before ``high``, each joined by single spaces."""
    words = high - low
    of = np.repeat(np.arange(len(low)), words)
    word = np.arange(len(of)) + (low - np.cumsum(words) + words)[of]
    size = b.end[word] - b.start[word] + 1  # with the space after it
    size[np.cumsum(words) - 1] -= 1
    ends = prefix(size)
    at = np.arange(ends[-1]) + np.repeat(b.start[word] - ends[:-1], size)
    bounds = ends[np.append(0, np.cumsum(words))]
    return pa.LargeStringArray.from_buffers(len(low), pa.py_buffer(bounds), pa.py_buffer(b.data[at])).cast(pa.string())


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for b in blocks(batch.column(1)):
            b = block(b.rows, _SIGN[b.data], b.bounds)
            count, text = len(b.start), b.text_of_word()
            if not count:
                continue
            breaks = prefix(b.data == 10)[b.start]
            opens = np.append(True, (text[1:] != text[:-1]) | (breaks[1:] != breaks[:-1]))
            piece_end = np.append(np.flatnonzero(opens)[1:], count)[np.cumsum(opens) - 1]
            marks = np.flatnonzero(window_hashes(b.word_hashes(), SHARED) % np.uint64(CHUNK_WORDS) == 0)
            opens[marks[marks + SHARED <= piece_end[marks]]] = True
            start = np.flatnonzero(opens)
            end = np.append(start[1:], count)
            goes_on = end < piece_end[start]
            last = end + SHARED * goes_on
            lang = batch.column(0).take(pa.array(text[start] + b.rows.start))
            yield pa.RecordBatch.from_arrays([lang, pa.array(goes_on), _strings(b, start, last)], names=["lang", "goes_on", "chunk"])


def _language_keys(lang: pa.Array) -> np.ndarray:
    """Added to hashes, so that each language has keys of its own."""
    names = lang.dictionary_encode()
    keys = mix(np.array([crc32(name.encode()) for name in names.dictionary.to_pylist()], np.uint64))
    return keys[names.indices.to_numpy()]


def _own_blocks(batch: pa.RecordBatch) -> Iterator[tuple[Block, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of chunks with their languages' keys, their frequencies, and the words that a phrase can begin with."""
    lang, times = _language_keys(batch.column(0)), batch.column(3).to_numpy()
    shared = SHARED * batch.column(1).to_numpy(zero_copy_only=False)
    for b in blocks(batch.column(2)):
        yield b, lang[b.rows], times[b.rows], np.arange(len(b.start)) < (b.first[1:] - shared[b.rows])[b.text_of_word()]


def _units(b: Block, lang: np.ndarray, unit: int) -> np.ndarray:
    """Keys of the runs of ``unit`` words, as in the bitmaps."""
    hashes = b.word_hashes()
    runs = hashes if unit == 1 else window_hashes(hashes, unit)
    return runs + lang[b.text_of_word()][: len(runs)]


def _count_keys(batches: Iterator[pa.RecordBatch], n: int, words: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Runs of ``n`` words by key; with ``words``, only those whose words are all in that bitmap."""
    for batch in batches:
        for b, lang, times, own in _own_blocks(batch):
            text, runs, wanted = b.text_of_word(), _units(b, lang, n), b.full_windows(n)
            wanted = wanted & own[: len(wanted)]
            if words is not None:
                wanted &= _all_known(words, _units(b, lang, 1), n)[: len(wanted)]
            keys, place = np.unique(runs[wanted] & KEY_MASK, return_inverse=True)
            found = np.bincount(place, times[text[: len(wanted)][wanted]], len(keys)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(found)], names=["key", "found"])


def _all_known(bitmap: np.ndarray, keys: np.ndarray, count: int) -> np.ndarray:
    """Whether each ``count`` neighbouring keys are all in the bitmap."""
    sums = prefix(_has(bitmap, keys))
    return sums[count:] - sums[: max(0, len(sums) - count)] == count


def _count_phrases(batches: Iterator[pa.RecordBatch], words: np.ndarray, pairs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Frequent words, and phrases of which every two neighbouring words are a frequent pair."""
    for batch in batches:
        for b, lang, times, own in _own_blocks(batch):
            text, hashes = b.text_of_word(), b.word_hashes()
            for n in range(1, LONGEST + 1):
                known = _all_known(words, _units(b, lang, 1), 1) if n == 1 else _all_known(pairs, _units(b, lang, 2), n - 1)
                whole = b.full_windows(n)
                at = np.flatnonzero(whole & own[: len(whole)] & known[: len(whole)])
                keys, first, place = np.unique(
                    window_hashes(hashes, n)[at] + lang[text[at]], return_index=True, return_inverse=True
                )
                if len(keys):
                    found = np.bincount(place, times[text[at]], len(keys)).astype(np.int64)
                    example = at[first]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(text[example] + b.rows.start)), _strings(b, example, example + n),
                            pa.array(found),
                        ],
                        names=["lang", "phrase", "found"],
                    )
