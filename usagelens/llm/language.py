"""Language identification with one Bloom filter for all languages.

Each slot of the filter holds a bit per language, so looking up an n-gram
(four bytes of lower-case text, white space and punctuation as one sign)
returns the languages that contain it as a bitmask. A text's language is the
one that holds most of its n-grams, after the share that the filter returns
by mistake has been taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import Block, blocks, mix, prefix

UNDETERMINED = "und"
GRAM = 4
GAPS = 3  # around each text: one before, two after
# An n-gram belongs to a language if at least this share of its texts contain it. A text has a
# limited number of n-grams, so this also bounds how many a language has.
LEAST_SHARE = 0.01
# A text with a smaller share of its n-grams in the best language is in none of them.
LEAST_SCORE = 0.2
SLOTS = 1 << 20
LOOKUPS = 2

# ASCII letters in lower case and all bytes of other scripts; everything else is a gap.
_LETTER = np.full(256, 32, np.uint32)
_LETTER[128:] = np.arange(128, 256)
_LETTER[ord("a") : ord("z") + 1] = _LETTER[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


@dataclass(frozen=True)
class LanguageFilter:
    """``masks[group]`` has a slot's bits for up to 64 languages; ``mistaken`` is each language's false-positive rate."""

    languages: list[str]
    masks: list[np.ndarray]
    mistaken: np.ndarray


def learn_languages(examples: DataFrame) -> LanguageFilter:
    """Build the filter from the columns ``text`` and ``lang`` of all examples; null values teach nothing.

    Languages are in order of their number of examples, which decides ties.
    """
    known = examples.select("text", "lang").where("text is not null and lang is not null")
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    counts = known.mapInArrow(_count_grams, "lang string, gram long, found long").groupBy("lang", "gram").agg(F.sum("found").alias("found"))
    languages = {row.lang: row.texts for row in sizes.orderBy(F.desc("texts"), "lang").collect()}
    common = (
        counts.join(F.broadcast(sizes.withColumnRenamed("lang", "of")), F.col("lang") == F.col("of"))
        .where(F.col("found") >= LEAST_SHARE * F.col("texts"))
        .select("lang", "gram")
        .toPandas()
    )
    grams = {lang: rows.to_numpy(np.uint64) for lang, rows in common.groupby("lang")["gram"]}
    masks = [np.zeros(SLOTS, np.uint64) for _ in range(0, len(languages), 64)]
    mistaken = np.zeros(len(languages))
    for i, language in enumerate(languages):
        group, bit = masks[i // 64], np.uint64(1 << i % 64)
        for slot in _slots(grams.get(language, np.zeros(0, np.uint64))):
            group[slot] |= bit
        mistaken[i] = np.mean((group & bit) != 0) ** LOOKUPS
    return LanguageFilter(list(languages), masks, mistaken)


def identify_languages(documents: DataFrame, known: LanguageFilter) -> DataFrame:
    """Columns ``doc_id``, ``lang_pred`` and ``score`` for each row.

    The score is the share of the text's n-grams found in the language, without
    those expected by mistake. A null text, one without a letter, and any text
    when no language is known are ``und`` with score 0. Only ``text`` is read.
    """
    return documents.select("doc_id", _language(known).alias("found")).select("doc_id", "found.*")


def keep_known_languages(documents: DataFrame, known: LanguageFilter, least_score: float = LEAST_SCORE) -> DataFrame:
    """``documents`` without those that are in none of the known languages; all columns stay."""
    return documents.where(_language(known)["score"] >= least_score)


def _language(known: LanguageFilter) -> Column:
    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        return _identify(texts, known)

    return identify("text")


def _grams(b: Block) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a block, with a gap before and after each text, and the text that each lies in."""
    text = np.repeat(np.arange(b.texts), np.diff(b.bounds) + GAPS)
    codes = np.full(len(text), 32, np.uint32)
    codes[np.arange(len(b.data)) + GAPS * np.repeat(np.arange(b.texts), np.diff(b.bounds)) + 1] = _LETTER[b.data]
    count = max(0, len(text) - GRAM + 1)
    grams = np.zeros(count, np.uint32)
    for k in range(GRAM):
        grams = (grams << np.uint32(8)) | codes[k : k + count]
    whole = text[:count] == text[len(text) - count :]
    return grams[whole], text[:count][whole]


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    h = mix(grams.astype(np.uint64))
    return [(h >> np.uint64(20 * k)) & np.uint64(SLOTS - 1) for k in range(LOOKUPS)]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each language each n-gram occurs, for a task's share of the texts."""
    names: dict[str, int] = {}
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        lang = np.array([names.setdefault(x, len(names)) for x in batch.column(1).to_pylist()], np.uint64)
        for b in blocks(batch.column(0)):
            grams, text = _grams(b)
            seen = np.unique((text.astype(np.uint64) << np.uint64(32)) | grams)
            of = lang[b.rows][(seen >> np.uint64(32)).astype(np.int64)]
            new, found = np.unique((of << np.uint64(32)) | (seen & np.uint64(0xFFFFFFFF)), return_counts=True)
            keys, place = np.unique(np.concatenate([keys, new]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, found]), len(keys)).astype(np.int64)
    if len(keys):
        lang = pa.array(list(names)).take(pa.array(keys >> np.uint64(32)))
        yield pa.RecordBatch.from_arrays(
            [lang, pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(counts)], names=["lang", "gram", "found"]
        )


def _identify(texts: pa.Array, known: LanguageFilter) -> pa.Array:
    names, scores = [], [np.zeros(0)]
    for b in blocks(texts):
        best, score = _best(b, known)
        own = texts.slice(b.rows.start, b.texts)
        lettered = [bool(known.languages) and any(map(str.isalpha, text.as_py() or "")) for text in own]
        names += [known.languages[i] if ok else UNDETERMINED for i, ok in zip(best.tolist(), lettered)]
        scores.append(np.where(lettered, score, 0.0))
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores))], ["lang_pred", "score"])


def _best(b: Block, known: LanguageFilter) -> tuple[np.ndarray, np.ndarray]:
    grams, text = _grams(b)
    cuts = np.searchsorted(text, np.arange(b.texts + 1))
    size = np.maximum(np.diff(cuts), 1)
    shares = np.zeros((max(1, len(known.languages)), b.texts))
    slots = _slots(grams)
    for group, masks in enumerate(known.masks):
        found = np.bitwise_and.reduce([masks[slot] for slot in slots])
        for i in range(64 * group, min(64 * group + 64, len(known.languages))):
            sums = prefix((found >> np.uint64(i % 64)) & np.uint64(1))
            mistaken = known.mistaken[i]
            shares[i] = ((sums[cuts[1:]] - sums[cuts[:-1]]) / size - mistaken) / max(1 - mistaken, 1e-9)
    best = np.argmax(shares, axis=0)
    return best, np.clip(shares[best, np.arange(b.texts)], 0, 1)
