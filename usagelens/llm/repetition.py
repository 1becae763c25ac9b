"""Quality rules for documents: how much of a text repeats itself.

Rolling hashes of several word n-gram lengths find n-grams and lines that a
text has had before; their characters, as a share of the text's, decide.
Everything is computed per document inside one pass over the table, without
a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .words import WORD_BYTE, Block, blocks, mix, prefix, repeated, window_hashes

# Largest share of a text's characters inside n-grams of so many words that occurred before in it.
REPEATED_SHARE = {5: 0.15, 7: 0.13, 10: 0.10}
# Largest share of characters in lines that occurred before.
REPEATED_LINE_SHARE = 0.20
# A text with fewer words, or a larger percentage of words in repeated 5-word windows, fails the base rules.
LEAST_WORDS = 10
MOST_REPEAT_PERCENT = 20
BASE_WINDOW = 5

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ngram_repetition double, repeated_line_share double"
)


def repetition_rules(documents: DataFrame) -> DataFrame:
    """Measures and verdict for each document.

    ``kept`` is false for texts that fail the base rules, or in which too many
    characters lie in n-grams or lines that occurred before. ``ngram_repetition``
    is the largest share over the n-gram lengths, relative to its limit, and
    ``repeated_line_share`` the share of characters in lines. A null text counts
    as empty and is not kept; repeated rows are judged each by itself; columns
    other than ``doc_id`` and ``text`` play no part.
    """
    return documents.select("doc_id", "text").mapInArrow(_measure, SCHEMA)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for b in blocks(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(b.rows.start, b.texts), *map(pa.array, _rules(b))], names=_names()
            )


def _names() -> list[str]:
    return [part.split()[0] for part in SCHEMA.split(", ")]


def _rules(b: Block) -> list[np.ndarray]:
    inside = WORD_BYTE[b.data]
    chars = prefix(inside & ((b.data & 0xC0) != 0x80))
    per_text = lambda sums: sums[b.bounds[1:]] - sums[b.bounds[:-1]]
    n_words, word_chars = np.diff(b.first), per_text(chars)
    sums, text = b.byte_sums(), b.text_of_word()
    hashes = b.span_hashes(sums, b.start, b.end)

    repeats, shares = None, np.zeros(b.texts)
    for n in sorted({BASE_WINDOW, *REPEATED_SHARE}):
        at = np.flatnonzero(b.full_windows(n))
        later, shared = repeated(window_hashes(hashes, n)[at] + mix(text[at].astype(np.uint64)))
        if n == BASE_WINDOW:
            repeats = np.bincount(text[_covered(at[shared], n, len(text))], minlength=b.texts)
        if n in REPEATED_SHARE:
            words = _covered(at[later], n, len(text))
            share = np.bincount(text[words], (chars[b.end] - chars[b.start])[words], b.texts) / np.maximum(word_chars, 1)
            shares = np.maximum(shares, share / REPEATED_SHARE[n])

    line_start = np.unique(np.concatenate([b.bounds[:-1], np.flatnonzero(b.data == 10) + 1]))
    line_start = line_start[line_start < len(b.data)]
    line_end = np.append(line_start[1:], len(b.data))[: len(line_start)]
    line_end -= b.data[line_end - 1] == 10
    line_text = np.searchsorted(b.bounds, line_start, "right") - 1
    full = chars[line_end] > chars[line_start]
    line_start, line_end, line_text = line_start[full], line_end[full], line_text[full]
    later, _ = repeated(b.span_hashes(sums, line_start, line_end) + mix(line_text.astype(np.uint64)))
    dup_lines = np.bincount(line_text[later], minlength=b.texts)
    line_share = np.bincount(line_text[later], (chars[line_end] - chars[line_start])[later], b.texts) / np.maximum(word_chars, 1)

    failed = (n_words < LEAST_WORDS) | (100 * repeats > MOST_REPEAT_PERCENT * n_words)
    kept = ~failed & (shares <= 1) & (line_share <= REPEATED_LINE_SHARE)
    return [n_words, word_chars, per_text(prefix(SYMBOL[b.data])), dup_lines, repeats, failed, kept, shares, line_share]


def _covered(at: np.ndarray, n: int, count: int) -> np.ndarray:
    """Words inside any of the windows of ``n`` words that start at ``at``."""
    depth = np.zeros(count + 1, np.int64)
    depth[at] += 1
    depth[at + n] -= 1
    return np.flatnonzero(np.cumsum(depth[:-1]))
