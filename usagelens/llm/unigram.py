"""Token counts of a unigram tokenizer, without building its tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word; dynamic
programming over the word's positions keeps the best score and the number of
pieces on the way there. On equal scores the longest last piece wins, as in
the tokenizer. Words repeat, so each worker remembers their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

GAP = "▁"  # stands for the space before a word
UNKNOWN_PENALTY = 10.0  # a character without a piece scores so much less than the worst piece
KEPT_WORDS = 700_000


@dataclass(frozen=True)
class Vocabulary:
    """The pieces that text can match, with log-probabilities.

    With ``byte_pieces``, a character without a piece takes one for each of its bytes.
    """

    pieces: list[tuple[str, float]]
    byte_pieces: bool = False


def ranked_vocabulary(model: bytes) -> Vocabulary:
    """The ordinary pieces of a sentencepiece file's content with log-probabilities.

    Scores of a merge-based file are ranks, so the probabilities follow Zipf's
    law: the piece of rank r has a share in proportion to 1 / r. Control,
    unknown and byte pieces stand for no text, so text never matches their names.
    """
    file = SentencePieceProcessor(model_proto=model)
    ids = range(file.get_piece_size())
    plain = [i for i in ids if not (file.is_control(i) or file.is_unknown(i) or file.is_byte(i) or file.is_unused(i))]
    ranks = [(file.id_to_piece(i), 1 - file.get_score(i)) for i in plain]
    total = log(sum(1 / rank for _, rank in ranks))
    return Vocabulary([(piece, -log(rank) - total) for piece, rank in ranks], any(map(file.is_byte, ids)))


class PieceCounter:
    """Counts the pieces of the best segmentation."""

    def __init__(self, vocabulary: Vocabulary):
        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._unknown = min(score for _, score in vocabulary.pieces) - UNKNOWN_PENALTY
        self._bytes = vocabulary.byte_pieces
        self._known: dict[str, int] = {}

    def count(self, text: str) -> int:
        """Pieces of a text, where each space opens a new word."""
        words = text.split(" ")
        if not words[0]:
            words = words[1:]
        known = self._known
        for word in set(words).difference(known):
            known[word] = self._word(GAP + word)
        total = sum(map(known.__getitem__, words))
        if len(known) > KEPT_WORDS:
            known.clear()
        return total

    def _word(self, word: str) -> int:
        score, pieces, unknown = [0.0], [0], [False]  # best way to each position; whether it ends in an unknown character
        found = self._pieces.iter(word)
        end, piece = next(found, (len(word), None))
        for at, letter in enumerate(word):
            best, count, single = None, 0, False
            while end == at:
                length, worth = piece
                start = at + 1 - length
                if best is None or score[start] + worth > best:
                    best, count = score[start] + worth, pieces[start] + 1
                single = single or length == 1
                end, piece = next(found, (len(word), None))
            run = not single and (best is None or score[at] + self._unknown > best)
            if run:
                best = score[at] + self._unknown
                # Neighbouring unknown characters are one piece, or one for each of their bytes.
                count = pieces[at] + (len(letter.encode()) if self._bytes else not unknown[at])
            score.append(best)
            pieces.append(count)
            unknown.append(run)
        return pieces[-1]


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Columns ``doc_id`` and ``n_tokens`` for each row, repeated ones included.

    Null and empty texts have no tokens; other columns play no part.
    """
    return documents.select("doc_id", "text").mapInArrow(partial(_count, vocabulary=vocabulary), "doc_id long, n_tokens long")


def _count(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    counter = PieceCounter(vocabulary)
    for batch in batches:
        counts = pa.array([counter.count(text.as_py() or "") for text in batch.column(1)], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), counts], names=["doc_id", "n_tokens"])
