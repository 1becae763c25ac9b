"""Fast encoding of many texts with a byte-level BPE tokenizer file.

The tokenizer never merges across a single space before a word, so a text's
ids are those of its words, one after the other. Words are encoded once and
remembered; a text in which a space meets other white space, or that names one
of the tokenizer's added tokens, is encoded whole.
"""

from __future__ import annotations

import ctypes
import os
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Words remembered by each Python worker, about 200 bytes each. When there are more, they become the old
# generation, from which words that occur again move back; the rest goes when the next one is full.
KEPT_WORDS = 300_000
KEPT_RUNS = 50_000
ID_BYTES = 4

# The tokenizer parts runs of letters from what stands between them, so each run has ids of its own. An
# apostrophe can belong to the letters after it, and neighbouring line breaks depend on what follows them.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_DIVISIBLE = re.compile(rf"[{_LETTERS}](?:[{_LETTERS}!-&(-~]|\n(?!\n))*").fullmatch
_RUNS = re.compile(f"[{_LETTERS}]+|[^{_LETTERS}]+").findall
# Words that the tokenizer gets as one text; it is slower on very long ones.
JOINED_WORDS = 200

# Spark runs a Python worker for each core, so the tokenizer's own threads would only compete with them.
os.environ["TOKENIZERS_PARALLELISM"] = "false"

_encoders: dict[int, ByteBpe] = {}


class ByteBpe:
    """Encodes texts to little-endian 32-bit ids; ``definition`` is the content of a tokenizer's JSON file."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._names_added = re.compile("|".join(map(re.escape, added))).search if added else lambda text: None
        vocabulary = self._tokenizer.get_vocab()
        self._opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self._line_break = np.frombuffer(self._whole(["\n"])[0], "<u4")[0]
        self._known: dict[str, bytes | None] = {}  # ids of words after a space
        self._old: dict[str, bytes | None] = {}
        self._inner: dict[str, bytes] = {}  # ids of runs inside words

    @classmethod
    @contextmanager
    def for_task(cls, definition: str) -> Iterator[ByteBpe]:
        """The worker's encoder, which keeps its words for the next task; what a task needed beside them is freed."""
        key = hash(definition)
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = cls(definition)
        try:
            yield _encoders[key]
        finally:
            pa.default_memory_pool().release_unused()
            if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
                trim(0)

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of each text, as bytes."""
        texts = list(texts)
        split = [[text] if self._names_added(text) else text.split(" ") for text in texts]
        firsts = self._whole([words.pop(0) for words in split])
        self._make_room()
        self._learn(self._not_recalled(set().union(*split).difference(self._known)))
        ids_of, out = self._known.__getitem__, []
        for text, words, first in zip(texts, split, firsts):
            try:
                out.append(first + b"".join(map(ids_of, words)))
            except TypeError:  # a word without ids of its own
                out += self._whole([text])
        return out

    def _make_room(self) -> None:
        if len(self._known) > KEPT_WORDS:
            self._old, self._known = self._known, {}
        if len(self._inner) > KEPT_RUNS:
            self._inner = {}

    def _not_recalled(self, words: set[str]) -> set[str]:
        """Move words of the old generation to the new one; returns the others."""
        recalled = words & self._old.keys()
        self._known.update(zip(recalled, map(self._old.__getitem__, recalled)))
        return words - recalled

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, words: set[str]) -> None:
        # After a space, an empty word or one that starts with white space has no ids of its own.
        loose = {word for word in words if not word or word[0].isspace()}
        self._known.update(dict.fromkeys(loose))
        runs = {word: _RUNS(word) for word in words if not word.isalpha() and _DIVISIBLE(word)}
        firsts = {first for first, *_ in runs.values()}.difference(self._known)
        whole = words.difference(loose, runs) | self._not_recalled(firsts)
        self._known.update(self._joined(list(whole), " "))
        inner = {run for _, *rest in runs.values() for run in rest}.difference(self._inner)
        signs = [run for run in inner if not run[0].isalpha()]
        self._inner.update(zip(signs, self._whole(signs)))
        self._inner.update(self._joined(list(inner.difference(signs)), "\n"))
        for word, (first, *rest) in runs.items():
            if rest:
                self._known[word] = self._known[first] + b"".join(map(self._inner.__getitem__, rest))

    def _joined(self, words: list[str], gap: str) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids after ``gap``, a space (part of the word's first id) or a line break (left out)."""
        groups = [words[low : low + JOINED_WORDS] for low in range(0, len(words), JOINED_WORDS)]
        for group, raw in zip(groups, self._whole([gap + gap.join(group) for group in groups])):
            ids = np.frombuffer(raw, "<u4")
            opens = self._opens_word[ids] if gap == " " else ids == self._line_break
            cuts = (np.flatnonzero(opens) * ID_BYTES).tolist()
            skip = 0 if gap == " " else ID_BYTES
            yield from zip(group, [raw[a + skip : b] for a, b in zip(cuts, [*cuts[1:], len(raw)])], strict=True)
