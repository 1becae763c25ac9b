"""Toxicity of texts: misspelling-tolerant term search, weighed by what stands around each term.

The lexicon is learned: word beginnings that occur far more often in texts labelled
toxic, so that a term also covers its inflected forms.
Its trie is walked together with a Levenshtein automaton for each distinct word
of the texts, so one edit in a term doesn't hide it. Where an edit often makes
another word, the hit counts apart, as one that may be chance. The words around a hit and
quotation marks then tell abuse from a text that only quotes the term, and a
logistic model turns the sums into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored

# Labelled texts that the model is fitted on, about this many of each label.
TRAINING_TEXTS = 3_000
# A term occurs in this share of toxic texts at least, and so many times as often as in others.
TERM_SHARE = 0.02
TERM_LIFT = 20
# Letters of the shortest term, and the share of its texts that a longer form must cover to take its place.
STEM_LETTERS = 4
SAME_TERM = 0.9
CONTEXT_WORDS = 4
# A word in so many texts that aren't toxic is no misspelling, unless it marks toxic texts as terms do.
USUAL_TEXTS = 3
# One edit of a shorter term, or of any term's first letter, often is another word: such a hit is only likely.
EDITED_LENGTH = 6
SURE, LIKELY = 1, 2
KEPT_WORDS = 300_000

WORD = re.compile(r"[^\W_]+")
_QUOTES = set("\"“”„«»‘’'`")


@dataclass
class Lexicon:
    """A trie of terms, searched for words that have one, also with one edit (insert, delete or replace a letter)."""

    terms: list[str]
    usual: set[str] = field(default_factory=set)  # words that only look like misspelt terms
    root: dict = field(default_factory=dict)
    _known: dict[str, int] = field(default_factory=dict)

    def __post_init__(self):
        for term in self.terms:
            node = self.root
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = term

    def find(self, word: str) -> int:
        """``SURE`` if the word begins with a term, give or take one edit after the first letter of a long one.

        ``LIKELY`` if the whole word is one edit away from any term and isn't a usual one, else 0.
        """
        if word not in self._known:
            if len(self._known) > KEPT_WORDS:
                self._known.clear()
            found = self._walk(word)
            self._known[word] = 0 if found == LIKELY and word in self.usual else found
        return self._known[word]

    def _walk(self, word: str) -> int:
        found = 0
        # States are (trie node, letters read, what an edit so far allows): the automaton's and the trie's steps together.
        states = [(self.root, 0, 0)] if word else []
        while states:
            node, at, edited = states.pop()
            if "" in node:
                if not edited or (edited == SURE and len(node[""]) >= EDITED_LENGTH):
                    return SURE
                if at == len(word):
                    found = LIKELY
            if at < len(word) and word[at] in node:
                states.append((node[word[at]], at + 1, edited))
            if not edited:
                edit = SURE if at else LIKELY
                if at < len(word):
                    states.append((node, at + 1, edit))
                for letter, child in node.items():
                    if letter:
                        states.append((child, at, edit))
                        if at < len(word) and letter != word[at]:
                            states.append((child, at + 1, edit))
        return found


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    context: dict[str, float]  # how far a word near a term points to abuse (above 0) or quotation
    weights: np.ndarray
    base_rate: float

    def score(self, text: str | None) -> float:
        if not self.lexicon.terms:
            return self.base_rate
        return float(1 / (1 + exp(-np.clip(_features(text or "", self.lexicon, self.context) @ self.weights, -30, 30))))


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of the ``documents`` with a label ``toxic`` (0 or 1), about ``TRAINING_TEXTS`` of each.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``; their other columns play no part.
    Only ids and digests of texts are joined to the labels; the texts themselves are read for the sample alone.
    Copies of a text are drawn together and count once, so a large group of them doesn't widen the sample.
    Null texts, ids and labels teach nothing. Without examples of both labels every text gets the share of toxic
    examples as its score.
    """
    texts = documents.where("text is not null").select("doc_id", F.xxhash64("text").alias("digest"))
    marks = labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("of"), F.col("toxic").cast("int").alias("toxic"))
    known = stored(texts.join(marks, F.col("doc_id") == F.col("of")).select("doc_id", "digest", "toxic"), "labelled-texts")
    sizes = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    total, toxic = sum(sizes.values()), sizes.get(1, 0)
    if not 0 < toxic < total:
        return ToxicityModel(Lexicon([]), {}, np.zeros(0), toxic / total if total else 0.0)
    drawn = F.pmod("digest", F.when(F.col("toxic") == 1, toxic).otherwise(total - toxic)) < TRAINING_TEXTS
    chosen = known.where(drawn).groupBy("digest", "toxic").agg(F.min("doc_id").alias("of"))
    # The draw bounds the sample, so it can be sent to every task.
    asked = F.broadcast(chosen.select("of", "toxic", F.col("digest").alias("asked")))
    sample = documents.select("doc_id", "text").join(asked, (F.col("doc_id") == F.col("of")) & (F.xxhash64("text") == F.col("asked")))
    sample = sample.select("text", "toxic").distinct().orderBy("text", "toxic").toPandas()
    texts, labels = sample["text"].tolist(), sample["toxic"].to_numpy()
    terms = _terms(texts, labels)
    lexicon = Lexicon(terms, _usual(texts, labels, Lexicon(terms)))
    context = _context(texts, labels, lexicon)
    return ToxicityModel(lexicon, context, _learn_weights(texts, labels, lexicon, context, toxic / total), toxic / total)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Columns ``doc_id`` and ``score`` (0 to 1) for each row, repeated ones included.

    A null text is scored as an empty one; other columns play no part.
    """
    return documents.select("doc_id", "text").mapInArrow(partial(_score, model=model), "doc_id long, score double")


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = pa.array([model.score(text.as_py()) for text in batch.column(1)], pa.float64())
        yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=["doc_id", "score"])


def _terms(texts: list[str], labels: np.ndarray) -> list[str]:
    """The shortest word beginnings that mark toxic texts, drawn out as far as nearly all their texts agree."""
    toxic, other = (
        [set(WORD.findall(text.lower())) for text, label in zip(texts, labels.tolist()) if label == wanted] for wanted in (1, 0)
    )
    found = Counter(stem for words in toxic for stem in _stems(words))
    found = {stem: n for stem, n in found.items() if n >= max(2, TERM_SHARE * len(toxic))}
    usual = Counter(stem for words in other for stem in _stems(words) if stem in found)
    lift = lambda stem: (found[stem] / len(toxic)) / ((usual[stem] + 1) / (len(other) + 1))
    longer = {stem[:-1] for stem, n in found.items() if n >= SAME_TERM * found.get(stem[:-1], n + n)}
    terms: set[str] = set()
    for stem in sorted(found, key=len):
        if stem not in longer and lift(stem) >= TERM_LIFT and not any(stem[:n] in terms for n in range(len(stem))):
            terms.add(stem)
    return sorted(terms)


def _usual(texts: list[str], labels: np.ndarray, lexicon: Lexicon) -> set[str]:
    """Words one edit away from a term that other texts use as well."""
    other, toxic = found = (Counter(), Counter())
    for text, label in zip(texts, labels.tolist()):
        found[label].update(word for word in set(WORD.findall(text.lower())) if lexicon.find(word) == LIKELY)
    odds = TERM_LIFT * labels.sum() / (len(labels) - labels.sum())
    return {word for word, n in other.items() if n >= USUAL_TEXTS and toxic[word] < odds * n}


def _stems(words: set[str]) -> set[str]:
    return {word[:n] for word in words for n in range(STEM_LETTERS, len(word) + 1)}


def _hits(text: str, lexicon: Lexicon) -> Iterator[tuple[list[str], bool, bool]]:
    """For each term in the text, the words around it, whether it stands in quotation marks, and whether it is sure."""
    lower = text.lower()
    words = WORD.findall(lower)
    if terms := {word: found for word in set(words) if (found := lexicon.find(word))}:
        for i, match in enumerate(WORD.finditer(lower)):
            if words[i] in terms:
                around = words[max(0, i - CONTEXT_WORDS) : i] + words[i + 1 : i + 1 + CONTEXT_WORDS]
                start, end = match.span()
                yield around, bool(_QUOTES & {*lower[max(0, start - 1) : start], *lower[end : end + 1]}), terms[words[i]] == SURE


def _context(texts: list[str], labels: np.ndarray, lexicon: Lexicon) -> dict[str, float]:
    """Log-odds of abuse for words near terms, drawn to zero for rare ones."""
    near = (Counter(), Counter())
    for text, label in zip(texts, labels.tolist()):
        near[label].update({word for around, _, sure in _hits(text, lexicon) if sure for word in around})
    hits = [sum(counts.values()) + 1 for counts in near]
    return {
        word: log((near[1][word] + 5) / (hits[1] + 5)) - log((near[0][word] + 5 * hits[0] / hits[1]) / (hits[0] + 5))
        for word in near[0].keys() & near[1].keys()
    } if near[0] else {}


def _features(text: str, lexicon: Lexicon, context: dict[str, float], misspelt: bool = False) -> np.ndarray:
    """Constant, then the sums over sure and over likely terms; all are likely ones if the text is taken as ``misspelt``."""
    sure, likely = [], []
    for around, quoted, exact in _hits(text, lexicon):
        (sure if exact and not misspelt else likely).append((around, quoted))
    return np.array([1.0, *_sums(sure, context), *_sums(likely, context)])


def _sums(hits: list[tuple[list[str], bool]], context: dict[str, float]) -> tuple[float, ...]:
    """Any term outside quotation marks, their number, quoted terms, and how the surroundings lean."""
    free = [around for around, quoted in hits if not quoted]
    lean = [sum(context.get(word, 0.0) for word in around) / max(1, len(around)) for around in free]
    return bool(free), log(1 + len(free)), log(1 + len(hits) - len(free)), sum(lean) / max(1, len(lean))


def _learn_weights(texts: list[str], labels: np.ndarray, lexicon: Lexicon, context: dict[str, float], base_rate: float) -> np.ndarray:
    """Weights of the constant and sure terms, then of likely terms given those.

    Labelled texts have few misspelt terms, and would only show how often likely ones are chance.
    So the second step learns from each text as it stands and as if its terms were misspelt.
    """
    plain, misspelt = (np.array([_features(text, lexicon, context, how) for text in texts]) for how in (False, True))
    n = 1 + plain.shape[1] // 2
    sure = _fit(plain[:, :n], labels, base_rate, [1e-3] + [0.1] * (n - 1))
    both = np.concatenate([plain, misspelt])
    likely = _fit(both[:, n:], np.tile(labels, 2), base_rate, [0.1] * (n - 1), both[:, :n] @ sure)
    return np.concatenate([sure, likely])


def _fit(x: np.ndarray, labels: np.ndarray, base_rate: float, penalties: list[float], known: np.ndarray | float = 0.0) -> np.ndarray:
    """Logistic regression by Newton steps with a small penalty, on texts weighted back to the real share of toxic ones.

    ``known`` is what other weights already add to each text's sum.
    """
    share = labels.mean()
    importance = np.where(labels == 1, base_rate / share, (1 - base_rate) / (1 - share))
    weights, penalty = np.zeros(x.shape[1]), np.diag(penalties)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights + known, -30, 30)))
        slope = x.T @ (importance * (labels - p)) - penalty @ weights
        curve = (x * (importance * p * (1 - p))[:, None]).T @ x + penalty
        step = np.linalg.solve(curve, slope)
        weights += step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
    return weights
