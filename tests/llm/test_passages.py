"""Removed words against a plain search over all windows. All texts are made up for the test."""

import random
import re

import pytest

from usagelens.llm.passages import SuffixAutomaton, remove_repeated_passages, repeated_passages


def plain(rows, n=50):
    first, split = {}, [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    for doc, words in split:
        for i in range(len(words) - n + 1):
            key = tuple(words[i : i + n])
            first[key] = min(doc, first.get(key, doc))
    out = []
    for doc, words in split:
        gone = {j for i in range(len(words) - n + 1) if first[tuple(words[i : i + n])] < doc for j in range(i, i + n)}
        out.append((doc, " ".join(w for j, w in enumerate(words) if j not in gone), len(words), len(gone)))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    prose = lambda n: [f"w{draw.randrange(5000)}é" for _ in range(n)]
    passages = [prose(draw.choice([49, 50, 51, 70, 200, 900])) for _ in range(12)]
    rows = [None, "", " \n ", "a " * 49, "a " * 50, "a " * 51, "b a " * 60, "a b " * 200, " ".join(prose(50))]
    base = prose(400)
    for _ in range(60):
        near = list(base)
        for _ in range(draw.randrange(4)):
            near[draw.randrange(400)] = f"e{draw.randrange(20)}"
        rows.append("\n".join(near[draw.randrange(50) :]))
    for _ in range(150):
        parts = []
        for _ in range(draw.randrange(1, 5)):
            passage = draw.choice(passages)
            parts += prose(draw.randrange(60)) + passage[: draw.choice([len(passage), draw.randrange(len(passage))])]
        rows.append("  ".join(parts))
    rows += [rows[-1], rows[-1], " ".join(prose(40_000) + passages[0] + passages[1])]
    ids = list(range(0, 3 * len(rows), 3))
    draw.shuffle(ids)
    return list(zip(ids, rows))


def test_removed_words_match_plain_search(spark, rows):
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, content string, start int").repartition(7)
    assert sorted(map(tuple, repeated_passages(df).collect())) == plain(rows)
    left = remove_repeated_passages(df)
    assert left.columns == df.columns
    given = dict(rows)
    expected = {i: text if n else given[i] for i, text, _, n in plain(rows)}
    assert {r.doc_id: r.text for r in left.collect()} == expected


def test_odd_ids(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(None, text), (5, text), (5, text), (5, "other " + text), (7, text), (7, "short")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in repeated_passages(df).collect())
    assert got == [(0, 80, 0), (5, 80, 0), (5, 80, 0), (5, 81, 0), (7, 1, 0), (7, 80, 80)]
    assert repeated_passages(df.limit(0)).count() == 0


def test_automaton_knows_the_first_document():
    draw = random.Random(3)
    for _ in range(300):
        texts = [[draw.randrange(3) for _ in range(draw.randrange(1, 25))] for _ in range(5)]
        automaton, n = SuffixAutomaton(), draw.randrange(1, 6)
        for doc, words in enumerate(texts):
            for asked in (doc, doc // 2):
                earlier = [tuple(t[i : i + n]) for t in texts[: min(asked, doc)] for i in range(len(t) - n + 1)]
                expected = [i for i in range(len(words) - n + 1) if tuple(words[i : i + n]) in earlier]
                assert automaton.seen_before(words, asked, n) == expected
            automaton.add(words, doc)
