"""Repetition measures against a plain count. All texts are made up for the test."""

import random
import re
from collections import Counter

from usagelens.llm.repetition import repetition_rules


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    inside = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside), failed


def test_measures_match_plain_count(spark):
    draw = random.Random(3)
    pool = ["été", "a", "b#", "$$", "straße", " x", "long" * 30, "日本"]
    texts = [None, "", "\n\n", " ", "a", "a\n a\na\n\na \na", "x y z w v " * 9, "\r\na\r\na"]
    texts += ["".join(draw.choice(pool) + draw.choice([" ", "  ", "\n", "\t"]) for _ in range(draw.randrange(200))) for _ in range(80)]
    texts.append(" ".join(f"w{draw.randrange(10**9)}" for _ in range(300_000)))
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: r for r in repetition_rules(df).collect()}
    assert {i: tuple(r)[1:7] for i, r in got.items()} == {i: plain(t) for i, t in enumerate(texts)}
    assert not any(r.kept and r.base_failed for r in got.values())
    assert got[len(texts) - 1].kept


def test_repeated_passage_and_lines_are_rejected(spark):
    draw = random.Random(4)
    prose = lambda n: " ".join(f"{draw.choice('bcdfg')}{draw.randrange(10**6)}" for _ in range(n))
    passage, line = prose(30), prose(4)
    texts = [prose(400), f"{prose(100)} {passage} {prose(70)} {passage}", "\n".join(f"{line}\n{prose(3)}" for _ in range(40))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.kept for r in repetition_rules(df).collect()} == {0: True, 1: False, 2: False}


def test_block_without_any_text(spark):
    schema = "doc_id long, text string"
    long = " ".join(map(str, range(200_000)))
    for texts in ([None, ""], [long, ""], [long, None, "a"]):
        df = spark.createDataFrame(list(enumerate(texts)), schema).coalesce(1)
        got = {r.doc_id: (tuple(r)[1:7], r.kept) for r in repetition_rules(df).collect()}
        assert got == {i: (plain(t), t == long) for i, t in enumerate(texts)}


def test_empty_table(spark):
    assert repetition_rules(spark.createDataFrame([], "doc_id long, text string")).count() == 0
