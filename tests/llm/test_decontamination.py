"""Planted benchmark items against a comparison with every window. All texts are made up for the test."""

import random
from collections import Counter

import numpy as np

from usagelens.llm import decontamination
from usagelens.llm.decontamination import RADIUS, HammingIndex, drop_contaminated, find_benchmark_items


def prose(draw, n):
    return [f"{draw.choice('bcdfg')}{draw.choice('aeiou')}{draw.randrange(400)}" for _ in range(n)]


def split(text):
    return "".join(c if c.isalnum() or ord(c) > 127 else " " for c in text.lower()).split()


def shingles(text):
    words = split(text)
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def plain(text, item):
    if 0 < len(split(item)) < 5:
        return float(f" {' '.join(split(item))} " in f" {' '.join(split(text))} ")
    wanted, own = shingles(item), shingles(text)
    n, best = min(len(wanted), len(own)), 0.0
    for i in range(len(own) - n + 1 if n else 0):
        common = (Counter(wanted) & Counter(own[i : i + n])).total()
        best = max(best, common / (len(wanted) + n - common))
    return best


def test_planted_items_are_found_and_clean_texts_stay(spark):
    draw = random.Random(6)
    items = [(i, " ".join(prose(draw, draw.randrange(8, 70)))) for i in range(40)]
    items += [(100, None), (101, ""), (102, "too short to tell"), (0, items[0][1]), (103, "one two one two one two one two one two")]
    texts = [" ".join(prose(draw, draw.randrange(1, 300))) for _ in range(60)] + [None, "", "x"]
    texts += ["Too short, to tell!", "it is too short to tell", "too short to", "short to tell too"]
    for i in range(80):
        words = items[i % 40][1].split()
        for _ in range(i // 40 * draw.randrange(3)):
            words[draw.randrange(len(words))] = "changed"
        passage = " ".join(words)
        passage = passage.upper().replace(" ", ", ") if i % 3 == 0 else passage
        texts.append(" ".join(prose(draw, 50)) + " (" + passage + ") " + " ".join(prose(draw, draw.choice([0, 200]))))
    for i in range(120):
        words = items[i % 40][1].split()
        texts.append(" ".join(words[i // 40 % 2 : len(words) - draw.randrange(1, 8)]))
    texts.append(" ".join(prose(draw, 30_000)) + " " + items[5][1])
    df = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): round(r.similarity, 9) for r in find_benchmark_items(df, benchmark).collect()}
    expected = {}
    for d, text in enumerate(texts[:-1]):
        for i, item in items:
            if (similarity := plain(text or "", item or "")) >= 0.8:
                expected[d, i] = round(similarity, 9)
    assert got == expected | {(len(texts) - 1, 5): 1.0}
    kept = drop_contaminated(df, benchmark)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in got}


def test_item_without_its_last_word_is_found(spark):
    words = prose(random.Random(7), 40)
    df = spark.createDataFrame([(1, " ".join(words[:-1])), (2, " ".join(words[:30]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(3, " ".join(words))], "item_id long, text string")
    assert [tuple(r) for r in find_benchmark_items(df, benchmark).collect()] == [(1, 3, 35 / 36, 0, 39)]
    assert [r.doc_id for r in drop_contaminated(df, benchmark).collect()] == [2]


def test_several_passes_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 2)
    words = [" ".join(prose(random.Random(i), 12)) for i in range(5)]
    df = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")
    items = df.withColumnRenamed("doc_id", "item_id")
    items = items.union(items)
    assert sorted((r.doc_id, r.item_id) for r in find_benchmark_items(df, items).collect()) == [(i, i) for i in range(5)]
    assert drop_contaminated(df, items.where("item_id <> 3")).collect() == [(3, words[3])]
    assert find_benchmark_items(df, items.limit(0)).count() == 0
    assert find_benchmark_items(df.limit(0), items).count() == 0


def test_index_returns_all_in_reach():
    draw = np.random.default_rng(1)
    prints = draw.integers(0, 2**64 - 1, 500, dtype=np.uint64)
    index = HammingIndex(prints)
    for asked in draw.integers(0, 2**64 - 1, 200, dtype=np.uint64):
        wanted = np.flatnonzero(np.bitwise_count(prints ^ asked) <= RADIUS).tolist()
        assert list(index.find(np.array([asked]))) == [(0, at) for at in wanted]
