"""Ranked documents against a plain calculation for every pair. All texts are made up for the test."""

import random
import re
from collections import Counter
from math import floor, log

from usagelens.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(documents, items, best):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    weight = {term: floor(1000 * log((2 * n + 2) / (2 * df + 1))) for term, df in holding.items()}
    out = set()
    for item_id in {i for i, _ in items}:
        asked, found = {t for i, text in items if i == item_id for t in terms(text)}, []
        for doc_id, c in counts:
            length = 50 + 50 * c.total() * n // total if total else 0
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * length)) for t in asked if c[t])
            if score > 0 and doc_id is not None:
                found.append((-score, doc_id))
        out |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:best], 1)}
    return out


def rows(draw, n):
    words = [f"{draw.choice('abcdé')}{int(draw.paretovariate(0.4)) % 400}" for _ in range(200)]
    text = lambda size: "".join(draw.choice(words) + draw.choice([" ", ", ", "\n", "-", "_"]) for _ in range(size))
    documents = [(i, text(draw.choice([3, 30, 80]))) for i in range(n)]
    documents += [(n + i, documents[5][1].upper()) for i in range(30)] + [(9, documents[9][1])]
    documents += [(n + 40, None), (n + 41, ""), (n + 42, " .;"), (None, words[0]), (n + 43, text(30_000))]
    items = [(i, text(draw.randrange(1, 30))) for i in range(25)] + [(3, "another a1"), (50, None), (51, "?"), (52, "unheardof")]
    return documents, items


def test_best_documents_match_all_pairs(spark, monkeypatch):
    draw = random.Random(1)
    documents, items = rows(draw, 900)
    draw.shuffle(documents)
    df = spark.createDataFrame([(i, t, 1, 2) for i, t in documents], "doc_id long, text string, item_id int, score int").repartition(3)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, 100)  # several shards in each task
    try:
        for best, at_once in ((50, 2000), (3, 10)):
            monkeypatch.setattr(ranking, "QUERIES_AT_ONCE", at_once)
            got = ranking.best_documents(df, asked, best)
            assert got.columns == ["item_id", "rank", "doc_id", "score"]
            got = [tuple(r) for r in got.collect()]
            assert len(got) == len(set((i, rank) for i, rank, _, _ in got)) and set(got) == plain(documents, items, best)
    finally:
        spark.conf.set(batch, before)


def test_empty_tables(spark):
    df = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    items = df.withColumnRenamed("doc_id", "item_id")
    assert ranking.best_documents(df.limit(0), items).count() == 0
    assert ranking.best_documents(df, items.limit(0)).count() == 0
    assert ranking.best_documents(df.where("false").union(df.selectExpr("doc_id", "null")), items).count() == 0
