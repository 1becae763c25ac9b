"""Near-duplicate groups against a pair-by-pair comparison. All texts are made up for the test."""

import random

import numpy as np
import pytest
import xxhash

from usagelens.llm import simhash

WORDS = "red fox runs over the old bridge while seven grey birds sing below a cold moon and rain falls".split()


def brute_print(text, n=3):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, distance=3):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= distance and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    base = [draw.choice(WORDS) for _ in range(400)]
    texts = [None, "", " \n\t ", "One", "one", "One two", "É x y", "a  b\tc\nd"]
    texts += [" ".join(base)] * 3
    for k in range(40):
        near = list(base)
        near[draw.randrange(400)] = f"w{k}"
        texts.append(" ".join(near))
    texts += [" ".join(draw.choice(WORDS) for _ in range(draw.randrange(1, 300))) for _ in range(40)]
    return list(enumerate(texts, 1))


def test_groups_match_all_pairs(spark, rows):
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, bits string, component int")
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(df).collect()}
    prints = {i: brute_print(t) for i, t in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert all(len(r.fingerprint) == 16 for r in got.values())
    group = brute_groups(prints)
    assert {i: r.component_id for i, r in got.items()} == group
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_empty_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    df = spark.createDataFrame([(None, "a b c"), (None, "q r s"), (4, "a b c"), (4, "a b c")], schema)
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicate_groups(df).collect())
    assert got == [(0, 0), (0, 4), (4, 4), (4, 4)]
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns and sorted(r.text for r in kept.collect()) == ["a b c", "q r s"]
    two = spark.createDataFrame([(1, "a b c"), (2, "a b c"), (2, "q r s")], schema)
    assert sorted(r.text for r in simhash.drop_near_duplicates(two).collect()) == ["a b c", "q r s"]


def test_split_buckets_keep_every_connection():
    draw = random.Random(9)
    centre = draw.getrandbits(64)
    bits = {centre ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(20)) for _ in range(3000)}
    bits |= {draw.getrandbits(64) for _ in range(300)}
    bits = np.array(sorted(bits), np.uint64)
    ids = np.arange(len(bits))
    assert len(bits) > simhash.COMPARED_AT_ONCE
    label = ids.copy()
    for i in ids:
        near = np.bitwise_count(bits ^ bits[i]) <= 3
        joined = np.isin(label, label[near])
        label[joined] = label[joined].min()
    root = list(range(len(bits)))

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    a, b = simhash.forest(bits, ids, 3)
    for x, y in zip(a.tolist(), b.tolist()):
        root[max(top(x), top(y))] = min(top(x), top(y))
    assert [top(i) for i in ids.tolist()] == label.tolist()
