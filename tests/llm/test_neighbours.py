"""Neighbours against distances to all vectors. All vectors are made up for the test."""

import numpy as np

from usagelens.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, part string, score int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)


def plain(vectors, query_id, query, nearest):
    found = sorted((float(np.sqrt(((v - query) ** 2).sum())), i) for i, v in vectors if i != query_id)
    return found[:nearest]


def test_neighbours_are_found_with_their_distances(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CHUNK_ROWS", 700)
    monkeypatch.setattr(neighbours, "PART_ROWS", 400)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 16))
    points = (centres[draw.integers(0, 40, 4000)] + 0.4 * draw.normal(size=(4000, 16))).astype(np.float32)
    points[2000:3500] = points[7]  # one very common vector
    usable = [(i, points[i].astype(float)) for i in range(4000)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [None] + [1.0] * 15), (5003, [float("nan")] * 16), (5004, [float("inf")] * 16)]
    odd += [(5005, [1.0] * 3), (5006, []), (None, [1.0] * 16)]
    df = table(spark, [(i, v.tolist()) for i, v in usable] + odd).repartition(3)
    got = neighbours.nearest_neighbours(df, df.where("vec_id % 50 = 0"))
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    got = {(r.query_id, r.rank): (r.score, r.vec_id) for r in got.collect()}
    asked = range(0, 4000, 50)
    assert set(got) == {(i, rank) for i in asked for rank in range(1, 11)}
    hits = 0
    for i in asked:
        found, true = [got[i, rank] for rank in range(1, 11)], plain(usable, i, usable[i][1], 10)
        assert found == sorted(found) and all(abs(s - np.sqrt(((usable[j][1] - usable[i][1]) ** 2).sum())) < 1e-12 for s, j in found)
        hits += len({j for _, j in found} & {j for _, j in true})
    assert hits >= 0.9 * 10 * len(asked)
    assert [got[2000, rank] for rank in range(1, 11)] == [(0.0, j) for j in (7, *range(2001, 2010))]


def test_small_and_empty_tables(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (2, [0.0, 1.0]), (3, [3.0, 0.0])]
    got = neighbours.nearest_neighbours(table(spark, rows), table(spark, rows[:2] + rows[1:2])).collect()
    far = float(np.sqrt(2.0))
    assert sorted(tuple(r) for r in got) == [
        (1, 1, 2, far), (1, 2, 2, far), (1, 3, 3, 2.0), (2, 1, 1, far), (2, 2, 3, float(np.sqrt(10.0))),
    ]
    assert neighbours.nearest_neighbours(table(spark, rows), table(spark, [])).count() == 0
    assert neighbours.nearest_neighbours(table(spark, [(1, None)]), table(spark, rows)).count() == 0
