"""The streaming join of both logs, one arrival at a time. All rows are made up for the test."""

from datetime import datetime

from usagelens.sources import schemas
from usagelens.streaming import jobs as stream

START = datetime(2025, 12, 1, 8)


def access(query_id, user="ANN"):
    return {"query_id": query_id, "query_start_time": START, "user_name": user, "base_objects_accessed": [None], "ingested_at": START}


def ran(query_id, elapsed):
    return {"query_id": query_id, "start_time": START, "total_elapsed_time": elapsed, "execution_status": "SUCCESS", "query_type": "SELECT"}


def arrive(spark, folder, i, accesses, queries):
    for rows, name in ((accesses, "access_log"), (queries, "query_log")):
        schema = schemas.TABLES[name]
        rows = [tuple(row.get(column) for column in schema.names) for row in rows]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}/{i}")


def test_either_log_can_come_first(spark, scratch_dir):
    arrivals = [
        ([access("a"), access("b", None)], [ran("c", 3)], {"a": None, "b": None}),
        ([access("a"), access("c")], [ran("x", 9), ran("a", 1)], {"a": 1, "b": None, "c": 3}),
        ([access("d")], [ran("c", 3), ran("c", 3)], {"a": 1, "b": None, "c": 3, "d": None}),
        ([], [ran("b", 2)], {"a": 1, "b": 2, "c": 3, "d": None}),
    ]
    out = f"{scratch_dir}/out"
    for i, (accesses, queries, expected) in enumerate(arrivals):
        arrive(spark, scratch_dir, i, accesses, queries)
        stream.access_performance(spark, f"{scratch_dir}/access_log", f"{scratch_dir}/query_log", out, f"{scratch_dir}/checkpoint")
        got = stream.read_access_performance(spark, out).collect()
        assert len(got) == len(expected) and {r.query_id: r.total_elapsed_time for r in got} == expected
    assert {r.query_id: (r.user_name, r.base_objects_accessed) for r in got}["b"] == (None, [None])


def test_an_access_is_written_with_its_performance_once(spark, scratch_dir):
    copies = [([access("a")], []), ([access("a")], [ran("a", 1)]), ([access("a")], [ran("a", 1)]), ([], [ran("a", 1)])]
    out = f"{scratch_dir}/out"
    for i, batch in enumerate(copies):
        arrive(spark, scratch_dir, i, *batch)
        stream.access_performance(spark, f"{scratch_dir}/access_log", f"{scratch_dir}/query_log", out, f"{scratch_dir}/checkpoint")
    written = spark.read.parquet(out).select("batch_id", "performance.total_elapsed_time").collect()
    assert sorted(map(tuple, written)) == [(0, None), (1, 1)]
