"""Run reference SQL in DuckDB over a folder of tables and compare with a DataFrame."""

from __future__ import annotations

import collections
import datetime
import decimal

import duckdb

from usagelens.plans import jobs

TABLES = ("access_log", "query_log", "object_edges", "catalog_objects", "label_responses")


_stored: dict[str, dict] = {}


def stored_tables(spark, folder: str) -> dict:
    """Results that other queries build on; each has tests of its own."""
    if folder not in _stored:
        found = {"access_rows": jobs.object_access_rows, "downstream_metrics": jobs.downstream_metrics, "usage_metrics": jobs.usage_metrics}
        _stored[folder] = {f"stored_{name}": job(spark, folder).toArrow() for name, job in found.items()}
    return _stored[folder]


def duck_rows(sql: str, folder: str, spark) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    for name, rows in stored_tables(spark, folder).items():
        con.register(name, rows)
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same(df, sql: str, folder: str, ordered: bool = False) -> int:
    """The DataFrame and the SQL return the same columns and the same rows (as multisets)."""
    cols, expected = duck_rows(sql, folder, df.sparkSession)
    got = [tuple(r) for r in df.collect()]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    a, b = normalise(got), normalise(expected)
    only_got, only_expected = list((a - b).elements())[:5], list((b - a).elements())[:5]
    assert a == b, f"only in Spark: {only_got}; only in SQL: {only_expected}"
    if ordered:
        assert [tuple(_norm(x) for x in r) for r in got] == [tuple(_norm(x) for x in r) for r in expected]
    return len(got)
