"""Batches, cost shares, cutover hours, grants and called functions against plain Python. Small texts and rows are made up for the test."""

import re
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from plain_usage import reads
from usagelens.config import PlanConfig
from usagelens.operators.impact import dependency_safe_waves
from usagelens.plans import cutover, jobs, sizes, templates
from usagelens.sources import schemas
from usagelens.sources.readers import TelemetryTables

CFG = PlanConfig()


def up(*parts):
    return tuple(None if part is None else part.upper() for part in parts)


class Tables:
    def __init__(self, spark, folder):
        t = TelemetryTables(spark, folder)
        self.folder, self.access = folder, t.access_log.collect()
        self.rows = [(query, start, user, up(*identity[:3])) for query, start, user, identity in reads(self.access, CFG)]
        self.queries = {q.query_id: q for q in t.query_log.collect()}
        self.edges = t.object_edges.collect()
        self.bytes = defaultdict(int)
        for c in t.catalog_objects.collect():
            if c.deleted_at is None:
                self.bytes[up(c.database_name, c.schema_name, c.object_name)] += max(c.bytes or 0, 0)
        self.waves = {tuple(r)[:3]: r.needed_by_wave for r in jobs.dependency_safe_waves(spark, folder).collect() if r.needed_by_wave}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    return Tables(spark, f"{data_root}/{request.param}")


def test_object_cost_shares(spark, tables):
    objects, expected = defaultdict(set), defaultdict(lambda: [0, 0.0, 0.0])
    for query, _, _, name in tables.rows:
        objects[query].add(name)
    for query in objects.keys() & tables.queries.keys():
        total = sum(tables.bytes.get(name, 0) for name in objects[query])
        for name in objects[query]:
            share = tables.bytes.get(name, 0) / total if total else 1 / len(objects[query])
            ran, row = tables.queries[query], expected[name]
            row[0] += 1
            row[1] += share * (ran.total_elapsed_time or 0)
            row[2] += share * (ran.bytes_scanned or 0)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.object_cost_shares(spark, tables.folder).collect()}
    assert got.keys() == expected.keys()
    assert all(got[name] == pytest.approx(tuple(expected[name])) for name in got)


def check_batches(rows, edges, capacity):
    """``rows`` maps each object to its wave, bytes and batch."""
    load, members = defaultdict(int), defaultdict(set)
    for name, (_, size, batch) in rows.items():
        load[batch] += size
        members[batch].add(name)
    assert sorted(load) == list(range(1, len(load) + 1))
    assert all(load[b] + load[b + 1] > capacity for b in range(1, len(load)))
    last = defaultdict(int)
    for wave, _, batch in rows.values():
        last[wave] = max(last[wave], batch)
    assert all(batch >= last[earlier] for wave, _, batch in rows.values() for earlier in last if earlier < wave)
    after = defaultdict(set)
    for low, high in edges:
        after[low].add(high)
        if low in rows and high in rows:
            assert rows[low][2] <= rows[high][2]

    def reach(node):
        seen, stack = set(), [node]
        while stack:
            new = after[stack.pop()] - seen
            seen |= new
            stack += new
        return seen

    for batch in (b for b in load if load[b] > capacity):
        assert len(members[batch]) == 1 or all(members[batch] <= reach(name) for name in members[batch])


def test_migration_batches(spark, tables):
    rows = jobs.migration_batches(spark, tables.folder).collect()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in rows}
    assert len(rows) == len(got) and {name: row[:2] for name, row in got.items()} == {
        name: (wave, tables.bytes.get(name, 0)) for name, wave in tables.waves.items()
    }
    edges = {
        (up(e.referenced_database, e.referenced_schema, e.referenced_object_name), up(e.referencing_database, e.referencing_schema, e.referencing_object_name))
        for e in tables.edges if e.referenced_object_name is not None
    }
    check_batches(got, edges, sizes.CAPACITY_BYTES)


@pytest.mark.parametrize("capacity", [1, 10])
def test_batches_of_circles_and_large_objects(spark, capacity):
    arcs = [("A", "B"), ("B", "C"), ("C", "A"), ("C", "D"), ("D", "E"), ("X", "A")]
    edges = spark.createDataFrame([("D", "S", a, 1, "TABLE", "D", "S", b, 2, "VIEW", "BY_ID") for a, b in arcs], schemas.OBJECT_EDGES)
    waved = spark.createDataFrame(
        [("D", "S", "E", "Wave 1"), *(("D", "S", f"T{i}", f"Wave {1 + i % 3}") for i in range(9))],
        "database_name string, schema_name string, model_name string, migration_wave string",
    )
    weights = {"A": 5, "B": 6, "D": 0, "X": 3, "T0": 10, "T1": 4, "T2": 0, "T3": 25, "T4": 6, "T5": 1, "T6": 0}
    catalog = spark.createDataFrame(
        [("d", "s", name, size, None) for name, size in weights.items()],
        "database_name string, schema_name string, object_name string, bytes long, deleted_at timestamp_ntz",
    )
    waves = dependency_safe_waves(waved, edges)
    rows = {r.object_name: tuple(r)[3:] for r in sizes.migration_batches(waves, edges, catalog, capacity).collect()}
    assert rows.keys() == {*"ABCDEX", *(f"T{i}" for i in range(9))} and len({rows[name][2] for name in "ABC"}) == 1
    check_batches(rows, arcs, capacity)
    assert sizes.migration_batches(waves.limit(0), edges, catalog, capacity).count() == 0


def test_cutover_windows(spark, tables):
    hours, monday = defaultdict(dict), datetime(1970, 1, 5)
    for query, start, _, name in tables.rows:
        if name in tables.waves:
            ran = tables.queries.get(query)
            end = start + timedelta(milliseconds=max(0, (ran and ran.total_elapsed_time) or 0))
            first, last = ((at - monday) // timedelta(hours=1) for at in (start, end))
            hours[tables.waves[name], name[0]][query] = {h % 168 for h in range(first, min(last, first + 167) + 1)}
    expected = set()
    for group, of in hours.items():
        disturbed = [sum(not busy.isdisjoint((s + i) % 168 for i in range(4)) for busy in of.values()) for s in range(168)]
        expected.add((*group, disturbed.index(min(disturbed)), min(disturbed), len(of)))
    got = [tuple(r) for r in jobs.cutover_windows(spark, tables.folder).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_long_queries_disturb_every_window(spark):
    columns = "query_id string, query_start_time timestamp_ntz, database_name string, schema_name string, model_name string"
    start = datetime(2025, 12, 7, 23, 59, 59, 999000)  # a Sunday
    rows = spark.createDataFrame([("long", start, "d", "S", "T"), ("short", start, "D", "s", "T"), ("short", start, "D", "S", "T")], columns)
    log = spark.createDataFrame([("long", 10**9), ("short", 1), ("short", 1)], "query_id string, total_elapsed_time long")
    waves = spark.createDataFrame([("D", "S", "T", "Wave 1")], "database_name string, schema_name string, object_name string, needed_by_wave string")
    # The short one runs into Monday's first hour.
    assert [tuple(r) for r in cutover.cutover_windows(rows, log, waves, 4).collect()] == [("Wave 1", "D", 1, 1, 2)]


def test_role_grants(spark, tables):
    found = defaultdict(lambda: (set(), set(), set()))
    for row in {r.query_id: r for r in tables.access}.values():
        ran = tables.queries.get(row.query_id)
        if (ran and ran.execution_status != "SUCCESS") or not CFG.as_of - timedelta(days=CFG.days) <= row.query_start_time <= CFG.as_of:
            continue
        for element in row.base_objects_accessed or []:
            names = (element.objectName or "").split(".") + ["", ""]
            if element.objectDomain in CFG.read_domains and names[2]:
                queries, users, times = found[ran and ran.role_name, *names[:3], element.objectDomain]
                queries.add(row.query_id)
                users.add(row.user_name)
                times.add(row.query_start_time)
    expected = {(*key, len(queries), len(users - {None}), max(times)) for key, (queries, users, times) in found.items()}
    got = [tuple(r) for r in jobs.role_grants(spark, tables.folder).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def plain_calls(text):
    """Read character by character: comments become spaces, and quoted text a sign that no name has."""
    out, i = "", 0
    while i < len(text):
        if text[i] in "'\"":
            quote, i = text[i], i + 1
            while i < len(text) and (text[i] != quote or text[i : i + 2] == quote * 2):
                i += 2 if text[i] == quote else 1
            out, i = out + "'", i + 1
        elif text[i : i + 2] in ("--", "/*"):
            end = text.find("\n" if text[i] == "-" else "*/", i + 2)
            out, i = out + " ", len(text) if end < 0 else end + (0 if text[i] == "-" else 2)
        else:
            out, i = out + text[i], i + 1
    calls = re.findall(r"(?<![\w$.])([^\W\d][\w$]*(?:\.[^\W\d][\w$]*)*)[ \t\r\n]*\(", out)
    return {name.upper() for name in calls} - set(templates.NO_FUNCTIONS)


def test_called_functions(spark):
    texts = {
        "select count(*), Sum (x), 'max(y)', \"min(\"(1) from t where a in (1)": {"COUNT", "SUM"},
        "select my.schema.f1$(2), a..g(1), 1h(2), .k(1), x.1(2)": {"MY.SCHEMA.F1$"},
        "select lower -- no(\n /* not( */ (x), /* open( ": {"LOWER"},
        "select 'it''s f(' || trim\t\n(y) || 'open g(": {"TRIM"},
        "übung(1) coalesce(nvl(a, b), COALESCE(1))": {"ÜBUNG", "COALESCE", "NVL"},
        "": set(),
        "f" + " " * 20_000 + "(" + "'a''b' " * 5_000 + "/* * */" * 3_000 + "g(": {"F", "G"},
    }
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select("text", templates.called_functions(F.col("text")).alias("calls"))
    for text, calls in rows.collect():
        assert len(calls) == len(set(calls)) and set(calls) == texts[text] == plain_calls(text)


def test_sql_functions_used(spark, tables):
    found = defaultdict(lambda: (set(), set(), set()))
    for q in tables.queries.values():
        wanted = q.query_type == "SELECT" and q.execution_status == "SUCCESS" and q.query_text is not None
        if wanted and CFG.as_of - timedelta(days=CFG.days) <= q.start_time <= CFG.as_of:
            for name in plain_calls(q.query_text):
                for values, value in zip(found[name], (q.query_id, q.user_name, q.start_time)):
                    values.add(value)
    expected = {(name, len(queries), len(users - {None}), max(times)) for name, (queries, users, times) in found.items()}
    assert {tuple(r) for r in jobs.sql_functions_used(spark, tables.folder).collect()} == expected and expected
