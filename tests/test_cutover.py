"""Impact and cutover jobs against plain Python, on the stored tables and on small ones with cycles and repeats."""

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from plain_usage import reads
from usagelens.config import WAVE_ORDER, PlanConfig
from usagelens.operators import impact
from usagelens.operators.access import object_access_rows
from usagelens.plans import cutover, jobs
from usagelens.sources import schemas
from usagelens.sources.readers import TelemetryTables

CFG = PlanConfig()
NAMES = ("database_name", "schema_name", "model_name")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    t = TelemetryTables(spark, folder)
    access = t.access_log.collect()
    waves = defaultdict(lambda: len(WAVE_ORDER))
    for r in jobs.migration_waves(spark, folder).collect():
        waves[tuple(r)[:4]] = min(waves[tuple(r)[:4]], WAVE_ORDER.index(r.migration_wave))
    return folder, access, list(reads(access, CFG)), t.object_edges.collect(), waves


def up(*parts):
    return tuple(None if part is None else part.upper() for part in parts)


def built_on(edges):
    """Every object at an edge with all that is built on it, itself included."""
    after, found = defaultdict(set), {}
    for e in edges:
        if e.referenced_object_name is not None:
            low = up(e.referenced_database, e.referenced_schema, e.referenced_object_name)
            high = up(e.referencing_database, e.referencing_schema, e.referencing_object_name)
            after[low].add(high)
            after[high]
    for node in list(after):
        seen, stack = {node}, [node]
        while stack:
            new = after[stack.pop()] - seen
            seen |= new
            stack += new
        found[node] = seen
    return found


def plain_blast(rows, edges):
    queries, users = defaultdict(set), defaultdict(set)
    for query_id, _, user, identity in rows:
        queries[up(*identity[:3])].add(query_id)
        users[up(*identity[:3])].add(user)
    behind = built_on(edges)
    union = lambda sets, node: len(set().union(*(sets.get(n, ()) for n in behind.get(node, {node}))))
    return {(*n, len(queries.get(n, ())), union(queries, n), union(users, n)) for n in queries.keys() | behind.keys()}


def test_blast_radius(spark, tables):
    folder, _, rows, edges, _ = tables
    got = [tuple(r) for r in jobs.blast_radius(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_blast(rows, edges)


def test_dependency_safe_waves(spark, tables):
    folder, _, _, edges, waves = tables
    own, behind = defaultdict(lambda: 9), built_on(edges)
    for identity, wave in waves.items():
        own[up(*identity[:3])] = min(own[up(*identity[:3])], wave)
    name = lambda rank, most: WAVE_ORDER[rank] if rank <= most else None
    expected = {
        (*n, name(own.get(n, 9), 3), name(min(own.get(m, 9) for m in behind.get(n, {n})), 2)) for n in own.keys() | behind.keys()
    }
    got = [tuple(r) for r in jobs.dependency_safe_waves(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_blast_radius_keeps_few_bytes_for_few_readers(spark):
    """150 queries of one object take three words or four, not room for every query there is."""
    reads = spark.range(150).select(F.lit(7).alias("group"), F.col("id").cast("string").alias("query_id"), F.lit("u").alias("user_name"))
    own = impact._own_bits(reads.coalesce(1)).where("kind = 'query'")
    assert dict(own.dtypes)["bits"] == "bigint"
    assert own.agg(F.sum(F.bit_count("bits"))).first()[0] == 150


def test_cycles_and_repeated_edges(spark):
    arcs = [("A", "B"), ("b", "C"), ("C", "A"), ("C", "D"), ("A", "B"), ("E", "E"), ("D", "F"), ("X", "A")]
    edges = spark.createDataFrame([("D", "S", a, 1, "TABLE", "D", "S", b, 2, "VIEW", "BY_ID") for a, b in arcs], schemas.OBJECT_EDGES)
    when = datetime(2025, 12, 1)
    rows = [("q1", when, "u", "d", "S", "f", "Table"), ("q2", when, "v", "D", "S", "B", "View"), ("q2", when, "v", "D", "S", "F", "View")]
    rows += [("q3", when, "u", "D", "S", "E", "View"), ("q3", when, "u", "D", "S", "ALONE", "Table")]
    columns = "query_id string, query_start_time timestamp_ntz, user_name string, database_name string, schema_name string, model_name string, object_type string"
    df = spark.createDataFrame(rows, columns)
    got = {r.object_name: tuple(r)[3:] for r in impact.blast_radius(df, edges).collect()}
    assert got == {
        "A": (0, 2, 2), "B": (1, 2, 2), "C": (0, 2, 2), "X": (0, 2, 2), "D": (0, 2, 2), "F": (2, 2, 2), "E": (1, 1, 1), "ALONE": (1, 1, 1),
    }
    assert impact.blast_radius(df.limit(0), edges.limit(0)).count() == 0
    waved = spark.createDataFrame([("D", "S", "F", "Wave 2"), ("d", "S", "B", "Wave 3"), ("D", "S", "E", "DEPRECATE")], [*NAMES, "migration_wave"])
    needed = {r.object_name: r.needed_by_wave for r in impact.dependency_safe_waves(waved, edges).collect()}
    assert needed == dict.fromkeys("ABCDFX", "Wave 2") | {"E": None}


def plain_pairs(rows):
    by_query, by_object, together = defaultdict(set), defaultdict(set), defaultdict(int)
    for query_id, _, _, identity in rows:
        by_query[query_id].add(identity[:3])
        by_object[identity[:3]].add(query_id)
    for objects in by_query.values():
        for pair in combinations(sorted(objects), 2):
            together[pair] += 1
    return {(*a, *b, n, n / len(by_object[a] | by_object[b])) for (a, b), n in together.items()}


@pytest.mark.parametrize("block", [cutover.BLOCK_OBJECTS, 3])
def test_objects_read_together(spark, tables, monkeypatch, block):
    monkeypatch.setattr(cutover, "BLOCK_OBJECTS", block)
    got = [tuple(r) for r in jobs.objects_read_together(spark, tables[0]).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_pairs(tables[2])


def test_cutover_readiness(spark, tables):
    folder, _, rows, _, waves = tables
    queries, users = defaultdict(set), defaultdict(set)
    for query_id, _, user, identity in rows:
        queries[query_id].add(waves[identity])
        users[user].add(waves[identity])
    expected = []
    for i, wave in enumerate(WAVE_ORDER[:3]):
        moved, unmoved = sum(max(w) <= i for w in queries.values()), sum(min(w) > i for w in queries.values())
        expected.append((wave, moved, len(queries) - moved - unmoved, unmoved, sum(max(w) <= i for w in users.values()), len(users)))
    assert sorted(tuple(r) for r in jobs.cutover_readiness(spark, folder).collect()) == expected


def test_no_reads(spark, sf001):
    rows = object_access_rows(TelemetryTables(spark, sf001).access_log.limit(0))
    waved = spark.createDataFrame([], "database_name string, schema_name string, model_name string, object_type string, migration_wave string")
    assert [tuple(r) for r in cutover.cutover_readiness(rows, waved).collect()] == [(wave, 0, 0, 0, 0, 0) for wave in WAVE_ORDER[:3]]
    assert cutover.objects_read_together(rows).count() == 0


def test_catalog_usage(spark, tables):
    folder, access, _, _, _ = tables
    catalog = TelemetryTables(spark, folder).catalog_objects.collect()
    ids, live = {c.object_id: c for c in catalog}, {}
    for c in catalog:
        if c.deleted_at is None:
            name = f"{c.database_name}.{c.schema_name}.{c.object_name}".upper()
            live[name] = min(c.object_id, live.get(name, c.object_id))
    human = lambda u: u is not None and u != "SYSTEM" and not (len(u) >= 8 and u.endswith("SERVICE")) and not (len(u) >= 4 and u.startswith("SYS"))
    found, unresolved = defaultdict(list), defaultdict(set)
    for row in {r.query_id: r for r in access}.values():
        if human(row.user_name) and CFG.as_of - timedelta(days=CFG.days) <= row.query_start_time <= CFG.as_of:
            for e in row.base_objects_accessed or []:
                if e.objectDomain in CFG.read_domains:
                    of = e.objectId if e.objectId in ids else live.get((e.objectName or "").upper())
                    found[of].append((row.query_id, row.user_name, row.query_start_time, e.objectName))
                    if of is None:
                        unresolved[e.objectName].add(row.query_id)
    found.pop(None, None)
    expected = {}
    for of, rows in found.items():
        c, (queries, users, times, names) = ids[of], map(set, zip(*rows))
        expected[of] = (of, c.database_name, c.schema_name, c.object_name, len(queries), len(users), max(times), sorted(names - {None}))
    assert {r.object_id: tuple(r) for r in jobs.catalog_usage(spark, folder).collect()} == expected
    t = TelemetryTables(spark, folder)
    side = cutover.unresolved_names(cutover.resolved_reads(t.access_log, t.catalog_objects)).collect()
    assert {r.logged_name: r.queries for r in side} == {name: len(queries) for name, queries in unresolved.items()}
