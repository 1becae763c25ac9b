"""Graph jobs against brute-force Python on a made-up graph and on the stored edges."""

from collections import defaultdict

import pytest

from usagelens.operators import graph
from usagelens.sources import schemas
from usagelens.sources.readers import TelemetryTables


def edges_df(spark, arcs):
    rows = [("D", "S", f"N{a}", a, "TABLE", "D", "S", f"N{b}", b, "VIEW", "BY_ID") for a, b in arcs]
    return spark.createDataFrame(rows, schemas.OBJECT_EDGES)


def brute(arcs):
    succ, pred, nodes = defaultdict(set), defaultdict(set), set()
    for a, b in arcs:
        succ[a].add(b)
        pred[b].add(a)
        nodes |= {a, b}
    reach = {}
    for n in nodes:
        seen, stack = set(), list(succ[n])
        while stack:
            x = stack.pop()
            if x not in seen:
                seen.add(x)
                stack.extend(succ[x])
        reach[n] = seen
    on_cycle = {n for n in nodes if n in reach[n]}
    behind = {n for n in nodes if n in on_cycle or any(c in on_cycle for c in pred_closure(n, pred))}
    level = {}

    def lvl(n):
        if n in behind:
            return None
        if n not in level:
            level[n] = 0 if not pred[n] else 1 + max(lvl(p) for p in pred[n])
        return level[n]

    levels = {n: lvl(n) for n in nodes}
    cycles = {}
    for n in on_cycle:
        group = {m for m in nodes if m in reach[n] and n in reach[m]} | {n}
        cycles[n] = (min(group), len(group))
    comp = {}
    und = defaultdict(set)
    for a, b in arcs:
        und[a].add(b)
        und[b].add(a)
    for n in nodes:
        if n in comp:
            continue
        seen, stack = set(), [n]
        while stack:
            x = stack.pop()
            if x not in seen:
                seen.add(x)
                stack.extend(und[x])
        for m in seen:
            comp[m] = (min(seen), len(seen))
    direct = {n: len(succ[n]) for n in nodes if succ[n]}
    reach_counts = {n: len(reach[n] - {n}) for n in direct}
    return direct, reach_counts, levels, cycles, comp


def pred_closure(n, pred):
    seen, stack = set(), list(pred[n])
    while stack:
        x = stack.pop()
        if x not in seen:
            seen.add(x)
            stack.extend(pred[x])
    return seen


def check(spark, edges, arcs):
    direct, reach, levels, cycles, comp = brute(arcs)
    td = {r.object_id: (r.direct_count, r.reachable_count) for r in graph.transitive_downstream(edges).collect()}
    assert td == {n: (direct[n], reach[n]) for n in direct}
    assert {r.object_id: r.level for r in graph.dependency_levels(edges).collect()} == levels
    assert {r.object_id: (r.cycle_id, r.group_size) for r in graph.dependency_cycles(edges).collect()} == cycles
    got = {r.object_id: (r.component_id, r.component_size) for r in graph.dependency_components(edges).collect()}
    assert got == comp


def test_made_up_graph_with_cycles(spark):
    arcs = [(1, 2), (2, 3), (3, 4), (1, 4), (5, 6), (6, 7), (7, 5), (7, 8), (8, 9), (10, 10), (10, 11), (12, 13), (2, 3)]
    check(spark, edges_df(spark, arcs), arcs)


def test_stored_edges(spark, sf001):
    edges = TelemetryTables(spark, sf001).object_edges
    arcs = [
        (r.referenced_object_id, r.referencing_object_id)
        for r in edges.where("referenced_object_name is not null").select("referenced_object_id", "referencing_object_id").collect()
    ]
    check(spark, edges, arcs)


def test_plan_order_covers_live_catalog(spark, sf001):
    t = TelemetryTables(spark, sf001)
    out = graph.dependency_only_plan_order(t.object_edges, t.catalog_objects)
    live = t.catalog_objects.where("deleted_at is null").count()
    assert out.count() == live
    assert out.where("batch < 0").count() == 0


@pytest.mark.parametrize("arcs", [[(1, 2)], [(1, 1)], [(1, 2), (2, 1)]])
def test_tiny_graphs(spark, arcs):
    check(spark, edges_df(spark, arcs), arcs)


def test_long_chain_and_cycle(spark):
    chain = [(i, i + 1) for i in range(7)]
    cycle = [(100 + i, 100 + (i + 1) % 7) for i in range(7)]
    check(spark, edges_df(spark, chain + cycle), chain + cycle)
