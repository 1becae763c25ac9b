"""Multi-hop questions on the dependency graph, as iterative DataFrame jobs.

Each edge with a referenced name is an arc from the referenced object to the
object built on it. Every algorithm here is a loop of joins and aggregations
whose number of rounds is bounded by the graph's depth (or its component
diameter), not by its size; each round's result is checkpointed in the
cluster's checkpoint folder, which cuts lineage and survives lost executors,
and a round ends the loop when it finds nothing new.

* levels: every node counts its predecessors without a level; each round gives
  a level to the nodes that have none left, so it is 1 + the largest level
  before a node. Nodes on or behind a cycle never qualify.
* cycles: nodes without an arc in or out are trimmed off first; then the
  smallest id is propagated forwards, and the nodes with an id that can also
  reach it form its cycle group. No pairs are built.
* condensed graph: each cycle group becomes one node, which leaves no cycle.
* reachability: semi-naive transitive closure on distinct (source, target)
  pairs of the condensed graph; only pairs found in the previous round are
  extended.
* spreading: every node takes the least value of all that leads to it.
* components: see :mod:`.components`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .components import connected_components


def arcs(edges: DataFrame) -> DataFrame:
    """Distinct arcs ``src -> dst`` (referenced id to referencing id) of valid edges."""
    return (
        edges.where(F.col("referenced_object_name").isNotNull())
        .select(F.col("referenced_object_id").alias("src"), F.col("referencing_object_id").alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .distinct()
    )


def nodes(arc_df: DataFrame) -> DataFrame:
    """Every node at either end of an arc."""
    return arc_df.select(F.col("src").alias("node")).union(arc_df.select(F.col("dst").alias("node"))).distinct()


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a round's result in the checkpoint folder and cut its lineage.

    Each round reads the previous one twice (to extend it and to compare
    with it), so without a cut the plan would grow exponentially with depth.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _empty(df: DataFrame) -> bool:
    return df.isEmpty()


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def reachable_pairs(arc_df: DataFrame) -> DataFrame:
    """Distinct pairs (src, dst) with a path of one or more arcs from src to dst.

    The closure is kept as the checkpointed pairs found in each round, so
    every pair is written once; a round extends only the previous round's
    pairs and keeps those not found before.
    """
    a = arc_df.select("src", "dst")
    # Fresh column names on the extending side keep the self-join unambiguous.
    step_arcs = a.select(F.col("src").alias("_via"), F.col("dst").alias("_to"))
    parts = [_cut(a)]
    while True:
        step = (
            parts[-1].join(step_arcs, F.col("dst") == F.col("_via"))
            .select("src", F.col("_to").alias("dst"))
            .distinct()
        )
        new = _cut(step.join(_union(parts), ["src", "dst"], "left_anti"))
        if _empty(new):
            break
        parts.append(new)
    return _union(parts)


def condensed(arc_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The graph with each cycle group merged: columns ``node`` and ``group`` (its smallest id), and arcs between groups."""
    groups = _cycle_groups(_trimmed(arc_df)).select(F.col("object_id").alias("node"), "cycle_id")
    groups = _cut(nodes(arc_df).join(groups, "node", "left").select("node", F.coalesce("cycle_id", "node").alias("group")))
    ends = lambda end: groups.select(F.col("node").alias(end), F.col("group").alias(f"{end}_group"))
    merged = arc_df.join(ends("src"), "src").join(ends("dst"), "dst").where("src_group <> dst_group")
    return groups, _cut(merged.select(F.col("src_group").alias("src"), F.col("dst_group").alias("dst")).distinct())


def transitive_downstream(edges: DataFrame) -> DataFrame:
    """Per node with an outgoing arc: direct and transitive dependent counts (itself excluded)."""
    a = _cut(arcs(edges))
    groups, merged = condensed(a)
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    behind = (
        reachable_pairs(merged)
        .join(sizes.withColumnRenamed("group", "dst"), "dst")
        .groupBy(F.col("src").alias("group"))
        .agg(F.sum("size").alias("behind"))
    )
    reach = groups.join(sizes, "group").join(behind, "group", "left").select(
        F.col("node").alias("object_id"), (F.col("size") - 1 + F.coalesce("behind", F.lit(0))).cast("bigint").alias("reachable_count")
    )
    direct = a.groupBy(F.col("src").alias("object_id")).agg(F.count(F.lit(1)).cast("bigint").alias("direct_count"))
    return direct.join(reach, "object_id").select("object_id", "direct_count", "reachable_count")


def levels(arc_df: DataFrame) -> DataFrame:
    """Columns ``node`` and ``level``: 0 without a predecessor, else 1 + the largest level before it; null on or behind a cycle."""
    before = arc_df.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("open"))
    waiting = _cut(nodes(arc_df).join(before, "node", "left").select("node", F.coalesce("open", F.lit(0)).alias("open")))
    parts = []
    while True:
        ready = waiting.where("open = 0").select("node", F.lit(len(parts)).alias("level"))
        waiting = waiting.where("open > 0")
        if _empty(ready):
            return _union([*parts, waiting.select("node", F.lit(None).cast("int").alias("level"))])
        parts.append(ready)
        done = arc_df.join(ready, F.col("src") == F.col("node")).groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("done"))
        waiting = _cut(waiting.join(done, "node", "left").select("node", (F.col("open") - F.coalesce("done", F.lit(0))).alias("open")))


def dependency_levels(edges: DataFrame) -> DataFrame:
    """Per node: 0 when built on nothing, else 1 + the largest level before it; null on or behind a cycle."""
    return levels(_cut(arcs(edges))).select(F.col("node").alias("object_id"), "level")


def dependency_cycles(edges: DataFrame) -> DataFrame:
    """Nodes in a cycle group (mutually reachable, or a self-loop), with the group's smallest id and size."""
    groups = _cut(_cycle_groups(_trimmed(arcs(edges))))
    sizes = groups.groupBy("cycle_id").agg(F.count(F.lit(1)).cast("bigint").alias("group_size"))
    return groups.join(sizes, "cycle_id").select("object_id", F.col("cycle_id").cast("bigint").alias("cycle_id"), "group_size")


# Rounds of trimming; what is left of longer paths only costs rounds later.
TRIM_ROUNDS = 8


def _trimmed(arc_df: DataFrame) -> DataFrame:
    """The arcs without most that lie on no cycle: those from a node that nothing leads to, or to one that leads nowhere."""
    left = _cut(arc_df)
    count = left.count()
    for _ in range(TRIM_ROUNDS):
        inner = left.join(left.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
        left = _cut(inner.join(left.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src", "dst"))
        before, count = count, left.count()
        if count == before:
            break
    return left


def _cycle_groups(arc_df: DataFrame) -> DataFrame:
    """Each node on a cycle with the smallest id of its group of mutually reachable nodes."""
    parts = [nodes(arc_df.where("src = dst")).select(F.col("node").alias("object_id"), F.col("node").alias("cycle_id"))]
    while not _empty(arc_df):
        colours = _smallest_before(arc_df)
        inside = (
            arc_df.join(colours.select(F.col("node").alias("src"), "colour"), "src")
            .join(colours.select(F.col("node").alias("dst"), F.col("colour").alias("_other")), "dst")
            .where(F.col("colour") == F.col("_other"))
        )
        inside = _cut(inside.select("src", "dst", "colour"))
        # Back from each colour's own node, along arcs of that colour.
        found = _cut(colours.where("node = colour").select("node", "colour"))
        reached = [found]
        while not _empty(found):
            back = inside.join(found.select(F.col("node").alias("dst")), "dst").select(F.col("src").alias("node"), "colour").distinct()
            found = _cut(back.join(_union(reached).select("node"), "node", "left_anti"))
            reached.append(found)
        group = _cut(_union(reached))
        shared = group.groupBy("colour").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("colour")
        parts.append(group.join(shared, "colour").select(F.col("node").alias("object_id"), F.col("colour").alias("cycle_id")))
        done = group.select("node")
        arc_df = _cut(
            arc_df.join(done.withColumnRenamed("node", "src"), "src", "left_anti")
            .join(done.withColumnRenamed("node", "dst"), "dst", "left_anti").select("src", "dst")
        )
    return _union(parts).groupBy("object_id").agg(F.min("cycle_id").alias("cycle_id"))


def _smallest_before(arc_df: DataFrame) -> DataFrame:
    """Per node, the smallest id that reaches it, itself included."""
    found = spread_least(arc_df, nodes(arc_df).select("node", F.col("node").alias("value")))
    return found.withColumnRenamed("value", "colour")


def spread_least(arc_df: DataFrame, values: DataFrame) -> DataFrame:
    """``values`` (columns ``node``, ``value``) with each value replaced by the least of its own and all that lead to it.

    ``values`` has a row for each node of the arcs; a null value is no value.
    """
    values = _cut(values)
    changed = values.where("value is not null")
    while not _empty(changed):
        offered = arc_df.join(changed.select(F.col("node").alias("src"), "value"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.min("value").alias("offered"))
        better = F.coalesce(F.col("offered") < F.col("value"), F.col("offered").isNotNull())
        updated = _cut(values.join(offered, "node", "left").select("node", F.least("value", "offered").alias("value"), better.alias("better")))
        changed, values = updated.where("better").select("node", "value"), updated.select("node", "value")
    return values


def dependency_components(edges: DataFrame) -> DataFrame:
    """Per node: the smallest id connected to it ignoring direction, and the component size."""
    groups = connected_components(arcs(edges), "dependency-components")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("object_id"), F.col("component").alias("component_id"), "component_size"
    )


def dependency_only_plan_order(edges: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per live catalog object: its dependency level as a migration batch.

    Objects in no edge get batch 0; objects on or behind a cycle get null.
    """
    levels = dependency_levels(edges).withColumn("_in_graph", F.lit(True))
    live = catalog.where(F.col("deleted_at").isNull())
    joined = live.join(levels, "object_id", "left")
    batch = F.when(F.col("_in_graph").isNull(), F.lit(0)).otherwise(F.col("level"))
    return joined.select(
        "object_id", "database_name", "schema_name", "object_name", "object_domain",
        batch.cast("int").alias("batch"),
    )
