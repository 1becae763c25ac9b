"""What else is hit when an object moves or breaks: everything built on it, through any chain.

Objects are named by their upper-cased database, schema and name, since the
access log and the dependency edges spell the same object differently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEPRECATE
from ..session import stored
from .dependencies import GROUP_NAMES, REFERENCED, valid_edges
from .graph import condensed, levels, nodes, spread_least
from .scoring import wave_of_rank, wave_rank

REFERENCING = ("referencing_database", "referencing_schema", "referencing_object_name")
READ_NAMES = ("database_name", "schema_name", "model_name")


def named(columns: tuple[str, ...]) -> Column:
    """One object as a value, so that it can be a node of a graph."""
    return F.struct(*(F.upper(F.col(c)).alias(name) for c, name in zip(columns, GROUP_NAMES)))


def named_arcs(edges: DataFrame) -> DataFrame:
    """Distinct arcs ``src -> dst`` from the object depended on to the one built on it, by name."""
    return valid_edges(edges).select(named(REFERENCED).alias("src"), named(REFERENCING).alias("dst")).distinct()


def dependency_safe_waves(waved: DataFrame, edges: DataFrame) -> DataFrame:
    """Each object's own wave, and the wave by which it must have moved so that nothing moves before what it is built on.

    ``waved`` has the three names and ``migration_wave``. DEPRECATE creates no need. Waves spread from every object to
    what it is built on, also around cycles.
    """
    own = waved.groupBy(named(READ_NAMES).alias("node")).agg(F.min(wave_rank()).alias("own"))
    arcs = stored(named_arcs(edges), "named-arcs")
    rows = stored(nodes(arcs).join(own, "node", "full"), "own-waves")
    back = arcs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    needs = spread_least(back, rows.select("node", F.when(wave_of_rank(F.col("own")) != DEPRECATE, F.col("own")).alias("value")))
    return rows.join(needs, "node").select(
        "node.*", wave_of_rank(F.col("own")).alias("own_wave"), wave_of_rank(F.col("value")).alias("needed_by_wave")
    )


def blast_radius(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct queries that read each object, and distinct queries and users that read it or anything built on it.

    Queries and users are numbered, and each object holds theirs as bits in words of 64. Cycle groups become one node,
    and words are united along the arcs that are left, each of which is used once; no pairs of objects and dependents
    are built. Only words with a bit set exist, so memory follows the reads, not the range of numbers.
    """
    arcs = stored(named_arcs(edges), "named-arcs")
    reads = stored(rows.select(named(READ_NAMES).alias("node"), "query_id", "user_name").distinct(), "object-queries")
    every = nodes(arcs).union(reads.select("node")).distinct()
    # A group for each object: its cycle's smallest name, or its own.
    merged, between = condensed(arcs)
    named_groups = stored(every.join(merged, "node", "left").select("node", F.coalesce("group", "node").alias("name")), "object-groups")
    # Numbers in the order of names, which move through the shuffles in place of them.
    numbers = named_groups.select("name").distinct().orderBy("name").select("name", F.monotonically_increasing_id().alias("group"))
    numbers = stored(numbers, "numbered-groups")
    groups = stored(named_groups.join(numbers, "name").select("node", "group"), "object-group-numbers")
    ends = (numbers.select(F.col("name").alias(end), F.col("group").alias(f"{end}_group")) for end in ("src", "dst"))
    between = reduce(lambda arcs, end: arcs.join(end, end.columns[0]), ends, between)
    between = stored(between.select(F.col("src_group").alias("src"), F.col("dst_group").alias("dst")), "group-arcs")

    hit = _distinct_behind(_own_bits(reads.join(groups, "node")), between)
    counts = hit.groupBy("group").agg(
        *(F.sum(F.when(F.col("kind") == kind, F.bit_count("bits"))).alias(kind) for kind in ("query", "user"))
    )
    own = reads.groupBy("node").agg(F.count_distinct("query_id").alias("own"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return groups.join(own, "node", "left").join(counts, "group", "left").select(
        "node.*", count("own").alias("own_queries"), count("query").alias("affected_queries"), count("user").alias("affected_users")
    )


def _own_bits(reads: DataFrame) -> DataFrame:
    """Columns ``group``, ``kind``, ``word`` and ``bits``: the queries and users that read each group."""

    def numbered(column: str, kind: str) -> DataFrame:
        # Readers of the same objects get neighbouring numbers, so that a group's bits lie in few words.
        ids = reads.groupBy(F.col(column).alias("id")).agg(F.min("group").alias("first")).orderBy("first", "id")
        ids = stored(ids.select("id", F.monotonically_increasing_id().alias("number")), f"numbered-{kind}")
        known = reads.select("group", F.col(column).alias("id")).distinct().join(ids, "id")
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("number") % 64).cast("int"))
        word = F.call_function("shiftright", F.col("number"), F.lit(6))
        return known.groupBy("group", F.lit(kind).alias("kind"), word.alias("word")).agg(F.bit_or(bit).alias("bits"))

    return stored(numbered("query_id", "query").union(numbered("user_name", "user")), "own-bits")


def _distinct_behind(own: DataFrame, arcs: DataFrame) -> DataFrame:
    """``own`` united with the bits of all groups that the arcs lead to; the arcs have no cycle."""
    heights = stored(levels(arcs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))), "heights")
    top = heights.agg(F.max("level")).first()[0] or 0
    leading = arcs.join(heights, F.col("src") == F.col("node")).select("src", "dst", "level")
    placed = own.join(heights, F.col("group") == F.col("node"), "left").select(*own.columns, F.coalesce("level", F.lit(0)).alias("level"))
    done = [placed.where("level = 0").drop("level")]
    for level in range(1, top + 1):
        below = reduce(DataFrame.union, done).withColumnRenamed("group", "dst")
        below = below.join(leading.where(F.col("level") == level), "dst").select(F.col("src").alias("group"), "kind", "word", "bits")
        united = placed.where(F.col("level") == level).drop("level").union(below).groupBy("group", "kind", "word")
        done.append(stored(united.agg(F.bit_or("bits").alias("bits")), "united-bits"))
    return reduce(DataFrame.union, done)
