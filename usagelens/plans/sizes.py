"""What objects weigh: their share of the queries' cost, and migration batches of limited data volume.

Objects are named by their upper-cased database, schema and name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.dependencies import GROUP_NAMES
from ..operators.graph import condensed, levels
from ..operators.impact import READ_NAMES, named, named_arcs
from ..session import stored
from ..sources.readers import distinct_by_query_id

CAPACITY_BYTES = 50_000_000_000
# Objects of one wave and depth are put in order in so many parts.
PARTS = 256


def live_bytes(catalog: DataFrame) -> DataFrame:
    """The summed bytes of live catalog objects by name (column ``node``); objects without data have no row."""
    return catalog.where("deleted_at is null and bytes > 0").groupBy(named(GROUP_NAMES).alias("node")).agg(F.sum("bytes").alias("bytes"))


def object_cost_shares(rows: DataFrame, query_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each read object's part of the run time and scanned bytes of its queries.

    A query's cost is split by the size of the objects it reads, or equally if none has a size, so all rows add up to
    the cost of all queries. Queries without a performance record don't count.
    """
    reads = rows.select("query_id", named(READ_NAMES).alias("node")).distinct()
    cost = lambda column: F.coalesce(column, F.lit(0)).alias(column)
    costs = distinct_by_query_id(query_log.select("query_id", cost("total_elapsed_time"), cost("bytes_scanned")))
    query = Window.partitionBy("query_id")
    total = F.sum("bytes").over(query)
    share = F.when(total > 0, F.coalesce("bytes", F.lit(0)) / total).otherwise(1 / F.count(F.lit(1)).over(query))
    shares = reads.join(live_bytes(catalog), "node", "left").join(costs, "query_id").withColumn("share", share)
    return shares.groupBy("node").agg(
        F.count(F.lit(1)).alias("queries"),
        F.sum(F.col("total_elapsed_time") * F.col("share")).alias("elapsed_ms"),
        F.sum(F.col("bytes_scanned") * F.col("share")).alias("scanned_bytes"),
    ).select("node.*", "queries", "elapsed_ms", "scanned_bytes")


def migration_batches(waves: DataFrame, edges: DataFrame, catalog: DataFrame, capacity_bytes: int = CAPACITY_BYTES) -> DataFrame:
    """Batches of at most ``capacity_bytes``, in which no object comes before what it is built on or after a later wave.

    ``waves`` is the result of ``dependency_safe_waves``; objects that no wave needs are left out. Objects built on
    each other in a circle move as one, and only such a unit can make a batch exceed the capacity. All units stand in
    one order, by wave and depth, and running sums of their bytes cut that order into blocks. Only the blocks' sizes
    come to the driver, which joins neighbours into batches: two for each full capacity of data, whatever the number of objects.
    """
    merged, between = condensed(stored(named_arcs(edges), "named-arcs"))
    depth = levels(between).select(F.col("node").alias("group"), "level")
    objects = waves.where("needed_by_wave is not null").select(named(GROUP_NAMES).alias("node"), "needed_by_wave")
    objects = objects.join(live_bytes(catalog), "node", "left").join(merged, "node", "left").select(
        "node", "needed_by_wave", F.coalesce("bytes", F.lit(0)).alias("bytes"), F.coalesce("group", "node").alias("group")
    )
    objects = stored(objects, "sized-objects")
    units = objects.groupBy("group").agg(F.min("needed_by_wave").alias("wave"), F.sum("bytes").alias("size")).join(depth, "group", "left")
    place = ["wave", "level", "part"]
    units = units.select(
        "group", "size", "wave", F.coalesce("level", F.lit(0)).alias("level"), F.pmod(F.xxhash64("group"), F.lit(PARTS)).alias("part")
    )
    blocks = stored(_blocks(units, place, capacity_bytes), "blocks")
    sizes = blocks.groupBy("block").agg(F.sum("size").alias("size")).orderBy("block")
    batches, load = [], capacity_bytes + 1
    for block, size in sizes.toLocalIterator():
        new = load + size > capacity_bytes
        load = size if new else load + size
        batches.append((block, (batches[-1][1] if batches else 0) + new))
    numbered = waves.sparkSession.createDataFrame(batches, "block long, batch long")
    return objects.join(blocks.select("group", "block"), "group").join(numbered, "block").select("node.*", "needed_by_wave", "bytes", "batch")


def _blocks(units: DataFrame, place: list[str], capacity: int) -> DataFrame:
    """``units`` with a rising number ``block``: one for all that lie between two multiples of the capacity, one for each that spans one."""
    earlier = Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    parts = units.groupBy(*place).agg(F.sum("size").alias("whole"))  # as many rows as waves, depths and parts
    parts = parts.select(*place, F.coalesce(F.sum("whole").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy(*place).orderBy("group").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = units.join(parts, place).withColumn("end", F.col("before") + F.sum("size").over(inside))
    cell = f"(end - size) div {capacity}"
    return placed.select("group", "size", F.expr(f"2 * ({cell}) + if(size > 0 and (end - 1) div {capacity} > {cell}, 1, 0)").alias("block"))
