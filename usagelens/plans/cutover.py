"""Planning the switch: which objects belong together, and what runs where after each wave."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import WAVE_ORDER, PlanConfig
from ..functions.names import IDENTITY, NAME_PARTS
from ..operators.access import every_access_row, exclude_service_users, filter_lookback
from ..operators.dependencies import GROUP_NAMES
from ..operators.impact import READ_NAMES, named
from ..operators.scoring import wave_rank
from ..session import stored
from ..sources.readers import distinct_by_query_id

# A query with more objects has its pairs spread over several tasks, by blocks of so many.
BLOCK_OBJECTS = 200

WEEK_HOURS = 168
HOUR_MS = 3_600_000


def objects_read_together(rows: DataFrame) -> DataFrame:
    """Each pair of objects that some query reads both of, with the number of such queries and their share.

    ``share`` is that number divided by the queries that read at least one of the two. Objects are numbered in order of
    their names, so a pair is two numbers until the end. The pairs of a query are dealt by blocks of its objects.
    """
    objects = rows.groupBy(*NAME_PARTS).agg(F.count_distinct("query_id").alias("queries")).orderBy(*NAME_PARTS)
    objects = stored(objects.withColumn("number", F.monotonically_increasing_id()), "numbered-objects")
    reads = rows.select("query_id", *NAME_PARTS).distinct().join(objects, list(NAME_PARTS)).select("query_id", "number")
    reads = stored(reads, "query-objects")
    blocks = F.ceil(F.count(F.lit(1)) / BLOCK_OBJECTS).cast("int").alias("blocks")
    wide = reads.join(reads.groupBy("query_id").agg(blocks, F.count(F.lit(1)).alias("n")).where("n > 1"), "query_id")
    low = wide.select("query_id", F.pmod(F.xxhash64("number"), "blocks").cast("int").alias("block"), F.col("number").alias("low"))
    high = wide.select("query_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("number").alias("high"))
    pairs = low.join(high, ["query_id", "block"]).where("low < high")
    pairs = pairs.groupBy("low", "high").agg(F.count(F.lit(1)).alias("queries_together"))
    of = lambda end, prefix: objects.select(
        F.col("number").alias(end), *(F.col(c).alias(prefix + c) for c in NAME_PARTS), F.col("queries").alias(f"{end}_queries")
    )
    either = F.col("low_queries") + F.col("high_queries") - F.col("queries_together")
    return pairs.join(of("low", ""), "low").join(of("high", "other_"), "high").select(
        *NAME_PARTS, *("other_" + c for c in NAME_PARTS), "queries_together", (F.col("queries_together") / either).alias("share")
    )


def cutover_readiness(rows: DataFrame, waved: DataFrame) -> DataFrame:
    """After each of the three waves: queries with all, some and no objects moved, and users whose objects all have.

    The earliest and latest wave of a query's objects decide for every wave at once, so the reads are grouped once.
    """
    waves = waved.groupBy(*IDENTITY).agg(F.min(wave_rank()).alias("wave"))
    reads = rows.select("query_id", "user_name", *IDENTITY).join(waves, list(IDENTITY))
    span = F.min("wave").alias("first"), F.max("wave").alias("last")
    # A query has one user, so users follow from their queries.
    queries = reads.groupBy("query_id", "user_name").agg(*span)
    users = queries.groupBy("user_name").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    both = queries.select("first", "last", F.lit(True).alias("query")).union(users.select("first", "last", F.lit(False)))
    query, user, moving = F.col("query"), ~F.col("query"), range(len(WAVE_ORDER) - 1)
    after = lambda wave: F.struct(
        F.lit(WAVE_ORDER[wave]).alias("migration_wave"),
        F.count_if(query & (F.col("last") <= wave)).alias("moved_queries"),
        F.count_if(query & (F.col("first") <= wave) & (F.col("last") > wave)).alias("split_queries"),
        F.count_if(query & (F.col("first") > wave)).alias("unmoved_queries"),
        F.count_if(user & (F.col("last") <= wave)).alias("ready_users"),
        F.count_if(user).alias("users"),
    )
    return both.agg(F.array(*map(after, moving)).alias("waves")).select(F.explode("waves").alias("wave")).select("wave.*")


def resolved_reads(access: DataFrame, catalog: DataFrame, cfg: PlanConfig = PlanConfig()) -> DataFrame:
    """Logged elements of tables and views with the catalog object each belongs to, or null.

    An element belongs to the object with its id; if it has none, or one that the catalog lacks, to the live object
    with its full name, ignoring case (of several, the smallest id). Columns: ``query_id``, ``query_start_time``,
    ``user_name``, ``logged_name`` and ``object_id``.
    """
    windowed = exclude_service_users(filter_lookback(access, cfg), cfg)
    log = distinct_by_query_id(windowed.select("query_id", "query_start_time", "user_name", "base_objects_accessed"))
    elements = log.select("query_id", "query_start_time", "user_name", F.explode("base_objects_accessed").alias("element")).where(
        F.col("element.objectDomain").isin(*cfg.read_domains)
    )
    elements = elements.select(
        "query_id", "query_start_time", "user_name", F.col("element.objectName").alias("logged_name"), F.col("element.objectId").alias("logged_id")
    ).distinct()
    known = catalog.select(F.col("object_id").alias("known_id"))
    name = F.upper(F.concat_ws(".", "database_name", "schema_name", "object_name"))
    live = catalog.where("deleted_at is null").groupBy(name.alias("live_name")).agg(F.min("object_id").alias("live_id"))
    by_id = elements.join(known, F.col("logged_id") == F.col("known_id"), "left")
    unmatched = F.when(F.col("known_id").isNull(), F.upper("logged_name"))
    return by_id.join(live, unmatched == F.col("live_name"), "left").select(
        "query_id", "query_start_time", "user_name", "logged_name", F.coalesce("known_id", "live_id").alias("object_id")
    )


def catalog_usage(resolved: DataFrame, catalog: DataFrame) -> DataFrame:
    """Queries, users, last use and logged spellings of each catalog object that was read."""
    per_user = resolved.where("object_id is not null").groupBy("object_id", "user_name").agg(
        F.count_distinct("query_id").alias("queries"), F.max("query_start_time").alias("last"), F.collect_set("logged_name").alias("names")
    )
    usage = per_user.groupBy("object_id").agg(
        F.sum("queries").alias("queries"), F.count(F.lit(1)).alias("users"), F.max("last").alias("last_used_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("logged_names"),
    )
    return usage.join(catalog.select("object_id", "database_name", "schema_name", "object_name"), "object_id").select(
        "object_id", "database_name", "schema_name", "object_name", "queries", "users", "last_used_at", "logged_names"
    )


def unresolved_names(resolved: DataFrame) -> DataFrame:
    """Logged names that no catalog object has, with their distinct queries."""
    return resolved.where("object_id is null").groupBy("logged_name").agg(F.count_distinct("query_id").alias("queries"))


def cutover_windows(rows: DataFrame, query_log: DataFrame, waves: DataFrame, window_hours: int = 4) -> DataFrame:
    """The weekly hours in which moving a database's objects of one wave disturbs the fewest queries.

    ``waves`` is the result of ``dependency_safe_waves``. A window begins at ``start_hour`` (0 is Monday 00:00 UTC) and
    is disturbed by each query that runs in any of its hours. The windows that a query disturbs follow one another, so
    queries are first counted by the first such window and their number.
    """
    moving = waves.where("needed_by_wave is not null").select(named(GROUP_NAMES).alias("node"), F.col("needed_by_wave").alias("migration_wave"))
    reads = rows.select("query_id", "query_start_time", named(READ_NAMES).alias("node")).join(moving, "node")
    reads = reads.select("query_id", "query_start_time", "migration_wave", "node.database_name").distinct()
    lasted = distinct_by_query_id(query_log.select("query_id", "total_elapsed_time"))
    later_hours = F.expr(
        "(minute(query_start_time) * 60000 + extract(second from query_start_time) * 1000"
        f" + greatest(coalesce(total_elapsed_time, 0), 0)) div {HOUR_MS}"
    )
    hour = F.weekday("query_start_time") * 24 + F.hour("query_start_time")
    group = ["migration_wave", "database_name"]
    spans = reads.join(lasted, "query_id", "left").select(
        *group, F.pmod(hour - window_hours + 1, F.lit(WEEK_HOURS)).alias("first"),
        F.least(later_hours + window_hours, F.lit(WEEK_HOURS)).alias("windows"),
    )
    spans = spans.groupBy(*group, "first", "windows").agg(F.count(F.lit(1)).alias("n"))
    starts = spans.withColumn("start_hour", F.expr(f"explode(sequence(0L, {WEEK_HOURS - 1}L))"))
    hit = F.pmod(F.col("start_hour") - F.col("first"), F.lit(WEEK_HOURS)) < F.col("windows")
    counts = starts.groupBy(*group, "start_hour").agg(F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("disturbed"), F.sum("n").alias("queries"))
    best = counts.groupBy(*group).agg(F.min(F.struct("disturbed", "start_hour")).alias("best"), F.max("queries").alias("queries"))
    return best.select(*group, "best.start_hour", F.col("best.disturbed").alias("disturbed_queries"), "queries")


def role_grants(access: DataFrame, query_log: DataFrame, cfg: PlanConfig = PlanConfig()) -> DataFrame:
    """Which roles read which objects, with their queries, users and last use, as the grants to set up.

    Service logins count too, since jobs need access. Queries that didn't succeed give no grant; reads of queries
    without a log record stay, with a null role.
    """
    reads = every_access_row(access, cfg).distinct()
    ran = distinct_by_query_id(query_log.select("query_id", "role_name", "execution_status"))
    granted = reads.join(ran, "query_id", "left").where("execution_status is null or execution_status = 'SUCCESS'")
    per_user = granted.groupBy("role_name", *IDENTITY, "user_name").agg(F.count(F.lit(1)).alias("queries"), F.max("query_start_time").alias("last"))
    return per_user.groupBy("role_name", *IDENTITY).agg(
        F.sum("queries").alias("queries"), F.count("user_name").alias("users"), F.max("last").alias("last_used_at")
    )
