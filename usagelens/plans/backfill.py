"""Usage snapshots at many past dates in one pass over the logs.

Rebuilding each weekly snapshot separately would scan the logs once per
week. Instead the access rows of the whole span are joined to the query log
once and reduced to partial aggregates per object, user and stretch of time. The
window boundaries of all snapshots cut time into these stretches, so every window
is a run of whole ones. A query starts at one instant, so it falls in exactly one
stretch and distinct query counts add up, as do failures and rows. Users are counted
where they first appear in a window: each partial knows the stretch in which its user
read the object before, and is that user's first in a window that this one precedes.
So users are dropped before the partials are repeated for each window that holds
them, which then happens within the tasks that hold an object.

Windows include both ends. Days start at the snapshots' time of day, and the instant
at which a day starts is kept apart from the rest of the day.
"""

from __future__ import annotations

from bisect import bisect_right
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import PlanConfig
from ..functions.exact import round_ratio
from ..functions.names import IDENTITY
from ..operators.access import object_access_rows
from ..operators.dependencies import downstream_metrics
from ..operators.metrics import criticality_score, join_dependencies
from ..operators.scoring import migration_wave, wave_of_rank, wave_rank
from ..operators.usage import is_failure, join_query_stats, per_query

SNAPSHOT_COLUMNS = (
    "as_of",
    "database_name",
    "schema_name",
    "model_name",
    "object_type",
    "total_queries_90d",
    "distinct_users_90d",
    "days_since_last_use",
    "downstream_object_count",
    "criticality_score",
    "migration_wave",
)


def mondays(first: date, last: date) -> list[date]:
    """Every Monday from ``first`` to ``last``, both included."""
    start = first + timedelta(days=(7 - first.weekday()) % 7)
    out = []
    while start <= last:
        out.append(start)
        start += timedelta(days=7)
    return out


EPOCH = date(1970, 1, 1)


def _place(ts: Column, day_start: time) -> Column:
    """Twice the number of the day, plus one after the instant at which the day starts."""
    shifted = ts - F.make_dt_interval(F.lit(0), F.lit(day_start.hour), F.lit(day_start.minute), F.lit(day_start.second))
    day = F.to_date(shifted)
    return F.datediff(day, F.lit(EPOCH)) * 2 + (shifted > day.cast("timestamp_ntz")).cast("int")


def usage_snapshots(
    access: DataFrame,
    query_log: DataFrame,
    edges: DataFrame,
    as_ofs: list[datetime],
    cfg: PlanConfig = PlanConfig(),
) -> DataFrame:
    """Usage metrics and waves at each ``as_of`` (all at one time of day), with an ``as_of`` column."""
    if not as_ofs:
        raise ValueError("no snapshot dates")
    day_start = as_ofs[0].time()
    if any(a.time() != day_start for a in as_ofs):
        raise ValueError("snapshot dates must share one time of day")
    latest, earliest = max(as_ofs), min(as_ofs)
    span = cfg.with_(as_of=latest, days=cfg.days + (latest - earliest).days)
    joined = join_query_stats(object_access_rows(access, span), query_log)

    # The first and last place of each window, and the places at which a stretch begins.
    ends = {as_of: 2 * (as_of.date() - EPOCH).days for as_of in sorted(set(as_ofs))}
    windows = {as_of: (end - 2 * cfg.days, end) for as_of, end in ends.items()}
    cuts = sorted({cut for first, last in windows.values() for cut in (first, last + 1)})
    stretches = F.array(*(F.lit(bisect_right(cuts, place)) for place in range(cuts[0], cuts[-1])))
    holds = [
        (stretch, as_of, bisect_right(cuts, first))
        for as_of, (first, last) in windows.items()
        for stretch in range(bisect_right(cuts, first), bisect_right(cuts, last) + 1)
    ]
    calendar = access.sparkSession.createDataFrame(holds, "stretch int, as_of timestamp_ntz, first int")

    n = F.col("_n")
    sums = ("_queries", "_failures", "_rows")
    partials = (
        per_query(joined)
        .withColumn("stretch", F.get(stretches, _place(F.col("query_start_time"), day_start) - cuts[0]))
        .groupBy(*IDENTITY, "user_name", "stretch")
        .agg(
            F.count(F.lit(1)).alias("_queries"),
            F.max("query_start_time").alias("_last"),
            F.sum(F.when(is_failure(), n).otherwise(F.lit(0))).alias("_failures"),
            F.sum(n).alias("_rows"),
        )
    )
    earlier = F.lag("stretch", 1, 0).over(Window.partitionBy(*IDENTITY, "user_name").orderBy("stretch"))
    # An object has at most as many rows here as there are pairs of stretches, however many users it has.
    per_object = partials.withColumn("before", earlier).groupBy(*IDENTITY, "stretch", "before").agg(
        *(F.sum(c).alias(c) for c in sums), F.max("_last").alias("_last"), F.count("user_name").alias("_users")
    )
    stats = per_object.repartition(*IDENTITY).join(F.broadcast(calendar), "stretch").groupBy("as_of", *IDENTITY).agg(
        F.sum("_queries").cast("bigint").alias("total_queries_90d"),
        F.sum(F.when(F.col("before") < F.col("first"), F.col("_users")).otherwise(F.lit(0))).cast("bigint").alias("distinct_users_90d"),
        F.max("_last").alias("last_used_at"),
        round_ratio(F.sum("_failures"), F.sum("_rows"), 4).cast("double").alias("error_rate"),
    )
    scored = join_dependencies(stats, downstream_metrics(edges)).select(
        "as_of", *IDENTITY, "total_queries_90d", "distinct_users_90d", "error_rate",
        F.datediff(F.col("as_of").cast("date"), F.col("last_used_at").cast("date")).cast("bigint").alias("days_since_last_use"),
        F.coalesce("downstream_object_count", F.lit(0)).cast("bigint").alias("downstream_object_count"),
    ).where(F.col("total_queries_90d") > 0)
    scored = scored.withColumn("criticality_score", criticality_score(cfg.weights))
    return scored.withColumn("migration_wave", migration_wave(cfg.waves)).select(*SNAPSHOT_COLUMNS)


FIRST_WEEK, LAST_WEEK, RUN_AT = date(2025, 9, 1), date(2025, 12, 29), time(6, 0, 0)


def weekly_dates(first: date = FIRST_WEEK, last: date = LAST_WEEK, run_at: time = RUN_AT) -> list[datetime]:
    """When the weekly refresh ran: every Monday from ``first`` to ``last``."""
    return [datetime.combine(d, run_at) for d in mondays(first, last)]


def weekly_snapshot_backfill(
    access: DataFrame,
    query_log: DataFrame,
    edges: DataFrame,
    first: date = FIRST_WEEK,
    last: date = LAST_WEEK,
    run_at: time = RUN_AT,
    cfg: PlanConfig = PlanConfig(),
) -> DataFrame:
    """Usage metrics and waves as the weekly refresh would have produced them each Monday."""
    return usage_snapshots(access, query_log, edges, weekly_dates(first, last, run_at), cfg)


def write_weekly_partitions(snapshots: DataFrame, path: str) -> None:
    """Write each week as its own partition, replacing only the weeks present."""
    (
        snapshots.withColumn("snapshot_date", F.col("as_of").cast("date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(path)
    )


def wave_changes(
    access: DataFrame,
    query_log: DataFrame,
    edges: DataFrame,
    earlier: datetime = datetime(2025, 12, 1),
    later: datetime = datetime(2026, 1, 1),
    cfg: PlanConfig = PlanConfig(),
) -> DataFrame:
    """Objects whose wave differs between two dates (null when absent at one of them)."""
    snaps = usage_snapshots(access, query_log, edges, [earlier, later], cfg)
    per_object = snaps.groupBy(*IDENTITY).agg(
        F.min(F.when(F.col("as_of") == F.lit(earlier).cast("timestamp_ntz"), wave_rank())).alias("_old"),
        F.min(F.when(F.col("as_of") == F.lit(later).cast("timestamp_ntz"), wave_rank())).alias("_new"),
    )
    return per_object.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(
        *IDENTITY, wave_of_rank(F.col("_old")).alias("old_wave"), wave_of_rank(F.col("_new")).alias("new_wave")
    )
