"""Per-object usage, latency and error statistics.

Each access row is left-joined to its query's performance, so every object a
query read carries that query's full cost. Both sides are de-duplicated by
``query_id`` on the way in; Spark hashes both on that key once and the join
reuses the partitioning. Rows then collapse to one per (object, query) in
place, and the aggregation by object combines partial results map-side, so
one hot object is spread over many tasks before its final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import PlanConfig
from ..functions.exact import round_ratio
from ..functions.names import IDENTITY
from ..sources.readers import distinct_by_query_id
from .access import object_access_rows

QUERY_STAT_COLUMNS = (
    "query_id",
    "total_elapsed_time",
    "bytes_scanned",
    "rows_produced",
    "execution_status",
)

STATS_COLUMNS = IDENTITY + (
    "total_queries_90d",
    "distinct_users_90d",
    "users_list",
    "last_used_at",
    "avg_execution_time_ms",
    "p95_execution_time_ms",
    "avg_bytes_scanned",
    "avg_rows_returned",
    "error_rate",
)


def query_stats(query_log: DataFrame) -> DataFrame:
    """The performance columns of the query log, one row per query."""
    return distinct_by_query_id(query_log.select(*QUERY_STAT_COLUMNS))


def join_query_stats(rows: DataFrame, query_log: DataFrame) -> DataFrame:
    """Left-join access rows to their query's performance; unmatched rows keep nulls."""
    return rows.join(query_stats(query_log), "query_id", "left")


def is_failure(status_col: str = "execution_status"):
    """A present status other than ``SUCCESS`` (so ``RUNNING`` counts as a failure)."""
    s = F.col(status_col)
    return s.isNotNull() & (s != "SUCCESS")


PER_QUERY_KEYS = IDENTITY + (
    "query_id",
    "user_name",
    "query_start_time",
    "total_elapsed_time",
    "bytes_scanned",
    "rows_produced",
    "execution_status",
)


def per_query(joined: DataFrame) -> DataFrame:
    """One row per (object, query) with ``_n``, how often the query listed the object.

    A query's user, start time, cost and status are the same on all its
    rows, so grouping by them loses nothing. The input is already hashed by
    ``query_id`` for the join, which satisfies this grouping: no shuffle.
    """
    return joined.groupBy(*PER_QUERY_KEYS).agg(F.count(F.lit(1)).alias("_n"))


def _weighted_sum(c: str):
    return F.sum(F.col(c).cast("decimal(38,0)") * F.col("_n"))


def _weight_of_present(c: str):
    return F.sum(F.when(F.col(c).isNotNull(), F.col("_n")))


def aggregate_usage(joined: DataFrame) -> DataFrame:
    """Group joined rows by object identity (case-sensitive) and compute the measures.

    Rows are first reduced to one per (object, query) with a weight, so the
    query count is a plain count and every other measure is a weighted
    aggregate: a repeated element still weighs in means, the percentile and
    the error rate. The per-object aggregation then has no distinct
    aggregate, combines partial results map-side, and spreads a hot
    object's rows over all map tasks before the final merge.
    """
    n = F.col("_n")
    users = F.array_sort(F.collect_set("user_name"))
    grouped = per_query(joined).groupBy(*IDENTITY).agg(
        F.count(F.lit(1)).alias("total_queries_90d"),
        users.alias("_users"),
        F.max("query_start_time").alias("last_used_at"),
        _weighted_sum("total_elapsed_time").alias("_elapsed_sum"),
        _weight_of_present("total_elapsed_time").alias("_elapsed_n"),
        F.percentile("total_elapsed_time", 0.95, n).alias("_p95"),
        _weighted_sum("bytes_scanned").alias("_bytes_sum"),
        _weight_of_present("bytes_scanned").alias("_bytes_n"),
        _weighted_sum("rows_produced").alias("_rows_sum"),
        _weight_of_present("rows_produced").alias("_rows_n"),
        F.sum(F.when(is_failure(), n).otherwise(F.lit(0))).alias("_failures"),
        F.sum(n).alias("_rows"),
    )
    return grouped.select(
        *IDENTITY,
        F.col("total_queries_90d").cast("bigint").alias("total_queries_90d"),
        F.size("_users").cast("bigint").alias("distinct_users_90d"),
        F.array_join("_users", ", ").alias("users_list"),
        "last_used_at",
        round_ratio(F.col("_elapsed_sum"), F.col("_elapsed_n"), 2).cast("double").alias("avg_execution_time_ms"),
        F.round(F.col("_p95"), 2).cast("double").alias("p95_execution_time_ms"),
        round_ratio(F.col("_bytes_sum"), F.col("_bytes_n"), 0).cast("bigint").alias("avg_bytes_scanned"),
        round_ratio(F.col("_rows_sum"), F.col("_rows_n"), 0).cast("bigint").alias("avg_rows_returned"),
        round_ratio(F.col("_failures"), F.col("_rows"), 4).cast("double").alias("error_rate"),
    )


def query_stats_by_object(
    access: DataFrame, query_log: DataFrame, cfg: PlanConfig = PlanConfig()
) -> DataFrame:
    """Per-object usage, latency and error statistics over the window."""
    return aggregate_usage(join_query_stats(object_access_rows(access, cfg), query_log))
