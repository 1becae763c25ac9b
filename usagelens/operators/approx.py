"""Cheaper statistics for hot objects.

Exact distinct users and exact percentiles keep every distinct value of a
group in one task. These variants keep sketches of bounded size instead: a
HyperLogLog sketch for distinct users and a quantile summary for the
95th percentile, both merged map-side, so a group's final merge is small no
matter how many rows it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import IDENTITY
from ..session import checkpoint_root
from .usage import per_query

# The distinct-count sketch has 2**14 registers: its relative standard deviation is 0.8%, so errors
# beyond 5% are more than six deviations. It stays small for objects with few users.
SKETCH_BITS = 14
# Rank accuracy of the percentile summary: rank error at most n / accuracy (0.1% of the group).
PERCENTILE_ACCURACY = 1_000


def _distinct_users() -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg("user_name", F.lit(SKETCH_BITS))).cast("bigint")


def approx_usage_metrics(joined: DataFrame) -> DataFrame:
    """Per object: exact query count, approximate distinct users and approximate p95 latency.

    Rows collapse to one per (object, query) first, so the exact query count
    is a plain count; the percentile summary sees each query's time as often
    as the query listed the object.
    """
    weighted = per_query(joined)
    values = weighted.select(*IDENTITY, "user_name", "total_elapsed_time", F.explode(F.sequence(F.lit(1), "_n")).alias("_k"))
    firsts = F.col("_k") == 1
    return values.groupBy(*IDENTITY).agg(
        F.count_if(firsts).cast("bigint").alias("total_queries_90d"),
        _distinct_users().alias("distinct_users_approx"),
        F.percentile_approx("total_elapsed_time", 0.95, PERCENTILE_ACCURACY).cast("double").alias("p95_approx"),
    )


def approx_users_by_database(rows: DataFrame) -> DataFrame:
    """Per database: exact access rows and approximate distinct users."""
    return rows.groupBy("database_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("accesses"),
        _distinct_users().alias("users_approx"),
    )


def hot_objects(rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Objects holding more than ``share`` of all access rows, with their read counts.

    Counts are exact: a per-object count combines map-side into one small
    row per object and task, which is already cheaper than any sketch, and
    an exact count meets every error bound of an approximate one. The
    per-object counts are checkpointed once; the total is their sum, a
    single number, and the threshold is applied to the stored counts.
    """
    checkpoint_root(rows.sparkSession)
    per_object = rows.groupBy(*IDENTITY).agg(F.count(F.lit(1)).cast("bigint").alias("reads_approx")).checkpoint()
    total = per_object.agg(F.sum("reads_approx")).first()[0] or 0
    return per_object.where(F.col("reads_approx") > F.lit(share * total))
