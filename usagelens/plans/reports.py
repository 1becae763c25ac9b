"""Ready-made reports over the usage metrics and the migration plan.

Every ranking breaks ties on the object identity, so limits are stable. The
top-k reports compile to Spark's ``TakeOrderedAndProject``: each task keeps
its own k best rows and only those reach the final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEPRECATE, WAVE_1, WAVE_2, WAVE_3
from ..functions.names import IDENTITY
from ..operators.metrics import USAGE_METRICS_COLUMNS, USAGE_METRICS_PREFIX
from ..operators.scoring import REPLAYED_PREFIX, WAVE_CASE_SQL

def _id_asc() -> list[Column]:
    return [F.col(c).asc() for c in IDENTITY]


def _name_asc() -> list[Column]:
    return [F.col(c).asc() for c in ("database_name", "schema_name", "model_name")]


def heavy_use_many_dependents(metrics: DataFrame, min_queries: int = 100, min_dependents: int = 3) -> DataFrame:
    """Heavily used objects with many dependents, by criticality."""
    return metrics.where(
        (F.col("total_queries_90d") > min_queries) & (F.col("downstream_object_count") > min_dependents)
    ).orderBy(F.col("criticality_score").desc(), *_id_asc()).select(*USAGE_METRICS_COLUMNS)


def stale_with_dependents(metrics: DataFrame, idle_days: int = 60) -> DataFrame:
    """Objects idle for more than ``idle_days`` that still have dependents."""
    return metrics.where(
        (F.col("days_since_last_use") > idle_days) & (F.col("downstream_object_count") > 0)
    ).orderBy(F.col("downstream_object_count").desc(), *_id_asc()).select(*USAGE_METRICS_COLUMNS)


def user_impact(metrics: DataFrame, min_users: int = 1) -> DataFrame:
    """Objects shared by more than ``min_users`` users, by reach."""
    return metrics.where(F.col("distinct_users_90d") > min_users).orderBy(
        F.col("distinct_users_90d").desc(), F.col("total_queries_90d").desc(), *_name_asc()
    ).select("database_name", "schema_name", "model_name", "distinct_users_90d", "users_list", "total_queries_90d")


def performance_hotspots(metrics: DataFrame, min_mean_ms: float = 1000, min_queries: int = 50) -> DataFrame:
    """Frequently used objects whose queries are slow on average."""
    return metrics.where(
        (F.col("avg_execution_time_ms") > min_mean_ms) & (F.col("total_queries_90d") > min_queries)
    ).orderBy(F.col("avg_execution_time_ms").desc(), *_name_asc()).select(
        "database_name", "schema_name", "model_name", "total_queries_90d",
        "avg_execution_time_ms", "p95_execution_time_ms", "avg_bytes_scanned",
    )


def top_downstream_impact(metrics: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` objects with the most direct dependents."""
    return metrics.where(F.col("downstream_object_count") > 0).orderBy(
        F.col("downstream_object_count").desc(), *_id_asc(), F.col("downstream_objects_list").asc()
    ).limit(k).select(
        "database_name", "schema_name", "model_name", "downstream_object_count",
        "downstream_view_count", "downstream_objects_list",
    )


def top_critical_objects(waved: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest criticality scores with their wave."""
    return waved.orderBy(
        F.col("criticality_score").desc(), *_id_asc(), F.col("downstream_objects_list").asc_nulls_first()
    ).limit(k).select(
        *IDENTITY, "criticality_score", "migration_wave", "total_queries_90d",
        "distinct_users_90d", "downstream_object_count",
    )


def ranked_plan(plan: DataFrame) -> DataFrame:
    """The whole plan by criticality, with wave and rationale."""
    return plan.orderBy(F.col("criticality_score").desc(), *_id_asc()).select(
        "model_name", "database_name", "migration_wave", "criticality_score", "migration_rationale"
    )


def top_priority(plan: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` plan objects with the highest criticality."""
    return plan.orderBy(F.col("criticality_score").desc(), *_id_asc()).limit(k).select(
        "model_name", "migration_wave", "criticality_score", "migration_rationale"
    )


def migrate_first(waved: DataFrame, wave: str = WAVE_1) -> DataFrame:
    """The objects of one wave, by criticality."""
    return waved.where(F.col("migration_wave") == wave).orderBy(F.col("criticality_score").desc(), *_id_asc()).select(
        *IDENTITY, "migration_wave", "criticality_score", "total_queries_90d", "downstream_object_count"
    )


def high_risk_objects(scored: DataFrame, min_dependents: int = 0) -> DataFrame:
    """Objects labelled high risk with their dependency details."""
    return scored.where(
        (F.col("risk_level") == "HIGH") & (F.col("downstream_object_count") >= min_dependents)
    ).orderBy(F.col("downstream_object_count").desc(), F.col("criticality_score").desc(), *_id_asc()).select(
        *IDENTITY, "risk_level", "impact_level", "downstream_object_count",
        "downstream_objects_list", "criticality_score",
    )


def high_risk_count(scored: DataFrame) -> DataFrame:
    """Number of rows labelled high risk."""
    return scored.agg(F.count_if(F.col("risk_level") == "HIGH").cast("bigint").alias("high_risk_models"))


def wave_query_total(waved: DataFrame, wave: str = WAVE_1) -> DataFrame:
    """Summed query count of the objects in one wave."""
    total = F.coalesce(F.sum(F.when(F.col("migration_wave") == wave, F.col("total_queries_90d"))), F.lit(0))
    return waved.agg(F.lit(wave).alias("migration_wave"), total.cast("bigint").alias("query_count"))


def critical_in_database(waved: DataFrame, database: str = "PROD_DB") -> DataFrame:
    """One database's objects by criticality."""
    return waved.where(F.col("database_name") == database).orderBy(
        F.col("criticality_score").desc(), *_id_asc()
    ).select(*IDENTITY, "criticality_score", "migration_wave", "total_queries_90d")


def most_used_in_schema(metrics: DataFrame, schema: str = "ANALYTICS") -> DataFrame:
    """One schema's objects by query count."""
    return metrics.where(F.col("schema_name") == schema).orderBy(
        F.col("total_queries_90d").desc(), *_id_asc()
    ).select(*IDENTITY, "total_queries_90d", "distinct_users_90d")


def many_dependents(metrics: DataFrame, n: int = 5) -> DataFrame:
    """Objects with more than ``n`` direct dependents."""
    return metrics.where(F.col("downstream_object_count") > n).orderBy(
        F.col("downstream_object_count").desc(), *_id_asc()
    ).select(*IDENTITY, "downstream_object_count", "downstream_objects_list", "criticality_score")


def _wave_count(wave: str) -> Column:
    return F.count_if(F.col("migration_wave") == wave).cast("bigint")


def wave_counts(plan: DataFrame) -> DataFrame:
    """One row: total objects and the count in each wave."""
    return plan.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_models"),
        _wave_count(WAVE_1).alias("wave_1"),
        _wave_count(WAVE_2).alias("wave_2"),
        _wave_count(WAVE_3).alias("wave_3"),
        _wave_count(DEPRECATE).alias("deprecate"),
    )


def wave_distribution(plan: DataFrame) -> DataFrame:
    """Object count per wave that occurs, ordered by wave name."""
    return plan.groupBy("migration_wave").agg(F.count(F.lit(1)).cast("bigint").alias("models")).orderBy("migration_wave")


def wave_summary(plan: DataFrame) -> DataFrame:
    """Object count and summed queries per wave, ordered by wave name."""
    return plan.groupBy("migration_wave").agg(
        F.count(F.lit(1)).cast("bigint").alias("models"),
        F.sum("total_queries_90d").cast("bigint").alias("total_queries"),
    ).orderBy("migration_wave")


def table_row_counts(metrics: DataFrame, plan: DataFrame) -> DataFrame:
    """Row counts of the published metrics and plan snapshots."""
    m = metrics.agg(F.lit("usage_metrics").alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("row_count"))
    p = plan.where(F.col("total_queries_90d") > 0).agg(
        F.lit("migration_plan").alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("row_count")
    )
    return m.unionByName(p)


# Labels and order of the nine summary lines.
SUMMARY_LINES = (
    "=== DEPLOYMENT SUMMARY ===",
    "Database",
    "Schema",
    "Objects Created",
    "Total Models Analyzed",
    "Wave 1 Models",
    "Wave 2 Models",
    "Wave 3 Models",
    "Deprecation Candidates",
)

DEFAULT_OBJECTS_CREATED = "MODEL_USAGE_METRICS, MIGRATION_SCORING, MIGRATION_PLAN"


def plan_summary(
    plan: DataFrame,
    database: str = "MIGRATION_PLANNING",
    schema: str = "ANALYTICS",
    objects_created: str = DEFAULT_OBJECTS_CREATED,
) -> DataFrame:
    """The nine-line deployment summary, computed from one aggregate of the plan."""
    counts = wave_counts(plan)
    values = [
        F.lit(None).cast("string"),
        F.lit(database),
        F.lit(schema),
        F.lit(objects_created),
        F.col("total_models").cast("string"),
        F.col("wave_1").cast("string"),
        F.col("wave_2").cast("string"),
        F.col("wave_3").cast("string"),
        F.col("deprecate").cast("string"),
    ]
    lines = F.array(
        *[F.struct(F.lit(i).alias("pos"), F.lit(s).alias("summary"), v.alias("value"))
          for i, (s, v) in enumerate(zip(SUMMARY_LINES, values))]
    )
    return counts.select(F.inline(lines)).orderBy("pos").select("summary", "value")


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL at the default settings, used by the tests to check these reports.

WAVED_PREFIX = USAGE_METRICS_PREFIX + f""",
waved AS (SELECT *, {WAVE_CASE_SQL} AS migration_wave FROM usage_metrics)
"""

HEAVY_USE_MANY_DEPENDENTS_SQL = USAGE_METRICS_PREFIX + """
SELECT * FROM usage_metrics WHERE total_queries_90d > 100 AND downstream_object_count > 3
ORDER BY criticality_score DESC, database_name, schema_name, model_name, object_type"""

STALE_WITH_DEPENDENTS_SQL = USAGE_METRICS_PREFIX + """
SELECT * FROM usage_metrics WHERE days_since_last_use > 60 AND downstream_object_count > 0
ORDER BY downstream_object_count DESC, database_name, schema_name, model_name, object_type"""

USER_IMPACT_SQL = USAGE_METRICS_PREFIX + """
SELECT database_name, schema_name, model_name, distinct_users_90d, users_list, total_queries_90d
FROM usage_metrics WHERE distinct_users_90d > 1
ORDER BY distinct_users_90d DESC, total_queries_90d DESC, database_name, schema_name, model_name"""

PERFORMANCE_HOTSPOTS_SQL = USAGE_METRICS_PREFIX + """
SELECT database_name, schema_name, model_name, total_queries_90d, avg_execution_time_ms,
       p95_execution_time_ms, avg_bytes_scanned
FROM usage_metrics WHERE avg_execution_time_ms > 1000 AND total_queries_90d > 50
ORDER BY avg_execution_time_ms DESC, database_name, schema_name, model_name"""

TOP_DOWNSTREAM_IMPACT_SQL = USAGE_METRICS_PREFIX + """
SELECT database_name, schema_name, model_name, downstream_object_count, downstream_view_count,
       downstream_objects_list
FROM usage_metrics WHERE downstream_object_count > 0
ORDER BY downstream_object_count DESC, database_name, schema_name, model_name, object_type,
         downstream_objects_list
LIMIT 20"""

TOP_CRITICAL_OBJECTS_SQL = WAVED_PREFIX + """
SELECT database_name, schema_name, model_name, object_type, criticality_score, migration_wave,
       total_queries_90d, distinct_users_90d, downstream_object_count
FROM waved
ORDER BY criticality_score DESC, database_name, schema_name, model_name, object_type,
         downstream_objects_list NULLS FIRST
LIMIT 10"""

MIGRATE_FIRST_SQL = WAVED_PREFIX + """
SELECT database_name, schema_name, model_name, object_type, migration_wave, criticality_score,
       total_queries_90d, downstream_object_count
FROM waved WHERE migration_wave = 'Wave 1'
ORDER BY criticality_score DESC, database_name, schema_name, model_name, object_type"""

WAVE_QUERY_TOTAL_SQL = WAVED_PREFIX + """
SELECT 'Wave 1' AS migration_wave,
       coalesce(sum(total_queries_90d) FILTER (WHERE migration_wave = 'Wave 1'), 0)::BIGINT AS query_count
FROM waved"""

CRITICAL_IN_DATABASE_SQL = WAVED_PREFIX + """
SELECT database_name, schema_name, model_name, object_type, criticality_score, migration_wave, total_queries_90d
FROM waved WHERE database_name = 'PROD_DB'
ORDER BY criticality_score DESC, database_name, schema_name, model_name, object_type"""

MOST_USED_IN_SCHEMA_SQL = USAGE_METRICS_PREFIX + """
SELECT database_name, schema_name, model_name, object_type, total_queries_90d, distinct_users_90d
FROM usage_metrics WHERE schema_name = 'ANALYTICS'
ORDER BY total_queries_90d DESC, database_name, schema_name, model_name, object_type"""

MANY_DEPENDENTS_SQL = USAGE_METRICS_PREFIX + """
SELECT database_name, schema_name, model_name, object_type, downstream_object_count,
       downstream_objects_list, criticality_score
FROM usage_metrics WHERE downstream_object_count > 5
ORDER BY downstream_object_count DESC, database_name, schema_name, model_name, object_type"""

WAVE_COUNTS_SQL = WAVED_PREFIX + """
SELECT count(*)::BIGINT AS total_models,
       (count(*) FILTER (WHERE migration_wave = 'Wave 1'))::BIGINT AS wave_1,
       (count(*) FILTER (WHERE migration_wave = 'Wave 2'))::BIGINT AS wave_2,
       (count(*) FILTER (WHERE migration_wave = 'Wave 3'))::BIGINT AS wave_3,
       (count(*) FILTER (WHERE migration_wave = 'DEPRECATE'))::BIGINT AS deprecate
FROM waved"""

WAVE_DISTRIBUTION_SQL = WAVED_PREFIX + """
SELECT migration_wave, count(*)::BIGINT AS models FROM waved GROUP BY 1 ORDER BY 1"""

WAVE_SUMMARY_SQL = WAVED_PREFIX + """
SELECT migration_wave, count(*)::BIGINT AS models, sum(total_queries_90d)::BIGINT AS total_queries
FROM waved GROUP BY 1 ORDER BY 1"""

TABLE_ROW_COUNTS_SQL = USAGE_METRICS_PREFIX + """
SELECT 'usage_metrics' AS table_name, count(*)::BIGINT AS row_count FROM usage_metrics
UNION ALL
SELECT 'migration_plan', count(*)::BIGINT FROM usage_metrics WHERE total_queries_90d > 0"""

PLAN_SUMMARY_SQL = WAVED_PREFIX + """,
c AS (SELECT count(*) AS t,
             count(*) FILTER (WHERE migration_wave = 'Wave 1') AS w1,
             count(*) FILTER (WHERE migration_wave = 'Wave 2') AS w2,
             count(*) FILTER (WHERE migration_wave = 'Wave 3') AS w3,
             count(*) FILTER (WHERE migration_wave = 'DEPRECATE') AS d FROM waved)
SELECT summary, value FROM (
  SELECT 0 AS pos, '=== DEPLOYMENT SUMMARY ===' AS summary, NULL::VARCHAR AS value
  UNION ALL SELECT 1, 'Database', 'MIGRATION_PLANNING'
  UNION ALL SELECT 2, 'Schema', 'ANALYTICS'
  UNION ALL SELECT 3, 'Objects Created', 'MODEL_USAGE_METRICS, MIGRATION_SCORING, MIGRATION_PLAN'
  UNION ALL SELECT 4, 'Total Models Analyzed', t::VARCHAR FROM c
  UNION ALL SELECT 5, 'Wave 1 Models', w1::VARCHAR FROM c
  UNION ALL SELECT 6, 'Wave 2 Models', w2::VARCHAR FROM c
  UNION ALL SELECT 7, 'Wave 3 Models', w3::VARCHAR FROM c
  UNION ALL SELECT 8, 'Deprecation Candidates', d::VARCHAR FROM c
) ORDER BY pos"""


HIGH_RISK_OBJECTS_SQL = REPLAYED_PREFIX + """
SELECT database_name, schema_name, model_name, object_type, risk_level, impact_level, downstream_object_count,
       downstream_objects_list, criticality_score
FROM replayed_scoring WHERE risk_level = 'HIGH' AND downstream_object_count >= 0
ORDER BY downstream_object_count DESC, criticality_score DESC, database_name, schema_name, model_name, object_type"""

HIGH_RISK_COUNT_SQL = REPLAYED_PREFIX + """
SELECT (count(*) FILTER (WHERE risk_level = 'HIGH'))::BIGINT AS high_risk_models FROM replayed_scoring"""

RATIONALE_PROMPTS_SQL = REPLAYED_PREFIX + """
SELECT database_name, schema_name, model_name, object_type,
       CASE WHEN impact_level IS NULL OR risk_level IS NULL THEN NULL ELSE
         'Explain in one or two sentences why this object received this migration classification.' || chr(10)
         || 'Object: ' || model_name || chr(10)
         || 'Location: ' || database_name || '.' || schema_name || chr(10)
         || 'Queries (90d): ' || total_queries_90d || chr(10)
         || 'Distinct users: ' || distinct_users_90d || chr(10)
         || 'Downstream dependencies: ' || downstream_object_count || chr(10)
         || 'Avg execution time: ' || coalesce(avg_execution_time_ms, 0)::DECIMAL(38, 2)::VARCHAR || 'ms' || chr(10)
         || 'Days since last use: ' || days_since_last_use || chr(10)
         || 'Impact: ' || impact_level || chr(10)
         || 'Risk: ' || risk_level || chr(10)
         || 'Wave: ' || migration_wave END AS prompt
FROM replayed_scoring WHERE total_queries_90d > 0"""
