"""A small metric layer over the migration plan.

Nine dimensions and eight metrics, each with business synonyms. A question
names dimensions, metrics and equality filters; the answer is one
``where().groupBy().agg()`` over the plan, so Spark combines partial
aggregates map-side and only one row per group crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.scoring import REPLAYED_PREFIX

# Dimension -> synonyms.
DIMENSIONS: dict[str, tuple[str, ...]] = {
    "database_name": ("db", "database"),
    "schema_name": ("schema",),
    "model_name": ("model", "table", "view", "object", "asset"),
    "object_type": ("type", "kind"),
    "impact_level": ("impact", "business impact", "importance"),
    "risk_level": ("risk", "complexity", "migration risk"),
    "migration_wave": ("wave", "phase", "priority"),
    "users_list": ("users", "who uses", "consumers"),
    "migration_rationale": ("reason", "explanation", "why", "rationale"),
}

# Metric -> synonyms.
METRIC_SYNONYMS: dict[str, tuple[str, ...]] = {
    "query_count": ("queries", "query count", "usage"),
    "user_count": ("user count", "how many users"),
    "model_count": ("models", "count", "how many"),
    "dependency_count": ("dependencies", "downstream"),
    "avg_dependencies": ("average dependencies",),
    "avg_execution_ms": ("execution time", "performance", "latency"),
    "avg_criticality": ("criticality", "score"),
    "avg_days_since_use": ("staleness", "age", "last used"),
}

METRIC_ORDER = tuple(METRIC_SYNONYMS)


def _sum_long(c: str) -> Column:
    return F.coalesce(F.sum(F.col(c)), F.lit(0)).cast("bigint")


def _mean(c: str) -> Column:
    return F.avg(F.col(c)).cast("double")


def metric_expr(name: str) -> Column:
    """The aggregate behind a canonical metric name."""
    exprs = {
        "query_count": lambda: _sum_long("total_queries_90d"),
        "user_count": lambda: _sum_long("distinct_users_90d"),
        "model_count": lambda: F.count("model_name").cast("bigint"),
        "dependency_count": lambda: _sum_long("downstream_object_count"),
        "avg_dependencies": lambda: _mean("downstream_object_count"),
        "avg_execution_ms": lambda: _mean("avg_execution_time_ms"),
        "avg_criticality": lambda: _mean("criticality_score"),
        "avg_days_since_use": lambda: _mean("days_since_last_use"),
    }
    return exprs[name]().alias(name)


def _lookup(table: Mapping[str, Sequence[str]], name: str, kind: str) -> str:
    key = name.strip().lower()
    for canonical, synonyms in table.items():
        if key == canonical or key in synonyms:
            return canonical
    raise KeyError(f"unknown {kind} {name!r}")


def resolve_dimension(name: str) -> str:
    """Canonical dimension for a name or synonym (case and surrounding spaces ignored)."""
    return _lookup(DIMENSIONS, name, "dimension")


def resolve_metric(name: str) -> str:
    """Canonical metric for a name or synonym (case and surrounding spaces ignored)."""
    return _lookup(METRIC_SYNONYMS, name, "metric")


def query_metrics(
    plan: DataFrame,
    dimensions: Sequence[str] = (),
    metrics: Sequence[str] = METRIC_ORDER,
    where: Mapping[str, object] | None = None,
    order_by: Sequence[str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Evaluate metrics grouped by dimensions, after equality filters; names may be synonyms.

    With no dimension the result is exactly one row, also for an empty plan.
    """
    dims = [resolve_dimension(d) for d in dimensions]
    mets = [resolve_metric(m) for m in metrics]
    rows = plan
    for field, value in (where or {}).items():
        col = F.col(resolve_dimension(field))
        rows = rows.where(col.isNull() if value is None else col == F.lit(value))
    aggs = [metric_expr(m) for m in mets]
    out = rows.groupBy(*dims).agg(*aggs) if dims else rows.agg(*aggs)
    if order_by:
        out = out.orderBy(*[_resolve_any(c) for c in order_by])
    if limit is not None:
        out = out.limit(limit)
    return out


def _resolve_any(name: str) -> str:
    try:
        return resolve_dimension(name)
    except KeyError:
        return resolve_metric(name)


def key_violations(plan: DataFrame) -> DataFrame:
    """Plan rows that break the declared key (database, schema, object name)."""
    return (
        plan.groupBy("database_name", "schema_name", "model_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.array_sort(F.collect_set("object_type")).alias("object_types"))
        .where(F.col("rows") > 1)
    )


# Equivalent DuckDB SQL of the fixed metric-layer questions over replayed scoring, used by the tests.
_ALL_METRICS_SQL = """coalesce(sum(total_queries_90d), 0)::BIGINT AS query_count,
       coalesce(sum(distinct_users_90d), 0)::BIGINT AS user_count,
       count(model_name)::BIGINT AS model_count,
       coalesce(sum(downstream_object_count), 0)::BIGINT AS dependency_count,
       avg(downstream_object_count)::DOUBLE AS avg_dependencies,
       avg(avg_execution_time_ms)::DOUBLE AS avg_execution_ms,
       avg(criticality_score)::DOUBLE AS avg_criticality,
       avg(days_since_last_use)::DOUBLE AS avg_days_since_use"""

METRICS_BY_DIMENSION_SQL = REPLAYED_PREFIX + f"""
SELECT migration_wave, object_type, {_ALL_METRICS_SQL}
FROM replayed_scoring GROUP BY 1, 2"""

METRICS_TOTAL_SQL = REPLAYED_PREFIX + f"""
SELECT {_ALL_METRICS_SQL} FROM replayed_scoring"""

METRICS_BY_SYNONYM_SQL = REPLAYED_PREFIX + """
SELECT migration_wave, coalesce(sum(total_queries_90d), 0)::BIGINT AS query_count,
       avg(criticality_score)::DOUBLE AS avg_criticality
FROM replayed_scoring GROUP BY 1"""

KEY_VIOLATIONS_SQL = REPLAYED_PREFIX + """
SELECT database_name, schema_name, model_name, count(*)::BIGINT AS rows, list_sort(list(DISTINCT object_type)) AS object_types
FROM replayed_scoring GROUP BY 1, 2, 3 HAVING count(*) > 1"""
