"""Migration waves and impact/risk labels on top of the usage metrics.

The wave is a fixed ordered rule on usage and dependents. Impact and risk
come from a label service: a live classifier backend, recorded answers
replayed from a table, or the JVM-side threshold rules. Labels never feed the
wave or the score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEPRECATE, LEVELS, WAVE_1, WAVE_2, WAVE_3, WAVE_ORDER, WaveRules
from ..functions.labels import first_label
from ..functions.names import IDENTITY
from ..functions.text import impact_text, risk_text
from .classify import ClassifierFactory, classify_text, rule_impact_level, rule_risk_level
from .metrics import USAGE_METRICS_PREFIX

SCORING_COLUMNS = (
    "database_name",
    "schema_name",
    "model_name",
    "object_type",
    "total_queries_90d",
    "distinct_users_90d",
    "users_list",
    "downstream_object_count",
    "downstream_objects_list",
    "avg_execution_time_ms",
    "p95_execution_time_ms",
    "avg_bytes_scanned",
    "error_rate",
    "days_since_last_use",
    "criticality_score",
    "impact_level",
    "risk_level",
    "migration_wave",
)


def migration_wave(rules: WaveRules = WaveRules()) -> Column:
    """First rule that holds: idle, heavy with few dependents, heavy, light, otherwise."""
    q, d, idle = F.col("total_queries_90d"), F.col("downstream_object_count"), F.col("days_since_last_use")
    return (
        F.when(idle > rules.idle_days, DEPRECATE)
        .when((q > rules.heavy_queries) & (d <= rules.max_wave1_dependents), WAVE_1)
        .when(q > rules.heavy_queries, WAVE_2)
        .when(q > rules.light_queries, WAVE_2)
        .otherwise(WAVE_3)
    )


def wave_rank(col: str = "migration_wave") -> Column:
    """Position of a wave in migration order (Wave 1 first, DEPRECATE last)."""
    expr = F.lit(None).cast("int")
    for i, wave in reversed(list(enumerate(WAVE_ORDER))):
        expr = F.when(F.col(col) == wave, F.lit(i)).otherwise(expr)
    return expr


def wave_of_rank(rank: Column) -> Column:
    """Inverse of :func:`wave_rank`; null for a null rank."""
    expr = F.lit(None).cast("string")
    for i, wave in reversed(list(enumerate(WAVE_ORDER))):
        expr = F.when(rank == F.lit(i), F.lit(wave)).otherwise(expr)
    return expr


def add_wave(metrics: DataFrame, rules: WaveRules = WaveRules()) -> DataFrame:
    """Usage-metrics rows with their migration wave."""
    return metrics.withColumn("migration_wave", migration_wave(rules))


def classifier_inputs(metrics: DataFrame) -> DataFrame:
    """The impact and risk descriptions sent to the label service."""
    return metrics.select(*IDENTITY, impact_text().alias("impact_text"), risk_text().alias("risk_text"))


def label_with_classifier(metrics: DataFrame, factory: ClassifierFactory) -> DataFrame:
    """Impact and risk labels from a live classifier applied to each description."""
    texts = metrics.withColumn("_impact_text", impact_text()).withColumn("_risk_text", risk_text())
    labelled = classify_text(texts, "_impact_text", factory, LEVELS, "impact_level")
    labelled = classify_text(labelled, "_risk_text", factory, LEVELS, "risk_level")
    return labelled.drop("_impact_text", "_risk_text")


def label_with_rules(metrics: DataFrame) -> DataFrame:
    """Impact and risk labels from the JVM-side threshold rules."""
    return metrics.withColumn("impact_level", rule_impact_level()).withColumn("risk_level", rule_risk_level())


def latest_labels(responses: DataFrame) -> DataFrame:
    """Per exact object name, the label of the latest impact and risk answer (ties: larger id).

    One aggregation with ``max_by`` keyed on (requested_at, response_id):
    partial aggregates combine map-side and nothing is sorted. A latest answer
    without a valid label gives null even when an older one had a label.
    """
    order = F.struct("requested_at", "response_id")

    def latest_of(task: str) -> Column:
        return first_label(F.max_by("response", F.when(F.col("task") == task, order)))

    return responses.groupBy("database_name", "schema_name", "model_name").agg(
        latest_of("impact").alias("impact_level"),
        latest_of("risk").alias("risk_level"),
    )


def label_from_responses(metrics: DataFrame, responses: DataFrame) -> DataFrame:
    """Impact and risk labels replayed from recorded answers, matched on exact names."""
    labels = latest_labels(responses)
    return metrics.join(labels, ["database_name", "schema_name", "model_name"], "left")


def scoring(
    metrics: DataFrame,
    rules: WaveRules = WaveRules(),
    classifier: ClassifierFactory | None = None,
    responses: DataFrame | None = None,
) -> DataFrame:
    """The 18 scoring columns: metrics, labels and wave.

    Labels come from recorded ``responses`` when given, else from the live
    ``classifier`` when given, else from the threshold rules.
    """
    if responses is not None:
        labelled = label_from_responses(metrics, responses)
    elif classifier is not None:
        labelled = label_with_classifier(metrics, classifier)
    else:
        labelled = label_with_rules(metrics)
    return add_wave(labelled, rules).select(*SCORING_COLUMNS)


def parse_classifier_labels(responses: DataFrame) -> DataFrame:
    """Each recorded answer with its first allowed label, or null."""
    return responses.select(
        "response_id", "database_name", "schema_name", "model_name", "task", "requested_at",
        first_label(F.col("response")).alias("label"),
    )


def label_disagreements(responses: DataFrame) -> DataFrame:
    """Objects and tasks whose recorded answers give more than one distinct label."""
    parsed = parse_classifier_labels(responses).where(F.col("label").isNotNull())
    return (
        parsed.groupBy("database_name", "schema_name", "model_name", "task")
        .agg(F.count(F.lit(1)).alias("answers"), F.array_sort(F.collect_set("label")).alias("labels"))
        .where(F.size("labels") >= 2)
    )


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL at the default settings, used by the tests.

WAVE_CASE_SQL = """CASE WHEN days_since_last_use > 90 THEN 'DEPRECATE'
            WHEN total_queries_90d > 100 AND downstream_object_count <= 3 THEN 'Wave 1'
            WHEN total_queries_90d > 100 THEN 'Wave 2'
            WHEN total_queries_90d > 20 THEN 'Wave 2'
            ELSE 'Wave 3' END"""

WAVE_RANK_SQL = "CASE migration_wave WHEN 'Wave 1' THEN 0 WHEN 'Wave 2' THEN 1 WHEN 'Wave 3' THEN 2 WHEN 'DEPRECATE' THEN 3 END"

WAVE_NAMES_SQL = "['Wave 1', 'Wave 2', 'Wave 3', 'DEPRECATE']"


def label_sql(col: str) -> str:
    """The first allowed label of a JSON answer in ``col``, or NULL."""
    first = f"json_extract_string({col}, '$.labels[0]')"
    return (
        f"CASE WHEN json_valid({col}) AND json_type({col}) = 'OBJECT' AND json_type({col}, '$.labels') = 'ARRAY'"
        f" AND {first} IN ('HIGH', 'MEDIUM', 'LOW') THEN {first} END"
    )


PARSE_CLASSIFIER_LABELS_SQL = f"""
SELECT response_id, database_name, schema_name, model_name, task, requested_at, {label_sql('response')} AS label
FROM label_responses"""

LABEL_DISAGREEMENTS_SQL = f"""
WITH parsed AS (SELECT database_name, schema_name, model_name, task, {label_sql('response')} AS label FROM label_responses)
SELECT database_name, schema_name, model_name, task, count(*)::BIGINT AS answers, list_sort(list(DISTINCT label)) AS labels
FROM parsed WHERE label IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT label) >= 2"""

LATEST_LABELS_CTE = f"""
ranked_answers AS (
    SELECT *, row_number() OVER (PARTITION BY database_name, schema_name, model_name, task
                                 ORDER BY requested_at DESC, response_id DESC) AS rn
    FROM label_responses
),
latest_labels AS (
    SELECT database_name, schema_name, model_name,
           max(CASE WHEN task = 'impact' THEN {label_sql('response')} END) AS impact_level,
           max(CASE WHEN task = 'risk' THEN {label_sql('response')} END) AS risk_level
    FROM ranked_answers WHERE rn = 1 GROUP BY 1, 2, 3
),
replayed_scoring AS (
    SELECT m.database_name, m.schema_name, m.model_name, m.object_type, m.total_queries_90d, m.distinct_users_90d,
           m.users_list, m.downstream_object_count, m.downstream_objects_list, m.avg_execution_time_ms,
           m.p95_execution_time_ms, m.avg_bytes_scanned, m.error_rate, m.days_since_last_use, m.criticality_score,
           l.impact_level, l.risk_level,
           {WAVE_CASE_SQL.replace('days_since_last_use', 'm.days_since_last_use').replace('total_queries_90d', 'm.total_queries_90d').replace('downstream_object_count', 'm.downstream_object_count')} AS migration_wave
    FROM usage_metrics m
    LEFT JOIN latest_labels l
      ON m.database_name = l.database_name AND m.schema_name = l.schema_name AND m.model_name = l.model_name
)"""

REPLAYED_PREFIX = USAGE_METRICS_PREFIX + "," + LATEST_LABELS_CTE

SCORING_FROM_RESPONSES_SQL = REPLAYED_PREFIX + "\nSELECT * FROM replayed_scoring"

CLASSIFIER_INPUTS_SQL = USAGE_METRICS_PREFIX + """
SELECT database_name, schema_name, model_name, object_type,
       'Model: ' || model_name || ' | Queries (90d): ' || total_queries_90d || ' | Users: ' || distinct_users_90d
           || ' | Downstream deps: ' || downstream_object_count AS impact_text,
       'Model: ' || model_name || ' | Downstream objects: ' || downstream_object_count
           || ' | Avg exec time ms: ' || coalesce(avg_execution_time_ms, 0)::DECIMAL(38, 2)::VARCHAR
           || ' | Error rate: ' || coalesce(error_rate, 0)::DECIMAL(38, 4)::VARCHAR
           || ' | Days since last use: ' || days_since_last_use AS risk_text
FROM usage_metrics"""

MIGRATION_WAVES_SQL = USAGE_METRICS_PREFIX + f"""
SELECT database_name, schema_name, model_name, object_type, total_queries_90d, downstream_object_count,
       days_since_last_use, {WAVE_CASE_SQL} AS migration_wave
FROM usage_metrics"""
