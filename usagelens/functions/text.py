"""Texts sent to the label service and the rationale generator.

Integers print in plain decimal, the mean time with two decimals and the
error rate with four, so the same object always yields the same text. A null
part of the rationale request (an unlabelled object) makes the whole request
null, and null requests are never sent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .exact import decimal_text


def _int(c: str) -> Column:
    return F.col(c).cast("bigint").cast("string")


def impact_text() -> Column:
    """Description used to classify business impact."""
    return F.concat(
        F.lit("Model: "), F.col("model_name"),
        F.lit(" | Queries (90d): "), _int("total_queries_90d"),
        F.lit(" | Users: "), _int("distinct_users_90d"),
        F.lit(" | Downstream deps: "), _int("downstream_object_count"),
    )


def risk_text() -> Column:
    """Description used to classify migration risk."""
    return F.concat(
        F.lit("Model: "), F.col("model_name"),
        F.lit(" | Downstream objects: "), _int("downstream_object_count"),
        F.lit(" | Avg exec time ms: "), decimal_text(F.col("avg_execution_time_ms"), 2),
        F.lit(" | Error rate: "), decimal_text(F.col("error_rate"), 4),
        F.lit(" | Days since last use: "), _int("days_since_last_use"),
    )


# First line of every rationale request.
RATIONALE_INSTRUCTION = (
    "Explain in one or two sentences why this object received this migration classification."
)


def rationale_prompt() -> Column:
    """Request asking a generator to explain an object's wave, impact and risk."""
    lines = [
        F.lit(RATIONALE_INSTRUCTION),
        F.concat(F.lit("Object: "), F.col("model_name")),
        F.concat(F.lit("Location: "), F.col("database_name"), F.lit("."), F.col("schema_name")),
        F.concat(F.lit("Queries (90d): "), _int("total_queries_90d")),
        F.concat(F.lit("Distinct users: "), _int("distinct_users_90d")),
        F.concat(F.lit("Downstream dependencies: "), _int("downstream_object_count")),
        F.concat(F.lit("Avg execution time: "), decimal_text(F.col("avg_execution_time_ms"), 2), F.lit("ms")),
        F.concat(F.lit("Days since last use: "), _int("days_since_last_use")),
        F.concat(F.lit("Impact: "), F.col("impact_level")),
        F.concat(F.lit("Risk: "), F.col("risk_level")),
        F.concat(F.lit("Wave: "), F.col("migration_wave")),
    ]
    joined = F.concat(*[x for line in lines for x in (line, F.lit("\n"))][:-1])
    return F.when(F.col("impact_level").isNull() | F.col("risk_level").isNull(), F.lit(None)).otherwise(joined)
