"""Landing raw telemetry files as clean tables, with a quarantine for bad rows.

Each loader reads with the declared schema, splits rows into valid and
invalid by explicit rules, removes re-delivered copies from the valid rows,
and writes both outputs. Invalid rows keep every column plus a ``reason``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .readers import distinct_by_query_id


@dataclass(frozen=True)
class Landed:
    clean: DataFrame
    quarantine: DataFrame


def _first_failed(rules: list[tuple[Column, str]]) -> Column:
    reason = F.lit(None).cast("string")
    for cond, text in reversed(rules):
        reason = F.when(cond, F.lit(text)).otherwise(reason)
    return reason


def split_valid(df: DataFrame, rules: list[tuple[Column, str]]) -> tuple[DataFrame, DataFrame]:
    """Rows that break no rule, and rows with the first broken rule as ``reason``."""
    tagged = df.withColumn("reason", _first_failed(rules))
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def access_rules() -> list[tuple[Column, str]]:
    """An access row needs a query id and a start time."""
    return [
        (F.col("query_id").isNull(), "null query_id"),
        (F.col("query_start_time").isNull(), "null query_start_time"),
    ]


def query_rules() -> list[tuple[Column, str]]:
    """A query-log row needs an id, a start time, a status and a non-negative elapsed time."""
    return [
        (F.col("query_id").isNull(), "null query_id"),
        (F.col("start_time").isNull(), "null start_time"),
        (F.col("execution_status").isNull(), "null execution_status"),
        (F.col("total_elapsed_time") < 0, "negative total_elapsed_time"),
    ]


def edge_rules() -> list[tuple[Column, str]]:
    """An edge needs the name of the object depended on."""
    return [(F.col("referenced_object_name").isNull(), "null referenced_object_name")]


def land_access_log(raw: DataFrame) -> Landed:
    """Valid access rows once per query id; invalid rows quarantined."""
    valid, bad = split_valid(raw, access_rules())
    return Landed(distinct_by_query_id(valid), bad)


def land_query_log(raw: DataFrame) -> Landed:
    """Valid query-log rows once per query id (texts kept whole); invalid rows quarantined."""
    valid, bad = split_valid(raw, query_rules())
    return Landed(distinct_by_query_id(valid), bad)


def land_dependencies(raw: DataFrame) -> Landed:
    """Distinct edges that name the referenced object; the others quarantined."""
    valid, bad = split_valid(raw, edge_rules())
    return Landed(valid.distinct(), bad)


def write_landed(landed: Landed, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write both outputs as Parquet tables and return the stored clean rows."""
    landed.clean.write.mode("overwrite").parquet(clean_path)
    landed.quarantine.write.mode("overwrite").parquet(quarantine_path)
    spark = landed.clean.sparkSession
    return spark.read.schema(landed.clean.schema).parquet(clean_path)


# Equivalent DuckDB SQL of the clean outputs, used by the tests.
LOAD_ACCESS_LOG_SQL = """
SELECT DISTINCT * FROM access_log WHERE query_id IS NOT NULL AND query_start_time IS NOT NULL"""

LOAD_QUERY_LOG_SQL = """
SELECT DISTINCT * FROM query_log
WHERE query_id IS NOT NULL AND start_time IS NOT NULL AND execution_status IS NOT NULL
  AND (total_elapsed_time IS NULL OR total_elapsed_time >= 0)"""

LOAD_DEPENDENCIES_SQL = """
SELECT DISTINCT * FROM object_edges WHERE referenced_object_name IS NOT NULL"""
