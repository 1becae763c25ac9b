"""Published result tables: the metrics snapshot, the plan and detail tables.

A snapshot is a Parquet table at ``<root>/<database>/<schema>/<table>``,
registered in the session catalog under ``<database>_<schema>.<table>``.
Each write replaces the whole table. Parquet has no atomic replace, so a
reader racing a refresh can see a partial table; schedule readers after
the refresh or use a table format with atomic commits.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ..config import Target

log = logging.getLogger(__name__)


def ensure_namespace(spark: SparkSession, target: Target) -> None:
    """Create the target namespace if it does not exist yet."""
    location = f"{target.root.rstrip('/')}/{target.database}/{target.schema}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{target.namespace}` LOCATION '{location}'")


def write_snapshot(df: DataFrame, target: Target, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace ``table`` with ``df`` and return a DataFrame that reads the stored rows."""
    spark = df.sparkSession
    ensure_namespace(spark, target)
    name = f"`{target.namespace}`.`{table.lower()}`"
    writer = df.write.mode("overwrite").format("parquet").option("path", target.path(table))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return read_snapshot(spark, target, table)


def read_snapshot(spark: SparkSession, target: Target, table: str) -> DataFrame:
    """Read a published table: from the catalog when registered, else from its folder."""
    name = f"{target.namespace}.{table.lower()}"
    if spark.catalog.tableExists(name):
        spark.catalog.refreshTable(name)
        return spark.table(name)
    return spark.read.parquet(target.path(table))


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` for SQL users; evaluated on each read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def count_rows(df: DataFrame, label: str) -> int:
    """Row count of a published table, logged for the refresh report."""
    n = df.count()
    log.info("%s: %d rows", label, n)
    return n
