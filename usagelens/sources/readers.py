"""Readers for the telemetry inputs, always with a declared schema.

A source is a catalog table name, a file or folder path, or a folder that
holds one ``<name>.parquet`` per table (see :class:`TelemetryTables`). Columns
come back in declared order; Catalyst prunes the unused ones at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from . import schemas


def read_declared(
    spark: SparkSession, source: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read ``source`` with ``schema``: a catalog table, or files of format ``fmt``."""
    if "/" not in source and spark.catalog.tableExists(source):
        df = spark.table(source)
        return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).format(fmt).load(source)


def read_access_log(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Access records: one row per query and the objects it read."""
    return read_declared(spark, source, schemas.ACCESS_LOG, fmt)


def read_query_log(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Per-query performance and status."""
    return read_declared(spark, source, schemas.QUERY_LOG, fmt)


def read_object_edges(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Dependency edges: a referencing object built on a referenced one."""
    return read_declared(spark, source, schemas.OBJECT_EDGES, fmt)


def read_catalog_objects(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Catalog object versions, live and deleted."""
    return read_declared(spark, source, schemas.CATALOG_OBJECTS, fmt)


def read_label_responses(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Recorded answers of the label service."""
    return read_declared(spark, source, schemas.LABEL_RESPONSES, fmt)


def distinct_by_query_id(df: DataFrame) -> DataFrame:
    """Drop re-delivered copies: rows sharing a ``query_id`` are identical, keep one.

    Copies agree in every column, so a hash ``distinct`` after one shuffle by
    ``query_id`` removes them without sorting, and the result stays
    partitioned by ``query_id`` for the join that usually follows.
    """
    return df.repartition("query_id").distinct()


class TelemetryTables:
    """The five inputs kept as ``<folder>/<name>.parquet``, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_declared(self.spark, self.path(name), schemas.TABLES[name])

    @property
    def access_log(self) -> DataFrame:
        return self.read("access_log")

    @property
    def query_log(self) -> DataFrame:
        return self.read("query_log")

    @property
    def object_edges(self) -> DataFrame:
        return self.read("object_edges")

    @property
    def catalog_objects(self) -> DataFrame:
        return self.read("catalog_objects")

    @property
    def label_responses(self) -> DataFrame:
        return self.read("label_responses")
