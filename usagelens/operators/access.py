"""From raw access records to one row per query and read table or view.

The row-level filters (window, user) run before the copy removal and the
flatten, so they reach the Parquet scan and shrink the shuffle; copies are
identical, so filtering first removes the same rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_AS_OF, PlanConfig
from ..functions.names import name_part
from ..sources.readers import distinct_by_query_id

ACCESS_ROW_COLUMNS = (
    "query_id",
    "query_start_time",
    "user_name",
    "database_name",
    "schema_name",
    "model_name",
    "object_type",
)


def window_bounds(as_of: datetime, days: int) -> tuple[datetime, datetime]:
    """Inclusive bounds of the trailing window ``[as_of - days, as_of]``."""
    return as_of - timedelta(days=days), as_of


def in_window(ts: Column, as_of: datetime, days: int) -> Column:
    """True when ``ts`` lies in the inclusive trailing window."""
    lo, hi = window_bounds(as_of, days)
    return ts.between(F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz"))


def is_service_user(user: Column, cfg: PlanConfig) -> Column:
    """True for logins the planner ignores: exact names or LIKE patterns (case-sensitive)."""
    cond = user.isin(*cfg.excluded_users) if cfg.excluded_users else F.lit(False)
    for pattern in cfg.excluded_user_patterns:
        cond = cond | user.like(pattern)
    return cond


def human_user(user: Column, cfg: PlanConfig) -> Column:
    """True for a non-null login that is not a service login."""
    return user.isNotNull() & ~is_service_user(user, cfg)


def filter_lookback(access: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Keep access rows whose start time lies in the trailing window."""
    return access.where(in_window(F.col("query_start_time"), cfg.as_of, cfg.days))


def exclude_service_users(access: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Drop null users and service logins."""
    return access.where(human_user(F.col("user_name"), cfg))


# Accessed objects when they arrive as JSON text or as a VARIANT value (keys are case-sensitive).
ACCESSED_OBJECTS_TYPE = "array<struct<objectDomain:string,objectName:string>>"


def accessed_objects(access: DataFrame) -> Column:
    """The accessed-object array as ``array<struct<objectDomain, objectName>>``.

    Arrays of structs are cut to the two fields read (taking them as arrays
    and zipping lets Parquet skip ``objectId``); JSON text is parsed and
    VARIANT values are cast, both to that type, null when unreadable.
    """
    dtype = access.schema["base_objects_accessed"].dataType
    if isinstance(dtype, T.StringType):
        return F.from_json(F.col("base_objects_accessed"), ACCESSED_OBJECTS_TYPE)
    if isinstance(dtype, T.VariantType):
        return F.try_variant_get(F.col("base_objects_accessed"), "$", ACCESSED_OBJECTS_TYPE)
    return F.arrays_zip(
        F.col("base_objects_accessed.objectDomain").alias("objectDomain"),
        F.col("base_objects_accessed.objectName").alias("objectName"),
    )


def read_columns(access: DataFrame) -> DataFrame:
    """The access columns the planner reads, with each element cut to its domain and name."""
    return access.select("query_id", "query_start_time", "user_name", accessed_objects(access).alias("base_objects_accessed"))


def flatten_access(access: DataFrame) -> DataFrame:
    """One row per accessed element; null and empty arrays give no row, repeats stay."""
    return access.select(
        "query_id",
        "query_start_time",
        "user_name",
        F.explode("base_objects_accessed").alias("obj"),
    ).select(
        "query_id",
        "query_start_time",
        "user_name",
        F.col("obj.objectDomain").alias("object_type"),
        F.col("obj.objectName").alias("object_name_raw"),
    )


def split_and_filter(rows: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Keep read domains, split the dotted name and drop rows without an object part."""
    return (
        rows.where(F.col("object_type").isin(*cfg.read_domains))
        .select(
            "query_id",
            "query_start_time",
            "user_name",
            name_part(F.col("object_name_raw"), 1).alias("database_name"),
            name_part(F.col("object_name_raw"), 2).alias("schema_name"),
            name_part(F.col("object_name_raw"), 3).alias("model_name"),
            "object_type",
        )
        .where(F.col("model_name").isNotNull() & (F.col("model_name") != ""))
    )


def scope_rows(rows: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Optional database allow-list and schema deny-list, compared exactly."""
    if cfg.databases is not None:
        rows = rows.where(F.col("database_name").isin(*cfg.databases))
    if cfg.excluded_schemas is not None:
        rows = rows.where(~F.col("schema_name").isin(*cfg.excluded_schemas))
    return rows


def flatten_filtered(access: DataFrame, cfg: PlanConfig) -> DataFrame:
    """User filter, flatten, domain filter and name split, without the time window.

    The caller is responsible for removing re-delivered copies first.
    """
    return scope_rows(split_and_filter(flatten_access(exclude_service_users(access, cfg)), cfg), cfg)


def object_access_rows(access: DataFrame, cfg: PlanConfig = PlanConfig()) -> DataFrame:
    """One row per query and read table or view within the window, without service logins."""
    return every_access_row(exclude_service_users(access, cfg), cfg)


def every_access_row(access: DataFrame, cfg: PlanConfig = PlanConfig()) -> DataFrame:
    """One row per query and read table or view within the window, whoever ran it."""
    deduped = distinct_by_query_id(read_columns(filter_lookback(access, cfg)))
    rows = split_and_filter(flatten_access(deduped), cfg)
    return scope_rows(rows, cfg).select(*ACCESS_ROW_COLUMNS)


# DuckDB SQL used by the tests. ``stored_access_rows`` is the table that object_access_rows returns.
ACCESS_ROWS_CTE = "object_access_rows AS (SELECT * FROM stored_access_rows)"
