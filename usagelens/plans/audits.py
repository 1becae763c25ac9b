"""Audits that explain or question the plan before anyone migrates.

They look at what the usage metrics hide: accesses without performance
data, objects nobody read, logins the filter drops, failure causes, and
dependencies that the wave order would break. Joins against object sets use
upper-cased names, the same matching the metrics use for dependents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import PlanConfig
from ..functions.names import IDENTITY, name_part
from ..operators.access import ACCESS_ROWS_CTE, filter_lookback, is_service_user, read_columns
from ..operators.dependencies import DOWNSTREAM_CTE
from ..operators.scoring import WAVE_NAMES_SQL, WAVE_RANK_SQL, wave_of_rank, wave_rank
from ..operators.usage import is_failure, query_stats
from ..sources.readers import distinct_by_query_id
from .reports import WAVED_PREFIX

_UPPER_NAMES = ("_u_db", "_u_schema", "_u_name")


def _upper_names(df: DataFrame, db: str, schema: str, name: str) -> DataFrame:
    return df.withColumns({"_u_db": F.upper(db), "_u_schema": F.upper(schema), "_u_name": F.upper(name)})


def read_name_set(rows: DataFrame) -> DataFrame:
    """Distinct upper-cased (database, schema, object) names of access rows."""
    return rows.select(
        F.upper("database_name").alias("_u_db"),
        F.upper("schema_name").alias("_u_schema"),
        F.upper("model_name").alias("_u_name"),
    ).distinct()


def access_without_query_stats(rows: DataFrame, query_log: DataFrame) -> DataFrame:
    """Per object with unmatched rows: all rows, rows without a query-log row, and their distinct queries."""
    ids = query_log.select("query_id").distinct().withColumn("_matched", F.lit(True))
    joined = rows.join(ids, "query_id", "left")
    unmatched = F.col("_matched").isNull()
    return (
        joined.groupBy(*IDENTITY)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_if(unmatched).cast("bigint").alias("unmatched_rows"),
            F.count_distinct(F.when(unmatched, F.col("query_id"))).cast("bigint").alias("unmatched_queries"),
        )
        .where(F.col("unmatched_rows") > 0)
    )


def unread_objects_with_dependents(deps: DataFrame, rows: DataFrame) -> DataFrame:
    """Dependency groups whose object no access row in the window read (names compared ignoring case)."""
    groups = _upper_names(deps, "database_name", "schema_name", "object_name")
    unread = groups.join(read_name_set(rows), list(_UPPER_NAMES), "left_anti")
    return unread.select("database_name", "schema_name", "object_name", "downstream_object_count", "downstream_objects_list")


def never_read_catalog_objects(catalog: DataFrame, rows: DataFrame) -> DataFrame:
    """Live catalog objects no access row in the window read, whatever their type."""
    live = _upper_names(catalog.where(F.col("deleted_at").isNull()), "database_name", "schema_name", "object_name")
    unread = live.join(read_name_set(rows), list(_UPPER_NAMES), "left_anti")
    return unread.select(
        "object_id", "database_name", "schema_name", "object_name", "object_domain",
        "created_at", "last_altered", "bytes",
    )


def object_waves(waved: DataFrame) -> DataFrame:
    """One wave per exact object identity (the earliest when rows repeat)."""
    return waved.groupBy(*IDENTITY).agg(F.min(wave_rank()).alias("_wave_rank"))


def users_by_wave(rows: DataFrame, waved: DataFrame) -> DataFrame:
    """Per user and wave: distinct objects the user read in that wave."""
    waves = object_waves(waved)
    joined = rows.select("user_name", *IDENTITY).distinct().join(waves, list(IDENTITY))
    return joined.groupBy("user_name", wave_of_rank(F.col("_wave_rank")).alias("migration_wave")).agg(
        F.count(F.lit(1)).cast("bigint").alias("objects")
    )


def wave_user_reach(rows: DataFrame, waved: DataFrame) -> DataFrame:
    """Per wave: distinct users reading it and its distinct objects."""
    waves = object_waves(waved).withColumn("migration_wave", wave_of_rank(F.col("_wave_rank")))
    readers = (
        rows.select("user_name", *IDENTITY).distinct().join(waves, list(IDENTITY))
        .groupBy("migration_wave").agg(F.count_distinct("user_name").cast("bigint").alias("users"))
    )
    objects = waves.groupBy("migration_wave").agg(F.count(F.lit(1)).cast("bigint").alias("objects"))
    return objects.join(readers, "migration_wave", "left").select(
        "migration_wave", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"), "objects"
    )


def excluded_service_activity(access: DataFrame, cfg: PlanConfig = PlanConfig()) -> DataFrame:
    """Logins the user rule drops in the window, why, and the activity they carry."""
    windowed = distinct_by_query_id(read_columns(filter_lookback(access, cfg)))
    user = F.col("user_name")
    exact = user.isin(*cfg.excluded_users) if cfg.excluded_users else F.lit(False)
    reason = (
        F.when(user.isNull(), "null user")
        .when(exact, "excluded name")
        .when(is_service_user(user, cfg), "name pattern")
    )
    usable = F.filter(
        "base_objects_accessed",
        lambda obj: obj["objectDomain"].isin(*cfg.read_domains) & (name_part(obj["objectName"], 3) != ""),
    )
    dropped = windowed.select("user_name", reason.alias("reason"), F.array_size(usable).alias("objects"))
    return dropped.where(F.col("reason").isNotNull()).groupBy("user_name", "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("queries"),
        F.coalesce(F.sum("objects"), F.lit(0)).cast("bigint").alias("objects_read"),
    )


def errors_by_object_and_code(rows: DataFrame, query_log: DataFrame) -> DataFrame:
    """Per object and error code: failed queries and the distinct failure statuses."""
    q = distinct_by_query_id(query_log.select("query_id", "execution_status", "error_code"))
    failed = rows.join(q, "query_id").where(is_failure())
    # One row per object, code and query first: a plain count then gives the distinct queries.
    per_query = failed.select(*IDENTITY, "error_code", "query_id", "execution_status").distinct()
    return per_query.groupBy(*IDENTITY, "error_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("failed_queries"),
        F.array_sort(F.collect_set("execution_status")).alias("statuses"),
    )


def _earliest_wave_by_upper_name(waved: DataFrame) -> DataFrame:
    return (
        _upper_names(waved, "database_name", "schema_name", "model_name")
        .groupBy(*_UPPER_NAMES)
        .agg(F.min(wave_rank()).alias("_wave_rank"))
    )


def waves_by_owner(catalog: DataFrame, waved: DataFrame) -> DataFrame:
    """How live catalog objects split across owners and waves (UNUSED when never read)."""
    live = _upper_names(catalog.where(F.col("deleted_at").isNull()), "database_name", "schema_name", "object_name")
    joined = live.join(_earliest_wave_by_upper_name(waved), list(_UPPER_NAMES), "left")
    wave = F.coalesce(wave_of_rank(F.col("_wave_rank")), F.lit("UNUSED"))
    return joined.groupBy("owner_role", wave.alias("migration_wave")).agg(
        F.count(F.lit(1)).cast("bigint").alias("objects")
    )


def wave_dependency_conflicts(edges: DataFrame, waved: DataFrame) -> DataFrame:
    """Dependencies whose dependent object is scheduled before the object it is built on."""
    waves = _earliest_wave_by_upper_name(waved)
    e = edges.where(F.col("referenced_object_name").isNotNull()).select(
        F.upper("referencing_database").alias("referencing_database"),
        F.upper("referencing_schema").alias("referencing_schema"),
        F.upper("referencing_object_name").alias("referencing_object_name"),
        F.upper("referenced_database").alias("referenced_database"),
        F.upper("referenced_schema").alias("referenced_schema"),
        F.upper("referenced_object_name").alias("referenced_object_name"),
    ).distinct()
    ing = waves.select(
        F.col("_u_db").alias("referencing_database"), F.col("_u_schema").alias("referencing_schema"),
        F.col("_u_name").alias("referencing_object_name"), F.col("_wave_rank").alias("_ing"),
    )
    ed = waves.select(
        F.col("_u_db").alias("referenced_database"), F.col("_u_schema").alias("referenced_schema"),
        F.col("_u_name").alias("referenced_object_name"), F.col("_wave_rank").alias("_ed"),
    )
    joined = (
        e.join(ing, ["referencing_database", "referencing_schema", "referencing_object_name"])
        .join(ed, ["referenced_database", "referenced_schema", "referenced_object_name"])
        .where(F.col("_ing") < F.col("_ed"))
    )
    return joined.select(
        "referencing_database", "referencing_schema", "referencing_object_name",
        wave_of_rank(F.col("_ing")).alias("referencing_wave"),
        "referenced_database", "referenced_schema", "referenced_object_name",
        wave_of_rank(F.col("_ed")).alias("referenced_wave"),
    )


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL at the default settings, used by the tests.

_RANKED = WAVED_PREFIX + f""",
object_rank AS (
    SELECT database_name, schema_name, model_name, object_type, min({WAVE_RANK_SQL}) AS r
    FROM waved GROUP BY 1, 2, 3, 4
),
upper_rank AS (
    SELECT upper(database_name) AS u1, upper(schema_name) AS u2, upper(model_name) AS u3, min({WAVE_RANK_SQL}) AS r
    FROM waved GROUP BY 1, 2, 3
)"""

ACCESS_WITHOUT_QUERY_STATS_SQL = "WITH " + ACCESS_ROWS_CTE + """,
q AS (SELECT DISTINCT query_id FROM query_log)
SELECT r.database_name, r.schema_name, r.model_name, r.object_type, count(*)::BIGINT AS rows,
       (count(*) FILTER (WHERE q.query_id IS NULL))::BIGINT AS unmatched_rows,
       count(DISTINCT CASE WHEN q.query_id IS NULL THEN r.query_id END)::BIGINT AS unmatched_queries
FROM object_access_rows r LEFT JOIN q ON r.query_id = q.query_id
GROUP BY 1, 2, 3, 4 HAVING count(*) FILTER (WHERE q.query_id IS NULL) > 0"""

UNREAD_OBJECTS_WITH_DEPENDENTS_SQL = "WITH " + ACCESS_ROWS_CTE + "," + DOWNSTREAM_CTE + """
SELECT d.database_name, d.schema_name, d.object_name, d.downstream_object_count, d.downstream_objects_list
FROM downstream_metrics d
WHERE NOT EXISTS (SELECT 1 FROM object_access_rows r
                  WHERE upper(r.database_name) = upper(d.database_name) AND upper(r.schema_name) = upper(d.schema_name)
                    AND upper(r.model_name) = upper(d.object_name))"""

NEVER_READ_CATALOG_OBJECTS_SQL = "WITH " + ACCESS_ROWS_CTE + """
SELECT c.object_id, c.database_name, c.schema_name, c.object_name, c.object_domain, c.created_at, c.last_altered, c.bytes
FROM catalog_objects c
WHERE c.deleted_at IS NULL
  AND NOT EXISTS (SELECT 1 FROM object_access_rows r
                  WHERE upper(r.database_name) = upper(c.database_name) AND upper(r.schema_name) = upper(c.schema_name)
                    AND upper(r.model_name) = upper(c.object_name))"""

USERS_BY_WAVE_SQL = _RANKED + f"""
SELECT u.user_name, list_extract({WAVE_NAMES_SQL}, o.r + 1) AS migration_wave, count(*)::BIGINT AS objects
FROM (SELECT DISTINCT user_name, database_name, schema_name, model_name, object_type FROM object_access_rows) u
JOIN object_rank o USING (database_name, schema_name, model_name, object_type)
GROUP BY 1, 2"""

WAVE_USER_REACH_SQL = _RANKED + f"""
SELECT list_extract({WAVE_NAMES_SQL}, o.r + 1) AS migration_wave,
       count(DISTINCT u.user_name)::BIGINT AS users,
       count(DISTINCT (o.database_name, o.schema_name, o.model_name, o.object_type))::BIGINT AS objects
FROM object_rank o
LEFT JOIN (SELECT DISTINCT user_name, database_name, schema_name, model_name, object_type FROM object_access_rows) u
  USING (database_name, schema_name, model_name, object_type)
GROUP BY 1"""

EXCLUDED_SERVICE_ACTIVITY_SQL = """
WITH w AS (
    SELECT DISTINCT query_id, query_start_time, user_name, base_objects_accessed FROM access_log
    WHERE query_start_time BETWEEN TIMESTAMP '2025-10-03 00:00:00' AND TIMESTAMP '2026-01-01 00:00:00'
),
d AS (
    SELECT *, CASE WHEN user_name IS NULL THEN 'null user'
                   WHEN user_name IN ('SYSTEM') THEN 'excluded name'
                   WHEN user_name LIKE '%_SERVICE' OR user_name LIKE 'SYS_%' THEN 'name pattern' END AS reason
    FROM w
),
q AS (SELECT user_name, reason, count(*) AS queries FROM d WHERE reason IS NOT NULL GROUP BY 1, 2),
e AS (
    SELECT d.user_name, count(*) AS n
    FROM d, LATERAL (SELECT unnest(d.base_objects_accessed) AS obj) o
    WHERE d.reason IS NOT NULL AND o.obj.objectDomain IN ('Table', 'View', 'Materialized View')
      AND split_part(o.obj.objectName, '.', 3) <> ''
    GROUP BY 1
)
SELECT q.user_name, q.reason, q.queries::BIGINT AS queries, coalesce(e.n, 0)::BIGINT AS objects_read
FROM q LEFT JOIN e ON q.user_name IS NOT DISTINCT FROM e.user_name"""

ERRORS_BY_OBJECT_AND_CODE_SQL = "WITH " + ACCESS_ROWS_CTE + """,
q AS (SELECT DISTINCT query_id, execution_status, error_code FROM query_log)
SELECT r.database_name, r.schema_name, r.model_name, r.object_type, q.error_code,
       count(DISTINCT r.query_id)::BIGINT AS failed_queries, list_sort(list(DISTINCT q.execution_status)) AS statuses
FROM object_access_rows r JOIN q ON r.query_id = q.query_id
WHERE q.execution_status IS NOT NULL AND q.execution_status <> 'SUCCESS'
GROUP BY 1, 2, 3, 4, 5"""

WAVES_BY_OWNER_SQL = _RANKED + f"""
SELECT c.owner_role, coalesce(list_extract({WAVE_NAMES_SQL}, u.r + 1), 'UNUSED') AS migration_wave,
       count(*)::BIGINT AS objects
FROM catalog_objects c
LEFT JOIN upper_rank u
  ON upper(c.database_name) = u.u1 AND upper(c.schema_name) = u.u2 AND upper(c.object_name) = u.u3
WHERE c.deleted_at IS NULL
GROUP BY 1, 2"""

WAVE_DEPENDENCY_CONFLICTS_SQL = _RANKED + f""",
e AS (
    SELECT DISTINCT upper(referencing_database) AS a1, upper(referencing_schema) AS a2,
           upper(referencing_object_name) AS a3, upper(referenced_database) AS b1,
           upper(referenced_schema) AS b2, upper(referenced_object_name) AS b3
    FROM object_edges WHERE referenced_object_name IS NOT NULL
)
SELECT e.a1 AS referencing_database, e.a2 AS referencing_schema, e.a3 AS referencing_object_name,
       list_extract({WAVE_NAMES_SQL}, x.r + 1) AS referencing_wave,
       e.b1 AS referenced_database, e.b2 AS referenced_schema, e.b3 AS referenced_object_name,
       list_extract({WAVE_NAMES_SQL}, y.r + 1) AS referenced_wave
FROM e
JOIN upper_rank x ON e.a1 = x.u1 AND e.a2 = x.u2 AND e.a3 = x.u3
JOIN upper_rank y ON e.b1 = y.u1 AND e.b2 = y.u2 AND e.b3 = y.u3
WHERE x.r < y.r"""


def wave_data_volume(catalog: DataFrame, waved: DataFrame) -> DataFrame:
    """Per wave: live catalog objects and their summed bytes and rows, to size each wave's copy work.

    Objects take their earliest wave by name ignoring case; never-read objects
    are UNUSED. Views have no bytes or rows and add nothing to the sums.
    """
    live = _upper_names(catalog.where(F.col("deleted_at").isNull()), "database_name", "schema_name", "object_name")
    joined = live.join(_earliest_wave_by_upper_name(waved), list(_UPPER_NAMES), "left")
    wave = F.coalesce(wave_of_rank(F.col("_wave_rank")), F.lit("UNUSED"))
    return joined.groupBy(wave.alias("migration_wave")).agg(
        F.count(F.lit(1)).cast("bigint").alias("objects"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("total_rows"),
    )


def owner_workload(catalog: DataFrame, waved: DataFrame) -> DataFrame:
    """Per owning role: live catalog objects to migrate (Waves 1-3), their summed queries and dependents.

    Names match ignoring case. Case variants of one name take their earliest wave and sum
    their queries; their dependent counts are equal (dependencies match ignoring case), so
    one is taken. Objects to deprecate and objects never read carry no migration work.
    """
    per_name = _upper_names(waved, "database_name", "schema_name", "model_name").groupBy(*_UPPER_NAMES).agg(
        F.min(wave_rank()).alias("_wave_rank"),
        F.sum("total_queries_90d").alias("_queries"),
        F.max("downstream_object_count").alias("_dependents"),
    )
    to_move = per_name.where(F.col("_wave_rank") < 3)
    live = _upper_names(catalog.where(F.col("deleted_at").isNull()), "database_name", "schema_name", "object_name")
    return live.join(to_move, list(_UPPER_NAMES)).groupBy("owner_role").agg(
        F.count(F.lit(1)).cast("bigint").alias("objects_to_migrate"),
        F.sum("_queries").cast("bigint").alias("total_queries_90d"),
        F.sum("_dependents").cast("bigint").alias("total_dependents"),
    )


def cross_database_dependencies(edges: DataFrame) -> DataFrame:
    """Dependencies whose two ends lie in different databases (ignoring case), per distinct pair.

    Such objects must move together or be rewired when one database moves first.
    """
    e = edges.where(F.col("referenced_object_name").isNotNull()).select(
        *[F.upper(c).alias(c) for c in (
            "referenced_database", "referenced_schema", "referenced_object_name",
            "referencing_database", "referencing_schema", "referencing_object_name",
        )],
        "referencing_object_domain",
    )
    crossing = e.where(F.col("referenced_database") != F.col("referencing_database"))
    return crossing.groupBy(
        "referenced_database", "referenced_schema", "referenced_object_name",
        "referencing_database", "referencing_schema", "referencing_object_name",
    ).agg(F.array_sort(F.collect_set("referencing_object_domain")).alias("referencing_domains"))


WAVE_DATA_VOLUME_SQL = _RANKED + f"""
SELECT coalesce(list_extract({WAVE_NAMES_SQL}, u.r + 1), 'UNUSED') AS migration_wave, count(*)::BIGINT AS objects,
       coalesce(sum(c.bytes), 0)::BIGINT AS total_bytes, coalesce(sum(c.row_count), 0)::BIGINT AS total_rows
FROM catalog_objects c
LEFT JOIN upper_rank u
  ON upper(c.database_name) = u.u1 AND upper(c.schema_name) = u.u2 AND upper(c.object_name) = u.u3
WHERE c.deleted_at IS NULL
GROUP BY 1"""

OWNER_WORKLOAD_SQL = WAVED_PREFIX + f""",
per_name AS (
    SELECT upper(database_name) AS u1, upper(schema_name) AS u2, upper(model_name) AS u3,
           min({WAVE_RANK_SQL}) AS r, sum(total_queries_90d) AS q, max(downstream_object_count) AS d
    FROM waved GROUP BY 1, 2, 3
)
SELECT c.owner_role, count(*)::BIGINT AS objects_to_migrate, sum(p.q)::BIGINT AS total_queries_90d,
       sum(p.d)::BIGINT AS total_dependents
FROM catalog_objects c
JOIN per_name p ON upper(c.database_name) = p.u1 AND upper(c.schema_name) = p.u2 AND upper(c.object_name) = p.u3
WHERE c.deleted_at IS NULL AND p.r < 3
GROUP BY 1"""

CROSS_DATABASE_DEPENDENCIES_SQL = """
SELECT upper(referenced_database) AS referenced_database, upper(referenced_schema) AS referenced_schema,
       upper(referenced_object_name) AS referenced_object_name, upper(referencing_database) AS referencing_database,
       upper(referencing_schema) AS referencing_schema, upper(referencing_object_name) AS referencing_object_name,
       list_sort(list(DISTINCT referencing_object_domain)) AS referencing_domains
FROM object_edges
WHERE referenced_object_name IS NOT NULL AND upper(referenced_database) <> upper(referencing_database)
GROUP BY 1, 2, 3, 4, 5, 6"""
