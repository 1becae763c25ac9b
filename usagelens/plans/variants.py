"""Fallbacks for accounts that lack an input, and list-free detail output.

* Without an access log, stand-in access records come from query text: the
  three-part names after FROM or JOIN, found by one JVM regex per row.
* The detail table moves the user and dependent lists out of the metrics
  rows, one row per member, so no list ever has to fit into one value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import READ_DOMAINS
from ..operators.access import ACCESS_ROWS_CTE, read_columns
from ..sources.readers import distinct_by_query_id

# One identifier of a three-part name: letters, digits, underscore or dollar.
_IDENT = "[A-Za-z0-9_$]+"
# A three-part name after FROM or JOIN (any case) and white space, followed by
# white space, a comma, a closing parenthesis, a semicolon or the end.
NAME_AFTER_FROM_OR_JOIN = rf"(?i)\b(?:FROM|JOIN)\s+({_IDENT}\.{_IDENT}\.{_IDENT})(?:[\s,);]|$)"


def names_in_text(text_col: str = "query_text"):
    """Distinct three-part names after FROM or JOIN, in order of first appearance."""
    return F.array_distinct(F.regexp_extract_all(F.col(text_col), F.lit(NAME_AFTER_FROM_OR_JOIN), 1))


def access_from_query_text(query_log: DataFrame) -> DataFrame:
    """Stand-in access records: one row per query whose text names at least one three-part table."""
    q = distinct_by_query_id(
        query_log.where(F.col("query_text").isNotNull()).select("query_id", "start_time", "user_name", "query_text")
    )
    # The text names a table exactly when the pattern matches; testing that first stops at the first
    # match, where a filter on the extracted list would be pushed below it and extract every name twice.
    found = q.where(F.col("query_text").rlike(NAME_AFTER_FROM_OR_JOIN)).select(
        "query_id",
        F.col("start_time").alias("query_start_time"),
        "user_name",
        names_in_text().alias("_names"),
    )
    return found.select(
        "query_id",
        "query_start_time",
        "user_name",
        F.transform(
            "_names", lambda n: F.struct(F.lit("Table").alias("objectDomain"), n.alias("objectName"))
        ).alias("base_objects_accessed"),
    )


def query_text_coverage(access: DataFrame, query_log: DataFrame) -> DataFrame:
    """How well names parsed from text reproduce the logged accesses, as pair counts.

    A query is compared when its text names at least one three-part table and
    it appears in the access log. Each log is de-duplicated once on query_id;
    the (query, name) pairs of both sides are tagged, unioned and folded by aggregations keyed on query_id, so the regex runs
    once per query text and no pair-level join is needed.
    """
    texts = distinct_by_query_id(
        query_log.where(F.col("query_text").isNotNull()).select("query_id", "start_time", "user_name", "query_text")
    )
    text_pairs = texts.select(
        "query_id", F.explode(names_in_text()).alias("name"), F.lit(_FROM_TEXT).alias("_src")
    ).select("query_id", F.upper("name").alias("name"), "_src")
    a = distinct_by_query_id(read_columns(access).select("query_id", "base_objects_accessed"))
    # Every logged query gives at least one row, so queries without a usable name still count as logged.
    o = F.col("o")
    usable = o.isNotNull() & o["objectDomain"].isin(*READ_DOMAINS) & (F.size(F.split(o["objectName"], r"\.")) == 3)
    logged = a.select("query_id", F.explode_outer("base_objects_accessed").alias("o")).select(
        "query_id",
        F.when(usable, F.upper(o["objectName"])).alias("name"),
        F.when(usable, F.lit(_LOGGED | _IN_ACCESS)).otherwise(F.lit(_IN_ACCESS)).alias("_src"),
    )
    pairs = text_pairs.unionByName(logged).groupBy("query_id", "name").agg(F.bit_or("_src").alias("_m"))
    side = F.col("_m").bitwiseAND(F.lit(_FROM_TEXT | _LOGGED))
    named = F.col("name").isNotNull()
    per_query = pairs.groupBy("query_id").agg(
        F.bool_or(named & (side.bitwiseAND(F.lit(_FROM_TEXT)) > 0)).alias("_has_text"),
        F.bool_or(F.col("_m").bitwiseAND(F.lit(_IN_ACCESS)) > 0).alias("_in_access"),
        F.count_if(named & (side == (_FROM_TEXT | _LOGGED))).alias("_both"),
        F.count_if(named & (side == _LOGGED)).alias("_access_only"),
        F.count_if(named & (side == _FROM_TEXT)).alias("_text_only"),
    )
    compared = per_query.where(F.col("_has_text") & F.col("_in_access"))
    return compared.agg(
        F.count(F.lit(1)).cast("bigint").alias("queries"),
        F.coalesce(F.sum("_both"), F.lit(0)).cast("bigint").alias("both"),
        F.coalesce(F.sum("_access_only"), F.lit(0)).cast("bigint").alias("access_only"),
        F.coalesce(F.sum("_text_only"), F.lit(0)).cast("bigint").alias("text_only"),
    )


# Source tags of the coverage pairs, combined with a bitwise OR per (query, name).
_FROM_TEXT, _LOGGED, _IN_ACCESS = 1, 2, 4


def usage_detail_lists(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per object and member: distinct users of each object and distinct dependents."""
    users = rows.select(
        F.lit("user").alias("kind"), "database_name", "schema_name", "model_name", "object_type",
        F.col("user_name").alias("member"),
    ).distinct()
    dependents = (
        edges.where(F.col("referenced_object_name").isNotNull())
        .select(
            F.lit("dependent").alias("kind"),
            F.col("referenced_database").alias("database_name"),
            F.col("referenced_schema").alias("schema_name"),
            F.col("referenced_object_name").alias("model_name"),
            F.lit(None).cast("string").alias("object_type"),
            F.col("referencing_object_name").alias("member"),
        )
        .distinct()
    )
    return users.unionByName(dependents)



# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL, used by the tests.

_NAMES_FROM_TEXT_CTE = f"""
text_queries AS (
    SELECT DISTINCT query_id, start_time, user_name, query_text FROM query_log WHERE query_text IS NOT NULL
),
text_names AS (
    SELECT query_id, start_time, user_name, regexp_extract_all(query_text, '{NAME_AFTER_FROM_OR_JOIN}', 1) AS l
    FROM text_queries
),
text_access AS (
    SELECT query_id, start_time, user_name, list_filter(l, lambda x, i: list_position(l, x) = i) AS names
    FROM text_names
)"""

ACCESS_FROM_QUERY_TEXT_SQL = "WITH " + _NAMES_FROM_TEXT_CTE + """
SELECT query_id, start_time AS query_start_time, user_name,
       list_transform(names, lambda x: {'objectDomain': 'Table', 'objectName': x}) AS base_objects_accessed
FROM text_access WHERE len(names) > 0"""

QUERY_TEXT_COVERAGE_SQL = "WITH " + _NAMES_FROM_TEXT_CTE + """,
t AS (SELECT DISTINCT query_id, upper(unnest(names)) AS name FROM text_access WHERE len(names) > 0),
a AS (SELECT DISTINCT query_id, base_objects_accessed FROM access_log),
l AS (
    SELECT DISTINCT a.query_id, upper(o.obj.objectName) AS name
    FROM a, LATERAL (SELECT unnest(a.base_objects_accessed) AS obj) o
    WHERE o.obj.objectDomain IN ('Table', 'View', 'Materialized View') AND len(string_split(o.obj.objectName, '.')) = 3
),
c AS (SELECT DISTINCT query_id FROM t WHERE query_id IN (SELECT query_id FROM a)),
tp AS (SELECT * FROM t WHERE query_id IN (SELECT query_id FROM c)),
lp AS (SELECT * FROM l WHERE query_id IN (SELECT query_id FROM c))
SELECT (SELECT count(*) FROM c)::BIGINT AS queries,
       (SELECT count(*) FROM tp JOIN lp USING (query_id, name))::BIGINT AS both,
       (SELECT count(*) FROM lp WHERE NOT EXISTS
           (SELECT 1 FROM tp WHERE tp.query_id = lp.query_id AND tp.name = lp.name))::BIGINT AS access_only,
       (SELECT count(*) FROM tp WHERE NOT EXISTS
           (SELECT 1 FROM lp WHERE tp.query_id = lp.query_id AND tp.name = lp.name))::BIGINT AS text_only"""

USAGE_DETAIL_LISTS_SQL = "WITH " + ACCESS_ROWS_CTE + """
SELECT DISTINCT 'user' AS kind, database_name, schema_name, model_name, object_type, user_name AS member
FROM object_access_rows
UNION ALL
SELECT DISTINCT 'dependent', referenced_database, referenced_schema, referenced_object_name, NULL::VARCHAR,
       referencing_object_name
FROM object_edges WHERE referenced_object_name IS NOT NULL"""
