"""Direct (one-hop) dependents of each referenced object.

Dependents are counted by bare name, as the planner always has: one name in
two schemas counts once. The count runs in two steps, first one row per
(group, dependent name) and then per group, so a fact table with thousands of
dependents is spread over many tasks and no distinct aggregate expands rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import qualified

REFERENCED = ("referenced_database", "referenced_schema", "referenced_object_name")
GROUP_NAMES = ("database_name", "schema_name", "object_name")

DOWNSTREAM_COLUMNS = GROUP_NAMES + (
    "downstream_object_count",
    "downstream_view_count",
    "downstream_table_count",
    "downstream_objects_list",
)


def valid_edges(edges: DataFrame) -> DataFrame:
    """Edges that name the object depended on."""
    return edges.where(F.col("referenced_object_name").isNotNull())


def _as_group(df: DataFrame) -> list:
    return [F.col(src).alias(dst) for src, dst in zip(REFERENCED, GROUP_NAMES)]


def downstream_metrics(edges: DataFrame) -> DataFrame:
    """Per exact referenced name: distinct dependents overall, as views, as tables, and their list."""
    per_name = (
        valid_edges(edges)
        .groupBy(*REFERENCED, "referencing_object_name")
        .agg(
            F.max(F.col("referencing_object_domain") == "VIEW").alias("_is_view"),
            F.max(F.col("referencing_object_domain") == "TABLE").alias("_is_table"),
        )
    )
    named = F.col("referencing_object_name").isNotNull()
    return per_name.groupBy(*REFERENCED).agg(
        F.count("referencing_object_name").cast("bigint").alias("downstream_object_count"),
        F.count_if(named & F.coalesce(F.col("_is_view"), F.lit(False))).cast("bigint").alias("downstream_view_count"),
        F.count_if(named & F.coalesce(F.col("_is_table"), F.lit(False))).cast("bigint").alias("downstream_table_count"),
        F.array_sort(F.collect_list("referencing_object_name")).alias("_names"),
    ).select(
        *_as_group(per_name),
        "downstream_object_count",
        "downstream_view_count",
        "downstream_table_count",
        F.when(F.size("_names") > 0, F.array_join("_names", ", ")).alias("downstream_objects_list"),
    )


def qualified_downstream_counts(edges: DataFrame) -> DataFrame:
    """Dependents counted by full ``db.schema.name`` next to the bare-name count."""
    full = qualified(F.col("referencing_database"), F.col("referencing_schema"), F.col("referencing_object_name"))
    # Names may hold dots, so two dependents can share a full name without sharing the bare one.
    counts = valid_edges(edges).groupBy(*REFERENCED).agg(
        F.count_distinct(full).alias("qualified_count"), F.count_distinct("referencing_object_name").alias("bare_count")
    )
    return counts.select(
        *_as_group(counts),
        F.col("qualified_count").cast("bigint"),
        F.col("bare_count").cast("bigint"),
        (F.col("qualified_count") != F.col("bare_count")).alias("differs"),
    )


def dependency_case_variants(edges: DataFrame) -> DataFrame:
    """Referenced objects spelled in more than one letter case."""
    spelling = qualified(*[F.col(c) for c in REFERENCED])
    return (
        valid_edges(edges)
        .select(*[F.upper(c).alias(a) for c, a in zip(REFERENCED, GROUP_NAMES)], spelling.alias("_spelling"))
        .distinct()
        .groupBy(*GROUP_NAMES)
        .agg(F.array_sort(F.collect_list("_spelling")).alias("spellings"))
        .where(F.size("spellings") > 1)
    )


def dependency_only_metrics(edges: DataFrame, dependents_weight: int = 20) -> DataFrame:
    """Rank referenced objects by their dependents alone, for accounts without access history."""
    deps = downstream_metrics(edges)
    return deps.select(
        "database_name",
        "schema_name",
        F.col("object_name").alias("model_name"),
        "downstream_object_count",
        "downstream_view_count",
        "downstream_table_count",
        "downstream_objects_list",
        (F.col("downstream_object_count") * F.lit(dependents_weight)).cast("double").alias("criticality_score"),
    ).where(F.col("downstream_object_count") > 0)


# DuckDB SQL used by the tests. ``stored_downstream_metrics`` is the table that downstream_metrics returns.
DOWNSTREAM_CTE = "downstream_metrics AS (SELECT * FROM stored_downstream_metrics)"

QUALIFIED_DOWNSTREAM_COUNTS_SQL = """
SELECT referenced_database AS database_name, referenced_schema AS schema_name,
       referenced_object_name AS object_name,
       count(DISTINCT referencing_database || '.' || referencing_schema || '.' || referencing_object_name)::BIGINT
           AS qualified_count,
       count(DISTINCT referencing_object_name)::BIGINT AS bare_count,
       count(DISTINCT referencing_database || '.' || referencing_schema || '.' || referencing_object_name)
           <> count(DISTINCT referencing_object_name) AS differs
FROM object_edges
WHERE referenced_object_name IS NOT NULL
GROUP BY 1, 2, 3
"""

DEPENDENCY_CASE_VARIANTS_SQL = """
SELECT upper(referenced_database) AS database_name, upper(referenced_schema) AS schema_name,
       upper(referenced_object_name) AS object_name,
       list_sort(list(DISTINCT referenced_database || '.' || referenced_schema || '.' || referenced_object_name))
           AS spellings
FROM object_edges
WHERE referenced_object_name IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(DISTINCT referenced_database || '.' || referenced_schema || '.' || referenced_object_name) > 1
"""

DEPENDENCY_ONLY_METRICS_SQL = (
    "WITH " + DOWNSTREAM_CTE + """
SELECT database_name, schema_name, object_name AS model_name, downstream_object_count, downstream_view_count,
       downstream_table_count, downstream_objects_list, (downstream_object_count * 20)::DOUBLE AS criticality_score
FROM downstream_metrics WHERE downstream_object_count > 0"""
)
