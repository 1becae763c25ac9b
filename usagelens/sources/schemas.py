"""Declared schemas of the telemetry inputs.

Every reader applies one of these instead of inferring a schema, so a file
with an extra or drifting column cannot silently change a job's types.
Times are UTC wall-clock values stored as ``timestamp_ntz``.
"""

from pyspark.sql import types as T

ACCESSED_OBJECT = T.StructType(
    [
        T.StructField("objectDomain", T.StringType()),
        T.StructField("objectName", T.StringType()),
        T.StructField("objectId", T.LongType()),
    ]
)

ACCESS_LOG = T.StructType(
    [
        T.StructField("query_id", T.StringType()),
        T.StructField("query_start_time", T.TimestampNTZType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("base_objects_accessed", T.ArrayType(ACCESSED_OBJECT)),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

QUERY_LOG = T.StructType(
    [
        T.StructField("query_id", T.StringType()),
        T.StructField("query_text", T.StringType()),
        T.StructField("query_type", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("role_name", T.StringType()),
        T.StructField("warehouse_name", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("total_elapsed_time", T.LongType()),
        T.StructField("bytes_scanned", T.LongType()),
        T.StructField("rows_produced", T.LongType()),
        T.StructField("execution_status", T.StringType()),
        T.StructField("error_code", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)

OBJECT_EDGES = T.StructType(
    [
        T.StructField("referenced_database", T.StringType()),
        T.StructField("referenced_schema", T.StringType()),
        T.StructField("referenced_object_name", T.StringType()),
        T.StructField("referenced_object_id", T.LongType()),
        T.StructField("referenced_object_domain", T.StringType()),
        T.StructField("referencing_database", T.StringType()),
        T.StructField("referencing_schema", T.StringType()),
        T.StructField("referencing_object_name", T.StringType()),
        T.StructField("referencing_object_id", T.LongType()),
        T.StructField("referencing_object_domain", T.StringType()),
        T.StructField("dependency_type", T.StringType()),
    ]
)

CATALOG_OBJECTS = T.StructType(
    [
        T.StructField("object_id", T.LongType()),
        T.StructField("database_name", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("object_domain", T.StringType()),
        T.StructField("owner_role", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("last_altered", T.TimestampNTZType()),
        T.StructField("deleted_at", T.TimestampNTZType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("comment", T.StringType()),
    ]
)

LABEL_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("database_name", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("task", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("response", T.StringType()),
    ]
)

# Table name -> declared schema, for readers that take a folder of tables.
TABLES = {
    "access_log": ACCESS_LOG,
    "query_log": QUERY_LOG,
    "object_edges": OBJECT_EDGES,
    "catalog_objects": CATALOG_OBJECTS,
    "label_responses": LABEL_RESPONSES,
}
