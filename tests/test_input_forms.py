"""Accessed objects given as an array of structs, as JSON text or as a VARIANT value."""

import json

from pyspark.sql import functions as F

from usagelens.operators.access import object_access_rows

from fixtures import CFG, edge_case_access


def test_json_text_and_variant_give_the_same_rows(spark):
    structs = edge_case_access(spark)
    as_text = structs.withColumn(
        "base_objects_accessed",
        F.when(F.col("base_objects_accessed").isNotNull(), F.to_json("base_objects_accessed")),
    )
    as_variant = as_text.withColumn("base_objects_accessed", F.try_parse_json("base_objects_accessed"))
    want = sorted(map(tuple, object_access_rows(structs, CFG).collect()))
    assert sorted(map(tuple, object_access_rows(as_text, CFG).collect())) == want
    assert sorted(map(tuple, object_access_rows(as_variant, CFG).collect())) == want


def test_unreadable_text_gives_no_rows(spark):
    # Made-up broken JSON, as a truncated log line would look.
    rows = [("q1", "2024-01-30 08:00:00", "ANN", json.dumps([{"objectDomain": "Table"}])[:-3], "2024-01-30 09:00:00")]
    df = spark.createDataFrame(rows, "query_id string, query_start_time string, user_name string, base_objects_accessed string, ingested_at string")
    df = df.withColumn("query_start_time", F.col("query_start_time").cast("timestamp_ntz"))
    assert object_access_rows(df, CFG).count() == 0
