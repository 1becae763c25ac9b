"""Streaming jobs: two arrivals with a stop and restart equal the batch answer."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from usagelens.config import PlanConfig
from usagelens.functions.names import IDENTITY
from usagelens.operators.access import flatten_filtered
from usagelens.sources import schemas
from usagelens.sources.readers import TelemetryTables, distinct_by_query_id
from usagelens.streaming import jobs as stream

from fixtures import obj
from oracle import normalise


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return TelemetryTables(spark, f"{data_root}/sf0.01")


def arrive_in_two_drops(df, src, time_col):
    """Split by time into two drops; a copy of some early rows is re-delivered in the second drop."""
    cut = df.agg(F.percentile_approx(time_col, 0.5)).first()[0]
    early, late = df.where(F.col(time_col) <= cut), df.where(F.col(time_col) > cut)
    copies = early.orderBy("query_id").limit(25)
    return (
        lambda: early.coalesce(2).write.parquet(f"{src}/drop-1"),
        lambda: late.unionByName(copies).coalesce(2).write.parquet(f"{src}/drop-2"),
    )


def run_twice(job, df, time_col, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    first, second = arrive_in_two_drops(df, src, time_col)
    first()
    job(src, out, ck)
    second()
    job(src, out, ck)
    return out


def test_a_landed_batch_writes_one_file_a_day(spark, scratch_dir):
    """However many state partitions there are, a small day is one file. The rows are made up for the test."""
    when = F.make_timestamp_ntz(F.lit(2025), F.lit(12), F.col("id") % 3 + 1, F.lit(8), F.lit(0), F.lit(0))
    read = F.array(F.struct(F.lit("Table").alias("objectDomain"), F.lit("D.S.T").alias("objectName"), F.lit(1).cast("bigint").alias("objectId")))
    rows = spark.range(300).select(
        F.concat(F.lit("q"), "id").alias("query_id"), when.alias("query_start_time"), F.lit("ANN").alias("user_name"),
        read.alias("base_objects_accessed"), when.alias("ingested_at"),
    )
    rows.write.parquet(f"{scratch_dir}/src")
    stream.land_access_rows(spark, f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ck")
    landed = spark.read.parquet(f"{scratch_dir}/out")
    assert landed.count() == 300 and len(landed.inputFiles()) == 3


def test_object_reads_equal_batch(spark, tables, scratch_dir):
    out = run_twice(lambda s, o, c: stream.object_reads(spark, s, o, c, max_files_per_trigger=1),
                    tables.access_log, "ingested_at", scratch_dir)
    rows = flatten_filtered(distinct_by_query_id(tables.access_log), PlanConfig())
    want = rows.groupBy(*IDENTITY).agg(F.count_distinct("query_id").alias("queries"), F.max("query_start_time").alias("last_used_at"))
    assert normalise(spark.read.parquet(out).collect()) == normalise(want.collect())


def test_hourly_reads_equal_batch(spark, tables, scratch_dir):
    out = run_twice(lambda s, o, c: stream.hourly_object_reads(spark, s, o, c, max_files_per_trigger=1),
                    tables.access_log, "ingested_at", scratch_dir)
    got = stream.read_hourly_object_reads(spark, out)
    deduped = distinct_by_query_id(tables.access_log)
    rows = flatten_filtered(deduped, PlanConfig()).join(deduped.select("query_id", "ingested_at"), "query_id")
    hour = F.date_trunc("hour", "query_start_time").cast("timestamp_ntz")
    on_time = F.col("ingested_at") <= hour + F.expr("INTERVAL 4 HOURS")
    want = rows.groupBy(*IDENTITY, hour.alias("hour_start")).agg(
        F.count_distinct(F.when(on_time, F.col("query_id"))).alias("queries"),
        F.count_distinct(F.when(~on_time, F.col("query_id"))).alias("late_queries"),
    )
    assert normalise(got.collect()) == normalise(want.collect())
    final = stream.read_hourly_object_reads(spark, out, only_final=True)
    assert 0 < final.count() <= got.count()
    assert normalise(stream.read_final_hours(spark, out).collect()) == normalise(final.collect())


def test_hours_ignore_the_session_time_zone(spark, scratch_dir):
    start = datetime(2025, 3, 30, 2, 30)  # an hour that clocks in Berlin skip
    rows = [("q1", start, "ANN", [obj("D.S.T")], start), ("late", datetime(2024, 1, 1), "BOB", [obj("D.S.T")], start)]
    spark.createDataFrame(rows, schemas.ACCESS_LOG).write.parquet(f"{scratch_dir}/src/a")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        stream.hourly_object_reads(spark, f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ck")
        got = stream.read_hourly_object_reads(spark, f"{scratch_dir}/out")
        assert dict(got.dtypes)["hour_start"] == "timestamp_ntz"
        # A first delivery counts however late its file arrives.
        assert {(r.hour_start, r.queries, r.late_queries) for r in got.collect()} == {
            (datetime(2025, 3, 30, 2), 1, 0), (datetime(2024, 1, 1), 0, 1)
        }
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_query_log_landing_keeps_one_row_per_query(spark, tables, scratch_dir):
    out = run_twice(lambda s, o, c: stream.land_query_log(spark, s, o, c, max_files_per_trigger=1),
                    tables.query_log, "start_time", scratch_dir)
    landed = spark.read.parquet(out)
    assert landed.count() == landed.select("query_id").distinct().count() == tables.query_log.select("query_id").distinct().count()


def test_failed_queries_equal_batch(spark, tables, scratch_dir):
    out = run_twice(lambda s, o, c: stream.failed_queries_by_warehouse(spark, s, o, c, max_files_per_trigger=1),
                    tables.query_log, "start_time", scratch_dir)
    q = distinct_by_query_id(tables.query_log).where(F.col("execution_status").isin("FAIL", "INCIDENT"))
    want = q.groupBy("warehouse_name", "error_code").agg(
        F.count("*").alias("failed"), F.count_distinct("user_name").alias("users"), F.max("start_time").alias("last_failure")
    )
    assert normalise(stream.read_failed_queries(spark, out).collect()) == normalise(want.collect())


def test_ingestion_lag_equal_batch(spark, tables, scratch_dir):
    out = run_twice(lambda s, o, c: stream.ingestion_lag(spark, s, o, c, max_files_per_trigger=1),
                    tables.access_log, "ingested_at", scratch_dir)
    a = distinct_by_query_id(tables.access_log)
    lag = F.timestamp_diff("MICROSECOND", F.col("query_start_time"), F.col("ingested_at"))
    want = a.groupBy(F.to_date("ingested_at").alias("ingest_date")).agg(
        F.count("*").alias("rows"),
        F.count_if(lag > 3 * 3600 * 10**6).alias("late_rows"),
        F.floor(F.max(lag) / 60e6).cast("bigint").alias("max_lag_minutes"),
    )
    assert normalise(spark.read.parquet(out).collect()) == normalise(want.collect())


def test_compacted_hourly_reads_equal_full_changelog(spark, tables, scratch_dir):
    src, out, ck, compacted = (f"{scratch_dir}/{d}" for d in ("src", "out", "ck", "compacted"))

    def job():
        stream.hourly_object_reads(spark, src, out, ck, max_files_per_trigger=1)

    first, second = arrive_in_two_drops(tables.access_log, src, "ingested_at")
    assert stream.latest_compaction(spark, compacted) is None
    first()
    job()
    upto = stream.compact_hourly_object_reads(spark, out, compacted)
    assert stream.latest_compaction(spark, compacted) == upto
    second()
    job()
    full = stream.read_hourly_object_reads(spark, out)
    # The snapshot plus the batches after it give the totals of the whole changelog.
    assert normalise(stream.read_hourly_object_reads(spark, out, compacted_dir=compacted).collect()) == normalise(full.collect())
    final = stream.read_hourly_object_reads(spark, out, only_final=True)
    final_compacted = stream.read_hourly_object_reads(spark, out, only_final=True, compacted_dir=compacted)
    assert normalise(final_compacted.collect()) == normalise(final.collect())
    # Compacting again folds the rest in; the result is unchanged.
    assert stream.compact_hourly_object_reads(spark, out, compacted) > upto
    assert normalise(stream.read_hourly_object_reads(spark, out, compacted_dir=compacted).collect()) == normalise(full.collect())
