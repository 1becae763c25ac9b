"""Structured Streaming jobs over arriving telemetry files.

Every job reads new files of a folder with the declared schema, keeps its
progress and state in a checkpoint folder, and can be stopped and started
again: a restart resumes from the last committed batch, so no row is lost
or counted twice. ``trigger(availableNow=True)`` processes what has arrived
in one or more batches and stops, which suits a scheduled refresh.

Re-delivered copies are dropped with a streaming ``dropDuplicates`` on
``query_id``. Its state keeps every id seen, which is what exactness across
any delay requires; use the RocksDB state store so that state lives on
executor disks. Copies agree in every column, so rows that a job doesn't need
are filtered out before. Counts that add up across batches are appended by
each batch and summed when read, so they need no state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import PlanConfig, WaveRules
from ..functions.names import IDENTITY
from ..operators.access import (
    ACCESS_ROW_COLUMNS,
    exclude_service_users,
    flatten_access,
    in_window,
    object_access_rows,
    scope_rows,
    split_and_filter,
    window_bounds,
)
from ..operators.metrics import days_since
from ..sources import schemas

LATE_AFTER_HOURS = 3


def file_stream(
    spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """New files under ``source_dir`` as a stream with a declared schema, oldest first."""
    reader = spark.readStream.schema(schema).format(fmt).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir)


def drop_redelivered(stream: DataFrame) -> DataFrame:
    """Keep the first row of each ``query_id`` across all batches."""
    return stream.dropDuplicates(["query_id"])


def _run_batches(
    stream: DataFrame, checkpoint_dir: str, write: Callable[[DataFrame, int], None], mode: str = "append"
) -> StreamingQuery:
    """Hand each batch to ``write`` until everything that has arrived is processed.

    A stream runs without adaptive execution, which must not change the number of its state partitions. Writing a batch
    may use it, and needs it: without it a rebalance does nothing, and every state partition writes files of its own.
    """

    def write_adaptively(batch: DataFrame, batch_id: int) -> None:
        conf, name = batch.sparkSession.conf, "spark.sql.adaptive.enabled"
        before = conf.get(name)
        conf.set(name, "true")
        try:
            write(batch, batch_id)
        finally:
            conf.set(name, before)

    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_dir)
    query = writer.foreachBatch(write_adaptively).trigger(availableNow=True).start()
    return run_available(query)


def distinct_objects_per_row(stream: DataFrame, cfg: PlanConfig) -> DataFrame:
    """One row per query and distinct read object (identity columns), stateless per row."""
    objs = F.array_distinct(
        F.transform(
            F.filter(
                "base_objects_accessed",
                lambda o: o["objectDomain"].isin(*cfg.read_domains)
                & (F.split_part(o["objectName"], F.lit("."), F.lit(3)) != ""),
            ),
            lambda o: F.struct(
                F.split_part(o["objectName"], F.lit("."), F.lit(1)).alias("database_name"),
                F.split_part(o["objectName"], F.lit("."), F.lit(2)).alias("schema_name"),
                F.split_part(o["objectName"], F.lit("."), F.lit(3)).alias("model_name"),
                o["objectDomain"].alias("object_type"),
            ),
        )
    )
    rows = exclude_service_users(stream, cfg).select(
        "query_id", "query_start_time", "user_name", "ingested_at", F.explode(objs).alias("o")
    )
    flat = rows.select("query_id", "query_start_time", "user_name", "ingested_at", *[F.col(f"o.{c}").alias(c) for c in IDENTITY])
    return scope_rows(flat, cfg)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait until a started ``availableNow`` query has processed everything and stopped."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# ---------------------------------------------------------------------------
# Landing

def land_access_rows(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    cfg: PlanConfig = PlanConfig(),
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Flatten new access files into a start-date partitioned Parquet table, once per query id.

    The rows are those of the access-row step without its time window. A batch
    replaces its own files only, so a retried batch leaves each row once; its
    rows are rebalanced over tasks by their number, so a busy day takes many.
    """
    stream = drop_redelivered(exclude_service_users(file_stream(spark, source_dir, schemas.ACCESS_LOG, max_files_per_trigger), cfg))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = scope_rows(split_and_filter(flatten_access(batch), cfg), cfg)
        rows = rows.withColumns({"start_date": F.to_date("query_start_time"), "batch_id": F.lit(batch_id)})
        rows.hint("rebalance", "start_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "start_date", "batch_id"
        ).parquet(table_dir)

    return _run_batches(stream, checkpoint_dir, write)


def read_landed_rows(spark: SparkSession, table_dir: str, cfg: PlanConfig = PlanConfig()) -> DataFrame:
    """The landed access rows inside the window; the date predicate prunes partitions."""
    lo, hi = window_bounds(cfg.as_of, cfg.days)
    landed = spark.read.parquet(table_dir)
    return landed.where(
        F.col("start_date").between(F.lit(lo.date()), F.lit(hi.date()))
        & in_window(F.col("query_start_time"), cfg.as_of, cfg.days)
    ).select(*ACCESS_ROW_COLUMNS)


def land_query_log(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each query-log row whose ``query_id`` was never appended before."""
    stream = drop_redelivered(file_stream(spark, source_dir, schemas.QUERY_LOG, max_files_per_trigger))
    query = (
        stream.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    return run_available(query)


# ---------------------------------------------------------------------------
# Running aggregates published after each batch

def _replace_each_batch(table_dir: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_dir)

    return write


def _start_complete(agg: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    query = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_replace_each_batch(table_dir))
        .trigger(availableNow=True)
        .start()
    )
    return run_available(query)


def object_reads(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    cfg: PlanConfig = PlanConfig(),
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running per-object query counts and last use, republished after every batch.

    Each query contributes one row per distinct object it read, so a plain
    streaming count equals the distinct query count; the state holds one
    row per object.
    """
    stream = drop_redelivered(exclude_service_users(file_stream(spark, source_dir, schemas.ACCESS_LOG, max_files_per_trigger), cfg))
    agg = distinct_objects_per_row(stream, cfg).groupBy(*IDENTITY).agg(
        F.count(F.lit(1)).cast("bigint").alias("queries"),
        F.max("query_start_time").alias("last_used_at"),
    )
    return _start_complete(agg, table_dir, checkpoint_dir)


def deprecated_objects(access: DataFrame, cfg: PlanConfig, idle_days: int = WaveRules().idle_days) -> DataFrame:
    """The objects that a plan made at ``cfg.as_of`` marks for deprecation: read in the window, but not lately."""
    last = object_access_rows(access, cfg).groupBy(*IDENTITY).agg(F.max("query_start_time").alias("last"))
    return last.where(days_since("last", cfg.as_of) > idle_days).select(*IDENTITY)


def watch_objects(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    watched: DataFrame,
    cfg: PlanConfig,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Reads of the ``watched`` objects (identity columns) later than ``cfg.as_of``, republished after every batch.

    Only later rows are kept in mind to drop copies, and only watched objects that were read have state. ``watched``
    must stay the same for as long as the checkpoint is used, so it should be a stored table.
    """
    log = file_stream(spark, source_dir, schemas.ACCESS_LOG, max_files_per_trigger)
    later = log.where(F.col("query_start_time") > F.lit(cfg.as_of).cast("timestamp_ntz"))
    reads = distinct_objects_per_row(drop_redelivered(exclude_service_users(later, cfg)), cfg)
    agg = reads.join(watched, list(IDENTITY)).groupBy(*IDENTITY).agg(
        F.count(F.lit(1)).cast("bigint").alias("queries"),
        F.min("query_start_time").alias("first_read_at"),
        F.max("query_start_time").alias("last_read_at"),
    )
    return _start_complete(agg, table_dir, checkpoint_dir)


def ingestion_lag(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per ingestion date: rows landed, rows later than three hours, and the largest lag in minutes."""
    stream = drop_redelivered(file_stream(spark, source_dir, schemas.ACCESS_LOG, max_files_per_trigger))
    lag_us = F.timestamp_diff("MICROSECOND", F.col("query_start_time"), F.col("ingested_at"))
    agg = (
        stream.select(F.to_date("ingested_at").alias("ingest_date"), lag_us.alias("_lag"))
        .groupBy("ingest_date")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_if(F.col("_lag") > F.lit(LATE_AFTER_HOURS * 3600 * 1_000_000)).cast("bigint").alias("late_rows"),
            F.floor(F.max("_lag") / F.lit(60 * 1_000_000)).cast("bigint").alias("max_lag_minutes"),
        )
    )
    return _start_complete(agg, table_dir, checkpoint_dir)


FAILED_STATUSES = ("FAIL", "INCIDENT")


def failed_queries_by_warehouse(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each batch's failed queries per warehouse, error code and user; see :func:`read_failed_queries`."""
    log = file_stream(spark, source_dir, schemas.QUERY_LOG, max_files_per_trigger)
    failed = drop_redelivered(log.where(F.col("execution_status").isin(*FAILED_STATUSES)))

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("warehouse_name", "error_code", "user_name").agg(
            F.count(F.lit(1)).alias("failed"), F.max("start_time").alias("last_failure")
        )
        counts.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    return _run_batches(failed, checkpoint_dir, write)


def read_failed_queries(spark: SparkSession, table_dir: str) -> DataFrame:
    """Failed queries, distinct users and last failure per warehouse and error code, so far."""
    per_user = spark.read.parquet(table_dir).groupBy("warehouse_name", "error_code", "user_name").agg(
        F.sum("failed").alias("failed"), F.max("last_failure").alias("last_failure")
    )
    return per_user.groupBy("warehouse_name", "error_code").agg(
        F.sum("failed").cast("bigint").alias("failed"),
        F.count("user_name").cast("bigint").alias("users"),
        F.max("last_failure").alias("last_failure"),
    )


# ---------------------------------------------------------------------------
# Accesses with the performance of their query

ACCESS = ("query_start_time", "user_name", "base_objects_accessed")
PERFORMANCE = ("total_elapsed_time", "bytes_scanned", "rows_produced", "execution_status")


def access_performance(
    spark: SparkSession,
    access_dir: str,
    query_log_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Join both logs on ``query_id`` while they arrive; see :func:`read_access_performance`.

    Either row of a query can come first, any time apart, so both sides of every query are kept as state, with the time of
    the batch that brought them. Each batch appends just the accesses that it brought or completed, so an access is written
    with its performance only once. Copies find their query's state and change nothing.
    """
    batch_time = F.current_timestamp()  # one time for all rows of a batch, also when the batch is run again

    def side(source: str, schema, name: str, columns: tuple[str, ...]) -> DataFrame:
        rows = file_stream(spark, source, schema, max_files_per_trigger)
        return rows.select("query_id", F.struct(*columns, batch_time.alias("batch_time")).alias(name))

    access = side(access_dir, schemas.ACCESS_LOG, "access", ACCESS)
    log = side(query_log_dir, schemas.QUERY_LOG, "performance", PERFORMANCE)
    sides = (F.first(name, ignorenulls=True).alias(name) for name in ("access", "performance"))
    joined = access.unionByName(log, allowMissingColumns=True).groupBy("query_id").agg(*sides)
    is_new = (F.col("access.batch_time") == batch_time) | (F.col("performance.batch_time") == batch_time)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    return _run_batches(joined.where(F.col("access").isNotNull() & is_new), checkpoint_dir, write, "update")


def read_access_performance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each access so far with its query's performance, which is null until that has arrived."""
    rows = spark.read.parquet(table_dir)
    complete = rows.where("performance is not null")
    # Complete rows stay where they are; of them, only ids are needed to find the accesses that still wait.
    ids = complete.select(F.col("query_id").alias("complete_id"))
    waiting = rows.where("performance is null").join(ids, F.col("query_id").eqNullSafe(F.col("complete_id")), "left_anti")
    columns = [*(f"access.{c}" for c in ACCESS), *(f"performance.{c}" for c in PERFORMANCE)]
    return complete.unionByName(waiting).select("query_id", *columns)


# ---------------------------------------------------------------------------
# Hourly reads with late-row accounting

def hourly_object_reads(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    cfg: PlanConfig = PlanConfig(),
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per object and start hour: on-time and late distinct queries, appended by each batch.

    A row is on time when it was ingested at most three hours after the end
    of its start hour. The classification is a property of the row, so the
    counts do not depend on how rows fall into batches, and they add up. Each
    batch also keeps the ingestion time it reached: an hour is final once that
    time passes the hour's end plus three hours. After the last batch the hours
    that have become final are published; see :func:`read_final_hours`.
    """
    stream = drop_redelivered(exclude_service_users(file_stream(spark, source_dir, schemas.ACCESS_LOG, max_files_per_trigger), cfg))

    def write(batch: DataFrame, batch_id: int) -> None:
        # Built from date and hour, so that the session's time zone has no part in it.
        hour = F.to_date("query_start_time").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour("query_start_time"))
        rows = distinct_objects_per_row(batch, cfg).withColumn("hour_start", hour)
        on_time = F.col("ingested_at") <= _deadline()
        counts = rows.groupBy(*IDENTITY, "hour_start").agg(
            F.count_if(on_time).cast("bigint").alias("queries"),
            F.count_if(~on_time).cast("bigint").alias("late_queries"),
            F.max("ingested_at").alias("_reached"),
        )
        counts.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    query = _run_batches(stream, checkpoint_dir, write)
    read_hourly_object_reads(spark, table_dir, only_final=True).write.mode("overwrite").parquet(_final_dir(table_dir))
    return query


def _deadline() -> Column:
    """The last ingestion time at which a row of ``hour_start`` is on time."""
    return F.col("hour_start") + F.make_dt_interval(F.lit(0), F.lit(LATE_AFTER_HOURS + 1))


def _final_dir(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}-final"


def read_final_hours(spark: SparkSession, table_dir: str) -> DataFrame:
    """The counts of all hours for which no on-time row can still arrive, as published by the last run."""
    return spark.read.parquet(_final_dir(table_dir))


def _hourly_sums(log: DataFrame) -> DataFrame:
    """The counts of each (object, hour) group over all batches, and the latest ingestion time it saw."""
    return log.groupBy(*IDENTITY, "hour_start").agg(
        F.sum("queries").cast("bigint").alias("queries"),
        F.sum("late_queries").cast("bigint").alias("late_queries"),
        F.max("_reached").alias("_reached"),
    )


def _hourly_log(spark: SparkSession, table_dir: str, compacted_dir: str | None) -> DataFrame:
    """The changelog, with batches already folded into the latest compacted snapshot replaced by it."""
    log = spark.read.parquet(table_dir)
    if compacted_dir is None:
        return log
    upto = latest_compaction(spark, compacted_dir)
    if upto is None:
        return log
    snapshot = spark.read.parquet(f"{compacted_dir}/upto={upto}").withColumn("batch_id", F.lit(upto).cast(log.schema["batch_id"].dataType))
    return snapshot.unionByName(log.where(F.col("batch_id") > upto))


def latest_compaction(spark: SparkSession, compacted_dir: str) -> int | None:
    """The last changelog batch folded into a snapshot under ``compacted_dir``, or None if there is none."""
    try:
        snapshots = spark.read.parquet(compacted_dir)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return snapshots.agg(F.max("upto")).first()[0]


def compact_hourly_object_reads(spark: SparkSession, table_dir: str, compacted_dir: str) -> int:
    """Fold the hourly changelog into one snapshot of sums; returns the last batch id folded in.

    The snapshot is written under ``compacted_dir/upto=<batch id>``. Readers given
    ``compacted_dir`` read that snapshot plus only the newer changelog batches
    (pruned by the ``batch_id`` partition), so reading current totals no longer
    grows with the whole history. The changelog itself is left in place; batches
    up to the returned id may be removed by the owner's retention policy.
    """
    log = _hourly_log(spark, table_dir, compacted_dir)
    upto = log.agg(F.max("batch_id")).first()[0]
    if upto is None:
        raise ValueError(f"no changelog batches under {table_dir}")
    current = _hourly_sums(log).repartition(*IDENTITY)
    current.write.mode("overwrite").parquet(f"{compacted_dir}/upto={upto}")
    return int(upto)


def read_hourly_object_reads(
    spark: SparkSession, table_dir: str, only_final: bool = False, compacted_dir: str | None = None
) -> DataFrame:
    """Current totals per object and hour: the sums over all batches.

    With ``compacted_dir``, the latest snapshot written by
    ``compact_hourly_object_reads`` replaces the batches it folded in.
    """
    log = _hourly_log(spark, table_dir, compacted_dir)
    out = _hourly_sums(log).drop("_reached")
    if only_final:
        reached = log.agg(F.max("_reached")).first()[0]
        out = out.where(_deadline() <= F.lit(reached).cast("timestamp_ntz"))
    return out
