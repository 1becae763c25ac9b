"""Plan publishing, the metric layer, approximate statistics and list capping."""

import sys
from datetime import date, datetime, time

import pytest
from pyspark import cloudpickle

from usagelens.config import Target
from usagelens.functions.names import IDENTITY
from usagelens.operators import approx, scoring, usage
from usagelens.operators.access import object_access_rows
from usagelens.plans import audits, plan
from usagelens.plans.backfill import SNAPSHOT_COLUMNS
from usagelens.sources import schemas
from usagelens.sources.readers import TelemetryTables

from oracle import normalise

# Python workers cannot import test modules, so this module's functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return TelemetryTables(spark, f"{data_root}/sf0.01")


def test_refresh_twice_gives_same_tables(spark, tables, scratch_dir):
    target = Target(scratch_dir)
    args = (tables.access_log, tables.query_log, tables.object_edges, target)
    first = plan.refresh_plan(*args).collect()
    m1 = normalise(spark.read.parquet(target.path(plan.METRICS_TABLE)).collect())
    p1 = spark.read.parquet(target.path(plan.PLAN_TABLE)).drop("migration_rationale").collect()
    second = plan.refresh_plan(*args).collect()
    assert first == second
    assert [r.summary for r in first][0] == "=== DEPLOYMENT SUMMARY ==="
    assert normalise(spark.read.parquet(target.path(plan.METRICS_TABLE)).collect()) == m1
    assert normalise(spark.read.parquet(target.path(plan.PLAN_TABLE)).drop("migration_rationale").collect()) == normalise(p1)
    assert spark.catalog.tableExists(f"{target.namespace}_{plan.SCORING_VIEW.lower()}")


def stamped_generator():
    # Each text carries a random token, so a second call for the same prompt would show.
    import uuid

    token = uuid.uuid4().hex

    def generate(prompts):
        assert all(p is not None for p in prompts)
        return [f"{token}:{len(p)}" for p in prompts]

    return generate


def test_approximate_statistics_within_bounds(spark, tables):
    rows = object_access_rows(tables.access_log)
    joined = usage.join_query_stats(rows, tables.query_log)
    exact = {tuple(r[:4]): r for r in usage.aggregate_usage(joined).collect()}
    values = {}
    for r in joined.select(*IDENTITY, "total_elapsed_time").collect():
        if r.total_elapsed_time is not None:
            values.setdefault(tuple(r[:4]), []).append(r.total_elapsed_time)
    for r in approx.approx_usage_metrics(joined).collect():
        e = exact[tuple(r[:4])]
        assert r.total_queries_90d == e.total_queries_90d
        assert abs(r.distinct_users_approx - e.distinct_users_90d) <= max(0.05 * e.distinct_users_90d, 0.5)
        vals = sorted(values.get(tuple(r[:4]), []))
        if not vals:
            assert r.p95_approx is None
            continue
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.p95_approx]
        assert ranks and any(abs(k - 0.95 * n) <= max(0.01 * n, 1) for k in ranks)


def test_hot_objects_thresholds(spark, tables):
    rows = object_access_rows(tables.access_log)
    n = rows.count()
    counts = {tuple(r[:4]): r["count"] for r in rows.groupBy(*IDENTITY).count().collect()}
    hot = {tuple(r[:4]): r.reads_approx for r in approx.hot_objects(rows).collect()}
    for k, c in counts.items():
        if c > 0.015 * n:
            assert k in hot
        if c < 0.005 * n:
            assert k not in hot
    assert all(abs(hot[k] - counts[k]) <= 0.005 * n for k in hot)


def test_owner_workload_counts_case_variants_once(spark):
    waved = spark.createDataFrame(
        [
            ("DB", "S", "ORDERS", "Table", 150, 2, "Wave 1"),
            ("db", "s", "orders", "Table", 30, 2, "Wave 2"),
            ("DB", "S", "OLD", "Table", 5, 9, "DEPRECATE"),
            ("DB", "S", "CUSTOMERS", "View", 25, 4, "Wave 2"),
        ],
        "database_name string, schema_name string, model_name string, object_type string,"
        " total_queries_90d long, downstream_object_count long, migration_wave string",
    )
    gone = datetime(2025, 6, 1)
    catalog = spark.createDataFrame(
        [
            (1, "DB", "S", "Orders", "TABLE", "LOADER", None, None, None, 10, 100, None),
            (2, "DB", "S", "OLD", "TABLE", "LOADER", None, None, None, 1, 1, None),
            (3, "DB", "S", "CUSTOMERS", "VIEW", "ANALYST", None, None, None, None, None, None),
            (4, "DB", "S", "CUSTOMERS", "VIEW", "ANALYST", None, None, gone, None, None, None),
            (5, "DB", "S", "NEVER_READ", "TABLE", "ANALYST", None, None, None, 1, 1, None),
            (6, "DB", "S", "ORDERS_COPY", "TABLE", None, None, None, None, 1, 1, None),
        ],
        schemas.CATALOG_OBJECTS,
    )
    got = {r.owner_role: tuple(r)[1:] for r in audits.owner_workload(catalog, waved).collect()}
    # ORDERS: two spellings, earliest wave 1, queries 150 + 30, dependents counted once.
    assert got == {"LOADER": (1, 180, 2), "ANALYST": (1, 25, 4)}
