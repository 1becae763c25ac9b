"""The metrics table, its parts and its variants against the plain row-by-row calculation."""

from fractions import Fraction

import pytest

import plain_usage
from oracle import normalise
from usagelens.config import PlanConfig
from usagelens.plans import jobs
from usagelens.sources.readers import TelemetryTables


def plain(value):
    return float(value) if isinstance(value, Fraction) else value


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def logs(spark, folder):
    tables = TelemetryTables(spark, folder)
    queries = tables.query_log.select("query_id", "total_elapsed_time", "bytes_scanned", "rows_produced", "execution_status")
    return tables.access_log.collect(), queries.collect(), tables.object_edges.collect()


def expected(logs, cfg=PlanConfig()):
    return [tuple(map(plain, row)) for row in plain_usage.usage_metrics(*logs, cfg)]


def test_usage_metrics(spark, folder, logs):
    got = jobs.usage_metrics(spark, folder)
    assert dict(got.dtypes)["last_used_at"] == "timestamp_ntz" and dict(got.dtypes)["avg_bytes_scanned"] == "bigint"
    assert normalise(got.collect()) == normalise(expected(logs))
    stats = {row[:8] + row[9:14] for row in expected(logs)}
    assert normalise(jobs.query_stats_by_object(spark, folder).collect()) == normalise(stats)


def test_variants(spark, folder, logs):
    rows = expected(logs)
    scoped = [r for r in rows if r[0] in ("PROD_DB", "ANALYTICS_DB") and r[1] not in ("STAGING", "TEMP", "RAW")]
    assert normalise(jobs.usage_metrics_scoped(spark, folder).collect()) == normalise(scoped)
    capped = [(*r[:6], r[6][:8000], *r[7:17], r[17] and r[17][:8000], r[18]) for r in rows]
    assert normalise(jobs.capped_name_lists(spark, folder).collect()) == normalise(capped)
    long = expected(logs, PlanConfig(days=180))
    got = jobs.usage_metrics_long_lookback(spark, folder).drop("migration_wave").collect()
    assert normalise(got) == normalise([(*r[:6], r[8], r[14], r[13], r[18]) for r in long])


def test_access_rows_and_dependents(spark, folder, logs):
    rows = [(query, start, user, *identity) for query, start, user, identity in plain_usage.reads(logs[0], PlanConfig())]
    assert normalise(jobs.object_access_rows(spark, folder).collect()) == normalise(rows)
    groups = [
        (*name, len(every), len(views), len(tables), ", ".join(sorted(every)) or None)
        for name, (every, views, tables) in plain_usage.dependents(logs[2]).items()
    ]
    assert normalise(jobs.downstream_metrics(spark, folder).collect()) == normalise(groups)


def test_full_names_with_dots_count_once(spark):
    from usagelens.operators.dependencies import qualified_downstream_counts
    from usagelens.sources import schemas

    edge = lambda schema, name: ("D", "S", "T", 1, "TABLE", "A", schema, name, 2, "VIEW", "BY_ID")
    edges = spark.createDataFrame([edge("B", "C.D"), edge("B.C", "D")], schemas.OBJECT_EDGES)
    assert tuple(qualified_downstream_counts(edges).first())[3:] == (1, 2, True)


def test_rationales_are_generated_once(spark, scratch_dir):
    from usagelens.plans.plan import stored_rationales

    calls = spark.sparkContext.accumulator(0)

    def counting():
        def generate(prompts):
            calls.add(len(prompts))
            return [f"because {p}" for p in prompts]

        return generate

    prompts = spark.createDataFrame([("D", "S", "A", "T", "x"), ("D", "S", "B", "T", None)], "database_name string, schema_name string, model_name string, object_type string, prompt string")
    for _ in range(2):
        got = {r.model_name: r.migration_rationale for r in stored_rationales(prompts, f"{scratch_dir}/texts", counting).collect()}
        assert got == {"A": "because x", "B": None}
    assert calls.value == 1
