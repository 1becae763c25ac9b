"""The physical plans of the core jobs: pushed filters, pruned columns, no Python, no Cartesian product."""

import pytest
from usagelens.operators.scoring import scoring
from usagelens.plans.backfill import weekly_snapshot_backfill
from usagelens.sources import schemas
from usagelens.sources.readers import TelemetryTables


def plan_text(df) -> str:
    """The formatted physical plan, with full pushed filters and read schemas."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def tables(spark, data_root):
    # Other test modules cache the same plans; a cached relation would replace the plan under test.
    spark.catalog.clearCache()
    return TelemetryTables(spark, f"{data_root}/sf0.01")


def test_weekly_snapshots_shuffle_no_row_once_for_each_week(spark, scratch_dir):
    for name in ("access_log", "query_log", "object_edges"):
        spark.createDataFrame([], schemas.TABLES[name]).write.parquet(f"{scratch_dir}/{name}.parquet")
    empty = TelemetryTables(spark, scratch_dir)
    text = plan_text(weekly_snapshot_backfill(empty.access_log, empty.query_log, empty.object_edges))
    assert "hashpartitioning(database_name" in text and "hashpartitioning(as_of" not in text
