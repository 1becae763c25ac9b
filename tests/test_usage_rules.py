"""Usage metrics on hand-computed cases: filters, joins, rounding and the wave rules."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from usagelens.functions.exact import round_ratio
from usagelens.operators.access import object_access_rows
from usagelens.operators.dependencies import downstream_metrics, qualified_downstream_counts
from usagelens.operators.scoring import migration_wave
from usagelens.plans.variants import query_text_coverage
from usagelens.sources import schemas

from fixtures import CFG, edge_case_access, edge_case_edges


def test_access_rows_apply_every_filter(spark):
    rows = object_access_rows(edge_case_access(spark), CFG).collect()
    got = sorted((r.query_id, r.model_name) for r in rows)
    # q2 repeats its element (kept twice) but its re-delivered copy adds nothing.
    assert got == [("q1", "ORDERS"), ("q1", "V1"), ("q2", "ORDERS"), ("q2", "ORDERS"), ("q3", "ORDERS"), ("q6", "EDGE")]


def test_qualified_counts_differ_for_repeated_bare_name(spark):
    rows = {r.object_name: r for r in qualified_downstream_counts(edge_case_edges(spark)).collect()}
    assert (rows["orders"].qualified_count, rows["orders"].bare_count, rows["orders"].differs) == (3, 2, True)
    assert None not in rows


def test_downstream_drops_unnamed_edges(spark):
    names = {r.object_name for r in downstream_metrics(edge_case_edges(spark)).collect()}
    assert names == {"orders", "UNUSED"}


@pytest.mark.parametrize(
    "n,d,places,expected",
    [(1, 8, 2, Decimal("0.13")), (1005, 1000, 2, Decimal("1.01")), (5, 2, 0, Decimal("3")), (-5, 2, 0, Decimal("-3")),
     (2, 3, 4, Decimal("0.6667")), (0, 7, 4, Decimal("0.0000")), (1, 0, 2, None)],
)
def test_round_ratio_is_exact_half_away_from_zero(spark, n, d, places, expected):
    got = spark.range(1).select(round_ratio(F.lit(n), F.lit(d), places).alias("r")).first().r
    assert got == expected


def test_query_text_coverage_hand_computed(spark):
    def obj(domain, name):
        return {"objectDomain": domain, "objectName": name, "objectId": None}

    t = datetime(2025, 12, 1)
    access = spark.createDataFrame(
        [
            # a: logged ORDERS and CUSTOMERS; its text names orders (lower case) and ITEMS.
            ("a", t, "U", [obj("Table", "DB.S.ORDERS"), obj("View", "DB.S.CUSTOMERS")], t),
            ("a", t, "U", [obj("Table", "DB.S.ORDERS"), obj("View", "DB.S.CUSTOMERS")], t),
            # b: logged, but with no usable three-part name; its text names DB.S.X.
            ("b", t, "U", [obj("Stage", "DB.S.X"), obj("Table", "X")], t),
            # c: logged with an empty list; its text names nothing.
            ("c", t, "U", [], t),
        ],
        schemas.ACCESS_LOG,
    )
    text = {
        "a": "select * from db.s.orders o join DB.S.ITEMS i on 1=1 join db.s.orders p on 1=1",
        "b": "SELECT 1 FROM DB.S.X",
        "c": "SELECT 1",
        "d": "SELECT * FROM DB.S.ORDERS",  # named, but never logged
    }
    fields = schemas.QUERY_LOG.fieldNames()
    queries = spark.createDataFrame(
        [tuple({"query_id": q, "query_text": txt, "user_name": "U", "start_time": t}.get(f) for f in fields)
         for q, txt in text.items()],
        schemas.QUERY_LOG,
    )
    row = query_text_coverage(access, queries).first()
    # Compared: a and b. Pairs of a: ORDERS both, ITEMS text only, CUSTOMERS access only; b: X text only.
    assert tuple(row) == (2, 1, 1, 2)
