"""Small hand-made telemetry for rule and boundary tests (all rows are made up)."""

from __future__ import annotations

from datetime import datetime

from usagelens.config import PlanConfig
from usagelens.sources import schemas

AS_OF = datetime(2024, 1, 31, 12, 0, 0)
CFG = PlanConfig(as_of=AS_OF, days=90)


def obj(name: str, domain: str = "Table") -> dict:
    return {"objectDomain": domain, "objectName": name, "objectId": None}


def edge_case_access(spark):
    ts = datetime
    rows = [
        ("q1", ts(2024, 1, 30, 23, 59, 0), "ANN", [obj("D.S.ORDERS"), obj("D.S.V1", "View")], ts(2024, 1, 31)),
        ("q2", ts(2024, 1, 20, 8, 0, 0), "BOB", [obj("D.S.ORDERS"), obj("D.S.ORDERS")], ts(2024, 1, 21)),
        ("q3", ts(2024, 1, 10, 8, 0, 0), "ANN", [obj("D.S.ORDERS")], ts(2024, 1, 11)),
        ("q4", ts(2024, 1, 30, 8, 0, 0), "SYSADMIN", [obj("D.S.ORDERS")], ts(2024, 1, 30, 9)),
        ("q5", ts(2024, 1, 30, 8, 0, 0), None, [obj("D.S.ORDERS")], ts(2024, 1, 30, 9)),
        ("q6", ts(2023, 11, 2, 12, 0, 0), "SERVICE", [obj("D.S.EDGE")], ts(2023, 11, 2, 13)),
        ("q7", ts(2023, 11, 2, 11, 59, 59), "ANN", [obj("D.S.OLD")], ts(2023, 11, 2, 13)),
        ("q8", ts(2024, 1, 30, 8, 0, 0), "ANN", [obj("D.S.STG", "Stage"), obj("D.TWO")], ts(2024, 1, 30, 9)),
        ("q9", ts(2024, 1, 30, 8, 0, 0), "ANN", [], ts(2024, 1, 30, 9)),
        ("q10", ts(2024, 1, 30, 8, 0, 0), "ANN", None, ts(2024, 1, 30, 9)),
        ("q11", ts(2023, 10, 1, 8, 0, 0), "ANN", [obj("D.S.ANCIENT")], ts(2023, 10, 1, 9)),
        # A re-delivered copy of q2 landing later.
        ("q2", ts(2024, 1, 20, 8, 0, 0), "BOB", [obj("D.S.ORDERS"), obj("D.S.ORDERS")], ts(2024, 1, 21)),
    ]
    return spark.createDataFrame(rows, schemas.ACCESS_LOG)


def edge_case_queries(spark):
    def q(qid, ms, status):
        return (qid, None, "SELECT", None, None, None, datetime(2024, 1, 1), None, ms, 10, 1, status, None, None)

    return spark.createDataFrame([q("q1", 100, "SUCCESS"), q("q2", 400, "FAIL"), q("q2", 400, "FAIL")], schemas.QUERY_LOG)


def edge_case_edges(spark):
    def e(rdb, rs, rn, ddb, ds, dn, dom, rid=1, did=2):
        return (rdb, rs, rn, rid, "TABLE", ddb, ds, dn, did, dom, "BY_NAME")

    rows = [
        e("d", "s", "orders", "D", "S", "V1", "VIEW", 1, 11),
        e("d", "s", "orders", "D", "S2", "V1", "VIEW", 1, 12),
        e("d", "s", "orders", "D", "S", "T1", "TABLE", 1, 13),
        e("D", "S", "UNUSED", "D", "S", "V2", "VIEW", 3, 14),
        e("D", "S", None, "D", "S", "V3", "VIEW", 4, 15),
    ]
    return spark.createDataFrame(rows, schemas.OBJECT_EDGES)
