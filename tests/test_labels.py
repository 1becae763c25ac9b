"""Reading label-service answers, and the classifier path with a fake backend."""

import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from usagelens.functions.labels import first_label
from usagelens.operators.classify import classify_text


@pytest.mark.parametrize(
    "response,label",
    [
        ('{"labels":["LOW","HIGH"]}', "LOW"),
        ('{"labels":["HIGH"]}', "HIGH"),
        ('{ "labels" : [ "MEDIUM" ] }', "MEDIUM"),
        ('{"labels":[]}', None),
        ('{"label":"LOW"}', None),
        ('{"labels":["OTHER"]}', None),
        ('{"labels":["high"]}', None),
        ('{"labels":["HIGH"', None),
        ("Error: service temporarily unavailable", None),
        (None, None),
        ('{"Labels":["HIGH"]}', None),
        ('{"labels":[null,"HIGH"]}', None),
        ("{'labels':['HIGH']}", None),
        ('{"labels":["HIGH"]} because', None),
        ('{"labels":["HIGH"]}}', None),
        ('{"labels":["HIGH"]},"x":{"y":1}', None),
        ('["HIGH"]', None),
        ("", None),
    ],
)
def test_first_label(spark, response, label):
    df = spark.createDataFrame([(response,)], "response string")
    assert df.select(first_label(F.col("response")).alias("l")).first().l == label


# Python workers cannot import test modules, so this module's functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fake_backend():
    # Made-up answers covering the malformed and unexpected cases a live service returns.
    answers = {"a": '{"labels":["HIGH"]}', "b": "not json", "c": '{"labels":["UNKNOWN"]}', "d": '{"labels":["LOW","HIGH"]}'}

    def classify(texts, labels):
        assert all(t is not None for t in texts)
        return [answers[t] for t in texts]

    return classify


def test_classifier_path_handles_nulls_and_bad_answers(spark):
    df = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), (None,)], "t string")
    got = dict(
        (r.t, (r.response, r.label))
        for r in classify_text(df, "t", fake_backend, output_col="label", response_col="response").collect()
    )
    assert got["a"][1] == "HIGH" and got["d"][1] == "LOW"
    assert got["b"][1] is None and got["c"][1] is None
    assert got[None] == (None, None)


def test_calls_are_shared_between_tasks(spark):
    def by_task():
        from pyspark import TaskContext

        return lambda texts, labels: [str(TaskContext.get().partitionId()) for _ in texts]

    df = spark.range(200).selectExpr("cast(id as string) as t").coalesce(1)
    answers = {r.response for r in classify_text(df, "t", by_task, response_col="response", tasks=6).collect()}
    assert len(answers) > 1
