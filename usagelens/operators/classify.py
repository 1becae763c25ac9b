"""Applying caller-supplied text models to DataFrame columns.

A backend is a factory that builds a batch function once per task:
``classifier_factory() -> fn(texts: list[str], labels: list[str]) -> list[str]``
answering in the label-service JSON form, and
``generator_factory() -> fn(prompts: list[str]) -> list[str]``.
Both run inside iterator pandas UDFs (Arrow batches), marked
non-deterministic so Spark never re-evaluates them inside one plan; null
inputs are never sent. The rows are first dealt to a given number of tasks by
their text, since adaptive execution would merge a small table into one task,
and the calls decide the run time.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import LEVELS
from ..functions.labels import first_label, label_answer

ClassifierFactory = Callable[[], Callable[[list, list], list]]
GeneratorFactory = Callable[[], Callable[[list], list]]


def _ship_by_value() -> None:
    """Pickle this package's UDF helpers by value, so Python workers need not have it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])


def _apply_batches(fn, series_iter: Iterator[pd.Series], *extra) -> Iterator[pd.Series]:
    for texts in series_iter:
        out = pd.Series([None] * len(texts), index=texts.index, dtype=object)
        mask = texts.notna()
        if mask.any():
            answers = fn(texts[mask].tolist(), *extra)
            out[mask] = list(answers)
        yield out


def classifier_udf(factory: ClassifierFactory, labels: tuple[str, ...] = LEVELS):
    """An iterator pandas UDF returning the classifier's raw JSON answer per text."""
    label_list = list(labels)
    _ship_by_value()

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fn = factory()
        yield from _apply_batches(fn, batches, label_list)

    return F.pandas_udf(run, "string").asNondeterministic()


def generator_udf(factory: GeneratorFactory):
    """An iterator pandas UDF returning the generator's text per prompt."""
    _ship_by_value()

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fn = factory()
        yield from _apply_batches(fn, batches)

    return F.pandas_udf(run, "string").asNondeterministic()


def classify_text(
    df: DataFrame,
    text_col: str,
    factory: ClassifierFactory,
    labels: tuple[str, ...] = LEVELS,
    output_col: str = "label",
    response_col: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Label ``text_col`` with a classifier; the first allowed label of its answer, else null.

    ``tasks`` is how many tasks share the calls (default: ``spark.sql.shuffle.partitions``).
    """
    df = _spread(df, text_col, tasks)
    answer = classifier_udf(factory, labels)(F.col(text_col))
    if response_col:
        df = df.withColumn(response_col, answer)
        return df.withColumn(output_col, first_label(F.col(response_col), labels))
    return df.withColumn(output_col, first_label(answer, labels))


def _spread(df: DataFrame, text_col: str, tasks: int | None) -> DataFrame:
    return df.repartition(tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), text_col)


def generate_text(
    df: DataFrame, prompt_col: str, factory: GeneratorFactory, output_col: str, tasks: int | None = None
) -> DataFrame:
    """Add the generator's text for each non-null prompt; ``tasks`` as in :func:`classify_text`."""
    return _spread(df, prompt_col, tasks).withColumn(output_col, generator_udf(factory)(F.col(prompt_col)))


# ---------------------------------------------------------------------------
# Offline backends. They stand in for a hosted model where none is reachable;
# they read the numbers out of the descriptions and apply fixed thresholds.

_NUM = re.compile(r"([A-Za-z ()0-9]+?):\s*(-?[0-9]+(?:\.[0-9]+)?)")


def _fields(text: str) -> dict[str, float]:
    return {k.strip().lower(): float(v) for k, v in _NUM.findall(text)}


def rule_label(text: str) -> str:
    """Label an impact or risk description by fixed thresholds on its numbers."""
    f = _fields(text)
    deps = f.get("downstream deps", f.get("downstream objects", 0.0))
    if "queries (90d)" in f:
        queries, users = f["queries (90d)"], f.get("users", 0.0)
        if queries > 100 or deps > 3:
            return "HIGH"
        if queries > 20 or users >= 10 or deps > 0:
            return "MEDIUM"
        return "LOW"
    errors, mean_ms, idle = f.get("error rate", 0.0), f.get("avg exec time ms", 0.0), f.get("days since last use", 0.0)
    if deps > 3 or errors > 0.05:
        return "HIGH"
    if deps > 0 or mean_ms > 1000 or idle > 60:
        return "MEDIUM"
    return "LOW"


def rule_classifier_factory():
    """Offline classifier: answers ``{"labels":[...]}`` from :func:`rule_label`."""

    def classify(texts: list, labels: list) -> list:
        out = []
        for t in texts:
            label = rule_label(t)
            out.append(label_answer(label if label in labels else labels[-1]))
        return out

    return classify


def template_generator_factory():
    """Offline generator: a one-sentence rationale built from the request's fields."""

    def generate(prompts: list) -> list:
        out = []
        for p in prompts:
            lines = dict(line.split(": ", 1) for line in p.split("\n")[1:] if ": " in line)
            out.append(
                "{obj} is placed in {wave} with {impact} impact and {risk} risk, based on "
                "{q} queries by {u} users and {d} downstream dependencies.".format(
                    obj=lines.get("Object", "?"),
                    wave=lines.get("Wave", "?"),
                    impact=lines.get("Impact", "?"),
                    risk=lines.get("Risk", "?"),
                    q=lines.get("Queries (90d)", "?"),
                    u=lines.get("Distinct users", "?"),
                    d=lines.get("Downstream dependencies", "?"),
                )
            )
        return out

    return generate


def rule_impact_level() -> Column:
    """JVM-side impact rule with the same thresholds as :func:`rule_label`."""
    q, u, d = F.col("total_queries_90d"), F.col("distinct_users_90d"), F.col("downstream_object_count")
    return (
        F.when((q > 100) | (d > 3), "HIGH")
        .when((q > 20) | (u >= 10) | (d > 0), "MEDIUM")
        .otherwise("LOW")
    )


def rule_risk_level() -> Column:
    """JVM-side risk rule with the same thresholds as :func:`rule_label`."""
    d = F.col("downstream_object_count")
    err = F.coalesce(F.col("error_rate"), F.lit(0.0))
    mean = F.coalesce(F.col("avg_execution_time_ms"), F.lit(0.0))
    return (
        F.when((d > 3) | (err > 0.05), "HIGH")
        .when((d > 0) | (mean > 1000) | (F.col("days_since_last_use") > 60), "MEDIUM")
        .otherwise("LOW")
    )
