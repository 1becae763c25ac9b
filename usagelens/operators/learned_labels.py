"""Labels without a call for each object: a classifier learned from recorded answers of the label service.

Each task (impact, risk) has a decision tree over the figures that its text
would give the service. A fifth of the labelled objects is held out to measure
how often the tree agrees with the service. The trees are stored, so that a
later refresh can label its objects without learning again.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import IDENTITY, NAME_PARTS

log = logging.getLogger(__name__)

FIGURES = {
    "impact": ("total_queries_90d", "distinct_users_90d", "downstream_object_count"),
    "risk": ("downstream_object_count", "avg_execution_time_ms", "error_rate", "days_since_last_use"),
}
HELD_OUT = 5  # one labelled object of so many
DEPTH = 5
LEAST_OBJECTS = 20  # labelled objects behind each answer of a tree


def labelled_tasks(scored: DataFrame) -> DataFrame:
    """Two rows for each scored object, one for each task, with its recorded label and whether it is held out.

    Objects with the same three names share ``held_out``, whatever their type.
    """
    names = F.concat_ws("\0", *(F.coalesce(c, F.lit("")) for c in NAME_PARTS))
    drawn = F.pmod(F.xxhash64(names, "task"), F.lit(HELD_OUT)) == 0
    figures = sorted({c for columns in FIGURES.values() for c in columns})
    tasks = F.explode(F.array(*(F.struct(F.lit(task).alias("task"), F.col(f"{task}_level").alias("recorded_label")) for task in FIGURES)))
    rows = scored.select(*IDENTITY, *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in figures), tasks.alias("labelled"))
    rows = rows.select(*IDENTITY, *figures, "labelled.*")
    return rows.withColumn("held_out", F.col("recorded_label").isNotNull() & drawn)


def learn_labels(tasks: DataFrame, models_dir: str) -> dict[str, PipelineModel]:
    """Learn and store a model for each task that has labels to learn from."""
    models = {}
    for task, figures in FIGURES.items():
        known = tasks.where((F.col("task") == task) & F.col("recorded_label").isNotNull() & ~F.col("held_out"))
        if known.isEmpty():
            continue
        names = StringIndexer(inputCol="recorded_label", outputCol="label", handleInvalid="keep").fit(known)
        tree = DecisionTreeClassifier(maxDepth=DEPTH, minInstancesPerNode=LEAST_OBJECTS, seed=1)
        learned = Pipeline(stages=[VectorAssembler(inputCols=list(figures), outputCol="features"), tree]).fit(names.transform(known))
        back = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=names.labels)
        models[task] = PipelineModel([*learned.stages, back])
        models[task].write().overwrite().save(f"{models_dir}/{task}")
    return models


def predict_labels(tasks: DataFrame, models: dict[str, PipelineModel]) -> DataFrame:
    """Each row with the label that its task's model gives it; null for a task without a model."""
    columns = (*IDENTITY, "task", "recorded_label", "predicted_label", "held_out")
    found = tasks.where(~F.col("task").isin(*models)).withColumn("predicted_label", F.lit(None).cast("string")).select(*columns)
    for task, model in models.items():
        found = found.union(model.transform(tasks.where(F.col("task") == task)).select(*columns))
    return found


def held_out_accuracy(predicted: DataFrame) -> DataFrame:
    """Per task: held-out objects, and the share of them whose predicted label is the recorded one."""
    right = (F.col("predicted_label") == F.col("recorded_label")).cast("double")
    accuracy = predicted.where("held_out").groupBy("task").agg(F.count(F.lit(1)).alias("objects"), F.avg(right).alias("accuracy"))
    return accuracy


def report_accuracy(accuracy: DataFrame) -> None:
    """Log the accuracy of each task."""
    for row in accuracy.collect():
        log.info("%s labels: %.3f of %d held-out objects right", row.task, row.accuracy, row.objects)
