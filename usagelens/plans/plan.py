"""Publishing the migration plan.

The plan is the scoring rows with a generated rationale and the scoring
time. Labels and rationales are produced once, in the same write, and then
read back from storage: later reads and reports never call a model again,
and each stored rationale was generated from the labels stored beside it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import PlanConfig, Target
from ..functions.names import IDENTITY
from ..functions.text import rationale_prompt
from ..operators.classify import ClassifierFactory, GeneratorFactory, generate_text, template_generator_factory
from ..operators.metrics import usage_metrics
from ..operators.scoring import SCORING_COLUMNS, scoring
from ..session import stored
from ..sources.snapshots import register_view, write_snapshot
from .reports import DEFAULT_OBJECTS_CREATED, plan_summary, wave_counts

log = logging.getLogger(__name__)

METRICS_TABLE = "MODEL_USAGE_METRICS"
SCORING_VIEW = "MIGRATION_SCORING"
PLAN_TABLE = "MIGRATION_PLAN"

PLAN_COLUMNS = SCORING_COLUMNS + ("migration_rationale", "scored_at")


def rationale_prompts(scored: DataFrame) -> DataFrame:
    """The explanation request per plan row; null when a label is missing."""
    return scored.where(F.col("total_queries_90d") > 0).select(
        "database_name", "schema_name", "model_name", "object_type", rationale_prompt().alias("prompt")
    )


def with_rationale(scored: DataFrame, generator: GeneratorFactory | None = None) -> DataFrame:
    """Plan rows: used objects with their generated rationale (no call for null prompts)."""
    rows = scored.where(F.col("total_queries_90d") > 0).withColumn("_prompt", rationale_prompt())
    return generate_text(rows, "_prompt", generator or template_generator_factory, "migration_rationale").drop("_prompt")


def build_plan(scored: DataFrame, cfg: PlanConfig = PlanConfig(), generator: GeneratorFactory | None = None) -> DataFrame:
    """The 20 plan columns, not yet stored."""
    return with_rationale(scored, generator).select(
        *SCORING_COLUMNS,
        "migration_rationale",
        F.lit(cfg.as_of).cast("timestamp_ntz").alias("scored_at"),
    )


def with_stored_rationale(rows: DataFrame, store_dir: str, generator: GeneratorFactory | None = None) -> DataFrame:
    """``rows`` with ``migration_rationale`` in place of ``prompt``, each distinct prompt generated at most once per store.

    Texts are kept in ``store_dir`` keyed by the generator's name and the prompt's SHA-256. A run
    first generates only the prompts the store lacks and appends them, then
    joins every row to the store, so a rerun or a retried job reads stored
    texts instead of calling the generator again. Null prompts get null.
    """
    spark, generator = rows.sparkSession, generator or template_generator_factory
    prompts = stored(rows, "rationale-prompts")
    key = F.concat(F.lit(f"{generator.__name__}:"), F.sha2(F.col("prompt"), 256))
    wanted = prompts.where(F.col("prompt").isNotNull()).select(key.alias("prompt_key"), "prompt").distinct()
    try:
        known = spark.read.parquet(store_dir).select("prompt_key")
        todo = wanted.join(known, "prompt_key", "left_anti")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        todo = wanted
    generated = generate_text(todo, "prompt", generator, "migration_rationale")
    generated.select("prompt_key", "migration_rationale").write.mode("append").parquet(store_dir)
    store = spark.read.parquet(store_dir).groupBy("prompt_key").agg(F.first("migration_rationale").alias("migration_rationale"))
    return prompts.withColumn("prompt_key", key).join(store, "prompt_key", "left").drop("prompt_key", "prompt")


def stored_rationales(prompts: DataFrame, store_dir: str, generator: GeneratorFactory | None = None) -> DataFrame:
    """The identity columns of each prompt row with its rationale."""
    return with_stored_rationale(prompts, store_dir, generator).select(*IDENTITY, "migration_rationale")


@dataclass(frozen=True)
class PublishedPlan:
    metrics: DataFrame
    scoring: DataFrame
    plan: DataFrame


def publish_plan(
    scored: DataFrame,
    target: Target,
    cfg: PlanConfig = PlanConfig(),
    generator: GeneratorFactory | None = None,
) -> DataFrame:
    """Replace the plan table with freshly generated rows and return the stored plan."""
    plan = write_snapshot(build_plan(scored, cfg, generator), target, PLAN_TABLE)
    counts = wave_counts(plan).first()
    log.info("plan rows: %s", counts.asDict() if counts else {})
    return plan


def refresh(
    access: DataFrame,
    query_log: DataFrame,
    edges: DataFrame,
    target: Target,
    cfg: PlanConfig = PlanConfig(),
    classifier: ClassifierFactory | None = None,
    generator: GeneratorFactory | None = None,
    responses: DataFrame | None = None,
) -> PublishedPlan:
    """Rebuild metrics from the logs, republish metrics, scoring view and plan.

    Safe to repeat: each table is replaced whole and the view re-registered.
    """
    metrics = write_snapshot(usage_metrics(access, query_log, edges, cfg), target, METRICS_TABLE)
    log.info("usage metrics rows: %d", metrics.count())
    view = register_view(
        scoring(metrics, cfg.waves, classifier=classifier, responses=responses),
        f"{target.namespace}_{SCORING_VIEW.lower()}",
    )
    plan = publish_plan(view, target, cfg, generator)
    return PublishedPlan(metrics, view, plan)


def refresh_plan(
    access: DataFrame,
    query_log: DataFrame,
    edges: DataFrame,
    target: Target,
    cfg: PlanConfig = PlanConfig(),
    classifier: ClassifierFactory | None = None,
    generator: GeneratorFactory | None = None,
    objects_created: str = DEFAULT_OBJECTS_CREATED,
) -> DataFrame:
    """Run the full refresh and return the nine-line deployment summary."""
    published = refresh(access, query_log, edges, target, cfg, classifier, generator)
    return plan_summary(published.plan, target.database, target.schema, objects_created)
