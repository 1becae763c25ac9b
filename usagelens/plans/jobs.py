"""Runnable jobs: each takes a Spark session and a folder of telemetry tables.

A folder holds ``access_log``, ``query_log``, ``object_edges``,
``catalog_objects`` and ``label_responses`` as ``<name>.parquet``. Every job
reads the whole tables with declared schemas, runs with the planner's
default settings and returns a DataFrame; jobs that publish tables write
them to a new folder under the session's checkpoint directory.

Where a job needs a model, it uses the offline backends (threshold
classifier, template generator) through the same pandas-UDF path a hosted
model would use; replace them through the operator functions' arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import PlanConfig, ScoreWeights, Target, WaveRules
from ..functions.names import IDENTITY
from ..functions.text import rationale_prompt
from ..operators import access as acc
from ..operators import approx, dependencies as deps, graph, impact, learned_labels, metrics as met, scoring as sc, usage
from ..operators.classify import classify_text, rule_classifier_factory, template_generator_factory
from ..session import lasting_folder, run_folder, stored
from ..sources import loaders
from ..sources.readers import TelemetryTables
from ..sources.snapshots import count_rows, register_view, write_snapshot
from . import audits, backfill, cutover, history, plan as pl, reports as rp, semantic, sizes, templates, variants

DEFAULT = PlanConfig()


def _t(spark: SparkSession, folder: str) -> TelemetryTables:
    return TelemetryTables(spark, folder)


def _metrics(t: TelemetryTables, cfg: PlanConfig = DEFAULT) -> DataFrame:
    return met.usage_metrics(t.access_log, t.query_log, t.object_edges, cfg)


def _waved(t: TelemetryTables, cfg: PlanConfig = DEFAULT) -> DataFrame:
    return sc.add_wave(_metrics(t, cfg), cfg.waves)


def _replayed_scoring(t: TelemetryTables, cfg: PlanConfig = DEFAULT) -> DataFrame:
    return sc.scoring(_metrics(t, cfg), cfg.waves, responses=t.label_responses)


def _replayed_plan(spark: SparkSession, t: TelemetryTables, job: str) -> DataFrame:
    target = Target(run_folder(spark, job))
    return pl.publish_plan(_replayed_scoring(t), target, DEFAULT, template_generator_factory)


# --- landing -----------------------------------------------------------------

def _land(spark: SparkSession, job: str, landed: loaders.Landed) -> DataFrame:
    out = run_folder(spark, job)
    return loaders.write_landed(landed, f"{out}/clean", f"{out}/quarantine")


def load_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Clean access-log table, one row per query; invalid rows quarantined beside it."""
    return _land(spark, "load_access_log", loaders.land_access_log(_t(spark, folder).access_log))


def load_query_log(spark: SparkSession, folder: str) -> DataFrame:
    """Clean query-log table, one row per query; invalid rows quarantined beside it."""
    return _land(spark, "load_query_log", loaders.land_query_log(_t(spark, folder).query_log))


def load_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dependency edges with a referenced name; the rest quarantined."""
    return _land(spark, "load_dependencies", loaders.land_dependencies(_t(spark, folder).object_edges))


# --- usage metrics ---------------------------------------------------------------

def object_access_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per query and read table or view in the 90-day window, service logins excluded."""
    return acc.object_access_rows(_t(spark, folder).access_log, DEFAULT)


def query_stats_by_object(spark: SparkSession, folder: str) -> DataFrame:
    """Per-object usage, latency and error statistics of the windowed accesses."""
    t = _t(spark, folder)
    return usage.query_stats_by_object(t.access_log, t.query_log, DEFAULT)


def downstream_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Direct dependents of each referenced object: count, views, tables and their names."""
    return deps.downstream_metrics(_t(spark, folder).object_edges)


def qualified_downstream_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Dependents counted by full name next to the bare-name count, with where they differ."""
    return deps.qualified_downstream_counts(_t(spark, folder).object_edges)


def dependency_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Referenced objects spelled in more than one letter case, which split their counts."""
    return deps.dependency_case_variants(_t(spark, folder).object_edges)


def dependency_only_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Objects ranked by direct dependents alone, for accounts without access history."""
    return deps.dependency_only_metrics(_t(spark, folder).object_edges)


def usage_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the usage-metrics snapshot and return the stored rows."""
    target = Target(run_folder(spark, "usage_metrics"))
    rows = write_snapshot(_metrics(_t(spark, folder)), target, pl.METRICS_TABLE)
    count_rows(rows, pl.METRICS_TABLE)
    return rows


def usage_metrics_scoped(spark: SparkSession, folder: str) -> DataFrame:
    """Usage metrics for PROD_DB and ANALYTICS_DB only, without staging, temp and raw schemas."""
    cfg = DEFAULT.with_(databases=("PROD_DB", "ANALYTICS_DB"), excluded_schemas=("STAGING", "TEMP", "RAW"))
    return _metrics(_t(spark, folder), cfg)


def usage_metrics_long_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Usage metrics and waves over 180 days, where long-idle objects become DEPRECATE."""
    cfg = DEFAULT.with_(days=180)
    return _waved(_t(spark, folder), cfg).select(
        *IDENTITY, "total_queries_90d", "distinct_users_90d", "days_since_last_use",
        "downstream_object_count", "error_rate", "criticality_score", "migration_wave",
    )


def capped_name_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Usage metrics with both name lists cut to 8000 characters."""
    return _metrics(_t(spark, folder), DEFAULT.with_(max_list_chars=8000))


def criticality_custom_weights(spark: SparkSession, folder: str) -> DataFrame:
    """The criticality score recomputed with explicit weights (here the standard ones)."""
    rescored = met.rescore(_metrics(_t(spark, folder)), ScoreWeights())
    return rescored.select(
        *IDENTITY, "total_queries_90d", "distinct_users_90d", "downstream_object_count",
        "error_rate", "criticality_score",
    )


def migration_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Each object's migration wave from the ordered rules and their thresholds."""
    waved = sc.add_wave(_metrics(_t(spark, folder)), WaveRules())
    return waved.select(
        *IDENTITY, "total_queries_90d", "downstream_object_count", "days_since_last_use",
        "migration_wave",
    )


# --- scoring and labels ---------------------------------------------------------------

def migration_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring as a named view over the published metrics snapshot, labelled by the classifier."""
    target = Target(run_folder(spark, "migration_scoring"))
    metrics = write_snapshot(_metrics(_t(spark, folder)), target, pl.METRICS_TABLE)
    view = sc.scoring(metrics, DEFAULT.waves, classifier=rule_classifier_factory)
    return register_view(view, f"{target.namespace}_{pl.SCORING_VIEW.lower()}")


def scoring_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring with impact and risk replayed from the latest recorded classifier answers."""
    return _replayed_scoring(_t(spark, folder))


def classifier_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """The impact and risk descriptions each object would be classified on."""
    return sc.classifier_inputs(_metrics(_t(spark, folder)))


def impact_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Business impact per object from a classifier applied to its impact description."""
    texts = sc.classifier_inputs(_metrics(_t(spark, folder))).select(*IDENTITY, "impact_text")
    return classify_text(texts, "impact_text", rule_classifier_factory, output_col="impact_level")


def risk_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Migration risk per object from a classifier applied to its risk description."""
    texts = sc.classifier_inputs(_metrics(_t(spark, folder))).select(*IDENTITY, "risk_text")
    return classify_text(texts, "risk_text", rule_classifier_factory, output_col="risk_level")


def classify_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Any text column through a classifier: here each object's risk description."""
    texts = sc.classifier_inputs(_metrics(_t(spark, folder)))
    return classify_text(texts, "risk_text", rule_classifier_factory, output_col="label", response_col="response")


def parse_classifier_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The first valid label of every recorded classifier answer, null when unusable."""
    return sc.parse_classifier_labels(_t(spark, folder).label_responses)


def label_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Objects whose recorded answers for one task give different labels."""
    return sc.label_disagreements(_t(spark, folder).label_responses)


def predicted_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Impact and risk labels learned from recorded answers; the models and their accuracy are stored beside the result."""
    tasks = stored(learned_labels.labelled_tasks(_replayed_scoring(_t(spark, folder))), "labelled-tasks")
    out = run_folder(spark, "predicted_labels")
    predicted = stored(learned_labels.predict_labels(tasks, learned_labels.learn_labels(tasks, f"{out}/models")), "predicted-labels")
    learned_labels.held_out_accuracy(predicted).write.parquet(f"{out}/accuracy")
    learned_labels.report_accuracy(spark.read.parquet(f"{out}/accuracy"))
    return predicted


# --- plan ----------------------------------------------------------------------

def migration_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the plan: classifier labels, generated rationale, scoring time."""
    t = _t(spark, folder)
    target = Target(run_folder(spark, "migration_plan"))
    scored = sc.scoring(_metrics(t), DEFAULT.waves, classifier=rule_classifier_factory)
    return pl.publish_plan(scored, target, DEFAULT, template_generator_factory)


def rationale_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """The explanation request per plan object, null when a label is missing."""
    return pl.rationale_prompts(_replayed_scoring(_t(spark, folder)))


def migration_rationale(spark: SparkSession, folder: str) -> DataFrame:
    """Generated rationales per plan object; a repeated run reads stored texts and generates only new ones."""
    prompts = pl.rationale_prompts(_replayed_scoring(_t(spark, folder)))
    return pl.stored_rationales(prompts, lasting_folder(spark, "rationales"), template_generator_factory)


def refresh_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and republish metrics, scoring view and plan; return the nine-line summary."""
    t = _t(spark, folder)
    target = Target(run_folder(spark, "refresh_plan"))
    return pl.refresh_plan(
        t.access_log, t.query_log, t.object_edges, target, DEFAULT,
        classifier=rule_classifier_factory, generator=template_generator_factory,
    )


def ranked_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The whole published plan by criticality, with wave and rationale."""
    return rp.ranked_plan(_replayed_plan(spark, _t(spark, folder), "ranked_plan"))


def top_priority(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most critical plan objects with wave and rationale."""
    return rp.top_priority(_replayed_plan(spark, _t(spark, folder), "top_priority"))


def plan_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The nine-line deployment summary of the plan's wave counts."""
    return rp.plan_summary(_waved(_t(spark, folder)))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the metrics and plan snapshots."""
    metrics = _metrics(_t(spark, folder))
    return rp.table_row_counts(metrics, metrics)


def wave_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row: all objects and the count in each wave."""
    return rp.wave_counts(_waved(_t(spark, folder)))


def wave_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Object count per wave that occurs."""
    return rp.wave_distribution(_waved(_t(spark, folder)))


def wave_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Object count and summed queries per wave."""
    return rp.wave_summary(_waved(_t(spark, folder)))


# --- reports ---------------------------------------------------------------------

def top_critical_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Which objects matter most: the ten highest criticality scores with their wave."""
    return rp.top_critical_objects(_waved(_t(spark, folder)))


def heavy_use_many_dependents(spark: SparkSession, folder: str) -> DataFrame:
    """Heavily used objects with many dependents, by criticality."""
    return rp.heavy_use_many_dependents(_metrics(_t(spark, folder)))


def stale_with_dependents(spark: SparkSession, folder: str) -> DataFrame:
    """Objects idle for over sixty days that still have dependents."""
    return rp.stale_with_dependents(_metrics(_t(spark, folder)))


def user_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Objects shared by several users, by how many people a move touches."""
    return rp.user_impact(_metrics(_t(spark, folder)))


def performance_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Frequently used objects whose queries are slow on average."""
    return rp.performance_hotspots(_metrics(_t(spark, folder)))


def top_downstream_impact(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty objects with the most direct dependents."""
    return rp.top_downstream_impact(_metrics(_t(spark, folder)))


def migrate_first(spark: SparkSession, folder: str) -> DataFrame:
    """The Wave 1 objects by criticality."""
    return rp.migrate_first(_waved(_t(spark, folder)))


def wave_query_total(spark: SparkSession, folder: str) -> DataFrame:
    """Summed query count of the Wave 1 objects."""
    return rp.wave_query_total(_waved(_t(spark, folder)))


def critical_in_database(spark: SparkSession, folder: str) -> DataFrame:
    """The PROD_DB objects by criticality."""
    return rp.critical_in_database(_waved(_t(spark, folder)))


def most_used_in_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The ANALYTICS-schema objects by query count."""
    return rp.most_used_in_schema(_metrics(_t(spark, folder)))


def many_dependents(spark: SparkSession, folder: str) -> DataFrame:
    """Objects with more than five direct dependents."""
    return rp.many_dependents(_metrics(_t(spark, folder)))


def high_risk_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Objects labelled high risk, with their dependency details."""
    return rp.high_risk_objects(_replayed_scoring(_t(spark, folder)))


def high_risk_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of objects labelled high risk."""
    return rp.high_risk_count(_replayed_scoring(_t(spark, folder)))


# --- metric layer ---------------------------------------------------------------------

def metrics_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Metric-layer answer: all eight metrics by wave and object type."""
    return semantic.query_metrics(_replayed_scoring(_t(spark, folder)), ["migration_wave", "object_type"])


def metrics_by_rationale(spark: SparkSession, folder: str) -> DataFrame:
    """Why objects are in their wave: usage and score by wave and rationale.

    Rationales come from the lasting store of texts, so asking again calls no generator.
    """
    asked = _replayed_scoring(_t(spark, folder)).where("total_queries_90d > 0").withColumn("prompt", rationale_prompt())
    plan = pl.with_stored_rationale(asked, lasting_folder(spark, "rationales"), template_generator_factory)
    return semantic.query_metrics(plan, ["migration_wave", "why"], ["query_count", "model_count", "avg_criticality"])


def metrics_total(spark: SparkSession, folder: str) -> DataFrame:
    """Metric-layer answer: all eight metrics over the whole plan, one row."""
    return semantic.query_metrics(_replayed_scoring(_t(spark, folder)))


def metrics_by_synonym(spark: SparkSession, folder: str) -> DataFrame:
    """Metric-layer answer named by synonyms: usage and score per phase."""
    return semantic.query_metrics(_replayed_scoring(_t(spark, folder)), ["Phase"], ["Usage", "score"])


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Plan rows breaking the database, schema and name key."""
    return semantic.key_violations(_replayed_scoring(_t(spark, folder)))


# --- audits -----------------------------------------------------------------------------

def _rows(t: TelemetryTables, cfg: PlanConfig = DEFAULT) -> DataFrame:
    return acc.object_access_rows(t.access_log, cfg)


def access_without_query_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per object, access rows without a query-log row (latency and errors unknown)."""
    t = _t(spark, folder)
    return audits.access_without_query_stats(_rows(t), t.query_log)


def unread_objects_with_dependents(spark: SparkSession, folder: str) -> DataFrame:
    """Objects others are built on that nobody read in the window."""
    t = _t(spark, folder)
    return audits.unread_objects_with_dependents(deps.downstream_metrics(t.object_edges), _rows(t))


def never_read_catalog_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Live catalog objects nobody read in the window."""
    t = _t(spark, folder)
    return audits.never_read_catalog_objects(t.catalog_objects, _rows(t))


def users_by_wave(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and wave, the distinct objects the user read."""
    t = _t(spark, folder)
    return audits.users_by_wave(_rows(t), _waved(t))


def wave_user_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per wave, the distinct users it affects and its objects."""
    t = _t(spark, folder)
    return audits.wave_user_reach(_rows(t), _waved(t))


def excluded_service_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Logins the service filter drops in the window, why, and their activity."""
    return audits.excluded_service_activity(_t(spark, folder).access_log, DEFAULT)


def errors_by_object_and_code(spark: SparkSession, folder: str) -> DataFrame:
    """Failed queries per object and error code."""
    t = _t(spark, folder)
    return audits.errors_by_object_and_code(_rows(t), t.query_log)


def waves_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """How live catalog objects split across owning roles and waves."""
    t = _t(spark, folder)
    return audits.waves_by_owner(t.catalog_objects, _waved(t))


def wave_dependency_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Dependencies whose dependent object is scheduled before what it is built on."""
    t = _t(spark, folder)
    return audits.wave_dependency_conflicts(t.object_edges, _waved(t))


# --- variants -----------------------------------------------------------------------------

def access_from_query_text(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in access records from three-part names after FROM or JOIN in query text."""
    return variants.access_from_query_text(_t(spark, folder).query_log)


def query_text_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How well names parsed from query text reproduce the logged accesses."""
    t = _t(spark, folder)
    return variants.query_text_coverage(t.access_log, t.query_log)


def query_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct query templates with their use and cost."""
    return templates.query_templates(_t(spark, folder).query_log)


def sql_functions_used(spark: SparkSession, folder: str) -> DataFrame:
    """SQL functions that logged queries call, which the new platform must offer."""
    return templates.sql_functions_used(_t(spark, folder).query_log)


def usage_detail_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Detail rows, written as a table beside a metrics snapshot and read back."""
    t = _t(spark, folder)
    target = Target(run_folder(spark, "usage_detail_lists"))
    write_snapshot(_metrics(t), target, pl.METRICS_TABLE)
    return write_snapshot(variants.usage_detail_lists(_rows(t), t.object_edges), target, "MODEL_USAGE_DETAILS")


# --- history ------------------------------------------------------------------------------

def weekly_snapshot_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly snapshots, each written as its own partition, read back."""
    t = _t(spark, folder)
    snaps = backfill.weekly_snapshot_backfill(t.access_log, t.query_log, t.object_edges)
    path = f"{run_folder(spark, 'weekly_snapshot_backfill')}/weekly_usage"
    backfill.write_weekly_partitions(snaps, path)
    return spark.read.parquet(path).select(*backfill.SNAPSHOT_COLUMNS)


def wave_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each object's wave as periods of validity: all past weeks at once, then the latest from its snapshot alone."""
    t, out = _t(spark, folder), f"{run_folder(spark, 'wave_history')}/waves"
    snapshots = stored(backfill.weekly_snapshot_backfill(t.access_log, t.query_log, t.object_edges), "weekly-snapshots")
    *past, latest = backfill.weekly_dates()
    at_latest = F.col("as_of") == F.lit(latest).cast("timestamp_ntz")
    history.start_history(out, snapshots.where(~at_latest), past)
    history.add_week(out, snapshots.where(at_latest), latest)
    return history.read_history(spark, out)


def wave_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Objects whose wave changed between 2025-12-01 and 2026-01-01."""
    t = _t(spark, folder)
    return backfill.wave_changes(t.access_log, t.query_log, t.object_edges)


# --- graph --------------------------------------------------------------------------------

def transitive_downstream(spark: SparkSession, folder: str) -> DataFrame:
    """Direct and transitive dependent counts per object id."""
    return graph.transitive_downstream(_t(spark, folder).object_edges)


def dependency_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Migration level per object id: after everything it is built on; null on or behind a cycle."""
    return graph.dependency_levels(_t(spark, folder).object_edges)


def dependency_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Object ids caught in dependency cycles, with their group and its size."""
    return graph.dependency_cycles(_t(spark, folder).object_edges)


def dependency_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of object ids, ignoring edge direction."""
    return graph.dependency_components(_t(spark, folder).object_edges)


def dependency_only_plan_order(spark: SparkSession, folder: str) -> DataFrame:
    """A migration batch per live catalog object from its dependency level."""
    t = _t(spark, folder)
    return graph.dependency_only_plan_order(t.object_edges, t.catalog_objects)


def dependency_safe_waves(spark: SparkSession, folder: str) -> DataFrame:
    """The wave by which each object must have moved, so that nothing moves before what it is built on."""
    t = _t(spark, folder)
    return impact.dependency_safe_waves(_waved(t), t.object_edges)


def blast_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Queries and users that would be hit if an object broke, through everything built on it."""
    t = _t(spark, folder)
    return impact.blast_radius(_rows(t), t.object_edges)


# --- cutover --------------------------------------------------------------------------------

def objects_read_together(spark: SparkSession, folder: str) -> DataFrame:
    """Objects that the same queries read, to move them together."""
    return cutover.objects_read_together(stored(_rows(_t(spark, folder)), "access-rows"))


def cutover_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """After each wave, the queries on the new platform, on both and on the old one, and the users who can switch."""
    t = _t(spark, folder)
    return cutover.cutover_readiness(_rows(t), _waved(t))


def catalog_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Usage of catalog objects, found by id or name; names that stay unresolved are written as a table beside it."""
    t = _t(spark, folder)
    resolved, out = stored(cutover.resolved_reads(t.access_log, t.catalog_objects, DEFAULT), "resolved-reads"), run_folder(spark, "catalog_usage")
    cutover.unresolved_names(resolved).write.parquet(f"{out}/unresolved")
    return cutover.catalog_usage(resolved, t.catalog_objects)


def cutover_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per wave and database, the four weekly hours in which a switch disturbs the fewest queries."""
    t = _t(spark, folder)
    return cutover.cutover_windows(_rows(t), t.query_log, dependency_safe_waves(spark, folder))


def role_grants(spark: SparkSession, folder: str) -> DataFrame:
    """Which roles really read which objects, as the read grants to set up."""
    t = _t(spark, folder)
    return cutover.role_grants(t.access_log, t.query_log, DEFAULT)


def object_cost_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Run time and scanned bytes of the queries, shared out among the objects they read."""
    t = _t(spark, folder)
    return sizes.object_cost_shares(_rows(t), t.query_log, t.catalog_objects)


def migration_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Migration batches of at most 50 GB, in an order that dependencies allow."""
    t = _t(spark, folder)
    return sizes.migration_batches(dependency_safe_waves(spark, folder), t.object_edges, t.catalog_objects)


# --- approximate ------------------------------------------------------------------------------

def approx_usage_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Usage statistics with approximate distinct users and approximate p95 latency."""
    t = _t(spark, folder)
    return approx.approx_usage_metrics(usage.join_query_stats(_rows(t), t.query_log))


def approx_users_by_database(spark: SparkSession, folder: str) -> DataFrame:
    """Access rows and approximate distinct users per database."""
    return approx.approx_users_by_database(_rows(_t(spark, folder)))


def approx_hot_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Objects holding more than one percent of all reads, with their read counts."""
    return approx.hot_objects(_rows(_t(spark, folder)))



# --- sizing and coupling ----------------------------------------------------------------

def wave_data_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per wave, live catalog objects and their summed bytes and rows."""
    t = _t(spark, folder)
    return audits.wave_data_volume(t.catalog_objects, _waved(t))


def owner_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Per owning role, the live objects to migrate with their summed queries and dependents."""
    t = _t(spark, folder)
    return audits.owner_workload(t.catalog_objects, _waved(t))


def cross_database_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Dependencies whose two ends lie in different databases."""
    return audits.cross_database_dependencies(_t(spark, folder).object_edges)
