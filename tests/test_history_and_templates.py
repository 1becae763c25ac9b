"""Wave history, query templates and learned labels against plain Python. Small texts and answers are made up for the test."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from usagelens.config import WAVE_ORDER, PlanConfig
from usagelens.functions.names import IDENTITY
from usagelens.operators import learned_labels
from usagelens.plans import backfill, history, jobs
from usagelens.plans.templates import template
from usagelens.sources.readers import TelemetryTables

WEEKS = [datetime(2025, 9, 1, 6) + timedelta(days=7 * i) for i in range(5)]
SNAPSHOT = "as_of timestamp_ntz, " + ", ".join(f"{c} string" for c in IDENTITY) + ", migration_wave string"


def plain_history(rows, weeks):
    """``rows`` are (week, identity, wave)."""
    waves, out = defaultdict(dict), set()
    for week, identity, wave in rows:
        known = waves[identity].get(week, wave)
        waves[identity][week] = min(known, wave, key=WAVE_ORDER.index)
    for identity, found in waves.items():
        start = None
        for i, week in enumerate(weeks):
            wave = found.get(week)
            if wave is not None and (i == 0 or found.get(weeks[i - 1]) != wave):
                start = week
            if wave is not None and (i + 1 == len(weeks) or found.get(weeks[i + 1]) != wave):
                out.add((*identity, wave, start, weeks[i + 1] if i + 1 < len(weeks) else None))
    return out


def snapshots(seed):
    draw, rows = random.Random(seed), []
    for i in range(30):
        identity = ("D", None if i == 3 else "S", f"N{i}", "Table")
        for week in WEEKS:
            rows += [(week, identity, draw.choice(WAVE_ORDER[:2])) for _ in range(draw.choice([0, 1, 1, 1, 2]))]
    return [row for row in rows if seed != 2 or row[0] != WEEKS[2]]  # once with an empty week


@pytest.mark.parametrize("seed", [1, 2])
def test_weeks_together_or_one_by_one(spark, scratch_dir, seed):
    rows = snapshots(seed)
    df = spark.createDataFrame([(week, *identity, wave) for week, identity, wave in rows], SNAPSHOT)
    of = lambda week: df.where(df.as_of == week)
    history.start_history(f"{scratch_dir}/together", df, WEEKS)
    history.start_history(f"{scratch_dir}/both", df.where(df.as_of < WEEKS[3]), WEEKS[:3])
    for week in WEEKS:
        history.add_week(f"{scratch_dir}/single", of(week), week)
    for week in (WEEKS[3], WEEKS[4], WEEKS[4]):
        history.add_week(f"{scratch_dir}/both", of(week), week)
    for name in ("together", "single", "both"):
        got = [tuple(r) for r in history.read_history(spark, f"{scratch_dir}/{name}").collect()]
        assert len(got) == len(set(got)) and set(got) == plain_history(rows, WEEKS)


def test_registered_history(spark, sf001):
    t = TelemetryTables(spark, sf001)
    rows = backfill.weekly_snapshot_backfill(t.access_log, t.query_log, t.object_edges).collect()
    expected = plain_history([(r.as_of, tuple(r[c] for c in IDENTITY), r.migration_wave) for r in rows], backfill.weekly_dates())
    got = [tuple(r) for r in jobs.wave_history(spark, sf001).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def plain_template(text):
    out, i = [], 0  # (characters, whether they stay as written)
    while i < len(text):
        c = text[i]
        if c in "'\"":
            end = i + 1
            while end < len(text) and (text[end] != c or text[end + 1 : end + 2] == c):
                end += 2 if text[end] == c else 1
            out.append(("?", False) if c == "'" else (text[i : end + 1], True))
            i = end + 1
        elif c in "0123456789":
            end = i
            while end < len(text) and text[end] in "0123456789":
                end += 1
            if text[end : end + 1] == "." and text[end + 1 : end + 2] in set("0123456789"):
                end += 1
                while end < len(text) and text[end] in "0123456789":
                    end += 1
            touches = lambda x: x != "" and (x.isalpha() or x in "0123456789_$.")
            free = not touches(text[i - 1 : i] if i else "") and not touches(text[end : end + 1])
            out.append(("?" if free else text[i:end], False))
            i = end
        elif c in " \t\r\n":
            while i < len(text) and text[i] in " \t\r\n":
                i += 1
            out += [(" ", False)] if out and i < len(text) else []
        else:
            out.append((c.upper(), False))
            i += 1
    signs = [(part, True) if kept else (c, False) for part, kept in out for c in ([part] if kept else part)]
    done, i = "", 0
    while i < len(signs):
        end, last = i, i
        while signs[i] == ("?", False) and end < len(signs) and not signs[end][1] and signs[end][0] in "?, ":
            last = end if signs[end][0] == "?" else last
            end += 1
        done += signs[i][0]
        i = last + 1
    return done


def test_templates(spark):
    draw = random.Random(5)
    signs = ["select", " ", "  ", "\n", "\t", "'", "''", '"', '""', "12", "3.5", "7.", ".5", "a1", "1a", "_2", "$3", ",", "?", "é", "(", ")", "in", "'x'", '"Ab 1"']
    texts = ["", " ", "'", '"', "x in (1, 2, 'a', ?)", '  "unclosed 5  ', "1.2.3", "a  'b", " 'a' ", "1", "select '" + "it''s " * 5000 + "'"]
    texts += ["".join(draw.choice(signs) for _ in range(draw.randrange(1, 25))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.template for r in df.select("t", template(df.t).alias("template")).collect()}
    wrong = [(t, got[t], plain_template(t)) for t in texts if got[t] != plain_template(t)]
    assert not wrong, wrong[:5]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_registered_templates(spark, data_root, tables):
    cfg, groups = PlanConfig(), defaultdict(list)
    for q in {q.query_id: q for q in TelemetryTables(spark, f"{data_root}/{tables}").query_log.collect()}.values():
        if (q.query_type, q.execution_status) == ("SELECT", "SUCCESS") and q.query_text is not None and cfg.as_of - timedelta(days=cfg.days) <= q.start_time <= cfg.as_of:
            groups[plain_template(q.query_text)].append(q)
    expected = {
        t: (t, len(qs), len({q.user_name for q in qs} - {None}), sum(q.total_elapsed_time for q in qs), max(q.start_time for q in qs))
        for t, qs in groups.items()
    }
    assert {r.template: tuple(r) for r in jobs.query_templates(spark, f"{data_root}/{tables}").collect()} == expected


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_predicted_labels(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    recorded = defaultdict(list)
    for r in jobs.scoring_from_responses(spark, folder).collect():
        recorded[(*r[:4], "impact")].append(r.impact_level or "")
        recorded[(*r[:4], "risk")].append(r.risk_level or "")
    rows = jobs.predicted_labels(spark, folder).collect()
    got, held = defaultdict(list), defaultdict(set)
    for r in rows:
        got[tuple(r)[:5]].append(r.recorded_label or "")
        assert r.predicted_label in ("HIGH", "MEDIUM", "LOW") and not (r.held_out and r.recorded_label is None)
        held[r.database_name, r.schema_name, r.model_name, r.task].add(r.held_out)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in recorded.items()}
    assert all(len(v) == 1 for v in held.values())
    assert 0.1 < sum(r.held_out for r in rows) / sum(r.recorded_label is not None for r in rows) < 0.3


def test_labels_follow_the_figures(spark, scratch_dir):
    figures = sorted({c for columns in learned_labels.FIGURES.values() for c in columns})
    rows = [("D", "S", f"N{i}", "Table", "HIGH" if i % 100 > 60 else "LOW", None, *[float(i % 100)] * len(figures)) for i in range(1500)]
    columns = ", ".join([*(f"{c} string" for c in (*IDENTITY, "impact_level", "risk_level")), *(f"{c} double" for c in figures)])
    tasks = learned_labels.labelled_tasks(spark.createDataFrame(rows, columns))
    predicted = learned_labels.predict_labels(tasks, learned_labels.learn_labels(tasks, f"{scratch_dir}/models"))
    accuracy = learned_labels.held_out_accuracy(predicted).collect()
    assert [(r.task, r.accuracy > 0.97) for r in accuracy] == [("impact", True)]
    assert {r.predicted_label for r in predicted.where("task = 'risk'").collect()} == {None}


def test_rationales_explain_the_ranked_plan(spark, sf001):
    first, again = (sorted(map(tuple, jobs.metrics_by_rationale(spark, sf001).collect()), key=str) for _ in range(2))
    assert first == again
    plan, unexplained = defaultdict(int), defaultdict(int)
    for r in jobs.ranked_plan(spark, sf001).collect():
        plan[r.migration_wave] += 1
        unexplained[r.migration_wave] += r.migration_rationale is None
    models, missing = defaultdict(int), defaultdict(int)
    for wave, why, _, count, _ in first:
        models[wave] += count
        missing[wave] += count if why is None else 0
    assert models == plan and missing == unexplained and sum(missing.values()) > 0
