"""Usage metrics worked out row by row in plain Python, to check the Spark jobs against."""

from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from math import floor


def half_up(value: Fraction, places: int) -> Fraction:
    return Fraction(floor(value * 10**places + Fraction(1, 2)), 10**places)


def mean(values: list[int], places: int):
    return half_up(Fraction(sum(values), len(values)), places) if values else None


def percentile(values: list[int], share: Fraction):
    if not values:
        return None
    values, at = sorted(values), share * (len(values) - 1)
    low = floor(at)
    return half_up(values[low] + (at - low) * (values[min(low + 1, len(values) - 1)] - values[low]), 2)


def reads(access, cfg):
    """(query id, start, user, identity) for each listed object of each human query in the window."""
    for row in {row.query_id: row for row in access}.values():
        user = row.user_name
        human = user is not None and user not in cfg.excluded_users and not (user.endswith("_SERVICE") or user.startswith("SYS_"))
        # In the name patterns an underscore stands for any one character.
        human = human and not (len(user) >= 8 and user.endswith("SERVICE")) and not (len(user) >= 4 and user.startswith("SYS"))
        if not human or not cfg.as_of - timedelta(days=cfg.days) <= row.query_start_time <= cfg.as_of:
            continue
        for element in row.base_objects_accessed or []:
            names = (element.objectName or "").split(".") + ["", ""]
            if element.objectDomain in cfg.read_domains and names[2]:
                yield row.query_id, row.query_start_time, user, (*names[:3], element.objectDomain)


def dependents(edges):
    """Per referenced name: all dependents by bare name, those that are views, and those that are tables."""
    groups = defaultdict(lambda: (set(), set(), set()))
    for e in edges:
        if e.referenced_object_name is not None:
            every, views, tables = groups[e.referenced_database, e.referenced_schema, e.referenced_object_name]
            every.add(e.referencing_object_name)
            views.update({e.referencing_object_name} if e.referencing_object_domain == "VIEW" else ())
            tables.update({e.referencing_object_name} if e.referencing_object_domain == "TABLE" else ())
    return groups


def usage_metrics(access, queries, edges, cfg):
    """One tuple for each object and matching dependency group, in the column order of the metrics table."""
    stats, by_object = {q.query_id: q for q in queries}, defaultdict(list)
    for read in reads(access, cfg):
        by_object[read[3]].append(read)
    by_name = defaultdict(list)
    for name, groups in dependents(edges).items():
        by_name[tuple(part.upper() for part in name)].append(groups)
    out = []
    for identity, rows in by_object.items():
        found = [stats.get(row[0]) for row in rows]
        known = lambda column: [value for q in found if q and (value := getattr(q, column)) is not None]
        ids, users, last = {r[0] for r in rows}, {r[2] for r in rows}, max(r[1] for r in rows)
        errors = half_up(Fraction(sum(q is not None and q.execution_status not in (None, "SUCCESS") for q in found), len(rows)), 4)
        for every, views, tables in by_name.get(tuple(part.upper() for part in identity[:3]), [(set(), set(), set())]):
            score = Fraction(4, 10) * len(ids) + 15 * len(users) + 20 * len(every) + 10 * (errors > Fraction(5, 100))
            out.append((
                *identity, len(ids), len(users), ", ".join(sorted(users)), last, (cfg.as_of.date() - last.date()).days,
                mean(known("total_elapsed_time"), 2), percentile(known("total_elapsed_time"), Fraction(95, 100)),
                mean(known("bytes_scanned"), 0), mean(known("rows_produced"), 0), errors,
                len(every), len(views), len(tables), ", ".join(sorted(every)) or None, half_up(score, 2),
            ))
    return out
