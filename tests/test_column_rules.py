"""Discovered rules against a check of every choice of columns; rows are made up for the tests."""

import random
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations
from building_analytics.plans import jobs
from building_analytics.schema import REGISTRY_COLUMNS
from building_analytics.sources import tables


def plain(rows, max_share):
    key = lambda t: None if t is None else " ".join(unicodedata.normalize("NFC", t).split()).lower()
    rows = {tuple(map(key, r)) for r in rows}
    found = {}
    columns = range(len(REGISTRY_COLUMNS))
    for given in [*combinations(columns, 1), *combinations(columns, 2)]:
        for value in set(columns) - set(given):
            if len(given) == 2 and any(((c,), value) in found for c in given):
                continue
            groups = defaultdict(Counter)
            for r in rows:
                if r[value] is not None and all(r[c] is not None for c in given):
                    groups[tuple(r[c] for c in given)][r[value]] += 1
            shared = [g for g in groups.values() if g.total() > 1]
            total = sum(g.total() for g in shared)
            breaking = total - sum(max(g.values()) for g in shared)
            if total and breaking / total <= max_share:
                found[given, value] = (total, breaking)
    return {(",".join(REGISTRY_COLUMNS[c] for c in g), REGISTRY_COLUMNS[v], *n) for (g, v), n in found.items()}


def test_job(spark, odd):
    rows = [tuple(r) for r in jobs.house_records(spark, odd).collect()]
    target = tables.work_path(spark, "column_rules_test")
    got = {tuple(r) for r in jobs.column_rules(spark, odd, breakers=target).collect()}
    assert got == plain(rows, 0.1)
    assert tables.read_table(spark, target).count() == sum(r[3] for r in got)
