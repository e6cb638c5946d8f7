"""Similar addresses against a comparison of all pairs; all addresses are made up for the tests."""

import random
import re
import unicodedata
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from building_analytics.operators import similar_addresses as similar
from building_analytics.operators.similar_addresses import similar_addresses
from building_analytics.plans import jobs


def key(address):
    text = re.sub(r"\s", "", unicodedata.normalize("NFC", address or "").lower())
    return re.sub(r"^[0-9]{6},", "", text)


def numbers(text):
    out = []
    for m in re.finditer("[0-9]+", text):
        after = text[m.end() : m.end() + 2]
        out.append(m.group() + (after[0] if after[:1].isalpha() and not after[1:].isalpha() else ""))
    return tuple(out)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(addresses, max_edits):
    rows = Counter(key(a) for a in addresses)
    groups = {}
    for k in sorted(rows):
        groups.setdefault(numbers(k), []).append(k)
    groups.pop((), None)
    pairs = [(a, b) for g in groups.values() for a, b in combinations(g, 2) if abs(len(a) - len(b)) <= max_edits]
    return {(a, b, d, rows[a], rows[b]) for a, b in pairs if (d := distance(a, b)) <= max_edits}


def damaged(rng, text, edits):
    for _ in range(edits):
        i = rng.randrange(len(text) + 1)
        text = text[:i] + rng.choice(["", "а", "б", ",", "ж", "𝄞"]) + text[i + rng.choice([0, 1]) :]
    return text


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_all_pairs(spark, max_edits):
    rng = random.Random(max_edits)
    addresses = [None, "", "без номера", "без номеров", "5", "а5", "аб5", "5а", "5аб", "д.12корпус1", "д.12корпуc1", "д.12а,к.1", "д.12б,к.1"]
    for _ in range(60):
        street = "".join(rng.choice("абвгде") for _ in range(rng.randint(0, 9)))
        address = f"г. Мирный, ул. {street}, д. {rng.randint(1, 3)}"
        addresses += [damaged(rng, address, n) for n in (0, 0, 1, 2, 2, 3)] + [f"123456, {address.upper()}"]
    got = [tuple(r) for r in similar_addresses(spark.createDataFrame([(a,) for a in addresses], "full_address string"), max_edits).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain(addresses, max_edits)


def test_job(spark, odd):
    addresses = [r[0] for r in jobs.house_records(spark, odd).select("full_address").collect()]
    assert {tuple(r) for r in jobs.similar_addresses(spark, odd).collect()} == plain(addresses, 2)


def test_empty_registry(spark):
    assert similar_addresses(spark.createDataFrame([], "full_address string")).count() == 0


def test_fingerprints_are_not_sent(spark):
    registry = spark.createDataFrame([("ул. Мира, д. 1",)], "full_address string")
    plan = similar_addresses(registry)._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "Join" not in plan


def test_blocks_hold_whole_groups(monkeypatch):
    keys = [(f"ул.{street}а{'б' * (i % 3)},д.{group}", 1, group) for group in range(9) for i in range(group + 1) for street in (f"мира{'вгдежзиклм'[i]}", "лесная")]
    keys = sorted(set(keys), key=lambda k: k[2])
    table = pa.table({c: [k[i] for k in keys] for i, c in enumerate(("key", "rows", "group"))})
    pairs = lambda rows: [(r["key_1"], r["key_2"]) for b in similar._candidates(table.to_batches(rows), 2) for r in b.to_pylist()]
    want = {frozenset(p) for p in pairs(1000)}
    monkeypatch.setattr(similar, "BLOCK_ROWS", 5)
    monkeypatch.setattr(similar, "SLICE_ROWS", 3)
    for rows in (1, 4, 7, 1000):
        got = pairs(rows)
        assert want and {frozenset(p) for p in got} == want and len(got) == len(want)
