"""Nearest buildings against a comparison of all pairs; all positions are made up for the tests."""

import math
import random

from building_analytics.operators import nearest
from building_analytics.plans import jobs

SCHEMA = "house_id int, full_address string, latitude double, longitude double, locality_name string"


def km(a, b):
    (p1, l1), (p2, l2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((p1 - p2) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l1 - l2) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def usable(r):
    return all(v is not None and v == v and v != 0 and abs(v) <= limit for v, limit in ((r[2], 90), (r[3], 180)))


def plain(rows):
    placed = [r for r in rows if usable(r)]
    named = [((r[2], r[3]), r[4]) for r in placed if r[4] and r[4].strip()]
    out = []
    for r in placed:
        if r[4] and r[4].strip():
            continue
        found = [(km((r[2], r[3]), p), t) for p, t in named]
        least = min(found)[0] if found else None
        out.append((*r[:4], min(t for d, t in found if d <= least + 0.001) if found else None, least))
    return out


def compare(spark, rows):
    got = nearest.towns_from_neighbours(spark.createDataFrame(rows, SCHEMA)).collect()
    key = lambda r: (str(r[0]), r[2], r[3])
    got, expected = sorted(map(tuple, got), key=key), sorted(plain(rows), key=key)
    assert [g[:5] for g in got] == [e[:5] for e in expected]
    for g, e in zip(got, expected):
        assert (g[5] is None) == (e[5] is None) and (e[5] is None or math.isclose(g[5], e[5], rel_tol=1e-9, abs_tol=1e-6))


def test_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for town in range(12):  # dense towns and an empty country between them
        lat, lon = rng.uniform(-80, 80), rng.uniform(-179, 179)
        spread = rng.choice([0.0005, 0.02, 0.5])
        rows += [(lat + rng.gauss(0, spread), lon + rng.gauss(0, spread), f"town {town}{rng.choice('ab')}") for _ in range(60)]
    rows += [(rng.uniform(-90, 90), rng.uniform(-180, 180), None) for _ in range(60)]
    rows += [(lat + rng.gauss(0, 0.01), lon, rng.choice([None, "", "  "])) for lat, lon, _ in rng.sample(rows[:700], 60)]
    compare(spark, [(i, f"address {i}", *r) for i, r in enumerate(rows) if abs(r[0]) <= 90 and abs(r[1]) <= 180])


def test_date_line_poles_ties_and_odd_rows(spark):
    metre = 1 / 111_195
    rows = [
        (1, "west of the line", 65.0, -179.99, None), (2, "east of it", 65.0, 179.995, "Near"), (3, "same side", 65.0, -179.5, "Far"),
        (4, "pole", 89.9999, 10.0, ""), (5, "over the pole", 89.9, -170.0, "Ice"),
        (6, "tie", 50.0, 50.0, None), (7, "nearest", 50.0 + 20 * metre, 50.0, "Б"), (8, "half a metre more", 50.0 - 20.5 * metre, 50.0, "А"),
        (9, "two metres more", 50.0 - 22 * metre, 50.0, "A"),
        (10, "zero", 0.0, 50.0, None), (11, "none", None, 50.0, None), (12, "not a number", float("nan"), 50.0, None), (13, "outside", 91.0, 50.0, None),
        (6, "tie", 50.0, 50.0, None), (None, "same place", 50.0 + 20 * metre, 50.0, None), (14, "zero", 50.0, 0.0, "Nowhere"),
    ]
    compare(spark, rows)


def test_without_neighbours(spark):
    compare(spark, [(1, "alone", 50.0, 50.0, None), (2, "nowhere", None, None, "Town")])
    assert nearest.towns_from_neighbours(spark.createDataFrame([], SCHEMA)).count() == 0


def test_job_on_the_registry(spark, odd):
    columns = ["house_id", "full_address", "latitude", "longitude", "locality_name"]
    rows = [tuple(r) for r in jobs.clean_houses(spark, odd).select(*columns).collect()]
    missing = [r for r in rows if usable(r) and not (r[4] or "").strip()]
    got = jobs.locality_from_neighbours(spark, odd).collect()
    assert len(got) == len(missing)
    named = [((r[2], r[3]), r[4]) for r in rows if usable(r) and (r[4] or "").strip()]
    for g in random.Random(1).sample(got, min(25, len(got))):
        distances = [(km((g["latitude"], g["longitude"]), p), t) for p, t in named]
        least = min(distances)[0]
        assert math.isclose(g["distance_km"], least, abs_tol=1e-6)
        assert g["locality_name"] == min(t for d, t in distances if d <= least + 0.001)
