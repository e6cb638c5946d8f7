"""Consolidated and recovered buildings against plain Python; small rows are made up for the tests."""

import re
import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from building_analytics.operators import recovery
from building_analytics.plans import jobs
from building_analytics.schema import CLEAN_COLUMNS, KEY_COLUMNS, RAW_SCHEMA, REGISTRY_COLUMNS
from building_analytics.sources import tables

from compare import multiset


def address_key(text):
    bare = re.sub(r"\s", "", unicodedata.normalize("NFC", text or "").lower())
    return re.sub(r"^[0-9]{6},", "", bare)


def name_key(text):
    return " ".join(unicodedata.normalize("NFC", text).split()).lower()


def plain_master(typed):
    """``typed``: registry rows with numbers already read, and their rank."""
    groups = defaultdict(list)
    for r in typed:
        if re.search("[0-9]", address_key(r["full_address"])):
            groups[address_key(r["full_address"])].append(r)
    out = []
    for key, rows in groups.items():
        rank = lambda r: ((r["last_changed_at"] is not None, r["last_changed_at"]), (r["house_id"] is not None, r["house_id"] or 0))
        orderly = lambda r: (rank(r)[0][0], str(rank(r)[0][1]), rank(r)[1])

        def value(get):
            having = [r for r in rows if get(r) is not None]
            top = max(map(orderly, having), default=None)
            return min((get(r) for r in having if orderly(r) == top), default=None)

        number = lambda c: lambda r: r[c] if r[c] and r[c] == r[c] else None
        text = lambda c: lambda r: r[c] if r[c] and r[c].strip() else None
        place = value(lambda r: (r["latitude"], r["longitude"]) if number("latitude")(r) and number("longitude")(r) else None) or (None, None)
        texts = [value(text(c)) for c in ("full_address", "region", "locality_name")]
        out.append((key, len(rows), value(number("house_id")), *texts, *place, *[value(number(c)) for c in ("year", "square", "population")], value(text("description"))))
    return out


def typed_rows(registry):
    readers = jobs.cleaning.NUMERIC_READERS
    year = jobs.parsing.valid_year("maintenance_year", fallback=None).alias("year")
    read = [readers[c](F.col(c).cast("string")).alias(c) if c in readers else F.col(c) for c in REGISTRY_COLUMNS if c != "maintenance_year"]
    return registry.select(*read, year, "last_changed_at").collect()


def test_master_of_the_registry(spark, odd):
    registry = jobs.changes.upsert_registry(jobs.house_records(spark, odd), jobs.house_deliveries(spark, odd))
    got = jobs.building_master(spark, odd)
    assert got.columns == ["address_key", "records", "house_id", "full_address", "region", "locality_name", "latitude", "longitude", "maintenance_year", "square", "population", "description"]
    assert multiset(got.collect()) == multiset(plain_master(typed_rows(registry)))


def test_master_takes_the_latest_value_of_each_column(spark):
    columns = ["house_id", "region", "full_address", "square", "latitude", "longitude", "maintenance_year", "description", "day"]
    rows = [
        ("1", "Край", "ул. Мира, 5", "50", "60.5", "30.5", "1980", "old", None),
        ("2", " ", "123456, УЛ. МИРА, 5", "0", "0", "31.5", "1700", "б", "2026-01-02"),
        ("2", None, "ул. Мира,5", "NaN", "61.5", "29.5", "19801", "а", "2026-01-02"),
        ("3", "Область", "ул. Мира, 5", None, None, "31.5", None, "", "2026-01-01"),
        ("4", "Край", "без номера", "1", None, None, None, "", None), ("5", None, None, "1", None, None, None, "", None),
    ]
    given = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    registry = given.select(*[F.col(c) if c in columns else F.lit(None).cast("string").alias(c) for c in REGISTRY_COLUMNS], F.col("day").cast("timestamp_ntz").alias("last_changed_at"))
    got = recovery.building_master(registry.withColumn("house_id", F.col("house_id").cast("int"))).collect()
    assert [tuple(r) for r in got] == [("ул.мира,5", 4, 2, "123456, УЛ. МИРА, 5", "Область", None, 61.5, 29.5, 1980, 50.0, None, "а")]


def plain_recovery(rows):
    """Completed raw rows with the name of the filled field, and the other rejected ones."""
    spellings = defaultdict(Counter)
    for r in rows:
        if r["region"] is not None:
            spellings[name_key(r["region"])][r["region"]] += 1
    recovered, rejected = [], []
    for r in rows:
        r = r.asDict()
        missing = [c for c in KEY_COLUMNS if r[c] is None]
        filled = None
        if missing == ["region"]:
            key = name_key(re.sub(r"^\s*[0-9]{6},", "", r["full_address"]).split(",")[0])
            if key and key in spellings:
                filled = min(spellings[key], key=lambda t: (-spellings[key][t], t))
        elif missing == ["full_address"]:
            parts = [(r[c] or "").strip() for c in ("region", "locality_name", "address")]
            filled = ", ".join(parts) if all(parts) else None
        if filled:
            recovered.append((missing[0], *[(r | {missing[0]: filled})[c] for c in REGISTRY_COLUMNS]))
        elif missing:
            rejected.append((*[r[c] for c in REGISTRY_COLUMNS], ",".join(missing)))
    return recovered, rejected


def check_recovery(raw):
    recovered, rejected = recovery.fill_missing_field(raw)
    expected = plain_recovery(raw.collect())
    assert multiset(recovered.collect()) == multiset(expected[0])
    assert multiset(rejected.collect()) == multiset(expected[1])
    return expected


def test_missing_fields_that_other_fields_tell(spark, sf01):
    base = dict.fromkeys(REGISTRY_COLUMNS) | {"maintenance_year": "1980", "square": "5"}
    rows = [
        {"region": "Край", "full_address": "a"}, {"region": "КРАЙ", "full_address": "b"}, {"region": " ", "full_address": " "},
        {"full_address": " 123456, край , дом 1"}, {"full_address": "край"}, {"full_address": ""}, {"full_address": ", край"}, {"full_address": "Область, 5"},
        {"full_address": "край, 7", "square": None}, {"region": "Край", "locality_name": " с. Мир ", "address": "д. 5 "}, {"region": "Край", "locality_name": " ", "address": "д. 5"},
        {"region": "Край", "address": "д. 5"}, {},
    ]
    made = spark.createDataFrame([tuple((base | r)[c] for c in REGISTRY_COLUMNS) for r in rows], RAW_SCHEMA)
    assert len(check_recovery(made)[0]) == 3
    check_recovery(jobs.house_records(spark, sf01))
    check_recovery(made.limit(0))


def test_recovered_rows_are_stored_once(spark, odd):
    root = tables.work_path(spark, "recovery_test")
    for _ in range(2):
        got = jobs.rejected_row_recovery(spark, odd, f"{root}/stored", f"{root}/quarantine")
    assert got.columns == ["filled_field", *CLEAN_COLUMNS]
    added = jobs.cleaning.publish(got.drop("filled_field"))
    expected = multiset(jobs.published_houses(spark, odd).collect()) + multiset(added.collect())
    assert multiset(tables.read_table(spark, f"{root}/stored").collect()) == expected
    assert tables.read_table(spark, f"{root}/quarantine").count() + got.count() == jobs.rejected_rows(spark, odd).count()
