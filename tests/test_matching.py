"""Address matching against plain Python over addresses made up for the tests."""

import re
import unicodedata
from collections import Counter

from building_analytics.operators import matching
from building_analytics.plans import jobs

RECORDS = "file_id bigint, record_number int, house_id string, full_address string"


def key(address):
    text = re.sub(r"\s", "", unicodedata.normalize("NFC", address or "").lower())
    return re.sub(r"^[0-9]{6},", "", text) or None


def plain(records, registry):
    """``records`` and ``registry`` with ids already read."""
    out = Counter()
    for file_id, number, house, address in records:
        ids = [i for i, a in registry if key(a) and key(a) == key(address)]
        out[file_id, number, house, len(ids), min((i for i in ids if i is not None), default=None)] += 1
    return out


def test_spellings_of_an_address(spark):
    registry = [
        (7, "г. Йошкар-Ола, ул. Мира, 5"), (3, "424000, г.\u00a0Йошкар-Ола, УЛ. МИРА, 5"), (None, "г. Йошкар-Ола,ул.Мира,5 "),
        (5, "42400, ул. Мира, 5"), (1, ""), (2, None), (4, "424000, "), (None, "без номера"),
    ]
    addresses = ["Г. ЙОШКАР-ОЛА, ул. Мира, 5", "000000,г. Йошкар-Ола, ул. Мира, 5", "ул. Мира, 5", "42400,ул. Мира,5", "", None, " ", "424000,", "Без номера"]
    records = [(1, i, i, a) for i, a in enumerate(addresses)] + [(2, 1, None, "без номера")]
    text = lambda rows: [(*r[:-2], None if r[-2] is None else str(r[-2]), r[-1]) for r in rows]
    got = matching.match_addresses(
        spark.createDataFrame(text(records), RECORDS), spark.createDataFrame(text(registry), "house_id string, full_address string")
    )
    assert Counter(map(tuple, got.collect())) == plain(records, registry)


def test_placeholder_address_of_most_records(spark):
    records = [(1, i, str(i), "адрес не указан" if i % 3 else f"дом {i}") for i in range(9000)]
    registry = [("9", "адрес не указан"), ("8", "Адрес не указан"), ("5", "дом 3")]
    got = matching.match_addresses(spark.createDataFrame(records, RECORDS), spark.createDataFrame(registry, "house_id string, full_address string"))
    assert Counter((r["registry_rows"], r["registry_house_id"]) for r in got.collect()) == {(2, 8): 6000, (1, 5): 1, (0, None): 2999}


def test_job(spark, odd):
    records = jobs.csv_files.parse_records(jobs.source_files(spark, odd), columns=["house_id", "full_address"])
    read = jobs.parsing.read_house_id("house_id").alias("house_id")
    registry = Counter()
    smallest = {}
    for house, address in jobs.house_records(spark, odd).select(read, "full_address").collect():
        registry[key(address)] += 1
        smallest[key(address)] = min((i for i in (house, smallest.get(key(address))) if i is not None), default=None)
    expected = Counter()
    for file_id, number, house, address in records.select("file_id", "record_number", read, "full_address").collect():
        k = key(address)
        expected[file_id, number, house, registry[k] if k else 0, smallest.get(k) if k else None] += 1
    assert Counter(map(tuple, jobs.file_registry_matching(spark, odd).collect())) == expected
