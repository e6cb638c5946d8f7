"""UTF-16 CSV decoding, record splitting and header binding."""

import codecs
from collections import Counter
import csv
import io
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from building_analytics.operators import cleaning
from building_analytics.plans import jobs
from building_analytics.schema import REGISTRY_COLUMNS, SOURCE_FILE_SCHEMA
from building_analytics.sources import csv_files, large_csv

HEADER = ",".join(REGISTRY_COLUMNS)


def utf16(text: str, mark: str) -> bytes:
    if mark == "le":
        return codecs.BOM_UTF16_LE + text.encode("utf-16-le")
    if mark == "be":
        return codecs.BOM_UTF16_BE + text.encode("utf-16-be")
    return text.encode("utf-16-le")


def files_df(spark, contents):
    rows = [(i, f"f{i}.csv", "UTF-16" if m != "none" else "UTF-16LE", None, bytearray(b)) for i, (b, m) in enumerate(contents)]
    return spark.createDataFrame(rows, SOURCE_FILE_SCHEMA)


# Invented records: a quoted multi-line description with a comma and doubled quotes,
# an empty quoted field, a CR LF line end, a blank line and a short record.
BODY = (
    HEADER + "\r\n"
    '1,55.5,37.6,1975,"1 234.50",12,Регион,г. Город,"ул. А, д. 1","Регион, г. Город","7.0","дом ""Весна"",\nвторая строка"\r\n'
    "\r\n"
    '2,,,,"",,Регион,,,,,\n'
    "3,1,2,1980\n"
)


@pytest.mark.parametrize("mark", ["le", "be", "none"])
def test_decode_and_split(spark, mark):
    rows = csv_files.parse_records(files_df(spark, [(utf16(BODY, mark), mark)])).orderBy("record_number").collect()
    assert [r["record_number"] for r in rows] == [1, 2, 3]
    first = rows[0]
    assert first["description"] == 'дом "Весна",\nвторая строка'
    assert first["address"] == "ул. А, д. 1"
    assert first["square"] == "1 234.50"
    assert rows[1]["square"] is None and rows[1]["latitude"] is None
    assert rows[2]["maintenance_year"] == "1980" and rows[2]["description"] is None
    assert [r["field_count"] for r in rows] == [12, 12, 4]


def test_header_order_and_extra_columns_bind_by_name(spark):
    cols = list(reversed(REGISTRY_COLUMNS)) + ["record_note"]
    text = ",".join(cols) + "\n" + ",".join(f"v_{c}" for c in cols) + ",too,many\n"
    rows = csv_files.scan_registry_files(files_df(spark, [(utf16(text, "le"), "le")])).collect()
    assert len(rows) == 1
    assert [rows[0][c] for c in REGISTRY_COLUMNS] == [f"v_{c}" for c in REGISTRY_COLUMNS]


def test_bad_records_reported(spark):
    bad = csv_files.bad_records(files_df(spark, [(utf16(BODY, "le"), "le")])).collect()
    assert [(r["record_number"], r["field_count"], r["expected_count"]) for r in bad] == [(3, 4, 12)]


def test_edge_spaces_and_crlf_inside_quotes_kept(spark):
    text = HEADER + "\n" + '" 1 ",,,,,,,,,,,"a\r\nb "\n'
    row = csv_files.scan_registry_files(files_df(spark, [(utf16(text, "le"), "le")])).first()
    assert row["house_id"] == " 1 "
    assert row["description"] == "a\r\nb "


def test_delivered_files_match_python_csv(spark, sf01):
    files = jobs.source_files(spark, sf01)
    got = sorted(tuple(r) for r in csv_files.parse_records(files).drop("field_count", "expected_count").collect())
    want = []
    for f in files.collect():
        b = bytes(f["content"])
        if b[:2] == codecs.BOM_UTF16_LE:
            text = b[2:].decode("utf-16-le")
        elif b[:2] == codecs.BOM_UTF16_BE:
            text = b[2:].decode("utf-16-be")
        else:
            text = b.decode("utf-16-le")
        records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        header = records[0]
        for n, rec in enumerate(records[1:], start=1):
            values = {h: (rec[i] if i < len(rec) and rec[i] != "" else None) for i, h in enumerate(header)}
            want.append((f["file_id"], n, *[values.get(c) for c in REGISTRY_COLUMNS]))
    assert got == sorted(want)


def test_folder_round_trip(spark, sf01):
    raw = jobs.house_records(spark, sf01)
    folder = tempfile.mkdtemp(prefix="csv-round-trip-")
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=3)
    for i, part in enumerate(parts):
        buf = io.StringIO(newline="")
        writer = csv.writer(buf, lineterminator="\r\n")
        writer.writerow(REGISTRY_COLUMNS)
        for r in part.collect():
            writer.writerow(["" if v is None else v for v in r])
        with open(os.path.join(folder, f"part{i}.csv"), "wb") as fh:
            fh.write(utf16(buf.getvalue(), "le" if i % 2 else "be"))
    back = csv_files.read_registry_folder(spark, folder)
    empty_as_null = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in REGISTRY_COLUMNS]
    want = Counter(tuple(r) for r in raw.select(*empty_as_null).collect())
    assert Counter(tuple(r) for r in back.select(*REGISTRY_COLUMNS).collect()) == want


def test_infer_types(spark):
    df = spark.createDataFrame([("1", "1.5", "x", "3000000000"), ("2", "2", None, "1")], "a string, b string, c string, d string")
    assert csv_files.infer_column_types(df) == {"a": "int", "b": "double", "c": "string", "d": "bigint"}


def test_spark_reader_agrees_for_one_layout(spark, sf01):
    raw = jobs.house_records(spark, sf01)
    folder = tempfile.mkdtemp(prefix="csv-native-")
    buf = io.StringIO(newline="")
    writer = csv.writer(buf, lineterminator="\n")
    writer.writerow(REGISTRY_COLUMNS)
    for r in raw.collect():
        writer.writerow(["" if v is None else v for v in r])
    with open(os.path.join(folder, "one.csv"), "wb") as fh:
        fh.write(utf16(buf.getvalue(), "le"))
    native = csv_files.read_csv(spark, folder)
    ours = csv_files.read_registry_folder(spark, folder).select(*REGISTRY_COLUMNS)
    assert Counter(tuple(r) for r in native.collect()) == Counter(tuple(r) for r in ours.collect())
    inferred = csv_files.read_csv(spark, folder, schema=None)
    assert inferred.columns == REGISTRY_COLUMNS


def test_truncated_file_reads_whole_characters(spark):
    data = utf16(HEADER + "\n" + "1,,,1975,,,,,,,,abc\n", "le")[:-1]
    row = csv_files.scan_registry_files(files_df(spark, [(data, "le")])).first()
    assert row["house_id"] == "1" and row["description"] == "abc"


def test_spark_reader_refuses_a_disagreeing_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-swapped-")
    cols = [REGISTRY_COLUMNS[1], REGISTRY_COLUMNS[0], *REGISTRY_COLUMNS[2:]]
    with open(os.path.join(folder, "swapped.csv"), "wb") as fh:
        fh.write(utf16(",".join(cols) + "\n" + ",".join(["1"] * 12) + "\n", "le"))
    with pytest.raises(Exception):
        csv_files.read_csv(spark, folder).collect()


def test_damaged_character_costs_no_row(spark):
    """Made-up file with an unpaired surrogate in one field."""
    text = "house_id,region\n1,good\n2,bad".encode("utf-16-le") + b"\x00\xd8" + "x\n3,good\n".encode("utf-16-le")
    files = spark.createDataFrame([(1, bytearray(text), "UTF-16LE")], "file_id bigint, content binary, encoding string")
    rows = csv_files.parse_records(files, columns=["house_id", "region"]).orderBy("record_number").collect()
    assert [(r["house_id"], r["region"]) for r in rows] == [("1", "good"), ("2", "bad\ufffdx"), ("3", "good")]


def test_files_are_decoded_without_python_where_the_session_allows(spark, sf01):
    plain = Counter(map(tuple, csv_files.scan_registry_files(jobs.source_files(spark, sf01)).collect()))
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")
    try:
        native = csv_files.scan_registry_files(jobs.source_files(spark, sf01))
        assert "Python" not in native._jdf.queryExecution().toString()
        assert Counter(map(tuple, native.collect())) == plain
    finally:
        spark.conf.unset("spark.sql.legacy.codingErrorAction")


def test_intake_report_counts_what_the_jobs_keep(spark, sf01):
    files = jobs.source_files(spark, sf01)
    report = csv_files.intake_report(files)
    scanned = csv_files.scan_registry_files(files)
    bad = csv_files.bad_records(files).count()
    got = report.agg(*[F.sum(c) for c in ("records", "bad_records", "clean_rows", "published_rows")]).first()
    clean = cleaning.clean(scanned)
    assert tuple(got) == (scanned.count(), bad, clean.count(), cleaning.publish(clean).count())
    assert report.count() == files.count()


def test_intake_report_names_columns(spark):
    # Made-up files: one lacks most columns and has one more, one has a header only, one is empty.
    texts = ['house_id,"extra",region\n1,x,R\n1,x\n\n', ",".join(REGISTRY_COLUMNS), ""]
    files = spark.createDataFrame([(i, f"f{i}", "UTF-16LE", bytearray(x.encode("utf-16-le"))) for i, x in enumerate(texts)], "file_id long, file_name string, encoding string, content binary")
    some, header, empty = csv_files.intake_report(files).orderBy("file_id").collect()
    assert (some["records"], some["bad_records"], some["clean_rows"], some["unknown_columns"]) == (2, 1, 0, "extra")
    assert some["missing_columns"] == ",".join(c for c in REGISTRY_COLUMNS if c not in ("house_id", "region"))
    assert (header["records"], header["missing_columns"], header["unknown_columns"]) == (0, "", "")
    assert (empty["records"], empty["missing_columns"]) == (0, ",".join(REGISTRY_COLUMNS))


def test_one_large_file_reads_like_small_ones(spark, tmp_path):
    # Made-up records with swapped columns, line breaks, edge spaces, empty fields, short and long records.
    header = [*reversed(REGISTRY_COLUMNS), "note"]
    full = [f" v{i} " for i in range(len(header))]
    texts = ['a "quoted", field', "two\nlines", "two\r\nlines", "", "\u00a0", "back\\slash"]
    lines = [",".join(header), *(",".join('"' + x.replace('"', '""') + '"' for x in [t, *full[1:]]) for t in texts)]
    lines += ["", ",".join(full[:4]), ",".join([*full, "more"]), ",,x" + "," * 10]
    content = codecs.BOM_UTF16_LE + "\n".join(lines).encode("utf-16-le")
    (tmp_path / "national.csv").write_bytes(content)
    streamed = csv_files.read_registry_file(spark, str(tmp_path / "national.csv"))
    parsed = csv_files.scan_registry_files(files_df(spark, [(content, "le")]))
    assert streamed.columns == REGISTRY_COLUMNS
    assert Counter(map(tuple, streamed.collect())) == Counter(map(tuple, parsed.collect()))


def test_damaged_character_within_a_field_of_a_large_file(spark, tmp_path):
    # Made-up file with an unpaired surrogate in its second record.
    lines = [HEADER, "1,a", "2,lost X- here", "3,c"]
    content = "\n".join(lines).encode("utf-16-le").replace("X".encode("utf-16-le"), b"\x00\xd8")
    (tmp_path / "damaged.csv").write_bytes(codecs.BOM_UTF16_LE + content)
    got = csv_files.read_registry_file(spark, str(tmp_path / "damaged.csv")).collect()
    assert [(r["house_id"], r["latitude"]) for r in got] == [("1", "a"), ("2", "lost \ufffd- here"), ("3", "c")]


def python_rows(text, columns):
    """Rows as Python's csv module reads them."""
    found = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    place = {c: i for i, c in reversed(list(enumerate(found[0])))}
    return Counter(tuple(r[place[c]] or None if c in place and place[c] < len(r) else None for c in columns) for r in found[1:])


def quote_soup(seed, pieces):
    """Made-up CSV text with quotes, commas and line ends in any place; characters 0x0A41 0x4100 look like a line end in between."""
    rng = random.Random(seed)
    return "house_id,region,address\n" + "".join(rng.choice(['"', '"', '""', ",", ",", "\n", "\r\n", "\r", "a", "дом 5", " ", "\u0a41\u4100"]) for _ in range(pieces)) + 'z"'


def test_quotes_anywhere_read_as_python_reads_them(spark):
    columns = ["house_id", "region", "address"]
    texts = [quote_soup(i, 60) for i in range(60)]
    texts += ['house_id,region,address\n1,дом 5 "А" корп. 2,F\n2,5" pipe,G\n3,"a"b"c,H\n4,"' + '""' * 20_000 + '",I']
    files = spark.createDataFrame([(i, bytearray(t.encode("utf-16-le")), "UTF-16LE") for i, t in enumerate(texts)], "file_id bigint, content binary, encoding string")
    got = {i: Counter() for i in range(len(texts))}
    for r in csv_files.parse_records(files, columns=columns).collect():
        got[r["file_id"]][tuple(r[c] for c in columns)] += 1
    for i, text in enumerate(texts):
        assert got[i] == python_rows(text, columns), text[:200]


@pytest.mark.parametrize("size", ["50b", "333b", "4001b", "1m"])
def test_one_file_reads_alike_wherever_it_is_cut(spark, tmp_path, size):
    columns = ["house_id", "region", "address", "description"]
    settings = {"spark.sql.files.maxPartitionBytes": size, "spark.sql.files.openCostInBytes": size}
    for seed, charset in ((1, "utf-16-le"), (2, "utf-16-be")):
        text = quote_soup(seed, 2500)
        path = tmp_path / f"{seed}.csv"
        path.write_bytes(("\ufeff" + text).encode(charset))
        before = {k: spark.conf.get(k) for k in settings}
        try:
            for k, v in settings.items():
                spark.conf.set(k, v)
            got = Counter(map(tuple, large_csv.read_large_csv(spark, str(path), columns).collect()))
        finally:
            for k, v in before.items():
                spark.conf.set(k, v)
        assert got == python_rows(text, columns)


def test_whole_files_are_not_decoded_by_the_thousand(spark):
    """An Arrow batch would bring all files of a task into the memory of its Python worker."""
    files = spark.createDataFrame([(1, "UTF-16", "house_id\r\n7\r\n".encode("utf-16"))], "file_id int, encoding string, content binary")
    scanned = csv_files.scan_registry_files(files)
    assert "ArrowEvalPython" not in scanned._jdf.queryExecution().executedPlan().toString()
    assert [r["house_id"] for r in scanned.collect()] == ["7"]
