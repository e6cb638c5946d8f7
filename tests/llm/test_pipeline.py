"""All stages of the corpus pipeline over documents made up for the test."""

from pyspark.sql import functions as F

import corpus_pipeline

from .rows import odd_texts, prose

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write(spark, folder, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", None, None if t is None else len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")


def test_odd_empty_and_repeated_documents(spark, tmp_path):
    german = "der Fluss und das Haus sind still an diesem Morgen " * 8
    secret = prose(9, 200) + ' db_pwd = "Tr0ub4dor&3x" ' + prose(10, 100)
    texts = [*odd_texts(), *[secret] * 3, german, "12 34", "Дом у реки был тихим, и лампа всё ещё горела в окне." * 3]
    write(spark, tmp_path, texts)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{n}")
        docs = spark.read.parquet(f"{tmp_path}/{n}")
        if n < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
            left.append({r["doc_id"]: r["text"] for r in docs.collect()})
            assert docs.filter("lang is null").isEmpty()
    identified, distinct, apart, redacted = left
    odd = len(odd_texts())
    assert all(any(c.isalpha() for c in t) for t in identified.values())
    assert odd in identified and odd + 4 not in identified and odd + 5 not in identified
    squeezed = ["".join(t.split()) for t in distinct.values()]
    assert len(set(squeezed)) == len(squeezed) and len({odd, odd + 1, odd + 2} & set(distinct)) == 1
    assert set(apart) < set(distinct) and set(redacted) == set(apart)
    assert "Tr0ub4dor" not in "".join(redacted.values()) and "[secret]" in redacted[odd]
    assert {r["doc_id"] for r in docs.select("doc_id").distinct().collect()} == set(redacted)
    packed = docs.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert packed.filter("n > 2048 or n != end").isEmpty()


def test_no_documents(spark, tmp_path):
    write(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
