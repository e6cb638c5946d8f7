"""Corpus jobs over a folder of tables; each takes the session and the folder.

``documents`` holds doc_id, text, lang and source, ``pages`` holds page_id, url and
html, ``embeddings`` holds vec_id and embedding. Every job reads its whole table.
Tokenizer files come from ``tokenizer_dir``, by default the folder named by the
environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from building_analytics.llm import (
    exact_dedup,
    language_id,
    packing,
    page_text,
    repeated_passages,
    secret_scan,
    sentencepiece_codec,
    sharding,
    simhash,
    url_rules,
    vector_search,
    whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Path of a public tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


#: Urls to take and to leave: host (with its subdomains), start of the path, verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def sentencepiece_ids(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, whether the original library agrees, and whether they decode to the text."""
    encoded = sentencepiece_codec.encode(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    return encoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), "same_ids", "restored")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_dedup.mark_duplicates(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the url rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, folder, "pages"), rules)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, and its number of characters."""
    return page_text.extract(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector, by cosine."""
    index = vector_search.build_index(_table(spark, folder, "embeddings"))
    found = vector_search.nearest(index, index.filter(F.col("id") % 50 == 0), k=5)
    return found.withColumnRenamed("id", "vec_id")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's coordinates on the four leading components, decorrelated and of unit variance."""
    return whitening.whiten(_table(spark, folder, "embeddings"), components=4)


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, words in all and removed as repeated passages, and a digest of the words that stay."""
    cleaned = repeated_passages.remove_repeats(_table(spark, folder, "documents"), window=50)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, equal texts side by side.

    ``law`` names what is even. The layout depends on the whole table, so ``grown_shard``, the place
    with one more shard, is NULL.
    """
    placed = sharding.shard_documents(_table(spark, folder, "documents"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences of at most 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir), capacity=2048, tails=packing.PUNCTUATION)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, and the spans as ``kind:start:end`` in one text."""
    found = secret_scan.scan(_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("secrets", lambda s: s["kind"] != "literal")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def learn_languages(documents: DataFrame, tokenizer_dir: str | None = None) -> language_id.LanguageModel:
    """Language model fitted on the labelled four fifths of ``documents``; the rest is held out for measuring."""
    return language_id.train(documents.filter(~_held_out()), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def languages(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Predicted language of every document, and whether the document was held out of the fit."""
    documents = _table(spark, folder, "documents")
    model = learn_languages(documents, tokenizer_dir)
    return language_id.identify(documents, model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")
