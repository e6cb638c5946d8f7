"""Reading the registry's UTF-16 CSV files.

Registry files are comma-separated UTF-16 text with a header row. Their header
order varies between files, some add columns, and quoted fields may hold
commas, doubled quotes and line breaks. Spark's CSV source binds a declared
schema by position and takes one header for all files, so it cannot read such
a folder correctly. Here every file is one row (``content`` bytes, as the
``binaryFile`` source or a table of delivered files provides it) and is
parsed where it is read:

1. the bytes are decoded with the charset chosen by the byte-order mark;
2. ``regexp_extract_all`` with a quote-aware record pattern, which keeps line
   breaks inside quotes and skips blank lines;
3. the header is the first record; the data records are exploded, and each
   record's fields are bound to the declared columns *by header name*.

All steps are narrow: files are parsed where they are read, without a
shuffle, and many files parse in parallel. The declared columns are all
text; typing is the job of cleaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from building_analytics.functions.parsing import valid_year
from building_analytics.operators.cleaning import has_keys
from building_analytics.schema import KEY_COLUMNS, PUBLISH_YEAR_MAX, PUBLISH_YEAR_MIN, RAW_SCHEMA, REGISTRY_COLUMNS
from building_analytics.sources.large_csv import read_large_csv

# A quote opens a field only at the field's start; elsewhere it is text. Text may follow the
# closing quote. Possessive quantifiers keep the regex engine from backtracking, so long
# quoted descriptions cost linear time.
_QUOTED = r'"(?:[^"]++|"")*+"?'

# One record: quoted fields (which may span lines), unquoted fields and commas.
RECORD_PATTERN = rf'((?:{_QUOTED}[^,\r\n]*+|[^,"\r\n][^,\r\n]*+|,)++)'

# One field after a leading comma.
FIELD_PATTERN = rf',({_QUOTED}[^,]*+|[^,]*+)'


def decode_utf16(content: Column, declared: Column | None = None) -> Column:
    """Decode UTF-16 bytes: a byte-order mark sets the byte order, else the declared one.

    Without a mark the text is little-endian unless ``declared`` says
    ``UTF-16BE``. The mark itself is not part of the text. Only complete
    two-byte code units are decoded, so a file cut off after an odd number of
    bytes still reads up to its last whole character. Damaged characters, such as
    unpaired surrogates, become replacement characters.

    Spark's own ``decode`` is used where the session lets it replace damaged characters
    (``spark.sql.legacy.codingErrorAction``), else Python's, as it would fail the whole read.
    """

    def whole_units(b: Column) -> Column:
        return F.substring(b, 1, F.length(b) - F.length(b) % 2)

    mark = F.hex(F.substring(content, 1, 2))
    marked = mark.isin("FFFE", "FEFF")
    big = F.upper(declared) == F.lit("UTF-16BE") if declared is not None else F.lit(False)
    charset = F.when((mark == "FEFF") | (~marked & big), "UTF-16BE").otherwise("UTF-16LE")
    body = whole_units(F.when(marked, F.substring(content, 3, 2147483645)).otherwise(content))
    session = SparkSession.getActiveSession()
    if session and session.conf.get("spark.sql.legacy.codingErrorAction", "false") == "true":
        return F.call_function("decode", body, charset)
    return _decoded(body, charset)


# Arrow batches hold thousands of rows whatever their size, too many whole files for a worker's memory; plain rows come in small groups.
@F.udf(T.StringType(), useArrow=False)
def _decoded(content: bytes | None, charset: str) -> str | None:
    """Text of a file."""
    return None if content is None else bytes(content).decode(charset, errors="replace")


def split_records(text: Column) -> Column:
    """Array of the text's CSV records; blank lines are skipped."""
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1)


def split_fields(record: Column) -> Column:
    """Array of a record's fields, unquoted; an empty field, quoted or not, is NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        inner = F.regexp_extract(f, r'^"((?:[^"]++|"")*+)', 1)
        after = F.regexp_replace(F.substr(f, F.length(inner) + 2), '^"', "")
        value = F.when(f.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), after)).otherwise(f)
        return F.when(value != "", value)

    return F.transform(raw, unquote)


def _split_files(files: DataFrame, keep: list[str], content: str = "content", encoding: str | None = "encoding") -> DataFrame:
    """``keep``, the header's names (``_header``) and the data records (``_data``) of every file."""
    declared = F.col(encoding) if encoding else None
    text = F.regexp_replace(decode_utf16(F.col(content), declared), r"^\x{FEFF}", "")
    per_file = files.select(*keep, split_records(text).alias("_records"))
    return per_file.select(
        *keep,
        split_fields(F.get("_records", F.lit(0))).alias("_header"),
        F.slice("_records", 2, 2147483647).alias("_data"),
    )


def parse_records(
    files: DataFrame,
    columns: list[str] = REGISTRY_COLUMNS,
    content: str = "content",
    encoding: str | None = "encoding",
    keep: list[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """One row per data record of every file, with ``columns`` bound by header name.

    Output columns: ``keep`` (e.g. ``file_id``), ``record_number`` (1-based,
    after the header, blank lines not counted), ``field_count``,
    ``expected_count`` and the declared text columns. A record with too few
    fields gets NULL for the missing ones; extra fields and unknown header
    columns are ignored. Files are parsed where they are read; ``partitions``
    spreads them over that many tasks first, for file tables stored in a few
    large row groups.
    """
    keep = keep if keep is not None else ["file_id"]
    if partitions:
        files = files.repartition(partitions)
    records = _split_files(files, keep, content, encoding).select(*keep, "_header", F.posexplode("_data").alias("_pos", "_record"))
    records = records.select(*keep, "_header", (F.col("_pos") + 1).cast("int").alias("record_number"), split_fields(F.col("_record")).alias("_fields"))
    bound = [F.get(F.col("_fields"), F.array_position(F.col("_header"), c).cast("int") - 1).alias(c) for c in columns]
    return records.select(
        *keep,
        "record_number",
        F.size("_fields").cast("int").alias("field_count"),
        F.size("_header").cast("int").alias("expected_count"),
        *bound,
    )


def scan_registry_files(files: DataFrame, keep: list[str] | None = None, **kwargs) -> DataFrame:
    """The registry rows of every file as the twelve text columns, in registry order."""
    keep = keep if keep is not None else []
    parsed = parse_records(files, keep=keep, **kwargs)
    return parsed.select(*keep, *REGISTRY_COLUMNS)


def bad_records(files: DataFrame, keep: list[str] | None = None, **kwargs) -> DataFrame:
    """Records whose field count differs from their file's header; reported, not dropped."""
    keep = keep if keep is not None else ["file_id"]
    parsed = parse_records(files, keep=keep, **kwargs)
    return parsed.filter(F.col("field_count") != F.col("expected_count")).select(
        *keep, "record_number", "field_count", "expected_count"
    )


def intake_report(files: DataFrame) -> DataFrame:
    """One row per file: what loading it would bring, to be looked at before the load.

    Data records, those whose field count differs from the header's, the rows that
    cleaning keeps and publishing would store, the registry columns that the header
    lacks and the names it has besides (comma-joined, empty text for none).
    Files without any data record are listed too.
    """
    names = F.coalesce("_header", F.array().cast("array<string>"))
    missing = F.filter(F.array(*map(F.lit, REGISTRY_COLUMNS)), lambda c: F.coalesce(F.array_position(names, c), F.lit(0)) == 0)
    unknown = F.filter(names, lambda c: c.isNotNull() & ~c.isin(REGISTRY_COLUMNS))
    listed = _split_files(files, ["file_id", "file_name"]).select(
        "file_id",
        "file_name",
        "_header",
        F.array_join(missing, ",").alias("missing_columns"),
        F.array_join(unknown, ",").alias("unknown_columns"),
        F.explode_outer("_data").alias("_record"),
    )
    fields = listed.withColumn("_fields", split_fields(F.col("_record")))
    needed = [*KEY_COLUMNS, "maintenance_year"]
    bound = {c: F.get("_fields", F.array_position("_header", F.lit(c)).cast("int") - 1) for c in dict.fromkeys(needed)}
    year = valid_year("maintenance_year").between(PUBLISH_YEAR_MIN, PUBLISH_YEAR_MAX)
    count = lambda condition: F.count_if(F.col("_record").isNotNull() & condition)
    return fields.withColumns(bound).groupBy("file_id", "file_name", "missing_columns", "unknown_columns").agg(
        F.count("_record").alias("records"),
        count(F.size("_fields") != F.size("_header")).alias("bad_records"),
        count(has_keys()).alias("clean_rows"),
        count(has_keys() & year).alias("published_rows"),
    ).select("file_id", "file_name", "records", "bad_records", "clean_rows", "published_rows", "missing_columns", "unknown_columns")


def read_registry_folder(
    spark: SparkSession,
    path: str,
    encoding: str = "UTF-16",
    glob: str = "*.csv",
) -> DataFrame:
    """Read a folder of registry CSV files (any Hadoop path) into the twelve text columns.

    Each file becomes one ``binaryFile`` row and is parsed as above; the file
    path is kept as ``file_name``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(F.col("path").alias("file_name"), F.lit(encoding).alias("encoding"), "content")
    )
    return scan_registry_files(files, keep=["file_name"])


def read_registry_file(spark: SparkSession, path: str, encoding: str = "UTF-16") -> DataFrame:
    """Read one registry CSV file of any size into the twelve text columns, many tasks sharing the file."""
    return read_large_csv(spark, path, REGISTRY_COLUMNS, encoding)


def infer_column_types(text_df: DataFrame, columns: list[str] | None = None) -> dict[str, str]:
    """Infer a type for each text column from its values, as CSV schema inference does.

    A column is ``int`` when every present value is an integer that fits 32
    bits, ``bigint`` when it fits 64 bits, ``double`` when every value reads as
    a number, ``boolean`` for true/false, else ``string``. One aggregation
    checks every column and candidate type in a single scan; only the small
    result row reaches the Spark driver.
    """
    columns = columns or text_df.columns
    checks = []
    for c in columns:
        v = F.col(c)
        present = v.isNotNull()
        checks += [
            F.bool_and(~present | v.rlike(r"^[+-]?[0-9]+\z") & v.try_cast("int").isNotNull()).alias(f"{c}__int"),
            F.bool_and(~present | v.rlike(r"^[+-]?[0-9]+\z") & v.try_cast("bigint").isNotNull()).alias(f"{c}__bigint"),
            F.bool_and(~present | v.try_cast("double").isNotNull()).alias(f"{c}__double"),
            F.bool_and(~present | F.lower(v).isin("true", "false")).alias(f"{c}__boolean"),
            F.count(v).alias(f"{c}__n"),
        ]
    row = text_df.agg(*checks).first()
    types = {}
    for c in columns:
        if row[f"{c}__n"] == 0:
            types[c] = "string"
        elif row[f"{c}__int"]:
            types[c] = "int"
        elif row[f"{c}__bigint"]:
            types[c] = "bigint"
        elif row[f"{c}__double"]:
            types[c] = "double"
        elif row[f"{c}__boolean"]:
            types[c] = "boolean"
        else:
            types[c] = "string"
    return types


def apply_types(text_df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast each column to its inferred type (unreadable values become NULL)."""
    return text_df.select(*[F.col(c).try_cast(types.get(c, "string")).alias(c) for c in text_df.columns])


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = RAW_SCHEMA,
    encoding: str = "UTF-16",
    sep: str = ",",
    escape: str = '"',
) -> DataFrame:
    """Spark's own CSV reader for a folder whose files all share one header layout.

    Multi-line records need ``multiLine`` (the reader then takes each file in
    one task, as it cannot split a file in the middle of a quoted field).
    With ``schema=None`` the column types are inferred from the data, which
    costs an extra pass; with a declared schema the columns bind by position,
    so ``enforceSchema=False`` makes a header that disagrees fail the read
    instead of silently swapping columns. Files with varying header order
    need ``read_registry_folder``.
    """
    reader = (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("sep", sep)
        .option("multiLine", True)
        .option("escape", escape)
    )
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(path)
