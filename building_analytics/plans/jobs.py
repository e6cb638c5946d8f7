"""Named jobs over a folder of registry tables.

Every job takes a ``SparkSession`` and the folder that holds the registry's
Parquet tables (``house_records``, ``house_deliveries``, ``source_files``)
and returns a DataFrame. Jobs that store a table write it under a fresh
folder of the shared checkpoint folder (``spark.checkpoint.dir``) and read it
back from storage.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from building_analytics.functions import parsing
from building_analytics.operators import changes, cleaning, duplicates, matching, nearest, recovery, reports
from building_analytics.operators import column_rules as rules
from building_analytics.operators import similar_addresses as similar
from building_analytics.plans import full_refresh as refresh
from building_analytics.schema import (
    DELIVERY_SCHEMA,
    JDBC_COLUMN_TYPES,
    PUBLISHED_SCHEMA,
    RAW_SCHEMA,
    SOURCE_FILE_SCHEMA,
)
from building_analytics.sources import csv_files, tables

AS_OF_DEFAULT = "2026-04-01 00:00:00"
DIFF_FROM_DEFAULT = "2026-03-01 00:00:00"
DIFF_TO_DEFAULT = "2026-06-01 00:00:00"


# ---------------------------------------------------------------- inputs


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table after checking that it has every declared column in its declared type.

    Without the check an absent column would read as NULL in every row.
    """
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema}
    wrong = [f"{f.name} is {found[f.name].simpleString() if f.name in found else 'absent'}" for f in schema if found.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"{path} differs from the declared columns: {', '.join(wrong)}")
    return spark.read.schema(schema).parquet(path)


def house_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw registry, twelve declared text columns."""
    return read_declared(spark, f"{data_dir}/house_records.parquet", RAW_SCHEMA)


def house_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry change feed."""
    return read_declared(spark, f"{data_dir}/house_deliveries.parquet", DELIVERY_SCHEMA)


def source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered registry CSV files, one row per file."""
    return read_declared(spark, f"{data_dir}/source_files.parquet", SOURCE_FILE_SCHEMA)


def clean_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean registry (rows with key fields, parsed)."""
    return cleaning.clean(house_records(spark, data_dir))


def published_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The publishable typed registry."""
    return cleaning.publish(clean_registry(spark, data_dir))


def stored_registry(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """The stored table at ``stored``; without it, the registry is published into a fresh one and read back from storage."""
    if stored:
        return tables.read_table(spark, stored)
    root = tables.work_path(spark, "stored_registry")
    tables.replace_table(published_registry(spark, data_dir), root)
    return tables.read_table(spark, root)


# ---------------------------------------------------------------- cleaning


def clean_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with all key fields, dirty text parsed into typed columns."""
    return clean_registry(spark, data_dir)


def published_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows from 1970..2025 as the NULL-free typed table."""
    return published_registry(spark, data_dir)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that cleaning drops, with their missing key fields, written to a quarantine table."""
    root = tables.work_path(spark, "rejected_rows")
    tables.replace_table(cleaning.rejected_rows(house_records(spark, data_dir)), root, order_by=None)
    return tables.read_table(spark, root)


def parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable present values in clean rows, by column and text."""
    return cleaning.parse_failures(cleaning.drop_missing(house_records(spark, data_dir)))


def region_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: buildings and how many lack a usable year, area, residents or position."""
    return cleaning.region_quality(cleaning.drop_missing(house_records(spark, data_dir)))


def input_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and unreadable values per raw column."""
    return cleaning.input_quality(house_records(spark, data_dir))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and types at the raw, clean and published stages; the raw ones are those of the table as it is."""
    clean = cleaning.clean(spark.createDataFrame([], RAW_SCHEMA))
    raw = spark.read.parquet(f"{data_dir}/house_records.parquet")
    stages = [("raw", raw), ("clean", clean), ("published", cleaning.publish(clean))]
    rows = [
        (stage, i + 1, f.name, f.dataType.simpleString())
        for stage, df in stages
        for i, f in enumerate(df.schema.fields)
    ]
    schema = "stage string, position int, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- counts and statistics


def raw_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows as read, before cleaning."""
    return reports.row_count(house_records(spark, data_dir), "raw_rows")


def clean_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after dropping rows missing a key field."""
    return reports.row_count(clean_registry(spark, data_dir), "clean_rows")


def avg_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean construction year, fallback years as 1900."""
    return reports.avg_year(clean_registry(spark, data_dir))


def median_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median construction year."""
    return reports.median_year(clean_registry(spark, data_dir))


def approx_median_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass approximate median year (rank error at most 1/10000 of the rows)."""
    return reports.approx_median_year(clean_registry(spark, data_dir))


def year_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact deciles of construction year."""
    return reports.year_quantiles(clean_registry(spark, data_dir))


def approx_year_quantiles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of construction year per region."""
    return reports.approx_year_quantiles_by_region(clean_registry(spark, data_dir))


def median_year_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median year per region."""
    return reports.median_year_by_region(clean_registry(spark, data_dir))


def count_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean buildings per region text."""
    return reports.count_by(clean_registry(spark, data_dir), "region")


def count_by_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean buildings per locality name, NULL a group."""
    return reports.count_by(clean_registry(spark, data_dir), "locality_name")


def count_by_region_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean buildings per normalised region key."""
    return reports.count_by_region_normalized(clean_registry(spark, data_dir))


def region_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of each region with their normalised key."""
    return reports.region_name_variants(house_records(spark, data_dir))


def region_locality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean buildings per (region, locality)."""
    return reports.count_by(clean_registry(spark, data_dir), "region", "locality_name", name="building_count")


def region_decade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean buildings per (region, decade)."""
    return reports.decade_counts(clean_registry(spark, data_dir), by=["region"])


def buildings_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean buildings per decade of construction, in decade order."""
    return reports.decade_counts(clean_registry(spark, data_dir)).orderBy("decade")


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten regions with the most clean buildings."""
    counts = reports.count_by(clean_registry(spark, data_dir), "region")
    return reports.top_groups(counts, "region")


def top_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten locality names with the most clean buildings."""
    counts = reports.count_by(clean_registry(spark, data_dir), "locality_name")
    return reports.top_groups(counts, "locality_name")


def approx_top_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent locality names with estimated counts, from a sketch of fixed size."""
    return reports.approx_top_groups(clean_registry(spark, data_dir), "locality_name")


def top_localities_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten towns with the most buildings in each region."""
    counts = region_locality_counts(spark, data_dir)
    return reports.top_groups_per(counts, "region", "locality_name", "building_count")


def approx_locality_count_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct towns per region."""
    return reports.approx_locality_count_by_region(clean_registry(spark, data_dir))


def population_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents per region and reporting buildings."""
    return reports.population_by_region(clean_registry(spark, data_dir))


def coordinate_bounds_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box of each region's coordinates."""
    return reports.coordinate_bounds(clean_registry(spark, data_dir))


def year_fallback_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, buildings whose year falls back to 1900."""
    return reports.year_fallback_by_region(clean_registry(spark, data_dir))


def region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per region."""
    return reports.region_report(clean_registry(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A few clean rows as a format check."""
    return clean_registry(spark, data_dir).limit(5)


# ---------------------------------------------------------------- area extremes


def region_min_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest area per region."""
    return reports.area_bounds(clean_registry(spark, data_dir)).select("region", "min_square")


def region_max_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest area per region."""
    return reports.area_bounds(clean_registry(spark, data_dir)).select("region", "max_square")


def region_smallest_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings at their region's smallest area, all ties kept, smallest areas first."""
    return reports.rows_at_extreme(clean_registry(spark, data_dir), "min").orderBy("min_square", "region", "full_address")


def region_largest_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings at their region's largest area, all ties kept, ascending by area."""
    return reports.rows_at_extreme(clean_registry(spark, data_dir), "max").orderBy("max_square", "region", "full_address")


def region_area_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every smallest paired with every largest building of each region."""
    return reports.extremes_all_pairs(*reports.rows_at_extremes(clean_registry(spark, data_dir)))


def region_area_extremes_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: smallest and largest area, their tie counts and the pairs the full report holds."""
    return reports.extremes_tie_counts(*reports.rows_at_extremes(clean_registry(spark, data_dir)))


def region_area_extremes_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One smallest and one largest building per region, ties by address."""
    return reports.extremes_first(clean_registry(spark, data_dir))


def area_rank_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every clean building's area within its region."""
    ranked = reports.rank_within(clean_registry(spark, data_dir))
    return ranked.select("house_id", "region", "full_address", "square", F.col("area_rank").cast("bigint"))


# ---------------------------------------------------------------- duplicates


def distinct_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw registry without exact repeats."""
    return duplicates.distinct_rows(house_records(spark, data_dir))


def repeated_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows present more than once, with copy counts."""
    return duplicates.repeated_rows(house_records(spark, data_dir))


def duplicate_house_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids used by several raw rows."""
    return duplicates.duplicate_ids(house_records(spark, data_dir))


def same_building_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids linked through shared full addresses, transitively."""
    return duplicates.same_building_groups(house_records(spark, data_dir))


def similar_addresses(spark: SparkSession, data_dir: str, max_edits: int = 2) -> DataFrame:
    """Pairs of registry addresses that differ only by typing errors."""
    return similar.similar_addresses(house_records(spark, data_dir), max_edits)


def column_rules(spark: SparkSession, data_dir: str, max_share: float = 0.1, breakers: str | None = None) -> DataFrame:
    """Columns that determine another column; the records that break each rule are stored as a table at ``breakers``."""
    records = rules.distinct_records(house_records(spark, data_dir))
    found = rules.find_rules(records, max_share)
    tables.replace_table(rules.rule_breakers(records, found), breakers or tables.work_path(spark, "column_rules"), order_by=None)
    return rules.rule_table(records, found)


def building_master(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One consolidated record per address of the current registry, stored as a table that every run replaces."""
    registry = changes.upsert_registry(house_records(spark, data_dir), house_deliveries(spark, data_dir))
    root = target or tables.work_path(spark, "building_master")
    tables.replace_table(recovery.building_master(registry), root, order_by="address_key")
    return tables.read_table(spark, root)


def rejected_row_recovery(spark: SparkSession, data_dir: str, stored: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Rows dropped for a missing region or full address that their other fields tell.

    The stored table is replaced by the published rows with the recovered ones among them, so another run adds
    nothing. The rows that stay rejected go to the quarantine table with the names of their missing fields.
    """
    root = tables.work_path(spark, "rejected_row_recovery")
    raw = house_records(spark, data_dir)
    filled, rejected = recovery.fill_missing_field(raw)
    tables.replace_table(rejected, quarantine or f"{root}/quarantine", order_by=None)
    recovered = recovery.recovered_rows(filled).checkpoint()
    everything = cleaning.clean(raw).unionByName(recovered.drop("filled_field"))
    tables.replace_table(cleaning.publish(everything), stored or f"{root}/stored")
    return recovered


# ---------------------------------------------------------------- stored table


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the published rows as the stored table (twice, as a rerun would) and read it back."""
    root = tables.work_path(spark, "table_replace")
    published = published_registry(spark, data_dir)
    tables.replace_table(published, root)
    tables.replace_table(published, root)
    return tables.read_table(spark, root)


def table_query(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """All rows of the stored table, read from storage."""
    return stored_registry(spark, data_dir, stored)


def stored_row_count(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """Rows in the stored table after the load."""
    return reports.row_count(stored_registry(spark, data_dir, stored), "stored_rows")


def stored_sample(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """Five stored rows with id, year and region."""
    return refresh.stored_queries(stored_registry(spark, data_dir, stored))["stored_sample"]


def houses_over_60(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """Stored buildings with area strictly above 60 m²."""
    return stored_registry(spark, data_dir, stored).filter(F.col("square") > 60)


def top_houses_over_60(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """The 25 smallest stored buildings above 60 m²."""
    return refresh.stored_queries(stored_registry(spark, data_dir, stored))["top_houses_over_60"]


def largest_houses_over_60(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """The 25 largest stored buildings above 60 m²."""
    over = stored_registry(spark, data_dir, stored).filter(F.col("square") > 60)
    order = [F.col("square").desc(), F.col("house_id").asc(), F.col("description").asc()]
    return reports.top_rows(over, "square", order, 25).select("rank", "house_id", "square", "description")


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, cleaned, published and stored; fails when stored differs from published."""
    raw = house_records(spark, data_dir)
    raw_rows, clean_rows = refresh.stage_counts(raw)
    root = tables.work_path(spark, "load_reconciliation")
    load = tables.replace_table(cleaning.publish(cleaning.clean(raw)), root)
    stored_rows = tables.stored_row_count(spark, root)
    matches = stored_rows == load["rows"]
    if not matches:
        raise refresh.LoadMismatch(f"stored {stored_rows} rows but published {load['rows']}")
    rows = [("read", raw_rows, matches), ("clean", clean_rows, matches), ("published", load["rows"], matches), ("stored", stored_rows, matches)]
    return spark.createDataFrame(rows, "stage string, row_count bigint, matches boolean")


def jdbc_bulk_load(spark: SparkSession, data_dir: str, url: str | None = None, table: str = "REGISTRY") -> DataFrame:
    """Load the published rows into a database table and read them back.

    Without ``url`` an in-memory Derby database private to this Spark
    process is used (Derby ships with Spark); production runs pass the URL
    of a database reachable by every executor.
    """
    url = url or f"jdbc:derby:memory:registry_{uuid.uuid4().hex[:10]};create=true"
    seen = Observation("jdbc_bulk_load")
    published = published_registry(spark, data_dir).observe(seen, F.count(F.lit(1)).alias("rows"))
    tables.write_jdbc(published, url, table, column_types=JDBC_COLUMN_TYPES)
    loaded = tables.jdbc_row_count(spark, url, table)
    if loaded != seen.get["rows"]:
        raise refresh.LoadMismatch(f"database holds {loaded} rows, published {seen.get['rows']}")
    back = tables.read_jdbc_ranges(spark, url, table, "house_id")
    return back.select(*[F.col(f.name.upper()).cast(f.dataType).alias(f.name) for f in PUBLISHED_SCHEMA.fields])


# ---------------------------------------------------------------- CSV files


def file_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered CSV file: records, malformed ones, rows that cleaning and publishing keep, and column differences."""
    return csv_files.intake_report(source_files(spark, data_dir))


def file_registry_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every record of the delivered CSV files, whether the registry already holds a building at its address."""
    records = csv_files.parse_records(source_files(spark, data_dir), columns=["house_id", "full_address"])
    return matching.match_addresses(records, house_records(spark, data_dir))


def csv_scan_utf16(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows of every delivered CSV file as twelve text columns."""
    return csv_files.scan_registry_files(source_files(spark, data_dir))


def csv_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV records whose field count differs from their header's."""
    return csv_files.bad_records(source_files(spark, data_dir))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV rows with column types inferred from the data."""
    text = csv_files.scan_registry_files(source_files(spark, data_dir))
    return csv_files.apply_types(text, csv_files.infer_column_types(text))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the delivered CSV files; return the stored table."""
    target = tables.work_path(spark, "full_refresh")
    return refresh.run(spark, source_files(spark, data_dir), target)["stored"]


# ---------------------------------------------------------------- change feed


def delivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed without redelivered copies."""
    return changes.dedup_deliveries(house_deliveries(spark, data_dir))


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that arrived more than a day after their change."""
    return changes.late_deliveries(house_deliveries(spark, data_dir))


def delivery_lag_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery delay statistics per region of the changed house."""
    return changes.delivery_lag_by_region(house_deliveries(spark, data_dir))


def daily_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and changed houses per day and operation."""
    return changes.daily_change_counts(house_deliveries(spark, data_dir))


def rejected_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot be applied or published, with a reason, written to a quarantine table."""
    root = tables.work_path(spark, "rejected_deliveries")
    tables.replace_table(changes.rejected_deliveries(house_deliveries(spark, data_dir)), root, order_by=None)
    return tables.read_table(spark, root)


def house_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of every house version."""
    return changes.house_history(house_deliveries(spark, data_dir))


def registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry after merging the whole change feed into a stored registry."""
    from building_analytics.plans import registry_store

    root = tables.work_path(spark, "registry_upsert")
    store = registry_store.RegistryStore(spark, root, house_records(spark, data_dir))
    store.merge(house_deliveries(spark, data_dir))
    return store.read()


def registry_snapshot_compaction(spark: SparkSession, data_dir: str, portions: int = 3) -> DataFrame:
    """The registry's base table after the feed was merged in portions by delivery time, with a compaction after each."""
    from building_analytics.plans.registry_store import RegistryStore

    feed = house_deliveries(spark, data_dir)
    shares = [i / portions for i in range(1, portions)]
    cuts = feed.agg(F.percentile_approx("delivered_at", shares)).first()[0] or []
    portion = sum((F.coalesce(F.col("delivered_at") > F.lit(cut), F.lit(False)).cast("int") for cut in cuts), F.lit(0))
    store = RegistryStore(spark, tables.work_path(spark, "registry_snapshot_compaction"), house_records(spark, data_dir))
    for i in range(portions):
        store.merge(feed.filter(portion == i), batch_id=i)
        store.compact_base()
    return tables.read_table(spark, store.base_path)


def published_table_update(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """The published table after the change feed was applied to it.

    ``stored`` is the table's folder; without it, the registry is first published into a fresh one.
    """
    from building_analytics.plans.published_store import PublishedStore

    root = stored or tables.work_path(spark, "published_table_update")
    store = PublishedStore(spark, root, house_records(spark, data_dir))
    store.update(house_deliveries(spark, data_dir))
    return store.read()


def field_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields each change of the feed altered, with the old and the new text."""
    return changes.field_changes(house_records(spark, data_dir), house_deliveries(spark, data_dir))


def region_size_by_month(spark: SparkSession, data_dir: str, first: str = "2026-01", last: str = "2026-06") -> DataFrame:
    """Registered buildings per region at the end of each month."""
    months = [date.fromisoformat(f"{m}-01") for m in (first, last)]
    return changes.region_size_by_month(house_records(spark, data_dir), house_deliveries(spark, data_dir), *months)


def registry_as_of(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """The registry with only the changes delivered by ``as_of``."""
    return changes.registry_as_of(house_records(spark, data_dir), house_deliveries(spark, data_dir), as_of)


def snapshot_diff(
    spark: SparkSession, data_dir: str, t1: str = DIFF_FROM_DEFAULT, t2: str = DIFF_TO_DEFAULT
) -> DataFrame:
    """Houses added, removed or changed between two instants."""
    return changes.diff_between(house_records(spark, data_dir), house_deliveries(spark, data_dir), t1, t2)


# ---------------------------------------------------------------- published table reports


def published_decade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published buildings per decade (1970..2020)."""
    pub = published_registry(spark, data_dir)
    return reports.decade_counts(pub.withColumn("_year", F.col("maintenance_year").cast("int")), col="_year")


def published_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published buildings per region text."""
    return reports.count_by(published_registry(spark, data_dir), "region", name="building_count")


# ---------------------------------------------------------------- streaming


def _stored_files(spark: SparkSession, data_dir: str, table: str) -> dict[str, str]:
    """The folder, and the file name in it if the table is a single file, where a stream finds the table's rows."""
    path = f"{data_dir}/{table}.parquet"
    return {"folder": data_dir, "glob": f"{table}.parquet"} if tables.is_file(spark, path) else {"folder": path}


def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from building_analytics.streaming.feed import read_feed

    return read_feed(spark, **_stored_files(spark, data_dir, "house_deliveries"))


def streaming_delivery_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into the published change table; return the table."""
    from building_analytics.streaming.feed import ingest_deliveries

    root = tables.work_path(spark, "streaming_delivery_ingest")
    ingest_deliveries(_feed_stream(spark, data_dir), f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/table")


def _streaming_counts(spark: SparkSession, data_dir: str, by: str) -> DataFrame:
    from building_analytics.streaming.feed import running_counts

    root = tables.work_path(spark, f"streaming_{by}_counts")
    running_counts(_feed_stream(spark, data_dir), by, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return tables.read_table(spark, f"{root}/table")


def streaming_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of published changes per region, after the whole stream."""
    return _streaming_counts(spark, data_dir, "region")


def streaming_decade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of published changes per decade, after the whole stream."""
    return _streaming_counts(spark, data_dir, "decade")


def streaming_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the registry continuously; return the registry at the end."""
    from building_analytics.plans.registry_store import RegistryStore
    from building_analytics.streaming.feed import upsert_stream

    root = tables.work_path(spark, "streaming_upsert")
    store = RegistryStore(spark, f"{root}/registry", house_records(spark, data_dir))
    upsert_stream(_feed_stream(spark, data_dir), store, f"{root}/checkpoint").awaitTermination()
    return store.read()


def streaming_house_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the history of every house current from the stream of changes; return the history at the end."""
    from building_analytics.plans.history_store import HistoryStore
    from building_analytics.streaming.feed import upsert_stream

    root = tables.work_path(spark, "streaming_house_history")
    store = HistoryStore(spark, f"{root}/history")
    upsert_stream(_feed_stream(spark, data_dir), store, f"{root}/checkpoint").awaitTermination()
    return store.read()


def streaming_windowed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly change counts by change time, windows closed by a watermark."""
    from building_analytics.streaming.feed import windowed_changes

    root = tables.work_path(spark, "streaming_windowed_changes")
    windowed_changes(_feed_stream(spark, data_dir), f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/table")


def streaming_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered CSV files into the published table; return the table."""
    from building_analytics.streaming.files import ingest_files, read_file_records

    root = tables.work_path(spark, "streaming_file_ingest")
    files = read_file_records(spark, **_stored_files(spark, data_dir, "source_files"))
    ingest_files(files, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/table")


# ---------------------------------------------------------------- models and clusters


def year_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted construction year for every clean building, learned from valid years."""
    from building_analytics.operators.modeling import year_imputation

    return year_imputation(clean_registry(spark, data_dir))


def area_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust score of how implausible each clean building's area is for its town."""
    from building_analytics.operators.modeling import area_anomaly_scores as scores

    return scores(clean_registry(spark, data_dir))


def coordinate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid density clusters of building coordinates, with misplaced records flagged."""
    from building_analytics.operators.geo import coordinate_clusters as clusters

    return clusters(clean_registry(spark, data_dir))


def locality_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proposed town, with its distance, for every placed building that lacks one."""
    return nearest.towns_from_neighbours(clean_registry(spark, data_dir))


# ---------------------------------------------------------------- single cleaning and publishing steps


def drop_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that carry all four key fields (empty text counts as present)."""
    return cleaning.drop_missing(house_records(spark, data_dir))


def validate_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept row's raw year with its validated reading (1900 when unusable)."""
    kept = cleaning.drop_missing(house_records(spark, data_dir))
    return kept.select("house_id", "maintenance_year", parsing.valid_year("maintenance_year").alias("maintenance_year_int"))


def _reading(spark: SparkSession, data_dir: str, col: str, reader) -> DataFrame:
    kept = cleaning.drop_missing(house_records(spark, data_dir))
    return kept.select(F.col(col).alias(f"{col}_text"), reader(F.col(col)).alias(col))


def parse_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept row's area text with its reading as a double."""
    return _reading(spark, data_dir, "square", parsing.read_square)


def parse_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept row's residents text with its reading as an int."""
    return _reading(spark, data_dir, "population", parsing.read_population)


def cast_service_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept row's utility account text with its reading as a double."""
    return _reading(spark, data_dir, "communal_service_id", parsing.read_coordinate)


def cast_house_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept row's id text with its integer reading."""
    return _reading(spark, data_dir, "house_id", parsing.read_house_id)


def decade_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean row's validated year with its decade."""
    c = clean_registry(spark, data_dir)
    return c.select("house_id", "maintenance_year_int", parsing.decade("maintenance_year_int").alias("decade"))


def publish_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows as the twelve published columns, the validated year replacing the raw one."""
    return cleaning.select_published(clean_registry(spark, data_dir))


def publish_year_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected rows from the years 1970..2025."""
    projected = cleaning.select_published(clean_registry(spark, data_dir))
    return cleaning.keep_range(projected, "maintenance_year", 1970, 2025)


def fill_numeric_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-filtered rows with NULL and NaN numbers replaced by 0."""
    return cleaning.fill_numeric_defaults(publish_year_filter(spark, data_dir))


def fill_text_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-filtered rows with NULL numbers and texts replaced by 0 and empty text."""
    return cleaning.fill_text_defaults(fill_numeric_defaults(spark, data_dir))


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled rows cast to the stored types (the published table)."""
    return cleaning.conform_types(fill_text_defaults(spark, data_dir))


def area_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published rows with area strictly above 60 m²."""
    return cleaning.keep_above(published_registry(spark, data_dir), "square", 60)
