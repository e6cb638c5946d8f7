"""The daily full refresh of the published registry.

One entry point reads every registry CSV file, cleans and validates the rows,
reports the registry's statistics, replaces the stored table as a whole,
verifies the load and queries the stored table.

Design for large inputs:

* the parsed raw registry is written once to a staging folder under the
  shared checkpoint folder; every later step reads that Parquet copy, so the
  CSV files are decoded once and a lost executor recomputes from the staged
  files rather than from the CSV parse;
* raw and clean row counts come from a single aggregation, and the rows that
  cleaning drops are kept in a quarantine table beside the stored one;
* every report is an aggregation or a top-k; only small results (ten top
  groups, a few decades, one row of year statistics) are brought to the
  Spark driver for the log;
* the published rows are counted while they are written, and the stored
  count is read back from storage and must match, else the run fails.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from building_analytics.operators import reports
from building_analytics.operators.cleaning import clean, has_keys, publish, rejected_rows
from building_analytics.schema import REGISTRY_COLUMNS
from building_analytics.sources.csv_files import read_registry_file, read_registry_folder, scan_registry_files
from building_analytics.sources.tables import is_file, name_table, read_table, replace_table, work_path

log = logging.getLogger(__name__)


class LoadMismatch(RuntimeError):
    """The stored table does not hold the rows that were published."""


def stage_raw(raw: DataFrame, path: str) -> DataFrame:
    """Write the raw registry once to ``path`` and return the staged copy."""
    raw.select(*REGISTRY_COLUMNS).write.mode("errorifexists").parquet(path)
    return raw.sparkSession.read.parquet(path)


def stage_counts(raw: DataFrame) -> tuple[int, int]:
    """Raw and clean row counts in one scan."""
    row = raw.agg(F.count(F.lit(1)).alias("raw"), F.count_if(has_keys()).alias("clean")).first()
    return int(row["raw"]), int(row["clean"])


def registry_reports(clean_df: DataFrame) -> dict[str, DataFrame]:
    """The job's reports over the clean registry, as lazy DataFrames."""
    smallest, largest = reports.rows_at_extremes(clean_df)
    return {
        "avg_year": reports.avg_year(clean_df),
        "median_year": reports.median_year(clean_df),
        "year_statistics": reports.year_statistics(clean_df),
        "top_regions": reports.top_groups(reports.count_by(clean_df, "region"), "region"),
        "top_localities": reports.top_groups(reports.count_by(clean_df, "locality_name"), "locality_name"),
        "region_area_extremes": reports.extremes_all_pairs(smallest, largest),
        "region_area_extremes_rows": reports.extremes_pair_count(smallest, largest),
        "region_area_extremes_first": reports.extremes_first(clean_df),
        "buildings_by_decade": reports.decade_counts(clean_df).orderBy("decade"),
    }


def stored_queries(stored: DataFrame) -> dict[str, DataFrame]:
    """The checks run against the stored table after the load."""
    over = stored.filter(F.col("square") > 60)
    order = [F.col("square").asc(), F.col("house_id").asc(), F.col("description").asc()]
    return {
        "stored_sample": stored.select("house_id", "maintenance_year", "region").limit(5),
        "top_houses_over_60": reports.top_rows(over, "square", order, 25).select("rank", "house_id", "square", "description"),
    }


def quarantine_path(target: str) -> str:
    """Where the run keeps the rows that cleaning drops, beside the stored table."""
    return target.rstrip("/") + "_rejected"


def _log_small(name: str, df: DataFrame) -> None:
    rows = df.collect()
    log.info("%s: %s", name, [r.asDict() for r in rows])


def run(
    spark: SparkSession,
    source: DataFrame | str,
    target: str,
    staging: str | None = None,
    log_reports: bool = True,
    table_name: str | None = None,
) -> dict:
    """Run the daily refresh: CSV files in ``source``, stored table at ``target``.

    ``source`` is a folder of UTF-16 CSV files, a single file of any size, or a
    DataFrame of delivered files (``content`` bytes and ``encoding``). With
    ``table_name`` SQL can query the stored table by that name afterwards. Safe to rerun: each run writes
    a new version of the stored table and makes it current only when it is
    complete; a run that stopped earlier is detected and simply superseded.
    Returns the stage counts, the reports and the stored table.
    """
    if isinstance(source, str):
        raw = read_registry_file(spark, source) if is_file(spark, source) else read_registry_folder(spark, source)
    else:
        raw = scan_registry_files(source)
    staging = staging or work_path(spark, f"full_refresh_staging_{uuid.uuid4().hex[:6]}")
    raw = stage_raw(raw, staging)
    raw_rows, clean_rows = stage_counts(raw)
    log.info("registry rows read: %d; after dropping rows missing key fields: %d", raw_rows, clean_rows)

    quarantine = quarantine_path(target)
    replace_table(rejected_rows(raw), quarantine, order_by=None)
    clean_df = clean(raw)
    report = registry_reports(clean_df)
    if log_reports:
        stats = report["year_statistics"].first()
        log.info("mean construction year %s, median %s", stats["avg_year"], stats["median_year"])
        for name in ("top_regions", "top_localities", "region_area_extremes_first", "buildings_by_decade"):
            _log_small(name, report[name])

    published = publish(clean_df)
    load = replace_table(published, target)
    if load["previous_incomplete"]:
        log.warning("superseded incomplete loads: %s", load["previous_incomplete"])
    stored = read_table(spark, target)
    stored_rows = stored.count()
    if stored_rows != load["rows"]:
        raise LoadMismatch(f"stored {stored_rows} rows but published {load['rows']}")
    log.info("published and stored rows: %d", stored_rows)
    if table_name:
        name_table(spark, target, table_name)

    checks = stored_queries(stored)
    if log_reports:
        for name, df in checks.items():
            _log_small(name, df)
    return {
        "raw_rows": raw_rows,
        "clean_rows": clean_rows,
        "published_rows": load["rows"],
        "stored_rows": stored_rows,
        "version": load["version"],
        "previous_incomplete": load["previous_incomplete"],
        "reports": report,
        "checks": checks,
        "stored": stored,
        "rejected": read_table(spark, quarantine),
    }
