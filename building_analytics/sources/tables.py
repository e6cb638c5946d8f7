"""Stored registry tables: atomic whole-table replacement, reads and JDBC loads.

A stored table is a folder of versions. Each load writes its rows into a new
version folder and, only after that write has committed, a small commit
marker naming the version and its row count. Readers take the newest
committed version, so a load that stops midway (even during the write) is
never visible: the previous complete version stays current, and the next run
simply writes a new version. Start markers without a matching commit reveal
such incomplete loads.

Layout under the table root::

    versions/<version>/part-*.parquet   rows of one load, sorted by the key
    started/<version>.json              marker written before the rows
    committed/<version>.json            marker written after the rows

Version names start with their UTC time, so they sort in commit order, and
end with their kind: ``full`` holds the whole table, ``delta`` holds changes
to layer on the latest full version (``read_layers``).

Rows are written and read with the DataFrame API; the small markers are
written through the Hadoop file system of the root (a hidden file renamed
into place), so the root may be any Hadoop path shared by the cluster.
"""

from __future__ import annotations

import datetime as _dt
import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The folder also becomes the SparkContext's checkpoint directory if none is
    set yet, so ``DataFrame.checkpoint`` writes there. Without the setting, a new
    folder under Hadoop's temporary directory on the default file system is
    used. If that file system is a machine's own disk and the executors run
    elsewhere, the setting is required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured and not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    base = configured or sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    conf = sc._jsc.hadoopConfiguration()
    files = sc._jvm.org.apache.hadoop.fs.FileSystem.get(conf)
    if files.getScheme() == "file" and not sc._jsc.sc().isLocal():
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = sc._jvm.org.apache.hadoop.fs.Path(conf.get("hadoop.tmp.dir"), f"building-analytics-{uuid.uuid4().hex[:12]}")
    sc.setCheckpointDir(files.makeQualified(folder).toString())
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/building_analytics/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


@contextmanager
def open_file(spark: SparkSession, path: str) -> Iterator:
    """The file at ``path`` as a Java input stream, closed afterwards."""
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        yield stream
    finally:
        stream.close()


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def _new_version(kind: str = "full") -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}-{kind}"


def version_kind(version: str) -> str:
    """``full`` for a version holding the whole table, ``delta`` for one holding changes only."""
    return version.rsplit("-", 1)[-1]


def _write_marker(spark: SparkSession, folder: str, version: str, rows: int | None, **details) -> None:
    """Write a small JSON marker file atomically: write a hidden file, then rename it."""
    written = _dt.datetime.now(_dt.timezone.utc).isoformat()
    body = json.dumps({"version": version, "rows": rows, "written_at": written, **details})
    fs, final = _fs(spark, f"{folder}/{version}.json")
    _, hidden = _fs(spark, f"{folder}/.{version}.json.{uuid.uuid4().hex[:8]}")
    out = fs.create(hidden, False)
    out.write(bytearray(body.encode("utf-8")))
    out.close()
    if not fs.rename(hidden, final):
        raise OSError(f"could not commit marker {folder}/{version}.json")


def _marker_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(hpath)]
    return sorted(n[: -len(".json")] for n in names if n.endswith(".json") and not n.startswith("."))


def _marker(spark: SparkSession, folder: str, version: str) -> dict:
    with open_file(spark, f"{folder}/{version}.json") as stream:
        return json.loads(bytes(stream.readAllBytes()))


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed versions of a stored table, oldest first."""
    return _marker_names(spark, f"{root}/committed")


def incomplete_loads(spark: SparkSession, root: str) -> list[str]:
    """Versions whose load started but never committed (stopped or failed runs)."""
    done = set(committed_versions(spark, root))
    return [v for v in _marker_names(spark, f"{root}/started") if v not in done]


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version, or None for a new table."""
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def start_version(spark: SparkSession, root: str, kind: str = "full") -> tuple[str, str]:
    """Name and folder of a new version, recorded as started. Its rows go there before ``commit_version``."""
    version = _new_version(kind)
    _write_marker(spark, f"{root}/started", version, None)
    return version, f"{root}/versions/{version}"


def commit_version(spark: SparkSession, root: str, version: str, rows: int, **details) -> None:
    """Make a started version visible to readers, with its row count and any further ``details``."""
    _write_marker(spark, f"{root}/committed", version, rows, **details)
    log.info("stored table %s: version %s with %d rows", root, version, rows)


def version_details(spark: SparkSession, root: str, version: str) -> dict:
    """What was recorded when ``version`` was committed."""
    return _marker(spark, f"{root}/committed", version)


def committed_rows(spark: SparkSession, root: str, version: str | None = None) -> int | None:
    """Row count recorded when ``version`` (default: the current one) was committed."""
    version = version or current_version(spark, root)
    return None if version is None else version_details(spark, root, version)["rows"]


def replace_table(
    df: DataFrame,
    root: str,
    order_by: str | None = "house_id",
    tiebreak: list[str] | None = None,
    kind: str = "full",
    covers: list[str] | None = None,
) -> dict:
    """Replace the stored table at ``root`` with ``df`` as a whole, rows ordered by ``order_by``.

    The rows are globally sorted (range partitioning, then a sort inside each
    partition) and written to a new version folder; ``order_by=None`` writes
    them in their current partitioning, without the sort. The sort key is extended
    by a hash of the whole row so that a key shared by a large share of the
    rows (such as id 0 for missing ids) is split over several range
    partitions instead of one task. Published rows are counted while they
    are written (``observe``), with no second pass. The new version becomes
    current only when its commit marker is written.

    With ``kind="delta"`` the version holds changes to be layered on the
    latest full version (see ``read_layers``) instead of the whole table.
    ``covers`` lists the earlier versions that a full version replaces, by default all committed so far.

    Returns ``{"version", "path", "rows", "previous_incomplete"}``.
    """
    spark = df.sparkSession
    covers = committed_versions(spark, root) if covers is None else covers
    previous_incomplete = incomplete_loads(spark, root)
    if previous_incomplete:
        log.warning("stored table %s has incomplete loads %s; replacing it as a whole", root, previous_incomplete)
    version, path = start_version(spark, root, kind)
    if order_by is None:
        ordered = df
    else:
        cols = tiebreak or df.columns
        ordered = df.withColumn("_tiebreak", F.xxhash64(*cols)).orderBy(order_by, "_tiebreak").drop("_tiebreak")
    observation = Observation(f"load_{uuid.uuid4().hex[:8]}")
    observed = ordered.observe(observation, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("errorifexists").parquet(path)
    rows = observation.get["rows"]
    commit_version(spark, root, version, rows, covers=covers if kind == "full" else [])
    return {"version": version, "path": path, "rows": rows, "previous_incomplete": previous_incomplete}


def _version_path(spark: SparkSession, root: str, version: str | None) -> str:
    version = version or current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version of stored table {root}")
    return f"{root}/versions/{version}"


def read_table(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """The rows of one committed version of the stored table at ``root``, by default the current one."""
    return spark.read.parquet(_version_path(spark, root, version))


def name_table(spark: SparkSession, root: str, name: str) -> None:
    """Make the current version of the stored table at ``root`` known to SQL as ``name``.

    The name is a view in the session's catalog and stays on this version until it is named again.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{_version_path(spark, root, None)}`")


def covered_versions(spark: SparkSession, root: str, version: str) -> set[str]:
    """The earlier versions that ``version`` was recorded to contain."""
    return set(version_details(spark, root, version)["covers"])


def remove_version(spark: SparkSession, root: str, version: str) -> None:
    """Remove one version: first its markers, so that no reader finds it any more, then its rows."""
    for path in (f"committed/{version}.json", f"started/{version}.json", f"versions/{version}"):
        fs, hpath = _fs(spark, f"{root}/{path}")
        fs.delete(hpath, True)


def layers(spark: SparkSession, root: str) -> list[str]:
    """The newest full version and every committed delta that it does not cover, oldest first."""
    versions = committed_versions(spark, root)
    fulls = [v for v in versions if version_kind(v) == "full"]
    if not fulls:
        return versions
    covered = covered_versions(spark, root, fulls[-1])
    return [v for v in versions if v == fulls[-1] or version_kind(v) == "delta" and v not in covered]


def read_layers(spark: SparkSession, root: str) -> DataFrame | None:
    """Rows of the newest full version and of every delta it does not cover; None if none."""
    names = layers(spark, root)
    if not names:
        return None
    return spark.read.parquet(*[f"{root}/versions/{v}" for v in names])


def stored_row_count(spark: SparkSession, root: str) -> int:
    """Rows in the current version, counted from storage (Parquet footers)."""
    return read_table(spark, root).count()


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    column_types: str | None = None,
    batchsize: int = 10000,
    num_partitions: int | None = None,
    properties: dict | None = None,
) -> None:
    """Create or replace a database table from ``df`` and insert its rows in batches.

    Columns that are non-nullable in ``df`` become NOT NULL in the new table;
    ``column_types`` overrides the database types (``"house_id INTEGER, ..."``).
    Every task inserts its own partition over its own connection;
    ``num_partitions`` caps the number of concurrent connections.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batchsize)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("overwrite").save()


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table; with a partition column, in parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column and bounds and num_partitions:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", bounds[0])
            .option("upperBound", bounds[1])
            .option("numPartitions", num_partitions)
        )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None, connections: int | None = None) -> DataFrame:
    """Read a database table over several connections, each taking a range of the integer ``column``."""
    name = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(column)
    ends = read_jdbc(spark, url, f"(SELECT MIN({name}) AS low, MAX({name}) AS high FROM {table}) ends", properties).first()
    if ends[0] is None or ends[0] == ends[1]:
        return read_jdbc(spark, url, table, properties)
    connections = connections or spark.sparkContext.defaultParallelism
    return read_jdbc(spark, url, table, properties, column, (int(ends[0]), int(ends[1])), connections)


def jdbc_row_count(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> int:
    """Row count computed by the database itself."""
    q = f"(SELECT COUNT(*) AS n FROM {table}) counted"
    return int(read_jdbc(spark, url, q, properties).first()[0])
