"""Expected-result SQL (DuckDB dialect) stating what the named jobs return.

Each constant is a self-contained query over the registry tables registered
as views under their own names (``house_records``, ``house_deliveries``).
They restate the registry rules in another engine's SQL and serve as an
independent check of the Spark jobs; they are not used by the jobs.
"""

from __future__ import annotations

# The clean registry: rows with all key fields, text fields parsed.
CLEAN_HOUSES_CTE = r"""
clean_houses AS (
  SELECT
    TRY_CAST(regexp_extract(regexp_replace(house_id, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS house_id,
    CASE WHEN regexp_full_match(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              OR regexp_replace(latitude, '^\s+|\s+$', '', 'g') = 'NaN'
         THEN TRY_CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              OR regexp_replace(longitude, '^\s+|\s+$', '', 'g') = 'NaN'
         THEN TRY_CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS longitude,
    maintenance_year,
    CASE WHEN regexp_full_match(maintenance_year, '[0-9]{4}\n?')
              AND CAST(substr(maintenance_year, 1, 4) AS INTEGER) BETWEEN 1800 AND 2025
         THEN CAST(substr(maintenance_year, 1, 4) AS INTEGER) ELSE 1900 END AS maintenance_year_int,
    CASE WHEN regexp_full_match(replace(square, ' ', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              OR replace(square, ' ', '') = 'NaN'
         THEN TRY_CAST(replace(square, ' ', '') AS DOUBLE) END AS square,
    TRY_CAST(regexp_extract(replace(population, ' ', ''), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS population,
    region, locality_name, address, full_address,
    CASE WHEN regexp_full_match(regexp_replace(communal_service_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              OR regexp_replace(communal_service_id, '^\s+|\s+$', '', 'g') = 'NaN'
         THEN TRY_CAST(regexp_replace(communal_service_id, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS communal_service_id,
    description
  FROM house_records
  WHERE maintenance_year IS NOT NULL AND square IS NOT NULL AND region IS NOT NULL AND full_address IS NOT NULL
)"""

# The published table built from the clean registry.
PUBLISHED_HOUSES_CTE = r"""
published_houses AS (
  SELECT
    coalesce(house_id, 0) AS house_id,
    CASE WHEN latitude IS NULL OR isnan(latitude) THEN 0.0 ELSE latitude END AS latitude,
    CASE WHEN longitude IS NULL OR isnan(longitude) THEN 0.0 ELSE longitude END AS longitude,
    CAST(maintenance_year_int AS VARCHAR) AS maintenance_year,
    CASE WHEN square IS NULL OR isnan(square) THEN 0.0 ELSE square END AS square,
    coalesce(population, 0) AS population,
    coalesce(region, '') AS region,
    coalesce(locality_name, '') AS locality_name,
    coalesce(address, '') AS address,
    coalesce(full_address, '') AS full_address,
    CASE WHEN communal_service_id IS NULL OR isnan(communal_service_id) THEN 0.0 ELSE communal_service_id END AS communal_service_id,
    coalesce(description, '') AS description
  FROM clean_houses
  WHERE maintenance_year_int BETWEEN 1970 AND 2025
)"""


def with_clean(body: str) -> str:
    """``body`` preceded by the clean registry as a common table expression."""
    return "WITH " + CLEAN_HOUSES_CTE + "\n" + body


def with_published(body: str) -> str:
    """``body`` preceded by the clean and published registry."""
    return "WITH " + CLEAN_HOUSES_CTE + ",\n" + PUBLISHED_HOUSES_CTE + "\n" + body


# Lower median from cumulative year counts, per region or overall.
_YEAR_COUNTS = """
year_counts AS (
  SELECT {by} maintenance_year_int AS y, count(*) AS n FROM clean_houses GROUP BY {by} maintenance_year_int
),
running AS (
  SELECT {by} y,
         sum(n) OVER (PARTITION BY {part} ORDER BY y ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(n) OVER (PARTITION BY {part}) AS total
  FROM year_counts
)"""

CLEAN_HOUSES_SQL = with_clean("SELECT * FROM clean_houses")
PUBLISHED_HOUSES_SQL = with_published("SELECT * FROM published_houses")
RAW_ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS raw_rows FROM house_records"
CLEAN_ROW_COUNT_SQL = with_clean("SELECT CAST(count(*) AS BIGINT) AS clean_rows FROM clean_houses")
AVG_YEAR_SQL = with_clean("SELECT avg(maintenance_year_int) AS avg_year FROM clean_houses")
MEDIAN_YEAR_SQL = with_clean(
    ", " + _YEAR_COUNTS.format(by="", part="1") + "\nSELECT CAST(min(CASE WHEN cum * 2 >= total THEN y END) AS INTEGER) AS median_year FROM running"
)
MEDIAN_YEAR_BY_REGION_SQL = with_clean(
    ", " + _YEAR_COUNTS.format(by="region,", part="region")
    + "\nSELECT region, CAST(min(CASE WHEN cum * 2 >= total THEN y END) AS INTEGER) AS median_year FROM running GROUP BY region"
)
YEAR_QUANTILES_SQL = with_clean(
    ", " + _YEAR_COUNTS.format(by="", part="1")
    + """,
qs AS (SELECT k FROM range(1, 10) t(k))
SELECT CAST(k / 10.0 AS DOUBLE) AS quantile, CAST(min(y) AS INTEGER) AS year
FROM qs JOIN running ON running.cum * 10 >= running.total * qs.k
GROUP BY k"""
)
COUNT_BY_REGION_SQL = with_clean("SELECT region, CAST(count(*) AS BIGINT) AS count FROM clean_houses GROUP BY region")
COUNT_BY_LOCALITY_SQL = with_clean(
    "SELECT locality_name, CAST(count(*) AS BIGINT) AS count FROM clean_houses GROUP BY locality_name"
)
REGION_LOCALITY_COUNTS_SQL = with_clean(
    "SELECT region, locality_name, CAST(count(*) AS BIGINT) AS building_count FROM clean_houses GROUP BY region, locality_name"
)
BUILDINGS_BY_DECADE_SQL = with_clean(
    "SELECT CAST(floor(maintenance_year_int / 10) * 10 AS INTEGER) AS decade, CAST(count(*) AS BIGINT) AS building_count "
    "FROM clean_houses GROUP BY 1"
)
REGION_DECADE_COUNTS_SQL = with_clean(
    "SELECT region, CAST(floor(maintenance_year_int / 10) * 10 AS INTEGER) AS decade, CAST(count(*) AS BIGINT) AS building_count "
    "FROM clean_houses GROUP BY 1, 2"
)
TOP_REGIONS_SQL = with_clean(
    """, counts AS (SELECT region, CAST(count(*) AS BIGINT) AS count FROM clean_houses GROUP BY region)
SELECT CAST(row_number() OVER (ORDER BY count DESC, region ASC) AS INTEGER) AS rank, region, count
FROM counts ORDER BY count DESC, region ASC LIMIT 10"""
)
TOP_LOCALITIES_SQL = with_clean(
    """, counts AS (SELECT locality_name, CAST(count(*) AS BIGINT) AS count FROM clean_houses GROUP BY locality_name)
SELECT CAST(row_number() OVER (ORDER BY count DESC, locality_name ASC NULLS LAST) AS INTEGER) AS rank, locality_name, count
FROM counts ORDER BY count DESC, locality_name ASC NULLS LAST LIMIT 10"""
)
TOP_LOCALITIES_PER_REGION_SQL = with_clean(
    """, counts AS (SELECT region, locality_name, CAST(count(*) AS BIGINT) AS building_count FROM clean_houses GROUP BY 1, 2),
ranked AS (SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY building_count DESC, locality_name ASC NULLS LAST) AS INTEGER) AS rank,
                  locality_name, building_count FROM counts)
SELECT * FROM ranked WHERE rank <= 10"""
)
REGION_MIN_AREA_SQL = with_clean("SELECT region, min(square) AS min_square FROM clean_houses GROUP BY region")
REGION_MAX_AREA_SQL = with_clean("SELECT region, max(square) AS max_square FROM clean_houses GROUP BY region")
REGION_SMALLEST_BUILDINGS_SQL = with_clean(
    """, b AS (SELECT region, min(square) AS m FROM clean_houses GROUP BY region)
SELECT c.region, c.full_address, b.m AS min_square FROM clean_houses c JOIN b ON c.region = b.region AND c.square = b.m"""
)
REGION_LARGEST_BUILDINGS_SQL = with_clean(
    """, b AS (SELECT region, max(square) AS m FROM clean_houses GROUP BY region)
SELECT c.region, c.full_address, b.m AS max_square FROM clean_houses c JOIN b ON c.region = b.region AND c.square = b.m"""
)
REGION_AREA_EXTREMES_SQL = with_clean(
    """, lo AS (SELECT region, min(square) AS m FROM clean_houses GROUP BY region),
hi AS (SELECT region, max(square) AS m FROM clean_houses GROUP BY region),
s AS (SELECT c.region, c.full_address, lo.m FROM clean_houses c JOIN lo ON c.region = lo.region AND c.square = lo.m),
l AS (SELECT c.region, c.full_address, hi.m FROM clean_houses c JOIN hi ON c.region = hi.region AND c.square = hi.m)
SELECT s.region, s.m AS min_square, s.full_address AS min_square_address, l.m AS max_square, l.full_address AS max_square_address
FROM s JOIN l ON s.region = l.region"""
)
REGION_AREA_EXTREMES_FIRST_SQL = with_clean(
    """, b AS (SELECT region, min(square) AS lo, max(square) AS hi FROM clean_houses WHERE square IS NOT NULL GROUP BY region)
SELECT b.region, b.lo AS min_square,
       (SELECT min(full_address) FROM clean_houses c WHERE c.region = b.region AND c.square = b.lo) AS min_square_address,
       b.hi AS max_square,
       (SELECT min(full_address) FROM clean_houses c WHERE c.region = b.region AND c.square = b.hi) AS max_square_address
FROM b"""
)
AREA_RANK_IN_REGION_SQL = with_clean(
    """SELECT house_id, region, full_address, square, CAST(rank() OVER (PARTITION BY region ORDER BY square) AS BIGINT) AS area_rank
FROM clean_houses WHERE square IS NOT NULL"""
)
POPULATION_BY_REGION_SQL = with_clean(
    "SELECT region, CAST(coalesce(sum(population), 0) AS BIGINT) AS total_population, "
    "CAST(count(population) AS BIGINT) AS reporting_buildings FROM clean_houses GROUP BY region"
)
COORDINATE_BOUNDS_BY_REGION_SQL = with_clean(
    "SELECT region, min(latitude) AS min_latitude, max(latitude) AS max_latitude, "
    "min(longitude) AS min_longitude, max(longitude) AS max_longitude FROM clean_houses GROUP BY region"
)
YEAR_FALLBACK_BY_REGION_SQL = with_clean(
    """SELECT region, CAST(count(*) AS BIGINT) AS clean_rows,
       CAST(count(*) FILTER (WHERE NOT (regexp_full_match(maintenance_year, '[0-9]{4}\n?')
            AND TRY_CAST(substr(maintenance_year, 1, 4) AS INTEGER) BETWEEN 1800 AND 2025)) AS BIGINT) AS fallback_rows,
       count(*) FILTER (WHERE NOT (regexp_full_match(maintenance_year, '[0-9]{4}\n?')
            AND TRY_CAST(substr(maintenance_year, 1, 4) AS INTEGER) BETWEEN 1800 AND 2025)) / count(*) AS fallback_share
FROM clean_houses GROUP BY region"""
)
REGION_REPORT_SQL = with_clean(
    ", " + _YEAR_COUNTS.format(by="region,", part="region")
    + """,
med AS (SELECT region, CAST(min(CASE WHEN cum * 2 >= total THEN y END) AS INTEGER) AS median_year FROM running GROUP BY region)
SELECT c.region, CAST(count(*) AS BIGINT) AS building_count, avg(maintenance_year_int) AS avg_year, any_value(med.median_year) AS median_year,
       min(square) AS min_square, max(square) AS max_square, CAST(coalesce(sum(population), 0) AS BIGINT) AS total_population
FROM clean_houses c JOIN med ON c.region = med.region GROUP BY c.region"""
)
PUBLISHED_DECADE_COUNTS_SQL = with_published(
    "SELECT CAST(floor(CAST(maintenance_year AS INTEGER) / 10) * 10 AS INTEGER) AS decade, CAST(count(*) AS BIGINT) AS building_count "
    "FROM published_houses GROUP BY 1"
)
PUBLISHED_REGION_COUNTS_SQL = with_published(
    "SELECT region, CAST(count(*) AS BIGINT) AS building_count FROM published_houses GROUP BY region"
)
STORED_ROW_COUNT_SQL = with_published("SELECT CAST(count(*) AS BIGINT) AS stored_rows FROM published_houses")
HOUSES_OVER_60_SQL = with_published("SELECT * FROM published_houses WHERE square > 60")
TOP_HOUSES_OVER_60_SQL = with_published(
    """SELECT CAST(row_number() OVER (ORDER BY square ASC, house_id ASC, description ASC) AS INTEGER) AS rank, house_id, square, description
FROM published_houses WHERE square > 60 ORDER BY square ASC, house_id ASC, description ASC LIMIT 25"""
)
LARGEST_HOUSES_OVER_60_SQL = with_published(
    """SELECT CAST(row_number() OVER (ORDER BY square DESC, house_id ASC, description ASC) AS INTEGER) AS rank, house_id, square, description
FROM published_houses WHERE square > 60 ORDER BY square DESC, house_id ASC, description ASC LIMIT 25"""
)
REJECTED_ROWS_SQL = """SELECT *, concat_ws(',',
    CASE WHEN maintenance_year IS NULL THEN 'maintenance_year' END,
    CASE WHEN square IS NULL THEN 'square' END,
    CASE WHEN region IS NULL THEN 'region' END,
    CASE WHEN full_address IS NULL THEN 'full_address' END) AS missing_fields
FROM house_records
WHERE maintenance_year IS NULL OR square IS NULL OR region IS NULL OR full_address IS NULL"""
DISTINCT_RAW_ROWS_SQL = "SELECT DISTINCT * FROM house_records"
REPEATED_RAW_ROWS_SQL = """SELECT house_id, latitude, longitude, maintenance_year, square, population, region, locality_name,
       address, full_address, communal_service_id, description, CAST(count(*) AS BIGINT) AS copies
FROM house_records GROUP BY ALL HAVING count(*) >= 2"""
DUPLICATE_HOUSE_IDS_SQL = """WITH keyed AS (
  SELECT TRY_CAST(regexp_extract(regexp_replace(house_id, '^\\s+|\\s+$', '', 'g'), '^([+-]?[0-9]+)(\\.[0-9]*)?$', 1) AS INTEGER) AS id, *
  FROM house_records
), per_row AS (
  SELECT id, house_id, latitude, longitude, maintenance_year, square, population, region, locality_name, address,
         full_address, communal_service_id, description, count(*) AS n
  FROM keyed WHERE id IS NOT NULL GROUP BY ALL
)
SELECT id AS house_id, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows
FROM per_row GROUP BY id HAVING sum(n) >= 2"""
DELIVERY_DEDUP_SQL = "SELECT DISTINCT * FROM house_deliveries"
LATE_DELIVERIES_SQL = """SELECT DISTINCT delivery_id, house_id, op, changed_at, delivered_at,
       (epoch_us(delivered_at) - epoch_us(changed_at)) / 3600000000.0 AS delay_hours
FROM house_deliveries WHERE epoch_us(delivered_at) - epoch_us(changed_at) > 24 * 3600000000"""
DAILY_CHANGE_COUNTS_SQL = """WITH d AS (SELECT DISTINCT * FROM house_deliveries)
SELECT CAST(changed_at AS DATE) AS change_date, lower(op) AS op, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(DISTINCT TRY_CAST(regexp_extract(regexp_replace(house_id, '^\\s+|\\s+$', '', 'g'), '^([+-]?[0-9]+)(\\.[0-9]*)?$', 1) AS INTEGER)) AS BIGINT) AS houses
FROM d GROUP BY 1, 2"""


# Integer reading of a house id, as SQL.
_ID = r"TRY_CAST(regexp_extract(regexp_replace({c}, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)"

_VALID_YEAR = r"""(regexp_full_match({c}, '[0-9]{{4}}\n?') AND TRY_CAST(substr({c}, 1, 4) AS INTEGER) BETWEEN 1800 AND 2025)"""

_DECIMAL = r"""(regexp_full_match({c}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR {c} = 'NaN')"""

_INTEGER = r"""TRY_CAST(regexp_extract({c}, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)"""

_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"

# Distinct applicable messages of the change feed with their house and lower-cased operation.
_MESSAGES = (
    "msgs AS (SELECT *, " + _ID.format(c="house_id") + " AS house, lower(op) AS op_kind "
    "FROM (SELECT DISTINCT * FROM house_deliveries) d "
    "WHERE " + _ID.format(c="house_id") + " IS NOT NULL AND lower(op) IN ('upsert', 'delete'))"
)

_FIELDS = "latitude, longitude, maintenance_year, square, population, region, locality_name, address, full_address, communal_service_id, description"


def _upsert_sql(msg_filter: str = "TRUE") -> str:
    return (
        "WITH " + _MESSAGES + ",\n"
        "ranked AS (SELECT *, row_number() OVER (PARTITION BY house ORDER BY changed_at DESC, delivery_id DESC) AS rn "
        "FROM msgs WHERE " + msg_filter + "),\n"
        "win AS (SELECT * FROM ranked WHERE rn = 1)\n"
        "SELECT " + _ID.format(c="r.house_id") + " AS house_id, " + ", ".join(f"r.{c}" for c in _FIELDS.split(", "))
        + ", CAST(NULL AS TIMESTAMP) AS last_changed_at FROM house_records r "
        "WHERE " + _ID.format(c="r.house_id") + " IS NULL OR " + _ID.format(c="r.house_id") + " NOT IN (SELECT house FROM win)\n"
        "UNION ALL SELECT house AS house_id, " + _FIELDS + ", changed_at AS last_changed_at FROM win WHERE op_kind = 'upsert'"
    )


REGISTRY_UPSERT_SQL = _upsert_sql()
REGISTRY_AS_OF_SQL = _upsert_sql("delivered_at <= TIMESTAMP '2026-04-01 00:00:00'")

# Every upsert beside the state of its house before it, one row per field that differs.
FIELD_CHANGE_LOG_SQL = (
    "WITH " + _MESSAGES + ",\n"
    "states AS (SELECT house, changed_at, delivery_id, op_kind, " + _FIELDS + " FROM msgs UNION ALL "
    "SELECT " + _ID.format(c="house_id") + " AS house, NULL, NULL, 'upsert', " + ", ".join(f"min({c})" for c in _FIELDS.split(", "))
    + " FROM house_records GROUP BY 1),\n"
    "pairs AS (SELECT *, lag(op_kind) OVER w AS old_op, " + ", ".join(f"lag({c}) OVER w AS old_{c}" for c in _FIELDS.split(", "))
    + " FROM states WINDOW w AS (PARTITION BY house ORDER BY changed_at NULLS FIRST, delivery_id NULLS FIRST))\n"
    + "\nUNION ALL ".join(
        f"SELECT delivery_id, '{c}' AS field, house AS house_id, changed_at, old_{c} AS old_value, {c} AS new_value FROM pairs "
        f"WHERE op_kind = 'upsert' AND old_op = 'upsert' AND {c} IS DISTINCT FROM old_{c}"
        for c in _FIELDS.split(", ")
    )
)

REGION_SIZE_BY_MONTH_SQL = "\nUNION ALL ".join(
    f"SELECT DATE '2026-{m:02}-01' AS month, region, CAST(count(*) AS BIGINT) AS building_count FROM ("
    + _upsert_sql(f"changed_at < TIMESTAMP '2026-{m + 1:02}-01 00:00:00'")
    + ") r WHERE maintenance_year IS NOT NULL AND square IS NOT NULL AND region IS NOT NULL AND full_address IS NOT NULL GROUP BY region"
    for m in range(1, 7)
)

SNAPSHOT_DIFF_SQL = (
    "WITH s1 AS (" + _upsert_sql("delivered_at <= TIMESTAMP '2026-03-01 00:00:00'") + "),\n"
    "s2 AS (" + _upsert_sql("delivered_at <= TIMESTAMP '2026-06-01 00:00:00'") + "),\n"
    "c1 AS (SELECT house_id, " + _FIELDS + ", count(*) AS n FROM s1 WHERE house_id IS NOT NULL GROUP BY ALL),\n"
    "c2 AS (SELECT house_id, " + _FIELDS + ", count(*) AS n FROM s2 WHERE house_id IS NOT NULL GROUP BY ALL),\n"
    "d AS (SELECT coalesce(c1.house_id, c2.house_id) AS house_id, coalesce(c1.n, 0) AS n1, coalesce(c2.n, 0) AS n2 "
    "FROM c1 FULL JOIN c2 ON c1.house_id = c2.house_id AND "
    + " AND ".join(f"c1.{c} IS NOT DISTINCT FROM c2.{c}" for c in _FIELDS.split(", "))
    + "),\n"
    "h AS (SELECT house_id, sum(n1) AS r1, sum(n2) AS r2, count(*) FILTER (WHERE n1 <> n2) AS diff FROM d GROUP BY house_id)\n"
    "SELECT house_id, CASE WHEN r1 = 0 THEN 'added' WHEN r2 = 0 THEN 'removed' ELSE 'changed' END AS change FROM h WHERE diff > 0"
)

HOUSE_HISTORY_SQL = (
    "WITH " + _MESSAGES + "\n"
    "SELECT house AS house_id, delivery_id, op_kind AS op, changed_at AS valid_from, "
    "lead(changed_at) OVER (PARTITION BY house ORDER BY changed_at, delivery_id) AS valid_to, "
    "lead(delivery_id) OVER (PARTITION BY house ORDER BY changed_at, delivery_id) IS NULL AS is_current FROM msgs"
)

REJECTED_DELIVERIES_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM house_deliveries),\n"
    "r AS (SELECT delivery_id, house_id, op, changed_at, CASE "
    "WHEN " + _ID.format(c="house_id") + " IS NULL THEN 'house_id' "
    "WHEN lower(op) = 'upsert' AND (maintenance_year IS NULL OR square IS NULL OR region IS NULL OR full_address IS NULL) THEN 'missing' "
    "WHEN lower(op) = 'upsert' AND NOT (CASE WHEN " + _VALID_YEAR.format(c="maintenance_year")
    + " THEN CAST(substr(maintenance_year, 1, 4) AS INTEGER) ELSE 1900 END BETWEEN 1970 AND 2025) THEN 'year' END AS reason FROM d)\n"
    "SELECT * FROM r WHERE reason IS NOT NULL"
)

PARSE_FAILURES_SQL = (
    "WITH c AS (SELECT * FROM house_records WHERE maintenance_year IS NOT NULL AND square IS NOT NULL "
    "AND region IS NOT NULL AND full_address IS NOT NULL),\n"
    "f AS (\n"
    "  SELECT 'house_id' AS column_name, house_id AS raw_value FROM c WHERE house_id IS NOT NULL AND " + _ID.format(c="house_id") + " IS NULL\n"
    + "".join(
        f"  UNION ALL SELECT '{col}', {col} FROM c WHERE {col} IS NOT NULL AND NOT "
        + _DECIMAL.format(c=_TRIM.format(c=col))
        + "\n"
        for col in ("latitude", "longitude", "communal_service_id")
    )
    + "  UNION ALL SELECT 'square', square FROM c WHERE NOT coalesce(" + _DECIMAL.format(c="replace(square, ' ', '')") + ", FALSE)\n"
    "  UNION ALL SELECT 'population', population FROM c WHERE population IS NOT NULL AND "
    + _INTEGER.format(c="replace(population, ' ', '')") + " IS NULL\n"
    "  UNION ALL SELECT 'maintenance_year', maintenance_year FROM c WHERE NOT coalesce(" + _VALID_YEAR.format(c="maintenance_year") + ", FALSE)\n"
    ")\n"
    "SELECT column_name, raw_value, CAST(count(*) AS BIGINT) AS occurrences FROM f GROUP BY ALL"
)


def _quality_row(col: str, invalid: str) -> str:
    return (
        f"SELECT '{col}' AS column_name, CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS null_count, "
        f"CAST(count(*) FILTER (WHERE {col} IS NOT NULL AND {invalid}) AS BIGINT) AS invalid_count FROM house_records"
    )


INPUT_QUALITY_SQL = "\nUNION ALL ".join(
    [
        _quality_row("house_id", _ID.format(c="house_id") + " IS NULL"),
        _quality_row("latitude", "NOT " + _DECIMAL.format(c=_TRIM.format(c="latitude"))),
        _quality_row("longitude", "NOT " + _DECIMAL.format(c=_TRIM.format(c="longitude"))),
        _quality_row("maintenance_year", "NOT coalesce(" + _VALID_YEAR.format(c="maintenance_year") + ", FALSE)"),
        _quality_row("square", "NOT coalesce(" + _DECIMAL.format(c="replace(square, ' ', '')") + ", FALSE)"),
        _quality_row("population", _INTEGER.format(c="replace(population, ' ', '')") + " IS NULL"),
        _quality_row("region", "FALSE"),
        _quality_row("locality_name", "FALSE"),
        _quality_row("address", "FALSE"),
        _quality_row("full_address", "FALSE"),
        _quality_row("communal_service_id", "NOT " + _DECIMAL.format(c=_TRIM.format(c="communal_service_id"))),
        _quality_row("description", "FALSE"),
    ]
)

# Region key: NFC form, edges trimmed, inner white space runs made one space, lower-cased.
_REGION_KEY = r"lower(regexp_replace(regexp_replace(nfc_normalize(region), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))"

REGION_NAME_VARIANTS_SQL = (
    "WITH t AS (SELECT region, " + _REGION_KEY + " AS region_key, CAST(count(*) AS BIGINT) AS row_count "
    "FROM house_records WHERE region IS NOT NULL GROUP BY region)\n"
    "SELECT region, region_key, row_count, CAST(count(*) OVER (PARTITION BY region_key) AS BIGINT) AS spellings FROM t"
)
COUNT_BY_REGION_NORMALIZED_SQL = with_clean(
    "SELECT " + _REGION_KEY + " AS region_key, CAST(count(*) AS BIGINT) AS building_count FROM clean_houses GROUP BY 1"
)

# Published upsert messages of the change feed.
_FEED_AS_RECORDS = (
    "WITH house_records AS (SELECT delivery_id, changed_at, house_id, " + _FIELDS + " FROM (SELECT DISTINCT * FROM house_deliveries) d "
    "WHERE lower(op) = 'upsert'),\n"
)
_FEED_CLEAN = CLEAN_HOUSES_CTE.replace("  SELECT\n", "  SELECT delivery_id, changed_at,\n", 1)
_FEED_PUBLISHED = PUBLISHED_HOUSES_CTE.replace("  SELECT\n", "  SELECT delivery_id, changed_at,\n", 1)
STREAMING_DELIVERY_INGEST_SQL = _FEED_AS_RECORDS + _FEED_CLEAN + ",\n" + _FEED_PUBLISHED + "\nSELECT * FROM published_houses"
STREAMING_REGION_COUNTS_SQL = (
    _FEED_AS_RECORDS + _FEED_CLEAN + ",\n" + _FEED_PUBLISHED
    + "\nSELECT region, CAST(count(*) AS BIGINT) AS changes FROM published_houses GROUP BY region"
)
STREAMING_DECADE_COUNTS_SQL = (
    _FEED_AS_RECORDS + _FEED_CLEAN + ",\n" + _FEED_PUBLISHED
    + "\nSELECT CAST(floor(CAST(maintenance_year AS INTEGER) / 10) * 10 AS INTEGER) AS decade, CAST(count(*) AS BIGINT) AS changes "
    "FROM published_houses GROUP BY 1"
)

DROP_MISSING_KEYS_SQL = """SELECT * FROM house_records
WHERE maintenance_year IS NOT NULL AND square IS NOT NULL AND region IS NOT NULL AND full_address IS NOT NULL"""
VALIDATE_YEAR_SQL = with_clean(
    "SELECT r.house_id, r.maintenance_year, CASE WHEN " + _VALID_YEAR.format(c="r.maintenance_year")
    + " THEN CAST(substr(r.maintenance_year, 1, 4) AS INTEGER) ELSE 1900 END AS maintenance_year_int "
    "FROM house_records r WHERE r.maintenance_year IS NOT NULL AND r.square IS NOT NULL AND r.region IS NOT NULL AND r.full_address IS NOT NULL"
)
PUBLISH_YEAR_FILTER_SQL = with_clean(
    "SELECT house_id, latitude, longitude, maintenance_year_int AS maintenance_year, square, population, region, locality_name, "
    "address, full_address, communal_service_id, description FROM clean_houses WHERE maintenance_year_int BETWEEN 1970 AND 2025"
)
AREA_FILTER_SQL = HOUSES_OVER_60_SQL
CONFORM_TYPES_SQL = PUBLISHED_HOUSES_SQL


REGION_QUALITY_SQL = (
    "WITH c AS (SELECT * FROM house_records WHERE maintenance_year IS NOT NULL AND square IS NOT NULL "
    "AND region IS NOT NULL AND full_address IS NOT NULL),\n"
    "p AS (SELECT *, CASE WHEN " + _DECIMAL.format(c=_TRIM.format(c="latitude")) + " THEN TRY_CAST(" + _TRIM.format(c="latitude")
    + " AS DOUBLE) END AS lat, CASE WHEN " + _DECIMAL.format(c=_TRIM.format(c="longitude")) + " THEN TRY_CAST("
    + _TRIM.format(c="longitude") + " AS DOUBLE) END AS lon FROM c)\n"
    "SELECT region, CAST(count(*) AS BIGINT) AS buildings, "
    "CAST(count(*) FILTER (WHERE NOT coalesce(" + _VALID_YEAR.format(c="maintenance_year") + ", FALSE)) AS BIGINT) AS fallback_years, "
    "CAST(count(*) FILTER (WHERE NOT coalesce(" + _DECIMAL.format(c="replace(square, ' ', '')") + ", FALSE)) AS BIGINT) AS unreadable_areas, "
    "CAST(count(*) FILTER (WHERE population IS NULL) AS BIGINT) AS missing_residents, "
    "CAST(count(*) FILTER (WHERE population IS NOT NULL AND " + _INTEGER.format(c="replace(population, ' ', '')")
    + " IS NULL) AS BIGINT) AS unreadable_residents, "
    "CAST(count(*) FILTER (WHERE lat IS NULL OR lon IS NULL OR lat = 0 OR lon = 0) AS BIGINT) AS unusable_positions "
    "FROM p GROUP BY region"
)


# Named job -> the SQL that states its expected result.
QUERY_SQL = {
    "clean_houses": CLEAN_HOUSES_SQL,
    "published_houses": PUBLISHED_HOUSES_SQL,
    "raw_row_count": RAW_ROW_COUNT_SQL,
    "clean_row_count": CLEAN_ROW_COUNT_SQL,
    "avg_year": AVG_YEAR_SQL,
    "median_year": MEDIAN_YEAR_SQL,
    "median_year_by_region": MEDIAN_YEAR_BY_REGION_SQL,
    "year_quantiles": YEAR_QUANTILES_SQL,
    "count_by_region": COUNT_BY_REGION_SQL,
    "count_by_locality": COUNT_BY_LOCALITY_SQL,
    "region_locality_counts": REGION_LOCALITY_COUNTS_SQL,
    "buildings_by_decade": BUILDINGS_BY_DECADE_SQL,
    "region_decade_counts": REGION_DECADE_COUNTS_SQL,
    "top_regions": TOP_REGIONS_SQL,
    "top_localities": TOP_LOCALITIES_SQL,
    "top_localities_per_region": TOP_LOCALITIES_PER_REGION_SQL,
    "region_min_area": REGION_MIN_AREA_SQL,
    "region_max_area": REGION_MAX_AREA_SQL,
    "region_smallest_buildings": REGION_SMALLEST_BUILDINGS_SQL,
    "region_largest_buildings": REGION_LARGEST_BUILDINGS_SQL,
    "region_area_extremes": REGION_AREA_EXTREMES_SQL,
    "region_area_extremes_first": REGION_AREA_EXTREMES_FIRST_SQL,
    "area_rank_in_region": AREA_RANK_IN_REGION_SQL,
    "population_by_region": POPULATION_BY_REGION_SQL,
    "coordinate_bounds_by_region": COORDINATE_BOUNDS_BY_REGION_SQL,
    "year_fallback_by_region": YEAR_FALLBACK_BY_REGION_SQL,
    "region_report": REGION_REPORT_SQL,
    "published_decade_counts": PUBLISHED_DECADE_COUNTS_SQL,
    "published_region_counts": PUBLISHED_REGION_COUNTS_SQL,
    "stored_row_count": STORED_ROW_COUNT_SQL,
    "table_query": PUBLISHED_HOUSES_SQL,
    "table_replace": PUBLISHED_HOUSES_SQL,
    "jdbc_bulk_load": PUBLISHED_HOUSES_SQL,
    "houses_over_60": HOUSES_OVER_60_SQL,
    "top_houses_over_60": TOP_HOUSES_OVER_60_SQL,
    "largest_houses_over_60": LARGEST_HOUSES_OVER_60_SQL,
    "rejected_rows": REJECTED_ROWS_SQL,
    "distinct_raw_rows": DISTINCT_RAW_ROWS_SQL,
    "repeated_raw_rows": REPEATED_RAW_ROWS_SQL,
    "duplicate_house_ids": DUPLICATE_HOUSE_IDS_SQL,
    "delivery_dedup": DELIVERY_DEDUP_SQL,
    "late_deliveries": LATE_DELIVERIES_SQL,
    "daily_change_counts": DAILY_CHANGE_COUNTS_SQL,
    "registry_upsert": REGISTRY_UPSERT_SQL,
    "streaming_upsert": REGISTRY_UPSERT_SQL,
    "registry_snapshot_compaction": REGISTRY_UPSERT_SQL,
    "field_change_log": FIELD_CHANGE_LOG_SQL,
    "region_size_by_month": REGION_SIZE_BY_MONTH_SQL,
    "registry_as_of": REGISTRY_AS_OF_SQL,
    "snapshot_diff": SNAPSHOT_DIFF_SQL,
    "house_history": HOUSE_HISTORY_SQL,
    "rejected_deliveries": REJECTED_DELIVERIES_SQL,
    "parse_failures": PARSE_FAILURES_SQL,
    "input_quality": INPUT_QUALITY_SQL,
    "region_name_variants": REGION_NAME_VARIANTS_SQL,
    "count_by_region_normalized": COUNT_BY_REGION_NORMALIZED_SQL,
    "streaming_delivery_ingest": STREAMING_DELIVERY_INGEST_SQL,
    "streaming_region_counts": STREAMING_REGION_COUNTS_SQL,
    "streaming_decade_counts": STREAMING_DECADE_COUNTS_SQL,
    "drop_missing_keys": DROP_MISSING_KEYS_SQL,
    "validate_year": VALIDATE_YEAR_SQL,
    "publish_year_filter": PUBLISH_YEAR_FILTER_SQL,
    "area_filter": AREA_FILTER_SQL,
    "conform_types": CONFORM_TYPES_SQL,
    "region_quality": REGION_QUALITY_SQL,
}
