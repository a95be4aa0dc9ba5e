"""Reference SQL (DuckDB dialect) for the building-block jobs, at their default parameters."""

from __future__ import annotations

from sluice import schemas as S
from sluice.jobs import sql_layers as L

_D = "DATE '2025-04-15'"
_RAW_COLS = ", ".join(["source_feed", "load_day", "page_offset", "row_in_page", "fetched_at"] + S.RAW_FIELDS + ["location"])

RAW_DAY_SQL = f"SELECT {_RAW_COLS} FROM raw_requests WHERE load_day = {_D}"
RAW_DAY_RECORDS_SQL = f"SELECT {', '.join(S.RAW_FIELDS)}, location FROM raw_requests WHERE load_day = {_D}"
BRONZE_TABLE_SQL = "SELECT * FROM bronze_requests"
BRONZE_DAY_TWICE_SQL = (f"SELECT * FROM bronze_requests WHERE CAST(created_date AS DATE) = {_D} UNION ALL "
                        f"SELECT * FROM bronze_requests WHERE CAST(created_date AS DATE) = {_D}")
SILVER_TABLE_SQL = "SELECT * FROM silver_requests"
PROJECTED_TEXT_SQL = "SELECT " + ", ".join(f"{L._raw_source(src)} AS {c}" for c, src, _, _ in S.BRONZE_SPEC) + \
    " FROM raw_requests"
_LOC = {c: e for c, e, _ in L._RAW_TYPED}
LOCATION_PATHS_SQL = (
    "SELECT source_feed, load_day, page_offset, row_in_page, "
    + ", ".join(f"CASE WHEN {ok} THEN {_LOC[c]} END AS {c}" for c, _, ok in L._RAW_TYPED
                if c in ("latitude", "longitude", "address", "addr_city", "addr_state", "addr_zip"))
    + " FROM raw_requests")
RENAMED_BRONZE_SQL = "SELECT " + ", ".join(f"{b} AS {s}" for b, s in S.SILVER_RENAMES.items()) + " FROM bronze_requests"
SENTINEL_SQL = "SELECT " + ", ".join(
    (f"CASE WHEN facility_type = 'N/A' THEN NULL ELSE facility_type END AS {s}" if b == "facility_type" else f"{b} AS {s}")
    for b, s in S.SILVER_RENAMES.items()) + " FROM bronze_requests"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
_READ = f"CASE WHEN regexp_full_match(created_date, '{_TIME}') THEN TRY_CAST(created_date AS TIMESTAMP) END"
SOURCE_DAY_SQL = (f"SELECT * FROM raw_requests WHERE {_READ} > TIMESTAMP '2025-04-15 00:00:00' "
                  f"AND {_READ} <= TIMESTAMP '2025-04-15 23:59:59.999'")
SILVER_DAY_RANGE_SQL = ("SELECT * FROM bronze_requests WHERE created_date >= TIMESTAMP '2025-04-15 00:00:00' "
                        "AND created_date <= TIMESTAMP '2025-04-15 23:59:59'")
WHOLE_DAY_SQL = ("SELECT * FROM silver_requests WHERE dt_created >= TIMESTAMP '2025-04-15' "
                 "AND dt_created < TIMESTAMP '2025-04-16'")
_DIMS = ", ".join(S.GOLD_DIMS)
AVG_HOURS_SQL = (f"SELECT CAST(dt_created AS DATE) AS dt_reference, {_DIMS}, "
                 "avg(date_diff('microsecond', dt_created, dt_closed) / 3600000000.0) AS vl_hours_difference_create_close_mean "
                 "FROM silver_requests WHERE dt_created IS NOT NULL GROUP BY ALL")
DISTINCT_IDS_SQL = (f"SELECT CAST(dt_created AS DATE) AS dt_reference, {_DIMS}, "
                    "count(DISTINCT id_service_request) AS qt_service_requests "
                    "FROM silver_requests WHERE dt_created IS NOT NULL GROUP BY ALL")
LATEST_ALL_DAYS_SQL = (f"SELECT {', '.join(S.BRONZE_COLUMNS)} FROM (SELECT *, row_number() OVER "
                       f"(PARTITION BY unique_key ORDER BY {L._LATEST_FIRST}) AS rn FROM bronze_requests) WHERE rn = 1")
ELAPSED_SQL = ("SELECT id_service_request, CAST(dt_created AS DATE) AS dt_reference, "
               "date_diff('microsecond', dt_created, dt_closed) / 3600000000.0 AS hours FROM silver_requests")
UNIQUE_SQL = ("SELECT id_service_request, count(*) AS n_rows FROM silver_requests WHERE id_service_request IS NOT NULL "
              "GROUP BY ALL HAVING count(*) > 1")
NOT_NULL_SQL = "SELECT id_service_request, 1 AS n_rows FROM silver_requests WHERE id_service_request IS NULL"
