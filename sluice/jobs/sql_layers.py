"""Reference SQL (DuckDB dialect) stating what the layer jobs return at their default parameters,
over views named after the tables. Tests run these and compare them with the Spark jobs."""

from __future__ import annotations

from sluice import schemas as S

_P = "TIMESTAMPTZ '2025-06-25 00:00:00+00'"
_REST = [c for c in S.BRONZE_COLUMNS if c not in ("created_date", "resolution_action_updated_date", "closed_date")]
_LATEST_FIRST = ", ".join(
    f"{c} DESC NULLS LAST" for c in ["created_date", "resolution_action_updated_date", "closed_date"] + _REST
)


def _silver_select(src: str) -> str:
    cols = []
    for b, s in S.SILVER_RENAMES.items():
        if b == "facility_type":
            cols.append(f"CASE WHEN {src}.facility_type = 'N/A' THEN NULL ELSE {src}.facility_type END AS {s}")
        else:
            cols.append(f"{src}.{b} AS {s}")
    return ", ".join(cols) + f", {_P} AS dt_process"


SILVER_DAY_BATCH_SQL = f"""
WITH day_rows AS (
  SELECT * FROM bronze_requests
  WHERE created_date >= TIMESTAMP '2025-04-15 00:00:00' AND created_date <= TIMESTAMP '2025-04-15 23:59:59'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY {_LATEST_FIRST}) AS rn FROM day_rows
)
SELECT {_silver_select('ranked')} FROM ranked WHERE rn = 1
"""

SILVER_AFTER_UPSERT_SQL = f"""
WITH batch AS ({SILVER_DAY_BATCH_SQL})
SELECT s.* FROM silver_requests s
WHERE s.id_service_request IS NULL
   OR s.id_service_request NOT IN (SELECT id_service_request FROM batch WHERE id_service_request IS NOT NULL)
UNION ALL
SELECT * FROM batch
"""

SILVER_REBUILD_SQL = f"""
WITH kept AS (
  SELECT * FROM bronze_requests
  WHERE created_date IS NOT NULL
    AND created_date <= CAST(CAST(created_date AS DATE) AS TIMESTAMP) + INTERVAL 86399 SECOND
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY unique_key, CASE WHEN unique_key IS NULL THEN CAST(created_date AS DATE) END
    ORDER BY {_LATEST_FIRST}) AS rn
  FROM kept
)
SELECT {_silver_select('ranked')} FROM ranked WHERE rn = 1
"""

_GOLD_SELECT = """
  CAST(dt_created AS DATE) AS dt_reference, nm_agency, nm_complaint_type, nm_city, cd_borough,
  nm_open_data_channel_type, nm_status,
  avg(date_diff('microsecond', dt_created, dt_closed) / 3600000000.0) AS vl_hours_difference_create_close_mean,
  count(DISTINCT id_service_request) AS qt_service_requests
"""
_GOLD_GROUP = "GROUP BY ALL"

GOLD_DAY_SQL = f"""
SELECT {_GOLD_SELECT} FROM silver_requests
WHERE dt_created >= TIMESTAMP '2025-04-15' AND dt_created < TIMESTAMP '2025-04-16'
{_GOLD_GROUP}
"""

GOLD_ALL_DAYS_SQL = f"""
SELECT {_GOLD_SELECT} FROM silver_requests WHERE dt_created IS NOT NULL {_GOLD_GROUP}
"""

SILVER_KEY_CHECKS_SQL = """
SELECT 'unique' AS "check", id_service_request, count(*) AS n_rows
FROM silver_requests WHERE id_service_request IS NOT NULL
GROUP BY id_service_request HAVING count(*) > 1
UNION ALL
SELECT 'not_null', id_service_request, 1 FROM silver_requests WHERE id_service_request IS NULL
"""

_COMPARED = [c for c in S.SILVER_COLUMNS if c != "dt_process"]
_SAME = " AND ".join(f"b.{c} IS NOT DISTINCT FROM s.{c}" for c in _COMPARED)
_CLASSIFIED = f"""
WITH batch AS ({SILVER_DAY_BATCH_SQL}),
c AS (
  SELECT b.*, s.id_service_request AS old_id, s.nm_status AS old_status, s.dt_closed AS old_closed,
         s.dt_created AS old_created,
         CASE WHEN b.id_service_request IS NULL OR s.id_service_request IS NULL THEN 'insert'
              WHEN {_SAME} THEN 'unchanged' ELSE 'update' END AS kind
  FROM batch b LEFT JOIN silver_requests s ON s.id_service_request = b.id_service_request
)
"""

SILVER_MERGE_AUDIT_SQL = _CLASSIFIED + """
SELECT kind, count(*) AS n_rows,
       count(*) FILTER (WHERE kind = 'update' AND CAST(dt_created AS DATE) <> CAST(old_created AS DATE)) AS n_moved
FROM c GROUP BY kind
"""

SILVER_CHANGE_LOG_SQL = _CLASSIFIED + """
SELECT id_service_request, kind AS change, old_status, nm_status AS new_status, old_closed, dt_closed AS new_closed,
       old_created, dt_created AS new_created
FROM c WHERE kind <> 'unchanged'
"""

_G = """
  CAST(dt_created AS DATE) AS dt_reference, nm_agency, nm_complaint_type, nm_city, cd_borough,
  nm_open_data_channel_type, nm_status,
  avg(date_diff('microsecond', dt_created, dt_closed) / 3600000000.0) AS m, count(DISTINCT id_service_request) AS n
"""
GOLD_DIFF_AFTER_REFRESH_SQL = f"""
WITH s1 AS ({SILVER_AFTER_UPSERT_SQL}),
g0 AS (SELECT {_G} FROM silver_requests WHERE dt_created IS NOT NULL GROUP BY ALL),
g1 AS (SELECT {_G} FROM s1 WHERE dt_created IS NOT NULL GROUP BY ALL),
j AS (
  SELECT coalesce(g0.dt_reference, g1.dt_reference) AS dt_reference, coalesce(g0.nm_agency, g1.nm_agency) AS nm_agency,
    coalesce(g0.nm_complaint_type, g1.nm_complaint_type) AS nm_complaint_type, coalesce(g0.nm_city, g1.nm_city) AS nm_city,
    coalesce(g0.cd_borough, g1.cd_borough) AS cd_borough,
    coalesce(g0.nm_open_data_channel_type, g1.nm_open_data_channel_type) AS nm_open_data_channel_type,
    coalesce(g0.nm_status, g1.nm_status) AS nm_status,
    CASE WHEN g0.dt_reference IS NULL THEN 'added' WHEN g1.dt_reference IS NULL THEN 'removed'
         WHEN g0.n <> g1.n OR ((g0.m IS NULL) <> (g1.m IS NULL))
           OR abs(g0.m - g1.m) > 1e-9 * greatest(abs(g0.m), abs(g1.m)) THEN 'changed' END AS change,
    g0.n AS old_count, g1.n AS new_count, g0.m AS old_mean, g1.m AS new_mean
  FROM g0 FULL JOIN g1 ON g0.dt_reference = g1.dt_reference
    AND g0.nm_agency IS NOT DISTINCT FROM g1.nm_agency AND g0.nm_complaint_type IS NOT DISTINCT FROM g1.nm_complaint_type
    AND g0.nm_city IS NOT DISTINCT FROM g1.nm_city AND g0.cd_borough IS NOT DISTINCT FROM g1.cd_borough
    AND g0.nm_open_data_channel_type IS NOT DISTINCT FROM g1.nm_open_data_channel_type
    AND g0.nm_status IS NOT DISTINCT FROM g1.nm_status
)
SELECT * FROM j WHERE change IS NOT NULL
"""

_INT = r"^[+-]?[0-9]+$"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
_NUM = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _json_source(src: str) -> str:
    if src.startswith("human_address."):
        member = src.split(".", 1)[1]
        return f"json_extract_string(ha, '$.{member}')"
    if src.startswith("location."):
        return f"json_extract_string(body, '$.location.{src.split('.', 1)[1]}')"
    return f"json_extract_string(body, '$.{src}')"


def _typed(src: str, kind: str, limit) -> tuple[str, str]:
    return _typed_value(_json_source(src), kind, limit)


def _raw_source(src: str) -> str:
    if src.startswith("human_address."):
        member = src.split(".", 1)[1]
        ha = ("CASE WHEN starts_with(location.human_address, '\"') "
              "THEN json_extract_string(location.human_address, '$') ELSE location.human_address END")
        return f"json_extract_string({ha}, '$.{member}')"
    if src.startswith("location."):
        return f"location.{src.split('.', 1)[1]}"
    return src


def _typed_value(v: str, kind: str, limit) -> tuple[str, str]:
    if kind in (S.INT32, S.INT32_AS_LONG, S.INT64):
        lo, hi = ("-2147483648", "2147483647") if kind != S.INT64 else ("-9223372036854775808", "9223372036854775807")
        d = f"TRY_CAST({v} AS DECIMAL(38,0))"
        ok = f"{v} IS NULL OR (regexp_full_match({v}, '{_INT}') AND {d} BETWEEN {lo} AND {hi})"
        t = "INTEGER" if kind == S.INT32 else "BIGINT"
        return f"CAST({d} AS {t})", ok
    if kind == S.TIME:
        return (f"TRY_CAST({v} AS TIMESTAMP)",
                f"{v} IS NULL OR (regexp_full_match({v}, '{_TIME}') AND TRY_CAST({v} AS TIMESTAMP) IS NOT NULL)")
    if kind == S.COORD:
        return (f"TRY_CAST(CAST(TRY_CAST({v} AS FLOAT) AS DOUBLE) AS DECIMAL(10,7))",
                f"{v} IS NULL OR (regexp_full_match({v}, '{_NUM}') AND abs(TRY_CAST({v} AS DOUBLE)) < 1000)")
    if limit is None:
        return v, "true"
    return v, f"{v} IS NULL OR length({v}) <= {limit}"


_TYPED = [(c,) + _typed(src, k, lim) for c, src, k, lim in S.BRONZE_SPEC]

VALID_JSON_RECORDS_SQL = f"""
WITH b AS (
  SELECT source_feed, load_day, page_offset, row_in_page, fetched_at,
         CASE WHEN json_valid(body) THEN body END AS body FROM raw_json_records
), o AS (
  SELECT *, CASE WHEN json_type(json_extract(body, '$.location.human_address')) = 'VARCHAR'
                 THEN json_extract_string(body, '$.location.human_address')
                 ELSE json_extract(body, '$.location.human_address')::VARCHAR END AS ha
  FROM b WHERE body IS NOT NULL AND json_type(body) = 'OBJECT'
)
SELECT source_feed, load_day, page_offset, row_in_page, fetched_at,
       {", ".join(f"{expr} AS {c}" for c, expr, _ in _TYPED)}
FROM o WHERE {" AND ".join(f"({ok})" for _, _, ok in _TYPED)}
"""

DISTINCT_BRONZE_SQL = f"SELECT DISTINCT {', '.join(S.BRONZE_COLUMNS)} FROM bronze_requests"

GOLD_TOUCHED_DAYS_SQL = f"""
WITH batch AS ({SILVER_DAY_BATCH_SQL}),
s1 AS ({SILVER_AFTER_UPSERT_SQL}),
days AS (
  SELECT CAST(dt_created AS DATE) AS d FROM batch
  UNION SELECT CAST(s.dt_created AS DATE) FROM silver_requests s
  WHERE s.id_service_request IN (SELECT id_service_request FROM batch)
)
SELECT {_GOLD_SELECT} FROM s1 WHERE CAST(dt_created AS DATE) IN (SELECT d FROM days) {_GOLD_GROUP}
"""


_RAW_TYPED = [(c,) + _typed_value(_raw_source(src), k, lim) for c, src, k, lim in S.BRONZE_SPEC]
_RAW_VALID = " AND ".join(f"({ok})" for _, _, ok in _RAW_TYPED)

VALID_RAW_ROWS_SQL = f"""
SELECT {", ".join(f"{expr} AS {c}" for c, expr, _ in _RAW_TYPED)} FROM raw_requests WHERE {_RAW_VALID}
"""

BRONZE_LOAD_DAY_SQL = f"""
SELECT {", ".join(f"{expr} AS {c}" for c, expr, _ in _RAW_TYPED)} FROM raw_requests
WHERE load_day = DATE '2025-04-15' AND {_RAW_VALID}
"""

FEED_ERROR_RATES_SQL = f"""
SELECT source_feed, date_trunc('hour', fetched_at) AS hour, count(*) AS n_rows,
       count(*) FILTER (WHERE NOT ({_RAW_VALID})) AS n_invalid,
       (count(*) FILTER (WHERE NOT ({_RAW_VALID}))) / count(*) AS invalid_share
FROM raw_requests GROUP BY ALL
"""

_READ_TIME = f"CASE WHEN regexp_full_match(created_date, '{_TIME}') THEN TRY_CAST(created_date AS TIMESTAMP) END"
STREAM_DAILY_COUNTS_SQL = f"""
WITH u AS (
  SELECT CAST({_READ_TIME} AS DATE) AS day, agency, unique_key AS key,
         fetched_at <= CAST(CAST({_READ_TIME} AS DATE) + INTERVAL 8 DAY AS TIMESTAMPTZ) AS accepted
  FROM raw_requests WHERE unique_key IS NOT NULL AND {_READ_TIME} IS NOT NULL
), k AS (SELECT day, agency, key, bool_or(accepted) AS accepted FROM u GROUP BY ALL)
SELECT day, agency, count(*) FILTER (WHERE accepted) AS n_requests, count(*) FILTER (WHERE NOT accepted) AS n_too_late
FROM k GROUP BY ALL
"""

LATEST_PER_KEY_SQL = f"""
WITH kept AS (
  SELECT * FROM bronze_requests
  WHERE unique_key IS NOT NULL AND created_date IS NOT NULL
    AND created_date <= CAST(CAST(created_date AS DATE) AS TIMESTAMP) + INTERVAL 86399 SECOND
), ranked AS (SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY {_LATEST_FIRST}) AS rn FROM kept)
SELECT {_silver_select('ranked')} FROM ranked WHERE rn = 1
"""


GOLD_SILVER_CONSISTENCY_SQL = f"""
WITH s1 AS ({SILVER_AFTER_UPSERT_SQL}),
s AS (SELECT CAST(dt_created AS DATE) AS day, count(DISTINCT id_service_request) AS n FROM s1
      WHERE id_service_request IS NOT NULL GROUP BY ALL),
g AS (SELECT CAST(dt_created AS DATE) AS day, nm_agency, nm_complaint_type, nm_city, cd_borough,
             nm_open_data_channel_type, nm_status, count(DISTINCT id_service_request) AS q
      FROM s1 WHERE dt_created IS NOT NULL GROUP BY ALL),
gd AS (SELECT day, sum(q) AS n FROM g GROUP BY day)
SELECT coalesce(s.day, gd.day) AS day, coalesce(s.n, 0) AS n_silver_ids, coalesce(gd.n, 0) AS n_gold_requests
FROM s FULL JOIN gd ON s.day = gd.day WHERE coalesce(s.n, 0) <> coalesce(gd.n, 0)
"""


GOLD_REBUILT_FROM_RAW_SQL = f"""
WITH bronze AS ({VALID_RAW_ROWS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY unique_key, CASE WHEN unique_key IS NULL THEN CAST(created_date AS DATE) END
    ORDER BY {_LATEST_FIRST}) AS rn
  FROM bronze WHERE created_date IS NOT NULL
), silver AS (SELECT {_silver_select('ranked')} FROM ranked WHERE rn = 1)
SELECT {_GOLD_SELECT} FROM silver {_GOLD_GROUP}
"""

SILVER_AFTER_REFETCH_SQL = f"""
WITH fetched AS (
  SELECT fetched_at, {", ".join(f"{expr} AS {c}" for c, expr, _ in _RAW_TYPED)} FROM raw_requests WHERE {_RAW_VALID}
), newest AS (
  SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY fetched_at DESC, {_LATEST_FIRST}) AS rn
  FROM fetched WHERE unique_key IS NOT NULL AND created_date IS NOT NULL
), stored AS (
  SELECT id_service_request, max(dt_process) AS written FROM silver_requests GROUP BY ALL
), due AS (
  SELECT newest.* FROM newest LEFT JOIN stored ON unique_key = id_service_request
  WHERE rn = 1 AND (written IS NULL OR fetched_at > written)
)
SELECT * FROM silver_requests
WHERE id_service_request IS NULL OR id_service_request NOT IN (SELECT unique_key FROM due)
UNION ALL
SELECT {_silver_select('due').replace(_P, "TIMESTAMPTZ '2025-07-15 00:00:00+00'")} FROM due
"""

MISSED_IN_BRONZE_SQL = f"""
SELECT DISTINCT {', '.join(S.BRONZE_COLUMNS)} FROM ({VALID_JSON_RECORDS_SQL})
WHERE unique_key IS NOT NULL AND unique_key NOT IN (SELECT unique_key FROM bronze_requests WHERE unique_key IS NOT NULL)
"""

_SPELLINGS = ", ".join(f"""
{c}_usual AS (
  SELECT label, lower(label) AS key, row_number() OVER (PARTITION BY lower(label) ORDER BY count(*) DESC, label) AS rn
  FROM (SELECT trim({c}, ' ') AS label FROM silver_requests WHERE {c} IS NOT NULL) GROUP BY label)""" for c in S.GOLD_DIMS)
GOLD_CLEAN_LABELS_SQL = f"""
WITH {_SPELLINGS}, cleaned AS (
  SELECT id_service_request, dt_created, dt_closed, {", ".join(f"{c}_usual.label AS {c}" for c in S.GOLD_DIMS)}
  FROM silver_requests s
  {" ".join(f"LEFT JOIN {c}_usual ON {c}_usual.rn = 1 AND {c}_usual.key = lower(trim(s.{c}, ' '))" for c in S.GOLD_DIMS)}
)
SELECT {_GOLD_SELECT} FROM cleaned WHERE dt_created IS NOT NULL {_GOLD_GROUP}
"""

_MINOR = [(c, expr, ok) for c, expr, ok in _RAW_TYPED if c not in ("unique_key", "created_date", "closed_date")]
_ESSENTIAL_VALID = " AND ".join(f"({ok})" for c, _, ok in _RAW_TYPED if c in ("unique_key", "created_date", "closed_date"))
REPAIRED_ROWS_SQL = f"""
SELECT {", ".join(f"CASE WHEN {ok} THEN {expr} END AS {c}" for c, expr, ok in _RAW_TYPED)}
FROM raw_requests WHERE {_ESSENTIAL_VALID} AND NOT ({" AND ".join(f"({ok})" for _, _, ok in _MINOR)})
"""

GOLD_WITHOUT_BAD_FETCH_SQL = f"""
WITH other_fetches AS (
  SELECT * FROM raw_requests
  WHERE NOT (fetched_at >= TIMESTAMPTZ '2025-05-05 00:00:00+00' AND fetched_at < TIMESTAMPTZ '2025-05-08 00:00:00+00')
) SELECT * FROM ({GOLD_REBUILT_FROM_RAW_SQL.replace("FROM raw_requests", "FROM other_fetches")})
"""
