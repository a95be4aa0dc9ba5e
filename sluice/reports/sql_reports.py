"""Reference SQL (DuckDB dialect) stating what each report returns at its default parameters, over
views named after the tables. Tests run these and compare them with the Spark reports."""

from __future__ import annotations

from sluice import schemas as S

_INT = r"^[+-]?[0-9]+$"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
_NUM = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _raw_source(src: str) -> str:
    if src.startswith("human_address."):
        member = src.split(".", 1)[1]
        ha = ("CASE WHEN starts_with(location.human_address, '\"') "
              "THEN json_extract_string(location.human_address, '$') ELSE location.human_address END")
        return f"json_extract_string({ha}, '$.{member}')"
    if src.startswith("location."):
        return f"location.{src.split('.', 1)[1]}"
    return src


def _rule(src: str, kind: str, limit) -> str:
    v = _raw_source(src)
    if kind in (S.INT32, S.INT32_AS_LONG, S.INT64):
        lo, hi = ("-2147483648", "2147483647") if kind != S.INT64 else ("-9223372036854775808", "9223372036854775807")
        d = f"TRY_CAST({v} AS DECIMAL(38,0))"
        return (f"CASE WHEN {v} IS NULL THEN NULL WHEN NOT regexp_full_match({v}, '{_INT}') THEN 'not_integer' "
                f"WHEN {d} IS NULL OR {d} < {lo} OR {d} > {hi} THEN 'out_of_range' END")
    if kind == S.TIME:
        return (f"CASE WHEN {v} IS NULL THEN NULL WHEN NOT regexp_full_match({v}, '{_TIME}') "
                f"OR TRY_CAST({v} AS TIMESTAMP) IS NULL THEN 'bad_time' END")
    if kind == S.COORD:
        return (f"CASE WHEN {v} IS NULL THEN NULL WHEN NOT regexp_full_match({v}, '{_NUM}') "
                f"OR TRY_CAST({v} AS FLOAT) IS NULL THEN 'bad_number' "
                f"WHEN abs(TRY_CAST({v} AS DOUBLE)) >= 1000 THEN 'out_of_range' END")
    if limit is None:
        return "NULL"
    return f"CASE WHEN length({v}) > {limit} THEN 'too_long' END"


RAW_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT load_day, unique_key AS key_text, '{c}' AS \"column\", {_rule(src, k, lim)} AS rule, "
    f"CAST({_raw_source(src)} AS VARCHAR) AS value FROM raw_requests"
    for c, src, k, lim in S.BRONZE_SPEC if not (k == S.TEXT and lim is None)
)

INVALID_VALUE_REPORT_SQL = f"""
SELECT load_day, "column", rule, count(*) AS n_values, count(DISTINCT key_text) AS n_keys, min(value) AS example
FROM ({RAW_FAILURES_SQL}) f WHERE rule IS NOT NULL GROUP BY ALL
"""

_DECLARED = ", ".join(f"'{f}'" for f in S.RAW_FIELDS + ["location"])
SCHEMA_DRIFT_REPORT_SQL = f"""
WITH b AS (
  SELECT load_day, CASE WHEN json_valid(body) THEN body END AS body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' END,
                  false) AS ok
  FROM raw_json_records
), names AS (
  SELECT load_day, unnest(list_distinct(json_keys(CASE WHEN ok THEN body END))) AS field FROM b WHERE ok
), declared AS (SELECT unnest([{_DECLARED}]) AS field), days AS (SELECT DISTINCT load_day FROM b)
SELECT load_day, field, 'unknown' AS kind, count(*) AS n_records FROM names
WHERE field NOT IN (SELECT field FROM declared) GROUP BY ALL
UNION ALL
SELECT d.load_day, x.field, 'absent', 0 FROM days d, declared x
WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n.load_day = d.load_day AND n.field = x.field)
UNION ALL
SELECT load_day, NULL, 'invalid_json', count(*) FROM b WHERE NOT ok GROUP BY ALL
"""

_BRONZE_COLS = ", ".join(S.BRONZE_COLUMNS)
REPEATED_LOAD_REPORT_SQL = f"""
SELECT {_BRONZE_COLS}, count(*) AS n_copies FROM bronze_requests GROUP BY ALL HAVING count(*) > 1
"""

_READ_TIME = f"CASE WHEN regexp_full_match(created_date, '{_TIME}') THEN TRY_CAST(created_date AS TIMESTAMP) END"
LATE_ARRIVAL_REPORT_SQL = f"""
WITH r AS (
  SELECT source_feed, load_day, CAST(fetched_at AS DATE) AS fetch_date, unique_key AS key,
         CAST({_READ_TIME} AS DATE) <> load_day AS misfiled FROM raw_requests
), f AS (
  SELECT source_feed, load_day, min(fetch_date) AS first_fetch, count(DISTINCT fetch_date) AS n_fetches
  FROM r GROUP BY ALL
), k AS (
  SELECT r.source_feed, r.load_day, key, max(CASE WHEN fetch_date = first_fetch THEN 1 ELSE 0 END) AS in_first,
         max(CASE WHEN fetch_date > first_fetch THEN 1 ELSE 0 END) AS in_later,
         max(CASE WHEN misfiled THEN 1 ELSE 0 END) AS misfiled
  FROM r JOIN f USING (source_feed, load_day) WHERE key IS NOT NULL GROUP BY ALL
)
SELECT f.source_feed, f.load_day, coalesce(count(k.key), 0) AS n_keys,
       coalesce(sum(1 - in_first), 0) AS n_late, coalesce(sum(in_first * in_later), 0) AS n_refetched,
       coalesce(sum(k.misfiled), 0) AS n_misfiled, f.n_fetches
FROM f LEFT JOIN k USING (source_feed, load_day) GROUP BY f.source_feed, f.load_day, f.n_fetches
"""

PAGE_COMPLETENESS_SQL = """
WITH p AS (
  SELECT source_feed, load_day, CAST(fetched_at AS DATE) AS fetch_date, page_offset, count(*) AS n_rows,
         count(DISTINCT row_in_page) AS n_pos, min(row_in_page) AS lo, max(row_in_page) AS hi
  FROM raw_requests GROUP BY ALL
), m AS (
  SELECT *, max(page_offset) OVER (PARTITION BY source_feed, load_day, fetch_date) AS last_off,
         count(*) OVER (PARTITION BY source_feed, load_day, fetch_date) AS n_pages FROM p
)
SELECT source_feed, load_day, fetch_date, count(*) AS n_pages, sum(n_pos) AS n_positions,
       sum(n_rows) - sum(n_pos) AS n_extra_rows,
       min(page_offset) = 0 AND max(page_offset) = (count(*) - 1) * 1000
       AND bool_and(page_offset % 1000 = 0)
       AND bool_and(CASE WHEN page_offset < last_off THEN n_pos = 1000 AND lo = 0 AND hi = 999
                         ELSE lo = 0 AND hi = n_pos - 1 END) AS complete
FROM m GROUP BY source_feed, load_day, fetch_date
"""

DAY_BOUNDARY_GAPS_SQL = """
SELECT CAST(created_date AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE created_date = CAST(CAST(created_date AS DATE) AS TIMESTAMP)) AS n_midnight,
       count(*) FILTER (WHERE created_date > CAST(CAST(created_date AS DATE) AS TIMESTAMP) + INTERVAL 86399 SECOND)
         AS n_last_second
FROM bronze_requests WHERE created_date IS NOT NULL GROUP BY ALL
"""

CROSS_FEED_KEY_COLLISIONS_SQL = """
SELECT unique_key, count(DISTINCT source_feed) AS n_feeds, count(*) AS n_rows,
       min(source_feed) AS first_feed, max(source_feed) AS last_feed
FROM raw_requests WHERE unique_key IS NOT NULL GROUP BY ALL HAVING count(DISTINCT source_feed) >= 2
"""

BRONZE_SILVER_RECONCILE_SQL = """
WITH b AS (SELECT DISTINCT unique_key AS key, CAST(created_date AS DATE) AS day FROM bronze_requests
           WHERE unique_key IS NOT NULL),
s AS (SELECT DISTINCT id_service_request AS key, CAST(dt_created AS DATE) AS day FROM silver_requests
      WHERE id_service_request IS NOT NULL),
days AS (SELECT day FROM b WHERE day IS NOT NULL UNION SELECT day FROM s WHERE day IS NOT NULL)
SELECT d.day,
  (SELECT count(*) FROM b WHERE b.day = d.day) AS n_bronze,
  (SELECT count(*) FROM s WHERE s.day = d.day) AS n_silver,
  (SELECT count(*) FROM b JOIN s ON b.key = s.key AND b.day = s.day WHERE b.day = d.day) AS n_both,
  (SELECT count(*) FROM b WHERE b.day = d.day AND b.key NOT IN (SELECT key FROM s)) AS n_bronze_only,
  (SELECT count(*) FROM s WHERE s.day = d.day AND s.key NOT IN (SELECT key FROM b)) AS n_silver_only
FROM days d
"""

MOVED_KEYS_SQL = """
WITH u AS (
  SELECT unique_key AS id, CAST(created_date AS DATE) AS day, false AS is_silver FROM bronze_requests
  WHERE unique_key IS NOT NULL
  UNION ALL
  SELECT id_service_request, CAST(dt_created AS DATE), true FROM silver_requests WHERE id_service_request IS NOT NULL
)
SELECT id AS id_service_request, count(DISTINCT day) AS n_days, min(day) AS first_day, max(day) AS last_day,
       bool_or(is_silver) AS in_silver, max(CASE WHEN is_silver THEN day END) AS silver_day
FROM u GROUP BY id HAVING count(DISTINCT day) > 1
"""

_TEXT_COLS = {f.name for f in S.SILVER_SCHEMA.fields if f.dataType.simpleString() == "string"}
COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
    f"count(DISTINCT {c}) AS n_distinct, "
    + (f"min(length({c})) AS min_length, max(length({c})) AS max_length" if c in _TEXT_COLS
       else "CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length")
    + " FROM silver_requests"
    for c in S.SILVER_COLUMNS
)

NEAR_DUPLICATE_LABELS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, lower(trim({c})) AS normal_form, {c} AS raw_value, count(*) AS n_rows
    FROM silver_requests WHERE {c} IS NOT NULL AND lower(trim({c})) IN (
      SELECT lower(trim({c})) FROM silver_requests WHERE {c} IS NOT NULL GROUP BY 1 HAVING count(DISTINCT {c}) >= 2)
    GROUP BY ALL"""
    for c in S.GOLD_DIMS
)

AGENCY_NAME_VARIANTS_SQL = """
SELECT s.cd_agency, s.nm_agency, count(*) AS n_requests, a.agency_name AS lookup_name,
       CASE WHEN s.nm_agency IS NULL OR a.agency_name IS NULL THEN NULL ELSE s.nm_agency = a.agency_name END AS matches
FROM silver_requests s LEFT JOIN agencies a ON a.agency_code = s.cd_agency
GROUP BY s.cd_agency, s.nm_agency, a.agency_name
"""

UNKNOWN_AGENCY_CODES_SQL = """
SELECT s.cd_agency, CASE WHEN a.agency_code IS NULL THEN 'unknown' ELSE 'retired' END AS status,
       count(*) AS n_requests, min(s.dt_created) AS first_created, max(s.dt_created) AS last_created
FROM silver_requests s LEFT JOIN agencies a ON a.agency_code = s.cd_agency
WHERE s.cd_agency IS NOT NULL AND (a.agency_code IS NULL OR a.valid_from IS NULL)
GROUP BY s.cd_agency, a.agency_code
"""

NEGATIVE_DURATION_REPORT_SQL = """
SELECT id_service_request, dt_created, dt_closed, cd_agency,
       CASE WHEN dt_closed = TIMESTAMP '1900-01-01 00:00:00' THEN 'placeholder' ELSE 'negative' END AS kind,
       date_diff('microsecond', dt_created, dt_closed) / 3600000000.0 AS hours
FROM silver_requests WHERE dt_closed < dt_created
"""

_REST = [c for c in S.BRONZE_COLUMNS if c not in ("created_date", "resolution_action_updated_date", "closed_date")]
_SILVER_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in
                          ["created_date", "resolution_action_updated_date", "closed_date"] + _REST)
_VERSIONS = f"SELECT DISTINCT {_BRONZE_COLS} FROM bronze_requests WHERE unique_key IS NOT NULL"

BRONZE_VERSION_HISTORY_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY {_SILVER_ORDER}) AS rn
           FROM bronze_requests WHERE unique_key IS NOT NULL),
v AS ({_VERSIONS})
SELECT k.unique_key, count(*) AS n_rows,
       (SELECT count(*) FROM v WHERE v.unique_key = k.unique_key) AS n_versions,
       count(DISTINCT created_date) AS n_created, min(created_date) AS first_created,
       max(created_date) AS last_created, max(resolution_action_updated_date) AS last_updated,
       max(CASE WHEN rn = 1 THEN status END) AS latest_status
FROM r k GROUP BY k.unique_key
"""

REOPENED_REQUESTS_SQL = f"""
WITH v AS ({_VERSIONS}),
o AS (SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY resolution_action_updated_date ASC NULLS FIRST,
        created_date ASC NULLS FIRST, closed_date ASC NULLS FIRST) AS pos FROM v),
c AS (SELECT o.unique_key, min(o.pos) AS cpos FROM o WHERE closed_date IS NOT NULL AND EXISTS (
        SELECT 1 FROM o o2 WHERE o2.unique_key = o.unique_key AND o2.pos > o.pos AND o2.closed_date IS NULL)
      GROUP BY o.unique_key)
SELECT c.unique_key, (SELECT count(*) FROM v WHERE v.unique_key = c.unique_key) AS n_versions,
  (SELECT closed_date FROM o WHERE o.unique_key = c.unique_key AND o.pos = c.cpos) AS first_closed,
  (SELECT resolution_action_updated_date FROM o WHERE o.unique_key = c.unique_key AND o.closed_date IS NULL
     AND o.pos > c.cpos ORDER BY o.pos LIMIT 1) AS reopened_updated
FROM c
"""

_TRANS_REST = [c for c in S.BRONZE_COLUMNS if c not in
               ("resolution_action_updated_date", "created_date", "closed_date", "status")]
_TRANS_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in
                         ["resolution_action_updated_date", "created_date", "closed_date", "status"] + _TRANS_REST)
STATUS_TRANSITION_COUNTS_SQL = f"""
WITH v AS ({_VERSIONS}),
p AS (SELECT unique_key, lag(status) OVER w AS from_status, status AS to_status, row_number() OVER w AS pos
      FROM v WINDOW w AS (PARTITION BY unique_key ORDER BY {_TRANS_ORDER}))
SELECT from_status, to_status, count(*) AS n_transitions, count(DISTINCT unique_key) AS n_keys
FROM p WHERE pos > 1 GROUP BY ALL
"""

_TIE_ASC = ", ".join(f"{c} ASC NULLS FIRST" for c in
                     ["created_date", "resolution_action_updated_date", "closed_date"] + _REST)
REQUEST_VERSION_TIMELINE_SQL = f"""
WITH v AS ({_VERSIONS})
SELECT unique_key, CAST(row_number() OVER w AS INTEGER) AS version,
       coalesce(resolution_action_updated_date, created_date) AS valid_from,
       lead(coalesce(resolution_action_updated_date, created_date)) OVER w AS valid_to,
       status, closed_date, lead(1) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY unique_key ORDER BY coalesce(resolution_action_updated_date, created_date)
                    ASC NULLS FIRST, {_TIE_ASC})
"""

AS_OF_SNAPSHOT_SQL = f"""
WITH e AS (SELECT *, coalesce(resolution_action_updated_date, created_date) AS action FROM bronze_requests
           WHERE unique_key IS NOT NULL
             AND coalesce(resolution_action_updated_date, created_date) <= TIMESTAMP '2025-05-15 00:00:00'),
r AS (SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY action DESC, {_SILVER_ORDER}) AS rn FROM e)
SELECT unique_key, created_date, status, closed_date, action AS as_of FROM r WHERE rn = 1
"""

_H = "date_diff('microsecond', {a}, {b}) / 3600000000.0"


def _hours(a: str, b: str) -> str:
    return _H.format(a=a, b=b)


REQUEST_DURATIONS_SQL = f"""
SELECT id_service_request, cd_agency, dt_created, {_hours('dt_created', 'dt_closed')} AS hours_to_close,
       {_hours('dt_created', 'dt_resolution_action_updated')} AS hours_to_update,
       CASE WHEN dt_due IS NULL THEN NULL ELSE coalesce(dt_closed <= dt_due, false) END AS on_time
FROM silver_requests
"""

AGENCY_DAILY_VOLUME_SQL = """
WITH s AS (SELECT * FROM silver_requests WHERE id_service_request IS NOT NULL),
e AS (SELECT CAST(dt_created AS DATE) AS day, cd_agency, 1 AS c, 0 AS x FROM s
      UNION ALL SELECT CAST(dt_closed AS DATE), cd_agency, 0, 1 FROM s
      WHERE dt_closed IS NOT NULL AND dt_closed >= dt_created)
SELECT day, cd_agency, sum(c) AS n_created, sum(x) AS n_closed FROM e WHERE day IS NOT NULL GROUP BY ALL
"""

OPEN_BACKLOG_DAILY_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-03-26', DATE '2025-06-25', INTERVAL 1 DAY) t(d)),
s AS (SELECT * FROM silver_requests WHERE id_service_request IS NOT NULL),
x AS (
  SELECT days.day, s.cd_agency,
    count(*) FILTER (WHERE s.dt_created < days.day + INTERVAL 1 DAY
                       AND (s.dt_closed IS NULL OR s.dt_closed >= days.day + INTERVAL 1 DAY)) AS n_open,
    count(*) FILTER (WHERE CAST(s.dt_created AS DATE) = days.day) AS n_created
  FROM days, s GROUP BY ALL
)
SELECT * FROM x WHERE n_open > 0 OR n_created > 0
"""

BACKLOG_AGING_BUCKETS_SQL = """
WITH o AS (SELECT cd_agency, dt_created,
                  floor(date_diff('second', dt_created, TIMESTAMP '2025-06-25 00:00:00') / 86400) AS age
           FROM silver_requests WHERE id_service_request IS NOT NULL
             AND dt_created <= TIMESTAMP '2025-06-25 00:00:00'
             AND (dt_closed IS NULL OR dt_closed > TIMESTAMP '2025-06-25 00:00:00'))
SELECT cd_agency, CASE WHEN age <= 1 THEN '0-1' WHEN age <= 7 THEN '2-7' WHEN age <= 30 THEN '8-30' ELSE '31+' END
       AS bucket, count(*) AS n_open, min(dt_created) AS oldest_created
FROM o GROUP BY ALL
"""

RESOLUTION_HOURS_BY_AGENCY_SQL = f"""
WITH h AS (SELECT cd_agency, {_hours('dt_created', 'dt_closed')} AS h FROM silver_requests
           WHERE dt_created IS NOT NULL AND dt_closed IS NOT NULL)
SELECT cd_agency, count(*) AS n_closed, avg(h) AS mean_hours, quantile_cont(h, 0.5) AS median_hours,
       quantile_cont(h, 0.9) AS p90_hours, min(h) AS min_hours, max(h) AS max_hours
FROM h GROUP BY ALL
"""

OVERDUE_OPEN_REQUESTS_SQL = f"""
SELECT id_service_request, cd_agency, nm_complaint_type, dt_created, dt_due,
       {_hours('dt_due', "TIMESTAMP '2025-06-25 00:00:00'")} AS hours_overdue
FROM silver_requests WHERE dt_due IS NOT NULL AND dt_due < TIMESTAMP '2025-06-25 00:00:00'
  AND dt_created <= TIMESTAMP '2025-06-25 00:00:00'
  AND (dt_closed IS NULL OR dt_closed > TIMESTAMP '2025-06-25 00:00:00')
"""

DUE_DATE_COMPLIANCE_WEEKLY_SQL = """
SELECT CAST(date_trunc('week', dt_created) AS DATE) AS week, cd_agency, count(*) AS n_due,
       count(*) FILTER (WHERE dt_closed <= dt_due) AS n_on_time, count(*) FILTER (WHERE dt_closed > dt_due) AS n_late,
       count(*) FILTER (WHERE dt_closed IS NULL) AS n_open,
       (count(*) FILTER (WHERE dt_closed <= dt_due)) / count(*) AS on_time_share
FROM silver_requests WHERE dt_due IS NOT NULL AND dt_created IS NOT NULL GROUP BY ALL
"""

COMPLAINT_MIX_BY_BOROUGH_SQL = """
WITH c AS (SELECT cd_borough, nm_complaint_type, count(*) AS n_requests FROM silver_requests GROUP BY ALL)
SELECT cd_borough, nm_complaint_type, n_requests,
       n_requests / sum(n_requests) OVER (PARTITION BY cd_borough) AS share,
       CAST(rank() OVER (PARTITION BY cd_borough ORDER BY n_requests DESC) AS INTEGER) AS rank_in_borough
FROM c
"""

HOURLY_INTAKE_PROFILE_SQL = """
SELECT nm_open_data_channel_type, CAST(isodow(dt_created) AS INTEGER) AS weekday,
       CAST(hour(dt_created) AS INTEGER) AS hour, count(*) AS n_requests,
       count(DISTINCT CAST(dt_created AS DATE)) AS n_days, count(*) / 13.0 AS avg_per_day
FROM silver_requests WHERE dt_created IS NOT NULL GROUP BY ALL
"""

CHANNEL_SHARE_DAILY_SQL = """
WITH c AS (SELECT CAST(dt_created AS DATE) AS day, nm_open_data_channel_type, count(*) AS n_requests
           FROM silver_requests WHERE dt_created IS NOT NULL GROUP BY ALL)
SELECT day, nm_open_data_channel_type, n_requests, n_requests / sum(n_requests) OVER (PARTITION BY day) AS share FROM c
"""

TOP_COMPLAINT_TYPES_PER_DAY_SQL = """
WITH c AS (SELECT CAST(dt_created AS DATE) AS day, nm_complaint_type, count(DISTINCT id_service_request) AS n
           FROM silver_requests WHERE id_service_request IS NOT NULL AND dt_created IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, nm_complaint_type ASC NULLS LAST) AS rk FROM c)
SELECT day, CAST(rk AS INTEGER) AS rank, nm_complaint_type, n AS n_requests FROM r WHERE rk <= 5
"""

TOP_INCIDENT_ADDRESSES_SQL = """
WITH c AS (SELECT cd_borough, nm_incident_address, count(DISTINCT id_service_request) AS n,
                  count(DISTINCT nm_complaint_type) AS t
           FROM silver_requests WHERE id_service_request IS NOT NULL AND nm_incident_address IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY cd_borough ORDER BY n DESC, nm_incident_address ASC) AS rk FROM c)
SELECT cd_borough, CAST(rk AS INTEGER) AS rank, nm_incident_address, n AS n_requests, t AS n_complaint_types
FROM r WHERE rk <= 20
"""

REPEAT_COMPLAINTS_SAME_ADDRESS_SQL = f"""
WITH s AS (SELECT id_service_request AS id, dt_created, nm_incident_address AS a, nm_complaint_type AS t,
                  row_number() OVER (PARTITION BY nm_incident_address, nm_complaint_type
                                     ORDER BY dt_created, id_service_request) AS pos
           FROM silver_requests WHERE id_service_request IS NOT NULL AND dt_created IS NOT NULL
             AND nm_incident_address IS NOT NULL AND nm_complaint_type IS NOT NULL),
x AS (SELECT cur.id, (SELECT count(*) FROM s p WHERE p.a = cur.a AND p.t = cur.t AND p.pos < cur.pos
                       AND p.dt_created >= cur.dt_created - INTERVAL 168 HOUR) AS n_prior_7d,
             prev.id AS previous_id, {_hours('prev.dt_created', 'cur.dt_created')} AS gap_hours
      FROM s cur LEFT JOIN s prev ON prev.a = cur.a AND prev.t = cur.t AND prev.pos = cur.pos - 1)
SELECT id AS id_service_request, previous_id, gap_hours, n_prior_7d FROM x WHERE n_prior_7d >= 1
"""

GEO_GRID_COUNTS_SQL = """
SELECT CAST(floor(vl_latitude * 100) / 100 AS DECIMAL(10,2)) AS cell_lat,
       CAST(floor(vl_longitude * 100) / 100 AS DECIMAL(10,2)) AS cell_lon, nm_complaint_type,
       count(*) AS n_requests, count(*) FILTER (WHERE dt_closed IS NULL) AS n_open
FROM silver_requests WHERE vl_latitude IS NOT NULL AND vl_longitude IS NOT NULL GROUP BY ALL
"""

WEEKLY_GOLD_ROLLUP_SQL = """
SELECT CAST(date_trunc('week', dt_created) AS DATE) AS week, nm_agency, nm_complaint_type, nm_city, cd_borough,
       nm_open_data_channel_type, nm_status,
       avg(date_diff('microsecond', dt_created, dt_closed) / 3600000000.0) AS vl_hours_difference_create_close_mean,
       count(DISTINCT id_service_request) AS qt_service_requests
FROM silver_requests WHERE dt_created IS NOT NULL GROUP BY ALL
"""

_DAILY_TYPE_GRID = """
WITH s AS (SELECT * FROM silver_requests WHERE id_service_request IS NOT NULL AND dt_created IS NOT NULL),
types AS (SELECT DISTINCT nm_complaint_type FROM s),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-03-26', DATE '2025-06-25', INTERVAL 1 DAY) t(d)),
c AS (SELECT nm_complaint_type, CAST(dt_created AS DATE) AS day, count(*) AS n FROM s GROUP BY ALL),
g AS (SELECT t.nm_complaint_type, d.day, coalesce(c.n, 0) AS n_day FROM types t CROSS JOIN days d
      LEFT JOIN c ON c.day = d.day AND c.nm_complaint_type IS NOT DISTINCT FROM t.nm_complaint_type)
"""

ROLLING_7DAY_VOLUME_SQL = _DAILY_TYPE_GRID + """
SELECT nm_complaint_type, day, n_day,
       sum(n_day) OVER (PARTITION BY nm_complaint_type ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n_7d,
       sum(n_day) OVER (PARTITION BY nm_complaint_type ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
         / least(7, date_diff('day', DATE '2025-03-26', day) + 1) AS avg_7d
FROM g
"""

VOLUME_SPIKE_FLAGS_SQL = _DAILY_TYPE_GRID + """,
b AS (SELECT *, avg(n_day) OVER w AS baseline_mean, stddev_pop(n_day) OVER w AS baseline_sd
      FROM g WINDOW w AS (PARTITION BY nm_complaint_type ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT nm_complaint_type, day, n_day, baseline_mean, baseline_sd,
       CASE WHEN baseline_sd <> 0 THEN (n_day - baseline_mean) / baseline_sd END AS z,
       coalesce(CASE WHEN baseline_sd <> 0 THEN (n_day - baseline_mean) / baseline_sd END >= 3, false) AS spike
FROM b WHERE day >= DATE '2025-04-23'
"""


TIME_TO_CLOSE_CURVE_SQL = """
WITH requests AS (
  SELECT cd_agency, coalesce(dt_closed <= TIMESTAMP '2025-06-25', false) AS closed,
         date_diff('microsecond', dt_created, least(coalesce(dt_closed, TIMESTAMP '2025-06-25'), TIMESTAMP '2025-06-25'))
           // 86400000000 AS age
  FROM silver_requests WHERE dt_created < TIMESTAMP '2025-06-25' AND (dt_closed IS NULL OR dt_closed >= dt_created)
), ages AS (
  SELECT cd_agency, age, count(*) AS n, count(*) FILTER (WHERE closed) AS n_closed FROM requests GROUP BY ALL
), at_risk AS (
  SELECT *, sum(n) OVER (PARTITION BY cd_agency ORDER BY age DESC) AS n_at_risk FROM ages
)
SELECT cd_agency, age AS age_days, n_at_risk, n_closed,
       product(1 - n_closed / n_at_risk) OVER (PARTITION BY cd_agency ORDER BY age) AS share_open
FROM at_risk QUALIFY n_closed > 0
"""

FILLED_COORDINATES_SQL = """
WITH counted AS (
  SELECT nm_incident_address AS a, cd_borough AS b, vl_latitude AS y, vl_longitude AS x, count(*) AS n
  FROM silver_requests
  WHERE vl_latitude IS NOT NULL AND vl_longitude IS NOT NULL AND nm_incident_address IS NOT NULL GROUP BY ALL
), pairs AS (SELECT *, row_number() OVER (PARTITION BY a, b ORDER BY n DESC, y, x) AS rn FROM counted)
SELECT id_service_request,
       CASE WHEN vl_latitude IS NULL OR vl_longitude IS NULL THEN y ELSE vl_latitude END AS vl_latitude,
       CASE WHEN vl_latitude IS NULL OR vl_longitude IS NULL THEN x ELSE vl_longitude END AS vl_longitude,
       CASE WHEN vl_latitude IS NOT NULL AND vl_longitude IS NOT NULL THEN 'recorded'
            WHEN y IS NULL THEN 'none' ELSE 'address' END AS source
FROM silver_requests LEFT JOIN pairs ON rn = 1 AND nm_incident_address = a AND cd_borough IS NOT DISTINCT FROM b
"""

COMPLAINT_HOTSPOTS_SQL = """
WITH x AS (
  SELECT nm_complaint_type AS t, CAST(floor(vl_latitude * 100) AS INT) AS a, CAST(floor(vl_longitude * 100) AS INT) AS o, count(*) AS x
  FROM silver_requests WHERE vl_latitude IS NOT NULL AND vl_longitude IS NOT NULL GROUP BY ALL
), cells AS (SELECT DISTINCT a, o FROM x),
every AS (
  SELECT types.t, cells.a, cells.o, coalesce(x.x, 0) AS x
  FROM (SELECT DISTINCT t FROM x) types CROSS JOIN cells
  LEFT JOIN x ON x.t IS NOT DISTINCT FROM types.t AND x.a = cells.a AND x.o = cells.o
), stats AS (SELECT t, avg(x) AS mean, stddev_pop(x) AS sd, count(*) AS n FROM every GROUP BY t),
sums AS (
  SELECT e.t, e.a, e.o, any_value(e.x) AS n_here, sum(b.x) AS n_around, count(*) AS m
  FROM every e JOIN every b ON b.t IS NOT DISTINCT FROM e.t AND b.a BETWEEN e.a - 1 AND e.a + 1 AND b.o BETWEEN e.o - 1 AND e.o + 1
  GROUP BY e.t, e.a, e.o
)
SELECT s.t AS nm_complaint_type, CAST(a / 100 AS DECIMAL(10,2)) AS cell_lat, CAST(o / 100 AS DECIMAL(10,2)) AS cell_lon, n_here, n_around,
       CASE WHEN n > 1 AND sd > 0 AND n > m THEN (n_around - m * mean) / (sd * sqrt(m * (n - m) / (n - 1))) END AS z
FROM sums s JOIN stats ON stats.t IS NOT DISTINCT FROM s.t WHERE n_around > 0
"""

BOROUGH_WAIT_ADJUSTED_SQL = """
WITH r AS (
  SELECT cd_borough, date_diff('microsecond', dt_created, dt_closed) / 3600000000.0 AS hours, cd_agency, nm_complaint_type
  FROM silver_requests WHERE dt_closed >= dt_created
), e AS (SELECT *, avg(hours) OVER (PARTITION BY cd_agency, nm_complaint_type) AS expected FROM r)
SELECT cd_borough, count(*) AS n_closed, avg(hours) AS mean_hours, avg(expected) AS expected_hours,
       CASE WHEN avg(expected) <> 0 THEN avg(hours) / avg(expected) END AS ratio
FROM e GROUP BY cd_borough
"""

GOLD_QUALITY_OVER_TIME_SQL = """
WITH s AS (
  SELECT CAST(dt_created AS DATE) AS day, id_service_request IS NULL AS no_id,
         id_service_request IS NOT NULL AND count(*) OVER (PARTITION BY id_service_request) > 1 AS repeated
  FROM silver_requests
)
SELECT day, 'not_null' AS "check", count(*) AS n_rows, count_if(no_id) AS n_failed, count_if(no_id) / count(*) AS share_failed FROM s GROUP BY day
UNION ALL
SELECT day, 'unique', count(*), count_if(repeated), count_if(repeated) / count(*) FROM s GROUP BY day
"""
