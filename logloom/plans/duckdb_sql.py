"""Independent DuckDB formulations of the shared inputs, used to test the jobs.

The tables are registered in DuckDB as views under their own names
(access_log, ip_ranges, counter_cells, report_requests).  Each job module
builds its test SQL as ``WITH`` + the CTEs it needs + its final SELECT.
Written directly from the definitions, not from the Spark code.
"""

# Requests: every line that matches the whole grammar, has a real time and a
# valid IPv4 address, with its typed fields.
REQUESTS_CTE = r"""
lines AS (
  SELECT day, value,
         regexp_full_match(value, '([0-9.:]+) - - \[(\S+) ([^"]+)\] "(\w+) ([^"]+) (HTTP/[0-9.]+)" ([0-9]+) ([0-9]+) "([^"]+)" "([^"]+)"') AS ok,
         regexp_extract(value, '^([0-9.:]+) - - \[(\S+) ([^"]+)\] "(\w+) ([^"]+) (HTTP/[0-9.]+)" ([0-9]+) ([0-9]+) "([^"]+)" "([^"]+)"$',
                        ['ip','tm','off','method','page','proto','status','bytes','referer','agent']) AS f
  FROM access_log
),
typed AS (
  SELECT day, value, ok, f.ip AS ip,
         CAST(epoch(try_strptime(f.tm, '%d/%b/%Y:%H:%M:%S')) AS BIGINT) AS ts,
         f.method AS method,
         regexp_replace(f.page, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS page,
         f.status AS status_text, TRY_CAST(f.status AS INTEGER) AS status,
         TRY_CAST(f.bytes AS BIGINT) AS bytes,
         CASE WHEN regexp_replace(f.referer, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') = '' THEN '-'
              ELSE regexp_replace(f.referer, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') END AS referer,
         f.agent AS user_agent,
         CASE WHEN len(string_split(f.ip, '.')) = 4
               AND list_bool_and(list_transform(string_split(f.ip, '.'),
                     lambda x: regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) <= 255))
              THEN TRY_CAST(string_split(f.ip, '.')[1] AS BIGINT) * 16777216
                 + TRY_CAST(string_split(f.ip, '.')[2] AS BIGINT) * 65536
                 + TRY_CAST(string_split(f.ip, '.')[3] AS BIGINT) * 256
                 + TRY_CAST(string_split(f.ip, '.')[4] AS BIGINT) END AS ipn
  FROM lines
),
classified AS (
  SELECT *, CASE WHEN NOT ok THEN 'malformed' WHEN ts IS NULL THEN 'bad_time'
                 WHEN ipn IS NULL THEN 'bad_ip' END AS reason
  FROM typed
),
requests AS (
  SELECT day, ip, ts, method, page, status, bytes, referer, user_agent, status_text, ipn
  FROM classified WHERE reason IS NULL
)"""

# Hits: requests with status text exactly 200, floor-joined to the ranges.
HITS_CTE = REQUESTS_CTE + r""",
ok_requests AS (SELECT day, ip, ts, page, referer, ipn FROM requests WHERE status_text = '200'),
lowest_range AS (SELECT country FROM ip_ranges ORDER BY ip_from LIMIT 1),
located AS (
  SELECT q.day, q.ip, q.ts, q.page, q.referer, q.ipn, r.country
  FROM ok_requests q ASOF LEFT JOIN ip_ranges r ON q.ipn >= r.ip_from
),
hits AS (
  SELECT day, ip, ts, page, referer,
         CASE WHEN coalesce(country, (SELECT country FROM lowest_range)) = '' THEN '##'
              ELSE coalesce(country, (SELECT country FROM lowest_range)) END AS country
  FROM located
)"""

# Sessions: per (day, ip), a gap over 1800 s starts a session; equal ts share one.
SESSIONS_CTE = HITS_CTE + r""",
hit_seconds AS (
  SELECT day, ip, ts, count(*) AS n, max(referer) AS top_ref, max(page) AS top_page
  FROM hits GROUP BY day, ip, ts
),
numbered AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 1800 THEN 1 ELSE 0 END)
              OVER (PARTITION BY day, ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session_no
  FROM (SELECT *, lag(ts) OVER (PARTITION BY day, ip ORDER BY ts) AS prev FROM hit_seconds)
),
sessions AS (
  SELECT day, ip, CAST(session_no AS BIGINT) AS session_no, min(ts) AS start_ts, max(ts) AS end_ts,
         CAST(sum(n) AS BIGINT) AS n_hits, arg_min(top_ref, ts) AS entry_referer,
         arg_min(top_page, ts) AS entry_page, arg_max(top_page, ts) AS exit_page
  FROM numbered GROUP BY day, ip, session_no
)"""

# User days: first referer (earliest ts, ties by greatest referer) and signup flag.
USER_DAYS_BODY = r"""
user_days AS (
  SELECT day, ip,
         max(referer) FILTER (WHERE ts = min_ts) AS first_referer,
         bool_or(page = '/signup') AS signed_up
  FROM (SELECT *, min(ts) OVER (PARTITION BY day, ip) AS min_ts FROM hits)
  GROUP BY day, ip
)"""
USER_DAYS_CTE = HITS_CTE + "," + USER_DAYS_BODY

# Report days: every date from the first to the last log day.
SPINE_CTE = r"""
spine AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM access_log
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes)
