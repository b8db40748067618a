"""DuckDB SQL equivalents of the traffic jobs, run against views named after the raw inputs."""

_PARSED_EVENTS = r"""
    SELECT *, CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?')
                    AND event_time[1:4] > '0000' AND event_time[12:13] < '24'
                   THEN try_cast(event_time AS TIMESTAMP) END AS moment
    FROM web_events"""

HITS = f"SELECT *, moment::DATE AS day FROM ({_PARSED_EVENTS}) WHERE moment IS NOT NULL"

_BROWSERS = "SELECT DISTINCT * FROM devices WHERE browser_type IS NOT NULL"

BROWSER_HITS = f"SELECT * FROM ({HITS}) JOIN ({_BROWSERS}) USING (device_id)"

_DAY_REPORT = f"""
SELECT moment::DATE AS event_date, count(*) AS n_rows, count(*) - count(user_id) AS n_anonymous,
       min(moment) AS first_time, max(moment) AS last_time
FROM ({_PARSED_EVENTS})"""

WEB_EVENTS_DAY_LOAD = f"{_DAY_REPORT} GROUP BY 1"

WEB_EVENTS_DAILY_INGEST = WEB_EVENTS_DAY_LOAD

BROWSER_SHARE_BY_HOST = f"""
SELECT host, browser_type, count(*) AS n_hits,
       count(*) / sum(count(*)) OVER (PARTITION BY host) AS share
FROM web_events JOIN ({_BROWSERS}) USING (device_id)
WHERE host IS NOT NULL GROUP BY host, browser_type
"""

BROWSER_MIX_DRIFT = f"""
WITH counts AS (
    SELECT host, day, browser_type, count(*) AS n
    FROM ({BROWSER_HITS}) WHERE host IS NOT NULL GROUP BY ALL),
shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY host, day) AS p,
           sum(n) OVER (PARTITION BY host, browser_type) / sum(n) OVER (PARTITION BY host) AS q
    FROM counts)
SELECT host, day AS event_date, sum(n)::BIGINT AS n_hits,
       round(sum(p * ln(p / q)), 9) AS kl_divergence
FROM shares GROUP BY host, day
"""

URL_ENTROPY_BY_HOST = """
SELECT host, sum(n)::BIGINT AS n_hits, count(*) AS n_urls, round(sum(p * log2(1 / p)), 9) AS entropy
FROM (SELECT host, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY host) AS p
      FROM web_events WHERE host IS NOT NULL AND url IS NOT NULL GROUP BY host, url)
GROUP BY host
"""

# Exact counts used as the accuracy baseline for the two approximate jobs.
HOST_UNIQUE_VISITORS_EXACT = f"""
SELECT host, grain, date_trunc(grain, day)::DATE AS period_start,
       count(*) AS n_hits, count(DISTINCT user_id) AS visitors
FROM (SELECT *, unnest(['day', 'month']) AS grain FROM ({HITS})) WHERE host IS NOT NULL GROUP BY ALL
"""

ROLLING_HOST_USERS_EXACT = f"""
SELECT host, d::DATE AS snapshot_date, count(DISTINCT day)::INT AS active_days,
       count(DISTINCT user_id) FILTER (day > d::DATE - 7) AS weekly_users,
       count(DISTINCT user_id) AS monthly_users
FROM ({HITS})
JOIN generate_series(DATE '2023-01-01', DATE '2023-01-31', INTERVAL 1 DAY) dates(d)
  ON day BETWEEN d::DATE - 30 AND d::DATE
WHERE host IS NOT NULL AND user_id IS NOT NULL GROUP BY host, d
"""

HOST_PERIOD_VISITORS = f"""
SELECT host, day - (isodow(day) - 1)::INT AS period_start, count(*) AS hits,
       count(DISTINCT user_id) AS visitors
FROM ({HITS}) WHERE host IS NOT NULL GROUP BY ALL
"""
