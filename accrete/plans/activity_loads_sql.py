"""DuckDB SQL equivalents of the activity load jobs, over views named after the raw inputs."""

from accrete.plans.traffic_sql import BROWSER_HITS, HITS

USER_DAYS = f"SELECT DISTINCT user_id::TEXT AS user_id, day FROM ({HITS}) WHERE user_id IS NOT NULL"

USER_BROWSER_DAYS = f"""
    SELECT DISTINCT user_id::TEXT AS user_id, browser_type, day
    FROM ({BROWSER_HITS}) WHERE user_id IS NOT NULL"""

_HOST_DAYS = f"""
    SELECT DISTINCT host, day FROM ({HITS}) WHERE user_id IS NOT NULL AND host IS NOT NULL"""


def dates(start_date: str, end_date: str) -> str:
    return f"""
    SELECT unnest(generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY))::DATE AS d"""


def month_grid_sql(key: str, end_date: str) -> str:
    """Build SQL for zero-filled daily hits and visitors in each month in which a key has a hit."""
    return f"""
    WITH daily AS (
        SELECT {key}, day, count(*) AS hits, count(DISTINCT user_id) AS visitors
        FROM ({HITS}) WHERE {key} IS NOT NULL AND day <= DATE '{end_date}' GROUP BY {key}, day),
    months AS (SELECT DISTINCT {key}, date_trunc('month', day)::DATE AS month_start FROM daily),
    grid AS (
        SELECT *, month_start + unnest(range(day(last_day(month_start))))::INT AS day FROM months)
    SELECT {key}, month_start, day, coalesce(hits, 0) AS hits, coalesce(visitors, 0) AS visitors
    FROM grid LEFT JOIN daily USING ({key}, day) WHERE day <= DATE '{end_date}'"""


def host_arrays_sql(end_date: str) -> str:
    return f"""
    SELECT month_start, host, list(hits::INT ORDER BY day) AS hit_array,
           list(visitors::INT ORDER BY day) AS unique_visitors_array
    FROM ({month_grid_sql("host", end_date)}) GROUP BY month_start, host"""


USERS_CUMULATED_LOAD = f"""
SELECT user_id, list(day ORDER BY day DESC) AS dates_active, DATE '2023-02-01' AS snapshot_date
FROM ({USER_DAYS}) WHERE day <= DATE '2023-02-01' GROUP BY user_id
"""

USERS_CUMULATED_BACKFILL = f"""
SELECT user_id, list(day ORDER BY day DESC) AS dates_active, d AS snapshot_date
FROM ({USER_DAYS}) JOIN ({dates("2023-01-01", "2023-02-01")}) ON day <= d GROUP BY user_id, d
"""

USER_DEVICES_CUMULATED_LOAD = f"""
SELECT user_id, browser_type, list(day ORDER BY day) AS active_days,
       DATE '2023-01-31' AS snapshot_date
FROM ({USER_BROWSER_DAYS}) WHERE day <= DATE '2023-01-31' GROUP BY user_id, browser_type
"""

HOSTS_CUMULATED_LOAD = f"""
SELECT host, list(day ORDER BY day) AS active_days, DATE '2023-02-01' AS snapshot_date
FROM ({_HOST_DAYS}) WHERE day <= DATE '2023-02-01' GROUP BY host
"""

USER_DEVICES_CUMULATED_BACKFILL = f"""
SELECT user_id, browser_type, list(day ORDER BY day) AS active_days, d AS snapshot_date
FROM ({USER_BROWSER_DAYS}) JOIN ({dates("2023-01-01", "2023-01-31")}) ON day <= d
GROUP BY user_id, browser_type, d
"""

HOSTS_CUMULATED_BACKFILL = f"""
SELECT host, list(day ORDER BY day) AS active_days, d AS snapshot_date
FROM ({_HOST_DAYS}) JOIN ({dates("2023-01-01", "2023-02-01")}) ON day <= d GROUP BY host, d
"""

USER_METRIC_ARRAYS_UPSERT = f"""
SELECT user_id, month_start, 'site_hits' AS metric_name,
       list(hits::DOUBLE ORDER BY day) AS metric_array
FROM ({month_grid_sql("user_id", "2023-02-03")}) GROUP BY user_id, month_start
"""

HOST_ACTIVITY_REDUCED_LOAD = host_arrays_sql("2023-02-03")

METRIC_ARRAY_LENGTH_AUDIT = f"""
SELECT month_start, len(metric_array)::INT AS array_length, count(*) AS n_rows
FROM ({USER_METRIC_ARRAYS_UPSERT}) GROUP BY ALL
"""

SITE_HITS_DAILY_ROLLUP = f"""
SELECT 'site_hits' AS metric_name, day AS metric_date, sum(hits)::DOUBLE AS metric_value
FROM ({month_grid_sql("user_id", "2023-02-03")}) GROUP BY day
"""

SITE_HITS_MONTHLY_TOTALS = f"""
SELECT metric_name, date_trunc('month', metric_date)::DATE AS month_start,
       list(metric_value ORDER BY metric_date) AS metric_array
FROM ({SITE_HITS_DAILY_ROLLUP}) GROUP BY 1, 2
"""


def _load_counts_sql(
    table_name: str, source_sql: str, key: str, start_expr: str
) -> str:
    return f"""
    SELECT '{table_name}' AS table_name, d AS load_date,
           count(DISTINCT {key}) FILTER (day IS NOT NULL) AS n_rows, count(day) AS total
    FROM ({dates("2023-01-30", "2023-02-01")}) LEFT JOIN ({source_sql}) ON day BETWEEN {start_expr} AND d
    GROUP BY d"""


_EVER = "DATE '0001-01-01'"
_THIS_MONTH = "date_trunc('month', d)"

ACTIVITY_TABLES_CATCH_UP = " UNION ALL ".join(
    _load_counts_sql(*table_args)
    for table_args in [
        ("users_cumulated", USER_DAYS, "user_id", _EVER),
        ("user_devices_cumulated", USER_BROWSER_DAYS, "(user_id, browser_type)", _EVER),
        ("hosts_cumulated", _HOST_DAYS, "host", _EVER),
        (
            "long_array_metrics",
            f"{HITS} AND user_id IS NOT NULL",
            "user_id",
            _THIS_MONTH,
        ),
        ("host_activity_reduced", f"{HITS} AND host IS NOT NULL", "host", _THIS_MONTH),
    ]
)

LATE_EVENTS_REPAIR = f"""
SELECT host, day AS event_date, count(*) FILTER (NOT late) AS hits_before, count(*) AS hits_after,
       count(DISTINCT user_id) FILTER (NOT late) AS visitors_before,
       count(DISTINCT user_id) AS visitors_after
FROM (SELECT *, (received_date > day) IS TRUE AS late FROM ({HITS}))
WHERE host IS NOT NULL AND day <= DATE '2023-02-03'
GROUP BY host, day HAVING bool_or(late)
"""

HOSTS_TABLE_RESET_AND_RELOAD = f"""
WITH hosts AS (SELECT min(day) AS since FROM ({_HOST_DAYS}) GROUP BY host),
sizes AS (SELECT count(*) FILTER (since <= DATE '2023-01-31') AS earlier,
                 count(*) FILTER (since <= DATE '2023-02-01') AS later FROM hosts)
SELECT unnest([1, 2, 3, 4, 5]) AS stage_no,
       unnest(['created', 'loaded', 'emptied', 'reloaded', 'dropped']) AS stage,
       unnest([true, true, true, true, false]) AS table_exists,
       unnest([0, earlier + later, 0, later, NULL]) AS n_rows
FROM sizes
"""
