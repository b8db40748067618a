"""DuckDB SQL equivalents of the maintenance jobs, over views named after the raw inputs."""

from accrete.plans.activity_loads_sql import USER_BROWSER_DAYS, dates, month_grid_sql
from accrete.plans.traffic_sql import BROWSER_HITS, HITS

# One row per hit and date-list table that includes it, with that table's key columns.
_DATE_LIST_HITS = f"""
    SELECT 'users_cumulated' AS table_name, user_id::TEXT AS user_id, NULL::TEXT AS browser_type,
           NULL::TEXT AS host, day, received_date
    FROM ({HITS}) WHERE user_id IS NOT NULL
    UNION ALL
    SELECT 'user_devices_cumulated', user_id::TEXT, browser_type, NULL, day, received_date
    FROM ({BROWSER_HITS}) WHERE user_id IS NOT NULL
    UNION ALL
    SELECT 'hosts_cumulated', NULL, NULL, host, day, received_date
    FROM ({HITS}) WHERE user_id IS NOT NULL AND host IS NOT NULL"""


def _nightly_counts_sql(run_date: str) -> str:
    as_of_filter = (
        f"day <= DATE '{run_date}' AND (received_date > DATE '{run_date}') IS NOT TRUE"
    )
    date_list_queries = [
        f"""SELECT '{table_name}', count(DISTINCT (user_id, browser_type, host)),
                   count(DISTINCT (user_id, browser_type, host, day))
            FROM ({_DATE_LIST_HITS}) WHERE table_name = '{table_name}' AND {as_of_filter}"""
        for table_name in (
            "users_cumulated",
            "user_devices_cumulated",
            "hosts_cumulated",
        )
    ]
    hit_count_queries = [
        f"""SELECT '{table_name}', count(DISTINCT ({key}, date_trunc('month', day))), count(*)
            FROM ({HITS}) WHERE {key} IS NOT NULL AND {as_of_filter}"""
        for table_name, key in (
            ("long_array_metrics", "user_id"),
            ("host_activity_reduced", "host"),
            ("web_events_by_day", "day"),
        )
    ]
    counts_sql = " UNION ALL ".join(date_list_queries + hit_count_queries)
    return f"SELECT DATE '{run_date}' AS night, * FROM ({counts_sql}) counts(table_name, n_keys, total)"


def _stage_report_sql(stage: str, end_date: str) -> str:
    return f"""
    SELECT '{stage}' AS stage, 'user_devices_cumulated' AS table_name,
           DATE '{end_date}' AS loaded_through,
           count(DISTINCT (user_id, browser_type, d)) AS n_rows, count(*) AS n_entries
    FROM ({USER_BROWSER_DAYS}) JOIN ({dates("2023-01-29", end_date)}) ON day <= d
    UNION ALL
    SELECT '{stage}', 'long_array_metrics', DATE '{end_date}',
           count(DISTINCT (user_id, month_start)), count(*)
    FROM ({month_grid_sql("user_id", end_date)})"""


ACTIVITY_NIGHTLY_RUN = (
    f"{_nightly_counts_sql('2023-01-31')} UNION ALL {_nightly_counts_sql('2023-02-01')}"
)

DATE_LISTS_LATE_REPLAY = f"""
WITH days AS (
    SELECT * EXCLUDE (received_date), bool_and((received_date > day) IS TRUE) AS only_late
    FROM ({_DATE_LIST_HITS}) WHERE day <= DATE '2023-02-03' GROUP BY ALL)
SELECT table_name, user_id, browser_type, host,
       list(day ORDER BY day) FILTER (only_late) AS added_days,
       (count(*) FILTER (NOT only_late))::INT AS days_before, count(*)::INT AS days_after,
       (DATE '2023-02-04' - greatest(min(day) FILTER (only_late), DATE '2023-01-01'))::INT
           AS n_snapshots
FROM days GROUP BY table_name, user_id, browser_type, host HAVING bool_or(only_late)
"""

ACTIVITY_TABLES_REWIND = f"""
{_stage_report_sql("loaded", "2023-02-01")}
UNION ALL {_stage_report_sql("rewound", "2023-01-30")}
UNION ALL SELECT 'emptied', unnest(['user_devices_cumulated', 'long_array_metrics']), NULL, 0, 0
UNION ALL {_stage_report_sql("reloaded", "2023-01-29")}
"""
