"""DuckDB SQL equivalents of the engagement jobs, using views named after the raw inputs."""

from accrete.plans.activity_loads_sql import (
    USER_BROWSER_DAYS,
    USER_DAYS,
    USER_DEVICES_CUMULATED_LOAD,
    dates,
)

_JANUARY = dates("2023-01-01", "2023-01-31")

USER_ACTIVITY_BITMAP = f"""
SELECT user_id,
       sum(CASE WHEN age <= 30 THEN 2 ** (31 - age) ELSE 0 END)::BIGINT AS activity_bits,
       lpad(bin(activity_bits), 32, '0') AS bit_user_active,
       sum(CASE WHEN age BETWEEN 1 AND 30 THEN 2 ** (32 - age) ELSE 0 END)::BIGINT AS prior_bits,
       min(age) <= 30 AS dim_is_monthly_active, min(age) = 0 AS active_on_last_day
FROM (SELECT user_id, DATE '2023-01-31' - day AS age FROM ({USER_DAYS}))
WHERE age >= 0 GROUP BY user_id
"""

USER_DEVICES_DATELIST_INT = f"""
SELECT user_id, browser_type,
       sum(if(day >= DATE '2023-01-01', 2 ** (day(day) - 1), 0))::BIGINT AS datelist_int,
       lpad(bin(datelist_int), 32, '0') AS datelist_bits
FROM ({USER_BROWSER_DAYS}) WHERE day <= DATE '2023-01-31' GROUP BY user_id, browser_type
"""

USER_DEVICES_DATELIST_MAP = f"""
SELECT user_id, map_from_entries(list((browser_type, active_days) ORDER BY browser_type))
                    AS device_activity_datelist, snapshot_date
FROM ({USER_DEVICES_CUMULATED_LOAD}) GROUP BY user_id, snapshot_date
"""

ROLLING_ACTIVE_USERS = f"""
SELECT d AS snapshot_date,
       count(DISTINCT user_id) FILTER (d - day < 1) AS daily_users,
       count(DISTINCT user_id) FILTER (d - day < 7) AS weekly_users,
       count(DISTINCT user_id) FILTER (d - day < 31) AS monthly_users,
       count(DISTINCT user_id) AS known_users
FROM ({_JANUARY}) LEFT JOIN ({USER_DAYS}) ON day <= d GROUP BY d
"""

USER_ACTIVITY_RUNS = f"""
WITH states AS (
    SELECT user_id, d, max(day) = d AS is_active
    FROM ({USER_DAYS}) JOIN ({_JANUARY}) ON day BETWEEN DATE '2023-01-01' AND d
    GROUP BY user_id, d),
islands AS (
    SELECT *, day(d) - row_number() OVER (PARTITION BY user_id, is_active ORDER BY d) AS island
    FROM states)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY min(d)) - 1)::INT
                    AS streak_identifier, is_active, min(d) AS start_date, max(d) AS end_date
FROM islands GROUP BY user_id, is_active, island
"""

ACTIVITY_DAY_INFORMATION_GAIN = f"""
WITH users AS (
    SELECT list(day) AS days FROM ({USER_DAYS}) WHERE day <= DATE '2023-01-31' GROUP BY user_id),
features AS ({dates("2023-01-01", "2023-01-30")}),
cells AS (
    SELECT d, list_contains(days, d) AS x, list_contains(days, DATE '2023-01-31') AS y,
           count(*) AS n
    FROM users, features GROUP BY ALL),
terms AS (
    SELECT *, n / sum(n) OVER (PARTITION BY d) * log2(n * sum(n) OVER (PARTITION BY d)
              / sum(n) OVER (PARTITION BY d, x) / sum(n) OVER (PARTITION BY d, y)) AS term
    FROM cells),
gains AS (
    SELECT d AS feature_date, coalesce(sum(n) FILTER (x), 0)::BIGINT AS n_active,
           coalesce(sum(n) FILTER (x AND y), 0)::BIGINT AS n_both,
           round(coalesce(sum(term), 0), 9) AS gain
    FROM features LEFT JOIN terms USING (d) GROUP BY d)
SELECT *, row_number() OVER (ORDER BY gain DESC, feature_date)::INT AS place FROM gains
"""

USER_GROWTH_ACCOUNTING = f"""
WITH states AS (
    SELECT d, bool_or(day = d) AS today, bool_or(day = d - 1) AS yesterday, min(day) < d AS before
    FROM ({dates("2023-01-01", "2023-01-31")}) LEFT JOIN ({USER_DAYS}) ON day <= d
    GROUP BY d, user_id)
SELECT d AS snapshot_date, count(*) FILTER (today AND NOT before) AS new_users,
       count(*) FILTER (today AND yesterday) AS retained_users,
       count(*) FILTER (today AND before AND NOT yesterday) AS resurrected_users,
       count(*) FILTER (yesterday AND NOT today) AS churned_users,
       count(*) FILTER (today) AS active_users
FROM states GROUP BY d
"""

USER_RETENTION_COHORTS = f"""
WITH days AS (
    SELECT user_id, day AS active_date, min(day) OVER (PARTITION BY user_id) AS cohort_date
    FROM ({USER_DAYS}) WHERE day <= DATE '2023-01-31'),
sizes AS (SELECT cohort_date, count(DISTINCT user_id) AS cohort_size FROM days GROUP BY cohort_date)
SELECT cohort_date, active_date, (active_date - cohort_date)::INT AS days_since_first, cohort_size,
       count(*) AS n_active, count(*) / cohort_size AS retention
FROM days JOIN sizes USING (cohort_date) GROUP BY cohort_date, active_date, cohort_size
"""
