"""DuckDB SQL for the streaming jobs' final results, over views named after the raw inputs."""

from accrete.plans.activity_loads_sql import USER_BROWSER_DAYS, host_arrays_sql
from accrete.plans.mutations_sql import CLASS_SCORES

STREAM_EVEN_SQUARES = """
SELECT tick_id, shares::BIGINT * shares AS square FROM price_ticks WHERE shares % 2 = 0
"""

PRICE_STREAM_SINK = """
SELECT tick_id, price, CASE WHEN isfinite(price) THEN printf('%.2f', price) END AS line
FROM price_ticks
"""

STREAM_USER_DEVICES_CUMULATED = f"""
SELECT user_id, browser_type, list(day ORDER BY day) AS active_days
FROM ({USER_BROWSER_DAYS}) GROUP BY user_id, browser_type
"""

STREAM_HOST_ACTIVITY_REDUCED = host_arrays_sql("9999-12-31")

STREAM_PLAYER_SEASON_POINTS = """
SELECT player_id, season, count(*) AS n_facts, sum(pts)::BIGINT AS total_points
FROM (SELECT game_id, player_id, max(pts) AS pts
      FROM game_details GROUP BY game_id, team_id, player_id)
JOIN games USING (game_id) WHERE game_date_est IS NOT NULL GROUP BY player_id, season
"""

STREAM_INFORMATION_GAIN = f"""
SELECT feature, n_samples, round(information / ln(2), 9) AS gain FROM ({CLASS_SCORES})
"""
