"""DuckDB SQL equivalents of the box score jobs, using views named after the raw inputs."""

from accrete.plans.players_sql import scoring_class


def deduplicated_details_sql(key: str) -> str:
    """Return SQL that keeps one row per key. DuckDB sorts rows column by column, nulls last."""
    return f"""
    SELECT * FROM game_details line
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY pts DESC NULLS LAST, line) = 1"""


DEDUPLICATED_TEAMS = """
    SELECT * FROM teams team QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY team) = 1"""

GAME_DETAILS_DEDUP = deduplicated_details_sql("game_id, team_id, player_id")

_FACTS = f"""
    SELECT * FROM ({GAME_DETAILS_DEDUP}) JOIN games USING (game_id)
    WHERE game_date_est IS NOT NULL"""

GAME_DETAILS_DUPLICATE_REPORT = """
SELECT game_id, team_id, player_id, count(*) AS n_rows, count(DISTINCT line) AS n_versions
FROM game_details line GROUP BY game_id, team_id, player_id HAVING count(*) > 1
"""

PLAYER_GAME_LINE_COUNTS = """
SELECT player_id, game_id, count(*) AS n_rows FROM game_details GROUP BY ALL
"""

START_POSITION_ENUM_CHECK = """
SELECT start_position,
       CASE WHEN start_position IN ('G', 'F', 'C') THEN 'valid'
            WHEN start_position IS NULL THEN 'missing' ELSE 'rejected' END AS status,
       CASE start_position WHEN 'G' THEN 1 WHEN 'F' THEN 2 WHEN 'C' THEN 3 END AS ordinal,
       count(*) AS n_rows
FROM game_details GROUP BY start_position
"""

POINTS_PER_ATTEMPT = """
SELECT game_id, team_id, player_id, pts / nullif(fga, 0) AS ratio,
       CASE WHEN fga = 0 THEN 'Cannot divide by zero' END AS error
FROM game_details
"""

FACT_GAME_DETAILS_LOAD = rf"""
SELECT game_date_est AS dim_game_date, season AS dim_season, team_id AS dim_team_id,
       game_id AS dim_game_id, team_id = home_team_id AS dim_is_playing_home,
       COLUMNS('^(player_id|player_name|start_position)$') AS 'dim_\1',
       (comment_text LIKE '%DNP%') IS TRUE AS dim_did_not_play,
       (comment_text LIKE '%DND%') IS TRUE AS dim_did_not_dress,
       (comment_text LIKE '%NWT%') IS TRUE AS dim_not_with_team,
       CASE WHEN regexp_full_match(min_played, '[0-9]+(\.[0-9]+)?(:[0-9]+(\.[0-9]+)?)?')
            THEN string_split(min_played, ':')[1]::DOUBLE
                 + coalesce(string_split(min_played, ':')[2]::DOUBLE, 0) / 60 END AS m_minutes,
       COLUMNS('^(fg3?[ma]|[od]?reb|ast|stl|blk|turnovers|pts|plus_minus)$') AS 'm_\1'
FROM ({_FACTS})
"""

FACT_PRIMARY_KEY_AUDIT = f"""
SELECT game_date_est AS dim_game_date, player_id AS dim_player_id, team_id AS dim_team_id,
       if(game_date_est IS NULL, 'null_key', 'repeated_key') AS violation, count(*) AS n_rows
FROM ({GAME_DETAILS_DEDUP}) JOIN games USING (game_id)
GROUP BY game_date_est, player_id, team_id HAVING game_date_est IS NULL OR count(*) > 1
"""

FACT_TEAM_ENRICHMENT = f"""
SELECT abbreviation, headcoach, game_date_est AS dim_game_date, game_id AS dim_game_id,
       team_id AS dim_team_id, player_id AS dim_player_id, player_name AS dim_player_name,
       pts AS m_pts
FROM ({_FACTS}) JOIN ({DEDUPLICATED_TEAMS}) USING (team_id)
"""

FACT_POINTS_LEADERBOARD = f"""
SELECT player_name AS dim_player_name, team_id = home_team_id AS dim_is_playing_home,
       sum(pts)::BIGINT AS most_pts, rank() OVER (ORDER BY sum(pts) DESC) AS place
FROM ({_FACTS}) WHERE pts IS NOT NULL GROUP BY 1, 2
"""

FACT_ABSENCE_COUNTS = f"""
SELECT player_id, count(*) AS n_listed,
       count(*) FILTER (comment_text LIKE '%DNP%') AS n_did_not_play,
       count(*) FILTER (comment_text LIKE '%DND%') AS n_did_not_dress,
       count(*) FILTER (comment_text LIKE '%NWT%') AS n_not_with_team
FROM ({_FACTS}) GROUP BY player_id
"""

FACT_POINTS_BY_SCORING_CLASS = f"""
WITH classified AS (
    SELECT fact.*, (SELECT last({scoring_class("played.pts")} ORDER BY played.season)
                    FROM player_seasons played
                    WHERE played.player_name = fact.player_name
                      AND played.season BETWEEN 1996 AND fact.season) AS in_force
    FROM ({_FACTS}) fact)
SELECT season, coalesce(in_force, 'unknown') AS scoring_class, count(*) AS n_facts,
       count(DISTINCT player_id) AS n_players, sum(pts)::BIGINT AS total_points
FROM classified GROUP BY ALL
"""
