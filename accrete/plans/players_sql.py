"""DuckDB SQL equivalents of the player jobs, run against views named after the raw inputs."""

_ATTRIBUTES = [
    "height",
    "college",
    "country",
    "draft_year",
    "draft_round",
    "draft_number",
]
_LATEST_ATTRIBUTES = ", ".join(
    f"arg_max({name}, season) AS {name}" for name in _ATTRIBUTES
)
_MAX_ATTRIBUTES = ", ".join(f"max({name}) AS {name}" for name in _ATTRIBUTES)
_SEASON_STATS = "list(struct_pack(season, gp, pts, reb, ast) ORDER BY season)"


def scoring_class(pts: str) -> str:
    return f"""CASE WHEN isnan({pts}) THEN 'bad' WHEN {pts} > 20 THEN 'star'
        WHEN {pts} > 15 THEN 'good' WHEN {pts} > 10 THEN 'average' ELSE 'bad' END"""


def _snapshots_sql(
    start_season: int, end_season: int, source: str = "player_seasons"
) -> str:
    return f"""
    SELECT * EXCLUDE (y, pts, last_season),
           CASE WHEN isnan(pts) THEN 'F' WHEN pts > 25 THEN 'A' WHEN pts > 20 THEN 'B'
                WHEN pts > 15 THEN 'C' WHEN pts > 10 THEN 'D' WHEN pts > 5 THEN 'E'
                ELSE 'F' END AS scoring_grade,
           y::INT - last_season AS years_since_last_season, y::INT AS current_season
    FROM (SELECT player_name, y, {_LATEST_ATTRIBUTES}, {_SEASON_STATS} AS season_stats,
                 last(pts ORDER BY season) AS pts, max(season) AS last_season
          FROM (SELECT DISTINCT * FROM {source})
          JOIN generate_series({start_season}, {end_season}) years(y) ON season <= y
          GROUP BY player_name, y)"""


def _snapshot_sql(season: int) -> str:
    return _snapshots_sql(season, season)


def states(end_season: int, source: str = "player_seasons") -> str:
    return f"""
    SELECT player_name, y::INT AS current_season, {_SEASON_STATS} AS season_stats,
           {scoring_class("last(pts ORDER BY season)")} AS scoring_class,
           (y - max(season))::INT AS years_since_last_season, max(season) = y AS is_active
    FROM (SELECT DISTINCT * FROM {source} WHERE season >= 1996)
    JOIN generate_series(1996, {end_season}) years(y) ON season <= y
    GROUP BY player_name, y"""


def _scd_history_sql(end_season: int, source: str = "player_seasons") -> str:
    return f"""
    SELECT player_name, scoring_class, is_active, min(y) AS start_season, max(y) AS end_season,
           {end_season} AS current_season
    FROM (SELECT *, current_season AS y, current_season - row_number() OVER (
                     PARTITION BY player_name, scoring_class, is_active ORDER BY current_season
                 ) AS island
          FROM ({states(end_season, source)}))
    GROUP BY player_name, scoring_class, is_active, island"""


PLAYERS_CUMULATIVE_LOAD = _snapshot_sql(2022)

PLAYERS_CUMULATIVE_BACKFILL = f"""
SELECT fixed.*, season_stats, scoring_class, years_since_last_season, current_season, is_active
FROM ({states(2022)})
JOIN (SELECT player_name, {_MAX_ATTRIBUTES}
      FROM player_seasons WHERE season BETWEEN 1996 AND 2022 GROUP BY 1) fixed USING (player_name)
"""

PLAYERS_SNAPSHOT_LOOKUP = f"""
SELECT player_name, season_stats, scoring_grade, years_since_last_season, current_season
FROM ({_snapshot_sql(2000)}) WHERE player_name LIKE 'Ka%'
"""

PLAYERS_IMPROVEMENT_RATIO = f"""
SELECT player_name, season_stats[1].pts AS first_season_pts,
       season_stats[-1].pts AS latest_season_pts,
       latest_season_pts::DOUBLE / if(first_season_pts = 0, 1, first_season_pts::DOUBLE)
           AS improvement_ratio
FROM ({_snapshot_sql(2022)}) WHERE scoring_grade IN ('A', 'B')
"""

PLAYERS_HISTORY_UNNEST = """
SELECT player_name, row_number() OVER (PARTITION BY player_name ORDER BY season)::INT AS entry_no,
       season, gp, pts, reb, ast
FROM (SELECT DISTINCT * FROM player_seasons WHERE season <= 2022)
"""

PLAYERS_STREAKS = f"""
WITH states AS ({states(2021)}),
compared AS (
    SELECT now.player_name, now.current_season, now.scoring_class, now.is_active,
           was.scoring_class AS previous_scoring_class, was.is_active AS previous_is_active,
           coalesce(now.scoring_class <> was.scoring_class OR now.is_active <> was.is_active,
                    false)::INT AS change_indicator
    FROM states now LEFT JOIN states was
      ON was.player_name = now.player_name AND was.current_season = now.current_season - 1)
SELECT *, sum(change_indicator) OVER (PARTITION BY player_name ORDER BY current_season)::INT
              AS streak_identifier
FROM compared
"""

PLAYERS_SCD_BACKFILL = _scd_history_sql(2021)

PLAYERS_SCD_INCREMENTAL = _scd_history_sql(2022)

_CORRECTION_CTES = """winners AS (
    FROM player_season_corrections QUALIFY row_number() OVER (
        PARTITION BY player_name, season
        ORDER BY delivered_date DESC NULLS LAST, correction_id DESC) = 1),
corrected AS (
    FROM player_seasons ANTI JOIN winners USING (player_name, season)
    UNION ALL BY NAME FROM winners WHERE is_withdrawn IS NOT TRUE)"""

PLAYERS_CORRECTIONS_RUN = f"""
WITH {_CORRECTION_CTES},
was AS ({_snapshots_sql(1996, 2022, "player_seasons WHERE season >= 1996")}),
now AS ({_snapshots_sql(1996, 2022, "corrected WHERE season >= 1996")})
SELECT player_name, current_season,
       CASE WHEN was.scoring_grade IS NULL THEN 'inserted'
            WHEN now.scoring_grade IS NULL THEN 'deleted' ELSE 'updated' END AS change_type,
       now.* EXCLUDE (player_name, current_season)
FROM was FULL JOIN now USING (player_name, current_season) WHERE was IS DISTINCT FROM now
"""

PLAYERS_SCD_RESTATEMENT = f"""
WITH {_CORRECTION_CTES},
was AS ({_scd_history_sql(2022)}), now AS ({_scd_history_sql(2022, "corrected")})
SELECT *, false AS is_restated FROM (FROM now INTERSECT FROM was)
UNION ALL SELECT *, true FROM (FROM now EXCEPT FROM was)
"""

TOP_SCORING_SEASONS = """
SELECT row_number() OVER (ORDER BY pts DESC, player_name, season)::INT AS place,
       player_name, season, gp, pts
FROM (SELECT DISTINCT * FROM player_seasons WHERE NOT isnan(pts))
QUALIFY place <= 100
"""

PLAYERS_GRADE_DISTRIBUTION = f"""
SELECT scoring_grade, ordinal, count(player_name) AS n_players,
       count(*) FILTER (years_since_last_season = 0) AS n_active
FROM (VALUES ('A', 1), ('B', 2), ('C', 3), ('D', 4), ('E', 5), ('F', 6))
     grades(scoring_grade, ordinal)
LEFT JOIN ({_snapshot_sql(2022)}) USING (scoring_grade)
GROUP BY scoring_grade, ordinal
"""
