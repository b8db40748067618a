"""DuckDB SQL equivalent of the yearly dimension load, using views named after the raw inputs."""

from accrete.plans import actors_sql, players_sql

DIMENSIONS_YEARLY_RUN = f"""
WITH states(dimension, member, year, class_name, is_active) AS (
    SELECT 'players', [player_name], current_season, scoring_class, is_active
    FROM ({players_sql.states(2022)})
    UNION ALL
    SELECT 'actors', [actor_name, actor_id], current_year, quality_class, is_active
    FROM ({actors_sql.states(2022)})),
compared AS (
    SELECT *, lag(year) OVER life IS NULL AS is_new,
           lag(class_name) OVER life <> class_name OR lag(is_active) OVER life <> is_active AS moved
    FROM states WINDOW life AS (PARTITION BY dimension, member ORDER BY year)),
grid AS (
    FROM unnest(['players', 'actors']) a(dimension), unnest([2021, 2022]) b(load_year),
         unnest(['star', 'good', 'average', 'bad']) c(class_name),
         unnest([true, false]) d(is_active))
SELECT dimension, load_year, class_name, is_active,
       count(*) FILTER (year = load_year) AS n_members,
       count(*) FILTER (year = load_year AND is_new) AS n_new,
       count(*) FILTER (year = load_year AND moved) AS n_changed,
       count(*) FILTER (year <= load_year AND (is_new OR moved)) AS n_runs
FROM grid LEFT JOIN compared USING (dimension, class_name, is_active) GROUP BY ALL
"""
