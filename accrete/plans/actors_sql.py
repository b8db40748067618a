"""DuckDB SQL equivalents of the actor jobs, over views named after the raw inputs."""

_ACTIVE_YEARS = """
    SELECT actor AS actor_name, actorid AS actor_id, film_year,
           list(struct_pack(film, votes, rating, filmid) ORDER BY filmid) AS films,
           CASE WHEN sum(tenths) > 80 * count(tenths) THEN 'star'
                WHEN sum(tenths) > 70 * count(tenths) THEN 'good'
                WHEN sum(tenths) > 60 * count(tenths) THEN 'average'
                ELSE 'bad' END AS quality_class
    FROM (SELECT *, round(rating::DOUBLE * 10)::BIGINT AS tenths FROM actor_films)
    WHERE actor IS NOT NULL AND film_year IS NOT NULL
    GROUP BY actor, actorid, film_year"""


def states(end_year: int | str) -> str:
    return f"""
    WITH active AS ({_ACTIVE_YEARS}),
    years AS (SELECT actor_name, actor_id, unnest(generate_series(min(film_year), {end_year})) AS y
              FROM active GROUP BY actor_name, actor_id)
    SELECT years.actor_name, years.actor_id, films, quality_class,
           film_year = y AS is_active, y::INT AS current_year
    FROM years ASOF JOIN active
      ON years.actor_name = active.actor_name AND years.actor_id = active.actor_id
     AND y >= film_year"""


def _scd_history_sql(end_year: int) -> str:
    return f"""
    SELECT actor_name, actor_id, quality_class, is_active,
           min(y) AS start_date, max(y) AS end_date, {end_year} AS current_year
    FROM (SELECT *, current_year AS y, current_year - row_number() OVER (
                     PARTITION BY actor_name, actor_id, quality_class, is_active
                     ORDER BY current_year) AS island
          FROM ({states(end_year)}))
    GROUP BY actor_name, actor_id, quality_class, is_active, island"""


ACTORS_YEARLY_LOAD = f"SELECT * FROM ({states(2021)}) WHERE current_year = 2021"

ACTORS_BACKFILL = states("(SELECT max(film_year) FROM active)")

ACTORS_SCD_BACKFILL = _scd_history_sql(2020)

ACTORS_SCD_INCREMENTAL = _scd_history_sql(2021)

ACTORS_SCD_CHANGES = f"""
SELECT actor_name, actor_id,
       CASE WHEN was.start_date IS NULL THEN 'new'
            WHEN was.quality_class = now.quality_class AND was.is_active = now.is_active
            THEN 'unchanged' ELSE 'changed' END AS change_type,
       was.quality_class AS old_quality_class, was.is_active AS old_is_active,
       was.start_date AS old_start_date, now.quality_class, now.is_active
FROM ({ACTORS_YEARLY_LOAD}) now
LEFT JOIN (SELECT * FROM ({_scd_history_sql(2020)}) WHERE end_date = 2020) was USING (actor_name, actor_id)
"""

ACTOR_CLASS_TRANSITIONS = f"""
WITH states AS ({states(2021)}),
moves AS (
    SELECT was.quality_class AS from_class, was.is_active AS from_active,
           now.quality_class AS to_class, now.is_active AS to_active, count(*) AS n_moves
    FROM states was JOIN states now USING (actor_name, actor_id)
    WHERE now.current_year = was.current_year + 1
    GROUP BY ALL)
SELECT *, n_moves / sum(n_moves) OVER (PARTITION BY from_class, from_active) AS share FROM moves
"""

ACTORS_SNAPSHOT_LOOKUP = f"""
SELECT actor_name, actor_id, quality_class, current_year, is_active
FROM ({states(2004)}) WHERE current_year = 2004
"""

FILM_YEAR_COVERAGE = """
WITH credits AS (SELECT * FROM actor_films WHERE actor IS NOT NULL),
years AS (SELECT unnest(generate_series(min(film_year), max(film_year)))::INT AS y FROM credits)
SELECT y AS film_year, count(filmid) AS n_credits,
       count(DISTINCT (actor, actorid)) FILTER (filmid IS NOT NULL) AS n_actors,
       avg(round(rating::DOUBLE, 1)) AS mean_rating
FROM years LEFT JOIN credits ON credits.film_year = y GROUP BY y
"""
