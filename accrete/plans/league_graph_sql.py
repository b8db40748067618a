"""DuckDB reference queries for the graph jobs, run on views named after the raw inputs."""

from accrete.plans.box_scores_sql import DEDUPLICATED_TEAMS, deduplicated_details_sql

_APPEARANCES = deduplicated_details_sql("game_id, player_id")

_PLAYER_PAIRS = f"""
    WITH listed AS ({_APPEARANCES})
    SELECT game_id, me.player_id, other.player_id AS other_id, me.pts, other.pts AS other_pts,
           (me.team_abbreviation = other.team_abbreviation) IS TRUE AS together
    FROM listed me JOIN listed other USING (game_id) WHERE me.player_id <> other.player_id"""


def _player_edge_columns_sql(edge_type: str, target: str, target_type: str) -> str:
    return f"""player_id::TEXT AS subject_identifier, 'player' AS subject_type,
       {target}::TEXT AS object_identifier, '{target_type}' AS object_type,
       {edge_type} AS edge_type"""


GRAPH_GAME_VERTICES = """
SELECT game_id::TEXT AS identifier, 'game' AS type,
       to_json(struct_pack(pts_home, pts_away, winning_team :=
           if(home_team_wins = 1, home_team_id, visitor_team_id)))::TEXT AS properties
FROM games
"""

GRAPH_TEAM_VERTICES = f"""
SELECT team_id::TEXT AS identifier, 'team' AS type,
       to_json(struct_pack(abbreviation, nickname, city, arena, year_founded := yearfounded))::TEXT
           AS properties
FROM ({DEDUPLICATED_TEAMS})
"""

GRAPH_PLAYER_VERTICES = f"""
SELECT player_id::TEXT AS identifier, 'player' AS type,
       to_json(struct_pack(player_name := max(player_name), number_of_games := count(*),
                           total_points := sum(pts)::BIGINT,
                           teams := list_sort(list(DISTINCT team_id))))::TEXT AS properties
FROM ({_APPEARANCES}) GROUP BY player_id
"""

GRAPH_PLAYS_IN_EDGES = f"""
SELECT {_player_edge_columns_sql("'plays_in'", "game_id", "game")},
       to_json(struct_pack(start_position, pts, team_id, team_abbreviation))::TEXT AS properties
FROM ({_APPEARANCES})
"""

GRAPH_PLAYS_ON_EDGES = f"""
SELECT {_player_edge_columns_sql("'plays_on'", "team_id", "team")},
       to_json(struct_pack(num_games := count(*), total_points := sum(pts)::BIGINT))::TEXT
           AS properties
FROM ({_APPEARANCES}) GROUP BY player_id, team_id
"""

GRAPH_PLAYER_PAIR_EDGES = f"""
SELECT {_player_edge_columns_sql("if(together, 'shares_team', 'plays_against')", "other_id", "player")},
       to_json(struct_pack(num_games := count(*), subject_points := sum(pts)::BIGINT,
                           object_points := sum(other_pts)::BIGINT))::TEXT AS properties
FROM ({_PLAYER_PAIRS}) WHERE player_id > other_id GROUP BY player_id, other_id, together
"""

_VERTICES = " UNION ALL ".join(
    [GRAPH_GAME_VERTICES, GRAPH_TEAM_VERTICES, GRAPH_PLAYER_VERTICES]
)

PROPERTY_GRAPH_BUILD = f"""
SELECT 'vertex' AS element, type AS type_name, count(*) AS n_rows FROM ({_VERTICES}) GROUP BY type
UNION ALL
SELECT 'edge', edge_type, count(*)
FROM ({GRAPH_PLAYS_IN_EDGES} UNION ALL {GRAPH_PLAYER_PAIR_EDGES}) GROUP BY edge_type
"""

PLAYER_NETWORK_DEGREES = f"""
WITH contacts AS (
    SELECT player_id, other_id, together, count(*) AS n FROM ({_PLAYER_PAIRS}) GROUP BY ALL)
SELECT player_id, n_games,
       count(*) FILTER (together) AS n_teammates, count(*) FILTER (NOT together) AS n_opponents,
       first(other_id ORDER BY n DESC, other_id) FILTER (together) AS closest_teammate_id,
       coalesce(max(n) FILTER (together), 0) AS games_together
FROM (SELECT player_id, count(*) AS n_games FROM ({_APPEARANCES}) GROUP BY player_id)
LEFT JOIN contacts USING (player_id)
GROUP BY player_id, n_games
"""

GRAPH_DANGLING_EDGES = f"""
SELECT game_id::TEXT AS identifier, 'game' AS type, count(*) AS n_edges
FROM ({_APPEARANCES}) WHERE game_id NOT IN (SELECT game_id FROM games) GROUP BY game_id
UNION ALL
SELECT team_id::TEXT, 'team', count(DISTINCT player_id)
FROM ({_APPEARANCES}) WHERE team_id NOT IN (SELECT team_id FROM teams) GROUP BY team_id
"""

PROPERTY_GRAPH_SEASON_LOAD = f"""
SELECT player_id::TEXT AS subject_identifier, other_id::TEXT AS object_identifier,
       if(together, 'shares_team', 'plays_against') AS edge_type,
       count(*) FILTER (season IS DISTINCT FROM 2022) AS games_before, count(*) AS num_games,
       sum(pts)::BIGINT AS subject_points, sum(other_pts)::BIGINT AS object_points
FROM ({_PLAYER_PAIRS}) LEFT JOIN games USING (game_id)
WHERE player_id > other_id GROUP BY player_id, other_id, together HAVING games_before < num_games
"""
