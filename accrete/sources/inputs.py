"""Schemas of the raw inputs, and helpers to read them from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "player_seasons": """
        player_name string, height string, college string, country string,
        draft_year string, draft_round string, draft_number string,
        season int, gp int, pts float, reb float, ast float""",
    "player_season_corrections": """
        correction_id bigint, player_name string, height string, college string, country string,
        draft_year string, draft_round string, draft_number string,
        season int, gp int, pts float, reb float, ast float,
        is_withdrawn boolean, delivered_date date""",
    "actor_films": """
        actor string, actorid string, film string, film_year int,
        votes int, rating float, filmid string""",
    "games": """
        game_id bigint, game_date_est date, season int,
        home_team_id bigint, visitor_team_id bigint,
        pts_home int, pts_away int, home_team_wins int""",
    "game_details": """
        game_id bigint, team_id bigint, team_abbreviation string, team_city string,
        player_id bigint, player_name string, nickname string,
        start_position string, comment_text string, min_played string,
        fgm int, fga int, fg_pct float, fg3m int, fg3a int, fg3_pct float,
        ftm int, fta int, ft_pct float, oreb int, dreb int, reb int,
        ast int, stl int, blk int, turnovers int, pf int, pts int, plus_minus int""",
    "teams": """
        team_id bigint, abbreviation string, nickname string, city string,
        arena string, yearfounded int, headcoach string""",
    "web_events": """
        user_id decimal(20,0), device_id decimal(20,0), host string, url string,
        event_time string, received_date date""",
    "devices": "device_id decimal(20,0), browser_type string",
    "mutations": "sample_name string, plate_code string, "
    + ", ".join(f"m{i:02} int" for i in range(1, 17)),
    "outcome_probs": "pair_id bigint, side string, outcome int, prob double",
    "matrix_rows": """
        row_id bigint, row_label string, xs array<double>, ys array<double>,
        ints array<int>, numerals array<string>""",
    "text_lines": "file_name string, line_no bigint, line_text string",
    "price_ticks": "tick_id bigint, price double, shares int",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of a raw input, which is either a Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw input with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))
