from tests.rows import day, game, line, season

KAI = {"player_name": "Kai", "team_abbreviation": "AYR"}

INPUTS = {
    "games": [
        game(1, home_team_id=1),
        game(2, "01-02", 2021, home_team_id=2),
        game(3, None, None),
    ],
    "teams": [
        (1, "AYR", None, None, None, None, coach) for coach in ("Zed", "Abe", None)
    ],
    "player_seasons": [season("Kai", 2022, 16)],
    "game_details": [
        line(1, 7, pts=10, fga=4, **KAI),
        line(1, 7, pts=10, fga=4, **KAI),
        line(1, 7, pts=12, fga=0, **KAI),
        line(2, 7, pts=12, **KAI),
        line(3, 7, pts=99, **KAI),
        line(1, 10, team=2, comment_text="DNP, NWT"),
        line(2, 10, team=2, pts=3, comment_text="dnd"),
    ],
}


def make_game_details_row(
    game_id, team_id, player_id, abbreviation, name, comment, fga, pts
):
    attributes = (
        game_id,
        team_id,
        abbreviation,
        None,
        player_id,
        name,
        None,
        None,
        comment,
    )
    return *attributes, None, None, fga, *[None] * 15, pts, None


EXPECTED = {
    "game_details_dedup": [
        make_game_details_row(1, 1, 7, "AYR", "Kai", None, 0, 12),
        make_game_details_row(2, 1, 7, "AYR", "Kai", None, None, 12),
        make_game_details_row(3, 1, 7, "AYR", "Kai", None, None, 99),
        make_game_details_row(1, 2, 10, None, None, "DNP, NWT", None, None),
        make_game_details_row(2, 2, 10, None, None, "dnd", None, 3),
    ],
    "game_details_duplicate_report": [(1, 1, 7, 3, 2)],
    "player_game_line_counts": [
        (7, 1, 3),
        (7, 2, 1),
        (7, 3, 1),
        (10, 1, 1),
        (10, 2, 1),
    ],
    "points_per_attempt": [
        *[(1, 1, 7, 2.5, None)] * 2,
        (1, 1, 7, None, "Cannot divide by zero"),
        *((*key, None, None) for key in [(2, 1, 7), (3, 1, 7), (1, 2, 10), (2, 2, 10)]),
    ],
    "fact_absence_counts": [(7, 2, 0, 0, 0), (10, 2, 1, 0, 1)],
    "fact_points_leaderboard": [
        ("Kai", True, 12, 1),
        ("Kai", False, 12, 1),
        (None, True, 3, 3),
    ],
    "fact_points_by_scoring_class": [
        (2022, "good", 1, 1, 12),
        (2022, "unknown", 1, 1, None),
        (2021, "unknown", 2, 2, 15),
    ],
    "fact_team_enrichment": [
        ("AYR", "Abe", day("01-01"), 1, 1, 7, "Kai", 12),
        ("AYR", "Abe", day("01-02"), 2, 1, 7, "Kai", 12),
    ],
    "graph_dangling_edges": [("2", "team", 1)],
    "player_network_degrees": [(7, 3, 0, 1, None, 0), (10, 2, 0, 1, None, 0)],
    "property_graph_season_load": [("10", "7", "plays_against", 1, 2, 3, 24)],
}
