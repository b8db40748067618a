from tests.rows import make_actor_film_row, day, season

INPUTS = {
    "player_seasons": [
        season("Kai", 1995, 26),
        season("Lou", 2019, 15),
        season("Lou", 2019, 15),
        season("Lou", 2021, 21, gp=80),
        season("Max", 2022, None),
    ],
    "player_season_corrections": [
        season("Lou", 2020, 30, correction_id=2),
        season("Lou", 2020, 11, correction_id=1, delivered_date=day("07-03")),
        season("Max", 2022, 30, correction_id=3, is_withdrawn=True),
    ],
    "actor_films": [
        make_actor_film_row("Ann", 2003, 9),
        make_actor_film_row("Ann", 2003, 7, film="g"),
        make_actor_film_row("Bo", 2021, 9),
        make_actor_film_row(None, 1990, 5),
    ],
}

NULL_ATTRIBUTES = (None,) * 6
KAI = [(1995, None, 26, None, None)]
LOU_SEASONS = [(2019, None, 15, None, None), (2021, 80, 21, None, None)]
MAX_SEASONS = [(2022, None, None, None, None)]
ANNS_FILMS = [("f", 10, 9, "fAnn2003"), ("g", 10, 7, "gAnn2003")]

EXPECTED = {
    "players_cumulative_load": [
        ("Kai", *NULL_ATTRIBUTES, KAI, "A", 27, 2022),
        ("Lou", *NULL_ATTRIBUTES, LOU_SEASONS, "B", 1, 2022),
        ("Max", *NULL_ATTRIBUTES, MAX_SEASONS, "F", 0, 2022),
    ],
    "players_snapshot_lookup": [("Kai", KAI, "A", 5, 2000)],
    "players_history_unnest": [
        ("Kai", 1, *KAI[0]),
        ("Lou", 1, *LOU_SEASONS[0]),
        ("Lou", 2, *LOU_SEASONS[1]),
        ("Max", 1, *MAX_SEASONS[0]),
    ],
    "players_grade_distribution": [
        ("A", 1, 1, 0),
        ("B", 2, 1, 0),
        ("C", 3, 0, 0),
        ("D", 4, 0, 0),
        ("E", 5, 0, 0),
        ("F", 6, 1, 1),
    ],
    "players_streaks": [
        ("Lou", 2019, "average", True, None, None, 0, 0),
        ("Lou", 2020, "average", False, "average", True, 1, 1),
        ("Lou", 2021, "star", True, "average", False, 1, 2),
    ],
    "players_scd_restatement": [
        ("Lou", "average", True, 2019, 2020, 2022, True),
        ("Lou", "star", True, 2021, 2021, 2022, False),
        ("Lou", "star", False, 2022, 2022, 2022, False),
    ],
    "top_scoring_seasons": [
        (1, "Kai", 1995, None, 26),
        (2, "Lou", 2021, 80, 21),
        (3, "Lou", 2019, None, 15),
    ],
    "actors_backfill": [
        *(
            ("Ann", "1", ANNS_FILMS, "good", year == 2003, year)
            for year in range(2003, 2022)
        ),
        ("Bo", "1", [("f", 10, 9, "fBo2021")], "star", True, 2021),
    ],
    "actors_snapshot_lookup": [("Ann", "1", "good", 2004, False)],
    "actors_scd_changes": [
        ("Ann", "1", "unchanged", "good", False, 2004, "good", False),
        ("Bo", "1", "new", None, None, None, "star", True),
    ],
    "actor_class_transitions": [
        ("good", True, "good", False, 1, 1.0),
        ("good", False, "good", False, 17, 1.0),
    ],
    "film_year_coverage": [
        (2003, 2, 1, 8.0),
        *((year, 0, 0, None) for year in range(2004, 2021)),
        (2021, 1, 1, 9.0),
    ],
}
