"""Small synthetic raw input tables, made up mostly of edge cases and deliberately invalid data."""

import math
import random
from datetime import date, timedelta
from decimal import Decimal

NAN, INF = math.nan, math.inf

_random = random.Random(7)


def _pick(*choices):
    return _random.choice(choices)


def _with_duplicates(rows):
    rows = rows + _random.choices(rows, k=len(rows) // 4)
    _random.shuffle(rows)
    return rows


def _player_seasons():
    names = ["Kai", "Kai ", "kai", "Ka", "Éa", "\U0001f3c0", "\uff2b"]
    names += [f"P{number}" for number in range(12)]
    seasons = [1990, 1995, 1996, 1997, 1999, 2000, 2001, 2019, 2020, 2021, 2022, 2023]
    rows = [
        (
            name,
            *(
                _pick(None, "", "9", "10", "None", "\U0001f3c0", "\uff2b")
                for _ in range(6)
            ),
            season,
            _pick(None, 0, 82),
            _pick(None, NAN, 0, 5, 10, 15, 20, 20.1, 25, 25.5, 31, -1),
            _pick(None, 1.5),
            _pick(None, NAN, 2.5),
        )
        for name in names
        for season in _random.sample(seasons, _pick(1, 2, 5, 9))
    ]
    single_seasons = {"Early": 1991, "Rookie": 2022, "Late": 2024}
    rows += [
        {"player_name": name, "season": year, "pts": 22}
        for name, year in single_seasons.items()
    ]
    return _with_duplicates(rows)


def _actor_films():
    actors = [
        ("Ann", "1"),
        ("Ann", "2"),
        ("ann", "1"),
        (None, "3"),
        ("", "4"),
        ("Bo", "5"),
    ]
    rows = [
        (
            *_pick(*actors),
            _pick(None, "A", 'Say "b", twice'),
            _pick(None, 1969, 2010, 2011, 2012, 2017, 2018, 2019, 2020, 2021, 2023),
            _pick(None, 12),
            _pick(None, 5.9, 6, 6.1, 6.9, 7, 7.1, 7.9, 8, 8.1, 8.04, 9.5),
            f"f{number}",
        )
        for number in range(110)
    ]
    return rows + [
        ("New", "6", "A", 2021, 1, 9, "g1"),
        (None, "7", "A", 2040, 1, 9, "g2"),
    ]


def _games():
    game_dates = [
        None,
        date(2020, 1, 1),
        date(2020, 1, 1),
        date(2021, 5, 2),
        date(2021, 5, 3),
    ]
    return [
        (
            game_id,
            game_dates[game_id % 5],
            _pick(None, 1995, 2000, 2020, 2022, 2030),
            _pick(None, 1, 2),
            _pick(None, 2, 3),
            _pick(None, 99),
            _pick(None, 101),
            _pick(None, 0, 1, 2),
        )
        for game_id in range(1, 19)
    ]


def _game_details():
    minutes_played = [
        None,
        "",
        "12",
        "34:30",
        "34.000:30",
        "1:2.5",
        "17:xx",
        "0:21:40",
        "-3",
        ":45",
        "5:",
    ]
    rows = [
        {
            "game_id": _random.randint(1, 20),
            "team_id": _pick(1, 2, 3, 10),
            "team_abbreviation": _pick(None, "AAA", "AAA", "aaa", "BBB", ""),
            "team_city": _pick(None, "Ayr"),
            "player_id": _pick(2, 9, 10, 11, 100, -4, 2**40),
            "player_name": _pick(
                None, "Kai", "Kai ", "P1", "P2", "Early", 'Q "\\" é\t'
            ),
            "start_position": _pick(None, "G", "F", "C", "g", "F-C", "", "G "),
            "comment_text": _pick(None, "", "DNP - rest", "dnp", "x DND NWT"),
            "min_played": _pick(*minutes_played, "7:30\n", "\u0663:00", " 4:00"),
            "fga": _pick(None, 0, 3),
            "fg_pct": _pick(None, NAN, 0.5),
            "fg3m": _pick(None, 1),
            "fg3a": _pick(None, 4),
            "pts": _pick(None, None, 0, 7, 7, -2, 5000, 2**31 - 1),
            "plus_minus": _pick(None, -1, 1),
        }
        for _ in range(330)
    ]
    return _with_duplicates(rows + [{"game_id": 77, "team_id": 1, "player_id": 55}])


def _teams():
    rows = [
        (
            _pick(1, 2, 3, 4),
            *(_pick(None, "A", 'é "q"') for _ in range(4)),
            _pick(None, 1950),
            coach,
        )
        for coach in [None, "Coach", "Other"] * 4
    ]
    return _with_duplicates(rows)


_IDS = [
    Decimal(n)
    for n in (0, 1, 7, -5, 10**19, 2**63, 2**63 + 1, 10**20 - 1, *range(20, 40))
]


def _web_events():
    invalid_times = [
        None,
        "",
        "2023-02-30 08:15:00",
        "2023-01-17 24:00:00",
        "2023-01-17 10:00:60",
    ]
    invalid_times += [
        "2023-01-17",
        "2023-01-17T10:00:00",
        "2023-01-31 10:00:00Z",
        "2023-1-7 1:00:00",
    ]
    invalid_times += [
        "2023-01-31 10:00:00.",
        "2023-01-31 10:00:00.1234567",
        "2023-02-01 10:00:00\n",
    ]
    invalid_times += [" 2023-01-17 10:00:00", "0000-01-01 00:00:00"]
    outlier_dates = [
        date(1970, 1, 1),
        date(2000, 2, 29),
        date(2023, 3, 12),
        date(2031, 5, 5),
    ]
    outlier_dates += [date.min, date(1582, 10, 10), date.max]
    typical_dates = [
        date(2023, 2, 5) - timedelta(days=n)
        for n in [*range(9)] * 4 + [*range(9, 72, 2)]
    ]

    def make_event(event_date):
        base_date = event_date if event_date in typical_dates else date(2023, 1, 20)
        event_time = f"{event_date} {_pick('00:00:00', '02:30:00', '23:59:59.999999', '12:00:00.5')}"
        return (
            _pick(None, None, None, *_IDS, *_IDS[:5]),
            _pick(None, *_IDS[:9]),
            _pick(None, "a.test", "a.test", "A.TEST", "", "b.test"),
            _pick(None, "/", "/", "/A", "/a?x=1"),
            _pick(*invalid_times) if _random.random() < 0.2 else event_time,
            _pick(
                None,
                event_date,
                event_date,
                *(base_date + timedelta(days=offset) for offset in (3, -1)),
            ),
        )

    rows = [make_event(_pick(*typical_dates, *outlier_dates)) for _ in range(520)]
    rows.append(
        (Decimal(90), _IDS[0], "old.test", "/", "2022-11-01 00:00:00", date(2023, 1, 1))
    )
    rows.append(
        (Decimal(91), _IDS[0], "new.test", "/", "2023-02-03 00:00:00", date(2023, 2, 4))
    )
    rows.append((None, None, "anonymous.test", "/", "2023-01-05 00:00:00", None))
    return _with_duplicates(rows)


def _devices():
    browsers = [None, "Fox", "fox", "Fox ", "Owl", ""]
    return _with_duplicates([(_pick(*_IDS[:8]), _pick(*browsers)) for _ in range(14)])


def _mutations():
    def make_sample(number):
        label = int(_random.random() < 0.45)
        features = [
            _pick(0, 1, label, label, label, _pick(None, -1, 1)) for _ in range(6)
        ]
        features += [_pick(0, 1) for _ in range(5)]
        features += [features[0], 1, None, _pick(0, 2), _pick(1, None)]
        name = f"{'C' if label else _pick('NC', 'c', ' C')}{number}"
        return (name, _pick(None, "null", f"plate {number // 3}"), *features)

    return [make_sample(number) for number in range(240)]


def _outcome_probs():
    rows = [
        (
            pair_id,
            side,
            outcome,
            _pick(None, NAN, INF, -INF, -0.1, 0, 0.25, 0.25, 0.5, 3, 1e-300),
        )
        for pair_id in range(40)
        for side in _pick("pq", "pq", "pq", "p", "q", "Pq", "x")
        for outcome in _random.sample(range(3), _pick(1, 3, 3))
    ]
    return rows + [(99, side, outcome, 0.25) for side in "pq" for outcome in range(4)]


def _matrix_rows():
    def make_vector(*values):
        length = _pick(None, 0, 1, 4, 4, 4, 6, 8)
        return None if length is None else [_pick(None, *values) for _ in range(length)]

    doubles = [
        NAN,
        INF,
        -INF,
        0.0,
        3.7,
        -2.6,
        -0.5,
        1e300,
        -800.0,
        2.0**31,
        2.0**31 - 0.5,
    ]
    doubles += [-(2.0**31) - 0.5, -(2.0**31) - 1]
    numerals = [
        "+8",
        ".5",
        "5.",
        "3e2",
        " 6.5 ",
        "-4.1E-3",
        "",
        ".",
        "1,75",
        "NaN",
        "Infinity",
    ]
    numerals += ["1d", "0x1p3", "\t1", "1\n", "1e", "\u0663"]
    return [
        (
            row_id,
            _pick(None, "amber", "Amber", "amber ", "birch", "cedar"),
            make_vector(*doubles),
            make_vector(*doubles),
            make_vector(0, 3, -4, -7, 2**31 - 1, -(2**31)),
            make_vector(*numerals),
        )
        for row_id in [
            2**63 - 1,
            2**63 - 2,
            -(2**63),
            *_random.sample(range(-500, 500), 90),
        ]
    ]


def _text_lines():
    fragments = [
        "",
        " ",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u3000",
        "\u200b",
        "\r",
        "\n",
        "\r\n",
        "'",
    ]
    fragments += [
        "sherlock",
        "SherLock",
        "\u017fherlock",
        "ßherlock",
        "\ufb01n",
        "\u01f0",
        "S",
        "S_",
    ]
    fragments += [
        "Sévrin",
        "éSkal",
        "e\u0301Sam",
        "\U0001d400Sam",
        "\U0001f600So",
        "S\u0663",
        "ı",
    ]
    lines = [
        "".join(_random.choices(fragments, k=_pick(0, 1, 3, 6))) for _ in range(300)
    ]
    return [
        (f"file {number % 3}", number, line)
        for number, line in enumerate(lines + lines[:20])
    ]


def _price_ticks():
    prices = [
        None,
        NAN,
        INF,
        -INF,
        0.0,
        0.125,
        0.375,
        2.675,
        0.005,
        -0.001,
        -1.005,
        99.995,
    ]
    prices += [1234567.891, 1e15 + 0.125, 2.0**46 + 0.015625, -1e20]
    sizes = [None, 0, 1, 2, -3, -4, 2**31 - 1, -(2**31)]
    return _with_duplicates(
        [(tick, price, _pick(*sizes)) for tick, price in enumerate(prices * 3)]
    )


def _documents():
    texts = [
        None,
        "",
        "a",
        "aaaaaaa",
        "aAbb",
        "Hello world",
        "e\u0301é\n\r\0",
        "\U0001f600xx",
    ]
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


def _embeddings():
    def make_embedding(label):
        mean = float(label or 0)
        values = [
            _random.gauss(mean, 1),
            _pick(0.0, -0.0, 1.0, mean),
            _pick(None, NAN, INF, _random.random()),
            (
                _pick(-1.0, 1.0, 1e30)
                if _random.random() < 0.1
                else _random.gauss(mean, 1) * 1e-20
            ),
            5.0,
        ]
        return _pick(None, [], values[:2], *[values] * 9)

    labels = [None, 8, 9, 9, *_random.choices([0, 1, 2], k=150)]
    rows = [
        (vector_id, make_embedding(label), label)
        for vector_id, label in enumerate(labels)
    ]
    return rows + [(900, [0.5] * 6, 0), (901, [0.5] * 6, 1)]


def _corrections():
    rows = [
        {
            "correction_id": correction_id,
            "player_name": _pick("Kai", "KAI", "P1", "P2", "P3", "Rookie", "Stranger"),
            "season": _pick(1995, 1996, 2000, 2021, 2022, 2022, 2023),
            "pts": _pick(None, NAN, 10, 15.5, 20, 31),
            "is_withdrawn": _pick(None, False, True),
            "delivered_date": _pick(None, date(2023, 7, 3), date(2023, 7, 10)),
        }
        for correction_id in _random.sample(range(100), 60)
    ]
    withdrawal = {
        "player_name": "Rookie",
        "is_withdrawn": True,
        "delivered_date": date(2024, 1, 1),
    }
    rows += [
        {"correction_id": year, "season": year, **withdrawal}
        for year in range(1996, 2023)
    ]
    return _with_duplicates(rows)


TABLES = {
    "player_seasons": _player_seasons(),
    "actor_films": _actor_films(),
    "games": _games(),
    "game_details": _game_details(),
    "teams": _teams(),
    "web_events": _web_events(),
    "devices": _devices(),
    "mutations": _mutations(),
    "outcome_probs": _outcome_probs(),
    "matrix_rows": _matrix_rows(),
    "text_lines": _text_lines(),
    "price_ticks": _price_ticks(),
    "documents": _documents(),
    "embeddings": _embeddings(),
    "player_season_corrections": _corrections(),
}
