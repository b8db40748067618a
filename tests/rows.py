"""Factories for synthetic raw input rows used in tests."""

from datetime import date


def day(text: str) -> date:
    """Parse an ISO date, defaulting to the year 2023 for "MM-DD" input."""
    return date.fromisoformat(text if len(text) > 5 else f"2023-{text}")


def days(text: str) -> list[date]:
    return list(map(day, text.split()))


def hit(user_id, event_date, host="a.test", device=1, url="/", received=None) -> tuple:
    event_time = f"{day(event_date)} 12:00:00" if event_date else "no time"
    return user_id, device, host, url, event_time, received and day(received)


def line(game_id, player_id, team=1, **values) -> dict:
    return {"game_id": game_id, "player_id": player_id, "team_id": team, **values}


def game(game_id, game_date="01-01", season=2022, **values) -> dict:
    return {
        "game_id": game_id,
        "game_date_est": game_date and day(game_date),
        "season": season,
        **values,
    }


def season(name, year, pts, **values) -> dict:
    return {"player_name": name, "season": year, "pts": pts, **values}


def make_actor_film_row(actor, year, rating, film="f") -> tuple:
    return actor, "1", film, year, 10, rating, f"{film}{actor}{year}"
