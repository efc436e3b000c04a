"""How running seasons will end: expected wins and chances of finishing first."""

from __future__ import annotations

from math import erf, sqrt
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.operators.adjusted import solve_ratings
from hoopframe.operators.totals import game_codes

#: Seasons drawn for each league. A chance of a half is then right to 0.25 points in two of three forecasts.
DRAWS = 40_000
_BLOCK = 2_000

_SCHEMA = "league string, season int, team string, wins long, open_games long, expected_wins double, first_pct double"


def _strengths(games: pd.DataFrame) -> tuple[dict[str, float], float | None, float]:
    """Ratings, home edge, and how far single games' margins fall from what these two say."""
    counting = games[games["margin"].notna()]
    if counting.empty:
        return {}, None, 0.0
    pairs = counting.groupby(["league", "season", "home_team", "away_team"], as_index=False).agg(
        games=("margin", "size"), margin=("margin", "sum")
    )
    solved = solve_ratings(pairs)
    if solved["home_edge"].isna().any():
        return {}, None, 0.0
    ratings, home_edge = dict(zip(solved["team"], solved["rating"])), solved["home_edge"].iloc[0]
    expected = home_edge + counting["home_team"].map(ratings) - counting["away_team"].map(ratings)
    spread = float(np.sqrt(np.mean((counting["margin"] - expected).to_numpy(dtype=float) ** 2)))
    # Margins that the ratings explain wholly leave only rounding errors.
    return ratings, home_edge, spread if spread > 1e-9 else 0.0


def _first_chances(wins: np.ndarray, home: np.ndarray, away: np.ndarray, chance: np.ndarray, seed: int) -> np.ndarray:
    """Share of drawn seasons that each team ends with the most wins, alone or level."""
    random = np.random.default_rng(seed)
    at_home, visiting = np.eye(len(wins), dtype=np.float32)[home], np.eye(len(wins), dtype=np.float32)[away]
    first = np.zeros(len(wins))
    for _ in range(DRAWS // _BLOCK):
        won = (random.random((_BLOCK, len(chance))) < chance).astype(np.float32)
        final = wins + won @ at_home + (1 - won) @ visiting
        first += (final == final.max(axis=1, keepdims=True)).sum(axis=0)
    return first / DRAWS


def _forecast(games: pd.DataFrame, clubs: pd.DataFrame) -> pd.DataFrame:
    """One league's forecast, from the games of its latest season and that season's clubs."""
    if clubs.empty:
        return pd.DataFrame(columns=[c.split()[0] for c in _SCHEMA.split(", ")])
    teams = np.unique(clubs["team"].to_numpy(dtype=str))
    place = {t: i for i, t in enumerate(teams)}
    winners = pd.concat([games.loc[games["home_win"] == 1, "home_team"], games.loc[games["away_win"] == 1, "away_team"]])
    wins = winners.value_counts().reindex(teams, fill_value=0).to_numpy()
    left = ~np.eye(len(teams), dtype=bool)
    for h, a in zip(games["home_code"], games["away_code"]):
        if h in place and a in place:
            left[place[h], place[a]] = False
    home, away = np.nonzero(left)
    out = pd.DataFrame({
        "league": clubs["league"].iloc[0], "season": clubs["season"].iloc[0], "team": teams, "wins": wins,
        "open_games": left.sum(axis=0) + left.sum(axis=1), "expected_wins": None, "first_pct": None,
    })
    ratings, home_edge, spread = _strengths(games)
    if home_edge is None or spread == 0:
        return out
    rating = np.array([ratings.get(t, 0.0) for t in teams])
    edge = home_edge + rating[home] - rating[away]
    chance = np.array([(1 + erf(e / spread / sqrt(2))) / 2 for e in edge])
    expected = wins + np.bincount(home, chance, len(teams)) + np.bincount(away, 1 - chance, len(teams))
    first = _first_chances(wins, home, away, chance, crc32(out["league"].iloc[0].encode()))
    return out.assign(expected_wins=expected, first_pct=100 * first)


def latest_seasons(teams: DataFrame) -> DataFrame:
    """The clubs (``league, season, team``) of each league's latest season."""
    latest = teams.groupBy("league").agg(F.max("season").alias("season"))
    return teams.join(latest, ["league", "season"], "left_semi")


def season_forecast(box: DataFrame, clubs: DataFrame) -> DataFrame:
    """Per club of a running season: wins so far, open games, expected wins and the chance of finishing first.

    ``box`` holds the box scores of the seasons in ``clubs``, one season for each league. Every club hosts every
    other once; a pair without a game is open. The home side wins an open game with the probability that a normal
    variable exceeds 0, its mean being home edge + home rating - away rating, its deviation that of the games played.
    Chances of finishing first come from ``DRAWS`` drawn seasons; the same games always give the same draws. Where
    ratings are undetermined, or explain all margins, both forecasts are NULL. Ties and games with one side only are
    played, but nobody's win. A league is one task: its clubs' pairings, a few hundred rows.
    """
    side = lambda c, location: F.max(F.when(F.col("location") == location, F.col(c)))
    home, away = game_codes("game_id")
    games = box.groupBy("league", "season", "game_id").agg(
        side("team", "home_team").alias("home_team"), side("team", "away_team").alias("away_team"),
        side("pts", "home_team").alias("home_points"), side("pts", "away_team").alias("away_points"),
        ((side("poss", "home_team") + side("poss", "away_team")) / 2.0).alias("poss"),
    )
    difference = F.col("home_points") - F.col("away_points")
    games = games.select(
        "league", "season", home.alias("home_code"), away.alias("away_code"), "home_team", "away_team",
        F.when(difference > 0, 1).otherwise(0).alias("home_win"), F.when(difference < 0, 1).otherwise(0).alias("away_win"),
        F.try_divide(F.lit(100.0) * difference, F.col("poss")).alias("margin"),
    )
    return games.groupBy("league").cogroup(clubs.groupBy("league")).applyInPandas(_forecast, _SCHEMA)
