"""Net ratings corrected for the opponents met and for home advantage."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCHEMA = "league string, season int, team string, games bigint, rating double, home_edge double, schedule double"


def solve_ratings(pairs: pd.DataFrame) -> pd.DataFrame:
    """Least squares over one season's summed pairings: normal equations of ratings and home edge."""
    teams = np.unique(pairs[["home_team", "away_team"]].to_numpy(dtype=str))
    n = len(teams)
    home = np.searchsorted(teams, pairs["home_team"].to_numpy(dtype=str))
    away = np.searchsorted(teams, pairs["away_team"].to_numpy(dtype=str))
    games, margin = pairs["games"].to_numpy(dtype=float), pairs["margin"].to_numpy(dtype=float)
    design = np.zeros((len(pairs), n + 1))
    rows = np.arange(len(pairs))
    np.add.at(design, (rows, home), 1.0)
    np.add.at(design, (rows, away), -1.0)
    design[:, n] = 1.0
    normal = design.T @ (design * games[:, None])
    # Ratings are fixed only up to a constant; that they average 0 is one more equation.
    normal[:n, :n] += 1.0
    played = np.bincount(home, games, n) + np.bincount(away, games, n)
    out = pd.DataFrame({"league": pairs["league"].iloc[0], "season": pairs["season"].iloc[0], "team": teams,
                        "games": played.astype("int64"), "rating": None, "home_edge": None, "schedule": None})
    if np.linalg.matrix_rank(normal) == n + 1:
        solution = np.linalg.solve(normal, design.T @ margin)
        rating = solution[:n]
        met = np.bincount(home, games * rating[away], n) + np.bincount(away, games * rating[home], n)
        out = out.assign(rating=rating, home_edge=solution[n], schedule=met / played)
    return out


def adjusted_ratings(results: DataFrame) -> DataFrame:
    """Per team-season: rating, the season's home edge, and the mean rating of the opponents met.

    A game's margin is its points difference per 100 possessions. Ratings (averaging 0) and
    home edge minimise the squared differences between each margin and home edge + home
    rating - away rating. They are NULL in a season whose games leave them undetermined.
    Games are first summed per pairing, so a season reaches its solver as at most one row for
    each ordered pair of its teams.
    """
    counting = results.where("home_points is not null and away_points is not null and poss <> 0")
    margin = F.lit(100.0) * (F.col("home_points") - F.col("away_points")) / F.col("poss")
    pairs = counting.groupBy("league", "season", "home_team", "away_team").agg(
        F.count(F.lit(1)).alias("games"), F.sum(margin).alias("margin")
    )
    return pairs.groupBy("league", "season").applyInPandas(solve_ratings, _SCHEMA)
