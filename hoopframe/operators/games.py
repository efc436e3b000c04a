"""Game-level operators: results, opponent pairing, completeness, possessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopframe.schema import AWAY, BOX_COLUMNS, HOME, MEASURES


def game_results(box: DataFrame) -> DataFrame:
    """One row per home row with the away side's points, mean possessions and win flags.

    Both sides come from one grouping by game, which a box table partitioned by
    game id (as ``latest_box_scores`` leaves it) needs no shuffle for. A lone home
    row keeps NULL away columns and 0 flags; a lone away row is absent. A tie is
    a win for nobody.
    """
    side = lambda name, location: [
        F.max(F.when(F.col("location") == location, F.col(c))).alias(f"{name}_{as_name}")
        for c, as_name in (("team", "team"), ("pts", "points"), ("poss", "poss"))
    ]
    games = box.groupBy("league", "season", "game_id").agg(*side("home", HOME), *side("away", AWAY))
    home, away = F.col("home_points"), F.col("away_points")
    return games.where(F.col("home_team").isNotNull()).select(
        "league", "season", "game_id", "home_team", "away_team", "home_points", "away_points",
        ((F.col("home_poss") + F.col("away_poss")) / F.lit(2.0)).alias("poss"),
        F.when(home > away, 1).otherwise(0).cast("int").alias("home_win"),
        F.when(away > home, 1).otherwise(0).cast("int").alias("away_win"),
    )


def pair_opponents(box: DataFrame) -> DataFrame:
    """Give each team-game row its opponent's team, venue and twenty measures.

    A window on ``game_id`` (which fixes league and season, see ``game_results``)
    shows each row its game's rows, and those of the other side are its opponents:
    games lacking a side give nothing. The box table is computed once, where a
    join of its home and away rows would compute it for either side.
    """
    row = F.struct(*[F.col(c).alias("op_" + c) for c in ("team", "location", *MEASURES)])
    sides = box.where(F.col("game_id").isNotNull() & F.col("location").isin(HOME, AWAY))
    games = sides.withColumn("_rows", F.collect_list(row).over(Window.partitionBy("game_id")))
    others = F.filter("_rows", lambda r: r["op_location"] != F.col("location"))
    return games.select(*BOX_COLUMNS, F.inline(others))


def incomplete_games(box: DataFrame) -> DataFrame:
    """Games that do not have exactly one home and one away row, with both counts."""
    return (
        box.groupBy("league", "season", "game_id")
        .agg(
            F.count_if(F.col("location") == HOME).alias("home_rows"),
            F.count_if(F.col("location") == AWAY).alias("away_rows"),
        )
        .where((F.col("home_rows") != 1) | (F.col("away_rows") != 1))
    )


def possessions(fg2a="fg2a", fg3a="fg3a", fta="fta", oreb="oreb", tov="tov"):
    """Estimated possessions ``fg2a + fg3a + 0.44*fta - oreb + tov``, exact to 0.01.

    Computed in integer hundredths and divided once; NULL if any input is.
    """
    c = F.col
    hundredths = (
        F.lit(100) * (c(fg2a) + c(fg3a) - c(oreb) + c(tov)) + F.lit(44) * c(fta)
    )
    return hundredths / F.lit(100.0)


def with_possessions(box: DataFrame, name: str = "poss_calc") -> DataFrame:
    """Add the recomputed possessions of each team-game as ``name``."""
    return box.withColumn(name, possessions())


GAME_RESULTS_SQL = """
SELECT league, season, game_id, home_team, away_team, home_points, away_points, poss,
       CAST(coalesce(sign(home_points - away_points) = 1, false) AS INTEGER) AS home_win,
       CAST(coalesce(sign(home_points - away_points) = -1, false) AS INTEGER) AS away_win
FROM (
  SELECT league, season, game_id,
         min(team) FILTER (location = 'home_team') AS home_team,
         min(team) FILTER (location = 'away_team') AS away_team,
         min(pts) FILTER (location = 'home_team') AS home_points,
         min(pts) FILTER (location = 'away_team') AS away_points,
         CASE count(*) WHEN 2 THEN avg(poss) END AS poss
  FROM b GROUP BY ALL
)
WHERE home_team IS NOT NULL
"""

INCOMPLETE_GAMES_SQL = """
SELECT league, season, game_id,
       count_if(location = 'home_team') AS home_rows,
       count_if(location = 'away_team') AS away_rows
FROM b GROUP BY league, season, game_id
HAVING count_if(location = 'home_team') <> 1 OR count_if(location = 'away_team') <> 1
"""

WITH_POSSESSIONS_SQL = """
SELECT game_id, team, poss,
       (100 * (fg2a + fg3a - oreb + tov) + 44 * fta) / 100.0 AS poss_calc
FROM b
"""
