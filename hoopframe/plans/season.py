"""The team-season and team-game statistics tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.functions.metrics import advanced_stats
from hoopframe.operators.games import game_results, pair_opponents
from hoopframe.operators.joins import join_one_to_one
from hoopframe.operators.teams import roster_teams, team_roster
from hoopframe.operators.totals import season_totals
from hoopframe.operators.venue import home_advantage
from hoopframe.schema import TEAM_SEASON_KEYS, TEAM_SEASON_STATS_COLUMNS, TEAM_STATS_COLUMNS


def teams_of_roster(rosters: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every roster team-season in display codes."""
    return roster_teams(team_roster(rosters), aliases)


def team_stats(box: DataFrame, teams: DataFrame | None = None) -> DataFrame:
    """The 37-column season table: pts, op_pts and the 33 metrics on season sums.

    Roster teams without games stay, with NULL metrics; teams seen at one
    venue only stay.
    """
    return advanced_stats(season_totals(box, teams))


def seasons_together(box: DataFrame) -> DataFrame:
    """``box`` with each league-season's rows in one task, computed once for all aggregates that read it.

    A league-season is bounded by its games. Readers that need few columns would each get a shuffle of their own
    with the box scores computed anew; generated columns keep the shuffles alike, and so one serves all.
    """
    rest = [c for c in box.columns if c not in ("league", "season")]
    return box.repartition("league", "season").select("league", "season", F.inline(F.array(F.struct(*rest))))


def team_season_stats(box: DataFrame, teams: DataFrame | None = None, legacy_net: bool = False) -> DataFrame:
    """The 50-column flagship table: season metrics joined with the 13 venue measures.

    Both join sides are aggregates within league-seasons, which are brought together once;
    a repeated key on either side fails the job.
    Team-seasons without both home and away games drop out.
    """
    box = seasons_together(box)
    totals = team_stats(box, teams)
    venue = home_advantage(game_results(box), legacy_net=legacy_net)
    return join_one_to_one(totals, venue, TEAM_SEASON_KEYS).select(*TEAM_SEASON_STATS_COLUMNS)


def rounds_to_compare(requests: DataFrame) -> DataFrame:
    """``(league, to_round)``: the rounds stored so far of each league's latest requested season."""
    return requests.groupBy("league").agg(F.max_by("done_rounds", "season").alias("to_round"))


def up_to_round(games: DataFrame, bounds: DataFrame) -> DataFrame:
    """Rows of rounds up to each league's (or league-season's) ``to_round``; other leagues drop out.

    ``bounds`` is ``(league, to_round)`` for all seasons alike, or ``(league, season, to_round)``.
    A postponed game belongs to the round it carries. Works on box scores and on ``team_game_stats``.
    """
    return games.join(bounds, _bound_keys(bounds)).where(F.col("round") <= F.col("to_round")).select(games.columns)


def season_stats_to_round(box: DataFrame, bounds: DataFrame, teams: DataFrame | None = None) -> DataFrame:
    """The 50-column table as it stood after the rounds in ``bounds`` (see ``up_to_round``), with ``to_round``."""
    stats = team_season_stats(up_to_round(box, bounds), teams)
    return stats.join(bounds, _bound_keys(bounds)).select(
        *TEAM_SEASON_KEYS, "to_round", *TEAM_SEASON_STATS_COLUMNS[len(TEAM_SEASON_KEYS):]
    )


def _bound_keys(bounds: DataFrame) -> list[str]:
    return [k for k in ("league", "season") if k in bounds.columns]


def team_game_stats(box: DataFrame) -> DataFrame:
    """The 42-column per-game table: the 33 metrics of each paired team-game and a win flag."""
    paired = pair_opponents(box)
    return advanced_stats(
        paired,
        extra=["game_id", "round", "location", "op_team",
               (F.col("pts") > F.col("op_pts")).alias("win")],
    )
