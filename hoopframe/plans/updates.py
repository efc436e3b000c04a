"""Bring requested seasons up to date from stored rounds and newly downloaded pages.

A season is kept as the CSV snapshot ``<league>/games_stats_<season>_r<rounds>.csv`` in a folder of the
caller's choice, so that its name tells which rounds it holds. A season stored under the name that a
request asks for is reused; otherwise it is put together and stored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hoopframe.operators.extract import page_outcomes, split_outcomes
from hoopframe.plans.season import team_season_stats
from hoopframe.plans.storage import path_exists
from hoopframe.schema import BOX_COLUMNS, TEAM_SEASON_KEYS, TEAM_SEASON_STATS_COLUMNS, box_score_schema
from hoopframe.session import scratch_path
from hoopframe.sources.pages import game_manifest, scan_pages
from hoopframe.sources.snapshots import latest_box_scores, read_snapshot_files, write_season_files

_SEASON = ["league", "season"]


class Sources(NamedTuple):
    """The tables that seasons are put together from."""

    snapshots: DataFrame
    pages: DataFrame
    leagues: DataFrame
    roster: DataFrame
    aliases: DataFrame


class SeasonUpdate(NamedTuple):
    """Box scores of all requested seasons, and the pages that gave none, with url and reason."""

    box_scores: DataFrame
    rejects: DataFrame


def _snapshot(request: Row, rounds: int) -> str:
    return f"{request.league}/games_stats_{request.season}_r{rounds}.csv"


def _requested(requests: DataFrame) -> list[Row]:
    """The different requests: one row for each league-season, however many games those have."""
    rows = requests.select(*_SEASON, "completed_rounds", "done_rounds").distinct().orderBy(*_SEASON).collect()
    for one, next_one in zip(rows, rows[1:]):
        if one[:2] == next_one[:2]:
            raise ValueError(f"conflicting scrape requests for {one.league} {one.season}")
    return rows


def _stored_rounds(snapshots: DataFrame, requests: list[Row]) -> DataFrame:
    """The rows of the snapshots that hold the requests' ``done_rounds``; a missing one is an error naming its path."""
    wanted = [_snapshot(r, r.done_rounds) for r in requests if r.done_rounds > 0]
    rows = snapshots.where(F.col("snapshot").isin(wanted))
    found = {r.snapshot for r in rows.select("snapshot").distinct().collect()}
    missing = [name for name in wanted if name not in found]
    if missing:
        raise ValueError(f"snapshot not found: {', '.join(missing)}")
    return latest_box_scores(rows)


def _new_rounds(requests: DataFrame, sources: Sources) -> tuple[DataFrame, DataFrame]:
    """Box scores and rejects of the pages that ``requests`` ask for, parsed once for both."""
    wanted = scan_pages(game_manifest(requests, sources.leagues), sources.pages).drop("html")
    outcomes = page_outcomes(wanted, sources.roster, sources.aliases, pages=sources.pages)
    path = scratch_path(outcomes.sparkSession, "new_rounds")
    outcomes.write.parquet(path)
    return split_outcomes(outcomes.sparkSession.read.schema(outcomes.schema).parquet(path), with_rejects=True)


def update_seasons(requests: DataFrame, sources: Sources, store: str, overwrite: bool = False) -> SeasonUpdate:
    """Bring every requested season up to its ``completed_rounds`` and store it in the folder ``store``.

    A season's rows are those of its snapshot of ``done_rounds`` and those of the pages of later rounds;
    where both have a team-game, the page counts. Missing and invalid pages add no rows. A season that
    ``store`` already holds with as many rounds is read from there, unless ``overwrite`` asks for it to be
    made anew; other stored seasons are never touched. ``rejects`` lists the pages of seasons made in this run.
    Two different requests for one season, or a missing snapshot, are an error before anything is stored.
    """
    spark = requests.sparkSession
    asked = _requested(requests)
    name = lambda r: _snapshot(r, r.completed_rounds)
    # This file is written last, so a season cut off half-way is made again.
    complete = lambda r: path_exists(spark, f"{store}/{name(r)}/_SUCCESS")
    new = [r for r in asked if overwrite or not complete(r)]
    to_do = spark.createDataFrame(new, requests.select(*_SEASON, "completed_rounds", "done_rounds").schema)
    stored = _stored_rounds(sources.snapshots, new)
    played, rejects = _new_rounds(to_do, sources)
    box = stored.join(played.select("game_id", "team"), ["game_id", "team"], "left_anti").select(*BOX_COLUMNS).union(played)
    write_season_files(box.repartition(*_SEASON), [(r.league, r.season, name(r)) for r in new], store, replace=True)
    if not asked:
        return SeasonUpdate(spark.createDataFrame([], box_score_schema()), rejects)
    return SeasonUpdate(read_snapshot_files(spark, store, [name(r) for r in asked]).select(*BOX_COLUMNS), rejects)


def updated_season_stats(update: SeasonUpdate, requests: DataFrame, teams: DataFrame) -> DataFrame:
    """The 50-measure table of the updated seasons, with the round that each has reached."""
    rounds = requests.select(*_SEASON, "completed_rounds").distinct()
    stats = team_season_stats(update.box_scores, teams.join(rounds, _SEASON, "left_semi"))
    return stats.join(rounds, _SEASON).select(*TEAM_SEASON_KEYS, "completed_rounds", *TEAM_SEASON_STATS_COLUMNS[3:])
