"""League tables: teams level on wins are separated by the games among them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import lcm
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCHEMA = "league string, season int, team string, games bigint, wins bigint, point_diff bigint, position int"
_NAMES = [column.split()[0] for column in _SCHEMA.split(", ")]
_TYPES = [pa.string(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int32()]


def _split(teams: list[str], score: dict) -> list[list[str]]:
    """Groups of teams with equal scores, highest first; a single group if nothing differs."""
    level: dict = {}
    for team in teams:
        level.setdefault(score[team], []).append(team)
    return [level[s] for s in sorted(level, reverse=True)]


def _shares(sums: dict[str, tuple]) -> dict[str, int]:
    """Wins per game of each team, exactly, as multiples of one common fraction."""
    common = lcm(*(games for games, *_ in sums.values()))
    return {team: wins * (common // games) for team, (games, wins, _) in sums.items()}


def _order(group: list[str], met: dict[tuple[str, str], tuple], total: dict[str, tuple]) -> list[list[str]]:
    """The teams of a tied group from first to last; those that nothing separates stay together."""
    if len(group) == 1:
        return [group]
    scores = [{t: total[t][2] for t in group}]
    if all((team, other) in met for team, other in permutations(group, 2)):
        among = {t: tuple(map(sum, zip(*(met[t, other] for other in group if other != t)))) for t in group}
        scores = [_shares(among), {t: among[t][2] for t in group}, *scores]
    for score in scores:
        parts = _split(group, score)
        if len(parts) > 1:
            return [same for part in parts for same in _order(part, met, total)]
    return [group]


def _positions(pairs: list[tuple]) -> list[tuple]:
    """``(team, games, wins, point_diff, position)`` from one league-season's ``(team, op_team, games, wins, point_diff)``."""
    met = {(team, other): sums for team, other, *sums in pairs}
    total: dict[str, tuple] = {}
    for (team, _), sums in met.items():
        if team is not None:
            total[team] = tuple(map(add, total.get(team, (0, 0, 0)), sums))
    rows, ahead = [], 0
    for level in _split(sorted(total), _shares(total)):
        for same in _order(level, met, total):
            rows += [(t, *total[t], ahead + 1) for t in same]
            ahead += len(same)
    return rows


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Positions of each row's league-season, whose pairings are the lists from the third column on."""
    for batch in batches:
        rows = []
        for league, season, *lists in zip(*(column.to_pylist() for column in batch.columns)):
            rows += [(league, season, *row) for row in _positions(list(zip(*lists)))]
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names=_NAMES)


def league_table(paired: DataFrame) -> DataFrame:
    """Each team's games, wins, point difference and position in its league-season.

    ``paired`` is the output of ``pair_opponents``. Teams are ordered by their share of games won. Among
    teams level on it, the first of these that differs decides: the share won in the games among
    them, the point difference in those games, the point difference of the season. The parts of a
    group so split start again, counting only their own games. The games among a group don't count until
    all its teams have met each other. Teams that nothing separates share a position.
    Games are first summed per pairing, so that a season reaches its task as at most one row for each
    ordered pair of its teams.
    """
    sums = [F.count(F.lit(1)).alias("games"), F.count_if(F.col("pts") > F.col("op_pts")).alias("wins"),
            F.coalesce(F.sum(F.col("pts") - F.col("op_pts")), F.lit(0)).alias("point_diff")]
    pairs = paired.groupBy("league", "season", "team", "op_team").agg(*sums)
    # A batch holds many league-seasons, as lists: a call for each would take longer than its table.
    columns = ["team", "op_team", "games", "wins", "point_diff"]
    seasons = pairs.groupBy("league", "season").agg(F.collect_list(F.struct(*columns)).alias("pairs"))
    seasons = seasons.select("league", "season", *[F.col("pairs")[c].alias(c) for c in columns])
    return seasons.mapInArrow(_tables, _SCHEMA)
