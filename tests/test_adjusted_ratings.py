"""Adjusted ratings against known ratings, and seasons that leave them open. All games are made up."""

import itertools

import pytest

from hoopframe.operators.adjusted import adjusted_ratings

COLUMNS = "league string, season int, home_team string, away_team string, home_points long, away_points long, poss double"


def test_known_ratings_are_found(spark):
    true = {"AAA": 6, "BBB": 1, "CCC": -2, "DDD": -5}
    games = [("L", 2020, h, a, 80 + 3 + true[h] - true[a], 80, 100.0) for h, a in itertools.permutations(true, 2)]
    games = games[:-2] + [games[0], ("L", 2020, "AAA", "BBB", None, 70, 100.0), ("L", 2020, "AAA", "BBB", 90, 70, 0.0)]
    rows = {r.team: r for r in adjusted_ratings(spark.createDataFrame(games, COLUMNS)).collect()}
    assert {t: r.rating for t, r in rows.items()} == pytest.approx(true)
    assert all(r.home_edge == pytest.approx(3) for r in rows.values())
    assert rows["AAA"].games == 7
    assert rows["AAA"].schedule == pytest.approx((2 * (1 - 2 - 5) + 1) / 7)


def test_groups_that_never_met_have_no_rating(spark):
    games = [("L", 2020, h, a, 80, 70, 70.0) for h, a in [("A", "B"), ("B", "A"), ("C", "D"), ("D", "C")]]
    rows = adjusted_ratings(spark.createDataFrame(games, COLUMNS)).collect()
    assert len(rows) == 4 and all((r.games, r.rating, r.home_edge, r.schedule) == (2, None, None, None) for r in rows)
