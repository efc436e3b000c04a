"""Pairing a game's sides reads the box scores once and keeps every pair."""

from hoopframe.operators.games import pair_opponents
from hoopframe.plans import jobs as J
from hoopframe.schema import BOX_COLUMNS, box_score_schema

from .conftest import data_dir


def test_pairing_computes_the_box_scores_once(spark):
    plan = J.team_game_stats_job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("Relation [") == 1


def test_pairs_are_those_of_every_home_with_every_away_row(spark):
    row = lambda game, team, side: tuple({"league": "L", "game_id": game, "season": 2020, "team": team, "location": side}.get(c) for c in BOX_COLUMNS)
    rows = [row("g", "A", "home_team"), row("g", "B", "away_team"), row("g", "C", "away_team"), row("lone", "A", "home_team"),
            row(None, "A", "home_team"), row(None, "B", "away_team"), row("odd", "A", None), row("odd", "B", "away_team")]
    pairs = pair_opponents(spark.createDataFrame(rows, box_score_schema())).select("game_id", "team", "op_team").collect()
    assert sorted(map(tuple, pairs)) == [("g", "A", "B"), ("g", "A", "C"), ("g", "B", "A"), ("g", "C", "A")]
