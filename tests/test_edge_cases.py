"""Edge cases of the defined semantics, on small rows built here (all values made up for the tests)."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hoopframe.functions.columns import half_even, ratio
from hoopframe.operators.joins import join_one_to_one
from hoopframe.operators.teams import team_roster
from hoopframe.schema import BOX_COLUMNS, MEASURES, box_score_schema
from hoopframe.sources.pages import game_manifest
from hoopframe.sources.snapshots import latest_box_scores

T0 = dt.datetime(2026, 1, 1)
T1 = dt.datetime(2026, 2, 1)


def snapshot_rows(spark, rows):
    """Snapshot rows from (loaded_at, game_id, team, pts, pir) with the other measures fixed."""
    schema = box_score_schema(with_snapshot=True).add("loaded_at", "timestamp")
    full = []
    for loaded_at, game_id, team, pts, pir in rows:
        values = {m: 10 for m in MEASURES if m != "poss"}
        values.update(pts=pts, pir=pir)
        loc = "home_team" if game_id.split("_")[2] == team else "away_team"
        full.append(("L/games_stats_2026_r1.csv", "L", game_id, 2026, 1, team, loc,
                     *[values[m] for m in MEASURES if m != "poss"], 70.5, loaded_at))
    return spark.createDataFrame(full, schema)


def test_newest_copy_wins_and_old_keys_stay(spark):
    snaps = snapshot_rows(spark, [
        (T0, "2026_1_AA_BB", "AA", 80, 1),
        (T1, "2026_1_AA_BB", "AA", 82, 1),   # a later delivery corrects the score
        (T0, "2026_1_AA_BB", "BB", 70, 1),   # absent from the later delivery
        (T0, "2026_1_AA_BB", "BB", 70, 1),   # an exact repeat
    ])
    got = {(r.team, r.pts) for r in latest_box_scores(snaps).collect()}
    assert got == {("AA", 82), ("BB", 70)}


def test_copies_differing_only_by_a_null_merge(spark):
    snaps = snapshot_rows(spark, [(T0, "2026_1_AA_BB", "AA", 80, None), (T0, "2026_1_AA_BB", "AA", 80, 7)])
    rows = latest_box_scores(snaps).collect()
    assert len(rows) == 1 and rows[0].pir == 7
    assert list(rows[0].asDict()) == BOX_COLUMNS


def test_conflicting_copies_with_equal_load_time_fail(spark):
    snaps = snapshot_rows(spark, [(T0, "2026_1_AA_BB", "AA", 80, 1), (T0, "2026_1_AA_BB", "AA", 81, 1)])
    with pytest.raises(PySparkException, match="2026_1_AA_BB AA"):
        latest_box_scores(snaps).collect()


def test_only_copies_that_share_a_load_time_are_merged(spark):
    snaps = snapshot_rows(spark, [
        (T1, "2026_1_AA_BB", "AA", None, 7), (T1, "2026_1_AA_BB", "AA", 80, None), (T1, "2026_1_AA_BB", "AA", 80, 7),
        (T0, "2026_1_AA_BB", "AA", 99, 9), (None, "2026_1_AA_BB", "AA", 98, 8), (None, "2026_1_AA_BB", "BB", 70, 1),
    ])
    box = latest_box_scores(snaps)
    assert [(r.team, r.pts, r.pir) for r in box.collect()] == [("AA", 80, 7)]
    # An aggregate over all columns of all rows took most of the time.
    assert "SortAggregate" not in box._jdf.queryExecution().executedPlan().toString()


def test_half_even_rounding_on_the_double(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (1.015,), (-0.25,)], "v double")
    got = [r[0] for r in df.select(half_even("v", 0), half_even("v", 2)).collect()]
    assert got == [2.0, 4.0, 1.0, -0.0]
    assert [r[1] for r in df.select(half_even("v", 0), half_even("v", 2)).collect()][2] == 1.01


def test_zero_denominator_gives_null(spark):
    df = spark.createDataFrame([(1, 0), (0, 0), (3, None)], "n long, d long")
    assert [r[0] for r in df.select(ratio(F.col("n"), F.col("d"))).collect()] == [None, None, None]


def test_repeated_join_key_fails(spark):
    left = spark.createDataFrame([("L", 1, "a"), ("L", 1, "a")], "league string, season int, team string")
    right = spark.createDataFrame([("L", 1, "b")], "league string, season int, team string")
    with pytest.raises(PySparkException, match="repeated key"):
        join_one_to_one(left, right, ["league", "season", "team"]).collect()


def test_manifest_ranges_and_conflicting_requests(spark):
    leagues = spark.createDataFrame([("L", "https://stats.l.example/boxscore", 4)],
                                    "league string, base_url string, n_teams int")
    requests = spark.createDataFrame([("L", 2026, 3, 1, T0), ("L", 2025, 2, 2, T0)],
                                     "league string, season int, completed_rounds int, done_rounds int, requested_at timestamp")
    got = [(r.game_code, r.round) for r in game_manifest(requests, leagues).orderBy("game_code").collect()]
    assert got == [(3, 2), (4, 2), (5, 3), (6, 3)]
    clash = requests.unionByName(spark.createDataFrame([("L", 2026, 4, 1, T1)], requests.schema))
    with pytest.raises(PySparkException, match="conflicting scrape requests"):
        game_manifest(clash, leagues).collect()


def test_roster_names_clean_and_clashes_fail(spark):
    rosters = spark.createDataFrame(
        [("L", 2026, "AA", "Club&amp;Co 04 "), ("L", 2026, "AA", "Club&amp;Co 04 "), ("L", 2026, "BB", "Été\tFC")],
        "league string, season int, site_code string, team_name string",
    )
    got = {(r.site_code, r.team_name, r.clean_name) for r in team_roster(rosters).collect()}
    assert got == {("AA", "Club&Co", "club&co"), ("BB", "ÉtéFC", "étéfc")}
    clash = rosters.unionByName(spark.createDataFrame([("L", 2026, "CC", "CLUB&amp;CO")], rosters.schema))
    with pytest.raises(PySparkException, match="two clubs share the name"):
        team_roster(clash).collect()
