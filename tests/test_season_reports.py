"""Tables, turning points, places, intervals and reports as known: by hand, in SQL or by a plain method."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopframe.operators.extract import unknown_clubs
from hoopframe.operators.standings import league_table
from hoopframe.plans import jobs as J
from hoopframe.plans import reports as RP
from hoopframe.plans.game_sql import TEAM_GAME_STATS_SQL
from hoopframe.plans.report_sql import TEAM_REPORT_SQL

from .conftest import data_dir
from .oracle import assert_same, duck
from .test_page_extraction import cells, page_rows
from .test_page_ingest import _table, roster_name


def _table_of(spark, games, season=1):
    """Positions after ``games`` of (home, away, home points, away points)."""
    sides = [(a, b, p, q) for a, b, p, q in games] + [(b, a, q, p) for a, b, p, q in games]
    random.Random(season).shuffle(sides)
    df = spark.createDataFrame([("L", season, *s) for s in sides], "league string, season int, team string, op_team string, pts long, op_pts long")
    return {r.team: (r.position, r.games, r.wins, r.point_diff) for r in league_table(df).collect()}


def test_ties_are_separated_by_the_games_among_the_tied(spark):
    # A beat B, B beat C and C beat A; all three beat D. In the games among the three, A is at 1 - 5 = -4 points,
    # B at -1 + 10 = 9 and C at -10 + 5 = -5. Over all games A would be first.
    games = [("A", "B", 80, 79), ("B", "C", 90, 80), ("C", "A", 85, 80), ("A", "D", 99, 50), ("D", "B", 50, 51), ("C", "D", 70, 50)]
    assert _table_of(spark, games) == {"B": (1, 3, 2, 10), "A": (2, 3, 2, 45), "C": (3, 3, 2, 15), "D": (4, 3, 0, -70)}


def test_parts_of_a_split_group_start_again(spark):
    # A, B and C won half of their games. C lost all games among the three, A and B one of theirs each. In the two
    # games between A and B, B has 11 points more; with the games against C, A would have.
    games = [("A", "B", 71, 70), ("B", "A", 72, 60), ("A", "C", 99, 50), ("C", "A", 50, 99), ("B", "C", 80, 79), ("C", "B", 70, 71)]
    games += [(t, f"{t}{i}", 1, 2) for t in "AB" for i in "12"] + [("C", f"C{i}", 2, 1) for i in "1234"]
    found = _table_of(spark, games)
    assert [found[t][0] for t in "BAC"] == [5, 6, 7]
    assert {found[t][0] for t in ("A1", "A2", "B1", "B2")} == {1} and {found[f"C{i}"][0] for i in "1234"} == {8}
    # Two that have not met are told apart by all their points, or not at all.
    apart = _table_of(spark, [("A", "X", 9, 1), ("B", "Y", 8, 1), ("C", "Z", 8, 1)])
    assert {t: v[0] for t, v in apart.items()} == {"A": 1, "B": 2, "C": 2, "Y": 4, "Z": 4, "X": 6}
    # A tie is no win, and comes after one.
    assert _table_of(spark, [("A", "B", 5, 5), ("C", "A", 7, 5)])["C"] == (1, 1, 1, 2)


def test_intervals_match_plain_resampling(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(0, 5, 150)
    y = 50 + 2 * x + rng.normal(0, 8, 150)
    halves = np.column_stack([x, 0.3 * y + rng.normal(0, 10, 150), y])
    stats = spark.createDataFrame([("L", i, "T", *map(float, v)) for i, v in enumerate(zip(x, y))] + [("S", i, "T", float(i), 1.0) for i in range(9)],
                                  "league string, season int, team string, netrtg double, win_pct double")
    parts = spark.createDataFrame([("L", i, "T", *map(float, v)) for i, v in enumerate(halves)],
                                  "league string, season int, team string, rating double, wins double, later double")
    found = {(r.league, r.measure): r for r in RP.fit_uncertainty(stats, parts).collect()}
    again = {(r.league, r.measure): r for r in RP.fit_uncertainty(stats.repartition(5), parts.orderBy("later")).collect()}
    draws = rng.integers(0, 150, (4000, 150))
    corr = lambda a, b: np.array([np.corrcoef(a[d], b[d])[0, 1] for d in draws])
    plain = {"slope": [np.polyfit(x[d], y[d], 1)[0] for d in draws], "corr": corr(x, y), "foresight": corr(x, y) - corr(halves[:, 1], y)}
    for measure, values in plain.items():
        r, bounds = found["L", measure], np.quantile(values, [0.025, 0.975])
        assert np.abs(np.array([r.low, r.high]) - bounds).max() < 0.1 * (r.high - r.low)
        assert np.allclose([r.low, r.high], again["L", measure][4:], rtol=1e-9)
    assert found["L", "slope"].low < 2 < found["L", "slope"].high
    assert found["S", "slope"][2:] == (9, 0.0, None, None) and found["S", "corr"].value is None


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_reports_as_known_match_reports_of_that_time(spark, scale):
    con = duck(data_dir(scale))
    league, season = con.execute("SELECT league, season FROM box_snapshots GROUP BY ALL ORDER BY count(DISTINCT loaded_at) DESC, 1, 2 LIMIT 1").fetchone()
    con.execute("ALTER VIEW box_snapshots RENAME TO delivered")
    con.execute(f"CREATE TABLE of_season AS SELECT * FROM delivered WHERE league = '{league}' AND season = {season}")
    dates = [d for d, in con.execute("SELECT DISTINCT loaded_at FROM of_season ORDER BY 1").fetchall()]
    report = J.report_as_known_job(spark, data_dir(scale)).where((F.col("league") == league) & (F.col("season") == season)).cache()
    assert len(dates) > 2 and report.select("known_at").distinct().count() == len(dates)
    corrected = 0
    for date in (dates[0], dates[len(dates) // 2], dates[-1]):
        con.execute("CREATE OR REPLACE TABLE box_snapshots AS SELECT * FROM of_season WHERE loaded_at <= ?", [date])
        then = report.where(F.col("known_at") == F.lit(date))
        wanted = f"SELECT league, season, team, metric, value, rank FROM ({TEAM_REPORT_SQL}) WHERE league = '{league}' AND season = {season}"
        assert assert_same(then.select("league", "season", "team", "metric", "value", "rank"), con, wanted) > 0
        # The same games as known in the end.
        con.execute("""CREATE OR REPLACE TABLE box_snapshots AS SELECT * FROM of_season
                       WHERE (game_id, team) IN (SELECT (game_id, team) FROM of_season WHERE loaded_at <= ?)""", [date])
        wanted = wanted.replace("value, rank", "value AS corrected_value", 1)
        assert assert_same(then.select("league", "season", "team", "metric", "corrected_value"), con, wanted) > 0
        corrected += then.where("value <> corrected_value").count()
    assert corrected and report.where((F.col("known_at") == F.lit(dates[-1])) & ~F.col("value").eqNullSafe(F.col("corrected_value"))).count() == 0


def test_unknown_clubs_get_the_nearest_name(spark):
    base = data_dir("sf0.01")
    roster = J.clean_roster(spark, base)
    gone = {r.clean_name for r in roster.where("season = 2026").orderBy("league", "clean_name").collect()[::5]}
    left = roster.where(~F.col("clean_name").isin(list(gone)))
    found = unknown_clubs(J.manifest_fetches(spark, base), left, spark.read.parquet(f"{base}/game_pages.parquet")).collect()
    known = left.collect()

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, before = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        return row[-1]

    assert len(found) > 5
    for r in found:
        assert r.name.lower() in gone
        nearest = min((distance(r.name.lower(), k.clean_name), -k.season, k.clean_name, k.site_code) for k in known if k.league == r.league)
        assert (r.distance, r.suggestion, r.site_code) == (nearest[0], nearest[2], nearest[3])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fixtures_match_the_clubs_pages(spark, scale):
    aliases = {r["site_code"]: r["team"] for r in _table(scale, "code_aliases")}
    names, clubs, latest, expected = {}, {}, {}, set()
    for r in sorted(_table(scale, "rosters"), key=lambda r: r["season"]):
        names[r["league"], roster_name(r["team_name"])] = r["site_code"]
        clubs.setdefault((r["league"], r["season"]), set()).add(r["site_code"])
    for p in sorted(_table(scale, "team_pages"), key=lambda p: (p["fetched_at"], p["fetch_id"])):
        latest[p["url"]] = p["html"]
    for url, html in latest.items():
        league, club, season = url.split("stats.")[1].split(".")[0].upper(), url.split("clubcode=")[1].split("&")[0], int(url.split("seasoncode=E")[1])
        for i, c in enumerate(map(cells, page_rows(html))):
            if i < 2 * len(clubs.get((league, season), ())) - 2 and len(c) == 3 and c[0].isdigit() and c[2].count(":") == 1 and c[1][:3] in ("vs ", "at "):
                pair = [club, names.get((league, roster_name(c[1][3:])), c[1][3:])][:: 1 if c[1][:2] == "vs" else -1]
                home, away = (aliases.get(t, t) for t in pair)
                expected.add((league, season, int(c[0]), f"{season}_{c[0]}_{home}_{away}", home, away))
    found = J.fixture_preview_job(spark, data_dir(scale)).collect()
    ratings = {(r.league, r.season, r.team): r for r in J.team_stats_table(spark, data_dir(scale), [2026]).collect()}
    assert expected and sorted(r[:6] for r in found) == sorted(expected)
    for r in found:
        home, away = (ratings.get((r.league, r.season, t)) for t in (r.home_team, r.away_team))
        shown = [home and home.netrtg, away and away.netrtg, home and home.home_netrtg, away and away.away_netrtg]
        assert r[6:] == pytest.approx(tuple(shown))
