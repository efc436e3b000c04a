"""Player tables, archived pages and season forecasts against plain-Python versions of the same."""

import itertools
import math
import re
from collections import defaultdict
from html.parser import HTMLParser
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopframe.operators.archive import archived_outcomes
from hoopframe.operators.forecast import season_forecast
from hoopframe.operators.teams import team_roster
from hoopframe.plans import jobs as J
from hoopframe.schema import BOX_COLUMNS, COUNT_MEASURES, MEASURES, box_score_schema

from .conftest import data_dir
from .oracle import duck
from .test_page_extraction import cells, club_name, page_rows, parse_totals
from .test_page_ingest import _table, roster_name

SCALES = ["sf0.01", "odd"]


def _latest(scale, table):
    """Html by url, of the latest fetch."""
    return {p["url"]: p["html"] for p in sorted(_table(scale, table), key=lambda p: (p["fetched_at"], p["fetch_id"]))}


def _clubs(scale):
    """A function from a league and a club's name to its display code."""
    aliases = {r["site_code"]: r["team"] for r in _table(scale, "code_aliases")}
    names = {(r["league"], roster_name(r["team_name"])): r["site_code"] for r in sorted(_table(scale, "rosters"), key=lambda r: r["season"])}

    def code(league, name):
        site = names.get((league, club_name(name).lower()))
        return aliases.get(site, site)

    return code


def _place(url):
    league, code, season = re.fullmatch(r"\w+://stats\.(\w+)\..*gamecode=(\d+)&seasoncode=E(\d+)", url).groups()
    return league.upper(), int(season), int(code)


def expected_players(scale):
    code = _clubs(scale)
    found = defaultdict(lambda: [set(), 0, [0] * 18])
    for url, page in _latest(scale, "game_pages").items():
        league, season, _ = _place(url)
        texts = page_rows(page)
        rows = [cells(t) for t in texts]
        ends = [i for i, c in enumerate(rows) if c and c[0] == "Totals"]
        header = next((i for i in (1, 2) if "By Quarter" in texts[i]), 0) + 1
        teams = [code(league, texts[header]), code(league, texts[header + 1])]
        if len(ends) != 2 or None in teams or any(parse_totals(rows[i][1:]) is None for i in ends):
            continue
        for i, c in enumerate(rows[:ends[1]]):
            stats = parse_totals(c[2:]) if len(c) == 18 else None
            if stats is not None:
                entry = found[league, season, teams[i > ends[0]], c[1].upper()]
                minutes, seconds = c[2].split(":")
                entry[0].add(url)
                entry[1] += 60 * int(minutes) + int(seconds)
                entry[2] = [a + b for a, b in zip(entry[2], stats[1:-1])]
    return found


@pytest.mark.parametrize("scale", SCALES)
def test_player_seasons(spark, scale):
    want = expected_players(scale)
    got = {(r.league, r.season, r.team, r.player): r for r in J.player_season_stats_job(spark, data_dir(scale)).collect()}
    assert len(want) > 100 and got.keys() == want.keys()
    for key, (games, seconds, sums) in want.items():
        r, s = got[key], dict(zip(COUNT_MEASURES[1:], sums))
        assert (r.games, [r[m] for m in s]) == (len(games), sums)
        shots, chances = s["fg2a"] + s["fg3a"], s["fg2a"] + s["fg3a"] + 0.44 * s["fta"]
        wanted = [seconds / 60, shots and 100 * (s["fg2m"] + 1.5 * s["fg3m"]) / shots, chances and 50 * s["pts"] / chances,
                  seconds and 2400 * s["pts"] / seconds]
        known = [True, shots, chances, seconds]
        assert [r.minutes, r.efg_pct, r.ts_pct, r.pts40] == [pytest.approx(w) if k else None for w, k in zip(wanted, known)]


class _OpenRows(HTMLParser):
    """Text of every row; a row also ends where the next one starts."""

    def __init__(self):
        super().__init__()
        self.rows = []

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            self.rows.append("")

    def handle_data(self, data):
        if self.rows:
            self.rows[-1] += data


def expected_archive(scale):
    code, size = _clubs(scale), {r["league"]: r["n_teams"] // 2 for r in _table(scale, "leagues")}
    out = {}
    for url, page in _latest(scale, "archive_pages").items():
        league, season, number = _place(url)
        reader = _OpenRows()
        reader.feed(page)
        rows = [c for c in map(cells, reader.rows) if c]
        heads = [i for i, c in enumerate(rows) if c[0] == "Player"]
        totals = []
        for i in (i for i, c in enumerate(rows) if c[0] == "Totals"):
            named = dict(zip(rows[max(h for h in heads if h < i)], rows[i]))
            named.setdefault("Fv", named.get("Blk"))
            totals.append(parse_totals([named[n] for n in "Min Pts 2FG 3FG FT O D T As St To Fv Ag Cm Rv PIR".split()]))
        teams = [code(league, rows[heads[0] - 2][0]), code(league, rows[heads[0] - 1][0])]
        if len(totals) == 2 and None not in totals + teams:
            game = f"{season}_{math.ceil(number / size[league])}_{teams[0]}_{teams[1]}"
            out |= {(game, team): t for team, t in zip(teams, totals)}
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_archived_pages(spark, scale):
    want = expected_archive(scale)
    got = {(r.game_id, r.team): r for r in J.archive_backfill_job(spark, data_dir(scale)).collect()}
    assert len(want) > 100 and got.keys() == want.keys()
    assert all(tuple(got[k][m] for m in MEASURES) == pytest.approx(v) for k, v in want.items())
    newest = duck(data_dir(scale)).execute(
        f"select game_id, team, {', '.join(f'max({m})' for m in MEASURES)} from box_snapshots semi join (select game_id, team, "
        "max(loaded_at) loaded_at from box_snapshots group by all) using (game_id, team, loaded_at) group by all"
    ).fetchall()
    newest = {r[:2]: r[2:] for r in newest}

    def stored(key):
        if key not in newest:
            return "missing"
        if any(b is not None and abs(a - b) > 0.001 for a, b in zip(want[key], newest[key])):
            return "different"
        return "gaps" if None in newest[key] else "same"

    assert {k: r.stored for k, r in got.items()} == {k: stored(k) for k in want}


# A made-up page: heading rows that no known layout has, columns in another order, one row without cells.
HEADS = "Player PIR Min Pts 3FG 2FG FT O D T As St To Blk Ag Cm Rv"
TOTALS = "Totals {} 200:00 80 5/20 25/40 15/20 9 20 29 15 7 12 3 2 20 19"


def _page(*rows):
    return "<TABLE>" + "".join("<TR class=r>" + "".join(f"\n<TD>{c}" for c in r.split(" ")) + "\n" for r in rows) + "</TABLE>"


def test_unusual_and_broken_archive_pages(spark):
    good = ["Season Review", "", "Reds", "Blues", HEADS, TOTALS.format(90), HEADS, TOTALS.format(70)]
    pages = {
        1: good, 2: good[:-1], 3: good[:6] + good[7:], 4: good[:2] + ["Greens"] + good[3:],
        5: good[:4] + [HEADS.replace("PIR", "Other")] + good[5:], 6: [], 7: good,
    }
    url = "https://stats.liga.example/boxscore?gamecode={}&seasoncode=E2001"
    rows = [(i, url.format(i) if i < 7 else "https://stats.liga.example/boxscore", _page(*p)) for i, p in pages.items()]
    df = spark.createDataFrame(rows, "fetch_id long, url string, html string").withColumn("fetched_at", F.timestamp_seconds(F.lit(0)))
    roster = team_roster(spark.createDataFrame([("LIGA", 2001, "RED", "Reds"), ("LIGA", 2001, "BLU", "Blues")],
                                               "league string, season int, site_code string, team_name string"))
    leagues = spark.createDataFrame([("LIGA", 4)], "league string, n_teams int")
    aliases = spark.createDataFrame([("RED", "RDS")], "site_code string, team string")
    out = archived_outcomes(df, leagues, roster, aliases).collect()
    assert {r.fetch_id: r.reason for r in out} == {
        1: None, 2: "totals_count", 3: "bad_cells", 4: "unknown_team", 5: "bad_cells", 6: "totals_count", 7: "bad_url"}
    home, away = (r for team in ("RDS", "BLU") for r in out if r.fetch_id == 1 and r.team == team)
    assert (home.game_id, home.round, home.location, away.location) == ("2001_1_RDS_BLU", 1, "home_team", "away_team")
    assert (home.pir, away.pir, home.fg2m, home.fg3a, home.blk, home.pfd) == (90, 70, 25, 20, 3, 19)


def _box(game, team, **values):
    given = {"league": "L", "game_id": game, "season": 2001, "round": 1, "team": team, "location": "home_team", "poss": 70.04}
    given = dict.fromkeys(COUNT_MEASURES, 5) | given | values
    return tuple(given[c] for c in BOX_COLUMNS)


def _exact_forecast(teams, games, played):
    """Expected wins and chances of finishing first, over all ways in which the open games can end."""
    rated = sorted({t for g in games for t in g[:2]})
    design = [[(t == h) - (t == a) for t in rated] + [1] for h, a, *_ in games] + [[1] * len(rated) + [0]]
    margins = np.array([100 * (p - q) / 80 for *_, p, q in games])
    solution = np.linalg.lstsq(np.array(design, float), np.append(margins, 0), rcond=None)[0]
    spread = np.sqrt(np.mean((margins - np.array(design[:-1]) @ solution) ** 2))
    rating = dict(zip(rated, solution))
    open_games = [g for g in itertools.permutations(teams, 2) if g not in played]
    chances = [NormalDist(solution[-1] + rating.get(h, 0) - rating.get(a, 0), spread).cdf(0) for h, a in open_games]
    wins = {t: sum(t == (h if p > q else a) for h, a, p, q in games if p != q) for t in teams}
    mean, first = dict.fromkeys(teams, 0.0), dict.fromkeys(teams, 0.0)
    for ends in itertools.product((0, 1), repeat=len(open_games)):
        chance, final = 1.0, dict(wins)
        for away_won, lost, game in zip(ends, chances, open_games):
            chance *= lost if away_won else 1 - lost
            final[game[away_won]] += 1
        for t in teams:
            mean[t] += chance * final[t]
            first[t] += 100 * chance * (final[t] == max(final.values()))
    return {t: (wins[t], sum(t in g for g in open_games), pytest.approx(mean[t], abs=1e-6), pytest.approx(first[t], abs=1.5)) for t in teams}


def test_forecast_equals_all_possible_endings(spark):
    # E has not played with both sides known. C and A tied. Only one side of B at D was delivered. All games are made up.
    games = [("A", "B", 90, 80), ("B", "A", 85, 84), ("A", "C", 88, 70), ("C", "A", 80, 80), ("B", "C", 75, 79),
             ("C", "D", 81, 66), ("D", "A", 70, 77), ("A", "D", 99, 80), ("D", "C", 90, 71), ("D", "B", 80, 70)]
    alone = [("B", "D"), ("E", "A"), ("A", "E"), ("E", "B")]
    rows = [_box(f"2001_1_{h}_{a}", t, pts=p, location=s, poss=80.0)
            for h, a, *points in games for t, p, s in zip((h, a), points, ("home_team", "away_team"))]
    rows += [_box(f"2001_1_{h}_{a}", h, pts=99, poss=80.0) for h, a in alone]
    clubs = spark.createDataFrame([("L", 2001, t) for t in "ABCDE"] + [("M", 2002, "X"), ("M", 2002, "Y")], "league string, season int, team string")
    out = season_forecast(spark.createDataFrame(rows, box_score_schema()), clubs).collect()
    found = {r.team: (r.wins, r.open_games, r.expected_wins, r.first_pct) for r in out}
    assert found.pop("X") == found.pop("Y") == (0, 2, None, None)
    assert found == _exact_forecast("ABCDE", games, {g[:2] for g in games} | set(alone))


def test_forecast_covers_every_club_of_the_latest_seasons(spark):
    base = data_dir("odd")
    out = J.season_forecast_job(spark, base).toPandas()
    latest = duck(base).execute("select league, count(distinct site_code) from rosters semi join (select league, max(season) season "
                                "from rosters group by all) using (league, season) group by all").fetchall()
    assert dict(out.groupby("league").size()) == dict(latest)
    # Each open game is somebody's win, and somebody finishes first.
    wins = out.groupby("league")[["wins", "open_games", "expected_wins", "first_pct"]].sum()
    assert (wins["expected_wins"] - wins["wins"] - wins["open_games"] / 2).abs().max() < 1e-6
    assert (wins["first_pct"] >= 100).all()
