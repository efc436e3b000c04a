"""Schedule-page jobs against a plain-Python reading of the club pages.

Rows come from ``html.parser`` (shared with the game-page checks); the
league shape, name resolution and aliases are worked out from the raw
tables in Python.
"""

import re
from urllib.parse import parse_qs, urlparse

import pytest

from hoopframe.plans import jobs as J
from hoopframe.plans.sql import GAME_RESULTS_ONLY_SQL

from .conftest import data_dir
from .oracle import duck
from .test_page_extraction import cells, club_name, page_rows
from .test_page_ingest import _table, roster_name

SCALES = ["sf0.01", "odd"]


def schedule_rows(scale):
    shape = {}
    for r in _table(scale, "rosters"):
        shape.setdefault((r["league"], r["season"]), set()).add(r["site_code"])
    latest = {}
    for p in _table(scale, "team_pages"):
        key = (p["fetched_at"], p["fetch_id"])
        if p["url"] not in latest or key > latest[p["url"]][0]:
            latest[p["url"]] = (key, p["html"])
    out = []
    for url, (_, html) in latest.items():
        u = urlparse(url)
        league = re.match(r"stats\.([^.]+)\.", u.netloc)[1].upper()
        q = parse_qs(u.query)
        season, site = int(q["seasoncode"][0][1:]), q["clubcode"][0]
        n_rounds = 2 * (len(shape.get((league, season), ())) - 1)
        for i, text in enumerate(page_rows(html)):
            c = cells(text)
            if i < n_rounds and len(c) > 3:
                out.append((url, league, season, site, i, c[0], c[1], c[2], c[3]))
    return out


def _int(x):
    return int(x) if re.fullmatch(r"-?\d+", x.strip()) else None


def parsed(scale):
    out = []
    for url, league, season, site, i, rnd, outcome, loc_opp, score in schedule_rows(scale):
        word, _, opponent = loc_opp.partition(" ")
        venue = {"vs": "home", "at": "away"}.get(word, word)
        home, _, away = score.partition(" - ")
        out.append((url, i, league, season, site, int(rnd), outcome, venue, opponent,
                    _int(home), _int(away) if away else None))
    return out


def game_scores(scale):
    aliases = {r["site_code"]: r["team"] for r in _table(scale, "code_aliases")}
    names = {}
    for r in sorted(_table(scale, "rosters"), key=lambda r: r["season"]):
        names[(r["league"], roster_name(r["team_name"]))] = r["site_code"]
    games = set()
    for _, _, league, season, club, rnd, _, venue, opponent, hs, as_ in parsed(scale):
        cleaned = club_name(opponent)
        opp = names.get((league, cleaned.lower()), cleaned)
        home, away = {"home": (club, opp), "away": (opp, club)}.get(venue, (None, None))
        home, away = aliases.get(home, home), aliases.get(away, away)
        game_id = "_".join(str(x) for x in (season, rnd, home, away) if x is not None)
        winner = home if hs is not None and as_ is not None and hs > as_ else \
            away if hs is not None and as_ is not None and as_ > hs else None
        games.add((league, game_id, season, rnd, home, away, hs, as_, winner))
    return games


@pytest.mark.parametrize("scale", SCALES)
def test_schedule_rows(spark, scale):
    cols = ["url", "league", "season", "site_code", "row_idx", "round", "outcome", "location_opponent", "score"]
    got = [tuple(r) for r in J.schedule_rows_job(spark, data_dir(scale)).select(*cols).collect()]
    want = schedule_rows(scale)
    assert want
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("scale", SCALES)
def test_parse_schedule(spark, scale):
    cols = ["url", "row_idx", "league", "season", "site_code", "round", "outcome", "venue", "opponent",
            "home_score", "away_score"]
    got = [tuple(r) for r in J.parse_schedule_job(spark, data_dir(scale)).select(*cols).collect()]
    assert sorted(got, key=repr) == sorted(parsed(scale), key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_game_scores_from_pages(spark, scale):
    got = [tuple(r) for r in J.game_scores_from_pages_job(spark, data_dir(scale)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == game_scores(scale)


@pytest.mark.parametrize("scale", SCALES)
def test_reconcile_scores(spark, scale):
    base = data_dir(scale)
    results = {gid: (h, a) for gid, h, a in duck(base).execute(
        f"SELECT game_id, home_points, away_points FROM ({GAME_RESULTS_ONLY_SQL}) AS r"
    ).fetchall()}
    schedule = [(g[1], g[6], g[7]) for g in game_scores(scale)]
    want = []
    seen = set()
    for gid, h, a in schedule:
        seen.add(gid)
        if gid not in results:
            want.append((gid, "schedule_only", h, a, None, None))
        else:
            bh, ba = results[gid]
            if h is None or a is None or bh is None or ba is None or (h, a) != (bh, ba):
                want.append((gid, "mismatch", h, a, bh, ba))
    for gid, (bh, ba) in results.items():
        if gid not in seen:
            want.append((gid, "box_only", None, None, bh, ba))
    got = [tuple(r) for r in J.reconcile_scores_job(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
