"""Page ingest against a plain-Python reading of the requests, pages, rosters and aliases.

Each requested game is worked out row by row in Python: its page (latest
fetch of its url), the page's rows through ``html.parser``, its two Totals
rows, its club names resolved in the league's roster, and the display codes.
The Spark jobs must give the same box-score rows and the same quarantine.
"""

import html as htmllib
import math
import re

import pyarrow.parquet as pq
import pytest

from hoopframe.plans import jobs as J

from .conftest import data_dir
from .test_page_extraction import cells, club_name, page_rows, parse_totals

SCALES = ["sf0.01", "odd"]
MEASURES = ["mts", "pts", "fg2m", "fg2a", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast",
            "stl", "tov", "blk", "blka", "pf", "pfd", "pir", "poss"]


def _table(scale, name):
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def roster_name(name):
    """A roster club name cleaned as page names are, lower-cased for matching."""
    out = htmllib.unescape(name).replace("\xa0", " ")
    out = re.sub(r"[\r\n\t]|\d", "", out)
    return re.sub(r"\s+", " ", out).strip().lower()


def expected(scale):
    leagues = {r["league"]: r for r in _table(scale, "leagues")}
    aliases = {r["site_code"]: r["team"] for r in _table(scale, "code_aliases")}
    names = {}
    for r in sorted(_table(scale, "rosters"), key=lambda r: r["season"]):
        names[(r["league"], roster_name(r["team_name"]))] = r["site_code"]
    latest = {}
    for p in _table(scale, "game_pages"):
        key = (p["fetched_at"], p["fetch_id"])
        if p["url"] not in latest or key > latest[p["url"]][0]:
            latest[p["url"]] = (key, p["html"])
    requests = {(r["league"], r["season"], r["completed_rounds"], r["done_rounds"]) for r in _table(scale, "scrape_requests")}
    rows, rejects = [], []
    for league, season, completed, done in requests:
        g = leagues[league]["n_teams"] // 2
        for code in range(done * g + 1, completed * g + 1):
            rnd = math.ceil(code / g)
            url = f"{leagues[league]['base_url']}?gamecode={code}&seasoncode=E{season}"
            reason = None
            if url not in latest:
                reason = "missing"
            else:
                texts = page_rows(latest[url][1])
                totals = [c[1:] for c in map(cells, texts) if c and c[0] == "Totals"]
                stats = [parse_totals(c) for c in totals]
                at = lambda i: texts[i] if i < len(texts) else None
                h = 2 if at(1) and "By Quarter" in at(1) else 3 if at(2) and "By Quarter" in at(2) else 1
                codes = [None if at(i) is None else names.get((league, club_name(at(i)).lower())) for i in (h, h + 1)]
                if len(totals) != 2:
                    reason = "totals_count"
                elif None in stats:
                    reason = "bad_cells"
                elif None in codes:
                    reason = "unknown_team"
            if reason is not None:
                rejects.append((league, season, code, url, reason))
                continue
            home, away = (aliases.get(c, c) for c in codes)
            game_id = f"{season}_{rnd}_{home}_{away}"
            for team, location, s in ((home, "home_team", stats[0]), (away, "away_team", stats[1])):
                rows.append((league, game_id, season, rnd, team, location, *s))
    return rows, rejects


def _close_rows(got, want):
    assert len(got) == len(want)
    for g, w in zip(sorted(got), sorted(want)):
        assert g[:-1] == w[:-1], (g, w)
        assert math.isclose(g[-1], w[-1], abs_tol=1e-9), (g, w)


@pytest.mark.parametrize("scale", SCALES)
def test_box_scores_from_pages(spark, scale):
    want, _ = expected(scale)
    cols = ["league", "game_id", "season", "round", "team", "location"] + MEASURES
    got = [tuple(r) for r in J.box_scores_from_pages_job(spark, data_dir(scale)).select(*cols).collect()]
    assert want
    _close_rows(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_page_rejects(spark, scale):
    _, want = expected(scale)
    got = [tuple(r) for r in J.page_rejects_job(spark, data_dir(scale)).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("scale", SCALES)
def test_resolve_team_codes(spark, scale):
    names = {}
    for r in sorted(_table(scale, "rosters"), key=lambda r: r["season"]):
        names[(r["league"], roster_name(r["team_name"]))] = r["site_code"]
    want = []
    for p in _table(scale, "game_pages"):
        league = re.match(r"[a-z]+://stats\.([^./]+)\.", p["url"])[1].upper()
        texts = page_rows(p["html"])
        at = lambda i: texts[i] if i < len(texts) else None
        h = 2 if at(1) and "By Quarter" in at(1) else 3 if at(2) and "By Quarter" in at(2) else 1
        for side, i in (("home", h), ("away", h + 1)):
            name = None if at(i) is None else club_name(at(i))
            want.append((p["fetch_id"], side, name, None if name is None else names.get((league, name.lower()))))
    got = [tuple(r) for r in J.resolve_team_codes_job(spark, data_dir(scale)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
