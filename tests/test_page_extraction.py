"""Page extraction jobs against a plain-Python reading of the same pages.

The expected rows come from the standard library's ``html.parser`` walking
each page's DOM, an independent route from the regular expressions the
Spark jobs use. Pages are read straight from the Parquet file.
"""

import math
import re
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from hoopframe.plans import jobs as J

from .conftest import data_dir

SCALES = ["sf0.01", "odd"]


class _Rows(HTMLParser):
    """Text of every ``<tr>`` in document order, outside comments, scripts and styles."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows, self._cur, self._hidden = [], None, 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self._hidden += 1
        elif tag == "tr" and not self._hidden:
            self._cur = []

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self._hidden -= 1
        elif tag == "tr" and not self._hidden and self._cur is not None:
            self.rows.append("".join(self._cur))
            self._cur = None

    def handle_data(self, data):
        if self._cur is not None and not self._hidden:
            self._cur.append(data)


def page_rows(html):
    p = _Rows()
    p.feed(html)
    p.close()
    return p.rows


def cells(text):
    pieces = [re.sub(r"^\s+|\s+$", "", p) for p in re.split(r"\r?\n", text)]
    return [p.replace("\xa0", " ") for p in pieces if p]


def club_name(text):
    out = text.replace("\xa0", " ")
    out = re.sub(r"[\r\n\t]|\d", "", out)
    return re.sub(r"\s+", " ", out).strip()


def pages(scale):
    return pq.read_table(f"{data_dir(scale)}/game_pages.parquet", columns=["fetch_id", "url", "html"]).to_pylist()


def expected_rows(scale):
    return {(p["fetch_id"], i): t for p in pages(scale) for i, t in enumerate(page_rows(p["html"]))}


@pytest.mark.parametrize("scale", SCALES)
def test_table_rows(spark, scale):
    got = {(r.fetch_id, r.row_idx): r.text for r in J.table_rows_job(spark, data_dir(scale)).collect()}
    want = expected_rows(scale)
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_row_cells(spark, scale):
    got = {(r.fetch_id, r.row_idx): list(r.cells) for r in J.row_cells_job(spark, data_dir(scale)).collect()}
    want = {k: cells(t) for k, t in expected_rows(scale).items()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_game_teams(spark, scale):
    want = {}
    for p in pages(scale):
        rows = page_rows(p["html"])
        at = lambda i: rows[i] if i < len(rows) else None
        if at(1) is not None and "By Quarter" in at(1):
            h = 2
        elif at(2) is not None and "By Quarter" in at(2):
            h = 3
        else:
            h = 1
        name = lambda i: None if at(i) is None else club_name(at(i))
        want[p["fetch_id"]] = (name(h), name(h + 1))
    got = {r.fetch_id: (r.home_name, r.away_name) for r in J.game_teams_job(spark, data_dir(scale)).collect()}
    assert got == want


def expected_totals(scale):
    out = {}
    for p in pages(scale):
        rows = [(i, cells(t)) for i, t in enumerate(page_rows(p["html"]))]
        kept = [(i, c) for i, c in rows if c and c[0] == "Totals"]
        for n, (i, c) in enumerate(kept):
            loc = "home_team" if n == 0 else "away_team" if n == 1 else "extra"
            out[(p["fetch_id"], i)] = (loc, len(kept), c[1:])
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_totals_rows(spark, scale):
    got = {(r.fetch_id, r.row_idx): (r.location, r.n_totals, list(r.cells))
           for r in J.totals_rows_job(spark, data_dir(scale)).collect()}
    assert got == expected_totals(scale)


def parse_totals(c):
    """The 16 cells as the twenty measures, or None when any cell does not parse."""
    if len(c) != 16:
        return None
    whole = re.fullmatch(r"(\d+):(\d+)", c[0])
    pairs = [re.fullmatch(r"(\d+)/(\d+)", x) for x in c[2:5]]
    ints = [re.fullmatch(r"-?\d+", x) for x in [c[1]] + c[5:]]
    if whole is None or None in pairs or None in ints:
        return None
    pts, rest = int(c[1]), [int(x) for x in c[5:]]
    (f2m, f2a), (f3m, f3a), (ftm, fta) = [(int(m[1]), int(m[2])) for m in pairs]
    oreb, dreb, reb, ast, stl, tov, blk, blka, pf, pfd, pir = rest
    poss = round((100 * (f2a + f3a) + 44 * fta - 100 * oreb + 100 * tov)) / 100
    return (int(whole[1]), pts, f2m, f2a, f3m, f3a, ftm, fta, oreb, dreb, reb, ast, stl, tov,
            blk, blka, pf, pfd, pir, poss)


@pytest.mark.parametrize("scale", SCALES)
def test_parse_box_scores(spark, scale):
    want = {}
    for (fid, _), (loc, _, c) in expected_totals(scale).items():
        if loc != "extra":
            want[(fid, loc)] = parse_totals(c)
    cols = ["mts", "pts", "fg2m", "fg2a", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast",
            "stl", "tov", "blk", "blka", "pf", "pfd", "pir", "poss"]
    got = {}
    for r in J.parse_box_scores_job(spark, data_dir(scale)).collect():
        values = tuple(r[c] for c in cols)
        assert r.valid == (r.poss is not None)
        got[(r.fetch_id, r.location)] = values if r.valid else None
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        if w is None or g is None:
            assert g == w, k
        else:
            assert g[:-1] == w[:-1], k
            assert math.isclose(g[-1], w[-1], abs_tol=1e-9), k
