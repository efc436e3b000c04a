"""Layout check on real game pages and on copies altered to break the known layouts.

The altered copies are made up for the test: each changes one row of a real page.
"""

import pyarrow.parquet as pq

from hoopframe.operators.extract import page_layout_check

from .conftest import data_dir


def _replace_last(text, old, new):
    head, sep, tail = text.rpartition(old)
    assert sep
    return head + new + tail


def test_known_layouts_pass_and_altered_pages_are_listed(spark):
    pages = pq.read_table(f"{data_dir('sf0.001')}/game_pages.parquet",
                          columns=["fetch_id", "url", "html"]).to_pylist()
    base = pages[0]["html"]
    top = max(p["fetch_id"] for p in pages)
    altered = {
        top + 1: (base.replace("<td>Team</td>", "<td>Teams</td>", 1), "no_team_header"),
        top + 2: (base.replace("<td>Player</td>", "<td>Name</td>", 1), "no_player_header"),
        # The last Totals row, not the one inside the page's script.
        top + 3: (_replace_last(base, "<td>Totals</td>", "<td>Total</td>"), "totals_count"),
    }
    rows = [(p["fetch_id"], p["url"], p["html"]) for p in pages]
    rows += [(fid, f"{pages[0]['url']}&copy={fid}", html) for fid, (html, _) in altered.items()]
    df = spark.createDataFrame(rows, "fetch_id long, url string, html string")
    got = {r.fetch_id: r.issue for r in page_layout_check(df).collect()}
    assert got == {fid: issue for fid, (_, issue) in altered.items()}
