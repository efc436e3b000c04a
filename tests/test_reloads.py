"""Cached season loads after new deliveries, character references, and rows without end tags."""

import html
import random
import shutil
from html.parser import HTMLParser

from pyspark.sql import functions as F

from hoopframe.functions.columns import decode_entities
from hoopframe.operators.extract import row_texts
from hoopframe.plans import jobs as J

from .conftest import data_dir


def test_a_new_delivery_renews_its_season_only(spark, tmp_path):
    base = tmp_path / "tables"
    base.mkdir()
    for name in ("rosters", "code_aliases"):
        shutil.copy(f"{data_dir('sf0.001')}/{name}.parquet", base)
    snaps = spark.read.parquet(f"{data_dir('sf0.001')}/box_snapshots.parquet")
    last = snaps.agg(F.max("loaded_at")).first()[0]
    target = f"{base}/box_snapshots.parquet"
    snaps.where(F.col("loaded_at") < F.lit(last)).write.parquet(target)
    store = str(tmp_path / "store")
    before = J.load_teams_stats(spark, str(base), store).collect()
    untouched = {f.name for f in (tmp_path / "store").rglob("*.parquet")}
    snaps.where(F.col("loaded_at") == F.lit(last)).write.mode("append").parquet(target)
    after = J.load_teams_stats(spark, str(base), store).collect()
    fresh = J.load_teams_stats(spark, str(base), str(tmp_path / "fresh")).collect()
    assert sorted(after, key=str) == sorted(fresh, key=str) != sorted(before, key=str)
    assert untouched & {f.name for f in (tmp_path / "store").rglob("*.parquet")}


def test_character_references(spark):
    texts = ["Caf&eacute; &#233;&#xE9;&ldquo;", "&amp;lt; &bogus; & x", "plain", "&#0;&#xD800;", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = {r.t: r.d for r in df.select("t", decode_entities("t").alias("d")).collect()}
    assert found == {t: t and html.unescape(t) for t in texts}


def test_rows_without_end_tags(spark):
    page = "<table><tr><td>a<tr class=x><td>b</td></tr><TR>c</table>zz<tr>d"
    df = spark.createDataFrame([(page,)], "html string")
    assert df.select(row_texts().alias("rows")).first().rows == ["a", "b", "c", "d"]


class _NestedRows(HTMLParser):
    """Text of every ``<tr>``, its inner tables included, by keeping the open rows of each open table."""

    def __init__(self):
        super().__init__()
        self.rows, self.tables = [], [None]

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            self.tables[-1] = len(self.rows)
            self.rows.append("")
        elif tag == "table":
            self.tables.append(None)

    def handle_endtag(self, tag):
        if tag == "tr":
            self.tables[-1] = None
        elif tag == "table" and len(self.tables) > 1:
            self.tables.pop()
        elif tag == "table":
            self.tables[-1] = None

    def handle_data(self, data):
        for row in self.tables:
            if row is not None:
                self.rows[row] += data


def test_rows_around_inner_tables(spark):
    table = lambda *rows: "<TABLE border=1>" + "".join(f"<tr class=a><td>{r}</td></tr>\n" for r in rows) + "</table >"
    pages = [
        table("out1" + table("in1", "in2") + "out2", "next"),
        table(table("a" + table("b", "c" + table("d")) + "e") + "&amp;f", table("g")),
        "<table><tr>a<table><tr>b<tr>c</table>d<tr>e</table>f<tr>g",
        "<tr>x<table><table><tr>y</table></table>z</tr></table><tr>w</table>v" + table("u" + table() + "t"),
        table("plain", ""),
        "",
    ]
    rng = random.Random(9)
    parts = ["<table>", "</table>", "<tr>", "</tr>", "<td>", "</td>", "x", "y ", "&lt;"]
    pages += ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(200)]
    df = spark.createDataFrame(list(enumerate(pages)), "i int, html string")
    found = dict(df.select("i", row_texts()).collect())
    for i, page in enumerate(pages):
        parser = _NestedRows()
        parser.feed(page)
        parser.close()
        if any(part.count("<table") > 1 for part in page.lower().split("</table")):
            assert found[i] == parser.rows, page
