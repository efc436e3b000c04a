"""Requested seasons brought up to date: against SQL over the same rows, reused, overwritten and run again."""

import os
import shutil
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hoopframe.plans import jobs as J
from hoopframe.plans import sql as Q
from hoopframe.schema import BOX_COLUMNS, MEASURES
from hoopframe.sources.snapshots import read_snapshot_files

from .conftest import data_dir
from .oracle import assert_same, duck
from .test_page_ingest import expected

# The requested seasons' stored rows, and over them (as later deliveries) the rows read from pages.
_SEASONS_SQL = """
WITH stored AS (
  SELECT b.* FROM all_snapshots b JOIN (SELECT DISTINCT league, season, done_rounds FROM scrape_requests) r
  ON b.snapshot = r.league || '/games_stats_' || r.season || '_r' || r.done_rounds || '.csv'
)
SELECT * FROM stored WHERE (game_id, team) NOT IN (SELECT (game_id, team) FROM page_rows)
UNION ALL BY NAME SELECT *, TIMESTAMP '2030-01-01' AS loaded_at FROM page_rows
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_updated_seasons_match_sql(spark, scale):
    con = duck(data_dir(scale))
    rows, rejects = expected(scale)
    columns = ["league", "game_id", "season", "round", "team", "location", *MEASURES]
    con.register("page_rows", pa.Table.from_pylist([dict(zip(columns, r)) for r in rows]))
    con.execute("ALTER VIEW box_snapshots RENAME TO all_snapshots")
    con.execute(f"CREATE TABLE box_snapshots AS {_SEASONS_SQL}")
    sql = f"""SELECT s.*, r.completed_rounds FROM ({Q.TEAM_SEASON_STATS_SQL}) s
              JOIN (SELECT DISTINCT league, season, completed_rounds FROM scrape_requests) r USING (league, season)"""
    assert assert_same(J.update_season_stats_job(spark, data_dir(scale)), con, sql) > 0


@pytest.fixture
def base(tmp_path):
    """A copy of the tables whose requests a test may change."""
    shutil.copytree(data_dir("sf0.01"), tmp_path / "tables", copy_function=shutil.copyfile)
    os.chmod(tmp_path / "tables", 0o755)
    return str(tmp_path / "tables")


def _request(base, rows):
    requests = pq.read_table(f"{base}/scrape_requests.parquet")
    full = [r | {"requested_at": datetime(2026, 12, 1)} for r in rows]
    pq.write_table(pa.Table.from_pylist(full, requests.schema), f"{base}/scrape_requests.parquet")
    return requests.to_pylist()


def _files(store):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(store) for f in fs if f.startswith("part-")}


def test_seasons_are_reused_and_only_requested_ones_overwritten(spark, base, tmp_path):
    store = str(tmp_path / "store")
    first = sorted(J.update_seasons(spark, base, store).box_scores.collect())
    before = _files(store)
    again = J.update_seasons(spark, base, store)
    assert sorted(again.box_scores.collect()) == first and again.rejects.count() == 0 and _files(store) == before
    requests = _request(base, [])
    assert J.update_seasons(spark, base, store).box_scores.count() == 0
    one = next(r for r in requests if r["done_rounds"] > 0)
    _request(base, [one])
    rows = J.update_seasons(spark, base, store, overwrite=True).box_scores.collect()
    assert sorted(rows) == [r for r in first if (r.league, r.season) == (one["league"], one["season"])]
    changed = {f for f, t in _files(store).items() if before.get(f) != t}
    assert changed and all(f"{one['league']}/games_stats_{one['season']}_r{one['completed_rounds']}.csv/" in f for f in changed)


def test_unfit_requests_are_errors(spark, base, tmp_path):
    store = str(tmp_path / "store")
    league = pq.read_table(f"{base}/leagues.parquet").to_pylist()[0]["league"]
    ask = lambda *rounds: _request(base, [{"league": league, "season": 2026, "completed_rounds": c, "done_rounds": d} for c, d in rounds])
    ask((5, 0), (6, 0))
    with pytest.raises(ValueError, match=f"conflicting scrape requests for {league} 2026"):
        J.update_seasons(spark, base, store)
    ask((99, 98))
    with pytest.raises(ValueError, match=f"snapshot not found: {league}/games_stats_2026_r98.csv"):
        J.update_seasons(spark, base, store)
    assert not os.path.exists(store)


def test_csv_snapshots_come_back_unchanged(spark, tmp_path):
    from hoopframe.sources.snapshots import write_box_scores

    box = J.current_box_scores(spark, data_dir("sf0.001"), [2026])
    write_box_scores(box, str(tmp_path / "table"), str(tmp_path / "csv"))
    names = [f"{r.league}/games_stats_{r.season}_r{r.rounds}.csv"
             for r in box.groupBy("league", "season").agg(F.max("round").alias("rounds")).collect()]
    back = read_snapshot_files(spark, str(tmp_path / "csv"), names).select(*BOX_COLUMNS)
    assert sorted(back.collect(), key=str) == sorted(box.select(*BOX_COLUMNS).collect(), key=str)


def test_scores_are_appended_once(spark, tmp_path):
    base, store = str(tmp_path / "tables"), str(tmp_path / "scores")
    os.mkdir(base)
    for name in ("team_pages", "rosters", "code_aliases"):
        shutil.copyfile(f"{data_dir('sf0.01')}/{name}.parquet", f"{base}/{name}.parquet")
    pages = pq.read_table(f"{base}/team_pages.parquet")
    pq.write_table(pages.slice(0, 0), f"{base}/team_pages.parquet")
    assert J.load_games_scores(spark, base, store).count() == 0
    pq.write_table(pages.slice(0, len(pages) // 2), f"{base}/team_pages.parquet")
    first = J.load_games_scores(spark, base, store).collect()
    before = _files(store)
    pq.write_table(pages, f"{base}/team_pages.parquet")
    second = J.load_games_scores(spark, base, store).collect()
    assert before.items() <= _files(store).items()
    assert len(second) > len(first) > 0 and len({r.game_id for r in second}) == len(second)
    files = _files(store)
    assert sorted(J.load_games_scores(spark, base, store).collect()) == sorted(second) and _files(store) == files
