"""Many seasons are written as CSV snapshots by one job."""

from hoopframe.plans import jobs as J
from hoopframe.sources.snapshots import read_snapshot_files, write_season_files

from .conftest import data_dir


def test_seasons_are_written_by_one_job(spark, tmp_path):
    box = J.current_box_scores(spark, data_dir("sf0.001")).localCheckpoint()
    seasons = [(r.league, r.season, f"{r.league}/games_stats_{r.season}_r1.csv")
               for r in box.select("league", "season").distinct().collect()]
    jobs = lambda: len(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    before = jobs()
    write_season_files(box, [*seasons, ("NONE", 2026, "NONE/games_stats_2026_r1.csv")], str(tmp_path))
    assert len(seasons) > 10 > jobs() - before
    back = read_snapshot_files(spark, str(tmp_path), [name for *_, name in seasons] + ["NONE/games_stats_2026_r1.csv"])
    assert sorted(back.select(box.columns).collect(), key=str) == sorted(box.collect(), key=str)
