"""Folders of a stored season table."""

from hoopframe.plans import jobs as J

from .conftest import data_dir


def test_season_tables_are_stored_in_a_folder_per_season(spark, tmp_path):
    stats = J.load_teams_stats(spark, data_dir("sf0.01"), str(tmp_path / "store"))
    folders = {f.name for f in (tmp_path / "store").glob("*=*")}
    assert folders == {f"season={r.season}" for r in stats.select("season").distinct().collect()}
