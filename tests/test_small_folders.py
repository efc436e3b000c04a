"""A stored league-season costs as few files as it can."""

import os

from hoopframe.schema import BOX_COLUMNS, box_score_schema
from hoopframe.sources.snapshots import write_box_scores


def test_a_season_is_one_file_in_the_table_and_one_as_csv(spark, tmp_path):
    values = {"league": "L", "round": 1, "team": "A", "location": "home_team", "pts": 80}
    rows = [tuple((values | {"season": s, "game_id": f"{s}_1_A_B"}).get(c) for c in BOX_COLUMNS) for s in (2019, 2020)]
    write_box_scores(spark.createDataFrame(rows, box_score_schema()), f"{tmp_path}/table", f"{tmp_path}/csv")
    for season in (2019, 2020):
        assert len(os.listdir(tmp_path / f"table/league=L/season={season}")) == 1
        assert len(os.listdir(tmp_path / f"csv/L/games_stats_{season}_r1.csv")) == 1
