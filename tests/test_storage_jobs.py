"""Storage, refresh and cached-load jobs: each must end equal to a table stated in SQL."""

import pytest

from hoopframe.plans import jobs as J
from hoopframe.plans import sql as Q
from hoopframe.sources.snapshots import READ_SNAPSHOTS_SQL

from .conftest import data_dir
from .oracle import assert_same, duck

CASES = [
    (J.read_snapshots_job, READ_SNAPSHOTS_SQL),
    (J.write_box_scores_job, Q.LATEST_BOX_SCORES_ONLY_SQL),
    (J.refresh_box_scores_job, Q.LATEST_BOX_SCORES_ONLY_SQL),
    (J.latest_box_scores_job, Q.LATEST_BOX_SCORES_ONLY_SQL),
    (J.load_teams_stats_job, Q.TEAM_STATS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    base = data_dir(scale)
    assert assert_same(job(spark, base), duck(base), sql) > 0


def test_cached_scores_equal_a_fresh_read(spark):
    base = data_dir("sf0.01")
    cached = J.load_games_scores_job(spark, base)
    fresh = J.game_scores_from_pages_job(spark, base)
    assert sorted(map(tuple, cached.collect())) == sorted(map(tuple, fresh.select(*cached.columns).collect()))


def test_missing_snapshot_names_its_path(spark):
    from pyspark.errors import PySparkException

    from hoopframe.sources.snapshots import read_snapshots

    snaps = spark.read.parquet(f"{data_dir('sf0.001')}/box_snapshots.parquet")
    requests = spark.createDataFrame(
        [("NOPE", 2001, 3, 2)], "league string, season int, completed_rounds int, done_rounds int"
    )
    with pytest.raises(PySparkException, match="NOPE/games_stats_2001_r2.csv"):
        read_snapshots(snaps, requests).collect()
