"""Game-level, roster and manifest jobs against plain-SQL statements."""

import pytest

from hoopframe.plans import game_sql as Q
from hoopframe.plans import jobs as J

from .conftest import data_dir
from .oracle import assert_same, duck

CASES = [
    (J.pair_opponents_job, Q.PAIR_OPPONENTS_SQL),
    (J.team_game_stats_job, Q.TEAM_GAME_STATS_SQL),
    (J.win_ratios_job, Q.WIN_RATIOS_SQL),
    (J.team_roster_job, Q.TEAM_ROSTER_SQL),
    (J.league_shape_job, Q.LEAGUE_SHAPE_SQL),
    (J.game_manifest_job, Q.GAME_MANIFEST_SQL),
    (J.team_page_manifest_job, Q.TEAM_PAGE_MANIFEST_SQL),
    (J.scan_pages_job, Q.SCAN_PAGES_SQL),
    (J.apply_aliases_job, Q.APPLY_ALIASES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    base = data_dir(scale)
    assert assert_same(job(spark, base), duck(base), sql) > 0
