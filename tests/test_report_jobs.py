"""Report jobs against plain-SQL statements of the same definitions."""

import pytest

from hoopframe.operators.corrections import SNAPSHOT_CORRECTIONS_SQL
from hoopframe.plans import jobs as J
from hoopframe.plans import report_sql as Q

from .conftest import data_dir
from .oracle import assert_same, duck

CASES = [
    (J.rank_comparison_job, Q.RANK_COMPARISON_SQL),
    (J.leaderboard_job, Q.LEADERBOARD_SQL),
    (J.leaderboards_job, Q.LEADERBOARDS_SQL),
    (J.best_net_rating_job, Q.BEST_NET_RATING_SQL),
    (J.metric_correlation_job, Q.METRIC_CORRELATION_SQL),
    (J.metric_fit_job, Q.METRIC_FIT_SQL),
    (J.season_pivot_job, Q.SEASON_PIVOT_SQL),
    (J.slope_pairs_job, Q.SLOPE_PAIRS_SQL),
    (J.with_highlight_job, Q.WITH_HIGHLIGHT_SQL),
    (J.scatter_table_job, Q.SCATTER_TABLE_SQL),
    (J.slice_team_seasons_job, Q.SLICE_TEAM_SEASONS_SQL),
    (J.describe_metrics_job, Q.DESCRIBE_METRICS_SQL),
    (J.team_report_job, Q.TEAM_REPORT_SQL),
    (J.wins_vs_rating_job, Q.WINS_VS_RATING_SQL),
    (J.points_vs_rating_job, Q.POINTS_VS_RATING_SQL),
    (J.season_to_season_change_job, Q.SEASON_TO_SEASON_CHANGE_SQL),
    (J.ordered_games_job, Q.ORDERED_GAMES_SQL),
    (J.standings_by_round_job, Q.STANDINGS_BY_ROUND_SQL),
    (J.season_stats_to_round_job, Q.SEASON_STATS_TO_ROUND_SQL),
    (J.marked_leaderboard_job, Q.MARKED_LEADERBOARD_SQL),
    (J.marked_slopes_job, Q.MARKED_SLOPES_SQL),
    (J.rating_foresight_job, Q.RATING_FORESIGHT_SQL),
    (J.snapshot_corrections_job, SNAPSHOT_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, scale, job, sql):
    base = data_dir(scale)
    # Least-squares fits and means sum doubles in a different order on each side.
    assert assert_same(job(spark, base), duck(base), sql, rel=1e-7) > 0
