"""Season jobs against plain-SQL statements of the same definitions."""

import pytest

from hoopframe.plans import jobs as J
from hoopframe.plans import sql as Q

from .conftest import data_dir
from .oracle import assert_same, duck

CASES = [
    (J.latest_box_scores_job, Q.LATEST_BOX_SCORES_ONLY_SQL),
    (J.team_totals_job, Q.TEAM_TOTALS_ONLY_SQL),
    (J.opponent_totals_job, Q.OPPONENT_TOTALS_ONLY_SQL),
    (J.season_totals_job, Q.SEASON_TOTALS_SQL),
    (J.shooting_metrics_job, Q.SHOOTING_METRICS_SQL),
    (J.rebounding_metrics_job, Q.REBOUNDING_METRICS_SQL),
    (J.offense_metrics_job, Q.OFFENSE_METRICS_SQL),
    (J.defense_metrics_job, Q.DEFENSE_METRICS_SQL),
    (J.rating_metrics_job, Q.RATING_METRICS_SQL),
    (J.game_results_job, Q.GAME_RESULTS_ONLY_SQL),
    (J.venue_win_pct_job, Q.VENUE_WIN_PCT_SQL),
    (J.venue_ratings_job, Q.VENUE_RATINGS_SQL),
    (J.venue_ratings_legacy_job, Q.VENUE_RATINGS_LEGACY_SQL),
    (J.home_advantage_job, Q.HOME_ADVANTAGE_SQL),
    (J.team_season_stats_job, Q.TEAM_SEASON_STATS_SQL),
    (J.incomplete_games_job, Q.INCOMPLETE_GAMES_ONLY_SQL),
    (J.with_possessions_job, Q.WITH_POSSESSIONS_ONLY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    base = data_dir(scale)
    assert assert_same(job(spark, base), duck(base), sql) > 0
