"""Pages are costly to parse, so every plan does it in one place."""

import pytest

from hoopframe.plans import jobs as J

from .conftest import data_dir

ROW_PATTERN = r"(?is)<tr\b[^>]*>"


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [J.page_layout_check_job, J.page_rejects_job, J.player_season_stats_job])
def test_pages_are_parsed_once(spark, job):
    assert _optimized(job(spark, data_dir("sf0.001"))).count(ROW_PATTERN) == 1
