"""Physical plans of the main jobs: no Python evaluation, no pair-producing joins, and a
shuffle count that depends on the plan's shape, not on how much data it reads."""

import pytest

from hoopframe.operators import extract as X
from hoopframe.plans import jobs as J
from hoopframe.sources.tables import read_table

from .conftest import data_dir

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _nodes(df):
    """Every node of the static physical plan, exchanges included (see ``static_plans``)."""
    root = df._jdf.queryExecution().executedPlan()
    assert root.nodeName() != "AdaptiveSparkPlan"
    out, todo = [], [root]
    while todo:
        node = todo.pop()
        out.append(node)
        children = node.children()
        todo.extend(children.apply(i) for i in range(children.size()))
    return out


@pytest.fixture
def static_plans(spark):
    """Plans fixed at planning time: no adaptive re-planning and no size-based broadcasts
    (explicit broadcast hints still apply), so the two scales are planned alike."""
    keys = ["spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


def _exchanges(df):
    return [n for n in _nodes(df) if "Exchange" in n.nodeName()]


def page_outcomes(spark, base):
    return X.page_outcomes(J.manifest_fetches(spark, base), J.clean_roster(spark, base),
                           read_table(spark, base, "code_aliases"), pages=read_table(spark, base, "game_pages"))


JOBS = [J.team_stats_table, J.team_game_stats_job, J.team_report_job, J.leaderboards_job, page_outcomes,
        J.game_scores_from_pages_job]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(static_plans, job):
    small, large = (job(static_plans, data_dir(s)) for s in ("sf0.001", "sf0.01"))
    for name in FORBIDDEN:
        assert name not in _plan(large), name
    assert 0 < len(_exchanges(small)) == len(_exchanges(large))


def test_html_is_not_shuffled(static_plans):
    exchanges = _exchanges(page_outcomes(static_plans, data_dir("sf0.01")))
    assert exchanges
    for node in exchanges:
        out = node.output()
        names = [out.apply(i).name() for i in range(out.size())]
        assert "html" not in names, node.nodeName()


def test_season_tables_compute_the_box_scores_once(static_plans):
    plan = _plan(J.team_stats_table(static_plans, data_dir("sf0.001")))
    assert plan.count("Window [collect_list") == 1


def test_leaderboards_are_shuffled_before_they_grow_long(static_plans):
    for node in _exchanges(J.leaderboards_job(static_plans, data_dir("sf0.001"))):
        out = node.output()
        assert "metric" not in [out.apply(i).name() for i in range(out.size())]


def test_league_tables_need_no_python_call_for_each_season(static_plans):
    assert "FlatMapGroups" not in _plan(J.league_table_job(static_plans, data_dir("sf0.001")))
