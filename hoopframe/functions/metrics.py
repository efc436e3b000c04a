"""The 33 possession-based efficiency metrics as Column expressions.

The same formulas serve one game (a paired team-game row) and one season
(own and opponent season sums): a season metric is a ratio of sums, never a
mean of per-game ratios. A zero or NULL denominator gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopframe.functions.columns import ratio
from hoopframe.schema import (
    DEFENSE_METRICS,
    METRICS,
    OFFENSE_METRICS,
    RATING_METRICS,
    REBOUNDING_METRICS,
    SHOOTING_METRICS,
)

c = F.col


def _hundred() -> Column:
    return F.lit(100)


def _fga(prefix: str = "") -> Column:
    return c(prefix + "fg2a") + c(prefix + "fg3a")


def _chances(prefix: str = "") -> Column:
    return _fga(prefix) + F.lit(0.44) * c(prefix + "fta")


def _possessions() -> Column:
    return (c("poss") + c("op_poss")) / F.lit(2.0)


def _efg(prefix: str = "") -> Column:
    return ratio(_hundred() * (c(prefix + "fg2m") + F.lit(1.5) * c(prefix + "fg3m")), _fga(prefix))


def _ts(prefix: str = "") -> Column:
    return ratio(_hundred() * c(prefix + "pts"), F.lit(2) * _chances(prefix))


def metric_expressions() -> dict[str, Column]:
    """Metric name -> expression over own columns and their ``op_`` twins."""
    poss = _possessions()
    e = {
        # shooting
        "fg3_pct": ratio(_hundred() * c("fg3m"), c("fg3a")),
        "fg2_pct": ratio(_hundred() * c("fg2m"), c("fg2a")),
        "ft_pct": ratio(_hundred() * c("ftm"), c("fta")),
        "efg_pct": _efg(),
        "ts_pct": _ts(),
        "op_fg3_pct": ratio(_hundred() * c("op_fg3m"), c("op_fg3a")),
        "op_fg2_pct": ratio(_hundred() * c("op_fg2m"), c("op_fg2a")),
        "op_efg_pct": _efg("op_"),
        "op_ts_pct": _ts("op_"),
        # rebounding
        "oreb_pct": ratio(_hundred() * c("oreb"), c("oreb") + c("op_dreb")),
        "dreb_pct": ratio(_hundred() * c("dreb"), c("dreb") + c("op_oreb")),
        # offense
        "fg3_rate": ratio(_hundred() * c("fg3a"), _fga()),
        "ft_rate": ratio(_hundred() * c("fta"), _fga()),
        "ast_rate": ratio(_hundred() * c("ast"), c("fg2m") + c("fg3m")),
        "tov_rate": ratio(_hundred() * c("tov"), poss),
        "ast_tov": ratio(c("ast"), c("tov")),
        "op_stl_rate": ratio(_hundred() * c("op_stl"), poss),
        "op_blk_rate": ratio(_hundred() * c("op_blk"), c("fg2a")),
        "pfd_rate": ratio(_hundred() * c("pfd"), poss),
        # defense
        "stl_rate": ratio(_hundred() * c("stl"), poss),
        "blk_rate": ratio(_hundred() * c("blk"), c("op_fg2a")),
        "op_fg3_rate": ratio(_hundred() * c("op_fg3a"), _fga("op_")),
        "op_ft_rate": ratio(_hundred() * c("op_fta"), _fga("op_")),
        "op_ast_rate": ratio(_hundred() * c("op_ast"), c("op_fg2m") + c("op_fg3m")),
        "op_tov_rate": ratio(_hundred() * c("op_tov"), poss),
        "op_ast_tov": ratio(c("op_ast"), c("op_tov")),
        "pf_rate": ratio(_hundred() * c("pf"), poss),
        # ratings
        "pts40": ratio(F.lit(200) * c("pts"), c("mts")),
        "op_pts40": ratio(F.lit(200) * c("op_pts"), c("op_mts")),
        "pace": ratio(F.lit(40) * (c("poss") + c("op_poss")), F.lit(2) * (c("mts") / F.lit(5.0))),
        "ortg": ratio(_hundred() * c("pts"), poss),
        "drtg": ratio(_hundred() * c("op_pts"), poss),
    }
    e["netrtg"] = e["ortg"] - e["drtg"]
    return e


def _select_metrics(df: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    e = metric_expressions()
    return df.select(*keys, *[e[n].alias(n) for n in names])


KEYS = ["league", "season", "team"]


def shooting_metrics(totals: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Nine shooting percentages from own and opponent sums."""
    return _select_metrics(totals, keys, SHOOTING_METRICS)


def rebounding_metrics(totals: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Offensive and defensive rebound shares."""
    return _select_metrics(totals, keys, REBOUNDING_METRICS)


def offense_metrics(totals: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Eight offensive style rates."""
    return _select_metrics(totals, keys, OFFENSE_METRICS)


def defense_metrics(totals: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Eight defensive style rates."""
    return _select_metrics(totals, keys, DEFENSE_METRICS)


def rating_metrics(totals: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Pace and offensive, defensive and net ratings."""
    return _select_metrics(totals, keys, RATING_METRICS)


def advanced_stats(totals: DataFrame, keys: list[str] = KEYS, extra: list[str] = ()) -> DataFrame:
    """``keys``, pts, op_pts and all 33 metrics in report order, then ``extra`` columns."""
    e = metric_expressions()
    return totals.select(
        *keys, "pts", "op_pts", *[e[n].alias(n) for n in METRICS], *extra
    )
