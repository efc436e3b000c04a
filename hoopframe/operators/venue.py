"""Home and away splits per team-season: win percentages and ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopframe.functions.columns import half_even, hundredths, ratio
from hoopframe.schema import HOME, VENUE_MEASURES

KEYS = ["league", "season", "team"]


def _venue_rows(results: DataFrame) -> DataFrame:
    """Each game result once per side: (team, venue, scored, conceded, poss, win)."""
    home = F.struct(
        F.col("home_team").alias("team"), F.lit(True).alias("at_home"),
        F.col("home_points").alias("scored"), F.col("away_points").alias("conceded"),
        F.col("home_win").alias("win"),
    )
    away = F.struct(
        F.col("away_team").alias("team"), F.lit(False).alias("at_home"),
        F.col("away_points").alias("scored"), F.col("home_points").alias("conceded"),
        F.col("away_win").alias("win"),
    )
    sides = F.filter(F.array(home, away), lambda s: s["team"].isNotNull())
    return results.select("league", "season", hundredths("poss").alias("poss_h"), F.inline(sides))


def _int_pct(wins: Column, games: Column) -> Column:
    """``100 * wins div games``, truncating; NULL without games."""
    return F.floor(F.try_divide((F.lit(100) * wins).cast("double"), games.cast("double"))).cast("long")


def _venue_aggregate(results: DataFrame) -> DataFrame:
    at_home = F.col("at_home")
    away = ~at_home

    def s(expr: Column, cond: Column) -> Column:
        return F.sum(F.when(cond, expr))

    return _venue_rows(results).groupBy(*KEYS).agg(
        F.count_if(at_home).alias("home_games"),
        F.count_if(away).alias("away_games"),
        s(F.col("win"), at_home).alias("home_wins"),
        s(F.col("win"), away).alias("away_wins"),
        s(F.col("scored"), at_home).alias("home_scored"),
        s(F.col("conceded"), at_home).alias("home_conceded"),
        (s(F.col("poss_h"), at_home) / F.lit(100.0)).alias("home_poss"),
        s(F.col("scored"), away).alias("away_scored"),
        s(F.col("conceded"), away).alias("away_conceded"),
        (s(F.col("poss_h"), away) / F.lit(100.0)).alias("away_poss"),
    )


def _win_columns() -> list[Column]:
    hw, aw = F.coalesce(F.col("home_wins"), F.lit(0)), F.coalesce(F.col("away_wins"), F.lit(0))
    home = _int_pct(hw, F.col("home_games"))
    away = _int_pct(aw, F.col("away_games"))
    return [
        home.alias("home_win_pct"),
        away.alias("away_win_pct"),
        _int_pct(hw + aw, F.col("home_games") + F.col("away_games")).alias("win_pct"),
        (home - away).alias("home_win_advantage"),
    ]


def _rating_columns(legacy_net: bool) -> list[Column]:
    h_o = ratio(F.lit(100) * F.col("home_scored"), F.col("home_poss"))
    h_d = ratio(F.lit(100) * F.col("home_conceded"), F.col("home_poss"))
    a_o = ratio(F.lit(100) * F.col("away_scored"), F.col("away_poss"))
    a_d = ratio(F.lit(100) * F.col("away_conceded"), F.col("away_poss"))
    if legacy_net:
        # Only the first term scaled by 100: ortg - drtg / 100.
        h_n, a_n = h_o - h_d / F.lit(100.0), a_o - a_d / F.lit(100.0)
    else:
        h_n, a_n = h_o - h_d, a_o - a_d
    return [
        h_o.alias("home_ortg"), h_d.alias("home_drtg"), h_n.alias("home_netrtg"),
        a_o.alias("away_ortg"), a_d.alias("away_drtg"), a_n.alias("away_netrtg"),
        (h_n - a_n).alias("home_netrtg_advantage"),
        (h_o - a_o).alias("home_ortg_advantage"),
        (a_d - h_d).alias("home_drtg_advantage"),
    ]


def venue_win_pct(results: DataFrame) -> DataFrame:
    """Home, away and overall win percentages, truncated to integers, per team-season seen."""
    return _venue_aggregate(results).select(*KEYS, *_win_columns())


def venue_ratings(results: DataFrame, legacy_net: bool = False) -> DataFrame:
    """Offensive, defensive and net ratings at home and away, and the home advantages.

    ``100 * sum(points) / sum(poss)`` per venue, sums skipping NULLs (a lone
    home row adds points but no possessions). ``legacy_net`` reproduces the
    historical net rating ``ortg - drtg / 100`` for comparison with
    published numbers.
    """
    return _venue_aggregate(results).select(*KEYS, *_rating_columns(legacy_net))


def home_advantage(results: DataFrame, legacy_net: bool = False) -> DataFrame:
    """The 13 venue measures for team-seasons with at least one home and one away game.

    One aggregation replaces the per-venue queries and their joins.
    """
    return (
        _venue_aggregate(results)
        .where((F.col("home_games") > 0) & (F.col("away_games") > 0))
        .select(*KEYS, *_win_columns(), *_rating_columns(legacy_net))
        .select(*KEYS, *VENUE_MEASURES)
    )


def win_ratios(paired: DataFrame) -> DataFrame:
    """Real-valued win percentages over paired games; a tie counts as an away win.

    ``paired`` is the output of ``pair_opponents``. Each value is computed
    unrounded, then rounded to 2 places half-to-even.
    """
    at_home = F.col("location") == HOME
    home_side_won = F.when(at_home, F.col("pts") > F.col("op_pts")).otherwise(F.col("op_pts") > F.col("pts"))
    won = F.when(at_home, home_side_won).otherwise(~home_side_won)
    agg = paired.groupBy(*KEYS).agg(
        F.count_if(at_home).alias("hg"),
        F.count_if(~at_home).alias("ag"),
        F.count_if(at_home & won).alias("hw"),
        F.count_if(~at_home & won).alias("aw"),
    )
    hp = ratio(F.lit(100) * F.col("hw"), F.col("hg"))
    ap = ratio(F.lit(100) * F.col("aw"), F.col("ag"))
    wp = ratio(F.lit(100) * (F.col("hw") + F.col("aw")), F.col("hg") + F.col("ag"))
    return agg.select(
        *KEYS,
        half_even(hp, 2).alias("home_win_pct"),
        half_even(ap, 2).alias("away_win_pct"),
        half_even(wp, 2).alias("win_pct"),
        half_even(hp - ap, 2).alias("home_advantage"),
    )


_VENUE_BASE_SQL = """
WITH r AS ({results}),
v AS (
  SELECT league, season, home_team AS team, TRUE AS at_home, home_points AS scored,
         away_points AS conceded, CAST(round(poss * 100) AS BIGINT) AS poss_h, home_win AS win FROM r
  UNION ALL
  SELECT league, season, away_team, FALSE, away_points, home_points,
         CAST(round(poss * 100) AS BIGINT), away_win FROM r WHERE away_team IS NOT NULL
),
g AS (
  SELECT league, season, team,
         count_if(at_home) AS hg, count_if(NOT at_home) AS ag,
         coalesce(sum(win) FILTER (WHERE at_home), 0) AS hw,
         coalesce(sum(win) FILTER (WHERE NOT at_home), 0) AS aw,
         sum(scored) FILTER (WHERE at_home) AS hs, sum(conceded) FILTER (WHERE at_home) AS hc,
         sum(poss_h) FILTER (WHERE at_home) / 100.0 AS hp,
         sum(scored) FILTER (WHERE NOT at_home) AS a_s, sum(conceded) FILTER (WHERE NOT at_home) AS ac,
         sum(poss_h) FILTER (WHERE NOT at_home) / 100.0 AS ap
  FROM v GROUP BY league, season, team
),
m AS (
  SELECT *,
    CAST(100 * hw AS BIGINT) // nullif(hg, 0) AS home_win_pct,
    CAST(100 * aw AS BIGINT) // nullif(ag, 0) AS away_win_pct,
    CAST(100 * (hw + aw) AS BIGINT) // nullif(hg + ag, 0) AS win_pct,
    CAST(100 * hs AS DOUBLE) / nullif(hp, 0) AS home_ortg,
    CAST(100 * hc AS DOUBLE) / nullif(hp, 0) AS home_drtg,
    CAST(100 * a_s AS DOUBLE) / nullif(ap, 0) AS away_ortg,
    CAST(100 * ac AS DOUBLE) / nullif(ap, 0) AS away_drtg
  FROM g
),
n AS (
  SELECT *, {home_net} AS home_netrtg, {away_net} AS away_netrtg FROM m
)
"""


def venue_sql(results_sql: str, legacy_net: bool = False) -> str:
    """DuckDB text of the venue aggregate over a game-results query."""
    if legacy_net:
        nets = dict(home_net="home_ortg - home_drtg / 100.0", away_net="away_ortg - away_drtg / 100.0")
    else:
        nets = dict(home_net="home_ortg - home_drtg", away_net="away_ortg - away_drtg")
    return _VENUE_BASE_SQL.format(results=results_sql, **nets)


VENUE_WIN_COLUMNS_SQL = (
    "league, season, team, home_win_pct, away_win_pct, win_pct, "
    "home_win_pct - away_win_pct AS home_win_advantage"
)
VENUE_RATING_COLUMNS_SQL = (
    "league, season, team, home_ortg, home_drtg, home_netrtg, away_ortg, away_drtg, away_netrtg, "
    "home_netrtg - away_netrtg AS home_netrtg_advantage, home_ortg - away_ortg AS home_ortg_advantage, "
    "away_drtg - home_drtg AS home_drtg_advantage"
)
