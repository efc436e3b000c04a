"""DuckDB statements that state what the report jobs return.

Each report reads the 50-column team-season table (``TEAM_SEASON_STATS_SQL``)
or the current box-score table, registered as a common table expression,
and restates the report's definition in plain SQL. The test suite compares
the Spark jobs with these statements over the same source tables.
"""

from hoopframe.plans.game_sql import LEAGUE_SHAPE_SQL, PAIR_OPPONENTS_SQL
from hoopframe.plans.sql import RATING_METRICS_SQL, TEAM_SEASON_STATS_SQL
from hoopframe.schema import ALL_MEASURES, METRICS, VENUE_MEASURES
from hoopframe.sources.snapshots import LATEST_BOX_SCORES_SQL

_T = f"t AS ({TEAM_SEASON_STATS_SQL})"

# The season the report jobs treat as current, and the one before it.
CURRENT = 2026
PREVIOUS = CURRENT - 1


def _label(team: str = "team", season: str = "season") -> str:
    return f"{team} || lpad(CAST({season} % 100 AS VARCHAR), 2, '0')"


def _half_even(x: str, places: int) -> str:
    scale = 10 ** places
    return f"(round_even(({x}) * {scale}.0, 0) / {scale}.0)"


def _tied_rank(value: str, by: str = "league, season") -> str:
    """Highest first; tied values share the floor of the mean of their positions."""
    return (
        f"CASE WHEN {value} IS NULL THEN NULL ELSE CAST(floor("
        f"rank() OVER (PARTITION BY {by} ORDER BY {value} DESC NULLS LAST)"
        f" + (count(*) OVER (PARTITION BY {by}, {value}) - 1) / 2.0) AS BIGINT) END"
    )


def _fit(x: str, y: str, by: str = "league") -> str:
    """Per-group least squares of y on x over rows with both values: slope and intercept."""
    return (
        f"SELECT {by}, CASE WHEN count(*) >= 2 AND var_pop({x}) > 0 THEN regr_slope({y}, {x}) END AS slope, "
        f"CASE WHEN count(*) >= 2 AND var_pop({x}) > 0 THEN regr_intercept({y}, {x}) END AS intercept "
        f"FROM t WHERE {x} IS NOT NULL AND {y} IS NOT NULL GROUP BY {by}"
    )


RANK_COMPARISON_SQL = f"""
WITH {_T}
SELECT league, season, team, CAST(win_pct AS DOUBLE) AS value_0, netrtg AS value_1,
       {_tied_rank("CAST(win_pct AS DOUBLE)")} AS rank_0, {_tied_rank("netrtg")} AS rank_1
FROM t
"""

LEADERBOARD_SQL = f"""
WITH {_T}
SELECT league, season, team,
       CAST(row_number() OVER (PARTITION BY league, season ORDER BY netrtg ASC NULLS LAST, team) AS INTEGER)
         AS position,
       netrtg AS value, {_half_even("netrtg", 1)} AS display, {_label()} AS label
FROM t
"""

_LONG_MEASURES = ", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in METRICS + VENUE_MEASURES)

LEADERBOARDS_SQL = f"""
WITH {_T},
wide AS (SELECT league, season, team, {_LONG_MEASURES} FROM t),
long AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (value FOR metric IN ({", ".join(METRICS + VENUE_MEASURES)})))
SELECT league, season, team, metric,
       CAST(row_number() OVER (PARTITION BY league, season, metric ORDER BY value ASC NULLS LAST, team)
            AS INTEGER) AS position,
       value,
       CASE WHEN regexp_matches(upper(metric), 'BLK|STL|TOV|NETRTG') THEN {_half_even("value", 1)}
            ELSE {_half_even("value", 0)} END AS display
FROM long
"""

BEST_NET_RATING_SQL = f"""
WITH r AS ({RATING_METRICS_SQL})
SELECT league, season, team, CAST(position AS INTEGER) AS position, netrtg
FROM (SELECT *, row_number() OVER (PARTITION BY league, season ORDER BY netrtg DESC, team) AS position
      FROM r WHERE netrtg IS NOT NULL) AS x
WHERE position <= 3
"""

METRIC_CORRELATION_SQL = f"""
WITH {_T},
p AS (SELECT league, netrtg AS x, CAST(win_pct AS DOUBLE) AS y FROM t
      WHERE netrtg IS NOT NULL AND win_pct IS NOT NULL)
SELECT league, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) END AS corr
FROM p GROUP BY league
"""

METRIC_FIT_SQL = f"""
WITH {_T}, f AS ({_fit("netrtg", "CAST(win_pct AS DOUBLE)")})
SELECT t.league, t.season, t.team, t.netrtg AS x, CAST(t.win_pct AS DOUBLE) AS y, f.slope, f.intercept,
       f.intercept + f.slope * t.netrtg AS fitted,
       CAST(t.win_pct AS DOUBLE) - (f.intercept + f.slope * t.netrtg) AS residual
FROM t LEFT JOIN f ON f.league = t.league
"""

SEASON_PIVOT_SQL = f"""
WITH {_T}
SELECT league, team,
       max(CASE WHEN season = {PREVIOUS} THEN netrtg END) AS netrtg_{PREVIOUS},
       max(CASE WHEN season = {CURRENT} THEN netrtg END) AS netrtg_{CURRENT}
FROM t WHERE season IN ({PREVIOUS}, {CURRENT})
GROUP BY league, team
"""


def _connected(left: str, right: str) -> str:
    return f"({left} IS NOT NULL AND {right} IS NOT NULL AND isfinite({left}) AND isfinite({right}))"


SLOPE_PAIRS_SQL = f"""
WITH p AS ({SEASON_PIVOT_SQL})
SELECT league, team, netrtg_{PREVIOUS} AS "left", netrtg_{CURRENT} AS "right",
       {_connected(f"netrtg_{PREVIOUS}", f"netrtg_{CURRENT}")} AS connected,
       CASE WHEN {_connected(f"netrtg_{PREVIOUS}", f"netrtg_{CURRENT}")}
            THEN netrtg_{CURRENT} - netrtg_{PREVIOUS} END AS delta
FROM p
"""

WITH_HIGHLIGHT_SQL = f"""
WITH {_T},
marks AS (
  SELECT league, team, CAST(row_number() OVER (PARTITION BY league ORDER BY team) - 1 AS INTEGER) AS mark_idx
  FROM (SELECT DISTINCT league, team FROM t WHERE season = {CURRENT}) AS c
  QUALIFY mark_idx < 2
)
SELECT t.league, t.season, t.team, m.team AS highlight, m.mark_idx
FROM t LEFT JOIN marks AS m ON m.league = t.league AND m.team = t.team
"""

SCATTER_TABLE_SQL = f"""
WITH {_T}
SELECT league, season, team, netrtg AS x, CAST(win_pct AS DOUBLE) AS y,
       home_win_advantage > 0 AS hue,
       CASE WHEN home_win_advantage IS NULL THEN NULL ELSE {_label()} END AS label,
       CAST(win_pct AS DOUBLE) > netrtg AS above_diagonal
FROM t
"""

SLICE_TEAM_SEASONS_SQL = f"""
WITH {_T}
SELECT league, season, team, netrtg, win_pct FROM t WHERE season IN ({PREVIOUS}, {CURRENT})
"""

_ALL_LONG = ", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in ALL_MEASURES)

DESCRIBE_METRICS_SQL = f"""
WITH {_T},
wide AS (SELECT league, season, team, {_ALL_LONG} FROM t),
long AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (value FOR metric IN ({", ".join(ALL_MEASURES)})))
SELECT l.league, l.season, l.team, l.metric, l.value, c.description
FROM long AS l JOIN metric_catalog AS c ON c.metric = l.metric
"""

# Report metrics; for the ones listed as lower-is-better a smaller value ranks higher.
REPORT_METRICS = ["netrtg", "ortg", "drtg", "op_ts_pct", "op_ast_tov", "stl_rate", "blk_rate"]
LOWER_IS_BETTER = ["drtg", "op_ts_pct", "op_ast_tov"]

TEAM_REPORT_SQL = f"""
WITH {_T},
wide AS (SELECT league, season, team, {", ".join(REPORT_METRICS)} FROM t),
long AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (value FOR metric IN ({", ".join(REPORT_METRICS)}))),
ranked AS (
  SELECT *,
         CASE WHEN value IS NULL THEN NULL
              WHEN metric IN ({", ".join(f"'{m}'" for m in LOWER_IS_BETTER)})
                THEN rank() OVER (PARTITION BY league, season, metric ORDER BY value ASC NULLS LAST)
              ELSE rank() OVER (PARTITION BY league, season, metric ORDER BY value DESC NULLS LAST) END AS rank,
         avg(value) OVER (PARTITION BY league, season, metric) AS league_mean
  FROM long
)
SELECT r.league, r.season, r.team, r.metric, r.value, CAST(r.rank AS BIGINT) AS rank, r.league_mean,
       p.value AS previous, r.value - p.value AS change
FROM ranked AS r
LEFT JOIN long AS p ON p.league = r.league AND p.team = r.team AND p.metric = r.metric AND p.season = r.season - 1
"""

WINS_VS_RATING_SQL = f"""
WITH {_T}, f AS ({_fit("netrtg", "CAST(win_pct AS DOUBLE)")})
SELECT t.league, t.season, t.team, t.netrtg, CAST(t.win_pct AS DOUBLE) AS win_pct,
       f.intercept + f.slope * t.netrtg AS expected,
       CAST(t.win_pct AS DOUBLE) - (f.intercept + f.slope * t.netrtg) AS surplus,
       {_tied_rank("CAST(t.win_pct AS DOUBLE)", "t.league, t.season")} AS rank_wins,
       {_tied_rank("t.netrtg", "t.league, t.season")} AS rank_net
FROM t LEFT JOIN f ON f.league = t.league
"""

POINTS_VS_RATING_SQL = f"""
WITH {_T}, fo AS ({_fit("pts40", "ortg")}), fd AS ({_fit("op_pts40", "drtg")})
SELECT t.league, t.season, t.team, t.pace, t.pts40, t.ortg,
       t.ortg - (fo.intercept + fo.slope * t.pts40) AS ortg_residual,
       t.op_pts40, t.drtg,
       t.drtg - (fd.intercept + fd.slope * t.op_pts40) AS drtg_residual
FROM t LEFT JOIN fo ON fo.league = t.league LEFT JOIN fd ON fd.league = t.league
"""

CHANGE_METRICS = ["netrtg", "ortg", "drtg", "win_pct"]

SEASON_TO_SEASON_CHANGE_SQL = f"""
WITH {_T},
wide AS (SELECT league, season, team, {", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in CHANGE_METRICS)} FROM t),
long AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (value FOR metric IN ({", ".join(CHANGE_METRICS)})))
SELECT r.league, r.team, r.season, r.metric, l.value AS "left", r.value AS "right",
       {_connected("l.value", "r.value")} AS connected,
       CASE WHEN {_connected("l.value", "r.value")} THEN r.value - l.value END AS delta
FROM long AS r
LEFT JOIN long AS l ON l.league = r.league AND l.team = r.team AND l.metric = r.metric AND l.season = r.season - 1
"""

ORDERED_GAMES_SQL = f"""
WITH b AS ({LATEST_BOX_SCORES_SQL})
SELECT *, row_number() OVER (
  PARTITION BY league
  ORDER BY season, round, game_id, CASE location WHEN 'home_team' THEN 0 WHEN 'away_team' THEN 1 ELSE 2 END, team
) AS position
FROM b
"""

STANDINGS_BY_ROUND_SQL = f"""
WITH p AS ({PAIR_OPPONENTS_SQL}),
r AS (
  SELECT league, season, team, round, count(*) AS g, count_if(pts > op_pts) AS w, sum(pts) AS p,
         sum(op_pts) AS op,
         sum(CAST(round(poss * 100) AS BIGINT) + CAST(round(op_poss * 100) AS BIGINT)) AS h
  FROM p GROUP BY league, season, team, round
),
c AS (
  SELECT league, season, team, round,
         CAST(sum(g) OVER w AS BIGINT) AS games, CAST(sum(w) OVER w AS BIGINT) AS wins,
         CAST(sum(p) OVER w AS BIGINT) AS cp, CAST(sum(op) OVER w AS BIGINT) AS cop,
         CAST(sum(h) OVER w AS BIGINT) AS ch
  FROM r
  WINDOW w AS (PARTITION BY league, season, team ORDER BY round ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT league, season, team, round, games, wins, 100.0 * wins / nullif(games, 0) AS win_pct,
       100.0 * cp / nullif(ch / 200.0, 0) AS ortg, 100.0 * cop / nullif(ch / 200.0, 0) AS drtg,
       100.0 * cp / nullif(ch / 200.0, 0) - 100.0 * cop / nullif(ch / 200.0, 0) AS netrtg
FROM c
"""

# The team table over snapshots cut off at the round that each league's latest season has reached.
SEASON_STATS_TO_ROUND_SQL = f"""
WITH bounds AS (SELECT league, max_by(done_rounds, season) AS to_round FROM scrape_requests GROUP BY league),
early_snapshots AS (
  SELECT s.* FROM box_snapshots AS s JOIN bounds ON bounds.league = s.league WHERE s.round <= to_round
)
SELECT t.*, to_round
FROM ({TEAM_SEASON_STATS_SQL.replace("box_snapshots", "early_snapshots")}) AS t
JOIN bounds ON bounds.league = t.league
"""

MARKED_LEADERBOARD_SQL = f"""
WITH {_T}, h AS ({WITH_HIGHLIGHT_SQL}),
wide AS (SELECT league, season, team, {_LONG_MEASURES} FROM t),
long AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (value FOR metric IN ({", ".join(METRICS + VENUE_MEASURES)})))
SELECT league, metric, season, team,
       CAST(row_number() OVER (PARTITION BY league, metric ORDER BY value ASC NULLS LAST, season, team) AS INTEGER)
         AS position,
       value, b.display, {_label()} AS label, h.highlight IS NOT NULL AS marked
FROM long JOIN h USING (league, season, team)
JOIN (SELECT league, season, team, metric, display FROM ({LEADERBOARDS_SQL})) AS b USING (league, season, team, metric)
"""

MARKED_SLOPES_SQL = f"""
SELECT league, season, team, rank_0 AS "left", rank_1 AS "right",
       rank_0 IS NOT NULL AND rank_1 IS NOT NULL AS connected, rank_1 - rank_0 AS delta,
       highlight IS NOT NULL AS marked, coalesce(highlight, '') AS label
FROM ({RANK_COMPARISON_SQL}) JOIN ({WITH_HIGHLIGHT_SQL}) USING (league, season, team)
"""


def _correlation(x: str, y: str) -> str:
    return f"CASE WHEN var_pop({x}) > 0 AND var_pop({y}) > 0 THEN corr({x}, {y}) END"


RATING_FORESIGHT_SQL = f"""
WITH p AS (
  SELECT p.*, round <= n_rounds / 2 AS early
  FROM ({PAIR_OPPONENTS_SQL}) AS p JOIN ({LEAGUE_SHAPE_SQL}) USING (league, season)
),
s AS (
  SELECT league, 200 * sum(pts - op_pts) FILTER (early) / sum(poss + op_poss) FILTER (early) AS rating,
         100 * avg(CAST(pts > op_pts AS INTEGER)) FILTER (early) AS wins,
         100 * avg(CAST(pts > op_pts AS INTEGER)) FILTER (NOT early) AS later
  FROM p GROUP BY league, season, team
  HAVING count_if(early) > 0 AND count_if(NOT early) > 0 AND sum(poss + op_poss) FILTER (early) <> 0
)
SELECT league, count(*) AS n, {_correlation("rating", "later")} AS rating_corr,
       {_correlation("wins", "later")} AS wins_corr
FROM s GROUP BY league
"""
