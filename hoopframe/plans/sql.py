"""DuckDB statements that state what the season jobs return.

Each constant computes one job's result over the source tables registered as
views under their own names; the test suite compares the Spark jobs with
them. They restate the definitions in plain SQL and share no code with the
Spark plans.
"""

from hoopframe.operators.games import GAME_RESULTS_SQL, INCOMPLETE_GAMES_SQL, WITH_POSSESSIONS_SQL
from hoopframe.operators.totals import OPPONENT_TOTALS_SQL, TEAM_TOTALS_SQL
from hoopframe.operators.venue import VENUE_RATING_COLUMNS_SQL, VENUE_WIN_COLUMNS_SQL, venue_sql
from hoopframe.schema import COUNT_MEASURES, METRICS
from hoopframe.sources.snapshots import LATEST_BOX_SCORES_SQL

_B = f"b AS ({LATEST_BOX_SCORES_SQL})"

_ROSTER_TEAMS = """
roster_teams AS (
  SELECT DISTINCT r.league, r.season, coalesce(a.team, r.site_code) AS team
  FROM rosters AS r LEFT JOIN code_aliases AS a ON a.site_code = r.site_code
)"""

_OWN = ", ".join(f"sum({m}) AS {m}" for m in COUNT_MEASURES)
_OPP = ", ".join(f"sum({m}) AS op_{m}" for m in COUNT_MEASURES)
_ZERO_OWN = ", ".join(f"CASE WHEN o.team IS NULL THEN 0 ELSE o.{m} END AS {m}" for m in COUNT_MEASURES)
_ZERO_OPP = ", ".join(f"CASE WHEN p.team IS NULL THEN 0 ELSE p.op_{m} END AS op_{m}" for m in COUNT_MEASURES)

# Own and opponent season sums for roster teams and teams of the table.
SEASON_TOTALS_SQL = f"""
WITH {_B}, {_ROSTER_TEAMS},
own AS (
  SELECT league, season, team, count(*) AS games, {_OWN},
         sum(CAST(round(poss * 100) AS BIGINT)) / 100.0 AS poss
  FROM b GROUP BY league, season, team
),
opp AS (
  SELECT league, season, code AS team, {_OPP},
         sum(CAST(round(poss * 100) AS BIGINT)) / 100.0 AS op_poss
  FROM (SELECT *, split_part(game_id, '_', 3) AS code FROM b
        UNION ALL SELECT *, split_part(game_id, '_', 4) AS code FROM b) AS x
  WHERE code <> team GROUP BY league, season, code
),
keys AS (SELECT league, season, team FROM roster_teams UNION SELECT league, season, team FROM own)
SELECT k.league, k.season, k.team, coalesce(o.games, 0) AS games, {_ZERO_OWN},
       CASE WHEN o.team IS NULL THEN 0.0 ELSE o.poss END AS poss, {_ZERO_OPP},
       CASE WHEN p.team IS NULL THEN 0.0 ELSE p.op_poss END AS op_poss
FROM keys AS k
LEFT JOIN own AS o ON o.league = k.league AND o.season = k.season AND o.team = k.team
LEFT JOIN opp AS p ON p.league = k.league AND p.season = k.season AND p.team = k.team
"""


def _d(x: str) -> str:
    return f"CAST({x} AS DOUBLE)"


def _div(n: str, d: str) -> str:
    return f"({_d(n)} / nullif({_d(d)}, 0))"


_POSS = "((poss + op_poss) / 2.0)"
_FGA = "(fg2a + fg3a)"
_OFGA = "(op_fg2a + op_fg3a)"
_CH = f"({_FGA} + CAST(0.44 AS DOUBLE) * fta)"
_OCH = f"({_OFGA} + CAST(0.44 AS DOUBLE) * op_fta)"

# Metric name -> DuckDB expression over own and op_ columns.
METRIC_SQL = {
    "fg3_pct": _div("100 * fg3m", "fg3a"),
    "fg2_pct": _div("100 * fg2m", "fg2a"),
    "ft_pct": _div("100 * ftm", "fta"),
    "efg_pct": _div("100 * (fg2m + CAST(1.5 AS DOUBLE) * fg3m)", _FGA),
    "ts_pct": _div("100 * pts", f"2 * {_CH}"),
    "op_fg3_pct": _div("100 * op_fg3m", "op_fg3a"),
    "op_fg2_pct": _div("100 * op_fg2m", "op_fg2a"),
    "op_efg_pct": _div("100 * (op_fg2m + CAST(1.5 AS DOUBLE) * op_fg3m)", _OFGA),
    "op_ts_pct": _div("100 * op_pts", f"2 * {_OCH}"),
    "oreb_pct": _div("100 * oreb", "oreb + op_dreb"),
    "dreb_pct": _div("100 * dreb", "dreb + op_oreb"),
    "fg3_rate": _div("100 * fg3a", _FGA),
    "ft_rate": _div("100 * fta", _FGA),
    "ast_rate": _div("100 * ast", "fg2m + fg3m"),
    "tov_rate": _div("100 * tov", _POSS),
    "ast_tov": _div("ast", "tov"),
    "op_stl_rate": _div("100 * op_stl", _POSS),
    "op_blk_rate": _div("100 * op_blk", "fg2a"),
    "pfd_rate": _div("100 * pfd", _POSS),
    "stl_rate": _div("100 * stl", _POSS),
    "blk_rate": _div("100 * blk", "op_fg2a"),
    "op_fg3_rate": _div("100 * op_fg3a", _OFGA),
    "op_ft_rate": _div("100 * op_fta", _OFGA),
    "op_ast_rate": _div("100 * op_ast", "op_fg2m + op_fg3m"),
    "op_tov_rate": _div("100 * op_tov", _POSS),
    "op_ast_tov": _div("op_ast", "op_tov"),
    "pf_rate": _div("100 * pf", _POSS),
    "pts40": _div("200 * pts", "mts"),
    "op_pts40": _div("200 * op_pts", "op_mts"),
    "pace": _div("40 * (poss + op_poss)", "2 * (mts / 5.0)"),
    "ortg": _div("100 * pts", _POSS),
    "drtg": _div("100 * op_pts", _POSS),
}
METRIC_SQL["netrtg"] = f"({METRIC_SQL['ortg']} - {METRIC_SQL['drtg']})"


def metrics_sql(names: list[str], source: str = "season_totals") -> str:
    cols = ", ".join(f"{METRIC_SQL[n]} AS {n}" for n in names)
    return f"SELECT league, season, team, {cols} FROM {source}"


def _over_totals(select: str) -> str:
    return f"WITH season_totals AS ({SEASON_TOTALS_SQL}) {select}"


SHOOTING_METRICS_SQL = _over_totals(metrics_sql(METRICS[0:9]))
REBOUNDING_METRICS_SQL = _over_totals(metrics_sql(METRICS[9:11]))
OFFENSE_METRICS_SQL = _over_totals(metrics_sql(METRICS[11:19]))
DEFENSE_METRICS_SQL = _over_totals(metrics_sql(METRICS[19:27]))
RATING_METRICS_SQL = _over_totals(metrics_sql(METRICS[27:33]))

# The 37-column season table: pts, op_pts and the 33 metrics.
TEAM_STATS_SQL = _over_totals(
    "SELECT league, season, team, pts, op_pts, "
    + ", ".join(f"{METRIC_SQL[n]} AS {n}" for n in METRICS)
    + " FROM season_totals"
)

_RESULTS = f"WITH {_B} {GAME_RESULTS_SQL}"

GAME_RESULTS_ONLY_SQL = _RESULTS

VENUE_WIN_PCT_SQL = venue_sql(_RESULTS) + f"SELECT {VENUE_WIN_COLUMNS_SQL} FROM n"
VENUE_RATINGS_SQL = venue_sql(_RESULTS) + f"SELECT {VENUE_RATING_COLUMNS_SQL} FROM n"
VENUE_RATINGS_LEGACY_SQL = venue_sql(_RESULTS, legacy_net=True) + f"SELECT {VENUE_RATING_COLUMNS_SQL} FROM n"

_HOME_ADV_COLS = (
    VENUE_WIN_COLUMNS_SQL + ", "
    + VENUE_RATING_COLUMNS_SQL.replace("league, season, team, ", "")
)
HOME_ADVANTAGE_SQL = venue_sql(_RESULTS) + f"SELECT {_HOME_ADV_COLS} FROM n WHERE hg > 0 AND ag > 0"

# The 50-column flagship table.
TEAM_SEASON_STATS_SQL = f"""
SELECT t.*, {", ".join("v." + c for c in [
    "home_win_pct", "away_win_pct", "win_pct", "home_win_advantage", "home_ortg", "home_drtg",
    "home_netrtg", "away_ortg", "away_drtg", "away_netrtg", "home_netrtg_advantage",
    "home_ortg_advantage", "home_drtg_advantage"])}
FROM ({TEAM_STATS_SQL}) AS t
JOIN ({HOME_ADVANTAGE_SQL}) AS v ON v.league = t.league AND v.season = t.season AND v.team = t.team
"""

def _with_b(sql: str) -> str:
    return f"WITH {_B} {sql}"


TEAM_TOTALS_ONLY_SQL = _with_b(TEAM_TOTALS_SQL)
OPPONENT_TOTALS_ONLY_SQL = _with_b(OPPONENT_TOTALS_SQL)
INCOMPLETE_GAMES_ONLY_SQL = _with_b(INCOMPLETE_GAMES_SQL)
WITH_POSSESSIONS_ONLY_SQL = _with_b(WITH_POSSESSIONS_SQL)
LATEST_BOX_SCORES_ONLY_SQL = LATEST_BOX_SCORES_SQL
