"""DuckDB statements that state what the game-level, roster and manifest jobs return.

Like ``hoopframe.plans.sql`` and ``hoopframe.plans.report_sql``, each
constant computes one job's result over the source tables registered as
views under their own names; the test suite compares the Spark jobs with
them.
"""

from hoopframe.plans.sql import METRIC_SQL
from hoopframe.schema import MEASURES, METRICS
from hoopframe.sources.snapshots import LATEST_BOX_SCORES_SQL

_B = f"b AS ({LATEST_BOX_SCORES_SQL})"

_OP = ", ".join(f"y.{m} AS op_{m}" for m in MEASURES)

# Each game with both a home and an away row gives two rows, one per side.
_PAIRED = f"""
h AS (SELECT * FROM b WHERE location = 'home_team'),
a AS (SELECT * FROM b WHERE location = 'away_team'),
paired AS (
  SELECT x.*, y.team AS op_team, y.location AS op_location, {_OP}
  FROM h AS x JOIN a AS y ON x.league = y.league AND x.season = y.season AND x.game_id = y.game_id
  UNION ALL
  SELECT x.*, y.team AS op_team, y.location AS op_location, {_OP}
  FROM a AS x JOIN h AS y ON x.league = y.league AND x.season = y.season AND x.game_id = y.game_id
)"""

PAIR_OPPONENTS_SQL = f"WITH {_B}, {_PAIRED} SELECT * FROM paired"

TEAM_GAME_STATS_SQL = f"""
WITH {_B}, {_PAIRED}
SELECT league, season, team, pts, op_pts, {", ".join(f"{METRIC_SQL[m]} AS {m}" for m in METRICS)},
       game_id, round, location, op_team, pts > op_pts AS win
FROM paired
"""


def _pct(n: str, d: str) -> str:
    return f"(100.0 * ({n}) / nullif({d}, 0))"


def _round2(x: str) -> str:
    return f"(round_even(({x}) * 100.0, 0) / 100.0)"


WIN_RATIOS_SQL = f"""
WITH {_B}, {_PAIRED},
g AS (
  SELECT league, season, team,
         count_if(location = 'home_team') AS hg, count_if(location <> 'home_team') AS ag,
         count_if(location = 'home_team' AND pts > op_pts) AS hw,
         count_if(location <> 'home_team' AND NOT (op_pts > pts)) AS aw
  FROM paired GROUP BY league, season, team
)
SELECT league, season, team,
       {_round2(_pct("hw", "hg"))} AS home_win_pct,
       {_round2(_pct("aw", "ag"))} AS away_win_pct,
       {_round2(_pct("hw + aw", "hg + ag"))} AS win_pct,
       {_round2(_pct("hw", "hg") + " - " + _pct("aw", "ag"))} AS home_advantage
FROM g
"""

# Club-name cleaning: entities decoded (&nbsp; as a space, &amp; last), every
# digit, CR, LF and tab deleted, white space collapsed, trimmed.
_ENTITIES = [("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&apos;", "'")]


def clean_name_sql(x: str) -> str:
    out = x
    for entity, text in _ENTITIES:
        out = f"replace({out}, '{entity}', '{text.replace(chr(39), chr(39) * 2)}')"
    out = f"replace({out}, '&amp;', '&')"
    out = f"regexp_replace({out}, '[\\r\\n\\t\\p{{Nd}}]', '', 'g')"
    out = f"regexp_replace({out}, '[\\s\\p{{Z}}]+', ' ', 'g')"
    return f"regexp_replace({out}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"


TEAM_ROSTER_SQL = f"""
SELECT DISTINCT league, season, site_code, {clean_name_sql("team_name")} AS team_name,
       lower({clean_name_sql("team_name")}) AS clean_name
FROM rosters
"""

LEAGUE_SHAPE_SQL = """
SELECT league, season, n_teams, n_teams // 2 AS games_per_round, 2 * (n_teams - 1) AS n_rounds
FROM (SELECT league, season, count(DISTINCT site_code) AS n_teams FROM rosters GROUP BY league, season) AS s
"""

GAME_MANIFEST_SQL = """
WITH r AS (SELECT DISTINCT league, season, completed_rounds, done_rounds FROM scrape_requests),
j AS (SELECT r.*, l.base_url, l.n_teams // 2 AS g FROM r JOIN leagues AS l ON l.league = r.league),
c AS (SELECT league, season, base_url, g,
             unnest(range(CAST(done_rounds AS BIGINT) * g + 1, CAST(completed_rounds AS BIGINT) * g + 1)) AS code
      FROM j)
SELECT league, season, CAST(code AS BIGINT) AS game_code, CAST(ceil(code / g) AS INTEGER) AS round,
       base_url || '?gamecode=' || code || '&seasoncode=E' || season AS url
FROM c
"""

TEAM_PAGE_MANIFEST_SQL = """
SELECT r.league, r.season, r.site_code,
       regexp_replace(l.base_url, '/[^/]*$', '/team') || '?clubcode=' || r.site_code || '&seasoncode=E' || r.season
         AS url
FROM (SELECT DISTINCT league, season, site_code FROM rosters) AS r JOIN leagues AS l ON l.league = r.league
"""

SCAN_PAGES_SQL = f"""
WITH m AS ({GAME_MANIFEST_SQL}),
p AS (SELECT url, fetch_id, html FROM game_pages
      QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT m.league, m.season, m.game_code, m.round, m.url, p.fetch_id, p.html, p.fetch_id IS NOT NULL AS found
FROM m LEFT JOIN p ON p.url = m.url
"""


def _alias(token: str, name: str) -> str:
    return f"LEFT JOIN code_aliases AS {name} ON {name}.site_code = {token}"


APPLY_ALIASES_SQL = f"""
SELECT s.snapshot, s.loaded_at,
       split_part(s.game_id, '_', 1) || '_' || split_part(s.game_id, '_', 2) || '_'
         || coalesce(h.team, split_part(s.game_id, '_', 3)) || '_'
         || coalesce(v.team, split_part(s.game_id, '_', 4)) AS game_id,
       coalesce(t.team, s.team) AS team
FROM box_snapshots AS s
{_alias("s.team", "t")}
{_alias("split_part(s.game_id, '_', 3)", "h")}
{_alias("split_part(s.game_id, '_', 4)", "v")}
"""
