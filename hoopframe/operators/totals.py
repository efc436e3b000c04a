"""Season sums per team: own rows, rows conceded, and both side by side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopframe.functions.columns import hundredths
from hoopframe.schema import COUNT_MEASURES, MEASURES

KEYS = ["league", "season", "team"]


def game_codes(game_id: str | Column = "game_id") -> tuple[Column, Column]:
    """The home and away codes named by ``<season>_<round>_<home>_<away>``."""
    parts = F.split(F.col(game_id) if isinstance(game_id, str) else game_id, "_")
    return F.get(parts, 2), F.get(parts, 3)


def _sum_measures(prefix: str = "", when: Column | None = None) -> list[Column]:
    def pick(c: str) -> Column:
        v = hundredths(c) if c == "poss" else F.col(c)
        return v if when is None else F.when(when, v)

    out = [F.sum(pick(c)).alias(prefix + c) for c in COUNT_MEASURES]
    out.append((F.sum(pick("poss")) / F.lit(100.0)).alias(prefix + "poss"))
    return out


def team_totals(box: DataFrame) -> DataFrame:
    """Per (league, season, team): sum of each measure over the team's own rows.

    NULL cells are skipped (a sum is NULL only if all cells are); ``poss`` is
    summed exactly in hundredths; ``games`` counts the rows.
    """
    return box.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("games"), *_sum_measures())


def _opponent_rows(box: DataFrame) -> DataFrame:
    """Each row once for every code of its game id that is not the row's team."""
    home, away = game_codes()
    codes = F.filter(F.array(home, away), lambda code: code.isNotNull() & (code != F.col("team")))
    return box.select("league", "season", F.explode(codes).alias("team"), *MEASURES)


def opponent_totals(box: DataFrame, prefix: str = "op_") -> DataFrame:
    """Per (league, season, team): sums of the rows conceded to the team.

    A row counts for each code of its ``game_id`` that differs from its own
    team, compared as whole tokens; a lone side counts for the missing
    opponent too.
    """
    return _opponent_rows(box).groupBy(*KEYS).agg(*_sum_measures(prefix))


def season_totals(box: DataFrame, teams: DataFrame | None = None, prefix: str = "op_") -> DataFrame:
    """Own and opponent season sums side by side, in one aggregation.

    Each row is expanded to its own side and its opponent sides, ``teams``
    (``league, season, team``, e.g. the roster in display codes) is added as
    empty rows, and one ``groupBy`` computes both sums. A team without own
    (or opponent) rows gets zeros on that side, ``poss`` 0.0. Partial
    aggregation happens before the shuffle, so only one row per team-season
    and task is exchanged however hot a team is. Codes named only inside
    other rows' game ids, and not listed in ``teams``, are left out.
    """
    home, away = game_codes()
    sides = F.filter(
        F.array(
            F.struct(F.col("team").alias("code"), F.lit(True).alias("own")),
            F.struct(home.alias("code"), F.lit(False).alias("own")),
            F.struct(away.alias("code"), F.lit(False).alias("own")),
        ),
        lambda s: s["own"] | (s["code"].isNotNull() & (s["code"] != F.col("team"))),
    )
    rows = box.select("league", "season", *MEASURES, F.inline(sides)).withColumnRenamed("code", "team")
    if teams is not None:
        empty = teams.select(
            "league", "season",
            *[F.lit(None).cast("double" if m == "poss" else "long").alias(m) for m in MEASURES],
            "team", F.lit(None).cast("boolean").alias("own"),
        )
        rows = rows.unionByName(empty)
    own = F.col("own")
    agg = rows.groupBy(*KEYS).agg(
        F.count_if(own.isNull()).alias("_listed"),
        F.count_if(own).alias("games"),
        F.count_if(~own).alias("_op_rows"),
        *_sum_measures("", own),
        *_sum_measures(prefix, ~own),
    )
    own_cols = [
        F.when(F.col("games") == 0, F.lit(0.0 if m == "poss" else 0)).otherwise(F.col(m)).alias(m)
        for m in MEASURES
    ]
    op_cols = [
        F.when(F.col("_op_rows") == 0, F.lit(0.0 if m == "poss" else 0))
        .otherwise(F.col(prefix + m))
        .alias(prefix + m)
        for m in MEASURES
    ]
    # Codes seen only inside game ids of other teams' rows are not teams of the table.
    keep = (F.col("games") > 0) | (F.col("_listed") > 0) if teams is not None else F.col("games") > 0
    return agg.where(keep).select(*KEYS, "games", *own_cols, *op_cols)


_SUMS = ", ".join(f"sum({m}) AS {m}" for m in COUNT_MEASURES)
_OP_SUMS = ", ".join(f"sum({m}) AS op_{m}" for m in COUNT_MEASURES)

# DuckDB: own season sums over the current table ``b``.
TEAM_TOTALS_SQL = f"""
SELECT league, season, team, count(*) AS games, {_SUMS},
       sum(CAST(round(poss * 100) AS BIGINT)) / 100.0 AS poss
FROM b GROUP BY league, season, team
"""

# DuckDB: sums conceded, one row per named opponent code.
OPPONENT_TOTALS_SQL = f"""
SELECT league, season, code AS team, {_OP_SUMS},
       sum(CAST(round(poss * 100) AS BIGINT)) / 100.0 AS op_poss
FROM (
  SELECT *, split_part(game_id, '_', 3) AS code FROM b
  UNION ALL
  SELECT *, split_part(game_id, '_', 4) AS code FROM b
) AS x
WHERE code <> team
GROUP BY league, season, code
"""
