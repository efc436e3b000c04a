"""Audit of repeated deliveries: statistics that a later snapshot changed, and conflicts inside one delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopframe.schema import MEASURES


def _delivered(snapshots: DataFrame) -> DataFrame:
    """One row per team-game and load time, with the least and the greatest value of each measure.

    Rows are dealt by game id, which serves this grouping and the window over a team-game's history.
    """
    return snapshots.repartition("game_id").groupBy("game_id", "team", "loaded_at").agg(
        F.max("league").alias("league"), F.max("season").alias("season"),
        *[F.struct(F.min(m).cast("double").alias("low"), F.max(m).cast("double").alias("high")).alias(m)
          for m in MEASURES],
    )


def snapshot_corrections(snapshots: DataFrame) -> DataFrame:
    """One row per value of a measure that differs from the team-game's value before it.

    Missing values, and measures on which copies with one load time disagree
    (see ``snapshot_conflicts``), are passed over: 5, NULL, 6 is one change from 5 to 6.
    """
    earlier = Window.partitionBy("game_id", "team").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    known = {m: F.when(F.col(m)["low"] == F.col(m)["high"], F.struct(F.col(m)["low"].alias("value"), "loaded_at"))
             for m in MEASURES}
    rows = _delivered(snapshots).select(
        "league", "season", "game_id", "team", "loaded_at",
        F.array(*[
            F.struct(F.lit(m).alias("measure"), F.last(now, ignorenulls=True).over(earlier).alias("old"), now.alias("new"))
            for m, now in known.items()
        ]).alias("measures"),
    )
    changed = F.filter("measures", lambda m: m["old"]["value"] != m["new"]["value"])
    return rows.select("league", "season", "game_id", "team", F.explode(changed).alias("m")).select(
        "league", "season", "game_id", "team", "m.measure",
        F.col("m.old.value").alias("old_value"), F.col("m.new.value").alias("new_value"),
        F.col("m.old.loaded_at").alias("replaced_from"), F.col("m.new.loaded_at").alias("corrected_at"),
    )


def snapshot_conflicts(snapshots: DataFrame) -> DataFrame:
    """Measures for which copies of a team-game with the same load time hold different values."""
    clashing = F.array_compact(F.array(*[
        F.when(F.col(m)["low"] != F.col(m)["high"], F.lit(m)) for m in MEASURES
    ]))
    return _delivered(snapshots).select("game_id", "team", F.explode(clashing).alias("measure"), "loaded_at")


SNAPSHOT_CORRECTIONS_SQL = f"""
WITH long AS (
  SELECT league, season, game_id, team, loaded_at, measure, value
  FROM (SELECT league, season, game_id, team, loaded_at,
               {", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in MEASURES)} FROM box_snapshots) AS s
  UNPIVOT (value FOR measure IN ({", ".join(MEASURES)}))
),
agreed AS (
  SELECT any_value(league) AS league, any_value(season) AS season, game_id, team, measure, loaded_at,
         any_value(value) AS value
  FROM long GROUP BY game_id, team, measure, loaded_at HAVING count(DISTINCT value) = 1
)
SELECT league, season, game_id, team, measure,
       lag(value) OVER w AS old_value, value AS new_value,
       lag(loaded_at) OVER w AS replaced_from, loaded_at AS corrected_at
FROM agreed
WINDOW w AS (PARTITION BY game_id, team, measure ORDER BY loaded_at)
QUALIFY lag(value) OVER w <> value
"""
