"""Rosters, league shapes, site-code aliases and club-name resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopframe.functions.columns import clean_club_name, fail_when
from hoopframe.operators.totals import game_codes


def team_roster(rosters: DataFrame) -> DataFrame:
    """Clean roster: one row per distinct (league, season, site_code, team_name).

    ``team_name`` is cleaned (entities decoded, digits and control characters
    deleted, white space collapsed and trimmed); ``clean_name`` is its lower
    case, the matching key. Two site codes whose ``clean_name`` is equal in
    one league-season fail the job.
    """
    cleaned = rosters.select(
        "league", "season", "site_code", clean_club_name("team_name").alias("team_name")
    ).withColumn("clean_name", F.lower("team_name")).distinct()
    w = Window.partitionBy("league", "season", "clean_name")
    marked = cleaned.withColumn("_clash", F.min("site_code").over(w) != F.max("site_code").over(w))
    return marked.where(
        fail_when(
            F.col("_clash"),
            F.concat(F.lit("two clubs share the name '"), F.col("clean_name"), F.lit("' in "),
                     F.col("league"), F.lit(" "), F.col("season").cast("string")),
        )
    ).drop("_clash")


def league_shape(rosters: DataFrame) -> DataFrame:
    """Per (league, season): teams, games per round and rounds of a double round robin."""
    return rosters.groupBy("league", "season").agg(
        F.count_distinct("site_code").alias("n_teams")
    ).select(
        "league", "season", "n_teams",
        F.floor(F.col("n_teams") / 2).cast("long").alias("games_per_round"),
        (F.lit(2) * (F.col("n_teams") - 1)).cast("long").alias("n_rounds"),
    )


def _alias_lookup(aliases: DataFrame, key: str, value: str) -> DataFrame:
    return aliases.select(F.col("site_code").alias(key), F.col("team").alias(value))


def apply_aliases(df: DataFrame, aliases: DataFrame, team_cols=("team",), game_id_col: str | None = "game_id") -> DataFrame:
    """Replace site codes by display codes in team columns and inside game ids.

    Codes without an alias pass through. In ``game_id``
    (``<season>_<round>_<home>_<away>``) the two team tokens are replaced
    whole, never as substrings. Each lookup is a left join to the alias
    table, which the planner broadcasts when small.
    """
    out = df
    for c in team_cols:
        lk = _alias_lookup(aliases, "_k_" + c, "_v_" + c)
        out = out.join(lk, out[c] == lk["_k_" + c], "left").withColumn(
            c, F.coalesce(F.col("_v_" + c), F.col(c))
        ).drop("_k_" + c, "_v_" + c)
    if game_id_col is not None:
        home, away = game_codes(game_id_col)
        parts = F.split(F.col(game_id_col), "_")
        out = out.withColumn("_gh", home).withColumn("_ga", away)
        for side in ("_gh", "_ga"):
            lk = _alias_lookup(aliases, "_k" + side, "_v" + side)
            out = out.join(lk, out[side] == lk["_k" + side], "left").withColumn(
                side, F.coalesce(F.col("_v" + side), F.col(side))
            ).drop("_k" + side, "_v" + side)
        out = out.withColumn(
            game_id_col,
            F.when(
                F.size(parts) == 4,
                F.concat_ws("_", F.get(parts, 0), F.get(parts, 1), F.col("_gh"), F.col("_ga")),
            ).otherwise(F.col(game_id_col)),
        ).drop("_gh", "_ga")
    return out


def roster_teams(roster: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct (league, season, team) of a roster, in display codes."""
    codes = roster.select("league", "season", "site_code").distinct()
    return apply_aliases(
        codes.withColumnRenamed("site_code", "team"), aliases, team_cols=("team",), game_id_col=None
    ).distinct()


def name_index(roster: DataFrame) -> DataFrame:
    """Per (league, clean_name): the site code of the latest season using the name."""
    return roster.groupBy("league", "clean_name").agg(
        F.max_by("site_code", "season").alias("site_code")
    )


def resolve_names(names: DataFrame, roster: DataFrame, name_col: str = "name") -> DataFrame:
    """Attach ``site_code`` to rows with ``league`` and a club name; NULL when unknown.

    Names are compared after the roster cleaning, ignoring case; per league
    the latest season using a name wins a clash.
    """
    idx = name_index(roster)
    keyed = names.withColumn("_clean", F.lower(clean_club_name(name_col)))
    return keyed.join(
        idx.withColumnRenamed("clean_name", "_clean"), ["league", "_clean"], "left"
    ).drop("_clean")
