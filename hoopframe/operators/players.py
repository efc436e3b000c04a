"""Season tables of players, from the player rows of game pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopframe.functions.columns import computed_once, ratio
from hoopframe.functions.metrics import metric_expressions
from hoopframe.operators.extract import page_checks, parse_stat_cells, parsed_pages
from hoopframe.operators.teams import apply_aliases
from hoopframe.schema import COUNT_MEASURES
from hoopframe.sources.pages import latest_fetches, url_league, url_season

# Statistics that add up over a season; minutes are summed with their seconds instead.
_SUMS = [m for m in COUNT_MEASURES if m != "mts"]


def _before_totals(cells: Column) -> tuple[Column, Column]:
    """The rows before the first Totals row, and those after it."""
    at = F.array_position(F.transform(cells, lambda c: F.get(c, 0)), "Totals").cast("int")
    return F.slice(cells, 1, F.greatest(at - 1, F.lit(0))), F.slice(cells, at + 1, F.size(cells))


def _players(rows: Column, side: str) -> Column:
    """Shirt number, name and 16 statistics make a player row; headings and club rows are shorter."""
    kept = F.filter(rows, lambda c: (F.size(c) == 18) & F.get(c, 0).rlike(r"^\d+$"))
    named = F.transform(kept, lambda c: F.struct(F.upper(F.get(c, 1)).alias("player"), F.slice(c, 3, 16).alias("cells")))
    return F.transform(named, lambda p: F.struct(
        F.lit(side).alias("side"), p["player"].alias("player"), p["cells"].alias("cells"), parse_stat_cells(p["cells"]).alias("stats")
    ))


def pages_with_players(pages: DataFrame) -> DataFrame:
    """``parsed_pages`` with ``players``: the player rows of both sides as ``side, player, cells, stats``."""
    home, rest = _before_totals(F.col("rows"))
    parsed = parsed_pages(pages).select("*", computed_once(home_rows=home, rest=rest))
    away, _ = _before_totals(F.col("rest"))
    players = F.concat(_players(F.col("home_rows"), "home"), _players(away, "away"))
    return parsed.select("fetch_id", "url", "home_name", "away_name", "totals", computed_once(players=players))


def player_games(pages: DataFrame, roster: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per player row of each valid page's latest fetch: league, season, team, player, seconds and counts.

    Pages are parsed where they are read; only names and statistics are joined. A page is valid by the rules
    for box scores. Player rows with a cell that does not parse are left out.
    """
    fetches = latest_fetches(pages).select(
        "url", "fetch_id", url_league().alias("league"), url_season().alias("season"), F.lit(True).alias("found")
    )
    checked = page_checks(fetches, roster, pages_with_players(pages), keep=("players",)).where("reason is null")
    rows = checked.select("league", "season", "url", "home_code", "away_code", F.inline("players"))
    rows = rows.where("stats.valid")
    seconds = F.col("stats.mts") * 60 + F.split_part(F.get("cells", 0), F.lit(":"), F.lit(2)).cast("long")
    rows = rows.select(
        "league", "season", "url", F.when(F.col("side") == "home", F.col("home_code")).otherwise(F.col("away_code")).alias("team"),
        "player", seconds.alias("seconds"), *[F.col("stats")[m].alias(m) for m in _SUMS],
    )
    return apply_aliases(rows, aliases, game_id_col=None)


def player_season_stats(games: DataFrame) -> DataFrame:
    """Sums, shooting percentages and points per 40 minutes of every (league, season, team, player).

    ``games`` is ``player_games``. A name that stands twice in one game counts as one game with both rows'
    statistics. Percentages are ratios of season sums; a zero denominator gives NULL.
    """
    sums = games.groupBy("league", "season", "team", "player").agg(
        F.count_distinct("url").alias("games"), (F.sum("seconds") / F.lit(60.0)).alias("minutes"),
        *[F.sum(m).alias(m) for m in _SUMS],
    )
    shooting = metric_expressions()
    return sums.select(
        "*", shooting["efg_pct"].alias("efg_pct"), shooting["ts_pct"].alias("ts_pct"),
        ratio(F.lit(40) * F.col("pts"), F.col("minutes")).alias("pts40"),
    )
