"""Club schedule pages -> one row per played game with both scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.functions.columns import clean_club_name, computed_once
from hoopframe.operators.extract import cells_of, row_texts
from hoopframe.operators.teams import apply_aliases, resolve_names
from hoopframe.sources.pages import url_league, url_param


def _page_rows(pages: DataFrame, shape: DataFrame) -> DataFrame:
    """Cells of the rows of each schedule page, within its league-season's number of rounds.

    ``pages`` are the latest fetch per url; ``shape`` is ``league_shape``.
    """
    p = pages.select(
        "url",
        url_league().alias("league"),
        F.regexp_extract(url_param("seasoncode"), r"^E(\d+)$", 1).try_cast("int").alias("season"),
        url_param("clubcode").alias("site_code"),
        F.posexplode(row_texts("html")).alias("row_idx", "text"),
    )
    limits = shape.select("league", "season", "n_rounds")
    rows = p.join(limits, ["league", "season"], "inner").where(F.col("row_idx") < F.col("n_rounds"))
    return rows.select("url", "league", "season", "site_code", "row_idx", computed_once(cells=cells_of(F.col("text"))))


def schedule_rows(pages: DataFrame, shape: DataFrame) -> DataFrame:
    """Played-game rows of each schedule page: those with more than three cells.

    The cells are ``round, outcome, location_opponent, score``.
    """
    rows = _page_rows(pages, shape).where(F.size("cells") > 3)
    return rows.select(
        "url", "league", "season", "site_code", "row_idx",
        F.get("cells", 0).alias("round"), F.get("cells", 1).alias("outcome"),
        F.get("cells", 2).alias("location_opponent"), F.get("cells", 3).alias("score"),
    )


def fixture_rows(pages: DataFrame, shape: DataFrame) -> DataFrame:
    """Rows of games still to be played, as ``parse_schedule`` reads them: a round, an opponent and a starting time."""
    rows = _page_rows(pages, shape).where(F.size("cells") == 3)
    fixtures = rows.where(F.get("cells", 0).rlike(r"^\d+$") & F.get("cells", 2).rlike(r"^\d{1,2}:\d\d$")).select(
        "url", "league", "season", "site_code", "row_idx", F.get("cells", 0).alias("round"),
        F.lit(None).cast("string").alias("outcome"), F.get("cells", 1).alias("location_opponent"),
        F.lit(None).cast("string").alias("score"),
    )
    return parse_schedule(fixtures).where(F.col("venue").isin("home", "away") & F.col("opponent").isNotNull())


def parse_schedule(rows: DataFrame) -> DataFrame:
    """Round as INT; venue (``vs`` home, ``at`` away, else the word) and opponent; both scores.

    The score reads home score first on either club's page.
    """
    word = F.split_part(F.col("location_opponent"), F.lit(" "), F.lit(1))
    rest = F.regexp_extract(F.col("location_opponent"), r"^[^ ]* (.*)$", 1)
    has_rest = F.col("location_opponent").contains(" ")
    venue = F.when(word == "vs", F.lit("home")).when(word == "at", F.lit("away")).otherwise(word)
    score_ok = F.col("score").contains(" - ")
    home_s = F.when(score_ok, F.split_part(F.col("score"), F.lit(" - "), F.lit(1)))
    away_s = F.when(score_ok, F.split_part(F.col("score"), F.lit(" - "), F.lit(2)))

    def as_int(c):
        return F.when(c.rlike(r"^\s*-?\d+\s*$"), F.trim(c).try_cast("long"))

    return rows.select(
        "url", "row_idx", "league", "season", "site_code",
        F.col("round").try_cast("int").alias("round"), "outcome",
        venue.alias("venue"), F.when(has_rest, rest).alias("opponent"),
        as_int(home_s).alias("home_score"), as_int(away_s).alias("away_score"),
    )


def game_scores(parsed: DataFrame, roster: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per played game: codes oriented by venue, display codes, game id and winner.

    The page's club is its clubcode; the opponent's name is resolved
    leniently (an unknown name passes through cleaned). Identical copies of
    a game from both clubs' pages collapse into one; disagreeing copies both
    stay.
    """
    named = parsed.select(
        "league", "season", "round", "venue", "home_score", "away_score",
        F.col("site_code").alias("club"), F.col("opponent").alias("name"),
    )
    resolved = resolve_names(named, roster, "name")
    opponent = F.coalesce(F.col("site_code"), clean_club_name("name"))
    home = F.when(F.col("venue") == "home", F.col("club")).when(F.col("venue") == "away", opponent)
    away = F.when(F.col("venue") == "home", opponent).when(F.col("venue") == "away", F.col("club"))
    games = resolved.select(
        "league", "season", "round", home.alias("home_team"), away.alias("away_team"),
        "home_score", "away_score",
    )
    games = apply_aliases(games, aliases, team_cols=("home_team", "away_team"), game_id_col=None)
    winner = (
        F.when(F.col("home_score") > F.col("away_score"), F.col("home_team"))
        .when(F.col("away_score") > F.col("home_score"), F.col("away_team"))
    )
    game_id = F.concat_ws(
        "_", F.col("season").cast("string"), F.col("round").cast("string"), "home_team", "away_team"
    )
    return games.select(
        "league", game_id.alias("game_id"), "season", "round", "home_team", "away_team",
        "home_score", "away_score", winner.alias("winner"),
    ).distinct()


def fixture_preview(fixtures: DataFrame, roster: DataFrame, aliases: DataFrame, stats: DataFrame) -> DataFrame:
    """One row per game still to be played, with both teams' net ratings so far, overall and at the venue.

    ``fixtures`` is ``fixture_rows``; a game on both clubs' pages counts once. ``stats`` is ``team_season_stats``;
    ratings are NULL for a team without a row there.
    """
    games = game_scores(fixtures, roster, aliases).select("league", "season", "round", "game_id", "home_team", "away_team").distinct()
    rating = lambda side: stats.select(
        "league", "season", F.col("team").alias(f"{side}_team"), F.col("netrtg").alias(f"{side}_netrtg_all"),
        F.col(f"{side}_netrtg").alias(f"{side}_netrtg_venue"),
    )
    for side in ("home", "away"):
        games = games.join(rating(side), ["league", "season", f"{side}_team"], "left")
    return games.select(
        "league", "season", "round", "game_id", "home_team", "away_team",
        "home_netrtg_all", "away_netrtg_all", "home_netrtg_venue", "away_netrtg_venue",
    )


def reconcile_scores(schedule: DataFrame, results: DataFrame) -> DataFrame:
    """Games whose schedule and box-score scores disagree, or that only one source has.

    ``schedule`` is ``game_scores_from_pages``, ``results`` is
    ``game_results``; matched on ``game_id``. A NULL on one side counts as
    differing.
    """
    s = schedule.select("game_id", F.col("home_score").alias("schedule_home"),
                        F.col("away_score").alias("schedule_away"), F.lit(True).alias("_s"))
    b = results.select(F.col("game_id").alias("_gid"), F.col("home_points").alias("box_home"),
                       F.col("away_points").alias("box_away"), F.lit(True).alias("_b"))
    j = s.join(b, s.game_id == b._gid, "full_outer")
    same = F.col("schedule_home").eqNullSafe(F.col("box_home")) & F.col("schedule_away").eqNullSafe(F.col("box_away")) \
        & F.col("schedule_home").isNotNull() & F.col("schedule_away").isNotNull()
    status = (
        F.when(F.col("_b").isNull(), F.lit("schedule_only"))
        .when(F.col("_s").isNull(), F.lit("box_only"))
        .when(~same, F.lit("mismatch"))
    )
    return j.select(
        F.coalesce("game_id", "_gid").alias("game_id"), status.alias("status"),
        "schedule_home", "schedule_away", "box_home", "box_away",
    ).where(F.col("status").isNotNull())
