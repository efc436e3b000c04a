"""Page manifests and downloaded pages.

Game pages live at ``<base_url>?gamecode=<code>&seasoncode=E<season>``; club
schedule pages at the same host with the last path segment ``team`` and
``?clubcode=<site_code>&seasoncode=E<season>``. Pages are downloaded
elsewhere and arrive as a table ``(fetch_id, url, html, fetched_at)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopframe.functions.columns import fail_when


def game_manifest(requests: DataFrame, leagues: DataFrame) -> DataFrame:
    """One row per game page to ingest: ``(league, season, game_code, round, url)``.

    With ``g = n_teams div 2`` games per round, codes run from
    ``done_rounds*g + 1`` to ``completed_rounds*g`` (none when the first
    exceeds the last) and ``round = ceil(code / g)``. Requests repeated for
    one league-season with different rounds fail the job.
    """
    req = requests.select("league", "season", "completed_rounds", "done_rounds").distinct()
    req = req.withColumn(
        "_variants", F.count(F.lit(1)).over(Window.partitionBy("league", "season"))
    ).where(
        fail_when(
            F.col("_variants") > 1,
            F.concat(F.lit("conflicting scrape requests for "), F.col("league"), F.lit(" "),
                     F.col("season").cast("string")),
        )
    )
    j = req.join(leagues.select("league", "base_url", "n_teams"), "league")
    g = F.floor(F.col("n_teams") / 2).cast("long")
    first = F.col("done_rounds").cast("long") * g + 1
    last = F.col("completed_rounds").cast("long") * g
    # sequence(a, b) counts down when a > b, so empty ranges are filtered first.
    codes = j.where(first <= last).select(
        "league", "season", "base_url", g.alias("g"), F.explode(F.sequence(first, last)).alias("game_code")
    )
    return codes.select(
        "league", "season", "game_code",
        F.ceil(F.col("game_code") / F.col("g")).cast("int").alias("round"),
        F.format_string("%s?gamecode=%d&seasoncode=E%d", F.col("base_url"), F.col("game_code"), F.col("season")).alias("url"),
    )


def team_page_manifest(rosters: DataFrame, leagues: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """One schedule-page URL per (league, season, site_code) of the roster; ``codes`` narrows it."""
    r = rosters.select("league", "season", "site_code").distinct()
    if codes is not None:
        r = r.where(F.col("site_code").isin(list(codes)))
    j = r.join(leagues.select("league", "base_url"), "league")
    team_url = F.regexp_replace(F.col("base_url"), r"/[^/]*$", "/team")
    return j.select(
        "league", "season", "site_code",
        F.format_string("%s?clubcode=%s&seasoncode=E%d", team_url, F.col("site_code"), F.col("season")).alias("url"),
    )


def latest_fetches(pages: DataFrame) -> DataFrame:
    """``(url, fetch_id)`` of the latest fetch per url (ties to the larger fetch id).

    Only the small key columns are shuffled, never the HTML.
    """
    return pages.groupBy("url").agg(
        F.max(F.struct("fetched_at", "fetch_id")).getField("fetch_id").alias("fetch_id")
    )


def latest_pages(pages: DataFrame) -> DataFrame:
    """The pages that are the latest fetch of their url."""
    return pages.join(latest_fetches(pages).select("fetch_id"), "fetch_id", "left_semi")


def scan_pages(manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """Attach the latest downloaded page to each manifest row; ``found`` flags a match.

    Urls match exactly. Pages outside the manifest are ignored.
    """
    latest = latest_fetches(pages)
    keyed = manifest.join(latest, "url", "left")
    with_html = keyed.join(pages.select("fetch_id", "html"), "fetch_id", "left")
    return with_html.select(
        "league", "season", "game_code", "round", "url", "fetch_id", "html",
        F.col("fetch_id").isNotNull().alias("found"),
    )


def url_league(url: str = "url"):
    """League code from a url host ``stats.<league lower-case>.example``."""
    return F.upper(F.regexp_extract(F.col(url), r"^[a-z]+://stats\.([^./]+)\.", 1))


def url_param(name: str, url: str = "url"):
    return F.regexp_extract(F.col(url), rf"[?&]{name}=([^&#]*)", 1)


def url_season(url: str = "url"):
    """Season of a url's ``seasoncode=E<season>``; NULL without one."""
    return F.regexp_extract(F.col(url), r"[?&]seasoncode=E([0-9]+)", 1).try_cast("int")
