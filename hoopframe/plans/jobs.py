"""Named jobs over the source tables.

Each job takes a ``SparkSession`` and the folder holding the source tables
(``<base>/<table>.parquet``) and returns a DataFrame. Jobs that must persist a
table write it under the session's shared checkpoint folder and return the
table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.functions import metrics as M
from hoopframe.operators import extract as X
from hoopframe.operators import games as G
from hoopframe.operators import schedules as SC
from hoopframe.operators import teams as TM
from hoopframe.operators import totals as TT
from hoopframe.operators import venue as V
from hoopframe.operators import ordering as O
from hoopframe.operators import ranking as R
from hoopframe.operators import stats as ST
from hoopframe.operators.adjusted import adjusted_ratings
from hoopframe.operators.archive import archived_outcomes, compared_with_stored
from hoopframe.operators.corrections import snapshot_corrections
from hoopframe.operators.forecast import latest_seasons, season_forecast
from hoopframe.operators.places import places
from hoopframe.operators.players import player_games, player_season_stats
from hoopframe.operators.standings import league_table
from hoopframe.operators.turning import turning_points
from hoopframe.plans import known as K
from hoopframe.plans import reports as RP
from hoopframe.plans import season as S
from hoopframe.plans import storage as STORE
from hoopframe.plans import updates as U
from hoopframe.schema import BOX_COLUMNS
from hoopframe.session import scratch_path
from hoopframe.sources import pages as P
from hoopframe.sources.snapshots import latest_box_scores, read_snapshots, write_box_scores, write_partitioned
from hoopframe.sources.tables import read_table


def current_box_scores(spark: SparkSession, base: str, seasons: list[int] | None = None) -> DataFrame:
    """The current box-score table: the newest copy of every team-game.

    A game id fixes its season, so a choice of ``seasons`` is made at the scan.
    """
    return latest_box_scores(RP.slice_team_seasons(read_table(spark, base, "box_snapshots"), seasons))


def roster_team_seasons(spark: SparkSession, base: str) -> DataFrame:
    return S.teams_of_roster(read_table(spark, base, "rosters"), read_table(spark, base, "code_aliases"))


def season_sums(spark: SparkSession, base: str) -> DataFrame:
    return TT.season_totals(current_box_scores(spark, base), roster_team_seasons(spark, base))


def results(spark: SparkSession, base: str) -> DataFrame:
    return G.game_results(current_box_scores(spark, base))


# ---- box scores -----------------------------------------------------------

def latest_box_scores_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the current box-score table partitioned by league and season; return it."""
    path = scratch_path(spark, "box_scores")
    write_partitioned(current_box_scores(spark, base), path)
    return spark.read.parquet(path).select(*BOX_COLUMNS)


def read_snapshots_job(spark: SparkSession, base: str) -> DataFrame:
    return read_snapshots(read_table(spark, base, "box_snapshots"), read_table(spark, base, "scrape_requests"))


def with_possessions_job(spark: SparkSession, base: str) -> DataFrame:
    return G.with_possessions(current_box_scores(spark, base)).select("game_id", "team", "poss", "poss_calc")


def apply_aliases_job(spark: SparkSession, base: str) -> DataFrame:
    snaps = read_table(spark, base, "box_snapshots").select("snapshot", "loaded_at", "game_id", "team")
    return TM.apply_aliases(snaps, read_table(spark, base, "code_aliases")).select(
        "snapshot", "loaded_at", "game_id", "team"
    )


def incomplete_games_job(spark: SparkSession, base: str) -> DataFrame:
    return G.incomplete_games(current_box_scores(spark, base))


def pair_opponents_job(spark: SparkSession, base: str) -> DataFrame:
    return G.pair_opponents(current_box_scores(spark, base))


def game_results_job(spark: SparkSession, base: str) -> DataFrame:
    return results(spark, base)


# ---- season sums and metrics -------------------------------------------------

def team_totals_job(spark: SparkSession, base: str) -> DataFrame:
    return TT.team_totals(current_box_scores(spark, base))


def opponent_totals_job(spark: SparkSession, base: str) -> DataFrame:
    return TT.opponent_totals(current_box_scores(spark, base))


def season_totals_job(spark: SparkSession, base: str) -> DataFrame:
    return season_sums(spark, base)


def shooting_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    return M.shooting_metrics(season_sums(spark, base))


def rebounding_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    return M.rebounding_metrics(season_sums(spark, base))


def offense_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    return M.offense_metrics(season_sums(spark, base))


def defense_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    return M.defense_metrics(season_sums(spark, base))


def rating_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    return M.rating_metrics(season_sums(spark, base))


# ---- venue splits ------------------------------------------------------------

def venue_win_pct_job(spark: SparkSession, base: str) -> DataFrame:
    return V.venue_win_pct(results(spark, base))


def venue_ratings_job(spark: SparkSession, base: str) -> DataFrame:
    return V.venue_ratings(results(spark, base))


def venue_ratings_legacy_job(spark: SparkSession, base: str) -> DataFrame:
    return V.venue_ratings(results(spark, base), legacy_net=True)


def home_advantage_job(spark: SparkSession, base: str) -> DataFrame:
    return V.home_advantage(results(spark, base))


def win_ratios_job(spark: SparkSession, base: str) -> DataFrame:
    return V.win_ratios(G.pair_opponents(current_box_scores(spark, base)))


# ---- season tables -----------------------------------------------------------

def team_stats_table(spark: SparkSession, base: str, seasons: list[int] | None = None) -> DataFrame:
    """The 50-column team-season table over the source tables, not persisted."""
    teams = RP.slice_team_seasons(roster_team_seasons(spark, base), seasons)
    return S.team_season_stats(current_box_scores(spark, base, seasons), teams)


def team_season_stats_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the 50-column team-season table partitioned by league and season; return it."""
    path = scratch_path(spark, "team_season_stats")
    write_partitioned(team_stats_table(spark, base), path)
    return spark.read.parquet(path).select(*S.TEAM_SEASON_STATS_COLUMNS)


def team_game_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return S.team_game_stats(current_box_scores(spark, base))


# ---- rosters -------------------------------------------------------------------

def team_roster_job(spark: SparkSession, base: str) -> DataFrame:
    return TM.team_roster(read_table(spark, base, "rosters"))


def league_shape_job(spark: SparkSession, base: str) -> DataFrame:
    return TM.league_shape(read_table(spark, base, "rosters"))


# ---- reports over the team-season table ------------------------------------------

# The season the reports compare with the one before it.
CURRENT_SEASON = 2026


def rank_comparison_job(spark: SparkSession, base: str) -> DataFrame:
    return R.rank_comparison(team_stats_table(spark, base), ("win_pct", "netrtg"))


def leaderboard_job(spark: SparkSession, base: str) -> DataFrame:
    return R.leaderboard(team_stats_table(spark, base), "netrtg")


def leaderboards_job(spark: SparkSession, base: str) -> DataFrame:
    from hoopframe.schema import METRICS, VENUE_MEASURES

    return R.leaderboards(team_stats_table(spark, base), METRICS + VENUE_MEASURES)


def best_net_rating_job(spark: SparkSession, base: str) -> DataFrame:
    return RP.best_net_rating(M.rating_metrics(season_sums(spark, base)))


def metric_correlation_job(spark: SparkSession, base: str) -> DataFrame:
    return ST.metric_correlation(team_stats_table(spark, base), "netrtg", "win_pct")


def metric_fit_job(spark: SparkSession, base: str) -> DataFrame:
    return ST.metric_fit(team_stats_table(spark, base), "netrtg", "win_pct")


def season_pivot_job(spark: SparkSession, base: str) -> DataFrame:
    seasons = [CURRENT_SEASON - 1, CURRENT_SEASON]
    return ST.season_pivot(team_stats_table(spark, base, seasons), "netrtg", seasons)


def slope_pairs_job(spark: SparkSession, base: str) -> DataFrame:
    wide = season_pivot_job(spark, base)
    return ST.slope_pairs(wide, f"netrtg_{CURRENT_SEASON - 1}", f"netrtg_{CURRENT_SEASON}")


def with_highlight_job(spark: SparkSession, base: str) -> DataFrame:
    stats = team_stats_table(spark, base)
    marks = RP.first_teams_marks(stats, CURRENT_SEASON)
    return RP.with_highlight(stats.select("league", "season", "team"), marks).select(
        "league", "season", "team", "highlight", "mark_idx"
    )


def scatter_table_job(spark: SparkSession, base: str) -> DataFrame:
    return RP.scatter_table(
        team_stats_table(spark, base), "netrtg", "win_pct", hue=F.col("home_win_advantage") > 0
    )


def slice_team_seasons_job(spark: SparkSession, base: str) -> DataFrame:
    return team_stats_table(spark, base, [CURRENT_SEASON - 1, CURRENT_SEASON]).select(
        "league", "season", "team", "netrtg", "win_pct"
    )


def describe_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    return RP.describe_metrics(team_stats_table(spark, base), read_table(spark, base, "metric_catalog"))


def team_report_job(spark: SparkSession, base: str) -> DataFrame:
    return RP.team_report(team_stats_table(spark, base))


def wins_vs_rating_job(spark: SparkSession, base: str) -> DataFrame:
    return RP.wins_vs_rating(team_stats_table(spark, base))


def points_vs_rating_job(spark: SparkSession, base: str) -> DataFrame:
    return RP.points_vs_rating(team_stats_table(spark, base))


def season_to_season_change_job(spark: SparkSession, base: str) -> DataFrame:
    return RP.season_to_season_change(team_stats_table(spark, base))


def season_stats_to_round_job(spark: SparkSession, base: str) -> DataFrame:
    """Every season's team table up to the round that the league's latest season has reached."""
    bounds = S.rounds_to_compare(read_table(spark, base, "scrape_requests"))
    return S.season_stats_to_round(current_box_scores(spark, base), bounds, roster_team_seasons(spark, base))


def marked_leaderboard_job(spark: SparkSession, base: str) -> DataFrame:
    stats = team_stats_table(spark, base)
    return RP.marked_leaderboard(stats, RP.first_teams_marks(stats, CURRENT_SEASON))


def marked_slopes_job(spark: SparkSession, base: str) -> DataFrame:
    stats = team_stats_table(spark, base)
    return RP.marked_slopes(R.rank_comparison(stats, ("win_pct", "netrtg")), RP.first_teams_marks(stats, CURRENT_SEASON))


def rating_foresight_job(spark: SparkSession, base: str) -> DataFrame:
    paired = G.pair_opponents(current_box_scores(spark, base))
    return RP.rating_foresight(paired, TM.league_shape(read_table(spark, base, "rosters")))


def adjusted_ratings_job(spark: SparkSession, base: str) -> DataFrame:
    return adjusted_ratings(results(spark, base))


def season_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    """Expected wins and chances of finishing first in each league's latest season; only its games are read on."""
    clubs = latest_seasons(roster_team_seasons(spark, base))
    seasons = clubs.select("league", "season").distinct()
    snapshots = read_table(spark, base, "box_snapshots").join(seasons, ["league", "season"], "left_semi")
    return season_forecast(latest_box_scores(snapshots), clubs)


def snapshot_corrections_job(spark: SparkSession, base: str) -> DataFrame:
    return snapshot_corrections(read_table(spark, base, "box_snapshots"))


def league_table_job(spark: SparkSession, base: str) -> DataFrame:
    return league_table(G.pair_opponents(current_box_scores(spark, base)))


def season_turning_points_job(spark: SparkSession, base: str) -> DataFrame:
    return turning_points(team_game_stats_job(spark, base))


def game_places_job(spark: SparkSession, base: str) -> DataFrame:
    """Every team-game's key metrics, each with its place among all games of the league's history."""
    games = team_game_stats_job(spark, base).select("league", "season", "game_id", "team", *RP.REPORT_METRICS)
    placed = places(games, RP.REPORT_METRICS)
    return placed.select("league", "season", "game_id", "team", *(c for m in RP.REPORT_METRICS for c in (m, f"{m}_place")))


def fit_uncertainty_job(spark: SparkSession, base: str) -> DataFrame:
    halves = RP.season_halves(G.pair_opponents(current_box_scores(spark, base)), TM.league_shape(read_table(spark, base, "rosters")))
    return RP.fit_uncertainty(team_stats_table(spark, base), halves)


def report_as_known_job(spark: SparkSession, base: str) -> DataFrame:
    """The scouting report as it stood after every delivery of a league-season."""
    snaps = read_table(spark, base, "box_snapshots")
    return K.report_as_known(snaps, K.delivery_dates(snaps))


def standings_by_round_job(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative record and ratings of every team after each round, over complete games."""
    return RP.standings_by_round(G.pair_opponents(current_box_scores(spark, base)))


def ordered_games_job(spark: SparkSession, base: str) -> DataFrame:
    """The current box scores numbered per league in chronological order, home row first."""
    box = current_box_scores(spark, base)
    order = [F.col("season"), F.col("round"), F.col("game_id"),
             (F.col("location") != F.lit("home_team")), F.col("team")]
    return O.positions(box, ["league"], order).select(*BOX_COLUMNS, "position")


# ---- game pages -------------------------------------------------------------------

def manifest(spark: SparkSession, base: str) -> DataFrame:
    return P.game_manifest(read_table(spark, base, "scrape_requests"), read_table(spark, base, "leagues"))


def scanned_pages(spark: SparkSession, base: str) -> DataFrame:
    return P.scan_pages(manifest(spark, base), read_table(spark, base, "game_pages"))


def clean_roster(spark: SparkSession, base: str) -> DataFrame:
    return TM.team_roster(read_table(spark, base, "rosters"))


def game_manifest_job(spark: SparkSession, base: str) -> DataFrame:
    return manifest(spark, base)


def team_page_manifest_job(spark: SparkSession, base: str) -> DataFrame:
    return P.team_page_manifest(read_table(spark, base, "rosters"), read_table(spark, base, "leagues"))


def scan_pages_job(spark: SparkSession, base: str) -> DataFrame:
    return scanned_pages(spark, base)


def table_rows_job(spark: SparkSession, base: str) -> DataFrame:
    return X.table_rows(read_table(spark, base, "game_pages"))


def row_cells_job(spark: SparkSession, base: str) -> DataFrame:
    return X.row_cells(X.table_rows(read_table(spark, base, "game_pages")))


def game_teams_job(spark: SparkSession, base: str) -> DataFrame:
    return X.game_teams(read_table(spark, base, "game_pages"))


def totals_rows_job(spark: SparkSession, base: str) -> DataFrame:
    return X.totals_rows(row_cells_job(spark, base))


def parse_box_scores_job(spark: SparkSession, base: str) -> DataFrame:
    return X.parse_box_scores(totals_rows_job(spark, base))


def resolve_team_codes_job(spark: SparkSession, base: str) -> DataFrame:
    return X.resolve_team_codes(read_table(spark, base, "game_pages"), clean_roster(spark, base))


def manifest_fetches(spark: SparkSession, base: str) -> DataFrame:
    """Manifest games with the fetch id of their latest page; only keys are shuffled."""
    return scanned_pages(spark, base).drop("html")


def page_rejects_job(spark: SparkSession, base: str) -> DataFrame:
    return X.page_rejects(
        manifest_fetches(spark, base), clean_roster(spark, base), read_table(spark, base, "game_pages")
    )


def unknown_clubs_job(spark: SparkSession, base: str) -> DataFrame:
    return X.unknown_clubs(
        manifest_fetches(spark, base), clean_roster(spark, base), read_table(spark, base, "game_pages")
    )


def box_scores_from_pages_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the box scores of valid pages (partitioned) and the quarantine of the others; return the rows.

    The per-game outcomes are staged once in the shared folder, so pages are
    parsed once for both outputs.
    """
    outcomes = X.page_outcomes(
        manifest_fetches(spark, base), clean_roster(spark, base), read_table(spark, base, "code_aliases"),
        pages=read_table(spark, base, "game_pages"),
    )
    staged = scratch_path(spark, "page_outcomes")
    outcomes.write.parquet(staged)
    rows, rejects = X.split_outcomes(spark.read.schema(outcomes.schema).parquet(staged), with_rejects=True)
    out = scratch_path(spark, "page_box_scores")
    write_partitioned(rows, out)
    rejects.write.parquet(scratch_path(spark, "page_rejects"))
    # With its schema given, a table without files reads as no rows: nothing may be left to ingest.
    return spark.read.schema(rows.schema).parquet(out).select(*BOX_COLUMNS)


def player_season_stats_job(spark: SparkSession, base: str) -> DataFrame:
    games = player_games(
        read_table(spark, base, "game_pages"), clean_roster(spark, base), read_table(spark, base, "code_aliases")
    )
    return player_season_stats(games)


def archive_backfill_job(spark: SparkSession, base: str) -> DataFrame:
    """Box scores of archived pages beside the stored ones; invalid pages are written with their reasons.

    Pages are parsed once, into the shared folder. Of the deliveries, only those of games on the pages are read on.
    """
    outcomes = archived_outcomes(
        read_table(spark, base, "archive_pages"), read_table(spark, base, "leagues"), clean_roster(spark, base),
        read_table(spark, base, "code_aliases"),
    )
    staged = scratch_path(spark, "archive_outcomes")
    outcomes.write.parquet(staged)
    outcomes = spark.read.schema(outcomes.schema).parquet(staged)
    outcomes.where("reason is not null").select("league", "season", "game_code", "url", "reason").write.parquet(
        scratch_path(spark, "archive_rejects")
    )
    rows = outcomes.where("reason is null").select(*BOX_COLUMNS)
    snapshots = read_table(spark, base, "box_snapshots").join(rows.select("game_id"), "game_id", "left_semi")
    return compared_with_stored(rows, latest_box_scores(snapshots))


def page_layout_check_job(spark: SparkSession, base: str) -> DataFrame:
    return X.page_layout_check(read_table(spark, base, "game_pages"))


# ---- schedule pages ---------------------------------------------------------------

def schedule_rows_job(spark: SparkSession, base: str) -> DataFrame:
    pages = P.latest_pages(read_table(spark, base, "team_pages"))
    return SC.schedule_rows(pages, TM.league_shape(read_table(spark, base, "rosters")))


def parse_schedule_job(spark: SparkSession, base: str) -> DataFrame:
    return SC.parse_schedule(schedule_rows_job(spark, base))


def game_scores_from_pages_job(spark: SparkSession, base: str) -> DataFrame:
    return SC.game_scores(
        parse_schedule_job(spark, base), clean_roster(spark, base), read_table(spark, base, "code_aliases")
    )


def fixture_preview_job(spark: SparkSession, base: str) -> DataFrame:
    """Games still to be played, with what both teams have shown so far."""
    pages = P.latest_pages(read_table(spark, base, "team_pages"))
    fixtures = SC.fixture_rows(pages, TM.league_shape(read_table(spark, base, "rosters")))
    stats = team_stats_table(spark, base)
    return SC.fixture_preview(fixtures, clean_roster(spark, base), read_table(spark, base, "code_aliases"), stats)


def reconcile_scores_job(spark: SparkSession, base: str) -> DataFrame:
    return SC.reconcile_scores(game_scores_from_pages_job(spark, base), results(spark, base))


# ---- storage ------------------------------------------------------------------------

# Deliveries loaded before this instant form the initial store of the refresh job.
REFRESH_CUTOFF = "2026-11-01 00:00:00"


def write_box_scores_job(spark: SparkSession, base: str) -> DataFrame:
    """Persist the current table as partitioned Parquet and per league-season CSV snapshots; read it back."""
    table = scratch_path(spark, "box_table")
    write_box_scores(current_box_scores(spark, base), table, scratch_path(spark, "box_csv"))
    return spark.read.parquet(table).select(*BOX_COLUMNS)


def refresh_box_scores_job(spark: SparkSession, base: str) -> DataFrame:
    """Store the deliveries before the cutoff, then upsert all later ones."""
    snaps = read_table(spark, base, "box_snapshots")
    cutoff = F.to_timestamp(F.lit(REFRESH_CUTOFF))
    store = scratch_path(spark, "box_store")
    STORE.initialize_store(spark, store, snaps.where(F.col("loaded_at") < cutoff))
    return STORE.refresh_box_scores(spark, store, snaps, since=cutoff)


def load_teams_stats(spark: SparkSession, base: str, store: str) -> DataFrame:
    """The 37-column season table kept in the folder ``store``.

    League-seasons that are missing there, or have deliveries newer than those they
    were computed from, are computed and replaced; the others are reused.
    """
    snaps = read_table(spark, base, "box_snapshots")
    teams = roster_team_seasons(spark, base)
    key = ["league", "season"]

    def outdated(existing):
        never = F.lit("1970-01-01").cast("timestamp")
        delivered = snaps.select(*key, "loaded_at").union(teams.select(*key, never.alias("loaded_at")))
        wanted = delivered.groupBy(*key).agg(F.max("loaded_at").alias("loaded_until"))
        if existing is not None:
            stored = existing.select(*key, F.col("loaded_until").alias("stored_until")).distinct()
            wanted = wanted.join(stored, key, "left").where("stored_until is null or loaded_until > stored_until")
            wanted = wanted.drop("stored_until")
        box = latest_box_scores(snaps.join(wanted, key, "left_semi"))
        stats = S.team_stats(box, teams.join(wanted, key, "left_semi")).join(wanted, key)
        if existing is None:
            return stats
        # A season is stored as a whole, so its other leagues are written again as they are.
        beside = existing.join(wanted.select("season").distinct(), "season", "left_semi").join(wanted, key, "left_anti")
        return stats.unionByName(beside)

    out = STORE.load_dataset(spark, "teams_stats", store, outdated)
    return out.select(*S.TEAM_STATS_COLUMNS)


def load_teams_stats_job(spark: SparkSession, base: str) -> DataFrame:
    """The season table loaded into a new store."""
    return load_teams_stats(spark, base, scratch_path(spark, "teams_stats"))


def load_games_scores(spark: SparkSession, base: str, store: str) -> DataFrame:
    """Scores of played games kept in the folder ``store``: games already stored (by game id) are skipped."""
    scores = game_scores_from_pages_job(spark, base)

    def missing(existing):
        return scores if existing is None else scores.join(existing.select("game_id"), "game_id", "left_anti")

    out = STORE.load_dataset(spark, "games_scores", store, missing)
    return out.select("league", "game_id", "season", "round", "home_team", "away_team",
                      "home_score", "away_score", "winner")


def load_games_scores_job(spark: SparkSession, base: str) -> DataFrame:
    """The scores loaded into a new store."""
    return load_games_scores(spark, base, scratch_path(spark, "games_scores"))


def update_seasons(spark: SparkSession, base: str, store: str, overwrite: bool = False) -> U.SeasonUpdate:
    """Bring the seasons of ``scrape_requests`` up to date in the folder ``store``."""
    sources = U.Sources(*(read_table(spark, base, t) for t in ("box_snapshots", "game_pages", "leagues")),
                        clean_roster(spark, base), read_table(spark, base, "code_aliases"))
    return U.update_seasons(read_table(spark, base, "scrape_requests"), sources, store, overwrite)


def update_season_stats_job(spark: SparkSession, base: str) -> DataFrame:
    """All requested seasons brought up to date in a new store, as the 50-measure team table."""
    update = update_seasons(spark, base, scratch_path(spark, "seasons"))
    return U.updated_season_stats(update, read_table(spark, base, "scrape_requests"), roster_team_seasons(spark, base))
