"""Report tables over the team-season table: highlights, scatters, scouting, changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopframe.functions.columns import hundredths, is_finite, season_label
from hoopframe.operators import bootstrap as B
from hoopframe.operators.ranking import leaderboards, top_n, truncated_average_rank
from hoopframe.operators.stats import line, metric_fit, pearson
from hoopframe.schema import ALL_MEASURES, METRICS, VENUE_MEASURES

KEYS = ["league", "season", "team"]


def first_teams_marks(df: DataFrame, season: int, n: int = 2) -> DataFrame:
    """Marks ``(league, team, mark_idx)``: the first ``n`` team codes of each league in ``season``."""
    teams = df.where(F.col("season") == season).select("league", "team").distinct()
    idx = F.row_number().over(Window.partitionBy("league").orderBy("team")) - 1
    return teams.withColumn("mark_idx", idx.cast("int")).where(F.col("mark_idx") < n)


def with_highlight(df: DataFrame, marks: DataFrame) -> DataFrame:
    """``highlight`` is the team code of marked teams, else NULL; ``mark_idx`` the mark's number.

    ``marks`` is ``(league, team, mark_idx)``; a team marked twice keeps its
    last mark.
    """
    last = marks.groupBy("league", "team").agg(F.max("mark_idx").alias("mark_idx"))
    out = df.join(last, ["league", "team"], "left")
    return out.withColumn("highlight", F.when(F.col("mark_idx").isNotNull(), F.col("team")))


def scatter_table(df: DataFrame, x: str, y: str, hue=None, only_true: bool = False, hide_null: bool = True) -> DataFrame:
    """Rows of an ``x`` against ``y`` scatter: label and whether the point lies above ``y = x``.

    ``hue`` is a boolean Column (or NULL). The label is team plus two-digit
    season; empty for false hue under ``only_true``, NULL for NULL hue under
    ``hide_null``.
    """
    hue_col = hue if hue is not None else F.lit(None).cast("boolean")
    xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
    label = season_label("team", "season")
    if only_true:
        label = F.when(hue_col == F.lit(False), F.lit("")).otherwise(label)
    if hide_null and hue is not None:
        label = F.when(hue_col.isNull(), F.lit(None).cast("string")).otherwise(label)
    return df.select(
        *KEYS, xv.alias("x"), yv.alias("y"), hue_col.alias("hue"), label.alias("label"),
        (yv > xv).alias("above_diagonal"),
    )


def slice_team_seasons(df: DataFrame, seasons=None, teams=None, location=None, columns=None) -> DataFrame:
    """Equality and membership filters with a column subset."""
    out = df
    if seasons is not None:
        out = out.where(F.col("season").isin(list(seasons)))
    if teams is not None:
        out = out.where(F.col("team").isin(list(teams)))
    if location is not None:
        out = out.where(F.col("location") == location)
    return out.select(*columns) if columns is not None else out


def describe_metrics(df: DataFrame, catalog: DataFrame, metrics=ALL_MEASURES) -> DataFrame:
    """Long table ``(league, season, team, metric, value, description)``.

    The catalog of metric descriptions is a fixed, small table.
    """
    long = df.unpivot(KEYS, [F.col(m).cast("double").alias(m) for m in metrics], "metric", "value")
    cat = catalog.select("metric", "description")
    return long.join(cat, "metric", "left").select(*KEYS, "metric", "value", "description")


# Scouting-report metrics; for the last three a lower value is better.
REPORT_METRICS = ["netrtg", "ortg", "drtg", "op_ts_pct", "op_ast_tov", "stl_rate", "blk_rate"]
LOWER_IS_BETTER = ["drtg", "op_ts_pct", "op_ast_tov"]


def _long(df: DataFrame, metrics: list[str]) -> DataFrame:
    return df.unpivot(KEYS, [F.col(m).cast("double").alias(m) for m in metrics], "metric", "value")


def _previous(long: DataFrame, name: str = "previous") -> DataFrame:
    """The same team's value one season earlier; NULL if the row before is of an older season."""
    w = Window.partitionBy("league", "team", "metric").orderBy("season")
    follows = F.lag("season").over(w) == F.col("season") - 1
    return long.withColumn(name, F.when(follows, F.lag("value").over(w)))


def team_report(df: DataFrame, metrics=REPORT_METRICS, lower_is_better=LOWER_IS_BETTER) -> DataFrame:
    """Per team-season and metric: value, league rank, league mean, previous season, change."""
    long = _long(df, metrics)
    better_first = F.when(F.col("metric").isin(list(lower_is_better)), -F.col("value")).otherwise(F.col("value"))
    w = Window.partitionBy("league", "season", "metric")
    ranked = long.withColumn("_key", better_first).withColumn(
        "rank", F.when(F.col("value").isNotNull(), F.rank().over(w.orderBy(F.col("_key").desc_nulls_last())))
        .cast("long")
    ).withColumn("league_mean", F.avg("value").over(w)).drop("_key")
    out = _previous(ranked)
    return out.select(
        *KEYS, "metric", "value", "rank", "league_mean", "previous",
        (F.col("value") - F.col("previous")).alias("change"),
    )


def wins_vs_rating(df: DataFrame) -> DataFrame:
    """Win percentage against what net rating predicts (a fit pooled over a league's seasons), with both ranks."""
    fit = metric_fit(df, "netrtg", "win_pct", by=("league",), keys=("season", "team"))
    by = ["league", "season"]
    return fit.select(
        *KEYS, F.col("x").alias("netrtg"), F.col("y").alias("win_pct"), F.col("fitted").alias("expected"),
        (F.col("y") - F.col("fitted")).alias("surplus"),
        truncated_average_rank("y", by).alias("rank_wins"),
        truncated_average_rank("x", by).alias("rank_net"),
    )


def points_vs_rating(df: DataFrame) -> DataFrame:
    """Residuals of ``ortg`` on ``pts40`` and of ``drtg`` on ``op_pts40`` per league, beside pace."""
    lines = df.groupBy("league").agg(*line("pts40", "ortg", "o_"), *line("op_pts40", "drtg", "d_"))
    out = df.join(lines, "league", "left")

    def residual(y: str, x: str, p: str):
        return F.col(y) - (F.col(p + "intercept") + F.col(p + "slope") * F.col(x))

    return out.select(
        *KEYS, "pace", "pts40", "ortg", residual("ortg", "pts40", "o_").alias("ortg_residual"),
        "op_pts40", "drtg", residual("drtg", "op_pts40", "d_").alias("drtg_residual"),
    )


def best_net_rating(ratings: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` teams with the best net rating per league-season."""
    return top_n(ratings, "netrtg", n).select("league", "season", "team", "position", "netrtg")


CHANGE_METRICS = ["netrtg", "ortg", "drtg", "win_pct"]


def season_to_season_change(df: DataFrame, metrics=CHANGE_METRICS) -> DataFrame:
    """Per team-season and metric: last season's value, this season's, connected flag and change."""
    long = _previous(_long(df, metrics), "left")
    connected = is_finite("left") & is_finite("value")
    return long.select(
        "league", "team", "season", "metric", "left", F.col("value").alias("right"),
        connected.alias("connected"), F.when(connected, F.col("value") - F.col("left")).alias("delta"),
    )


def standings_by_round(paired: DataFrame) -> DataFrame:
    """Each team's record and ratings as of every round it played, over complete games.

    ``paired`` is the output of ``pair_opponents``. Per (league, season,
    team, round) the games of that round are summed (a postponed game
    counts in its original round); running sums over rounds then give
    ``games``, ``wins`` (more points than the opponent), ``win_pct`` and the
    ratings on cumulative sums: ``ortg = 100 * pts / possessions``, ``drtg``
    likewise for points conceded, ``netrtg = ortg - drtg``, where a game's
    possessions are the mean of both sides' estimates (summed exactly in
    hundredths). The window holds one team-season, a few dozen rounds, and
    follows the aggregate's partitioning.
    """
    hundredths = F.round(F.col("poss") * 100).cast("long") + F.round(F.col("op_poss") * 100).cast("long")
    per_round = paired.groupBy(*KEYS, "round").agg(
        F.count(F.lit(1)).alias("g"),
        F.count_if(F.col("pts") > F.col("op_pts")).alias("w"),
        F.sum("pts").alias("p"),
        F.sum("op_pts").alias("op"),
        F.sum(hundredths).alias("h"),
    )
    upto = Window.partitionBy(*KEYS).orderBy("round").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_round.select(
        *KEYS, "round", *[F.sum(c).over(upto).alias(f"cum_{c}") for c in ("g", "w", "p", "op", "h")]
    )
    possessions = F.col("cum_h") / F.lit(200.0)
    ortg = F.try_divide(F.lit(100.0) * F.col("cum_p"), possessions)
    drtg = F.try_divide(F.lit(100.0) * F.col("cum_op"), possessions)
    return running.select(
        *KEYS, "round",
        F.col("cum_g").alias("games"),
        F.col("cum_w").alias("wins"),
        F.try_divide(F.lit(100.0) * F.col("cum_w"), F.col("cum_g")).alias("win_pct"),
        ortg.alias("ortg"), drtg.alias("drtg"), (ortg - drtg).alias("netrtg"),
    )


def marked_leaderboard(df: DataFrame, clubs: DataFrame, metrics=METRICS + VENUE_MEASURES) -> DataFrame:
    """All team-seasons of a league in one ascending order per metric, with the chosen clubs marked.

    ``clubs`` is ``(league, team)``; a club is marked in all its seasons. NULL values come last,
    ties go by season, then team. The window holds one league's team-seasons.
    """
    long = leaderboards(df, metrics, by=("league",), keys=("season", "team"))
    return _marked(long.withColumn("label", season_label()), clubs).select(
        "league", "metric", "season", "team", "position", "value", "display", "label", "marked"
    )


def marked_slopes(ranks: DataFrame, clubs: DataFrame) -> DataFrame:
    """Each team's two ranks of ``rank_comparison`` side by side; chosen clubs are marked and labelled."""
    left, right = F.col("rank_0"), F.col("rank_1")
    return _marked(ranks, clubs).select(
        *KEYS, left.alias("left"), right.alias("right"), (left.isNotNull() & right.isNotNull()).alias("connected"),
        (right - left).alias("delta"), "marked", F.when(F.col("marked"), F.col("team")).otherwise("").alias("label"),
    )


def _marked(df: DataFrame, clubs: DataFrame) -> DataFrame:
    chosen = clubs.select("league", "team").distinct().withColumn("marked", F.lit(True))
    return df.join(chosen, ["league", "team"], "left").withColumn("marked", F.coalesce("marked", F.lit(False)))


def season_halves(paired: DataFrame, shape: DataFrame) -> DataFrame:
    """Per team-season, net rating and win share of the first half, and win share of the second (``later``).

    ``shape`` is ``league_shape``; the first half is the rounds up to half of its ``n_rounds``. Team-seasons
    count if they have games in both halves and possessions in the first. A tie is not a win.
    """
    first = F.col("round") <= F.col("n_rounds") / 2
    won = F.col("pts") > F.col("op_pts")
    halves = paired.join(shape.select("league", "season", "n_rounds"), ["league", "season"]).groupBy(*KEYS).agg(
        F.count_if(first).alias("g1"), F.count_if(~first).alias("g2"),
        F.count_if(first & won).alias("w1"), F.count_if(~first & won).alias("w2"),
        F.sum(F.when(first, F.col("pts") - F.col("op_pts"))).alias("margin"),
        F.sum(F.when(first, hundredths("poss") + hundredths("op_poss"))).alias("h"),
    ).where("g1 > 0 and g2 > 0 and h <> 0")
    return halves.select(
        *KEYS, (F.lit(20000.0) * F.col("margin") / F.col("h")).alias("rating"),
        (F.lit(100.0) * F.col("w1") / F.col("g1")).alias("wins"),
        (F.lit(100.0) * F.col("w2") / F.col("g2")).alias("later"),
    )


def rating_foresight(paired: DataFrame, shape: DataFrame) -> DataFrame:
    """Per league: how net rating and win share of a season's first half agree with the wins of the second."""
    return season_halves(paired, shape).groupBy("league").agg(
        F.count(F.lit(1)).alias("n"), pearson("rating", "later").alias("rating_corr"),
        pearson("wins", "later").alias("wins_corr"),
    )


def fit_uncertainty(stats: DataFrame, halves: DataFrame) -> DataFrame:
    """How sure the link of net rating with wins is, per league: three measures with 95 % intervals.

    ``slope`` and ``corr`` tie win percentage to net rating over team-seasons; ``foresight`` is how much better
    first-half rating agrees with second-half wins than first-half wins do. Rows are drawn by their keys, so
    that the same input always gives the same interval. Few rows (under ``MIN_ROWS``) give none.
    """
    both = stats.where("netrtg is not null and win_pct is not null")
    fit = both.groupBy("league").agg(F.count(F.lit(1)).alias("n"), *line("netrtg", "win_pct"), pearson("netrtg", "win_pct").alias("corr"))
    ahead = halves.groupBy("league").agg(
        F.count(F.lit(1)).alias("n"), (pearson("rating", "later") - pearson("wins", "later")).alias("foresight")
    )
    measures = fit.unpivot(["league", "n"], ["slope", "corr"], "measure", "value").unionByName(
        ahead.unpivot(["league", "n"], ["foresight"], "measure", "value")
    )
    draws = B.drawn_sums(both, "netrtg", "win_pct", KEYS[1:]).select("league", B.slope().alias("slope"), B.correlation().alias("corr"))
    # Both sides of the difference come from the same draw.
    rating, wins = (
        B.drawn_sums(halves, x, "later", KEYS[1:]).select("league", "draw", B.correlation().alias(x)) for x in ("rating", "wins")
    )
    lead = rating.join(wins, ["league", "draw"]).select("league", (F.col("rating") - F.col("wins")).alias("foresight"))
    drawn = draws.unpivot(["league"], ["slope", "corr"], "measure", "drawn").unionByName(
        lead.unpivot(["league"], ["foresight"], "measure", "drawn")
    )
    return B.intervals(measures, drawn)
