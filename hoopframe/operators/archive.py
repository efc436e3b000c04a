"""Box scores of archived game pages, whatever the order and names of their columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopframe.functions.columns import hundredths
from hoopframe.operators.extract import cells_of, checked_outcomes, judged_pages, row_texts
from hoopframe.schema import BOX_COLUMNS, COUNT_MEASURES
from hoopframe.sources.pages import latest_fetches, url_league, url_param, url_season

# Headings of the 16 statistics, in the order of today's pages; blocks were headed differently for a time.
_HEADINGS = [("Min",), ("Pts",), ("2FG",), ("3FG",), ("FT",), ("O",), ("D",), ("T",), ("As",), ("St",), ("To",),
             ("Fv", "Blk"), ("Ag",), ("Cm",), ("Rv",), ("PIR",)]


def _in_order(heading: Column, cells: Column) -> Column:
    """A Totals row's statistics in today's order; none if the heading names another number of columns."""
    place = lambda name: F.get(cells, (F.array_position(heading, name) - 1).cast("int"))
    ordered = F.array(*[F.coalesce(*[place(name) for name in names]) for names in _HEADINGS])
    return F.when(F.size(heading) == F.size(cells), ordered).otherwise(F.array().cast("array<string>"))


def _totals(rows: Column) -> Column:
    """The statistics of each Totals row, by the Player row that stands since the Totals row before it."""
    none = F.array().cast("array<string>")
    state = F.struct(none.alias("heading"), F.array().cast("array<array<string>>").alias("totals"))

    def step(state: Column, row: Column) -> Column:
        first = F.get(row, 0)
        heading = F.when(first == "Player", row).when(first == "Totals", none).otherwise(state["heading"])
        totals = F.when(first == "Totals", F.array_append(state["totals"], _in_order(state["heading"], row)))
        return F.struct(heading.alias("heading"), totals.otherwise(state["totals"]).alias("totals"))

    return F.aggregate(rows, state, step, lambda state: state["totals"])


def parsed_archive(pages: DataFrame) -> DataFrame:
    """Per page: ``fetch_id``, both club names and the statistics of its Totals rows in today's order.

    Clubs head the two rows before the first Player row. Empty rows don't count.
    """
    rows = pages.select("fetch_id", F.filter(F.transform(row_texts("html"), cells_of), lambda c: F.size(c) > 0).alias("rows"))
    players = F.array_position(F.transform("rows", lambda c: F.get(c, 0)), "Player").cast("int")
    name = lambda back: F.get(F.get("rows", players - 1 - back), 0)
    return rows.select("fetch_id", name(2).alias("home_name"), name(1).alias("away_name"), _totals(F.col("rows")).alias("totals"))


def archived_outcomes(pages: DataFrame, leagues: DataFrame, roster: DataFrame, aliases: DataFrame) -> DataFrame:
    """Two box-score rows for each valid page, else one row with the reason, from the latest fetch of each url.

    League, season and game code come from the url, the round from the code and the league's size. A valid page
    has two Totals rows whose cells all parse, and two clubs that its league knows; a url that names no game of
    a known league is ``bad_url``.
    """
    fetches = latest_fetches(pages).select(
        "url", "fetch_id", url_league().alias("league"), url_season().alias("season"),
        url_param("gamecode").try_cast("long").alias("game_code"), F.lit(True).alias("found"),
    )
    size = leagues.select("league", F.floor(F.col("n_teams") / 2).alias("games"))
    fetches = fetches.join(size, "league", "left").withColumn("round", F.ceil(F.col("game_code") / F.col("games")).cast("int"))
    judged = judged_pages(fetches.drop("games").join(parsed_archive(pages), "fetch_id"), roster)
    placed = F.col("season").isNotNull() & F.col("round").isNotNull()
    return checked_outcomes(judged.withColumn("reason", F.when(placed, F.col("reason")).otherwise("bad_url")), aliases)


def compared_with_stored(rows: DataFrame, box: DataFrame) -> DataFrame:
    """Box-score ``rows`` with ``stored``: how the row in ``box`` of the same game and team compares.

    ``missing`` without one, ``different`` if a measure has two values, else ``gaps`` if a stored one is NULL, else ``same``.
    """
    measures = [F.col(m) for m in COUNT_MEASURES] + [hundredths("poss")]
    stored = box.select("game_id", "team", F.array(*measures).alias("kept"))
    pairs = F.arrays_zip(F.array(*measures).alias("read"), F.col("kept").alias("kept"))
    verdict = (
        F.when(F.col("kept").isNull(), "missing")
        .when(F.exists(pairs, lambda p: F.coalesce(p["read"] != p["kept"], F.lit(False))), "different")
        .when(F.exists("kept", lambda v: v.isNull()), "gaps").otherwise("same")
    )
    return rows.join(stored, ["game_id", "team"], "left").select(*BOX_COLUMNS, verdict.alias("stored"))
