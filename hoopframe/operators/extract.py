"""Game pages -> box scores, as Spark jobs over any number of pages.

A page is parsed where it is scanned, with built-in string and array
functions: its ``<tr>`` rows, their cleaned cells, the club-name rows of the
header, and the two team ``Totals`` rows. Only the small parsed result moves
through shuffles, never the HTML.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopframe.functions.columns import computed_once, decode_entities
from hoopframe.operators.games import possessions
from hoopframe.operators.teams import apply_aliases, resolve_names
from hoopframe.schema import BOX_COLUMNS, COUNT_MEASURES
from hoopframe.sources.pages import url_league

NBSP = " "

# Measure names of the 16 statistic cells of a Totals row, in page order:
# Min, Pts, 2FG, 3FG, FT, O, D, T, As, St, To, Fv, Ag, Cm, Rv, PIR.
TOTALS_CELLS = ["min", "pts", "fg2", "fg3", "ft", "oreb", "dreb", "reb", "ast", "stl", "tov",
                "blk", "blka", "pf", "pfd", "pir"]


def _visible_html(html: Column) -> Column:
    """HTML without comments, scripts and styles."""
    out = F.regexp_replace(html, r"(?s)<!--.*?-->", "")
    out = F.regexp_replace(out, r"(?is)<script\b.*?</script\s*>", "")
    return F.regexp_replace(out, r"(?is)<style\b.*?</style\s*>", "")


def row_texts(html: str | Column = "html") -> Column:
    """Array of the text of every ``<tr>`` in document order: tags removed, entities decoded
    (``&nbsp;`` as U+00A0), white space and line ends kept. A row without an end tag ends where the
    next row starts or the table ends. A row that holds a table has that table's text too."""
    h = _visible_html(F.col(html) if isinstance(html, str) else html)
    flat = F.regexp_extract_all(h, F.lit(r"(?is)<tr\b[^>]*>(.*?)(?=</tr\s*>|<tr\b|</table\b|\z)"), F.lit(1))
    # Tables hold tables where a second one starts before the end of the first.
    nested = F.exists(F.split(h, r"(?i)</table\b"), lambda part: F.size(F.split(part, r"(?i)<table\b")) > 2)
    rows = F.when(nested, _nested_rows(h)).otherwise(flat)
    return F.transform(rows, lambda t: decode_entities(F.regexp_replace(t, r"<[^>]*>", ""), nbsp=NBSP))


_TABLE_TAG = r"(?i)</?(?:tr|table)\b[^>]*>"


def _nested_rows(html: Column) -> Column:
    """Content of every ``<tr>`` on a page whose tables may hold tables, by the depth of each tag.

    A row ends at the first later tag that ends or starts a row of the same table, or ends that table.
    """
    tags = F.transform(F.regexp_extract_all(html, F.lit(_TABLE_TAG), F.lit(0)), lambda t: F.lower(F.regexp_extract(t, r"^</?\w+", 0)))
    between = F.split(html, _TABLE_TAG, -1)
    # Tables that are open at each tag; an end tag still belongs to the table that it ends.
    opened = F.aggregate(
        tags, F.struct(F.lit(0).alias("depth"), F.array().cast("array<int>").alias("seen")),
        lambda state, tag: F.struct(
            (state["depth"] + F.when(tag == "<table", 1).when((tag == "</table") & (state["depth"] > 0), -1).otherwise(0)).alias("depth"),
            F.array_append(state["seen"], state["depth"]).alias("seen"),
        ),
        lambda state: state["seen"],
    )
    marks = F.transform(F.arrays_zip(tags.alias("tag"), opened.alias("depth")),
                        lambda m, i: F.struct(m["tag"].alias("tag"), m["depth"].alias("depth"), i.alias("at")))
    ends = F.filter(marks, lambda m: m["tag"] != "<table")

    def content(row: Column) -> Column:
        end = F.get(F.filter(ends, lambda m: (m["at"] > row["at"]) & (m["depth"] <= row["depth"])), 0)["at"]
        # The text after a tag stands one place further on than the tag itself.
        return F.array_join(F.slice(between, row["at"] + 2, F.coalesce(end, F.size(tags)) - row["at"]), "")

    return F.transform(F.filter(marks, lambda m: m["tag"] == "<tr"), content)


def cells_of(text: Column) -> Column:
    """Cells of one row: split at line ends, stripped (U+00A0 and tabs too), empty ones
    dropped, inner U+00A0 turned into a space."""
    pieces = F.transform(F.split(text, r"\r?\n"), lambda p: F.regexp_replace(p, r"(?U)^\s+|\s+$", ""))
    return F.transform(F.filter(pieces, lambda p: p != F.lit("")), lambda p: F.replace(p, F.lit(NBSP), F.lit(" ")))


def clean_name_text(text: Column) -> Column:
    """A club-name row as a name: digits, CR, LF, tab deleted, U+00A0 a space, white space collapsed, trimmed."""
    out = F.replace(text, F.lit(NBSP), F.lit(" "))
    out = F.regexp_replace(out, r"[\r\n\t\p{Nd}]", "")
    out = F.regexp_replace(out, r"(?U)\s+", " ")
    return F.regexp_replace(out, r"(?U)^\s+|\s+$", "")


def _header_rows(texts: Column) -> tuple[Column, Column]:
    """Home and away name rows: 2, 3 after a ``By Quarter`` row 1; 3, 4 after one at row 2; else 1, 2."""
    r1, r2 = F.get(texts, 1), F.get(texts, 2)
    first = (
        F.when(F.coalesce(r1.contains("By Quarter"), F.lit(False)), F.lit(2))
        .when(F.coalesce(r2.contains("By Quarter"), F.lit(False)), F.lit(3))
        .otherwise(F.lit(1))
    )
    return F.get(texts, first), F.get(texts, first + 1)


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Per page: ``fetch_id, url, texts, rows, home_name, away_name, totals`` (cells of all rows and of Totals rows).

    A narrow, shuffle-free projection of each page.
    """
    p = pages.select("fetch_id", "url", computed_once(texts=row_texts("html")))
    p = p.select("*", computed_once(rows=F.transform("texts", cells_of)))
    home, away = _header_rows(F.col("texts"))
    totals = F.filter("rows", lambda c: F.coalesce(F.get(c, 0) == F.lit("Totals"), F.lit(False)))
    return p.select("fetch_id", "url", "texts", "rows", computed_once(
        home_name=clean_name_text(home), away_name=clean_name_text(away), totals=totals,
    ))


def table_rows(pages: DataFrame) -> DataFrame:
    """One row per ``<tr>`` of each page: ``fetch_id, url, row_idx, text``."""
    return pages.select("fetch_id", "url", F.posexplode(row_texts("html")).alias("row_idx", "text"))


def row_cells(rows: DataFrame) -> DataFrame:
    """Each table row's text as its list of cleaned cells."""
    return rows.select("fetch_id", "url", "row_idx", cells_of(F.col("text")).alias("cells"))


def game_teams(pages: DataFrame) -> DataFrame:
    """Home and away club names of each page, allowing for the three header layouts."""
    return parsed_pages(pages).select("fetch_id", "url", "home_name", "away_name")


def totals_rows(cells: DataFrame) -> DataFrame:
    """Rows whose first cell is ``Totals``, numbered per page: first home, second away, then extra."""
    from pyspark.sql import Window

    t = cells.where(F.get("cells", 0) == F.lit("Totals"))
    w = Window.partitionBy("fetch_id")
    n = F.row_number().over(w.orderBy("row_idx"))
    return t.select(
        "fetch_id", "url", "row_idx",
        F.when(n == 1, F.lit("home_team")).when(n == 2, F.lit("away_team")).otherwise(F.lit("extra")).alias("location"),
        F.count(F.lit(1)).over(w).alias("n_totals"),
        F.slice("cells", 2, F.size("cells")).alias("cells"),
    )


def _int(c: Column) -> Column:
    return F.when(c.rlike(r"^-?\d+$"), c.try_cast("long"))


def _split_pair(c: Column, sep: str, pattern: str) -> tuple[Column, Column]:
    ok = c.rlike(pattern)
    return (
        F.when(ok, F.split_part(c, F.lit(sep), F.lit(1)).try_cast("long")),
        F.when(ok, F.split_part(c, F.lit(sep), F.lit(2)).try_cast("long")),
    )


def parse_stat_cells(cells: Column) -> Column:
    """Struct of ``valid`` and the typed measures from the 16 statistic cells of a Totals row.

    Minutes keep whole minutes of ``mm:ss``; shots split ``made/attempted``;
    any cell that does not parse, or a count other than 16, leaves every
    measure NULL and ``valid`` false.
    """
    c = {name: F.get(cells, i) for i, name in enumerate(TOTALS_CELLS)}
    mts, _ = _split_pair(c["min"], ":", r"^\d+:\d{1,2}$")
    fg2m, fg2a = _split_pair(c["fg2"], "/", r"^\d+/\d+$")
    fg3m, fg3a = _split_pair(c["fg3"], "/", r"^\d+/\d+$")
    ftm, fta = _split_pair(c["ft"], "/", r"^\d+/\d+$")
    values = {
        "mts": mts, "pts": _int(c["pts"]), "fg2m": fg2m, "fg2a": fg2a, "fg3m": fg3m, "fg3a": fg3a,
        "ftm": ftm, "fta": fta,
    }
    for name in ["oreb", "dreb", "reb", "ast", "stl", "tov", "blk", "blka", "pf", "pfd", "pir"]:
        values[name] = _int(c[name])

    def checked(v: Column) -> Column:
        valid = F.coalesce(v["complete"], F.lit(False))
        for m in COUNT_MEASURES:
            valid = valid & v[m].isNotNull()
        fields = [F.when(valid, v[m]).alias(m) for m in COUNT_MEASURES]
        poss = F.when(
            valid,
            (F.lit(100) * (v["fg2a"] + v["fg3a"] - v["oreb"] + v["tov"]) + F.lit(44) * v["fta"]) / F.lit(100.0),
        )
        return F.struct(valid.alias("valid"), *fields, poss.alias("poss"))

    # Every measure depends on all cells. As an array's only element, the parsed cells are computed once for all of them.
    parsed = F.struct((F.size(cells) == 16).alias("complete"), *[values[m].alias(m) for m in COUNT_MEASURES])
    return F.get(F.transform(F.array(parsed), checked), 0)


def parse_box_scores(totals: DataFrame) -> DataFrame:
    """Typed measures of the home and away Totals rows (``totals_rows`` output)."""
    t = totals.where(F.col("location").isin("home_team", "away_team"))
    return t.select("fetch_id", "location", F.inline(F.array(parse_stat_cells(F.col("cells")))))


def with_resolved(parsed: DataFrame, roster: DataFrame) -> DataFrame:
    """Resolve both club names of each parsed page to site codes within its league.

    Each name is looked up on the page's own row: a table of names to join back would parse the pages again.
    """
    for side in ("home", "away"):
        parsed = resolve_names(parsed, roster, f"{side}_name").withColumnRenamed("site_code", f"{side}_code")
    return parsed


def resolve_team_codes(pages: DataFrame, roster: DataFrame) -> DataFrame:
    """Per (fetch_id, side): the page's club name and its site code in the page's league, NULL if unknown."""
    parsed = parsed_pages(pages).select(
        "fetch_id", url_league().alias("league"), "home_name", "away_name"
    )
    names = parsed.select(
        "fetch_id", "league",
        F.inline(F.array(
            F.struct(F.lit("home").alias("side"), F.col("home_name").alias("name")),
            F.struct(F.lit("away").alias("side"), F.col("away_name").alias("name")),
        )),
    )
    return resolve_names(names, roster, "name").select("fetch_id", "side", "name", "site_code")


def page_checks(scanned: DataFrame, roster: DataFrame, pages: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Manifest rows with their parsed page, resolved codes and the first failing check.

    With ``pages``, ``scanned`` needs only the manifest columns with
    ``fetch_id`` and ``found``: every page is parsed where it is read and
    only its parsed header and totals rows are joined on ``fetch_id``, so no
    HTML crosses a shuffle. ``pages`` may also be parsed already (``parsed_pages``);
    its columns named in ``keep`` then come along.
    """
    if pages is None:
        pages = scanned.where(F.col("found")).select("fetch_id", "url", "html")
    parsed = pages if "totals" in pages.columns else parsed_pages(pages)
    parsed = parsed.select("fetch_id", "home_name", "away_name", "totals", *keep)
    manifest = scanned.drop("html")
    j = manifest.join(parsed, "fetch_id", "left")
    return judged_pages(j.withColumn("totals", F.transform("totals", lambda c: F.slice(c, 2, F.size(c)))), roster)


def judged_pages(parsed: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``stats``, ``home_code``, ``away_code`` and ``reason``, the first failing check.

    ``parsed`` has ``found``, the names on the page and ``totals``: the statistic cells of each Totals row in known order.
    """
    j = with_resolved(parsed, roster)
    j = j.select("*", computed_once(stats=F.transform("totals", parse_stat_cells)))
    reason = (
        F.when(~F.col("found"), F.lit("missing"))
        .when(F.size("totals") != 2, F.lit("totals_count"))
        .when(~F.forall("stats", lambda s: s["valid"]), F.lit("bad_cells"))
        .when(F.col("home_code").isNull() | F.col("away_code").isNull(), F.lit("unknown_team"))
    )
    return j.withColumn("reason", reason)


def page_rejects(scanned: DataFrame, roster: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Manifest games whose page is missing or invalid, with the first failing reason."""
    checked = page_checks(scanned, roster, pages)
    return checked.where(F.col("reason").isNotNull()).select("league", "season", "game_code", "url", "reason")


def unknown_clubs(scanned: DataFrame, roster: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Club names that keep a page in quarantine, each with the most similar name of its league's rosters.

    Similar means few characters to insert, delete or replace; equal distances go to the name used
    last, then to the first in order. Each different name is compared once, with its league's
    names held in one array: a few hundred, whatever the number of pages.
    """
    checked = page_checks(scanned, roster, pages).where(F.col("reason") == "unknown_team")
    side = lambda s: F.struct(F.lit(s).alias("side"), F.col(f"{s}_name").alias("name"), F.col(f"{s}_code").alias("code"))
    names = checked.select("league", "season", "game_code", "url", F.inline(F.array(side("home"), side("away"))))
    names = names.where(F.col("code").isNull()).drop("code")
    known = roster.groupBy("league", "clean_name").agg(F.max("season").alias("last"), F.max_by("site_code", "season").alias("site_code"))
    known = known.groupBy("league").agg(F.collect_list(F.struct("clean_name", "last", "site_code")).alias("known"))
    nearest = F.array_min(F.transform("known", lambda k: F.struct(
        F.levenshtein(F.lower("name"), k["clean_name"]).alias("distance"), (-k["last"]).alias("age"),
        k["clean_name"].alias("suggestion"), k["site_code"].alias("site_code"),
    )))
    found = names.select("league", "name").where("name is not null").distinct().join(known, "league").select(
        "league", "name", nearest.alias("n")
    )
    return names.join(found, ["league", "name"], "left").select(
        "league", "season", "game_code", "url", "side", "name", "n.suggestion", "n.site_code", "n.distance"
    )


def page_outcomes(scanned: DataFrame, roster: DataFrame, aliases: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Per manifest game: two box-score rows for a valid page, else one row with the reason.

    Columns: ``url, fetch_id, game_code, reason`` and the box-score columns
    (NULL measures on a rejected game).
    """
    return checked_outcomes(page_checks(scanned, roster, pages), aliases)


def checked_outcomes(checked: DataFrame, aliases: DataFrame) -> DataFrame:
    """``page_outcomes`` of pages whose codes, statistics and first failing check are known."""
    sides = F.when(
        F.col("reason").isNull(),
        F.array(
            F.struct(F.col("home_code").alias("team"), F.lit("home_team").alias("location"), F.get("stats", 0).alias("s")),
            F.struct(F.col("away_code").alias("team"), F.lit("away_team").alias("location"), F.get("stats", 1).alias("s")),
        ),
    ).otherwise(F.array(F.struct(
        F.lit(None).cast("string").alias("team"), F.lit(None).cast("string").alias("location"),
        F.get("stats", 0).alias("s"),
    )))
    rows = checked.select(
        "url", "fetch_id", "game_code", "reason", "league", "season", "round", "home_code", "away_code",
        F.inline(sides),
    ).select(
        "url", "fetch_id", "game_code", "reason", "league", "season", "round", "team", "location",
        "home_code", "away_code",
        *[F.when(F.col("reason").isNull(), F.col("s")[m]).alias(m) for m in COUNT_MEASURES],
        F.when(F.col("reason").isNull(), F.col("s")["poss"]).alias("poss"),
    )
    rows = apply_aliases(rows, aliases, team_cols=("team", "home_code", "away_code"), game_id_col=None)
    game_id = F.when(
        F.col("reason").isNull(),
        F.concat_ws("_", F.col("season").cast("string"), F.col("round").cast("string"), "home_code", "away_code"),
    )
    return rows.withColumn("game_id", game_id).select("url", "fetch_id", "game_code", "reason", *BOX_COLUMNS)


def box_scores_from_pages(scanned: DataFrame, roster: DataFrame, aliases: DataFrame, with_rejects: bool = False,
                          pages: DataFrame | None = None):
    """Typed box-score rows from the valid pages of a scanned manifest.

    A valid page has exactly two Totals rows with 17 parsable cells and two
    club names that resolve in its league. Each gives a home row (first
    Totals) and an away row (second), in display codes, with
    ``game_id = <season>_<round>_<home>_<away>`` and possessions exact to
    0.01. With ``with_rejects`` the quarantine table of ``page_rejects`` is
    returned too.
    """
    return split_outcomes(page_outcomes(scanned, roster, aliases, pages), with_rejects)


def split_outcomes(outcomes: DataFrame, with_rejects: bool = False):
    """Box-score rows of valid pages and, with ``with_rejects``, the quarantine rows of the others."""
    rows = outcomes.where(F.col("reason").isNull()).select(*BOX_COLUMNS)
    if with_rejects:
        rejects = outcomes.where(F.col("reason").isNotNull()).select("league", "season", "game_code", "url", "reason")
        return rows, rejects
    return rows


def page_layout_check(pages: DataFrame) -> DataFrame:
    """Game pages whose table layout is none of the three known ones, with the first deviation.

    Known layouts: a ``Team`` header row, then optionally ``By Quarter`` (or
    ``Final`` and ``By Quarter``), two club rows with quarter points, then
    per side a ``Player`` header, player rows and one ``Totals`` row of 17
    cells, home first. Empty rows are ignored.
    """
    p = parsed_pages(pages)
    # Empty rows are tolerated anywhere; the layout is read from the others.
    first = F.transform(F.filter("rows", lambda c: F.size(c) > 0), lambda c: F.get(c, 0))
    p = p.select(
        "fetch_id", "url", "home_name", "away_name", "totals",
        computed_once(n_rows=F.size("texts"), first=first, n_totals=F.size("totals")),
    )
    by_q1 = F.coalesce(F.get("first", 1) == F.lit("By Quarter"), F.lit(False))
    by_q2 = F.coalesce(F.get("first", 2) == F.lit("By Quarter"), F.lit(False)) & \
        F.coalesce(F.get("first", 1) == F.lit("Final"), F.lit(False))
    layout = F.when(by_q1, F.lit(1)).when(by_q2, F.lit(2)).otherwise(F.lit(0))
    header = F.when(layout == 0, F.lit(3)).when(layout == 1, F.lit(4)).otherwise(F.lit(5))
    players = F.size(F.filter("first", lambda x: x == F.lit("Player")))
    issue = (
        F.when(F.col("n_rows") == 0, F.lit("no_rows"))
        .when(F.coalesce(F.get("first", 0) != F.lit("Team"), F.lit(True)), F.lit("no_team_header"))
        .when(F.coalesce(F.get("first", 1).isin("Final") & ~by_q2, F.lit(False)), F.lit("unknown_header_row"))
        .when(F.coalesce(F.get("first", header) != F.lit("Player"), F.lit(True)), F.lit("no_player_header"))
        .when(players != 2, F.lit("player_headers"))
        .when(F.col("n_totals") != 2, F.lit("totals_count"))
        .when(~F.forall("totals", lambda c: F.size(c) == 17), F.lit("totals_cells"))
        .when((F.col("home_name") == "") | (F.col("away_name") == ""), F.lit("empty_club_name"))
    )
    out = p.select("fetch_id", "url", "n_rows", "n_totals", computed_once(layout=layout, issue=issue))
    out = out.select("fetch_id", "url", "layout", "n_rows", "n_totals", "issue")
    return out.where(F.col("issue").isNotNull())
