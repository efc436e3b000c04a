"""Small Column helpers that keep every computation inside the JVM."""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as DOUBLE; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def hundredths(c: str | Column) -> Column:
    """A value that is a multiple of 0.01, as an exact long count of hundredths."""
    return F.round(col(c) * F.lit(100.0)).cast("long")


def half_even(c: str | Column, places: int = 0) -> Column:
    """Round half to even on the binary double, as NumPy does (2.5 -> 2, 1.015 -> 1.01)."""
    scale = float(10 ** places)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def season_label(team: str | Column = "team", season: str | Column = "season") -> Column:
    """Team code plus the season's last two digits, e.g. ``MTA19``."""
    return F.concat(col(team), F.lpad(F.pmod(col(season), F.lit(100)).cast("string"), 2, "0"))


def is_finite(c: str | Column) -> Column:
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def computed_once(**values: Column) -> Column:
    """Columns for a ``select`` that are evaluated once per row, however many later columns and filters read them.

    The planner copies the expression of a plain column into the filters that use it. It leaves generated rows as they are.
    """
    return F.inline(F.array(F.struct(*[value.alias(name) for name, value in values.items()])))


def fail_when(condition: Column, message: Column) -> Column:
    """A filter predicate that raises ``message`` on rows where ``condition`` holds.

    Used inside ``where``, where Catalyst cannot prune it away.
    """
    return F.when(condition, F.raise_error(message)).otherwise(F.lit(True))


_REFERENCE = r"&(#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z][A-Za-z0-9]*);"


def _referenced(name: Column, nbsp: str) -> Column:
    """The character that a reference's name or number stands for; the reference itself if there is none."""
    named = {k[:-1]: v for k, v in html5.items() if k.endswith(";")} | {"nbsp": nbsp}
    table = F.str_to_map(F.lit("\x1e".join(f"{k}\x1f{v}" for k, v in named.items())), F.lit("\x1e"), F.lit("\x1f"))
    digits = F.regexp_extract(name, "^#[xX]?(.+)$", 1)
    decimal = F.when(name.rlike("^#[0-9]"), digits).cast("long")
    code = F.coalesce(decimal, F.conv(digits, 16, 10).cast("long"))
    valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    character = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    number = F.when(code == 160, nbsp).when(valid, character).otherwise("\ufffd")
    whole = F.concat(F.lit("&"), name, F.lit(";"))
    # A look-up goes through the whole table, and pages are full of these two names.
    common = F.when(name == "nbsp", nbsp).when(name == "amp", "&")
    return common.when(name.startswith("#"), number).otherwise(F.coalesce(F.try_element_at(table, name), whole))


def decode_entities(c: str | Column, nbsp: str = " ") -> Column:
    """Decode HTML's named and numeric character references, each once; unknown names stay."""
    text = col(c)
    names = F.regexp_extract_all(text, F.lit(_REFERENCE), F.lit(1))
    between = F.split(text, _REFERENCE, -1)
    join = lambda gap, name: F.concat(gap, F.when(name.isNull(), "").otherwise(_referenced(name, nbsp)))
    return F.when(text.contains("&"), F.array_join(F.zip_with(between, names, join), "")).otherwise(text)


def clean_club_name(c: str | Column) -> Column:
    """Club name as matched against rosters.

    Entities decoded (``&nbsp;`` as a space), every digit, CR, LF and tab
    deleted, runs of white space collapsed to one space, trimmed.
    """
    out = decode_entities(c, nbsp=" ")
    out = F.regexp_replace(out, r"[\r\n\t\p{Nd}]", "")
    out = F.regexp_replace(out, r"(?U)\s+", " ")
    return F.regexp_replace(out, r"(?U)^\s+|\s+$", "")
