"""Secrets in texts: known forms, and other strings that pass a battery of randomness tests.

All work is done by built-in column functions. A span has a ``start`` and an ``end`` (code points,
end exclusive) and a ``kind``: ``assign`` (a value given to a name such as password),
``access`` (an access key id), ``hex`` (a long run of hexadecimal digits) or ``random``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern and least length of the pattern's last group. Lengths are tested after matching, so that a match
#: that is too short still uses up its text.
KNOWN_FORMS = [
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        6,
    ),
    ("access", r"((AKIA[A-Z0-9]+))", 20),
    ("hex", r"(([0-9a-f]{24,}+))", 24),  # the same as all runs that are long enough, but skips short ones early
]
CANDIDATE = r"(([A-Za-z0-9+/_-]{20,}+))"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: Encodings by the characters they use, narrowest first: pattern, characters in the order of their values.
ENCODINGS = [
    ("^[0-9]+$", "0123456789"),
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[a-z]+$", "abcdefghijklmnopqrstuvwxyz"),
    ("^[A-Z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("", BASE64),
]
#: Rough shares of a to z in texts of several European languages, in percent.
LETTERS = {
    "a": 8.5, "b": 1.6, "c": 3.0, "d": 4.2, "e": 13.5, "f": 1.5, "g": 2.2, "h": 3.0, "i": 7.5, "j": 0.5, "k": 1.2, "l": 4.7, "m": 2.8,
    "n": 7.5, "o": 6.5, "p": 2.3, "q": 0.5, "r": 6.8, "s": 6.6, "t": 7.0, "u": 3.8, "v": 1.2, "w": 1.3, "x": 0.4, "y": 1.0, "z": 0.8,
}
#: How often upper case, lower case, digits and signs follow each other in ordinary names, paths and words.
FOLLOWS = {
    "upper": {"upper": 0.55, "lower": 0.38, "digit": 0.04, "sign": 0.03},
    "lower": {"upper": 0.03, "lower": 0.9, "digit": 0.03, "sign": 0.04},
    "digit": {"upper": 0.04, "lower": 0.04, "digit": 0.87, "sign": 0.05},
    "sign": {"upper": 0.2, "lower": 0.6, "digit": 0.15, "sign": 0.05},
}
_STEPS = 10  # of the histogram, for each power of ten


def _ordinary(before: str, character: str) -> float:
    """Weight of a character after another one in ordinary strings."""
    kind = lambda c: "upper" if c.isupper() else "lower" if c.islower() else "digit" if c.isdigit() else "sign"
    weight = FOLLOWS[kind(before)][kind(character)]
    if character.isalpha():
        weight *= LETTERS[character.lower()] / 100
        if before.isalpha():  # vowels and consonants take turns
            after_vowel, vowel = before.lower() in "aeiouy", character.lower() in "aeiouy"
            weight *= (0.4 if vowel else 1.4) if after_vowel else (1.35 if vowel else 0.75)
        return weight
    if character.isdigit():
        if not before.isdigit():
            return weight / 10
        # Long numbers are padded or count up.
        step = (int(character) - int(before)) % 10
        return weight * {0: 0.3, 1: 0.2}.get(step, 0.5 / 8)
    return weight / 2


def _odds(alphabet: str) -> str:
    """For each pair of characters, the log of how much likelier the second is in ordinary strings than in random ones."""
    table = []
    for before in alphabet:
        weights = [_ordinary(before, character) for character in alphabet]
        table += [math.log(len(alphabet) * w / sum(weights)) for w in weights]
    return " ".join(f"{x:.4f}" for x in table)


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda a, x: a + x)


def _matches(text: Column, pattern: str, kind: str, least: int) -> Column:
    """Spans of all matches from left to right, with the matched ``value``.

    ``split`` gives what lies between the matches, so that lengths add up to positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(2))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), value.alias("value"))
    empty = "array<struct<start:int,end:int,kind:string,value:string>>"

    def add(spans: Column, part: Column) -> Column:
        start = F.coalesce(F.try_element_at(spans, F.lit(-1))["end"], F.lit(0)) + F.length(part["gap"])
        span = F.struct(
            start.alias("start"),
            (start + F.length(part["match"])).alias("end"),
            F.lit(kind).alias("kind"),
            part["value"].alias("value"),
        )
        return F.when(part["match"].isNull(), spans).otherwise(F.concat(spans, F.array(span)))

    spans = F.aggregate(parts, F.array().cast(empty), add)
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: F.length(s["value"]) >= least)).otherwise(
        F.array().cast(empty)
    )


def _known(text: Column) -> Column:
    return F.concat(*(_matches(text, pattern, kind, least) for kind, pattern, least in KNOWN_FORMS))


def _with_chances(candidates: Column) -> Column:
    """Add to each candidate the ``chance`` that an ordinary string of its encoding looks as random.

    The encoding is inferred from the characters. All evidence goes into one number. Its first part is how much
    likelier the string is among ordinary strings than among random ones, both written in the encoding's characters: an ordinary
    string reaches a ratio of ``r`` or less with a chance of at most ``r``. Three tests take the characters' places
    in the alphabet: chi-squared for equal frequencies, runs above and below the middle, and correlation between
    neighbours. The less likely a random string does so badly in one of them, the more the chance
    grows. Longer strings reach smaller chances. Each pass over the candidates adds what the next one needs.
    """

    def encoding(c: Column) -> Column:
        alphabet = odds = None
        for pattern, characters in reversed(ENCODINGS):
            fits, table = c["value"].rlike(pattern), F.split(F.lit(_odds(characters)), " ").cast("array<double>")
            alphabet = F.lit(characters) if alphabet is None else F.when(fits, F.lit(characters)).otherwise(alphabet)
            odds = table if odds is None else F.when(fits, table).otherwise(odds)
        return (
            c.withField("alphabet", alphabet).withField("odds", odds).withField("value", F.translate(c["value"], "-_", "+/"))
        )

    def places(c: Column) -> Column:
        characters = F.split(c["value"], "")
        counts = F.transform(F.array_distinct(characters), lambda x: F.length(c["value"]) - F.length(F.replace(c["value"], x)))
        return (
            c.withField("places", F.transform(characters, lambda x: F.instr(c["alphabet"], x).cast("double") - 1))
            .withField("squares", _total(F.transform(counts, lambda k: (k * k).cast("double"))))
            .withField("n", F.length(c["value"]).cast("double"))
            .withField("size", F.length(c["alphabet"]).cast("double"))
        )

    def centred(c: Column) -> Column:
        return c.withField("mean", _total(c["places"]) / c["n"])

    def neighbours(c: Column) -> Column:
        around = F.transform(c["places"], lambda x: x - c["mean"])
        above = F.transform(c["places"], lambda x: x > (c["size"] - 1) / 2)
        rest = lambda x: F.slice(x, F.lit(2), F.size(x))
        both = lambda x, y: F.coalesce(x * y, F.lit(0.0))
        turns = F.zip_with(above, rest(above), lambda x, y: F.coalesce((x != y).cast("double"), F.lit(0.0)))
        pairs = F.zip_with(
            c["places"], rest(c["places"]), lambda x, y: F.coalesce(F.get(c["odds"], (x * c["size"] + y).cast("int")), F.lit(0.0))
        )
        return (
            c.withField("turns", _total(turns))
            .withField("ordinary", _total(pairs))
            .withField("spread", _total(F.transform(around, lambda x: x * x)))
            .withField("serial", _total(F.zip_with(around, rest(around), both)))
        )

    def chance(c: Column) -> Column:
        n, size = c["n"], c["size"]
        uniform = (c["squares"] * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1))
        runs = (c["turns"] - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        serial = F.coalesce(c["serial"] / F.nullif(c["spread"], F.lit(0.0)), F.lit(1.0)) * F.sqrt(n)
        worst = F.greatest(F.abs(uniform), F.abs(runs), F.abs(serial))
        tail = -F.log1p(F.exp(1.5976 * worst + 0.07056 * worst * worst * worst))  # close to the normal distribution
        passed = F.least(tail + math.log(2 * 3), F.lit(0.0))  # two sides, three tests
        return F.struct(c["start"], c["end"], c["kind"], F.exp(F.least(c["ordinary"] - passed, F.lit(0.0))).alias("chance"))

    for step in (encoding, places, centred, neighbours, chance):
        candidates = F.transform(candidates, step)
    return candidates


def _candidates(text: Column, known: Column) -> Column:
    """Long strings outside the known forms, with the chance that each is ordinary text."""
    apart = F.filter(
        _matches(text, CANDIDATE, "random", 20),
        lambda c: ~F.exists(known, lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])),
    )
    return _with_chances(apart)


def discovery_limit(df: DataFrame, text: str = "text", false_rate: float = 0.01) -> float:
    """Largest chance at which the reported strings hold at most ``false_rate`` of ordinary text.

    This is the Benjamini-Hochberg rule over all candidates of all rows, on a
    histogram of their chances. Only its few hundred bars reach the driver.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = df.select(body.alias("body")).where(F.col("body").rlike(CANDIDATE))
    found = rows.select(F.explode(_candidates(F.col("body"), _known(F.col("body")))).alias("c"))
    bar = F.least(F.floor(-F.log10("c.chance") * _STEPS), F.lit(300 * _STEPS)).alias("bar")
    bars = sorted(((r["bar"], r["count"]) for r in found.groupBy(bar).count().collect()), reverse=True)
    total, so_far, limit = sum(n for _, n in bars), 0, 0.0
    for at, n in bars:
        so_far += n
        largest = 10 ** (-at / _STEPS)
        if largest * total <= false_rate * so_far:
            limit = largest
    return limit


def with_secrets(
    df: DataFrame, text: str = "text", false_rate: float = 0.01, name: str = "secrets"
) -> DataFrame:
    """``df`` with the array ``name`` of spans in each whole text, by start.

    Known forms are always reported, also where they overlap. Null and empty texts have none. The table is read
    twice: once for the limit of :func:`discovery_limit`, once for the spans. All rows and columns
    stay; a column called ``name`` is replaced.
    """
    limit = discovery_limit(df, text, false_rate)
    body = F.coalesce(F.col(text), F.lit(""))
    order = {kind: i for i, (kind, _, _) in enumerate(KNOWN_FORMS)}

    def plain(spans: Column) -> Column:
        rank = lambda s: F.coalesce(*(F.when(s["kind"] == k, F.lit(i)) for k, i in order.items()), F.lit(len(order)))
        keyed = F.transform(spans, lambda s: F.struct(s["start"], rank(s).alias("rank"), s["end"], s["kind"]))
        return F.transform(F.array_sort(keyed), lambda s: F.struct(s["start"], s["end"], s["kind"]))

    known = df.withColumn("_known", _known(body))
    spans = F.filter(_candidates(body, F.col("_known")), lambda c: c["chance"] <= limit)
    place = lambda s: F.struct(s["start"], s["end"], s["kind"])
    both = F.concat(F.transform("_known", place), F.transform(spans, place))
    return known.withColumn(name, plain(both)).drop("_known")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with ``mark`` in place of each span; overlapping spans give one mark."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, s: Column) -> Column:
        between = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        new = F.concat(state["done"], between, F.when(s["start"] >= state["at"], mark).otherwise(""))
        return F.struct(new.alias("done"), F.greatest(s["end"], state["at"]).alias("at"))

    rest = lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)
