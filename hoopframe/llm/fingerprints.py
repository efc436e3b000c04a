"""Document fingerprints that tell which paragraphs two versions don't share.

A fingerprint is an invertible Bloom lookup table: each paragraph's digest is added to
one cell in each of three rows of cells. Subtracting two tables leaves only the digests of
paragraphs that one version has and the other hasn't. Peeling reads them off: a cell
with a single digest gives it away, and removing it from its other cells frees more.
If there are too many for the table, they are dealt out over larger tables and tried again.
All work is done by built-in column functions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopframe.llm.support import staged

ROWS, WIDTH = 3, 8  # cells of a table
_CHECK = 0xFFFF
_PEELS = 12
#: Paragraphs of more code points are cut behind about every 32nd word, which the words themselves decide.
LONG = 500
_WORD_END = "(?<=[ ,;:.!?、。，])"


def paragraph_digests(text: Column) -> Column:
    """A distinct digest for each different paragraph of ``text``.

    Paragraphs end at line breaks. The first is also cut into its sentences, as it may be all there is. What is then still
    longer than ``LONG`` is cut behind each word whose hash is a multiple of 32, so that an edit changes only the pieces
    it touches; a long run without spaces or punctuation stays whole. A digest's low 16 bits check the others, so that a mixture of
    digests is recognised.
    """
    lines = F.split(text, "\n")
    first = F.split(F.try_element_at(lines, F.lit(1)), "(?<=[.!?]) ")
    parts = F.filter(F.concat(first, F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))), lambda p: p != "")

    def pieces(part: Column) -> Column:
        ends = lambda word: F.xxhash64(word).bitwiseAND(F.lit(31)) == 0
        marked = F.transform(F.split(part, _WORD_END), lambda w: F.when(ends(w), F.concat(w, F.lit("\n"))).otherwise(w))
        return F.filter(F.split(F.array_join(marked, ""), "\n"), lambda p: p != "")

    parts = F.flatten(F.transform(parts, lambda p: F.when(F.length(p) > LONG, pieces(p)).otherwise(F.array(p))))

    def digest(part: Column) -> Column:
        high = F.shiftrightunsigned(F.xxhash64(part), 16)
        return F.shiftleft(high, 16).bitwiseOR(F.xxhash64(high).bitwiseAND(F.lit(_CHECK)))

    return F.array_distinct(F.transform(parts, digest))


def _in_cell(digest: Column, cell: Column) -> Column:
    """Whether a digest belongs in a cell: each row of cells goes by three bits of its own."""
    shift = F.lit(16) + F.shiftright(cell, 3) * 8
    bits = F.call_function("shiftrightunsigned", digest, shift)
    return bits.bitwiseAND(F.lit(WIDTH - 1)) == cell.bitwiseAND(F.lit(WIDTH - 1))


def sketch(digests: Column) -> Column:
    """The cells of a table that holds ``digests``: how many each has (``n``), and their exclusive or (``x``)."""

    def cell(c: Column) -> Column:
        here = F.filter(digests, lambda d: _in_cell(d, c))
        return F.struct(
            F.size(here).alias("n"), F.aggregate(here, F.lit(0).cast("long"), lambda a, d: a.bitwiseXOR(d)).alias("x")
        )

    return F.transform(F.sequence(F.lit(0), F.lit(ROWS * WIDTH - 1)), cell)


def as_string(cells: Column) -> Column:
    return F.array_join(F.transform(cells, lambda c: F.lower(F.concat(F.hex(c["n"]), F.lit("-"), F.hex(c["x"])))), ".")


def differing(a: Column, b: Column) -> Column:
    """How many digests only one of two tables holds; null if peeling can't recover them all."""
    left = F.zip_with(
        a, b, lambda x, y: F.struct((x["n"] - y["n"]).alias("n"), x["x"].bitwiseXOR(y["x"]).alias("x"))
    )
    check = lambda x: F.xxhash64(F.shiftrightunsigned(x, 16)).bitwiseAND(F.lit(_CHECK)) == x.bitwiseAND(F.lit(_CHECK))

    def state(cells: Column, found: Column) -> Column:
        """The cells with the digests that stand alone in one of them, worked out once."""
        alone = lambda cs: F.array_distinct(F.filter(cs, lambda c: (F.abs(c["n"]) == 1) & check(c["x"])))
        bound = F.transform(F.array(cells), lambda cs: F.struct(cs.alias("cells"), alone(cs).alias("alone"), found.alias("found")))
        return bound[0]

    def peel(now: Column, _: Column) -> Column:
        def less(c: Column, i: Column) -> Column:
            here = F.filter(now["alone"], lambda d: _in_cell(d["x"], i))
            take = lambda s, d: F.struct((s["n"] - d["n"]).alias("n"), s["x"].bitwiseXOR(d["x"]).alias("x"))
            return F.aggregate(here, c, take)

        after = state(F.transform(now["cells"], less), now["found"] + F.size(now["alone"]))
        return F.when(F.size(now["alone"]) == 0, now).otherwise(after)

    done = lambda s: F.when(F.forall(s["cells"], lambda c: (c["n"] == 0) & (c["x"] == 0)), s["found"])
    return F.aggregate(F.sequence(F.lit(1), F.lit(_PEELS)), state(left, F.lit(0)), peel, done)


def differences(pairs: DataFrame) -> DataFrame:
    """``pair`` and ``differ``, the number of digests in only one of the arrays ``a`` and ``b``.

    ``pairs`` has rows of ``pair``, ``a``, ``b`` and their tables ``sketch_a`` and ``sketch_b``. Where peeling fails, the
    digests are dealt over as many tables as they need, and tables that fail again are split further, so
    no work grows faster than the number of paragraphs.
    """
    results, attempt = [], 0
    tables = pairs.withColumn("part", F.lit(0).cast("long"))
    while True:
        tried = staged(tables.withColumn("differ", differing(F.col("sketch_a"), F.col("sketch_b"))).select(
            "pair", "part", "differ", *(F.when(F.col("differ").isNull(), F.col(c)).alias(c) for c in "ab")
        ), "paragraph_differences")
        results.append(tried.where("differ is not null").select("pair", "differ"))
        failed = tried.where("differ is null")
        if failed.isEmpty():
            break
        attempt += 1
        tag = lambda side, mine: F.transform(mine, lambda d: F.struct(F.lit(side).alias("side"), d.alias("digest")))
        tables_needed = F.greatest(F.lit(8), F.ceil((F.size("a") + F.size("b")) / 4))
        dealt = failed.select(
            "pair", "part", tables_needed.alias("tables"), F.explode(F.concat(tag("a", F.col("a")), tag("b", F.col("b"))))
        ).select("pair", "part", "col.*", F.expr(f"pmod(xxhash64(digest, {attempt}), tables)").alias("table"))
        again = dealt.groupBy("pair", F.xxhash64("part", "table").alias("part")).agg(
            *(F.collect_list(F.when(F.col("side") == side, F.col("digest"))).alias(side) for side in "ab")
        )
        tables = again.select(
            "pair", "part", "a", "b", sketch(F.col("a")).alias("sketch_a"), sketch(F.col("b")).alias("sketch_b")
        )
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found.groupBy("pair").agg(F.sum("differ").alias("differ"))


def _constant(values: list, kind: str) -> Column:
    """An array that is one constant of the plan, however long it is. None becomes null."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{kind}>")


def _range_of(value: Column, cuts: list[int]) -> Column:
    """How many of the sorted ``cuts`` are at most ``value``: first by groups of cuts, then within one group."""
    size = int(len(cuts) ** 0.5) + 1
    groups = [cuts[i : i + size] for i in range(0, len(cuts), size)] or [[]]
    reached = lambda array: F.size(F.filter(array, lambda c: c <= value))
    group = F.greatest(reached(_constant([g[0] for g in groups if g], "long")) - 1, F.lit(0))
    return group * size + reached(F.get(_constant(groups, "array<long>"), group))


def with_successor(df: DataFrame, key: str, text: str, name: str) -> DataFrame:
    """``df`` with the text of the next row by ``key`` as ``name``; the last row is followed by the first.

    Null keys come first, and rows with equal keys follow each other by their texts' hashes. Rows are cut into
    ranges of keys of about equal size, and the first row of a range is also sent to the range before it, so that each
    range finds its successors by itself.
    """
    spark = df.sparkSession
    order = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = _constant([i / ranges for i in range(1, ranges)], "double")
    cuts = df.select(order.alias("k")).agg(F.percentile_approx("k", shares, 10 * ranges)).first()[0]
    placed = df.withColumn("_order", order).withColumn("_range", _range_of(F.col("_order"), sorted(set(cuts or []))))
    firsts = sorted((r[0], r[1]) for r in placed.groupBy("_range").agg(F.min("_order")).collect())
    first_of, before = [None] * (ranges + 1), [None] * (ranges + 1)
    for i, (at, first) in enumerate(firsts):
        first_of[at], before[at] = first, firsts[i - 1][0]
    in_range = lambda values, kind: F.get(_constant(values, kind), F.col("_range"))
    guest_of = F.when(F.col("_order") == in_range(first_of, "long"), in_range(before, "int"))
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(guest_of.alias("range"), F.lit(True).alias("guest"))
    dealt = placed.withColumn(
        "_place", F.explode(F.when(guest_of.isNull(), F.array(own)).otherwise(F.array(own, guest)))
    )
    window = Window.partitionBy("_place.range").orderBy("_place.guest", "_order", F.xxhash64(text))
    return (
        dealt.withColumn(name, F.lead(text).over(window))
        .where("not _place.guest")
        .drop("_order", "_range", "_place")
    )


def compare_edits(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text's fingerprint against those of an edited version and of the next text by ``key``.

    In the edited version, the last quarter of the text's code points gives way to the first as many of the
    next text. Columns: ``key``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``: 1 less the share of paragraphs that only one of both has; 1 for two empty texts. Null texts
    count as empty. Repeated rows and null keys keep one result row each; other columns are ignored.
    """
    rows = df.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    rows = with_successor(rows, key, "_text", "_next")
    n = F.length("_text")
    tail = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("_text", F.lit(1), n - tail), F.substring("_next", F.lit(1), tail))
    digests = rows.select(
        key, n.cast("long").alias("n_chars"), edited.alias("_edited"), "_text", "_next"
    ).select(
        key, "n_chars", F.sha2("_edited", 256).alias("edited_sha256"),
        *(paragraph_digests(F.col(c)).alias(c) for c in ("_text", "_edited", "_next")),
    )
    tables = staged(
        digests.select(
            F.monotonically_increasing_id().alias("_row"), "*",
            *(sketch(F.col(c)).alias(f"{c}_sketch") for c in ("_text", "_edited", "_next")),
        ),
        "paragraph_sketches",
    )
    others = F.array(
        *(
            F.struct(
                F.struct("_row", F.lit(c).alias("other")).alias("pair"), F.col("_text").alias("a"), F.col(c).alias("b"),
                F.col("_text_sketch").alias("sketch_a"), F.col(f"{c}_sketch").alias("sketch_b"),
            )
            for c in ("_edited", "_next")
        )
    )
    differ = differences(tables.select(F.inline(others)))
    both = differ.groupBy("pair._row").agg(
        *(F.max(F.when(F.col("pair.other") == c, F.col("differ"))).alias(f"{c}_differ") for c in ("_edited", "_next"))
    )

    def likeness(other: str) -> Column:
        size = F.size("_text") + F.size(other)
        return F.when(size == 0, 1.0).otherwise(1 - F.col(f"{other}_differ") / size)

    return tables.join(both, "_row").select(
        key, "n_chars", "edited_sha256", as_string(F.col("_text_sketch")).alias("fingerprint"),
        as_string(F.col("_edited_sketch")).alias("edited_fingerprint"),
        likeness("_edited").alias("near_edited"), likeness("_next").alias("near_next"),
    )
