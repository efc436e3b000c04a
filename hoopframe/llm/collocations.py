"""Phrases whose words keep company: frequent word sequences of two to four words, scored by language.

Word sequences are hashed from prefix polynomials, and their fingerprints are counted over all texts:
first single words, then pairs of frequent words, then triples of frequent pairs. A last pass groups
the sequences with only frequent parts by fingerprint, keeps the place of one occurrence for each,
compares the others with it word by word, and writes out the phrase found there. Counts
are then added up by phrase, so that no collision of fingerprints can change a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hoopframe.llm.support import staged

#: Longest phrase, in words.
LONGEST = 4
#: Logarithm of the bits that mark frequent fingerprints, 32 MB. More frequent ones let more rare phrases reach
#: the second count; the results stay the same.
MARK_BITS = 28
#: Bits of a fingerprint that are counted by. Sequences that share them may be marked though each is rare.
PRINT_BITS = 40
_SLICE = 2 << 20
_HELD = 4 << 20  # different fingerprints that a task adds up before it sends them on
_PART_BITS = 10  # fingerprints are dealt out by their first bits
_PART = "part int, prints binary, counts binary"
_BREAK = b"\xff"  # no UTF-8 text has this byte
_BYTES = bytes(0xFF if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256))
_BASE = 0x9E3779B97F4A7C15
_COUNTS = "lang string, phrase string, words int, n long"


def _runs(texts: pa.Array) -> Iterator[list[bytes]]:
    """The words of all ``texts``, in runs of a few megabytes that end between two pieces of text."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py().lower().translate(_BYTES) + _BREAK)
        size += len(held[-1])
        if size >= _SLICE:
            joined, start = b"".join(held), 0
            while len(joined) - start >= _SLICE:
                end = joined.index(_BREAK, start + _SLICE - 1) + 1
                yield joined[start:end].replace(_BREAK, b" \xff ").split()
                start = end
            held, size = [joined[start:]], len(joined) - start
    yield b"".join(held).replace(_BREAK, b" \xff ").split()


def _slices(batch: pa.RecordBatch) -> Iterator[_Words]:
    """A batch's words by language, a run at a time."""
    langs = pc.fill_null(batch.column("lang"), "und")
    texts = pc.fill_null(batch.column("text").cast(pa.binary()), b"")
    for lang in pc.unique(langs).to_pylist():
        for words in _runs(texts.filter(pc.equal(langs, lang))):
            yield _Words(lang, words)


class _Words:
    """The words of one run of text as numbers, with fingerprints of their sequences."""

    def __init__(self, lang: str, words: list[bytes]):
        coded = pa.array(words, pa.binary()).dictionary_encode()
        self.ids, self.dictionary = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        values = np.array([xxh3_64_intdigest(w) for w in self.dictionary], np.uint64)
        self.inside = np.array([w != _BREAK for w in self.dictionary], bool)[self.ids]
        self.lang = lang
        self.salt = np.uint64(xxh3_64_intdigest(lang.encode()))
        n = len(self.ids)
        powers = np.full(n + 1, _BASE, np.uint64)
        inverse = np.full(n + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        powers[0] = inverse[0] = 1
        np.cumprod(powers, out=powers)
        self.inverse = np.cumprod(inverse)
        self.prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[self.ids] * powers[:n])])

    def fingerprints(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Of the sequences of ``length`` words that start at ``starts``."""
        found = (self.prefix[starts + length] - self.prefix[starts]) * self.inverse[starts]
        found ^= found >> np.uint64(31)
        return found * np.uint64(_BASE) ^ self.salt


def _sequences(run: _Words, marks: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, where the sequences start whose fingerprints are marked; for the longest, whose parts' are."""
    bits = len(marks).bit_length() + 2
    held = run.inside.copy()
    for length in range(1, longest + 1):
        starts = np.flatnonzero(held)
        if length < longest:
            place = run.fingerprints(starts, length) >> np.uint64(64 - bits)
            held[starts] = marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1
            starts = np.flatnonzero(held)
        yield length, starts
        held = held[:-1] & held[1:]


def _planes(values: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the second ones and so on, so that small numbers compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _numbers(planes: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _summed(prints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint once, in ascending order, with the sum of its counts."""
    order = np.argsort(prints, kind="stable")
    prints, counts = prints[order], counts[order]
    first = np.flatnonzero(np.diff(prints, prepend=~prints[:1]))
    return prints[first], np.add.reduceat(counts, first) if len(first) else counts


def _parts(prints: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Ascending fingerprints by their first bits; of the others, the steps from one to the next are kept."""
    low = np.uint64(PRINT_BITS - _PART_BITS)
    parts, starts = np.unique(prints >> low, return_index=True)
    ranges = list(zip(starts.tolist(), [*starts[1:].tolist(), len(prints)]))
    rest = prints & np.uint64((1 << int(low)) - 1)
    steps = np.diff(rest, prepend=rest[:1])
    steps[starts] = rest[starts]
    steps = steps.astype(np.uint32)
    columns = [pa.array(parts.astype(np.int32)), pa.array([_planes(steps[i:j]) for i, j in ranges], pa.binary()),
               pa.array([_planes(counts[i:j]) for i, j in ranges], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["part", "prints", "counts"])


def _added_up(prints: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Different fingerprints with their numbers, added up over as many runs of text as fit in memory."""
    held, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for found in prints:
        different, n = np.unique(found, return_counts=True)
        held, counts = _summed(np.concatenate([held, different]), np.concatenate([counts, n]))
        if len(held) >= _HELD:
            yield _parts(held, counts)
            held, counts = held[:0], counts[:0]
    yield _parts(held, counts)


def _marks(texts: DataFrame, min_count: int, bits: int) -> np.ndarray:
    """Bits set where a frequent sequence has its fingerprint. Their number is fixed, whatever the input."""
    marks = np.zeros(1 << (bits - 3), np.uint8)
    for length in range(1, LONGEST):
        known = texts.sparkSession.sparkContext.broadcast(marks)

        def count(batches: Iterator[pa.RecordBatch], length: int = length, known=known) -> Iterator[pa.RecordBatch]:
            def prints() -> Iterator[np.ndarray]:
                for batch in batches:
                    for run in _slices(batch):
                        *_, (_, starts) = _sequences(run, known.value, length)
                        yield run.fingerprints(starts, length) >> np.uint64(64 - PRINT_BITS)

            return _added_up(prints())

        def frequent(part: pa.Table) -> pa.Table:
            prints = [np.cumsum(_numbers(p, np.uint32), dtype=np.uint64) for p in part["prints"].to_pylist()]
            counts = [_numbers(c, np.int64) for c in part["counts"].to_pylist()]
            found, n = _summed(np.concatenate(prints), np.concatenate(counts))
            found = found[n >= min_count] | np.uint64(part["part"][0].as_py() << PRINT_BITS - _PART_BITS)
            return pa.table({"place": (found >> np.uint64(PRINT_BITS - bits)).astype(np.int64)})

        places = texts.mapInArrow(count, _PART).groupBy("part").applyInArrow(frequent, "place long")
        octets = places.groupBy(F.expr("place div 8").alias("at")).agg(F.expr("bit_or(shiftleft(1, int(place % 8)))").alias("octet"))
        found = octets.toArrow()
        marks[found["at"].to_numpy()] |= found["octet"].to_numpy().astype(np.uint8)
    return marks


def _phrases(run: _Words, starts: np.ndarray, length: int) -> tuple[list[bytes], np.ndarray]:
    """The different sequences that start at ``starts``, written out, with their numbers of occurrences.

    An occurrence whose words differ from those at its fingerprint's first place is written out by itself.
    """
    _, first, group, n = np.unique(run.fingerprints(starts, length), return_index=True, return_inverse=True, return_counts=True)
    alike = np.ones(len(starts), bool)
    for i in range(length):
        alike &= run.ids[starts + i] == run.ids[starts[first][group] + i]
    n = np.concatenate([np.bincount(group[alike], minlength=len(n)), np.ones((~alike).sum(), np.int64)])
    places = np.concatenate([starts[first], starts[~alike]])
    words = [[run.dictionary[w] for w in run.ids[places + i].tolist()] for i in range(length)]
    return list(map(b" ".join, zip(*words))), n


def _counted(lang: str, phrases: list[bytes], length: int, n: np.ndarray) -> pa.RecordBatch:
    columns = [pa.repeat(lang, len(n)), pa.array(phrases, pa.binary()).cast(pa.string()),
               pa.repeat(pa.scalar(length, pa.int32()), len(n)), pa.array(n.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "n"])


def phrase_counts(documents: DataFrame, min_count: int, bits: int = MARK_BITS) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of all sequences of up to ``LONGEST`` words that occur ``min_count`` times.

    A row with an empty phrase and no words holds the number of all words of its language.
    """
    texts = documents.select("lang", "text")
    marks = texts.sparkSession.sparkContext.broadcast(_marks(texts, min_count, bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in _slices(batch):
                yield _counted(run.lang, [b""], 0, run.inside.sum(keepdims=True))
                for length, starts in _sequences(run, marks.value, LONGEST):
                    phrases, n = _phrases(run, starts, length)
                    yield _counted(run.lang, phrases, length, n)

    counts = texts.mapInArrow(count, _COUNTS).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= min_count) | (F.col("words") == 0))


def _part(first: int | object, length: int | object):
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def collocations(documents: DataFrame, min_count: int = 30, top: int = 2000, bits: int = MARK_BITS) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, by how rarely their parts occur apart.

    Texts are cut at punctuation marks and line ends, then into words at spaces and tabs; A to Z are
    lower-cased. A phrase with ``a`` occurrences is cut in two where ``2,000,000 a / (l + r)`` is least, ``l``
    and ``r`` being the occurrences of its parts; that is its ``score``. Phrases that stand inside a longer one
    with at least 80 % of their occurrences are left out. ``n`` counts the language's words. A null language is
    ``und``; null and empty texts have no words; other columns play no part; repeated rows count each time.
    Long texts are read whole, a few megabytes at a time. An empty table gives no rows.
    """
    counts = staged(phrase_counts(documents, min_count, bits), "phrases")
    longer = counts.where("words > 1")
    count = lambda name, part: counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))

    cuts = longer.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "words", F.col("n").alias("a"), "k", _part(1, F.col("k")).alias("first"),
                       _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    score = F.expr("(cast(2000000 as decimal(7)) * cast(a as decimal(19))) div (cast(l as decimal(19)) + cast(r as decimal(19)))")
    scored = cuts.join(count("l", "first"), ["lang", "first"]).join(count("r", "rest"), ["lang", "rest"]).withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = longer.where("words > 2").select("lang", "n", "phrase", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("at"))
    around = inner.groupBy("lang", _part(F.col("at"), F.col("size")).alias("phrase")).agg(F.max("n").alias("around"))
    covered = F.expr("cast(100 as decimal(3)) * cast(around as decimal(19)) >= cast(80 as decimal(3)) * cast(a as decimal(19))")
    kept = lowest.join(around, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("n").alias("n"))
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
