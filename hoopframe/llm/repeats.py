"""Passages that occur more than once anywhere in a corpus, found with suffix arrays.

Every stretch of ``size`` bytes (a window) is filed under the least hash of the short strings in it, so
that equal windows meet wherever they stand. Neighbouring windows under the same hash form a
segment. Segments that are equal as a whole are repeated as a whole. Only where
segments share a hash but differ are their bytes compared, in a suffix array: suffixes smaller than
their successors are sorted directly, the others are placed by one scan over the buckets, and the
common prefix of neighbours tells which windows occur twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hoopframe.llm.support import staged

_SHORT = 32  # bytes of a hashed short string
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of segments compared in one suffix array. It takes up to fifty times as much memory.
BLOCK_BYTES = 1 << 20
#: Bytes of different segments under one hash, beyond which they are cut anew by another hash, so as to spread over tasks.
CROWD_BYTES = 4 << 20
#: How often segments are cut anew. What then still shares all hashes is a long run of one short pattern.
CUTS = 3


def _words(data: bytes, step: str = "<u8") -> np.ndarray:
    """The eight bytes from each position on, as a number."""
    return np.ndarray(len(data) - 7, step, data, strides=(1,))


def _short_hashes(data: bytes, salt: int = 0) -> np.ndarray:
    h = (_words(data) + np.uint64(salt)) * _MIX
    h ^= h >> np.uint64(32)
    n = len(h) - _SHORT + 8
    out = h[:n].copy()
    for i in range(8, _SHORT, 8):
        out *= _MIX
        out += h[i : i + n]
    out ^= out >> np.uint64(29)
    out *= _MIX
    out ^= out >> np.uint64(32)
    return out


def segments(data: bytes, size: int, salt: int = 0) -> tuple[np.ndarray, np.ndarray, list[int], list[bool]]:
    """Start of each segment and, last, the number of windows; hashes; content hashes; whether the hash occurs twice in it."""
    if len(data) < size:
        return np.zeros(1, np.int64), np.zeros(0, np.uint64), [], []
    h = _short_hashes(data, salt)
    span, least, width = size - _SHORT + 1, h, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(data) - size + 1], least[span - width :])
    edges = np.flatnonzero(np.r_[True, least[1:] != least[:-1], True])
    values = least[edges[:-1]]
    bounds = edges.tolist()
    content = [xxh3_64_intdigest(data[a : b + size - 1]) for a, b in zip(bounds, bounds[1:])]
    twice = [np.count_nonzero(h[a : b + span - 1] == v) > 1 for a, b, v in zip(bounds, bounds[1:], values)]
    return edges, values, content, twice


def suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Positions of all suffixes in order of at least their first ``depth`` bytes."""
    text, n = np.frombuffer(data, np.uint8), len(data)
    if n < 2:
        return np.arange(n)
    change = np.r_[np.flatnonzero(text[1:] != text[:-1]), n - 1]
    after = change[np.searchsorted(change, np.arange(n))]  # the last of a run of equal bytes
    rises = np.r_[text[1:] > text[:-1], False][after]
    padded = data + bytes(depth + 16)
    word = _words(padded, ">u8")
    order = np.flatnonzero(rises)
    order = order[np.argsort(word[order], kind="stable")]
    group = np.cumsum(np.r_[False, word[order[1:]] != word[order[:-1]]])
    todo = np.arange(len(order))
    for at in range(8, depth, 8):
        same = group[todo[1:]] == group[todo[:-1]]
        todo = todo[np.r_[same, False] | np.r_[False, same]] if len(todo) > 1 else todo[:0]
        if not len(todo):
            break
        part = order[todo]
        key = word[part + at].astype(np.uint64)
        new = np.lexsort((key, group[todo]))
        order[todo], key = part[new], key[new]
        mine = group[todo]
        starts = np.r_[True, (mine[1:] != mine[:-1]) | (key[1:] != key[:-1])]
        group[todo] = todo[np.maximum.accumulate(np.where(starts, np.arange(len(todo)), 0))] + len(order)
    counts = np.bincount(text, minlength=256)
    ends = np.cumsum(counts)
    result = np.empty(n, np.int64)
    sorted_first = text[order]
    cuts = np.searchsorted(sorted_first, np.arange(257))
    filled = ends - counts  # where each bucket's next suffix goes that is larger than its successor
    result[filled[text[-1]]] = n - 1
    filled[text[-1]] += 1
    for byte in np.flatnonzero(counts):
        start, rising = ends[byte] - counts[byte], order[cuts[byte] : cuts[byte + 1]]
        result[ends[byte] - len(rising) : ends[byte]] = rising
        done = start
        while done < ends[byte]:  # a suffix placed in this bucket may bring another into it
            until = filled[byte] if done < filled[byte] else ends[byte]
            before = result[done:until] - 1
            before = before[before >= 0]
            before = before[~rises[before]]
            first = text[before]
            by_bucket = np.argsort(first, kind="stable")
            before, first = before[by_bucket], first[by_bucket]
            added = np.bincount(first, minlength=256)
            place = np.arange(len(before)) - np.repeat(np.cumsum(added) - added, added)
            result[filled[first] + place] = before
            filled = filled + added
            done = until
    return result


def repeated_starts(pieces: list[bytes], size: int) -> list[np.ndarray]:
    """For each piece, the starts of all stretches of ``size`` bytes that occur elsewhere in the pieces."""
    data, lengths = b"".join(pieces), np.array([len(p) for p in pieces])
    ends = np.repeat(np.cumsum(lengths), lengths)
    order = suffix_array(data, size)
    order = order[ends[order] - order >= size]
    word = _words(data + bytes(16))
    a, b, pair = order[:-1], order[1:], np.arange(max(len(order) - 1, 0))
    for at in [*range(0, size - 7, 8), size - 8]:
        pair = pair[word[a[pair] + at] == word[b[pair] + at]]
    found = np.zeros(len(data), bool)
    found[a[pair]] = found[b[pair]] = True
    starts = np.cumsum(lengths) - lengths
    return [np.flatnonzero(found[s : s + n]) for s, n in zip(starts, lengths)]


def _ranges(starts: np.ndarray, size: int) -> list[dict]:
    """Covered byte ranges of windows with these starts."""
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > size)
    return [{"start": int(a), "end": int(b) + size} for a, b in zip(starts[np.r_[0, gaps + 1]], starts[np.r_[gaps, -1]])]


_RANGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def repeated_ranges(df: DataFrame, text: str, size: int = 200, crowd_bytes: int = CROWD_BYTES, cut_before: int = 0) -> DataFrame:
    """``hash`` and ``bytes`` of each distinct text with repeats, and ``ranges`` of bytes covered by them.

    Segments of a hash that has too many for one task are texts of their own to the next round, which
    cuts them by another hash: equal windows meet again there, among fewer others.
    """
    identity = [F.xxhash64("text").alias("hash"), F.octet_length("text").alias("bytes")]
    texts = df.where(F.octet_length(text) >= size).select(F.col(text).alias("text")).select("text", *identity)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part, rows, columns = batch.slice(i, 256), [], []
                for row, value in enumerate(part.column(0)):
                    edges, values, content, twice = segments(value.as_buffer().to_pybytes(), size, cut_before)
                    rows.append(np.full(len(values), row))
                    columns.append((edges[:-1], np.diff(edges), values, np.array(content, np.uint64), np.array(twice, bool)))
                start, n, least, content, twice = map(np.concatenate, zip(*columns))
                where = pa.array(np.concatenate(rows))
                yield pa.record_batch(
                    [
                        part.column(1).take(where), part.column(2).take(where), pa.array(start.astype(np.int64)),
                        pa.array(n.astype(np.int64)), pa.array(least.view(np.int64)), pa.array(content.view(np.int64)), pa.array(twice),
                    ],
                    names=["hash", "bytes", "start", "n", "least", "content", "twice"],
                )

    schema = "hash long, bytes int, start long, n long, least long, content long, twice boolean"
    cuts = staged(texts.mapInArrow(cut, schema), "segments")
    shared = cuts.groupBy("least").agg(
        F.count("*").alias("copies"), (F.min("content") != F.max("content")).alias("differ"), F.max("twice").alias("inside")
    ).where("copies > 1 or inside")
    met = staged(cuts.join(shared.select("least", (F.col("differ") | F.col("inside")).alias("open")), "least"), "shared_segments")
    whole = F.array(F.struct(F.col("start"), (F.col("start") + F.col("n") + size - 1).alias("end")))
    sure = met.where("not open").select("hash", "bytes", whole.alias("ranges"))

    kinds = met.where("open").groupBy("least", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("hash", "bytes", "start", "n")).alias("at")
    )
    wanted = kinds.groupBy("at.hash", "at.bytes").agg(F.collect_list(F.struct("least", "content", "copies", "at.start", "at.n")).alias("wanted"))
    holders = texts.join(wanted, ["hash", "bytes"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data = batch.column(0)[row].as_buffer().to_pybytes()
                parts = batch.column(1)[row].as_py()
                yield pa.RecordBatch.from_pylist(
                    [{"least": p["least"], "content": p["content"], "copies": p["copies"], "piece": data[p["start"] : p["start"] + p["n"] + size - 1]} for p in parts],
                    schema=pa.schema([("least", pa.int64()), ("content", pa.int64()), ("copies", pa.int64()), ("piece", pa.binary())]),
                )

    pieces = holders.select("text", "wanted").mapInArrow(fetch, "least long, content long, copies long, piece binary")
    # Every copy of a text gives the same pieces, of which one is compared.
    pieces = staged(pieces.dropDuplicates(["least", "content"]), "segment_bytes")
    crowds = pieces.groupBy("least").agg(F.sum(F.octet_length("piece")).alias("size")).where(F.col("size") > crowd_bytes)
    crowds = staged(crowds.select("least"), "crowds")
    found = _compared(pieces.join(crowds, "least", "left_anti"), size)
    if not crowds.isEmpty():
        crowded = pieces.join(crowds, "least", "left_semi")
        if cut_before < CUTS:
            inner = repeated_ranges(crowded, "piece", size, crowd_bytes, cut_before + 1)
            crowded = crowded.withColumns({"hash": F.xxhash64("piece"), "bytes": F.octet_length("piece")})
            found = found.union(crowded.join(inner, ["hash", "bytes"]).select("least", "content", "copies", F.col("ranges").alias("found")))
        else:
            found = found.union(_counted(crowded, size))
    moved = F.transform("found", lambda r: F.struct((r["start"] + F.col("start")).alias("start"), (r["end"] + F.col("start")).alias("end")))
    partly = met.where("open").join(found, ["least", "content"]).select(
        "hash", "bytes", F.when(F.col("copies") > 1, whole).otherwise(moved).alias("ranges")
    )
    every = sure.union(partly).where(F.size("ranges") > 0)
    # Copies of a text have the same segments, so that each range is kept once.
    return every.groupBy("hash", "bytes").agg(F.flatten(F.collect_set("ranges")).alias("ranges"))


def _counted(pieces: DataFrame, size: int) -> DataFrame:
    """The same as :func:`_compared`, from the number of times that each window's hash occurs."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data = batch.column(3)[row].as_py()
                hashes = [xxh3_64_intdigest(data[i : i + size]) for i in range(len(data) - size + 1)]
                values = pa.array(np.array(hashes, np.uint64).view(np.int64))
                same = [pa.repeat(batch.column(i)[row], len(hashes)) for i in range(3)]
                yield pa.record_batch([*same, pa.array(range(len(hashes)), pa.int64()), values], names=["least", "content", "copies", "start", "window"])

    columns = pieces.select("least", "content", "copies", "piece")
    every = columns.mapInArrow(windows, "least long, content long, copies long, start long, window long")
    repeated = every.groupBy("least", "window").count().where("count > 1")
    span = F.struct("start", (F.col("start") + size).alias("end"))
    return every.join(repeated, ["least", "window"]).groupBy("least", "content", "copies").agg(F.collect_list(span).alias("found"))


def _compared(pieces: DataFrame, size: int) -> DataFrame:
    """``least``, ``content``, ``copies`` and the ranges ``found`` of each piece's repeats among all pieces of its hash."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, taken = [], 0

        def flush(rows: list) -> pa.RecordBatch:
            starts = repeated_starts([r[3] for r in rows], size)
            least, content, copies, _ = zip(*rows)
            found = pa.array([_ranges(s, size) for s in starts], _RANGES)
            return pa.record_batch([pa.array(least), pa.array(content), pa.array(copies), found], names=["least", "content", "copies", "found"])

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if taken >= BLOCK_BYTES and row[0] != held[-1][0]:
                    yield flush(held)
                    held, taken = [], 0
                held.append(row)
                taken += len(row[3])
        if held:
            yield flush(held)

    rows = pieces.select("least", "content", "copies", "piece").repartition("least").sortWithinPartitions("least")
    return rows.mapInArrow(compare, "least long, content long, copies long, found array<struct<start:long,end:long>>")


def without_repeats(df: DataFrame, text: str = "text", size: int = 200, as_text: bool = False) -> DataFrame:
    """``df`` with ``kept`` (binary) and ``removed``, the byte ranges taken out of the UTF-8 text.

    Every byte covered by a string of ``size`` bytes that also starts anywhere else goes, in all its copies;
    strings are judged on the texts as given, and never reach from one row into another. Null texts count as empty. All
    rows and other columns stay; columns of the two names are replaced. With ``as_text``, ``kept`` is a string, without the
    characters of which only a part is left.
    """
    ranges = repeated_ranges(df.select(text), text, size)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = df.drop("kept", "removed").withColumns({"_hash": F.xxhash64(body), "_bytes": F.octet_length(body)})
    ranges = ranges.select(F.col("hash").alias("_hash"), F.col("bytes").alias("_bytes"), F.col("ranges").alias("_ranges"))

    @F.pandas_udf(f"kept {'string' if as_text else 'binary'}, removed array<struct<start:long,end:long>>")
    def remove(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for value, spans in zip(texts, found):
            data, kept, removed, at = value.encode(), [], [], 0
            for start, end in sorted((s["start"], s["end"]) for s in (spans if spans is not None else [])):
                if removed and start <= removed[-1]["end"]:
                    removed[-1]["end"] = max(removed[-1]["end"], end)
                else:
                    removed.append({"start": start, "end": end})
            for span in removed:
                kept.append(data[at : span["start"]])
                at = span["end"]
            left = b"".join(kept) + data[at:]
            rows.append((left.decode(errors="ignore") if as_text else left, removed))
        return pd.DataFrame(rows, columns=["kept", "removed"])

    joined = rows.join(ranges, ["_hash", "_bytes"], "left").withColumn("_cut", remove(body, "_ranges"))
    return joined.withColumns({"kept": F.col("_cut.kept"), "removed": F.col("_cut.removed")}).drop("_hash", "_bytes", "_ranges", "_cut")
