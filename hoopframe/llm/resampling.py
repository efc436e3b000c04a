"""Draw the documents that resemble a target corpus, by importance resampling.

Every document gets the mean gain of its words and word pairs: how much more often the target
corpus uses them than the documents do, as logarithms over hashed counts. Random noise that
depends on the document's id alone turns the highest scores into a weighted draw without
replacement. The lowest score that is drawn is found by counting around random pivots, so that
only the drawn documents are ever sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopframe.llm.support import staged
from hoopframe.operators.ordering import positions

BUCKETS = 10_000
#: Pivots that one pass over the scores counts around.
PIVOTS = 15
_SLICE = 4 << 20
# Lower-case letters, digits and all bytes beyond ASCII form words; every other byte separates them.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower() else 32 for b in range(256))


def feature_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Buckets of a text's words and pairs of neighbouring words, a few megabytes of text at a time."""
    text = text.lower().translate(_WORD_BYTES)
    start, previous = 0, []
    while start < len(text):
        end = text.find(b" ", start + _SLICE)
        end = len(text) if end < 0 else end
        words = text[start:end].split()
        singles = list(map(crc32, words))
        firsts = previous + singles
        # A checksum can be continued: a pair's starts from that of its first word.
        pairs = map(crc32, words if previous else words[1:], map(crc32, repeat(b" "), firsts))
        yield np.array([*singles, *pairs], np.uint32) % BUCKETS
        start, previous = end, firsts[-1:]


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]


def bucket_counts(documents: DataFrame) -> np.ndarray:
    """How many features of all ``documents`` fall in each bucket: ``BUCKETS`` numbers whatever the input."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in _texts(batch):
                for buckets in feature_buckets(text):
                    total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    parts = documents.select("text").mapInArrow(count, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the natural logarithm by which each bucket is more frequent in the target, rounded down."""
    all_documents, all_target = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1.0) * all_documents / ((s + 1.0) * all_target) for s, t in zip(documents.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weighted(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down (0 without features)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [(sum(len(b) for b in found), sum(int(gains[b].sum()) for b in found))
                    for found in map(list, map(feature_buckets, _texts(batch)))]
            columns = [[(n + 1) // 2 for n, _ in sums], [n for n, _ in sums], [g // n if n else 0 for n, g in sums]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def noise(doc_id: str | Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down; it depends on the id and the seed alone."""
    drawn = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(drawn, 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((number + F.lit(0.5)) / F.lit(4294967296.0)))).cast("long")


def kth_key(keys: DataFrame, k: int, seed: int = 0) -> tuple | None:
    """The ``k``-th row of ``keys`` in ascending order of its columns (nulls first), found without sorting.

    Each pass draws random pivots among the rows still in question, counts the rows before, at and
    between them, and goes on between the two pivots that enclose the ``k``-th row.
    """
    if k < 1:
        return None
    key = F.struct(*keys.columns)
    literal = lambda row: F.struct(*(F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, keys.schema)))
    inside = keys
    while True:
        seed += 1
        drawn = inside.orderBy(F.xxhash64(*keys.columns, F.lit(seed))).limit(PIVOTS).distinct().select(key.alias("key"))
        pivots = [tuple(r.key) for r in drawn.orderBy("key").collect()]
        # Twice the number of pivots before a row, and one more if it equals a pivot.
        place = sum(((key > literal(p)).cast("int") + (key >= literal(p)).cast("int") for p in pivots), F.lit(0))
        counts = dict(inside.groupBy(place.alias("place")).count().collect())
        for at in range(2 * len(pivots) + 1):
            if k <= counts.get(at, 0):
                break
            k -= counts.get(at, 0)
        if at % 2:
            return pivots[at // 2]
        if at > 0:
            inside = inside.where(key > literal(pivots[at // 2 - 1]))
        if at < 2 * len(pivots):
            inside = inside.where(key < literal(pivots[at // 2]))


def resampled(documents: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Every document with its ``weight``, its ``score`` and, if drawn, its ``rank`` from 1.

    ``documents`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns play no part.
    ``percent`` of the documents with ``min_words`` words are drawn: the highest scores, ties to
    smaller ids. Null and empty texts have no features and weight 0. Repeated rows are drawn each for
    itself. Long texts are read whole. Without documents there are no rows; without a target text all
    gains come from the documents alone.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    scored = staged(weighted(documents, gains).withColumn("score", F.col("weight") + noise("doc_id", seed)), "scores")
    eligible = scored.where(F.col("n_words") >= min_words)
    k = percent * eligible.count() // 100
    keys = eligible.select((-F.col("score")).alias("score"), "doc_id")
    last = kth_key(keys, k)
    columns = ["doc_id", "n_features", "weight", "score"]
    if last is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    bound = F.struct(F.lit(last[0]).cast("long").alias("score"), F.lit(last[1]).cast(keys.schema["doc_id"].dataType).alias("doc_id"))
    drawn = (F.col("n_words") >= min_words) & (F.struct((-F.col("score")).alias("score"), "doc_id") <= bound)
    ranked = positions(scored.where(drawn), [], [F.col("score").desc(), F.col("doc_id")], "rank")
    # Rows equal to the last one drawn may be more than are left to draw.
    rank = F.when(F.col("rank") <= k, F.col("rank")).cast("long").alias("rank")
    return ranked.select(*columns, rank).union(scored.where(~drawn).select(*columns, F.lit(None).cast("long")))
