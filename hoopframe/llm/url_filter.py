"""URLs accepted or rejected by the ratio of two character language models.

Rules decide the URLs that they fit. These URLs train two variable-order Markov models,
one of allowed and one of blocked URLs. All other URLs are judged by the difference of their
log-likelihoods for each character, against a limit calibrated on URLs left out of training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopframe.llm.support import staged

ORDER = 5
BATCH_URLS = 4096  # scored at once
_STEPS = 50  # of the calibration's histogram, for each unit of log-likelihood
_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL, both empty for null and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), *_ASCII), part(2)


def whole_url(url: Column) -> Column:
    """The URL with its query and fragment and with A-Z of its host lower-cased; empty where its host and path are."""
    scheme = F.regexp_extract(url, r"(?s)^.*?://", 0)
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    return F.coalesce(F.concat(scheme, host_and_path(url)[0], rest), F.lit(""))


def longest_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null. Ties go to the first in ``rules``."""
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    return F.coalesce(*fits)


def _contexts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte of the texts: keys of it with its last 0 to ``ORDER`` bytes, keys of these alone, its text.

    A key holds nine bits for each byte, so that different sequences never share one.
    """
    data = [b"\n" * ORDER + t.encode() + b"\n" for t in texts]
    joined = np.frombuffer(b"".join(data), np.uint8).astype(np.int64)
    sizes = np.array([len(d) for d in data])
    starts = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(data)), sizes)
    at = np.flatnonzero(np.arange(len(joined)) - starts[row] >= ORDER)
    context, grams, befores = np.zeros(len(at), np.int64), [], []
    for n in range(ORDER + 1):
        if n:
            context |= (joined[at - n] + 1) << (9 * n)
        grams.append(context | joined[at])
        befores.append(context | 511)
    return np.array(grams), np.array(befores), row[at]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key`` of each sequence with the number of times it occurs in allowed (``good``) and blocked (``bad``) texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            grams, befores, row = _contexts(part.column(0).to_pylist())
            allowed = part.column(1).to_numpy(zero_copy_only=False)[row]
            keys, place = np.unique(np.concatenate([grams.ravel(), befores.ravel()]), return_inverse=True)
            good = np.bincount(place, np.tile(allowed, 2 * (ORDER + 1)), len(keys)).astype(np.int64)
            bad = np.bincount(place, minlength=len(keys)) - good
            yield pa.record_batch([pa.array(keys), pa.array(good), pa.array(bad)], names=["key", "good", "bad"])


def _scores(keys: np.ndarray, counts: np.ndarray, texts: list[str]) -> np.ndarray:
    """Log-likelihood for each byte under the allowing model less that under the blocking one.

    ``keys`` are sorted; ``counts`` has a row for each model and a last column of zeros for unknown sequences.
    An order's estimate is mixed with the next lower order's: the rarer its context, the less it weighs.
    """
    grams, befores, row = _contexts(texts)
    asked, place = np.unique(np.concatenate([grams.ravel(), befores.ravel()]), return_inverse=True)
    at = np.searchsorted(keys, asked)
    known = at < len(keys)
    known[known] = keys[at[known]] == asked[known]
    found = counts[:, np.where(known, at, len(keys))][:, place].reshape(2, 2, ORDER + 1, -1)
    p = np.full((2, grams.shape[1]), 1 / 256)
    for n in range(ORDER + 1):
        p = (found[:, 0, n] + 2 * p) / (found[:, 1, n] + 2)
    good, bad = np.log(p)
    return np.bincount(row, good - bad, len(texts)) / np.bincount(row, minlength=len(texts))


def _needed(table: pa.Table) -> pa.Table:
    """The different sequences that a batch of URLs asks for."""
    texts, keys = table["body"].to_pylist(), []
    for start in range(0, len(texts), 1000):
        grams, befores, _ = _contexts(texts[start : start + 1000])
        keys.append(np.unique(np.concatenate([grams.ravel(), befores.ravel()])))
    keys = np.unique(np.concatenate(keys))
    return pa.table({"batch": pa.array(np.full(len(keys), table["batch"][0].as_py())), "key": pa.array(keys)})


def _score(urls: pa.Table, counts: pa.Table) -> pa.Table:
    texts, counts = urls["body"].to_pylist(), counts.sort_by("key")
    columns = np.array([np.r_[counts[name].to_numpy(), 0] for name in ("good", "bad")], np.int64)
    keys = counts["key"].to_numpy()
    found = [_scores(keys, columns, texts[i : i + 1000]) for i in range(0, len(texts), 1000)]
    return pa.table({"body": urls["body"], "score": pa.array(np.concatenate(found) if found else [], pa.float64())})


def scored(bodies: DataFrame, counts: DataFrame) -> DataFrame:
    """``body`` and ``score`` of each different URL in ``bodies``.

    URLs are dealt into batches. A batch asks once for each sequence that its URLs hold, a join with ``counts`` answers, and
    the batch is scored where its answers arrive. So no task and no driver holds the whole model.
    """
    urls = staged(bodies.distinct(), "urls_to_score")
    batches = urls.count() // BATCH_URLS + 1
    dealt = urls.withColumn("batch", F.pmod(F.xxhash64("body"), F.lit(batches)))
    asked = dealt.groupBy("batch").applyInArrow(_needed, "batch long, key long")
    answers = asked.join(counts, "key").groupBy("batch")
    return dealt.groupBy("batch").cogroup(answers).applyInArrow(_score, "body string, score double")


def judged(df: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` (``allow`` or ``block``).

    Rules look at host and path, the models at the whole URL. All URLs that a rule fits take part: four fifths of the different ones train, the others set the limit at
    which both kinds are told apart best. Without URLs of both kinds, those without a rule
    are allowed. Null and malformed URLs are judged as empty texts. All rows stay; existing columns of
    the four names are replaced. Names that start with ``_url_`` are used inside and must be free.
    """
    host, path = host_and_path(F.col(url))
    parts = df.withColumns({"_url_body": whole_url(F.col(url)), "host": host, "path": path})
    ruled = parts.withColumn("_url_rule", longest_rule(rules, F.col("host"), F.col("path")))
    allowed = (F.col("_url_rule.verdict") == "allow").alias("allowed")
    known = ruled.where("_url_rule is not null").select(F.col("_url_body").alias("body"), allowed)
    trains = F.pmod(F.xxhash64("body"), F.lit(5)) > 0
    counts = known.where(trains).mapInArrow(_count, "key long, good long, bad long").groupBy("key").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad")
    )
    held_out = known.where(~trains).groupBy("body", "allowed").count()
    unruled = ruled.where("_url_rule is null").select(F.col("_url_body").alias("body"))
    scores = staged(scored(unruled.union(held_out.select("body")), counts), "url_scores")
    bars = (
        held_out.join(scores, "body").groupBy(F.floor(F.col("score") * _STEPS).alias("bar"))
        .agg(F.sum(F.when(F.col("allowed"), F.col("count")).otherwise(0)).alias("good"), F.sum("count").alias("n"))
        .orderBy("bar").collect()
    )
    limit = _best_limit([(r["bar"] / _STEPS, r["good"], r["n"] - r["good"]) for r in bars])
    by_model = F.when(F.col("_url_score") >= limit, "allow").otherwise("block")
    found = scores.select(F.col("body").alias("_url_body"), F.col("score").alias("_url_score"))
    return (
        ruled.join(found, "_url_body", "left")
        .withColumn("rule", F.col("_url_rule.rule"))
        .withColumn("verdict", F.coalesce("_url_rule.verdict", by_model))
        .drop("_url_rule", "_url_body", "_url_score")
    )


def _best_limit(bars: list[tuple[float, int, int]]) -> float:
    """The least score to accept, so that the shares of errors among good and bad URLs add up to the least.

    Of the limits that do equally well, the one closest to 0 is taken, where both models explain a URL alike.
    """
    good, bad = sum(b[1] for b in bars), sum(b[2] for b in bars)
    if not good or not bad:
        return float("-inf")
    best, limit, lost, kept = 1.0, float("-inf"), 0, bad
    for i, (_, g, b) in enumerate(bars):
        lost, kept = lost + g, kept - b
        if lost / good + kept / bad < best:
            best = lost / good + kept / bad
            above = bars[i + 1][0] if i + 1 < len(bars) else float("inf")
            limit = min(max(0.0, bars[i][0] + 1 / _STEPS), above)
    return limit
