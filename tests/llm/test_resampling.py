"""Importance resampling against a plain reading of its definition, row by row."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from hoopframe.llm.resampling import kth_key, resampled


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]


def _expected(rows, target, percent=25):
    found = [(i, *_features(t)) for i, t in rows]
    s, t = (Counter(b for f in fs for b in f) for fs in ([f for *_, f in found], [_features(x)[1] for x in target]))
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))
    out = []
    for i, n_words, features in found:
        weight = sum(map(gain, features)) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n_words])
    eligible = sorted((r for r in out if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: n for n, r in enumerate(eligible[: percent * len(eligible) // 100], 1)}
    return {r[0]: (*r[1:4], ranks.get(r[0])) for r in out}


def test_draw_equals_the_definition(spark, rows):
    single = sorted({r[0]: r[1] for r in rows if r[0] is not None}.items())
    target = [single[3][1], "Shared words, odd é世 words", None, ""]
    documents = spark.createDataFrame([(i, t, "clash", 1) for i, t in single], "doc_id long, text string, score string, rank int")
    found = resampled(documents, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    expected = _expected(single, target)
    assert {r.doc_id: tuple(r[1:]) for r in found} == expected
    assert len(found) == len(single) and sum(r.rank is not None for r in found) >= 5


def test_repeated_rows_and_empty_tables(spark, texts, rows):
    target = texts.limit(3)
    found = resampled(texts, target, percent=50).collect()
    ranks = sorted(r.rank for r in found if r.rank is not None)
    eligible = sum(_features(r[1])[0] >= 20 for r in rows)
    assert len(found) == len(rows) and ranks == list(range(1, eligible // 2 + 1))
    assert resampled(texts.limit(0), target).count() == 0
    assert all(r.rank is None for r in resampled(texts, texts.limit(0), percent=0).collect())


def test_kth_key_among_many_equal_ones(spark):
    rng = random.Random(8)
    keys = [(rng.choice([5, 5, 5, rng.randrange(40)]), rng.randrange(9)) for _ in range(500)] + [(5, None)] * 40
    df = spark.createDataFrame(keys, "score long, doc_id long")
    ordered = sorted(keys, key=lambda k: (k[0], -1 if k[1] is None else k[1]))
    for k in (1, 2, 120, 333, 539, 540):
        assert kth_key(df, k) == ordered[k - 1]


def test_pairs_across_slices_of_a_long_text(monkeypatch):
    import numpy as np

    from hoopframe.llm import resampling

    text = " ".join(f"word{i % 50}" for i in range(400))
    monkeypatch.setattr(resampling, "_SLICE", 30)
    assert sorted(np.concatenate(list(resampling.feature_buckets(text.encode())))) == sorted(_features(text)[1])
