"""Phrases and their scores against a plain count of every word sequence."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from hoopframe.llm import collocations as C


def _expected(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        best = []
        for p, a in frequent.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(q) for q, b in frequent.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (s, a, p, l, r) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, totals[lang], -s))
    return sorted(out)


def _rows():
    rng = random.Random(12)
    words = ["New", "york", "é", "ÉTÉ", "tea", "and", "x\x00y", "世界", "(a)", "\x1c"]
    fixed = ["new York city hall", "tea and", "\tof  the"]
    marks = [" ", " ", " ", "  ", ", ", "\n", "\t", ".", "! "]
    text = lambda n: "".join(rng.choice([*words, *fixed]) + rng.choice(marks) for _ in range(n))
    rows = [(text(rng.randrange(40)), rng.choice(["en", "de", None])) for _ in range(120)]
    return [*rows, rows[0], rows[0], (None, "en"), ("", None), (".,;", "fr"), ("tea " * 3000, "en"), (text(3000), "und")]


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    rows = _rows()
    df = spark.createDataFrame([(*r, 1, "clash") for r in rows], "text string, lang string, n int, phrase string")
    found = C.collocations(df, min_count=5, top=40).collect()
    assert sorted(map(tuple, found)) == _expected(rows, 5, 40)
    # With few marks almost every phrase reaches the second count, and nothing changes.
    assert sorted(map(tuple, C.collocations(df, min_count=5, top=40, bits=4).collect())) == sorted(map(tuple, found))
    assert C.collocations(df.limit(0)).count() == 0


def test_colliding_fingerprints_are_told_apart(monkeypatch):
    run = C._Words("en", b"a b c a b d a b".split())
    monkeypatch.setattr(C._Words, "fingerprints", lambda self, starts, length: np.zeros(len(starts), np.uint64))
    phrases, n = C._phrases(run, np.arange(7), 2)
    counts = Counter()
    for phrase, times in zip(phrases, n.tolist()):
        counts[phrase] += times
    assert counts == {b"a b": 3, b"b c": 1, b"c a": 1, b"b d": 1, b"d a": 1}


def test_long_texts_in_runs(monkeypatch):
    text = "one two, three. four " * 50
    monkeypatch.setattr(C, "_SLICE", 20)
    runs = list(C._runs(pa.array([text.encode(), b"", b"last"])))
    assert len(runs) > 20
    assert [w.decode() for words in runs for w in words if w != b"\xff"] == [*re.findall(r"\w+", text), "last"]


def test_fingerprints_are_sent_in_few_bytes():
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 1 << C.PRINT_BITS, 300_000, dtype=np.uint64)
    (batch,) = C._added_up(iter([prints[:200_000], prints[100_000:]]))
    found, n = [], []
    for row in batch.to_pylist():
        rest = np.cumsum(C._numbers(row["prints"], np.uint32), dtype=np.uint64)
        found.append(rest + np.uint64(row["part"] << C.PRINT_BITS - C._PART_BITS))
        n.append(C._numbers(row["counts"], np.int64))
    expected, times = np.unique(np.concatenate([prints[:200_000], prints[100_000:]]), return_counts=True)
    assert np.array_equal(np.concatenate(found), expected) and np.array_equal(np.concatenate(n), times)
    sent = sum(len(pa.compress(row[k], "lz4", asbytes=True)) for row in batch.to_pylist() for k in ("prints", "counts"))
    assert sent < 5 * len(expected)
