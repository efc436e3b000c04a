"""Repeats and near-duplicates against brute force over all rows."""

from collections import Counter
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from hoopframe.llm import repeats
from hoopframe.llm.components import components
from hoopframe.llm.simhash import near_duplicates, simhash


def _least_reachable(links, nodes):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(least[a], least[b])
            changed |= least[a] != m or least[b] != m
            least[a] = least[b] = m
    return least


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(50)] + [(7, 7), (3, 2)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == _least_reachable(links, {x for link in links for x in link})


def test_near_duplicates_link_all_close_fingerprints(texts, rows):
    bits = [(r[0], simhash(r[1])) for r in rows if r[0] is not None]
    links = [(a, b) for (a, x), (b, y) in combinations(bits, 2) if (x ^ y).bit_count() <= 2]
    least = _least_reachable(links, {k for k, _ in bits})
    found = near_duplicates(texts).collect()
    assert len(found) == len(rows)
    assert all(r.component_id == least.get(r.doc_id) for r in found)
    assert near_duplicates(texts.limit(0)).count() == 0


@pytest.mark.parametrize("crowd_bytes", [repeats.CROWD_BYTES, 2000, 0])
def test_repeats_are_all_windows_that_occur_elsewhere(texts, rows, crowd_bytes, monkeypatch):
    size = 200
    monkeypatch.setattr(repeats.repeated_ranges, "__defaults__", (size, crowd_bytes, 0))
    windows = Counter(d[i : i + size] for r in rows for d in [(r[1] or "").encode()] for i in range(len(d) - size + 1))
    expected = Counter()
    for doc_id, text, *_ in rows:
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - size + 1):
            if windows[data[i : i + size]] > 1:
                gone.update(range(i, i + size))
        runs = sum(1 for covered, _ in groupby(range(len(data)), gone.__contains__) if covered)
        expected[doc_id, bytes(b for i, b in enumerate(data) if i not in gone), runs] += 1
    found = repeats.without_repeats(texts).select("doc_id", "kept", F.size("removed")).collect()
    assert Counter((a, bytes(b), c) for a, b, c in found) == expected


@pytest.mark.parametrize("crowd_bytes", [repeats.CROWD_BYTES, 0])
def test_copies_of_a_text_are_compared_once(spark, crowd_bytes, monkeypatch):
    # Made up for the test: many copies of a text that shares a part of its passage with another one.
    shared = " ".join(f"part{i * i}" for i in range(60))
    texts = [f"first {shared} one end" * 2] * 40 + [f"other {shared[:300]} two ends"]
    name, compared = ("_counted", []) if crowd_bytes == 0 else ("_compared", [])
    compare = getattr(repeats, name)

    def watch(pieces, size):
        compared.extend(pieces.select("least", "content").collect())
        return compare(pieces, size)

    monkeypatch.setattr(repeats, name, watch)
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    found = repeats.repeated_ranges(df, "text", 200, crowd_bytes).collect()
    assert len(compared) == len(set(compared)) > 0
    assert len(found) == 2


def test_suffix_array_orders_all_suffixes():
    for data in (b"", b"a", b"banana", b"ab" * 50, b"mississippi" * 9, b"aaaaaaaab"):
        assert repeats.suffix_array(data, 200).tolist() == sorted(range(len(data)), key=lambda i: data[i:])
