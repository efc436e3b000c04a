"""Archives written and read back, and captures merged into one order."""

import random
from collections import defaultdict
from hashlib import sha1
from urllib.parse import unquote

from pyspark.sql import functions as F

from hoopframe.llm import web_archives as W
from hoopframe.session import scratch_path


def _pages():
    rng = random.Random(3)
    body = lambda n: "".join(rng.choices("abc é\r\n", k=n))
    shared, short = body(1500), body(400)
    htmls = [shared, short, None, "", "\r\n\r\n", "WARC/1.1\r\nContent-Length: 5\r\n\r\n", *map(body, (10, 1000, 5000, 200_000))]
    htmls += [shared, short, shared, "", "x" * 1000, "x" * 1000, "é" * 500, "é" * 500, "é" * 499, "é" * 499]
    htmls += [rng.choice([shared, body(1200)]) for _ in range(300)]
    urls = [None, "", "no url", "http://b.org", "http://A.b.org/x?y#z", "http://b.org/line\nend"]
    return [(i * 7, rng.choice(urls), h, "clash") for i, h in enumerate(htmls)]


def _archived(spark, df):
    folder = scratch_path(spark, "archives")
    W.write_archives(df, folder, F.timestamp_seconds(F.coalesce(F.col("page_id"), F.lit(0)) % 11 * 86400))
    return folder, W.capture_histories(W.read_archives(spark, folder))


def test_pages_come_back_with_equal_ones_stored_once(spark, monkeypatch):
    monkeypatch.setattr(W, "ARCHIVE_BYTES", 100_000)
    monkeypatch.setattr(W, "RANGE_ROWS", 50)
    pages = _pages()
    folder, histories = _archived(spark, spark.createDataFrame(pages, "page_id long, url string, html string, record_type string"))
    found = histories.orderBy("place").collect()
    groups = defaultdict(list)
    for i, _, html, _ in pages:
        if len((html or "").encode()) >= 1000:
            groups[html].append(i)
    expected = {}
    for i, url, html, _ in pages:
        data, newest = (html or "").encode(), max(groups.get(html, [i]))
        revisit = newest != i
        expected[str(i)] = (url, len(data), sha1(data).hexdigest(), "revisit" if revisit else "response", str(newest) if revisit else None)
    assert len(found) == len(pages)
    assert expected == {
        r.page_id: (r.url and unquote(r.url), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found
    }
    order = [(r.url_key, r.captured_at, r.page_id) for r in found]
    assert order == sorted(order) and len({r.archive for r in found}) > 5
    row = next(r for r in found if r.payload_bytes > 100_000)
    stored = spark.read.format("binaryFile").load(row.archive).first().content[row.offset :]
    assert pages[int(row.page_id) // 7][2].encode() in stored


def test_null_and_repeated_ids_and_no_pages(spark):
    body = "z" * 2000
    pages = [(None, "http://a.org", body), (5, "http://a.org", body), (5, "http://a.org", body), (5, None, "other"), (1, None, body)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = [(r.page_id, r.record_type, r.refers_to) for r in _archived(spark, df)[1].collect()]
    assert sorted(found, key=str) == sorted([(None, "revisit", "5"), ("1", "revisit", "5"), *[("5", "response", None)] * 3], key=str)
    assert _archived(spark, df.limit(0))[1].count() == 0


def test_merge_of_runs():
    rng = random.Random(1)
    for n_runs in (0, 1, 2, 3, 7, 20):
        keys = [k for _ in range(n_runs) for k in sorted(rng.choices(range(30), k=rng.randrange(1, 15)))]
        order = list(W.merge_runs(keys))
        assert sorted(order) == list(range(len(keys))) and [keys[i] for i in order] == sorted(keys)


def test_url_keys_group_sites():
    assert W.url_key("http://A.b.org/x?y#z") == "org,b,a)/x?y"
    assert W.url_key(None) == "" and W.url_key("no url") == "no url"
