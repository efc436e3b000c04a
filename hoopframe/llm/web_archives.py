"""Web archives (WARC files) of pages, and the ordered history of everything captured in them.

Pages with equal content are stored once: the others become revisit records that refer to it. Reading
an archive gives its captures, sorted by URL key and time. These sorted runs are dealt to ranges of
keys, and a loser tree merges the runs that meet in a range, so that all ranges together hold the
captures of all archives in one order.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.llm.support import staged

#: Payloads below this size are stored each time; a revisit record would save little.
MIN_SHARED_BYTES = 1000
#: Size that archive files are cut to, by the mean size of a page. A task reads whole files.
ARCHIVE_BYTES = 32 << 20
#: Captures that one task merges.
RANGE_ROWS = 100_000
_END = "\r\n"
_CAPTURE = (
    "url_key string, captured_at string, page_id string, url string, record_type string, payload_digest string, "
    "payload_bytes long, refers_to string, archive string, offset long"
)
_COLUMNS = [c.split()[0] for c in _CAPTURE.split(", ")]


def _repeated(pages: DataFrame) -> tuple[DataFrame, float]:
    """``page_id``, ``payload_digest`` and ``refers_to`` of pages stored elsewhere, and the mean payload size."""
    sizes = staged(pages.select("page_id", "payload_digest", F.octet_length("html").alias("size")), "digests")
    n_rows, mean = sizes.agg(F.count("*"), F.avg("size")).first()
    shared = sizes.where(F.col("size") >= MIN_SHARED_BYTES).select("page_id", "payload_digest")
    groups = shared.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    groups = staged(groups.where("n > 1"), "equal_payloads")
    # Fewer than 1000 groups can hold over a thousandth of all rows each, so these are small enough to send to
    # every task; the rows of a large group then stay where they are.
    large = F.col("n") * 1000 > n_rows
    of_large = F.broadcast(groups.where(large))
    found = shared.join(of_large, "payload_digest").union(
        shared.join(of_large, "payload_digest", "left_anti").join(groups.where(~large), "payload_digest")
        .select("payload_digest", "page_id", "refers_to", "n")
    )
    elsewhere = found.where("page_id is null or page_id < refers_to").select("page_id", "payload_digest", "refers_to")
    return staged(elsewhere.distinct(), "revisits"), mean or 0.0


def _field(name: str, value: Column) -> Column:
    line = F.regexp_replace(F.regexp_replace(value, "\r", "%0D"), "\n", "%0A")
    return F.coalesce(F.concat(F.lit(f"{name}: "), line, F.lit(_END)), F.lit(""))


def _page_urn(page_id: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, captured_at: Column | None = None) -> None:
    """Write each page as a WARC record to a new ``folder``: its content, or a reference to the page that has it.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns play no part. Of pages with the same content of at
    least ``MIN_SHARED_BYTES``, that with the largest id keeps it (all rows with that id, if it is repeated).
    Null content is stored as empty, a null URL is left out, a null id is the smallest. ``captured_at`` is a timestamp,
    by default the time of writing.
    """
    time = F.current_timestamp() if captured_at is None else captured_at
    pages = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
        F.date_format(F.to_utc_timestamp(time, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
    ).withColumn("payload_digest", F.sha1(F.col("html").cast("binary")))
    revisits, mean = _repeated(pages)
    other = revisits.select(F.col("page_id").alias("_page"), F.col("payload_digest").alias("_digest"), "refers_to",
                            F.lit(True).alias("revisit"))
    joined = pages.join(other, F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("payload_digest") == F.col("_digest")), "left")
    revisit = F.coalesce("revisit", F.lit(False))
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = F.when(revisit, "").otherwise(F.concat(F.lit(http), F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1" + _END),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _page_urn("page_id")),
        _field("WARC-Date", F.col("date")),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        # Revisit records have no content of their own that would tell its size.
        _field("WARC-Payload-Length", F.octet_length("html").cast("string")),
        _field("WARC-Refers-To", F.when(revisit, _page_urn("refers_to"))),
        _field("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _field("Content-Type", F.when(~revisit, "application/http; msgtype=response")),
        _field("Content-Length", F.octet_length(block).cast("string")),
        F.lit(_END), block,
    )
    per_file = max(1, int(ARCHIVE_BYTES / (mean + 500)))
    joined.select(record.alias("record")).write.option("lineSep", 2 * _END).option("maxRecordsPerFile", per_file).text(folder)


def url_key(url: str | None) -> str:
    """The URL with its host's labels in reverse, so that the pages of a site sort together; no fragment."""
    host, slash, path = (url or "").split("#")[0].partition("://")[2].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + path if host else url or ""


def _captures(archive: str, content: bytes) -> Iterator[tuple]:
    """The captures of one archive, in the order of ``_COLUMNS``."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(": ", 1) for line in content[at : end - 4].decode().split(_END)[1:])
        after = end + int(fields["Content-Length"])
        digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["WARC-Payload-Length"])
        if fields["WARC-Type"] == "response":
            payload = memoryview(content)[content.index(b"\r\n\r\n", end) + 4 : after]
            if (sha1(payload).hexdigest(), len(payload)) != (digest, size):
                raise ValueError(f"damaged record at byte {at} of {archive}")
        page, refers_to = (fields.get(f, "")[len("<urn:page:") : -1] or None for f in ("WARC-Record-ID", "WARC-Refers-To"))
        url = fields.get("WARC-Target-URI")
        yield url_key(url), fields["WARC-Date"], page, url, fields["WARC-Type"], digest, size, refers_to, archive, at
        at = after + 4


def _order(capture: tuple) -> tuple:
    return capture[0], capture[1], capture[2] is not None, capture[2] or ""


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture in a folder's archives, each archive's sorted by URL key, time and page; contents are verified."""
    schema = pa.schema([(c, pa.int64() if c in ("payload_bytes", "offset") else pa.string()) for c in _COLUMNS])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                run = sorted(_captures(path, content.as_py()), key=_order)
                yield pa.RecordBatch.from_pylist([dict(zip(_COLUMNS, c)) for c in run], schema)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(read, _CAPTURE)


def merge_runs(keys: list) -> Iterator[int]:
    """Positions of ``keys`` in ascending order, given that ``keys`` is made up of ascending runs.

    A loser tree holds the run that lost at each of its nodes, so that the next key costs one comparison a level.
    """
    starts = [i for i in range(len(keys)) if i == 0 or keys[i] < keys[i - 1]]
    ends, heads, k = [*starts[1:], len(keys)], starts.copy(), len(starts)
    losers = [0] * k

    def wins(a: int, b: int) -> bool:
        return heads[b] == ends[b] or (heads[a] < ends[a] and (keys[heads[a]], a) < (keys[heads[b]], b))

    def play(node: int) -> int:
        if node >= k:
            return node - k
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if wins(a, b) else (b, a)
        return winner

    winner = play(1) if keys else 0
    for _ in keys:
        yield heads[winner]
        heads[winner] += 1
        node = (winner + k) // 2
        while node:
            if wins(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def capture_histories(captures: DataFrame) -> DataFrame:
    """All ``captures`` of ``read_archives`` with ``place``, which grows with URL key, time and page.

    So a URL's captures follow one another in the order of time. ``place`` has gaps. Ranges hold about
    ``RANGE_ROWS`` captures each; one URL with very many captures is cut by time. No captures give no rows.
    """
    runs = staged(captures, "captures")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            table = pa.Table.from_batches(held)
            keys = [_order(c) for c in zip(*(table[c].to_pylist() for c in _COLUMNS[:3]))]
            yield from table.take(pa.array(merge_runs(keys), pa.int64())).to_batches()

    ranges = runs.count() // RANGE_ROWS + 1
    merged = runs.repartitionByRange(ranges, *_COLUMNS[:3]).mapInArrow(merge, _CAPTURE)
    return staged(merged.withColumn("place", F.monotonically_increasing_id()), "histories")
