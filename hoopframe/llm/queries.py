"""Jobs over the tables ``documents``, ``pages`` and ``embeddings`` with digest columns for comparison.

Each job takes a session and the folder that holds the tables. Vocabulary files are read
from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.llm.byte_bpe import round_trip_digests
from hoopframe.llm.collocations import collocations
from hoopframe.llm.fingerprints import compare_edits
from hoopframe.llm.language import identified, train
from hoopframe.llm.neighbours import nearest
from hoopframe.llm.packing import pack_documents
from hoopframe.llm.repeats import without_repeats
from hoopframe.llm.resampling import resampled
from hoopframe.llm.secrets import with_secrets
from hoopframe.llm.simhash import near_duplicates
from hoopframe.llm.token_counts import count_tokens
from hoopframe.llm.url_filter import Rule, judged
from hoopframe.llm.web_archives import capture_histories, read_archives, write_archives
from hoopframe.session import scratch_path
from hoopframe.sources.tables import read_table

#: Longest context, in tokens, that a document should fit.
TOKEN_LIMIT = 4096
URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds ``TOKEN_LIMIT``."""
    counts = count_tokens(read_table(spark, base, "documents"), _vocabulary("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_encodings(spark: SparkSession, base: str) -> DataFrame:
    """Every document encoded with a multilingual vocabulary and decoded again, as digests."""
    return round_trip_digests(read_table(spark, base, "documents"), _vocabulary("byte_bpe_multi_50k.tiktoken"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens; a checksum stands for each piece's ids."""
    pieces = pack_documents(read_table(spark, base, "documents"), _vocabulary("byte_bpe_50k.json"), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document it is linked with."""
    found = near_duplicates(read_table(spark, base, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: counts by known form, and the places of all."""
    found = with_secrets(read_table(spark, base, "documents").select("doc_id", "text")).drop("text")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(joined(known), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited version and to the next document."""
    return compare_edits(read_table(spark, base, "documents"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from the two thirds of documents that aren't held out."""
    documents = read_table(spark, base, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), identified(documents, model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.coalesce("found.language", F.lit("und")).alias("lang_pred"), F.col("found.score").alias("score")
    )


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Every page's URL allowed or blocked by ``URL_RULES``, or by models of the URLs that they decide."""
    pages = read_table(spark, base, "pages").select("page_id", "url")
    return judged(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest(read_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0)


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document when passages of 200 bytes and more that occur elsewhere are removed."""
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return without_repeats(documents).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The phrases of each language whose words keep company most, best first."""
    return collocations(read_table(spark, base, "documents"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page as it comes back from the web archives it was written to."""
    folder = scratch_path(spark, "archives")
    write_archives(read_table(spark, base, "pages"), folder)
    captures = capture_histories(read_archives(spark, folder))
    return captures.select(
        F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "url_key", "captured_at", "place",
    )


def documents_like_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the table ``benchmark``."""
    return resampled(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
