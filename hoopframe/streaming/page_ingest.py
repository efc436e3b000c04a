"""Turn game pages into box scores as they land, with a quarantine of bad pages.

Pages arrive as Parquet files ``(fetch_id, url, html, fetched_at)`` in a
landing folder, oldest first. Each micro-batch is parsed against the game
manifest; its outcomes (two box-score rows for a valid page, one reason row
otherwise) are merged into an outcome store keyed by url, where the latest
fetch of a url replaces the rows of earlier ones. Replaying a batch changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopframe.operators.extract import page_outcomes, parsed_pages
from hoopframe.plans import storage as STORE
from hoopframe.schema import BOX_COLUMNS, box_score_schema
from hoopframe.session import scratch_path
from hoopframe.sources.pages import latest_fetches

PAGE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])


def early_pages_path(store_path: str) -> str:
    """Where pages wait that landed before their game was requested."""
    return store_path.rstrip("/") + "-early"


def parse_batch(spark: SparkSession, store_path: str, batch: DataFrame, manifest: DataFrame) -> DataFrame:
    """The batch's pages, parsed; those that no game asks for are also kept for later, without their HTML."""
    parsed = parsed_pages(batch).drop("texts", "rows").join(batch.select("fetch_id", "fetched_at"), "fetch_id")
    # Written once, so that the uses below don't parse the pages again.
    path = scratch_path(spark, "parsed_pages")
    parsed.write.parquet(path)
    pages = spark.read.schema(parsed.schema).parquet(path)
    # A replayed batch adds copies, which later count once.
    pages.join(manifest.select("url"), "url", "left_anti").write.mode("append").parquet(early_pages_path(store_path))
    return pages


def requested_early_pages(spark: SparkSession, store_path: str, manifest: DataFrame) -> DataFrame | None:
    """Pages that landed early and that a game asks for now, unless the store has a page of their url."""
    if not STORE.path_exists(spark, early_pages_path(store_path)):
        return None
    early = spark.read.parquet(early_pages_path(store_path)).join(manifest.select("url"), "url", "left_semi")
    if STORE.path_exists(spark, store_path):
        early = early.join(spark.read.parquet(store_path).select("url"), "url", "left_anti")
    return early.dropDuplicates(["fetch_id"])


def merge_outcomes(spark: SparkSession, store_path: str, pages: DataFrame, manifest: DataFrame,
                   roster: DataFrame, aliases: DataFrame, box_store: str | None = None) -> None:
    """Merge parsed pages into the outcome store (latest fetch per url wins) and their rows into ``box_store``."""
    # Only keys join the manifest.
    scanned = manifest.join(latest_fetches(pages), "url").withColumn("found", F.lit(True))
    parsed = page_outcomes(scanned, roster, aliases, pages=pages).join(pages.select("fetch_id", "fetched_at"), "fetch_id")
    outcomes = scratch_path(spark, "page_outcomes")
    parsed.write.parquet(outcomes)
    new = spark.read.schema(parsed.schema).parquet(outcomes)
    if new.isEmpty():
        return
    if box_store is not None:
        STORE.upsert_box_scores(spark, box_store, new.where(F.col("reason").isNull()).withColumnRenamed("fetched_at", "loaded_at"))
    STORE.finish_replacement(spark, store_path)
    if STORE.path_exists(spark, store_path):
        # Whole touched partitions are rewritten, so all their stored rows take part.
        parts = STORE.touched_partitions(new)
        stored = spark.read.parquet(store_path).select(*new.columns)
        new = new.unionByName(STORE.in_partitions(stored, parts))
    latest = new.groupBy("url").agg(
        F.max(F.struct("fetched_at", "fetch_id")).getField("fetch_id").alias("fetch_id")
    )
    merged = new.join(latest, ["url", "fetch_id"], "left_semi").dropDuplicates(["url", "fetch_id", "location"])
    STORE.replace_partitions(merged, store_path)


def stream_page_ingest(
    spark: SparkSession, landing: str, manifest: DataFrame, roster: DataFrame, aliases: DataFrame,
    store_path: str, checkpoint: str, files_per_batch: int = 1, box_store: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Process every landed page file (``availableNow``); return (box scores, rejects).

    Rejects list manifest games whose latest page is invalid, with its
    reason, and those with no page yet (``missing``). Pages of an earlier run whose
    games the manifest has only now come first. With ``box_store``, valid rows are also
    upserted into that box-score store, as delivered when the page was fetched.
    """
    early = requested_early_pages(spark, store_path, manifest)
    if early is not None:
        merge_outcomes(spark, store_path, early, manifest, roster, aliases, box_store)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        pages = parse_batch(spark, store_path, batch, manifest)
        merge_outcomes(spark, store_path, pages, manifest, roster, aliases, box_store)

    query = (
        spark.readStream.schema(PAGE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if STORE.path_exists(spark, store_path):
        store = spark.read.parquet(store_path)
    else:  # no requested page has landed yet: all are missing
        columns = T.StructType([*box_score_schema(), *PAGE_SCHEMA, T.StructField("game_code", T.LongType()),
                                T.StructField("reason", T.StringType())])
        store = spark.createDataFrame([], columns)
    rows = store.where(F.col("reason").isNull()).select(*BOX_COLUMNS)
    missing = manifest.join(store.select("url"), "url", "left_anti").select(
        "league", "season", "game_code", "url", F.lit("missing").alias("reason")
    )
    rejects = store.where(F.col("reason").isNotNull()).select("league", "season", "game_code", "url", "reason")
    return rows, rejects.unionByName(missing)
