"""Pages that land before their game is requested."""

from pyspark.sql import functions as F

from hoopframe.plans import jobs as J
from hoopframe.sources.tables import read_table
from hoopframe.streaming.page_ingest import stream_page_ingest

from .conftest import data_dir


def test_early_pages_are_used_once_requested(spark, tmp_path):
    base = data_dir("sf0.001")
    landing, store, box_store, checkpoint = (str(tmp_path / n) for n in ("landing", "store", "box", "checkpoint"))
    read_table(spark, base, "game_pages").coalesce(1).write.parquet(landing)
    manifest = J.manifest(spark, base)
    first_rounds = manifest.where(F.col("round") <= manifest.agg(F.min("round")).first()[0])

    def ingest(wanted):
        rows, rejects = stream_page_ingest(spark, landing, wanted, J.clean_roster(spark, base),
                                           read_table(spark, base, "code_aliases"), store, checkpoint, box_store=box_store)
        return sorted(rows.collect()), sorted(rejects.collect())

    before, _ = ingest(first_rounds)
    expected = sorted(J.box_scores_from_pages_job(spark, base).collect())
    rejects = sorted(J.page_rejects_job(spark, base).collect())
    assert 0 < len(before) < len(expected)
    # No page lands any more, but their games are requested now; a further run changes nothing.
    assert ingest(manifest) == (expected, rejects)
    assert ingest(manifest) == (expected, rejects)
    stored = spark.read.parquet(box_store).select(*J.box_scores_from_pages_job(spark, base).columns)
    assert sorted(stored.collect()) == expected
