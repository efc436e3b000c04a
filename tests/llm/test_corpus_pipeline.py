"""The pipeline's stages on invented rows."""

import corpus_pipeline
from hoopframe.llm.support import staged


def test_stages_keep_columns_and_clean_documents(spark, texts):
    docs = texts.selectExpr("doc_id", "text", "lang", "hash as source", "cast(length(text) as long) as n_chars")
    docs = staged(docs, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, ""), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = {r.doc_id for r in docs.collect()}
    assert set(range(2, 30)) <= kept and not kept & {30, 31, 32, 33, 34}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in packed.collect()} == kept


def test_near_duplicates_stay_matched_when_files_are_split_anew(spark, monkeypatch):
    # Made up for the test: copies of a few texts, in files that one later scan reads as a single split.
    rows = [(i, " ".join(f"word{i % 12 * 31 + k * k}" for k in range(40))) for i in range(24)]
    docs = staged(spark.createDataFrame(rows, "doc_id long, text string").repartition(6), "documents")
    find, changed = corpus_pipeline.near_duplicates, {"minPartitionNum": "1", "openCostInBytes": "1"}

    def find_and_change(*args, **kwargs):
        found = staged(find(*args, **kwargs), "found")
        for name, value in changed.items():
            spark.conf.set(f"spark.sql.files.{name}", value)
        return found

    monkeypatch.setattr(corpus_pipeline, "near_duplicates", find_and_change)
    try:
        kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    finally:
        for name in changed:
            spark.conf.unset(f"spark.sql.files.{name}")
    assert sorted(r.doc_id % 12 for r in kept) == list(range(12))
