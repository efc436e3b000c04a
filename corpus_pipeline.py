"""Documents turned into training sequences, stage by stage.

Each stage gets what its predecessor kept, written as Parquet in between, so that a lost executor
never costs more than the stage that runs. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.llm.language import identified, train
from hoopframe.llm.packing import pack_documents
from hoopframe.llm.repeats import without_repeats
from hoopframe.llm.secrets import redacted, with_secrets
from hoopframe.llm.simhash import near_duplicates
from hoopframe.llm.support import staged
from hoopframe.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that no known language explains; fill in missing languages."""
    found = docs.withColumn("_found", identified(docs, train(docs))).where("_found.accepted")
    return found.withColumn("lang", F.coalesce("lang", "_found.language")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group linked by SimHash.

    Rows are numbered once and stored with their numbers, which would change if another scan split the files anew.
    """
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    first = near_duplicates(rows, key="_row").where("_row = component_id").select("_row")
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages of 200 bytes and more that also occur elsewhere."""
    return _with_text(docs, without_repeats(docs, as_text=True), F.col("kept"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in the place of passwords, keys and other secrets."""
    return _with_text(docs, with_secrets(docs), redacted(F.col("text"), F.col("secrets")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def _with_text(docs: DataFrame, changed: DataFrame, text) -> DataFrame:
    new = changed.withColumn("text", text)
    return new.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
