"""Prepares a document corpus for training: five stages, each a function of (spark, docs, data folder).

A stage's result is written as Parquet and read again for the next one, so a lost
executor costs at most one stage.  The first four return the columns they got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.llm import decontamination, languages, near_duplicates, personal_data, piece_transducer
from dwellgrid.llm.tables import documents, saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop blank texts and texts that are most probably in no language; without labels only blank ones."""
    model = languages.train(docs)
    if not model.languages:
        return docs.where(r"text rlike '\\S'")
    found = languages.identify_languages(docs, model, F.col("text"), F.col("lang"), F.col("source"))
    return found.where("language is not null").select(docs.columns)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of its own for each row, ``_row``, as ids can be null or repeated; saved, so that keys stay."""
    return saved(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest id."""
    rows = with_row_keys(docs)
    found = near_duplicates.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    # Both sides grow with the corpus, so neither is broadcast.
    groups = found.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id").hint("merge"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row").alias("first"))
    kept = saved(groups.groupBy("component_id").agg(first.alias("first")).select("first._row"), "kept-rows")
    return rows.join(kept.hint("merge"), "_row", "left_semi").select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the rows that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    rows = with_row_keys(docs)
    found = decontamination.contaminated(rows.select(F.col("_row").alias("doc_id"), "text"), benchmark)
    dropped = saved(found.select(F.col("doc_id").alias("_row")).distinct(), "dropped-leaks")
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the piece ids of each text, checked by decoding them again."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return piece_transducer.encode_documents(docs, f.read())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_documents),
    ("personal data", mask_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
