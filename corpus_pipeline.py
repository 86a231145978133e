"""Cleans a corpus for training and cuts it into pieces.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written and read
again as the next one's documents.  All but the last keep the columns of ``documents``,
whatever their names.  Null and empty texts are kept, the first of them at least; repeated rows
are near duplicates of each other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, segmentation, simhash, toxicity
from tidemark.session import materialize, new_workspace


def _apart(docs: DataFrame) -> DataFrame:
    """Id and text, with the other columns put away so that no stage can replace them."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("_document"))


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*(F.col("text") if c == "text" else F.col("_document")[c].alias(c) for c in docs.columns))


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that are more likely toxic than not."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    return _restored(toxicity.score_toxicity(_apart(docs), labels, F.lit(True)).where("toxicity < 0.5"), docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    # ids may repeat or be null; numbers are written, as another scan may number rows otherwise
    numbered = materialize(_apart(docs).withColumn("_row", F.monotonically_increasing_id()), f"{new_workspace(spark, 'numbered')}/documents")
    groups = simhash.near_duplicates(numbered, id_column="_row", shingle_words=3, max_distance=2)
    kept = groups.select(F.col("component_id").alias("_row")).distinct()
    return _restored(numbered.join(kept, "_row", "left_semi"), docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that hold an item of the benchmark."""
    marked = decontamination.mark_leaks(_apart(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _restored(marked.where(F.size("leaks") == 0), docs)


def in_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Two sampled segmentations of each document."""
    return segmentation.sample_segmentations(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_duplicates", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark),
    ("sampled_segmentation", in_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``."""
    work = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"{work}/{name}")
    return docs
