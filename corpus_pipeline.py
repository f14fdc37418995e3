"""Prepare a text corpus for training a language model, from raw documents to token ids.

Each stage takes what the one before kept, and its result is written before the next one reads it.
All stages but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.llm import bpe, decontamination, near_dedup, personal_data, toxicity
from rankforge.sources.paths import work_dir

TOXIC_SCORE = 0.5
#: Percent of common word runs from which two documents are near duplicates.
SIMILARITY = 80


def _ids_are_unique(docs: DataFrame) -> bool:
    return docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty()


def _row_id(docs: DataFrame) -> Column:
    """What tells the rows apart: their ``doc_id``, or a hash of it and the text if some lack an id or
    share one. Only rows equal in both have the same."""
    return F.col("doc_id") if _ids_are_unique(docs) else F.xxhash64("doc_id", "text")


def _without(docs: DataFrame, row_id: Column, rejected: DataFrame) -> DataFrame:
    """Rows of ``docs`` that are not among the rejected ones, which have the row's id as ``doc_id``."""
    ids = rejected.select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(ids, row_id == ids["_rejected"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the model learned from the ``labels`` table calls toxic.

    Rows are judged one by one, also those that share an id or have none. Empty texts stay.
    """
    model, row_id = toxicity.train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")), _row_id(docs)
    scores = toxicity.score_toxicity(docs.withColumn("doc_id", row_id), model)
    return _without(docs, row_id, scores.where(F.col("score") >= TOXIC_SCORE))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id, if all have one.

    Of rows equal in id and text one stays. Texts without words are nobody's duplicates.
    """
    row_id = _row_id(docs)
    groups = near_dedup.near_duplicates(docs.withColumn("doc_id", row_id), SIMILARITY)
    kept = _without(docs, row_id, groups.where(~F.col("kept")))
    return kept if _ids_are_unique(kept) else kept.dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table, edited or not; rows are judged one by one."""
    row_id = _row_id(docs)
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, row_id, decontamination.contaminated_passages(docs.withColumn("doc_id", row_id), items))


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts; every document stays."""
    return personal_data.sanitise(docs)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    vocabulary = bpe.read_vocabulary(f"{os.environ['TOKENIZER_DIR']}/{bpe.TOKENIZER_FILE}")
    return bpe.decode_documents(bpe.encode_documents(docs, vocabulary), vocabulary)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", remove_personal_data),
    ("encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; stage results go to the shared folder."""
    folder, docs = work_dir(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
