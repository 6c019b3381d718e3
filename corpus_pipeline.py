"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir): the documents its predecessor kept, and
the folder of stored tables for what else it needs (labels, benchmark items).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import decontamination, near_copies, packing, quality_model, toxicity
from civicflow.llm.vocabularies import read_definition
from civicflow.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below the toxicity threshold; those without text stay."""
    chain = toxicity.trained_chain(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(toxicity.toxic_spans(F.col("text"), chain)["score"] < toxicity.REJECT_SCORE)


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps; those without text go."""
    return docs.filter(quality_model.quality_score(F.col("text"), quality_model.train_scorer(docs)) >= quality_model.KEEP_SCORE)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id."""
    return near_copies.keep_one_per_group(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every remaining document in the training sequences."""
    return packing.pack_documents(docs, read_definition(packing.VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_junk),
    ("near copies", drop_copies),
    ("benchmark", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents.

    The result of each is written under the session's checkpoint folder and
    read again, so a lost executor costs one stage at most.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{scratch_path(spark, 'corpus')}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
