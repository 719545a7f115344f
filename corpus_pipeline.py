"""Prepares the documents of a folder for language-model training.

``STAGES`` run in order. Each takes (spark, docs, folder) and returns a
DataFrame, which is written as Parquet and read again as the next one's docs:
toxic documents go, boilerplate lines are cut, one document of each group of
near-duplicates stays, documents with benchmark passages go, and the rest is
packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import decontamination, jaccard, lines, packing, toxicity
from marketlake.llm.storage import stored


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the severity model rejects go; it is fitted on the folder's labels."""
    return toxicity.remove_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines of recurring templates are cut from the texts; every document stays."""
    cleaned = lines.drop_recurring_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else cleaned


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id stays of each group that shares 0.8 of its five-word shingles."""
    return jaccard.keep_first(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which a twentieth or more comes from the benchmark go."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of every document in sequences of at most 4096 tokens, similar documents side by side."""
    return packing.pack_documents(docs, packing.tokenizer_definition())


STAGES = [
    ("toxicity", remove_toxic),
    ("line deduplication", remove_boilerplate),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Every stage over the folder's documents, each stored before the next begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
