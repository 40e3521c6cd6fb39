"""Turn a folder of raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, and is written out before the
next begins, so a lost executor or a stopped run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.contamination import drop_contaminated
from ledgerline.llm.packing import pack, tokenized_pieces
from ledgerline.llm.pii import replace_personal_data
from ledgerline.llm.simhash import drop_near_duplicates
from ledgerline.llm.store import saved
from ledgerline.llm.toxicity import drop_toxic

#: Decides the replacements of personal data; give a production run a secret of its own.
SURROGATE_KEY = "corpus"


def without_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that their nearest labelled examples do not mark as toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with made-up values in place of personal data, and their new lengths."""
    return replace_personal_data(docs, SURROGATE_KEY).withColumn("n_chars", F.char_length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document with their places in training sequences."""
    return pack(tokenized_pieces(docs))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_copies),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
