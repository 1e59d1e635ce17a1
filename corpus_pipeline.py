"""The corpus pipeline: raw documents to token ids.

``run`` applies the stages to the ``documents`` table in order. Every stage
takes (spark, docs, tables_dir) and works on all that the one before it kept;
its result is written as Parquet to the shared output folder and read again,
so a lost executor costs one stage's tasks at most. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe, line_dedup, mixing, near_dedup, toxicity
from tidewater.llm.text import read_table
from tidewater.session import run_path

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold."""
    labels = read_table(spark, tables_dir, "labels").where(toxicity.may_teach())
    return toxicity.with_toxicity(docs, labels).where(F.col("toxicity") < TOXIC_FROM).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    kept = near_dedup.near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    mixed = mixing.with_copies(docs.select("*", F.struct(*docs.columns).alias("_doc"))).where("copies > 0")
    return mixed.select("_doc", F.explode(F.sequence(F.lit(1), "copies"))).select("_doc.*")


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each text, as little-endian unsigned 32-bit integers."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.with_tokens(docs, ranks).select("doc_id", "source", "n_tokens", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents and returns the last one's result."""
    docs, folder = read_table(spark, tables_dir, "documents"), run_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
