"""From raw documents to a tokenised training mix, stage by stage.

Each stage reads what the one before it kept, and writes its own result to the
cluster's shared folder before the next begins. ``run`` applies all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import bpe, line_dedup, mixing, quality, simhash
from paddock.llm.batches import held_out
from paddock.llm.queries import tokenizer_path
from paddock.scratch import ScratchTables

GOOD_ENOUGH = 0.3


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones, rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out("doc_id"))
    scored = quality.score(docs, quality.fit(docs, labels), column="_quality")
    return scored.where(F.col("_quality") >= GOOD_ENOUGH).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that nearly repeat an earlier one; a document that loses all its lines goes."""
    cleaned = line_dedup.without_repeated_lines(docs)
    left = cleaned.where((F.col("lines_removed") == 0) | (F.length("text") > 0))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of SimHash near-duplicates."""
    return simhash.near_duplicates(docs, shingle=3, radius=3).where("kept").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, repeated or left out as their source's weight asks."""
    return mixing.in_training_order(mixing.mix(docs)).select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, the text they decode to, and its ``position`` in training.

    The stored mix is sorted from file to file and within each, so the number of
    a row's file and its place there give the order.
    """
    part = F.regexp_extract("_metadata.file_name", "part-([0-9]+)", 1).cast("long")
    position = (F.shiftleft(part, 40) + F.col("_metadata.row_index")).alias("position")
    tokens = bpe.encode_and_decode(docs.select("doc_id", "source", "text", position), tokenizer_path())
    return tokens.drop("text").withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    scratch = ScratchTables(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.replace(stage(spark, docs, sf_dir), "documents")
    return docs
