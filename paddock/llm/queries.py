"""Ready-made jobs that apply each operator to whole tables of a corpus folder.

Each takes the session and the folder that holds the tables as Parquet, runs
the operator with production settings, and returns its result in compact form.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (bpe, credentials, embedding_dedup, fill_in_middle, language, lexical_search,
                         line_dedup, mixing, neighbours, quality, simhash, warc)
from paddock.llm.batches import held_out
from paddock.session import new_scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that the environment names for tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, tokenizer_path()).drop("text")
    decoded = bpe.decode(encoded, tokenizer_path())
    ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality probability of every document, learnt without the held-out fifth."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(~held_out("doc_id"))
    scored = quality.score(docs, quality.fit(docs, labels))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt without the held-out fifth."""
    docs = _table(spark, folder, "documents")
    model = language.fit(docs.where(~held_out("doc_id")))
    predicted = language.predict(docs.select("doc_id", "text"), model)
    return predicted.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    grouped = simhash.near_duplicates(docs)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                          "component_id")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest others of every fiftieth embedding."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and group of every embedding."""
    return embedding_dedup.near_duplicates(_table(spark, folder, "embeddings"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    archives = new_scratch_path(spark, "warc")
    written = warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_archives(written, archives).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 takes of every document, in training order."""
    mixed = mixing.mix(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "positions")
    return mixing.by_first_position(mixed)


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier one."""
    return line_dedup.without_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def found_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts and a digest of the plain kinds, and all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = credentials.find(docs, column="spans").drop("text")
    plain = F.filter("spans", lambda s: s["kind"].isin(credentials.STRONG))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, credentials.STRONG),
                        F.sha2(credentials.listed(plain), 256).alias("base_sha256"),
                        credentials.listed(F.col("spans")).alias("spans"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as fill-in-the-middle text, and digests of it and of the text restored from it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    moved = fill_in_middle.rearrange(docs).drop("text")
    return moved.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_in_middle.restored(), 256).alias("restored_sha256"))
