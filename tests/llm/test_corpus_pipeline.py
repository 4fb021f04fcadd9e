"""The corpus pipeline on a small folder of tables: each stage's effect, and the order of the result."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_their_promises(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    scratch = corpus_pipeline.ScratchTables(spark, "stages")
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, scratch.keep(stage(spark, docs, sf_small), "stage")
        assert name == "BPE encoding and decoding" or docs.columns == columns
        counts.append(docs.count())
        if name != "mixing sources to target weights":
            assert docs.join(before, "doc_id", "left_anti").count() == 0
    assert counts[0] > counts[1] >= counts[2] >= counts[3] and counts[4] == counts[5] > 0
    # Positions follow the stored mix: the same documents, in the same order.
    order = [r.doc_id for r in docs.orderBy("position").collect()]
    part = F.input_file_name()
    mixed = before.select("doc_id", part.alias("file"), F.col("_metadata.row_index").alias("row"))
    assert order == [r.doc_id for r in mixed.orderBy("file", "row").collect()]
    assert docs.select("position").distinct().count() == counts[5]
    assert docs.where("n_tokens <> size(token_ids)").count() == 0
