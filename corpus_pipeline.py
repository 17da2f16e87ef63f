"""Prepare the ``documents`` table for training, in stages that each read what the last one kept.

``python corpus_pipeline.py ROOT`` runs all stages on the tables under ROOT.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.bpe import encode_texts
from runlens.llm.contamination import find_passages, passage_share
from runlens.llm.near_duplicates import group_near_duplicates
from runlens.llm.queries import tokenizer_file
from runlens.llm.secrets import redact, scan_history
from runlens.llm.toxicity import score_toxicity, train_toxicity
from runlens.session import build_session, materialize, new_work_dir
from runlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that a model trained on the table ``labels`` does not find toxic."""
    model = train_toxicity(docs, read_table(spark, root, "labels"))
    # The score has a name that no column of the table has.
    scored = score_toxicity(docs.select(F.struct("*").alias("row"), F.col("text")), model)
    return scored.where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group that shares most runs of five words.

    Of rows repeated in id and text, one stays. Rows without an id all stay.
    """
    # An id may stand on different texts, so a row goes by its id and text.
    key = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    found = group_near_duplicates(docs.select(key.alias("key"), "text"), "key").select("doc_id.*", F.col("component_id.doc_id").alias("lowest"))
    grouped = materialize(found.select("doc_id", "text_hash", F.expr("doc_id <=> lowest").alias("kept")), "groups")
    extra = grouped.where("not kept").select(F.col("doc_id").alias("extra_id"), "text_hash").distinct()
    kept = docs.join(extra, (docs["doc_id"] == extra["extra_id"]) & (F.xxhash64(docs["text"]) == extra["text_hash"]), "left_anti")
    repeated = grouped.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents of which less than a twentieth stands in the table ``benchmark``."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text"))
    return passage_share(find_passages(rows, read_table(spark, root, "benchmark"))).where("not contaminated").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put a mark in place of every secret, and count the characters anew."""
    found = scan_history(docs, f"{new_work_dir(spark, 'secrets')}/ledger")
    return redact(docs, found).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers) of every document."""
    encoded = encode_texts(docs.select("doc_id", "text"), tokenizer_file("byte_bpe_multi_50k.tiktoken").read_bytes())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name)
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).groupBy().agg(F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()
