"""The corpus operators applied to a folder of tables, one function ``(spark, root)`` for each.

Results carry ids, counts and digests instead of texts. Tokenizer files are read from
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from runlens.llm.bpe import decode_ids, encode_texts
from runlens.llm.contamination import find_passages, passage_share
from runlens.llm.languages import identify_languages, learn_profiles
from runlens.llm.licenses import find_notices
from runlens.llm.near_duplicates import group_near_duplicates
from runlens.llm.neighbours import nearest
from runlens.llm.pages import extract_text, train_labeller
from runlens.llm.secrets import scan_history
from runlens.llm.token_files import read_token_files, write_token_files
from runlens.llm.toxicity import held_out, score_toxicity, train_toxicity
from runlens.llm.urls import judge_urls, labelled_urls, train_urls
from runlens.llm.vector_codes import compress_vectors
from runlens.session import materialize, new_work_dir
from runlens.sources.tables import read_table

# Phrases that are searched for as they stand; other notices and near matches only add labels.
PLAIN_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")
PLAIN_SECRETS = ("assign", "access", "hex")
END_ID = 2


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def _texts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents", ["doc_id", "text"])


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document: places of the plain phrases, all labels, and how close the best match is."""
    found = find_notices(_texts(spark, root)).drop("text")
    plain = F.filter("notices", lambda n: (n.edits == 0) & n.phrase.isin(*PLAIN_PHRASES))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n.label))), ",")
    words = F.transform("plain", lambda n: n.first_word)
    closeness = F.transform("notices", lambda n: 1 - n.edits / F.length(n.phrase))
    return found.withColumn("plain", plain).select(
        "doc_id", "n_words", F.size("plain").cast("long").alias("n_base"), F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"), labels("plain").alias("base_labels"), labels("notices").alias("labels"),
        F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Block or allow every page by its url."""
    return judge_urls(read_table(spark, root, "pages", ["page_id", "url"]), train_urls(labelled_urls(spark)))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as compressed token files and read back where each one lies and a checksum of its ids."""
    definition, path = tokenizer_file("word_bpe_49k.json").read_text(), f"{new_work_dir(spark, 'tokens')}/files"
    write_token_files(_texts(spark, root), definition, path, END_ID)
    size = Tokenizer.from_str(definition).get_vocab_size()
    return (read_token_files(spark.read.parquet(path), size, zlib.crc32, StructType([StructField("ids_crc32", LongType())]))
            .withColumnsRenamed({"id": "doc_id", "n_ids": "n_tokens"}))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = passage_share(find_passages(_texts(spark, root), read_table(spark, root, "benchmark")).drop("text"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken").read_bytes()
    both = decode_ids(encode_texts(_texts(spark, root), ranks).drop("text"), ranks)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by a model trained on the labelled ones that are not held out."""
    docs = _texts(spark, root)
    scored = score_toxicity(docs, train_toxicity(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, root, "pages", ["page_id", "url", "html"]), train_labeller()).select("page_id", "url", "text", "n_chars")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of four words."""
    return group_near_duplicates(_texts(spark, root), size=4)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.split_part(s.rule, F.lit(":"), F.lit(1)), s.start, s.end)), ",")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document, found with a ledger of its own."""
    found = scan_history(_texts(spark, root), f"{new_work_dir(spark, 'secrets')}/ledger")
    kind = lambda name: F.filter("spans", lambda s: s.rule.startswith(f"{name}:"))
    plain = F.filter("spans", lambda s: F.split_part(s.rule, F.lit(":"), F.lit(1)).isin(*PLAIN_SECRETS))
    return found.select("doc_id", *[F.size(kind(name)).cast("long").alias(f"n_{name}") for name in PLAIN_SECRETS],
                        F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document by profiles of the documents that are not held out, every third by the CRC-32 of its id."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = identify_languages(docs.select("doc_id", "text"), learn_profiles(docs.where(~held)))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every vector, the error of all vectors with its label, and a digest of the codebooks."""
    coded, books = compress_vectors(read_table(spark, root, "embeddings"))
    coded = materialize(coded, "codes")
    sums = coded.groupBy(F.col("label").alias("s_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    return coded.join(sums, F.col("label").eqNullSafe(F.col("s_label"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
