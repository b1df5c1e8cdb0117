"""The corpus operators applied to whole tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns one row per document,
page or query vector; the operators' own outputs are richer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import archives, byte_pairs, language, long_repeats, mixing, near_duplicates, near_lines, nearest_vectors, positional_index, sharding, token_counts, whitening
from ledgerlens.llm.tables import read_table
from ledgerlens.session import new_run_dir


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document.

    A quarter of the documents, chosen by the checksum of their id, is held
    out of training, so that ``held_out`` rows measure accuracy.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = language.identify(docs.drop("lang"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    docs = read_table(spark, data_dir, "documents")
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.plan_mix(sizes).select("doc_id", "size", "source_size", "target", "taken", "source", "epochs")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle into eight shards."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.assign_shards(rows, 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document recurs in the benchmark, and whether that contaminates it."""
    docs = read_table(spark, data_dir, "documents")
    found = positional_index.contamination(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies of every document, by shingles of four words."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=4)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest_vectors.nearest_vectors(vectors, F.col("id") % 20 == 0, k=20)
    return found.withColumnRenamed("id", "vec_id")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all pages in web archives, each payload once, and list the records read back."""
    pages = read_table(spark, data_dir, "pages").select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").alias("body"))
    path = new_run_dir(spark, "web-archives")
    archives.write_archives(archives.mark_revisits(pages), path, date="2024-01-01T00:00:00Z")
    records = archives.resolve_revisits(archives.read_archives(spark, path, payloads=False))
    return records.select(
        archives.capture_id(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        archives.capture_id(F.col("refers_to")).alias("refers_to"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes that occur more than once."""
    found = long_repeats.remove_repeats(read_table(spark, data_dir, "documents"), length=400)
    kept = F.length("kept").cast("long")
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - kept).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without lines that differ from an earlier line by a word at most."""
    found = near_lines.remove_near_lines(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_lines", F.size("removed").cast("long").alias("n_removed"), F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, by a vocabulary in the folder ``TOKENIZER_DIR``."""
    vocabulary = token_counts.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", token_counts.token_count(spark, F.col("text"), vocabulary).alias("n_tokens"))


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as token ids and back, by the merge ranks in the folder ``TOKENIZER_DIR``.

    Digests stand for the ids (in decimal, joined by a space) and for the decoded bytes.
    """
    vocabulary = byte_pairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = read_table(spark, data_dir, "documents").select("doc_id", byte_pairs.encode(spark, F.col("text"), vocabulary).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode(spark, F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four components of largest variance, each scaled to unit variance."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return whitening.whiten(vectors, components=4).select(
        F.col("id").alias("vec_id"), "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened", "explained", "identity_error"
    )
