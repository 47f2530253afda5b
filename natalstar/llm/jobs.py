"""Jobs over a folder of tables, one per corpus operator, with production parameters.

Each takes a session and the folder of the Parquet tables and covers whole tables and
whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalstar.llm import (
    benchmark_leaks, interpolation, license_scan, passage_quality, pivot_search, simhash_groups, site_lines, source_mix, token_files, vector_groups, warc_segments)
from natalstar.session import new_output_dir

SOURCE_WEIGHTS = [5, 2, 1]
TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer file of this project in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from the crc32 of its id written as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document adds to a mix with sources at weights 5, 2 and 1 in turn."""
    mixed = source_mix.mix(table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies")


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, then report each document's place and checksum from the files."""
    path = new_output_dir(spark, "token_files")
    token_files.write(table(spark, folder, "documents"), tokenizer_file(), END_ID, path)
    return token_files.digests(token_files.read(spark, path))


def site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Pages without the lines that their sites repeat; closing tags end lines."""
    lines = F.regexp_replace("html", r"(</(?:p|li|div|h\d|nav|title|script|style|td|tr|ul|ol|table|header|footer|article)>|<br ?/?>)", "$1\n")
    return site_lines.drop_site_boilerplate(table(spark, folder, "pages").select("page_id", "url", lines.alias("text")))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents; one fold of seven is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text", (fold(F.col("doc_id"), 7) != 2).alias("learn"))
    return interpolation.score(docs).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """License labels and phrases of all documents."""
    return license_scan.digest(license_scan.scan(table(spark, folder, "documents")))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, then report each page's record from the files."""
    path = new_output_dir(spark, "page_archive")
    warc_segments.write(table(spark, folder, "pages"), path, date="2000-01-01T00:00:00Z")
    return warc_segments.read(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "whole")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return benchmark_leaks.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents; one fold of three is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(fold(F.col("doc_id"), 3) != 1)
    scored = passage_quality.score(docs, passage_quality.fit(docs, labels), ["doc_id"])
    return scored.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash_groups.near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings within their labels."""
    found = vector_groups.near_duplicates(table(spark, folder, "embeddings"), cosine=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the largest products with each fiftieth one, components in 256ths."""
    return pivot_search.largest_products(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)
