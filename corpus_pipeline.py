"""From raw documents to token files: filter, de-duplicate, decontaminate, mix and tokenise.

Every stage takes the session, the documents that the stage before has kept, and the
folder of the tables, and returns a DataFrame. All but the last return documents, in the
columns they came in. Documents are told apart by ``doc_id``: those without one are left
out when near copies are removed, and of rows that share one, one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalstar.llm import benchmark_leaks, jobs, passage_quality, simhash_groups, source_mix, token_files
from natalstar.llm.storage import saved
from natalstar.session import new_output_dir

#: Words of the shortest benchmark item that gives a document away. Shorter ones, such as "Why?", also stand in clean documents.
SHORTEST_LEAK = 8


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = passage_quality.fit(docs, jobs.table(spark, folder, "labels"))
    scored = passage_quality.score(docs, model, docs.columns)
    return scored.where("quality_score >= 0.5").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near copies."""
    groups = simhash_groups.near_duplicates(docs, shingle_words=3, max_bits=2)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item of at least ``SHORTEST_LEAK`` words."""
    long_enough = F.regexp_count("text", F.lit(r"[A-Za-z0-9\x80-\x{10FFFF}]+")) >= SHORTEST_LEAK
    leaks = benchmark_leaks.find_leaks(docs, jobs.table(spark, folder, "benchmark").where(long_enough))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    copies = source_mix.mix(docs, jobs.SOURCE_WEIGHTS).where("copies > 0").select("doc_id", F.col("copies").alias("_copies"))
    repeated = docs.join(copies, "doc_id").select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    return repeated.select(*docs.columns)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the mix, and the place and checksum of each document in them."""
    path = new_output_dir(spark, "training_tokens")
    token_files.write(docs, jobs.tokenizer_file(), jobs.END_ID, path)
    return token_files.digests(token_files.read(spark, path))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each from the stored result of the one before."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
