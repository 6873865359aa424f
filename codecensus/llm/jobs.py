"""Corpus jobs: each applies one operator to a whole table under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codecensus.llm import (
    copies, decontamination, mixing, packing, personal_data, secret_scan, simhash, token_counts, token_files, toxicity, vector_codes, vectors,
)
from codecensus.llm.encoding import token_file
from codecensus.session import work_dir

#: Rows that Spark hands to a Python worker at once; texts may be long.
BATCH_ROWS = 1000


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table under ``root``, read in small batches where Python works on it."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark.read.parquet(f"{root}/{table}.parquet")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of one label linked at cosine 0.98 or more."""
    return vectors.near_vectors(read(spark, root, "embeddings"), threshold=0.98)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose texts differ in white space at most."""
    return copies.exact_copies(read(spark, root, "documents")).drop("document", "keep_document")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents under the lower-case word vocabulary."""
    return token_counts.token_counts(read(spark, root, "documents"), token_file("word_bpe_49k.json"), limit=2048)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document enters a mix of sources weighing 1, 2 and 3 in turn."""
    return mixing.mix_sources(read(spark, root, "documents"), weights=(1, 2, 3), most=3.0).drop("copies", "document")


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose SimHash fingerprints over three words differ in two bits at most."""
    return simhash.near_duplicates(read(spark, root, "documents"), shingle=3, bits=2).drop("document", "keep_document")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of documents in training sequences of 2048 tokens."""
    docs = read(spark, root, "documents")
    return packing.pack_documents(docs, token_file("byte_bpe_50k.json"), length=2048, end=1, with_ids=False)


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in all documents."""
    return secret_scan.secret_spans(read(spark, root, "documents"))


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to files and read them back."""
    path = work_dir(spark, "token_files")
    token_files.write_token_files(read(spark, root, "documents"), path, token_file("byte_bpe_50k.json"), end=2)
    return token_files.read_token_files(spark, path, with_ids=False)


def personal_details(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data.personal_spans(read(spark, root, "documents"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of all documents, learnt from the labelled ones."""
    return toxicity.toxicity_scores(read(spark, root, "documents"), read(spark, root, "labels"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share ten or more consecutive words with a benchmark item."""
    found = decontamination.benchmark_passages(read(spark, root, "documents"), read(spark, root, "benchmark"), window=10)
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")


def coded_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings as eight codes of 16 entries each, with the error of every code."""
    return vector_codes.encode_vectors(read(spark, root, "embeddings"), parts=8, entries=16, rounds=6)
