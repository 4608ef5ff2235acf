"""The corpus operators applied to the tables of a folder, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotspot_analytics.llm import (fingerprints, language_model, licenses, mixing, packing, pii, quality, record_files,
                                   simhash, toxicity, whitening)
from hotspot_analytics.llm.common import read_table
from hotspot_analytics.session import fresh_path


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Chunk fingerprints of all documents and of their edited texts, with their likeness."""
    return fingerprints.fingerprint_edits(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near duplicates it is in."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it."""
    return quality.apply_rules(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 1024 tokens, one row for each piece."""
    return packing.pack(read_table(spark, folder, "documents"), packing.read_ranks())


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return pii.find_personal_data(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside the held-out fifth."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document reads like those labelled good than like the whole corpus."""
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return language_model.score_documents(read_table(spark, folder, "documents"), good)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which all documents are used, and reused, for a mix with tempered source weights."""
    return mixing.mix(read_table(spark, folder, "documents")).select("doc_id", "source", "pass", "block", "place")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of all documents written to record files, and a checksum of what is read back from them."""
    index = record_files.write_records(read_table(spark, folder, "documents"), packing.read_ranks(), fresh_path(spark, "records"))
    return record_files.read_records(record_files.token_positions(index)).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings whitened by the covariance of the distinct ones, four components each."""
    return whitening.whiten(read_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
