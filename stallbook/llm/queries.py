"""Queries that run each operator over a full corpus with the training settings.

Each query takes a SparkSession and a directory containing the `documents`, `labels`, `benchmark`
and `embeddings` tables. Text and token id outputs are reported as checksums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook import storage
from stallbook.llm.decontamination import find_contamination
from stallbook.llm.embedding_dedup import cluster_embeddings
from stallbook.llm.inputs import read_input, load_training_encoder
from stallbook.llm.license_rules import BASE_RULES, RULES
from stallbook.llm.licenses import scan_licenses
from stallbook.llm.lm_scoring import score_documents, train_language_model
from stallbook.llm.packing import split_documents, pack_pieces
from stallbook.llm.sharding import assign_shards, write_shards
from stallbook.llm.simhash import cluster_by_simhash
from stallbook.llm.substring_dedup import find_repeats
from stallbook.llm.texts import WHITESPACE_PATTERN, id_fold
from stallbook.llm.token_files import read_token_files, write_token_files
from stallbook.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from stallbook.scratch import new_location

SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
TOXICITY_THRESHOLD = 0.3
WINDOW_WORDS = 35
SEQUENCE_TOKENS = 4096
COSINE_THRESHOLD = 0.95
SHARDS = range(64)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate cluster."""
    docs_df = read_input(spark, data_dir, "documents")
    clusters_df = cluster_by_simhash(docs_df, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return clusters_df.withColumn(
        "fingerprint", F.format_string("%016x", "fingerprint")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and base rule match positions, even if suppressed."""
    base_rule_indices = list(map(RULES.index, BASE_RULES))
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"].isin(base_rule_indices)
    )
    return scan_licenses(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("bigint").alias("n_base"),
        F.array_min(base_detections["start"]).alias("first_word"),
        F.array_max(base_detections["start"]).alias("last_word"),
        _format_labels(base_detections["label"]).alias("base_labels"),
        _format_labels(F.concat(base_detections["label"], "labels")).alias("labels"),
        "score",
    )


def build_toxicity_model(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train the toxicity classifier, holding out a quarter of the labels for evaluation."""
    labels_df = read_input(spark, data_dir, "labels")
    return train_toxicity(docs_df, labels_df.filter(~_is_toxicity_holdout()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is rejected as toxic."""
    docs_df = read_input(spark, data_dir, "documents")
    scored_df = score_toxicity(
        docs_df, build_toxicity_model(spark, docs_df, data_dir), TOXICITY_THRESHOLD
    )
    is_holdout = _is_toxicity_holdout().alias("held_out")
    return scored_df.select("doc_id", is_holdout, "score", "predicted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 80% of the corpus."""
    docs_df = read_input(spark, data_dir, "documents")
    is_holdout = id_fold(5) == 1
    model = train_language_model(docs_df.filter(~is_holdout))
    return score_documents(docs_df, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining text."""
    repeats_df = find_repeats(read_input(spark, data_dir, "documents"), WINDOW_WORDS)
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), WHITESPACE_PATTERN, " ")
    )
    return repeats_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    docs_df = read_input(spark, data_dir, "documents")
    pieces_df = split_documents(docs_df, load_training_encoder(), SEQUENCE_TOKENS)
    checksum = F.crc32("ids").alias("ids_crc32")
    checksums_df = pieces_df.select("doc_id", "start", "length", checksum, "doc_tokens")
    return pack_pieces(checksums_df, SEQUENCE_TOKENS)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as binary token files, then read them back and checksum each document."""
    location = new_location(spark, "tokens")
    write_token_files(
        read_input(spark, data_dir, "documents"), load_training_encoder(), location
    )
    stored_df = read_token_files(spark, location)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched items and minimum edit distance."""
    docs_df, benchmark_df = (
        read_input(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs_df, benchmark_df).select(
        "doc_id",
        "contaminated",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.array_join("item_ids", ",").alias("items"),
        F.size("leaks").cast("bigint").alias("n_matches"),
        F.array_min("leaks.edits").alias("fewest_edits"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links, near-duplicate cluster and cluster representative flag."""
    return cluster_embeddings(
        read_input(spark, data_dir, "embeddings"), COSINE_THRESHOLD
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to their shards, then read them back and checksum each document."""
    sharded_df = assign_shards(read_input(spark, data_dir, "documents"), SHARDS)
    location = new_location(spark, "shards")
    write_shards(sharded_df, location)
    stored_df = spark.read.schema(sharded_df.schema).parquet(
        storage.escape_glob(location)
    )
    return stored_df.select("doc_id", "shard", F.crc32("text").alias("text_crc32"))


def _is_toxicity_holdout() -> Column:
    return id_fold(4) == 2


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
