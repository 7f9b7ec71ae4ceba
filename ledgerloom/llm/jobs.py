"""Predefined jobs that run the corpus operators on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    language,
    licenses,
    mixing,
    neighbours,
    packing,
    quality,
    quotations,
    simhash,
    substrings,
    toxicity,
)
from ledgerloom.skew import SkewAwareGroups


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest document ID in its near-duplicate cluster."""
    clusters_df = simhash.cluster_near_duplicates(_load_documents(spark, sf_dir))
    return clusters_df.withColumn(
        "fingerprint", F.format_string("%016x", "fingerprint")
    )


def chat_threads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the messages of every conversation in reply order, with quoted text removed."""
    return quotations.reconstruct_threads(_table(spark, sf_dir, "conversations"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the labels of the `held_out` fold (one third) from training."""
    is_held_out = _assign_fold(3) == 1
    train_labels_df = _table(spark, sf_dir, "labels").filter(~is_held_out)
    model = toxicity.train_toxicity_model(
        _table(spark, sf_dir, "documents"), train_labels_df
    )
    scored_df = toxicity.score_toxicity(_load_documents(spark, sf_dir), model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "sentence"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each vector whose ID is divisible by 20."""
    vectors_df = _table(spark, sf_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors_df.filter(F.col("vec_id") % 20 == 0), vectors_df, k=20
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages and report each document's removed word count and a hash of its remaining text."""
    deduped_df = substrings.remove_repeated_passages(
        _table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(F.regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the number of words sampled from each document in a source mix weighted by `assign_cyclic_weights`."""
    mix_df = mixing.plan_mix(
        _load_documents(spark, sf_dir),
        assign_cyclic_weights(_table(spark, sf_dir, "documents")),
    )
    sampled_words = F.col("size") * F.col("copies")
    return mix_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the licenses detected in each document."""
    scanned_df = licenses.scan_licenses(
        _table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return scanned_df.withColumn("n_detections", F.size("detections")).drop(
        "text", "detections"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token IDs."""
    packed_df = packing.pack_documents(_table(spark, sf_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's repetition and compression metrics and whether it passes the quality filter."""
    return quality.assess_quality(
        _load_documents(spark, sf_dir).select("doc_id", "text")
    ).drop("text")


def language_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` fold (one fifth) from training."""
    is_held_out = _assign_fold(5) == 0
    model = language.train_language_model(
        _table(spark, sf_dir, "documents").filter(~is_held_out)
    )
    scored_df = language.identify_language(_load_documents(spark, sf_dir), model)
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def assign_cyclic_weights(docs_df: DataFrame, max_weight: int = 3) -> DataFrame:
    """Assign each source a `weight` that cycles from 1 to `max_weight`, in code point order with nulls last."""
    sources_df = docs_df.select("source").distinct().withColumn("corpus", F.lit(0))
    numbered_df = (
        SkewAwareGroups.of(sources_df, "corpus")
        .numbered([F.asc_nulls_last("source")], "number")
        .rows
    )
    return numbered_df.select(
        "source", ((F.col("number") - 1) % max_weight + 1).alias("weight")
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def _load_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the documents table, repartitioning it if it has too few partitions to keep the cluster busy."""
    docs_df = _table(spark, input_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs_df.repartition(parallelism, "doc_id")
        if 2 * docs_df.rdd.getNumPartitions() <= parallelism
        else docs_df
    )
