"""Corpus jobs over a folder of Parquet tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantbeam.llm import (centroids, chat, decontamination, language_model, licenses, line_dedup, line_quality, mixing,
                           simhash, token_lengths, url_filter)
from quantbeam.llm.text import word_count

# Host and path rules of the URL filter.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by weights 1, 2, 3 takes from every document, as many in all as the corpus has."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs, mixing.cyclic_weights(docs, [1, 2, 3]), word_count(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies", "mix_time")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "terms")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = simhash.near_duplicates(docs, shingle_words=3, max_distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Katz language-model and add-one unigram scores of every document, a seventh of them held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score_documents(docs, held_out)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also an edited one."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_items(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "score", "first_word", "n_words")


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, tokens and truncated tokens for every document length."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, folder, "documents").select("text")
    return token_lengths.length_histogram(docs, token_lengths.token_count(spark, F.col("text"), ranks))


def line_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text figures of every document and whether it is kept after line cleaning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_quality.judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Training text of every logged conversation that is no snapshot of a longer one."""
    return chat.format_conversations(read_table(spark, folder, "conversations"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices found in the documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs).select("doc_id", "license", "containment", "first_word")


def repeated_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the later copies of line runs of 50 words or more."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "lines_deleted", "text")


def centroid_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster, distance and centroid of every embedding after three rounds from 16 seeded centroids."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return centroids.cluster_vectors(vectors, clusters=16, rounds=3)
