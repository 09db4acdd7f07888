"""The operators as jobs on a folder of tables (``documents`` and ``pages``), with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spraymap.llm import (
    alignment,
    fingerprints,
    licenses,
    packing,
    pieces,
    quality,
    scoring,
    secrets,
    similar,
    token_counts,
    warc,
    whitening,
)
from spraymap.session import scratch_path
from spraymap.sources.tables import load


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_document_tokens(spark: SparkSession, tables_dir: str, cache_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it is longer than a context of 512 tokens.

    ``cache_dir`` is a lasting folder on shared storage, whose counts later runs
    take over. Without it, this run has a cache of its own.
    """
    cache_dir = cache_dir or scratch_path(spark, "token-cache")
    counts = token_counts.count_tokens(load(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), cache_dir)
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def pack_pieces(documents: DataFrame, *more: str) -> DataFrame:
    """Packs documents into sequences of 2048 tokens; each piece with its place and a checksum of its ids.

    ``more`` names further columns of the pieces to keep, such as their ids.
    """
    cut = packing.token_pieces(documents, _tokenizer("word_bpe_49k.json"), end_id=1)
    return packing.pack(cut.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", *more))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_pieces(load(spark, tables_dir, "documents"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests of its ids and of the decoded text."""
    coded = pieces.encode_and_decode(load(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"), end_id=2)
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to web archives, and returns what the archives hold."""
    path = scratch_path(spark, "archives")
    warc.write_pages(load(spark, tables_dir, "pages"), path, date="2025-01-01T00:00:00Z")
    page = lambda field: F.regexp_extract(field, r"<urn:page:(-?\d+)>", 1).try_cast("bigint")
    return warc.read_records(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"),
    )


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, and how like it is to a half-edited text's and to the next document's."""
    return fingerprints.fingerprint_documents(load(spark, tables_dir, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
        fingerprints.as_string("anchors").alias("fingerprint"),
        fingerprints.as_string("edited_anchors").alias("edited_fingerprint"),
        "near_edited", "near_next",
    )


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality rules' statistics and verdict for every document."""
    return quality.judge_documents(load(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def join_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near duplicates and the number of texts that it is similar to."""
    return similar.similar_documents(load(spark, tables_dir, "documents"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document with a model of four fifths of them; the others are held out, to tell how well it does."""
    fold = "crc32(cast(doc_id as string)) % 5"
    scores = scoring.score_documents(load(spark, tables_dir, "documents"), is_training=f"{fold} != 1")
    return scores.select("doc_id", F.expr(f"{fold} = 1").alias("held_out"), *scores.columns[1:])


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place of a secret in the documents; the secret itself is given as a digest only."""
    return secrets.find_secrets(load(spark, tables_dir, "documents")).select(
        "doc_id", "start", F.length("value").cast("bigint").alias("length"),
        F.sha2("value", 256).alias("value_sha256"), "probability",
    )


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names or quotes; three common names are also counted by themselves."""
    common = ["mit", "apache", "gpl"]
    found = licenses.find_licenses(load(spark, tables_dir, "documents"))
    named = F.filter("licenses", lambda x: x["is_statement"] & x["label"].isin(common))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda x: x["label"]))), ",")
    starts = F.transform(named, lambda x: x["first_word"])
    return found.select(
        "doc_id", "n_words", F.size(named).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda x: x["share"])), F.lit(0.0)).alias("score"),
    )


def align_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer match those of a sentencepiece model, for every document."""
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    return alignment.align_tokens(
        load(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"), groups=digest
    ).withColumnRenamed("groups", "groups_sha256")


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embedding vectors, whitened by their 16 leading components."""
    return whitening.whiten(load(spark, tables_dir, "embeddings"), count=16)
