"""Token counts with a cache of counts by content.

Every text is known by a digest of its normalised content, and every tokenizer
by a digest of its file. Texts whose pair of digests is in the cache take the
stored count; of the others each distinct content is encoded once, and its count
is appended to the cache for later runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spraymap.llm.chunks import json_table, slices
from spraymap.llm.text import whole_text
from spraymap.session import ship_package, written

CACHE_SCHEMA = "tokenizer string, content string, n_tokens bigint"


def count_tokens(
    documents: DataFrame, tokenizer_file: str, cache_dir: str, normalise: Callable[[Column], Column] = whole_text
) -> DataFrame:
    """The token count of each row of ``documents`` (doc_id, text, any other columns).

    Returns doc_id, n_bytes (of the UTF-8 text) and n_tokens, one row per input
    row; a null text counts as empty. ``tokenizer_file`` is a file of the
    tokenizers library and must be readable on every executor. ``cache_dir`` is a
    Parquet folder on shared storage, made if it is missing. ``normalise`` maps a
    text to the content that is counted; it must keep what the tokenizer sees.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_file, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    texts = documents.select("doc_id", normalise(F.col("text")).alias("_text"))
    keys = texts.select("doc_id", F.sha2("_text", 256).alias("content"), F.octet_length("_text").alias("n_bytes"))

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    missing = (
        keys.groupBy("content")
        .agg(F.min("doc_id").alias("_id"))
        .join(_counts(spark, cache_dir, version), "content", "left_anti")
    )
    # One document of each new content finds its text again by id, so that texts are moved once and evenly.
    is_chosen = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.sha2("_text", 256) == F.col("content"))
    new = texts.join(missing.hint("shuffle_hash"), is_chosen)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = json_table(tokenizer_file)
        for batch in batches:
            for some, chunk in slices(batch, "_text"):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([version] * len(chunk)), some.column("content"), pa.array(table.lengths(chunk))],
                    ["tokenizer", "content", "n_tokens"],
                )

    new.select("content", "_text").mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    # Read from a table, the counts let Spark split the rows of a content that a large part of the documents share.
    counts = written(_counts(spark, cache_dir, version), "token-counts")
    return keys.join(counts, "content", "left").select(
        "doc_id", F.col("n_bytes").cast("bigint"), "n_tokens"
    )


def _counts(spark: SparkSession, cache_dir: str, version: str) -> DataFrame:
    """The cached counts of one tokenizer; runs at the same time may have stored a content twice."""
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
    return stored.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
