"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on all that the stage before it
kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spraymap.llm import jobs, quality, secrets, similar
from spraymap.session import written
from spraymap.sources.tables import load


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops rejected documents, and boilerplate lines from the others."""
    # Written first: a filter on the verdict would otherwise be pushed into the plan and repeat all its steps many times.
    # Other columns travel together, as they may be named like a statistic.
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others")
    judged = written(quality.judge_documents(docs.select("text", "source", others)), "judged-documents").where("kept")
    text = quality.without_removed_lines(judged).alias("text")
    return judged.select(*[text if c == "text" else F.col("others").getField(c) for c in docs.columns]).toDF(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates: that with the least id, or any if none has an id."""
    # Ids may be missing or repeated, so rows are told apart by numbers, which are written to stay the same.
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    classes = similar.similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"))
    classes = classes.select(F.col("doc_id").alias("_row"), "class_id")
    by_id = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    least = rows.select("_row", "doc_id").join(classes, "_row").groupBy("class_id").agg(F.min(by_id).alias("least"))
    return rows.join(least.select("least._row").hint("shuffle_hash"), "_row", "left_semi").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Masks the secrets in the texts."""
    return secrets.without_secrets(docs, secrets.find_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents into training sequences; each piece has its token ids, to train on."""
    return jobs.pack_pieces(docs, "ids")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", keep_one_of_each_group),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn, each written to shared storage before the next."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
