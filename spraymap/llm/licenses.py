"""Licence scan by diagonal voting.

Every run of k words of a text is joined, by its hash, to the places where the
wording of a licence has the same run. All hits of one undisturbed passage have the
same distance between their place in the text and in the wording: they lie on one
diagonal. Inserted or missing words shift the rest of a passage to a neighbouring
diagonal, so near diagonals are merged. A merged span counts if it covers enough of
the wording, word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spraymap.llm.license_texts import NOTICES, STATEMENTS
from spraymap.llm.text import whole_text
from spraymap.session import written

#: Words in a run: for statements of a few words, and for notices.
STATEMENT_RUN, NOTICE_RUN = 2, 5

SPANS = "array<struct<label string, first_word bigint, last_word bigint, is_statement boolean, share double>>"


def license_words(text: Column) -> Column:
    """The words of ``text`` in lower case: runs of ASCII letters, digits and all characters beyond ASCII."""
    # These two would turn into ASCII letters in lower case.
    for other in ("K", "İ"):
        text = F.replace(text, F.lit(other), F.lit("ĸ"))
    return F.array_remove(F.split(F.lower(text), r"[\x00-/:-`{-\x7f]+"), "")


def _runs(rows: DataFrame) -> DataFrame:
    """All runs of the array ``_words`` of each row, with their size, first place and hash."""
    rows = rows.withColumn("_hashes", F.transform("_words", lambda word: F.xxhash64(word)))
    rows = rows.select("*", F.posexplode("_hashes").alias("at", "_hash"))
    rows = rows.withColumn("run_size", F.explode(F.array(F.lit(STATEMENT_RUN), F.lit(NOTICE_RUN))))
    rows = rows.where(F.col("at") + F.col("run_size") <= F.size("_hashes"))
    return rows.withColumn("run", F.xxhash64(F.slice("_hashes", F.col("at") + 1, F.col("run_size"))))


def find_licenses(
    documents: DataFrame,
    statements: dict[str, str] = STATEMENTS,
    notices: dict[str, str] = NOTICES,
    min_share: float = 0.6,
    max_shift: int = 8,
) -> DataFrame:
    """The licence wordings in ``documents`` (doc_id, text, any other columns), one row per input row.

    Returns doc_id, n_words and ``licenses``: for each place its label, first and
    last word (counted from 0), whether it is one of the ``statements``, and the share of the wording found
    there. Statements (two words or more) must stand as they are; each place counts. Of
    ``notices`` (five words or more) at least ``min_share`` of the words must be there, in order, with at most
    ``max_shift`` words inserted or missing at a time. Both tables map a wording to its label; they are sent to every
    task. A null text counts as empty. Rows with equal texts have equal licences, whatever their ids.
    """
    spark = documents.sparkSession
    wordings = [(i, text, label, i < len(statements)) for i, (text, label) in enumerate([*statements.items(), *notices.items()])]
    wordings = spark.createDataFrame(wordings, "wording int, text string, label string, is_statement boolean")
    wordings = wordings.withColumn("_words", license_words(F.col("text")))
    wanted_size = F.when(F.col("is_statement"), STATEMENT_RUN).otherwise(NOTICE_RUN)
    run_words = F.slice("_words", F.col("at") + 1, F.col("run_size"))
    places = _runs(wordings).where(F.col("run_size") == wanted_size).select(
        "run", "wording", "label", "is_statement",
        F.col("at").alias("place"), run_words.alias("run_words"), F.size("_words").alias("length"),
    )

    content = F.sha2(whole_text("text"), 256).alias("content")
    runs = _runs(documents.select(content, license_words(whole_text("text")).alias("_words")))
    # Words are compared for equal hashes only. As an equality, this would be a second join key, built for every run.
    same_words = run_words.between(F.col("run_words"), F.col("run_words"))
    # One row for each run of the given wordings, so the side to broadcast is bounded.
    hits = runs.join(F.broadcast(places), (runs["run"] == places["run"]) & same_words)

    # Least, greatest and distinct places are the same however many copies of a text there are.
    wording = ["content", "wording", "label", "is_statement", "length"]
    diagonals = hits.groupBy(*wording, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.min("at").alias("first"), F.max(F.col("at") + F.col("run_size") - 1).alias("last"),
        F.flatten(F.collect_set(F.sequence("place", F.col("place") + F.col("run_size") - 1))).alias("covered"),
    )
    in_order = Window.partitionBy("content", "wording").orderBy("diagonal")
    shift = F.col("diagonal") - F.lag("diagonal").over(in_order)
    is_new = F.col("is_statement") | (F.coalesce(shift, F.lit(0)) > max_shift)
    spans = diagonals.withColumn("is_new", is_new.cast("int")).withColumn("span", F.sum("is_new").over(in_order))
    spans = spans.groupBy(*wording, "span").agg(
        F.min("first").cast("bigint").alias("first_word"), F.max("last").cast("bigint").alias("last_word"),
        (F.size(F.array_distinct(F.flatten(F.collect_list("covered")))) / F.col("length")).alias("share"),
    )
    spans = spans.where(F.col("share") >= F.when(F.col("is_statement"), 1.0).otherwise(min_share))
    found = spans.groupBy("content").agg(
        F.sort_array(F.collect_list(F.struct("label", "first_word", "last_word", "is_statement", "share"))).alias("licenses")
    )
    found = written(found, "licenses")
    rows = documents.select("doc_id", content, F.size(license_words(whole_text("text"))).cast("bigint").alias("n_words"))
    return rows.join(found, "content", "left").select(
        "doc_id", "n_words", F.coalesce("licenses", F.array().cast(SPANS)).alias("licenses")
    )
