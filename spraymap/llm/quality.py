"""Quality rules with cross-document line frequencies.

Two rules look at one text: it must have enough words, and few of them may lie in
passages that it repeats. The third compares documents: lines that many documents
of one host share are boilerplate. They are removed, and documents that have
little else are rejected.

Copies of one text share all their lines without being boilerplate. Documents
with the same lines throughout therefore count once. Those that differ in any line
count separately, however much else they share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spraymap.llm.text import BLANKS, whole_text, words
from spraymap.session import written

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 5
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VERDICT = ["removed_lines", "base_failed", "kept"]


def text_statistics(documents: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to rows with a column ``text``.

    A null text has no words. ``n_dup_lines`` counts the lines with a word that equal
    an earlier line, ``n_repeat_words`` the words in windows of five words that occur
    twice or more in the text, the first occurrence included. Columns with these names are replaced.
    """
    kept = [c for c in documents.columns if c not in STATISTICS]
    text = whole_text("text")
    rows = documents.withColumns({
        "_words": words(text),
        "_lines": lines_with_words(text),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint"),
    })
    rows = rows.select(
        *kept, "n_symbols", "_words",
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
    )
    at = lambda i, step: F.get("_words", i + step)
    window = lambda word, i: F.xxhash64(word, *[at(i, step) for step in range(1, WINDOW_WORDS)])
    starts = F.slice("_words", F.lit(1), F.greatest(F.size("_words") - (WINDOW_WORDS - 1), F.lit(0)))
    rows = rows.withColumn("_windows", F.transform(starts, window)).drop("_words")
    # Most texts repeat no window; only the others are sorted.
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    rows = rows.withColumn("_placed", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
    near = lambda x, i: (F.get("_placed", i - 1)["hash"] == x["hash"]) | (F.get("_placed", i + 1)["hash"] == x["hash"])
    repeated = F.sort_array(F.transform(F.filter("_placed", near), lambda x: x["at"]))
    covered = F.aggregate(
        repeated,
        F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).cast("bigint").alias("words")),
        lambda all_, x: F.struct(
            x.alias("last"), (all_["words"] + F.least(F.lit(WINDOW_WORDS), x - all_["last"])).alias("words")
        ),
        lambda all_: all_["words"],
    )
    return rows.select(
        *kept, "n_words", "word_chars", "n_symbols", "n_dup_lines", F.coalesce(covered, F.lit(0)).alias("n_repeat_words")
    )


def lines_with_words(text: Column) -> Column:
    """The lines of ``text`` that hold more than white space."""
    return F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(BLANKS)) != "")


def without_blanks(line: Column) -> Column:
    """The characters of a line that are in words."""
    for blank in BLANKS:
        line = F.replace(line, F.lit(blank), F.lit(""))
    return line


def line_key(line: Column) -> Column:
    """A hash of the line in lower case, without white space around it."""
    return F.xxhash64(F.lower(F.trim(line, F.lit(BLANKS))))


def shared_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """The lines (host, line) that are boilerplate, from rows (host, line, copy: the same for documents with the same lines)."""
    counted = lines.select("host", "line", "copy").distinct().groupBy("host", "line").agg(F.count("*").alias("documents"))
    return counted.where(F.col("documents") >= min_documents).select("host", "line")


def judge_documents(
    documents: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_documents: int = 25,
    min_left: float = 0.1,
) -> DataFrame:
    """Applies the rules to ``documents`` (text, source, any other columns) and returns each row with its verdict.

    Adds the statistics of :func:`text_statistics`, ``base_failed`` (fewer than
    ``min_words`` words, or more than ``max_repeat_percent`` of them in repeated
    passages), ``removed_lines`` (keys of the boilerplate in the text), and ``kept``:
    false for those that failed, and for texts of which less than the share ``min_left``
    of the characters in words remains when all boilerplate lines are gone. A line is boilerplate if at least
    ``min_documents`` different documents of the host ``source`` hold it. Null texts
    have no words; documents without source form one host. Columns with names of these results are replaced.
    """
    documents = documents.drop(*VERDICT)
    host = F.coalesce("source", F.lit("")).alias("_host")
    content = F.sha2(whole_text("text"), 256).alias("_content")
    judged = text_statistics(documents).select("*", host, content)

    # Lines keep their place, so that every repetition in a text counts as removed, but copies of the text don't.
    sized = F.transform(lines_with_words(whole_text("text")), lambda x, at: F.struct(
        line_key(x).alias("line"), at.alias("at"), F.length(without_blanks(x)).alias("n")
    ))
    rows = documents.select(host.alias("host"), content, sized.alias("_lines"))
    copy = F.xxhash64(F.sort_array(F.array_distinct("_lines.line"))).alias("copy")
    rows = rows.select("host", "_content", copy, F.inline("_lines"))
    boilerplate = written(shared_lines(rows, min_documents), "shared-lines")
    found = rows.join(boilerplate, ["host", "line"]).groupBy("host", "_content").agg(
        F.collect_set(F.struct("line", "at", "n")).alias("_found")
    )
    found = written(found.withColumnRenamed("host", "_host"), "documents-with-shared-lines")

    judged = judged.join(found, ["_host", "_content"], "left")
    removed = F.aggregate(F.coalesce("_found.n", F.array().cast("array<int>")), F.lit(0), lambda a, n: a + n)
    is_depleted = (removed > 0) & (F.col("word_chars") - removed < min_left * F.col("word_chars"))
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (
        judged.withColumn("removed_lines", F.array_distinct(F.coalesce("_found.line", F.array().cast("array<bigint>"))))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & ~is_depleted)
        .drop("_host", "_content", "_found")
    )


def without_removed_lines(judged: DataFrame) -> Column:
    """The text of judged rows without its boilerplate lines; other texts stay as they are."""
    rest = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("removed_lines", line_key(line)))
    return F.when(F.size("removed_lines") == 0, judged["text"]).otherwise(F.array_join(rest, "\n"))
