"""Fingerprints of documents from closed syncmers.

The letters are words here, and a k-mer is five of them in a row. It is a closed
syncmer if the least hash of its inner pairs of words belongs to the first or to
the last pair. That depends on nothing outside the k-mer, so a passage has the
same syncmers in whatever document it stands, and they can serve as anchors to
align documents. A fingerprint holds all of them, and texts are compared by those
that both hold, shifted by about the same number of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spraymap.llm.text import whole_text

#: Words in a k-mer; the pairs inside start at its first four words.
K = 5
#: Longer words are taken in parts, so that scripts without blanks have anchors, too.
WORD_CHARS = 16
#: Anchors belong together if their shifts differ by less than about this part of the longer text.
BANDS = 8


def with_anchors(rows: DataFrame, text: str, out: str) -> DataFrame:
    """Adds ``out``: the syncmers of the column ``text``, as structs of hash and word position.

    They stand in the order of the text, each where it first occurs. A text
    without syncmer has one anchor for the whole of its words, a text without words none.
    """
    kept = [c for c in rows.columns if c != out]
    parts = F.regexp_extract_all(text, F.lit(f"[^ \\t-\\r]{{1,{WORD_CHARS}}}"), F.lit(0))
    rows = rows.withColumn("_w", parts)
    rows = rows.select(*kept, F.transform("_w", lambda w, i: F.xxhash64(w, F.get("_w", i + 1))).alias("_p"))
    pair = lambda i, step: F.get("_p", i + step)
    closed = lambda p, i: F.least(p, pair(i, 3)) <= F.least(pair(i, 1), pair(i, 2))
    starts = F.slice("_p", F.lit(1), F.greatest(F.size("_p") - (K - 1), F.lit(0)))
    syncmer = lambda p, i: F.struct(F.xxhash64(p, pair(i, 2), pair(i, 3)).alias("hash"), i.alias("at"))
    found = F.array_compact(F.transform(starts, lambda p, i: F.when(closed(p, i), syncmer(p, i))))
    whole = F.filter(F.array(F.struct(F.xxhash64("_p").alias("hash"), F.lit(0).alias("at"))), lambda _: F.size("_p") > 0)
    rows = rows.select(*kept, F.sort_array(found).alias("_s"), whole.alias("_whole"))
    first = F.filter("_s", lambda s, i: ~F.get("_s", i - 1)["hash"].eqNullSafe(s["hash"]))
    fields = lambda *names: lambda s: F.struct(*[s[name].alias(name) for name in names])
    in_order = F.transform(F.sort_array(F.transform(first, fields("at", "hash"))), fields("hash", "at"))
    return rows.select(*kept, F.when(F.size("_s") == 0, F.col("_whole")).otherwise(in_order).alias(out))


def as_string(anchors: str) -> Column:
    """Anchors as text: hash in 16 hexadecimal digits, and position."""
    return F.array_join(F.transform(anchors, lambda a: F.format_string("%016x:%d", a["hash"], a["at"])), " ")


def _most_alike(sorted_bands: Column) -> Column:
    """How often the most frequent number of a sorted array occurs."""

    def add(state: Column, band: Column) -> Column:
        run = F.when(state["band"].eqNullSafe(band), state["run"] + 1).otherwise(1)
        return F.struct(band.alias("band"), run.alias("run"), F.greatest(state["most"], run).alias("most"))

    none = F.struct(F.lit(None).cast("bigint").alias("band"), F.lit(0).alias("run"), F.lit(0).alias("most"))
    return F.aggregate(sorted_bands, none, add, lambda state: state["most"])


def with_likeness(rows: DataFrame, a: str, b: str, out: str) -> DataFrame:
    """Adds ``out``: the share of their anchors that two texts have in common, at a like distance from each other.

    Each common anchor is shifted by some number of words from one text to the
    other. Shifts are counted in bands as wide as 1 / ``BANDS`` of the longer text, and
    the fullest band counts. Bands are laid twice, half a width apart, so that no edge parts a passage.
    The share is 1 if neither text has any anchor, 0 if one has none.
    """
    kept = [c for c in rows.columns if c != out]
    side = lambda name, n: F.transform(name, lambda x: F.struct(x["hash"].alias("hash"), F.lit(n).alias("side"), x["at"].alias("at")))
    both = F.when(F.arrays_overlap(f"{a}.hash", f"{b}.hash"), F.sort_array(F.concat(side(a, 0), side(b, 1))))
    end = lambda name: F.get(name, F.size(name) - 1)["at"]
    rows = rows.select(*kept, both.alias("_both"), (F.greatest(end(a), end(b), F.lit(1)) / BANDS).alias("_width"))
    after = lambda i: F.get("_both", i + 1)
    shifts = F.transform("_both", lambda x, i: F.when(after(i)["hash"] == x["hash"], (after(i)["at"] - x["at"]) / F.col("_width")))
    rows = rows.select(*kept, F.array_compact(shifts).alias("_shifts"))
    fullest = lambda start: _most_alike(F.sort_array(F.transform("_shifts", lambda shift: F.floor(shift + start))))
    rows = rows.select(*kept, F.coalesce(F.greatest(fullest(0.0), fullest(0.5)), F.lit(0)).alias("_shared"))
    all_ = F.size(a) + F.size(b) - F.col("_shared")
    return rows.select(*kept, F.when(all_ == 0, 1.0).otherwise(F.col("_shared") / all_).alias(out))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprints ``documents`` (doc_id, text, any other columns), compared with an edited text and the next document.

    The edited text has the first half of the text, and for the rest the start of
    the next document in order of doc_id; after the last document comes the first.
    Returns doc_id, n_chars, edited_text, anchors, edited_anchors, near_edited and near_next.
    A null text counts as empty. Rows with equal doc_id follow one another by text;
    those without doc_id come before all others, and after the last row comes the first that has one.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", whole_text("text").alias("text"))
    # Cut the ids into a few ranges for each partition; only the bounds and the first id of each range reach the driver.
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = rows.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)], 10 * n)).first()[0] or []
    in_range = F.size(F.filter(F.lit(sorted(set(bounds))).cast("array<bigint>"), lambda b: b <= F.col("doc_id")))
    in_range = F.when(F.col("doc_id").isNull(), 0).otherwise(in_range) if bounds else F.lit(0)
    rows = rows.withColumn("_range", in_range)
    firsts = sorted(r for r in rows.groupBy("_range").agg(F.min("doc_id")).collect() if r[1] is not None)
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    ahead = rows.where(F.col("doc_id").isin(list(before)))
    if before:
        previous = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
        ahead = ahead.withColumn("_range", previous[F.col("doc_id")])
    rows = rows.withColumn("_ahead", F.lit(False)).unionByName(ahead.withColumn("_ahead", F.lit(True)))

    following = Window.partitionBy("_range").orderBy("_ahead", "doc_id", "text")
    rows = with_anchors(rows.withColumn("_next", F.lead("text").over(following)), "text", "anchors")
    rows = rows.withColumn("_next_anchors", F.lead("anchors").over(following)).where(~F.col("_ahead"))
    rows = with_likeness(rows, "anchors", "_next_anchors", "near_next")
    half = F.floor(F.length("text") / 2).cast("int")
    rows = rows.select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), "anchors", "near_next",
        F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("_next", F.lit(1), half)).alias("edited_text"),
    )
    rows = with_anchors(rows, "edited_text", "edited_anchors")
    return with_likeness(rows, "anchors", "edited_anchors", "near_edited")
