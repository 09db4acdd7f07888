"""Tag dictionary, colours and tag reports."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spraymap.functions import is_located, tag_from_filename
from spraymap.operators.numbering import number_rows
from spraymap.operators.points import keep_tagged
from spraymap.session import ship_package

# Default tag colours: the ten colours of the classic categorical palette, in order.
DEFAULT_PALETTE = [
    "#1F77B4", "#FF7F0E", "#2CA02C", "#D62728", "#9467BD",
    "#8C564B", "#E377C2", "#7F7F7F", "#BCBD22", "#17BECF",
]

# Colour of points whose tag is NULL, empty or not in the dictionary.
UNKNOWN_TAG_COLOR = "#808080"


def sorted_tags(points: DataFrame) -> DataFrame:
    """Distinct non-empty tags of the whole table, tag_index 1.. in byte order."""
    tags = keep_tagged(points).select("tag_name").distinct()
    return number_rows(tags, ["tag_name"], out="tag_index")


def tag_palette(points: DataFrame, palette: Sequence[str] = DEFAULT_PALETTE) -> DataFrame:
    """Tag colour dictionary: sorted tags take palette colours in turn, wrapping."""
    if not palette:
        raise ValueError("palette must hold at least one colour")
    colors = F.array(*[F.lit(c) for c in palette])
    slot = (F.col("tag_index") - 1) % F.lit(len(palette)) + 1
    return sorted_tags(points).select(
        "tag_name", "tag_index", F.element_at(colors, slot.cast("int")).alias("color")
    )


def tag_palette_by_name(points: DataFrame, palettes: DataFrame) -> DataFrame:
    """One dictionary per stored palette (palette_name, position, color).

    Each palette entry in slot s of a palette of size n colours the tags with
    index s, s + n, s + 2n, ...; those indexes are generated per entry and
    equi-joined to the tags, so no palette-by-tag product is formed blindly.
    """
    tags = sorted_tags(points)
    max_index = tags.select(F.max("tag_index")).scalar()
    entries = palettes.select("palette_name", "position", "color").distinct()
    # A palette is a handful of rows: windows per palette are cheap.
    entries = entries.withColumn(
        "slot", F.row_number().over(Window.partitionBy("palette_name").orderBy("position"))
    ).withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("palette_name")))
    idx = F.when(
        F.col("slot") <= F.coalesce(max_index, F.lit(0)),
        F.sequence(F.col("slot").cast("bigint"), max_index.cast("bigint"), F.col("size").cast("bigint")),
    )
    spread = entries.select("palette_name", "color", F.explode(idx).alias("tag_index"))
    return spread.join(tags, "tag_index").select("palette_name", "tag_name", "tag_index", "color")


def with_tag_color(points: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add each row's tag colour, grey for NULL, empty or unknown tags.

    The dictionary holds one row per distinct tag; AQE broadcasts it when its
    measured size is small and falls back to a shuffle join otherwise.
    """
    d = dictionary.select("tag_name", F.col("color").alias("_tag_color"))
    return points.join(d, "tag_name", "left").select(
        *points.columns, F.coalesce("_tag_color", F.lit(UNKNOWN_TAG_COLOR)).alias("color")
    )


def tag_summary(points: DataFrame) -> DataFrame:
    """Per non-empty tag: rows, located rows, distinct positions, extent and centre."""
    loc = is_located("latitude", "longitude")

    def on_located(c):
        return F.when(loc, F.col(c))

    return keep_tagged(points).groupBy("tag_name").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_if(loc).alias("located"),
        F.count_distinct(F.when(loc, F.struct("latitude", "longitude"))).alias("positions"),
        F.min(on_located("latitude")).alias("min_latitude"),
        F.max(on_located("latitude")).alias("max_latitude"),
        F.min(on_located("longitude")).alias("min_longitude"),
        F.max(on_located("longitude")).alias("max_longitude"),
        F.avg(on_located("latitude")).alias("mean_latitude"),
        F.avg(on_located("longitude")).alias("mean_longitude"),
    )


def tag_filename_audit(points: DataFrame) -> DataFrame:
    """Rows whose tag differs from the tag implied by the image file name."""
    derived = tag_from_filename("image_url").alias("derived_tag")
    return (
        points.select("id", "tag_name", derived, "image_url")
        .where(~F.col("tag_name").eqNullSafe(F.col("derived_tag")))
    )


def tag_pairs_at_positions(points: DataFrame) -> DataFrame:
    """Pairs of distinct tags found at the same exact positions.

    Rows are first reduced to one row per (position, tag) with its row count,
    so pairs are formed between distinct tags of a position, never between
    repeated photos.
    """
    per_pos = (
        keep_tagged(points)
        .where(is_located("latitude", "longitude"))
        .groupBy("latitude", "longitude", "tag_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    a = per_pos.select("latitude", "longitude", F.col("tag_name").alias("tag_a"), F.col("n").alias("n_a"))
    b = per_pos.select("latitude", "longitude", F.col("tag_name").alias("tag_b"), F.col("n").alias("n_b"))
    pairs = a.join(b, ["latitude", "longitude"]).where(F.col("tag_a") < F.col("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("n_a").alias("rows_a"),
        F.sum("n_b").alias("rows_b"),
    )


def fold_tag(text: str | None) -> str | None:
    """Unicode canonical composition (NFC) followed by full case folding."""
    if text is None:
        return None
    return unicodedata.normalize("NFC", text).casefold()


@F.pandas_udf(T.StringType())
def _fold_tags(s: pd.Series) -> pd.Series:
    return s.map(fold_tag)


def tag_case_variants(points: DataFrame) -> DataFrame:
    """Distinct tags that equal others after NFC and case folding.

    The folding runs once per distinct tag (Arrow batches), never per row of
    the points table.
    """
    per_tag = keep_tagged(points).groupBy("tag_name").agg(F.count(F.lit(1)).alias("points"))
    ship_package(points.sparkSession)
    keyed = per_tag.withColumn("variant_key", _fold_tags("tag_name"))
    groups = (
        keyed.groupBy("variant_key")
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") >= 2)
    )
    return keyed.join(groups, "variant_key").select("variant_key", "tag_name", "points", "variants")


def request_tag_popularity(requests: DataFrame, points: DataFrame) -> DataFrame:
    """How often each selected tag string occurs in map requests, and if it is stored."""
    chosen = requests.select(
        "request_id",
        "session_id",
        F.explode(F.array_distinct(F.filter("tags", lambda t: t.isNotNull()))).alias("tag"),
    )
    counts = chosen.groupBy("tag").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("session_id").alias("sessions"),
    )
    stored = keep_tagged(points).select(F.col("tag_name").alias("tag")).distinct()
    stored = stored.withColumn("known", F.lit(True))
    return counts.join(stored, "tag", "left").select(
        "tag", "requests", "sessions", F.coalesce("known", F.lit(False)).alias("known")
    )


def top_tags(points: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Tags holding at least ``min_share`` of the located, tagged rows.

    Counts per tag are exact (a grouped count with map-side combine, one row
    per tag after the shuffle), so the estimates carry no sketch error; the
    total comes from a scalar subquery.
    """
    rows = keep_tagged(points).where(is_located("latitude", "longitude"))
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("tag_name").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(min_share) * total).select(
        "tag_name",
        F.col("n").cast("double").alias("approx_points"),
        (F.col("n") / total).cast("double").alias("share"),
    )


def tag_legend(points: DataFrame, palette: Sequence[str] = DEFAULT_PALETTE) -> DataFrame:
    """The map legend: every tag of the dictionary with its colour, its photos and
    how many of them are located (and so drawn as markers)."""
    counts = keep_tagged(points).groupBy("tag_name").agg(
        F.count(F.lit(1)).alias("photos"),
        F.count_if(is_located("latitude", "longitude")).alias("located"),
    )
    return tag_palette(points, palette).join(counts, "tag_name").select(
        "tag_index", "tag_name", "color", "photos", "located"
    )
