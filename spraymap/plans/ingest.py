"""Loading photos or a metadata export into the points table, and batch merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spraymap.functions import basename, is_located, tag_from_filename
from spraymap.operators.numbering import number_rows
from spraymap.schema import POINT_COLUMNS
from spraymap.session import keep
from spraymap.sources.photos import decode_photos, is_listed, listed_with_content, name_listed
from spraymap.sources.points_table import write_points


class NoPhotosError(RuntimeError):
    """The input lists no photo at all."""


class NoPositionsError(RuntimeError):
    """No listed photo has both coordinates."""


def point_columns(photos: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Photo metadata to point columns (no id): coordinates, tag, image name, path,
    plus any ``extra`` columns."""
    return photos.select(
        F.col("gps_latitude").alias("latitude"),
        F.col("gps_longitude").alias("longitude"),
        tag_from_filename(basename("source_path")).alias("tag_name"),
        basename("source_path").alias("image_url"),
        "source_path",
        *extra,
    )


def keep_geotagged(photos: DataFrame) -> DataFrame:
    """Rows with both GPS coordinates present; zero is valid, NaN is missing."""
    return photos.where(is_located("gps_latitude", "gps_longitude"))


def decoded_photos(files: DataFrame) -> DataFrame:
    """Exif values of every listed file (decode_photo_exif)."""
    return decode_photos(listed_with_content(files))


def photo_candidates(files: DataFrame) -> DataFrame:
    """Point rows (without id) the loader takes from a photo folder listing."""
    return point_columns(keep_geotagged(decoded_photos(files)))


def with_ids(candidates: DataFrame, order: list[str], start: int | F.Column = 0) -> DataFrame:
    """id = start + 1, start + 2, ... in ``order`` (dense, distributed)."""
    numbered = number_rows(candidates, order, out="_n")
    base = F.lit(start) if isinstance(start, int) else start
    return numbered.select(
        (base + F.col("_n")).cast("bigint").alias("id"), *[c for c in POINT_COLUMNS if c != "id"]
    )


def photo_points(files: DataFrame) -> DataFrame:
    """The table a full load of the folder produces, ids 1..N by source path.

    Decoded metadata is persisted so the guards and the numbering do not read
    the photos again.
    """
    if files.where(is_listed()).select("path").isEmpty():
        raise NoPhotosError("no photo is listed in the folder")
    candidates = keep(photo_candidates(files))
    if candidates.isEmpty():
        raise NoPositionsError("no listed photo has both GPS coordinates")
    return with_ids(candidates, ["source_path"])


def export_points(records: DataFrame) -> DataFrame:
    """The table a load of a metadata export produces (repeated rows stay)."""
    if records.isEmpty():
        raise NoPhotosError("the metadata export holds no rows")
    kept = keep_geotagged(records.withColumnRenamed("source_file", "source_path"))
    if kept.isEmpty():
        raise NoPositionsError("no exported row has both GPS coordinates")
    points = point_columns(kept, extra=["date_time_original"])
    return with_ids(points, ["source_path", "latitude", "longitude", "date_time_original"])


def load_points_table(points: DataFrame, target: str) -> int:
    """Validate and replace the table at ``target``; returns rows written."""
    return write_points(points, target, validate=True)


def ingest_photos(spark, root: str, target: str) -> int:
    """Load the photo folder ``root`` into the points table at ``target``.

    Lists the JPEG names, decodes GPS from Exif on the executors, derives tag
    and image name, numbers rows by path, validates and replaces the table.
    Returns the number of rows written.
    """
    from spraymap.sources.photos import read_photo_folder

    return load_points_table(photo_points(read_photo_folder(spark, root)), target)


def new_points(table: DataFrame, candidates: DataFrame) -> DataFrame:
    """The candidates whose source_path isn't in ``table``, with ids that follow its greatest, in source_path order."""
    stored = table.where(F.col("source_path").isNotNull()).select("source_path").distinct()
    start = table.select(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
    return with_ids(candidates.join(stored, "source_path", "left_anti"), ["source_path"], start)


def append_batch(table: DataFrame, candidates: DataFrame) -> DataFrame:
    """The table and its :func:`new_points`; stored rows are unchanged, and the same batch again adds nothing."""
    return table.select(*POINT_COLUMNS).unionByName(new_points(table, candidates))


def merge_batch(table: DataFrame, candidates: DataFrame) -> DataFrame:
    """Upsert by source_path: matched rows take the candidate's values and keep
    their id; other candidates are appended with continuing ids."""
    c = candidates.select(
        "source_path",
        F.col("latitude").alias("c_lat"),
        F.col("longitude").alias("c_lon"),
        F.col("tag_name").alias("c_tag"),
        F.col("image_url").alias("c_url"),
        F.lit(True).alias("c_hit"),
    )
    joined = table.join(c, "source_path", "left")
    hit = F.coalesce(F.col("c_hit"), F.lit(False))
    updated = joined.select(
        "id",
        F.when(hit, F.col("c_lat")).otherwise(F.col("latitude")).alias("latitude"),
        F.when(hit, F.col("c_lon")).otherwise(F.col("longitude")).alias("longitude"),
        F.when(hit, F.col("c_tag")).otherwise(F.col("tag_name")).alias("tag_name"),
        F.when(hit, F.col("c_url")).otherwise(F.col("image_url")).alias("image_url"),
        "source_path",
    )
    return updated.unionByName(new_points(table, candidates))


def reload_diff(table: DataFrame, loaded: DataFrame) -> DataFrame:
    """What a full reload would change, per source_path: added, removed, moved, retagged."""
    t = table.where(F.col("source_path").isNotNull())
    old = t.groupBy("source_path").agg(
        F.min_by(F.struct("latitude", "longitude", "tag_name"), F.col("id")).alias("old")
    )
    new = loaded.select(
        "source_path",
        F.col("latitude").alias("new_latitude"),
        F.col("longitude").alias("new_longitude"),
        F.col("tag_name").alias("new_tag"),
    )
    near = (F.abs(t["latitude"] - F.col("new_latitude")) <= 1e-9) & (
        F.abs(t["longitude"] - F.col("new_longitude")) <= 1e-9
    )
    same_tag = t["tag_name"] == F.col("new_tag")
    both = (
        t.join(new, "source_path")
        .groupBy("source_path")
        .agg(
            F.max(F.coalesce(near, F.lit(False))).alias("any_near"),
            F.max(F.coalesce(same_tag, F.lit(False))).alias("any_tag"),
        )
    )
    in_new = F.col("_in_new")
    status = (
        F.when(F.col("old").isNull(), F.lit("added"))
        .when(~in_new, F.lit("removed"))
        .when(~F.col("any_near"), F.lit("moved"))
        .when(~F.col("any_tag"), F.lit("retagged"))
    )
    new_flagged = new.withColumn("_in_new", F.lit(True))
    full = new_flagged.join(old, "source_path", "full").join(both, "source_path", "left")
    full = full.withColumn("_in_new", F.coalesce(F.col("_in_new"), F.lit(False)))
    return full.select(
        "source_path",
        status.alias("status"),
        F.col("old.latitude").alias("old_latitude"),
        F.col("old.longitude").alias("old_longitude"),
        "new_latitude",
        "new_longitude",
        F.col("old.tag_name").alias("old_tag"),
        "new_tag",
    ).where(F.col("status").isNotNull())


def ingest_rejects(files: DataFrame, decoded: DataFrame | None = None) -> DataFrame:
    """Every file the loader skips, with the first reason that applies.

    ``decoded`` may pass the already decoded listed files to avoid decoding twice.
    """
    path = F.col("path")
    reasons = files.select(
        "path",
        "length",
        F.when(~name_listed(path), F.lit("not_listed"))
        .when(F.col("length") <= 0, F.lit("empty"))
        .alias("early"),
    )
    early = reasons.where(F.col("early").isNotNull()).select("path", F.col("early").alias("reason"), "length")
    decoded = decoded if decoded is not None else decoded_photos(files)
    unplaced = decoded.where(~is_located("gps_latitude", "gps_longitude")).select(
        F.col("source_path").alias("path")
    )
    late = unplaced.join(files.select("path", "length"), "path").select(
        "path", F.lit("no_position").alias("reason"), "length"
    )
    return early.unionByName(late)


def duplicate_files(files: DataFrame) -> DataFrame:
    """Listed files whose content is byte-identical to another listed file.

    Contents are reduced to a SHA-256 digest and length on the executors, so
    only (digest, path) pairs are shuffled, never the photo bytes.
    """
    digests = files.where(is_listed()).select(
        "path", F.sha2(F.col("content"), 256).alias("digest"), "length"
    )
    groups = digests.groupBy("digest", "length").agg(
        F.min("path").alias("first_path"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") >= 2)
    return digests.join(groups, ["digest", "length"]).select("path", "first_path", "copies")


def resolve_image_links(points: DataFrame, files: DataFrame) -> DataFrame:
    """The listed file behind each point's bare image name.

    ``named`` is how many listed files have that name. ``status`` is 'by_path' if the
    point's own path is still listed, 'by_name' if just one file has the name, 'ambiguous' if
    several have, else 'missing'; ``path`` is the file of the first two.
    """
    listed = files.where(is_listed()).select("path", F.lit(True).alias("is_stored"))
    names = listed.groupBy(basename("path").alias("image_url")).agg(
        F.count(F.lit(1)).alias("named"), F.min("path").alias("only")
    )
    found = points.join(listed, F.col("source_path") == F.col("path"), "left").join(names, "image_url", "left")
    named = F.coalesce("named", F.lit(0))
    status = (
        F.when(F.col("is_stored"), "by_path").when(named == 1, "by_name").when(named > 1, "ambiguous").otherwise("missing")
    )
    return found.select(
        "id", "image_url", status.alias("status"),
        F.when(F.col("is_stored"), F.col("path")).when(named == 1, F.col("only")).alias("path"),
        named.alias("named"),
    )


# Capture times the loader can use: 'yyyy:MM:dd HH:mm:ss' exactly, with a real
# calendar date and time of day.
CAPTURE_TIME_PATTERN = r"^[0-9]{4}:[0-9]{2}:[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def usable_capture_time(text) -> F.Column:
    t = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_timestamp(t, F.lit("yyyy:MM:dd HH:mm:ss"))
    return F.coalesce(t.rlike(CAPTURE_TIME_PATTERN) & parsed.isNotNull(), F.lit(False))


def exif_record_issues(records: DataFrame) -> DataFrame:
    """Per source_file and issue, the number of export rows with that issue.

    Identical rows are grouped first (one row per distinct record with its
    copy count), so the repeated-row test needs no second pass.
    """
    cols = ["source_file", "gps_latitude", "gps_longitude", "date_time_original"]
    distinct = records.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    lat, lon = F.col("gps_latitude"), F.col("gps_longitude")
    missing_lat = lat.isNull() | F.isnan(lat)
    missing_lon = lon.isNull() | F.isnan(lon)
    issues = F.array(
        F.when(F.coalesce(missing_lat, F.lit(True)), F.lit("missing_latitude")),
        F.when(F.coalesce(missing_lon, F.lit(True)), F.lit("missing_longitude")),
        F.when(F.coalesce((lat == 0) & (lon == 0), F.lit(False)), F.lit("zero_position")),
        F.when(~usable_capture_time("date_time_original"), F.lit("bad_capture_time")),
        F.when(F.col("n") > 1, F.lit("repeated_row")),
    )
    found = distinct.select(
        "source_file", "n", F.explode(F.filter(issues, lambda i: i.isNotNull())).alias("issue")
    )
    return found.groupBy("source_file", "issue").agg(F.sum("n").cast("bigint").alias("rows"))


def tag_capture_periods(records: DataFrame) -> DataFrame:
    """When each tag was photographed, from a metadata export.

    Tags come from the file names (as in a load); only rows with a usable
    capture time count. Per tag: photos, first and last capture time and the
    number of distinct capture days.
    """
    when = F.try_to_timestamp(F.col("date_time_original"), F.lit("yyyy:MM:dd HH:mm:ss"))
    rows = records.select(
        tag_from_filename(basename("source_file")).alias("tag_name"),
        F.when(usable_capture_time("date_time_original"), when).alias("captured"),
    ).where((F.col("tag_name") != "") & F.col("captured").isNotNull())
    return rows.groupBy("tag_name").agg(
        F.count(F.lit(1)).alias("photos"),
        F.min("captured").alias("first_capture"),
        F.max("captured").alias("last_capture"),
        F.count_distinct(F.to_date("captured")).alias("capture_days"),
    )
