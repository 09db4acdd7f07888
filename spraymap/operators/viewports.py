"""Viewport events: deduplication, debouncing into bursts, lateness and box stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spraymap.functions import valid_box
from spraymap.schema import VIEWPORT_EVENT_COLUMNS

# Events of a session at most this far apart belong to one burst (inclusive).
DEBOUNCE_GAP_MS = 500

# Width of the time buckets that split a session before sessionizing, so that
# one very busy session (a kiosk) is spread over many tasks.
SESSION_BUCKET_MINUTES = 60

BURST_COLUMNS = [
    "session_id", "event_id", "ts", "north", "south", "east", "west", "burst_start", "events",
]


# Order among deliveries of one event: earliest received_at, then smallest ts;
# remaining ties (same arrival and time, different payload) go to the smaller
# edges, NULLs first, so the choice never depends on partitioning.
DELIVERY_ORDER = ["received_at", "ts", "north", "south", "east", "west"]


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per event_id: its delivery with the earliest received_at, then smallest ts."""
    cols = [c for c in VIEWPORT_EVENT_COLUMNS if c in events.columns]
    best = F.min_by(F.struct(*cols), F.struct(*DELIVERY_ORDER))
    return events.groupBy("event_id").agg(best.alias("e")).select("e.*")


def _interval_us(micros) -> F.Column:
    return F.concat(micros.cast("string"), F.lit(" microseconds"))


def debounce(events: DataFrame, gap_ms: int = DEBOUNCE_GAP_MS, bucket_minutes: int = SESSION_BUCKET_MINUTES) -> DataFrame:
    """The last viewport of every burst of each session (events deduplicated first).

    Two stages keep a hot session from landing in one task:
    1. session windows within (session, time bucket) give partial bursts;
    2. only the first and last partial burst of each bucket can continue into a
       neighbouring bucket, so just those are stitched with a session window
       whose gap per row is (last - start) + gap; the others are final.
    """
    e = first_deliveries(events)
    gap_us = gap_ms * 1000
    last = F.struct("ts", "event_id", "north", "south", "east", "west")
    bucket = F.floor(F.unix_micros("ts") / F.lit(bucket_minutes * 60 * 1_000_000))
    partial = (
        e.withColumn("_bucket", bucket)
        .groupBy("session_id", "_bucket", F.session_window("ts", f"{gap_ms} milliseconds"))
        .agg(
            F.min("ts").alias("burst_start"),
            F.max(last).alias("last"),
            F.count(F.lit(1)).alias("events"),
        )
        .drop("session_window")
    )
    in_bucket = Window.partitionBy("session_id", "_bucket")
    partial = partial.withColumn(
        "_edge",
        (F.col("burst_start") == F.min("burst_start").over(in_bucket))
        | (F.col("burst_start") == F.max("burst_start").over(in_bucket)),
    )
    final = partial.where(~F.col("_edge")).select("session_id", "burst_start", "last", "events")
    reach = _interval_us(F.unix_micros("last.ts") - F.unix_micros("burst_start") + F.lit(gap_us))
    stitched = (
        partial.where(F.col("_edge"))
        .groupBy("session_id", F.session_window("burst_start", reach))
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("last").alias("last"),
            F.sum("events").alias("events"),
        )
        .drop("session_window")
    )
    bursts = final.unionByName(stitched)
    return bursts.select(
        "session_id",
        F.col("last.event_id").alias("event_id"),
        F.col("last.ts").alias("ts"),
        F.col("last.north").alias("north"),
        F.col("last.south").alias("south"),
        F.col("last.east").alias("east"),
        F.col("last.west").alias("west"),
        "burst_start",
        F.col("events").cast("bigint").alias("events"),
    )


def session_burst_stats(events: DataFrame, bursts: DataFrame) -> DataFrame:
    """Per session: deliveries, distinct events, bursts, time span and largest burst."""
    raw = events.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("event_id").alias("events"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    per = bursts.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("bursts"), F.max("events").alias("max_burst_events")
    )
    return raw.join(per, "session_id", "left").select(
        "session_id",
        "deliveries",
        "events",
        F.coalesce("bursts", F.lit(0)).cast("bigint").alias("bursts"),
        "first_ts",
        "last_ts",
        F.col("max_burst_events").cast("bigint").alias("max_burst_events"),
    )


def box_size_quantiles(bursts: DataFrame, qs=(0.1, 0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of box width and height over valid boxes.

    percentile_approx merges per-partition sketches; relative rank error is
    about 1/accuracy.
    """
    boxes = bursts.where(valid_box("north", "south", "east", "west"))
    qlist = list(qs)
    agg = boxes.agg(
        F.percentile_approx(F.col("east") - F.col("west"), qlist, accuracy).alias("w"),
        F.percentile_approx(F.col("north") - F.col("south"), qlist, accuracy).alias("h"),
    )
    qarr = F.array(*[F.lit(float(q)) for q in qlist])
    return agg.select(F.explode(F.arrays_zip(qarr.alias("q"), F.col("w"), F.col("h"))).alias("r")).select(
        F.col("r.q").alias("q"), F.col("r.w").alias("width"), F.col("r.h").alias("height")
    )


def greatest_earlier_ts(events: DataFrame, bucket_minutes: int = SESSION_BUCKET_MINUTES) -> DataFrame:
    """For each distinct received_at, the greatest ts among deliveries received strictly earlier.

    A running maximum in arrival order, in two levels so no task holds the
    whole table: per time bucket (a table with one row per bucket), then within
    each bucket over the distinct arrival times only.
    """
    per_arrival = events.groupBy("received_at").agg(F.max("ts").alias("mx"))
    bucket = F.floor(F.unix_micros("received_at") / F.lit(bucket_minutes * 60 * 1_000_000))
    per_arrival = per_arrival.withColumn("_bucket", bucket)
    per_bucket = per_arrival.groupBy("_bucket").agg(F.max("mx").alias("bmx"))
    # One row per time bucket: bounded by the time span, not by the data volume.
    before_bucket = per_bucket.select(
        "_bucket",
        F.max("bmx").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("pmx"),
    )
    within = Window.partitionBy("_bucket").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_arrival.withColumn("wmx", F.max("mx").over(within)).join(before_bucket, "_bucket")
    return earlier.select("received_at", F.greatest("pmx", "wmx").alias("prev_max_ts"))


def late_events(events: DataFrame, delay_minutes: float = 10.0) -> DataFrame:
    """First deliveries whose ts is more than the delay before the greatest ts seen earlier."""
    firsts = first_deliveries(events)
    prev = greatest_earlier_ts(events)
    delay_us = int(delay_minutes * 60 * 1_000_000)
    j = firsts.join(prev, "received_at")
    behind_us = F.unix_micros("prev_max_ts") - F.unix_micros("ts")
    return j.where(behind_us > delay_us).select(
        "event_id",
        "session_id",
        "ts",
        "received_at",
        F.floor(behind_us / 1000).cast("bigint").alias("lateness_ms"),
    )
