"""Streaming jobs over viewport events read in arrival (received_at) order.

Each job is a foreachBatch handler whose work per micro-batch is ordinary
DataFrame code (shuffles, windows, session windows), with its state in
versioned tables (see :mod:`spraymap.streaming.state`). Rules that depend on
arrival order are evaluated exactly inside a batch, and the few numbers
carried between batches (the greatest event time seen so far, counters) are
stored as one-row tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spraymap.functions import is_coordinate
from spraymap.operators.viewports import DEBOUNCE_GAP_MS, DELIVERY_ORDER, greatest_earlier_ts
from spraymap.schema import VIEWPORT_EVENT_COLUMNS, VIEWPORT_EVENTS_SCHEMA
from spraymap.streaming.state import VersionedState, per_batch, read_output, write_batch_output

LAST_EVENT = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("north", T.DoubleType()),
        T.StructField("south", T.DoubleType()),
        T.StructField("east", T.DoubleType()),
        T.StructField("west", T.DoubleType()),
    ]
)
OPEN_BURSTS = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("burst_start", T.TimestampType()),
        T.StructField("last", LAST_EVENT),
        T.StructField("events", T.LongType()),
    ]
)
COUNTED_IDS = T.StructType([T.StructField("event_id", T.LongType())])
CLOCK = T.StructType(
    [T.StructField("max_us", T.LongType()), T.StructField("late", T.LongType())]
)
BURSTS = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("north", T.DoubleType()),
        T.StructField("south", T.DoubleType()),
        T.StructField("east", T.DoubleType()),
        T.StructField("west", T.DoubleType()),
        T.StructField("burst_start", T.TimestampType()),
        T.StructField("events", T.LongType()),
    ]
)


def _start(stream: DataFrame, handler, checkpoint: str, name: str, trigger_once: bool) -> StreamingQuery:
    writer = (
        stream.writeStream.foreachBatch(per_batch(handler))
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def _us(c) -> F.Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def _bursts_out(df: DataFrame) -> DataFrame:
    return df.select(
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


class DebounceStream:
    """Debounce viewport events continuously with an event-time watermark.

    An event is dropped as late when its ts is more than ``delay`` before the
    greatest ts among events received strictly earlier (evaluated exactly,
    also inside a micro-batch); dropped events are counted. A burst is
    emitted once, when no event that the watermark still admits could join
    it: its last ts + gap is below (greatest ts so far - delay).

    The ids of all counted events are kept, as an event may be delivered again
    at any time. Each batch adds its own and reads those between its least and
    greatest id; files outside that range are skipped by their statistics.
    """

    def __init__(self, root: str, delay_hours: float = 12.0, gap_ms: int = DEBOUNCE_GAP_MS):
        self.root = root
        self.delay_us = int(delay_hours * 3600 * 1_000_000)
        self.gap_us = gap_ms * 1000
        self.output = os.path.join(root, "bursts")
        self.counted = os.path.join(root, "counted-ids")

    def start(self, events_stream: DataFrame, trigger_once: bool = True) -> StreamingQuery:
        return _start(events_stream, self._batch, os.path.join(self.root, "checkpoint"), "debounce_viewports", trigger_once)

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        st = VersionedState(spark, self.root)
        version = 2 * batch_id  # The odd number after it is for a flush between this batch and the next.
        clock = st.read("clock", version, CLOCK).collect()
        prev_max = clock[0]["max_us"] if clock else None
        late_before = int(clock[0]["late"]) if clock else 0

        rows = batch.select(*VIEWPORT_EVENT_COLUMNS).persist()
        earlier = greatest_earlier_ts(rows)
        if prev_max is not None:
            earlier = earlier.withColumn(
                "prev_max_ts", F.greatest(F.col("prev_max_ts"), F.timestamp_micros(F.lit(prev_max)))
            )
        judged = rows.join(earlier, "received_at", "left")
        is_late = F.coalesce(_us("prev_max_ts") - _us("ts") > self.delay_us, F.lit(False))
        judged = judged.withColumn("_late", is_late).persist()
        stats = judged.agg(
            F.max(_us("ts")).alias("mx"), F.count_if("_late").alias("late"),
            F.min("event_id").alias("low"), F.max("event_id").alias("high"),
        ).collect()[0]
        new_max = max([t for t in (prev_max, stats["mx"]) if t is not None], default=None)
        late_total = late_before + int(stats["late"])

        kept = judged.where(~F.col("_late")).drop("_late", "prev_max_ts")
        firsts = kept.groupBy("event_id").agg(
            F.min_by(F.struct(*VIEWPORT_EVENT_COLUMNS), F.struct(*DELIVERY_ORDER)).alias("e")
        ).select("e.*")
        counted = read_output(spark, self.counted, COUNTED_IDS, before_batch=version)
        counted = counted.where(F.col("event_id").between(F.lit(stats["low"]), F.lit(stats["high"])))
        fresh = firsts.join(counted, "event_id", "left_anti").persist()

        last = F.struct("ts", "event_id", "north", "south", "east", "west")
        as_bursts = fresh.select(
            "session_id", F.col("ts").alias("burst_start"), last.alias("last"), F.lit(1).cast("bigint").alias("events")
        )
        open_before = st.read("open", version, OPEN_BURSTS)
        pieces = open_before.unionByName(as_bursts)
        reach = F.concat((_us("last.ts") - _us("burst_start") + F.lit(self.gap_us)).cast("string"), F.lit(" microseconds"))
        merged = (
            pieces.groupBy("session_id", F.session_window("burst_start", reach))
            .agg(F.min("burst_start").alias("burst_start"), F.max("last").alias("last"), F.sum("events").alias("events"))
            .drop("session_window")
            .persist()
        )
        watermark_us = None if new_max is None else int(new_max) - self.delay_us
        closes = F.lit(False) if watermark_us is None else (_us("last.ts") + F.lit(self.gap_us) < F.lit(watermark_us))
        write_batch_output(_bursts_out(merged.where(closes)), self.output, version)
        st.write("open", version, merged.where(~closes).select(*[f.name for f in OPEN_BURSTS.fields]))
        write_batch_output(fresh.select("event_id"), self.counted, version)
        st.write("clock", version, spark.createDataFrame([(new_max, late_total)], CLOCK))
        for df in (rows, judged, fresh, merged):
            df.unpersist()

    def flush(self, spark: SparkSession) -> None:
        """Closes and emits every open burst, while the stream is stopped; later events open new ones."""
        st = VersionedState(spark, self.root)
        last = st.last_version("clock")
        if last is None:
            return
        open_now = st.read("open", last + 1, OPEN_BURSTS)
        write_batch_output(_bursts_out(open_now), self.output, last + 1)
        st.write("open", last + 1, spark.createDataFrame([], OPEN_BURSTS))

    def late_count(self, spark: SparkSession) -> int:
        rows = VersionedState(spark, self.root).latest("clock", CLOCK).collect()
        return int(rows[0]["late"]) if rows else 0

    def result(self, spark: SparkSession) -> DataFrame:
        return read_output(spark, self.output, BURSTS)


KEPT_STATE = T.StructType(
    [T.StructField("event_id", T.LongType()), T.StructField("kept_at", T.TimestampType())]
)


class DedupeStream:
    """Drop redelivered viewport events, keeping the first delivery of each id.

    A delivery is kept when no delivery of the same event_id was kept at most
    ``delay`` earlier (by received_at); among deliveries with equal received_at
    the smallest ts is taken. State holds, per event_id, the arrival time of
    its last kept delivery, and forgets ids whose last kept delivery is more
    than ``delay`` older than the newest arrival: they can no longer block one.
    """

    def __init__(self, root: str, delay_hours: float = 24.0):
        self.root = root
        self.delay_us = int(delay_hours * 3600 * 1_000_000)
        self.output = os.path.join(root, "events")

    def start(self, events_stream: DataFrame, trigger_once: bool = True) -> StreamingQuery:
        return _start(events_stream, self._batch, os.path.join(self.root, "checkpoint"), "dedupe_viewport_events", trigger_once)

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        st = VersionedState(spark, self.root)
        kept_state = st.read("kept", batch_id, KEPT_STATE)
        rows = batch.select(*VIEWPORT_EVENT_COLUMNS)
        # Per event_id: its deliveries in arrival order (one per received_at,
        # the smallest ts), folded left to right keeping a delivery when it is
        # more than the delay after the last kept one.
        one_per_arrival = rows.groupBy("event_id", "received_at").agg(
            F.min_by(F.struct(*VIEWPORT_EVENT_COLUMNS), F.struct(*DELIVERY_ORDER[1:])).alias("d")
        )
        per_id = one_per_arrival.groupBy("event_id").agg(
            F.array_sort(F.collect_list(F.struct(F.unix_micros("received_at").alias("r"), F.col("d")))).alias("ds")
        )
        per_id = per_id.join(kept_state, "event_id", "left")
        start = F.struct(
            F.coalesce(F.unix_micros("kept_at"), F.lit(None).cast("bigint")).alias("last"),
            F.array().cast(T.ArrayType(per_id.schema["ds"].dataType.elementType)).alias("out"),
        )
        delay = self.delay_us

        def step(acc, d):
            keep = acc["last"].isNull() | (d["r"] - acc["last"] > F.lit(delay))
            return F.struct(
                F.when(keep, d["r"]).otherwise(acc["last"]).alias("last"),
                F.when(keep, F.concat(acc["out"], F.array(d))).otherwise(acc["out"]).alias("out"),
            )

        folded = per_id.select("event_id", F.aggregate("ds", start, step).alias("f"))
        folded = folded.persist()
        out = folded.select(F.explode("f.out").alias("k")).select("k.d.*")
        write_batch_output(out.select(*VIEWPORT_EVENT_COLUMNS), self.output, batch_id)
        newest = rows.agg(F.max(F.unix_micros("received_at"))).first()[0]
        updated = folded.where(F.col("f.last").isNotNull()).select(
            "event_id", F.timestamp_micros("f.last").alias("kept_at")
        )
        state = kept_state.join(updated.select("event_id"), "event_id", "left_anti").unionByName(updated)
        if newest is not None:
            limit = F.lit(int(newest) - delay)
            state = state.where(F.unix_micros("kept_at") >= limit)
        st.write("kept", batch_id, state)
        folded.unpersist()

    def result(self, spark: SparkSession) -> DataFrame:
        return read_output(spark, self.output, VIEWPORT_EVENTS_SCHEMA)


def box_problem() -> F.Column:
    """Why a viewport box is invalid (NULL when valid): the first reason that applies."""
    edges = [F.col(c) for c in ("north", "south", "east", "west")]
    missing = ~(is_coordinate(edges[0]) & is_coordinate(edges[1]) & is_coordinate(edges[2]) & is_coordinate(edges[3]))
    inverted = (F.col("south") >= F.col("north")) | (F.col("west") >= F.col("east"))
    out_of_range = (F.col("south") < -90) | (F.col("north") > 90) | (F.col("west") < -180) | (F.col("east") > 180)
    return (
        F.when(missing, F.lit("missing_edge"))
        .when(inverted, F.lit("inverted_box"))
        .when(out_of_range, F.lit("out_of_range"))
    )


STORED_EVENT = T.StructType([*VIEWPORT_EVENTS_SCHEMA.fields, T.StructField("reason", T.StringType())])


class ViewportIngestStream:
    """Store the event stream with a fixed schema, once per event_id.

    Valid events go to the events table, invalid ones (with a reason) to the
    quarantine table. The first delivery of an id (earliest received_at, then
    smallest ts) is the one stored; ids already stored are skipped, so replays
    and redeliveries never store an event twice.
    """

    def __init__(self, root: str):
        self.root = root
        self.events = os.path.join(root, "events")
        self.quarantine = os.path.join(root, "quarantine")

    def start(self, events_stream: DataFrame, trigger_once: bool = True) -> StreamingQuery:
        fixed = events_stream.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in VIEWPORT_EVENTS_SCHEMA.fields]
        )
        return _start(fixed, self._batch, os.path.join(self.root, "checkpoint"), "ingest_viewport_stream", trigger_once)

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = batch.groupBy("event_id").agg(
            F.min_by(F.struct(*VIEWPORT_EVENT_COLUMNS), F.struct(*DELIVERY_ORDER)).alias("e")
        ).select("e.*")
        stored = (
            read_output(spark, self.events, STORED_EVENT, before_batch=batch_id)
            .select("event_id")
            .unionByName(
                read_output(spark, self.quarantine, STORED_EVENT, before_batch=batch_id).select("event_id")
            )
        )
        fresh = firsts.join(stored, "event_id", "left_anti").withColumn("reason", box_problem()).persist()
        write_batch_output(fresh.where(F.col("reason").isNull()), self.events, batch_id)
        write_batch_output(fresh.where(F.col("reason").isNotNull()), self.quarantine, batch_id)
        fresh.unpersist()

    def result(self, spark: SparkSession) -> DataFrame:
        return read_output(spark, self.events, STORED_EVENT).unionByName(
            read_output(spark, self.quarantine, STORED_EVENT)
        )


CURRENT = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("last", LAST_EVENT),
        T.StructField("updates", T.LongType()),
    ]
)
SESSION_IDS = T.StructType([T.StructField("session_id", T.LongType()), T.StructField("event_id", T.LongType())])


class SessionViewportStream:
    """Upsert one row per session with its latest viewport by (ts, event_id).

    Late or redelivered events never overwrite a newer row. ``updates`` counts
    the distinct event_ids seen for the session.
    """

    def __init__(self, root: str):
        self.root = root

    def start(self, events_stream: DataFrame, trigger_once: bool = True) -> StreamingQuery:
        return _start(events_stream, self._batch, os.path.join(self.root, "checkpoint"), "session_current_viewport", trigger_once)

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        st = VersionedState(spark, self.root)
        current = st.read("table", batch_id, CURRENT)
        ids = st.read("ids", batch_id, SESSION_IDS)
        pairs = batch.select("session_id", "event_id").distinct()
        new_ids = pairs.join(ids, ["session_id", "event_id"], "left_anti").persist()
        counts = new_ids.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
        # Of deliveries with equal (ts, event_id), the one that arrived first stands for all.
        arrived = F.expr("-unix_micros(received_at)") if "received_at" in batch.columns else F.lit(0)
        latest = batch.groupBy("session_id").agg(
            F.max_by(
                F.struct("ts", "event_id", "north", "south", "east", "west"), F.struct("ts", "event_id", arrived)
            ).alias("cand")
        )
        touched = latest.join(counts, "session_id", "left").join(current, "session_id", "left")
        is_later = F.struct("cand.ts", "cand.event_id") > F.struct("last.ts", "last.event_id")
        best = F.when(F.col("last").isNull() | is_later, F.col("cand")).otherwise(F.col("last"))
        upd = touched.select(
            "session_id",
            best.alias("last"),
            (F.coalesce("updates", F.lit(0)) + F.coalesce("n", F.lit(0))).cast("bigint").alias("updates"),
        )
        table = current.join(upd.select("session_id"), "session_id", "left_anti").unionByName(upd)
        st.write("table", batch_id, table)
        st.write("ids", batch_id, ids.unionByName(new_ids))
        new_ids.unpersist()

    def result(self, spark: SparkSession) -> DataFrame:
        t = VersionedState(spark, self.root).latest("table", CURRENT)
        return t.select(
            "session_id",
            F.col("last.event_id").alias("event_id"),
            F.col("last.ts").alias("ts"),
            F.col("last.north").alias("north"),
            F.col("last.south").alias("south"),
            F.col("last.east").alias("east"),
            F.col("last.west").alias("west"),
            "updates",
        )


def read_event_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """The viewport event files arriving in ``folder`` as a stream (fixed schema)."""
    return (
        spark.readStream.schema(VIEWPORT_EVENTS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


__all__ = [
    "DebounceStream",
    "DedupeStream",
    "SessionViewportStream",
    "ViewportIngestStream",
    "box_problem",
    "read_event_stream",
]
