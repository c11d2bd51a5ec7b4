"""What the streaming active-user job leaves out as late, window by window.

Spark reports only how many rows a query dropped, not which.  So the job also notes, for every
micro-batch, how many rows each window received and the newest event time.  That is enough to
know the drops exactly: a batch drops the rows of windows that had ended by the watermark
of the batch before it, and that watermark is the newest time of all batches before that one,
minus the delay.  The notes and the closed windows are one table with one write for each batch,
named by its number, so a restart neither loses a count nor adds it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions.time import minute_floor, plus_one_minute, to_millis
from clickpulse.operators.lateness import WATERMARK_DELAY_MS, late_event_report
from clickpulse.sources import store
from clickpulse.streaming.queries import _writer, active_users_stream, read_versions

#: One row for each window that a batch has rows of or closes; active_users only when it closes.
BATCH_WINDOWS = "batch long, window_start timestamp, events long, newest timestamp, active_users long"


def start_noted_active_users(events: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """The active-user job, which also notes the rows that every batch has for each window."""
    received = (events.select(to_millis("event_timestamp").alias("t")).where(F.col("t").isNotNull())
                .select(minute_floor("t").alias("window_start"), F.lit(1).cast("long").alias("events"),
                        F.col("t").alias("newest"), F.lit(None).cast("long").alias("active_users")))
    closed = active_users_stream(events).select("window_start", F.lit(0).cast("long").alias("events"),
                                                F.lit(None).cast("timestamp").alias("newest"), "active_users")

    def write(batch: DataFrame, batch_id: int) -> None:
        windows = batch.groupBy("window_start").agg(F.sum("events").alias("events"), F.max("newest").alias("newest"),
                                                    F.max("active_users").alias("active_users"))
        store.write_version(windows.select(F.lit(batch_id).cast("long").alias("batch"), "*"), root, batch_id)

    return _writer(received.unionByName(closed), checkpoint, trigger).outputMode("append").foreachBatch(write).start()


def read_batch_windows(spark: SparkSession, root: str) -> DataFrame:
    """The job's notes: what every batch received for each window, and the windows it closed."""
    return read_versions(spark, root, spark.createDataFrame([], BATCH_WINDOWS).schema)


def dropped_rows(batch_windows: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Rows dropped as late for each window that lost any, over all batches.

    The running maximum is taken over one row for each batch.
    """
    earlier = Window.orderBy("batch").rangeBetween(Window.unboundedPreceding, -2)
    watermarks = (batch_windows.groupBy("batch").agg(F.max("newest").alias("newest"))
                  .select("batch", (F.unix_millis(F.max("newest").over(earlier)) - delay_ms).alias("watermark")))
    return (batch_windows.where(F.col("events") > 0).join(watermarks, "batch")
            .where(F.unix_millis(plus_one_minute("window_start")) <= F.col("watermark"))
            .groupBy("window_start").agg(F.sum("events").alias("dropped_rows")))


def late_rows_by_window(events: DataFrame, batch_windows: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Each closed window's rows, those the stream dropped, and those a row-by-row replay finds late.

    The stream learns between batches which windows have closed, so it drops at most what the replay finds.
    """
    newest = events.agg(F.max(F.unix_millis(to_millis("event_timestamp"))).alias("newest")).first()["newest"]
    replay = late_event_report(events, delay_ms).select("window_start", "events", F.col("late_events").alias("replay_late_rows"))
    closed = F.unix_millis(plus_one_minute("window_start")) <= F.lit(newest).cast("long") - delay_ms
    return (replay.where(closed).join(dropped_rows(batch_windows, delay_ms), "window_start", "left")
            .select("window_start", "events", F.coalesce("dropped_rows", F.lit(0)).cast("long").alias("dropped_rows"), "replay_late_rows"))
