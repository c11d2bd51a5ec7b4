"""Late rows by window: the counts must add up to what Spark's own progress reports say."""

import random

from pyspark.sql import functions as F

from clickpulse.operators import lateness
from clickpulse.session import job_dir
from clickpulse.sources import tables
from clickpulse.streaming import jobs, late_rows, queries
from tests.helpers import events_frame


def made_up_rows(parts=5, each=60):
    """Events over some twenty minutes, a third of them late by up to ten, some without a time or a user."""
    chosen, rows = random.Random(3), []
    for seq in range(parts * each):
        second = seq * 4 - (chosen.randrange(600) if chosen.random() < 0.33 else 0)
        time = None if second < 0 else f"{second // 3600:02}:{second // 60 % 60:02}:{second % 60:02}"
        rows.append((seq, f"e{seq}", time, "page_view", chosen.choice(["u1", "u2", None]), "s", None, None, None, None, None, None))
    return [rows[i:i + each] for i in range(0, len(rows), each)]


def test_dropped_rows_add_up_to_the_progress_reports_across_restarts(spark):
    root, parts = job_dir(spark, "late-rows-test"), made_up_rows()
    for part in parts:
        events_frame(spark, part).coalesce(1).write.mode("append").parquet(tables.table_path(root, "raw_events"))
        report = jobs.late_rows_dropped(spark, root, root=f"{root}/job")
    rows = report.collect()
    reported = spark.read.parquet(f"{root}/job/late_rows")
    assert reported.count() == len(parts)
    total = reported.agg(F.sum("rows_dropped_by_watermark")).first()[0]
    assert sum(row.dropped_rows for row in rows) == total > 0
    assert all(0 <= row.dropped_rows <= row.replay_late_rows <= row.events for row in rows)
    replay = lateness.late_event_report(tables.raw_events(spark, root)).agg(F.sum("late_events")).first()[0]
    assert sum(row.replay_late_rows for row in rows) == replay

    # the windows it closes are those of the plain job over the same batches
    closed = late_rows.read_batch_windows(spark, f"{root}/job/windows").where("active_users IS NOT NULL")
    events = tables.read_stream(spark, root, "raw_events", max_files_per_trigger=1)
    jobs._await(queries.start_active_users(events, f"{root}/plain", f"{root}/plain_checkpoint"))
    plain = spark.read.parquet(f"{root}/plain")
    assert closed.count() == closed.select("window_start").distinct().count() == plain.count() > 0


def test_a_log_without_times_has_no_windows(spark):
    root = job_dir(spark, "late-rows-test")
    row = (1, "e", None, "page_view", "u", "s", None, None, None, None, None, None)
    events_frame(spark, [row]).write.parquet(tables.table_path(root, "raw_events"))
    assert jobs.late_rows_dropped(spark, root, root=f"{root}/job").count() == 0
