"""Batch jobs that write tables: decoding, rollups from the log, backfills and publishing.

Each job writes under a folder it is given and returns the written table read
back, so the caller sees exactly what readers of the table will see.
Writes are whole-table replacements into a new committed version
(``sources.store``), so a re-run after a failure leaves the same table and
readers never see a partial one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse import schemas
from clickpulse.operators import changelog, latest, quality, rollups
from clickpulse.sources import event_log, records, store


def write_table(df: DataFrame, root: str, spark: SparkSession, schema=None, version: int | None = None) -> DataFrame:
    """Replace the table at ``root`` by ``df`` as a new committed version and read it back."""
    if version is None:
        version = store.next_version(spark, root)
    store.write_version(df, root, version)
    return store.read_version(spark, root, schema or df.schema, version)


def read_current(spark: SparkSession, root: str, schema) -> DataFrame | None:
    """The newest committed version of a table, or None if it was never written."""
    return store.read_version(spark, root, schema)


def decode_event_log_job(spark: SparkSession, log: DataFrame, out_root: str) -> DataFrame:
    """Decode raw messages with the declared schema and write the typed event table."""
    return write_table(event_log.decode_event_log(log), out_root, spark, schemas.RAW_EVENTS)


def product_table_job(spark: SparkSession, events: DataFrame, out_root: str) -> DataFrame:
    """Write the per-product rollup of the given events as the product table (keyed by product_id)."""
    return write_table(rollups.product_analytics(events), out_root, spark, schemas.PRODUCT_ROW)


def session_table_job(spark: SparkSession, events: DataFrame, out_root: str) -> DataFrame:
    """Write the session table keyed by session_id (the last-written user wins)."""
    return write_table(rollups.user_sessions_latest(events), out_root, spark, schemas.SESSION_ROW)


def active_users_job(spark: SparkSession, events: DataFrame, out_root: str) -> DataFrame:
    """Write exact active users per minute."""
    return write_table(rollups.active_users_per_minute(events), out_root, spark, schemas.ACTIVE_USERS_ROW)


def backfill_product_table(spark: SparkSession, events: DataFrame, table_root: str) -> DataFrame:
    """Rebuild the served product table from the whole event history and swap it in.

    The new table is written as a new version folder; it becomes visible only
    when Spark commits the write, so readers see the old table or the whole new
    one.  The rollup is deterministic, so running the job twice, or again after
    a failure part-way, leaves the same table.
    """
    return product_table_job(spark, events, table_root)


def upsert_versions(spark: SparkSession, batch: DataFrame, table_root: str, keys: list[str],
                    version: int, schema) -> DataFrame:
    """Merge one batch of versions into the keyed latest table, keeping the greater seq per key.

    The batch's version number names the result, so re-running a batch rewrites
    the same folder from the same inputs and changes nothing.
    """
    current = store.read_version(spark, table_root, schema, before=version)
    merged = latest.upsert(current, batch.select(*[f.name for f in schema.fields]), keys)
    return write_table(merged, table_root, spark, schema, version)


def validate_job(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Check every event and write the validated table in one pass.

    The table is partitioned by ``valid``: ``valid=true`` is the clean table,
    ``valid=false`` the quarantine with each event's violations.  One scan
    and one write produce both, with nothing cached.  Returns (seq,
    event_type, valid, violations) of the written table.
    """
    version = store.next_version(spark, root)
    store.write_version(quality.validate(events), root, version, partition_by=["valid"])
    written = store.read_version(spark, root, quality.validated_schema(events.schema), version)
    return written.select("seq", "event_type", "valid", "violations")


def clean_events(spark: SparkSession, root: str, events_schema) -> DataFrame:
    """The clean part of the newest validated table (partition pruning on ``valid``)."""
    return (store.read_version(spark, root, quality.validated_schema(events_schema))
            .where(F.col("valid")).drop("valid", "violations"))


def quarantined_events(spark: SparkSession, root: str, events_schema) -> DataFrame:
    """The quarantined part of the newest validated table, with violations."""
    return store.read_version(spark, root, quality.validated_schema(events_schema)).where(~F.col("valid")).drop("valid")


def history_job(spark: SparkSession, versions: DataFrame, history_root: str) -> DataFrame:
    """Append a set of versions to a history table as one committed version folder."""
    return write_table(versions, history_root, spark)


def ingest_records_job(spark: SparkSession, rows: DataFrame, table_root: str, time_column: str) -> DataFrame:
    """Write decoded topic records to a serving table partitioned by the UTC date of its time column."""
    with_date = records.with_date_partition(rows, time_column)
    with_date.write.mode("append").partitionBy("date").parquet(table_root)
    return spark.read.parquet(table_root).drop("date")


def changelog_job(spark: SparkSession, events: DataFrame, history_root: str, kind: str = "product") -> DataFrame:
    """Compute per-event versions and append them to the history table."""
    versions = changelog.product_changelog(events) if kind == "product" else changelog.session_changelog(events)
    return history_job(spark, versions, history_root)
