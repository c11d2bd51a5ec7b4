"""Keyed tables kept as an append-only log of versions plus periodic snapshots.

An upsert stream publishes new versions of keys; the keyed table is the
newest version per key.  Writing the table again after every micro-batch
would cost the whole table each time, so instead:

* every batch appends only its own versions to the log (the history table),
  as version ``batch_id`` of a versioned folder (``sources.store``);
* every few batches a compaction writes a snapshot: the newest version per
  key over the previous snapshot and the log since;
* a reader takes the newest version per key over the newest snapshot and the
  log versions after it -- one aggregate that combines map-side.

Nothing is rewritten in place and nothing is deleted, so a re-run of a batch
only adds another attempt of the same version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators.latest import latest_by_key
from clickpulse.sources import store


def _parts(spark: SparkSession, log_root: str, snapshot_root: str, schema, before: int | None):
    snap = store.latest_version(spark, snapshot_root, before)
    frames = []
    if snap is not None:
        frames.append(store.read_version(spark, snapshot_root, schema, snap))
    tail = [v for v in store.committed_versions(spark, log_root, after=snap) if before is None or v < before]
    paths = [store.committed_path(spark, log_root, v) for v in tail]
    if paths:
        frames.append(spark.read.schema(schema).parquet(*paths))
    return frames


def read_latest(spark: SparkSession, log_root: str, snapshot_root: str, keys: list[str], schema,
                order: str = "seq", before: int | None = None, drop_null_keys: bool = True) -> DataFrame | None:
    """Newest version per key over the newest snapshot and the log after it.

    ``before`` reads the table as it stood before that batch (a batch being
    re-run after a failure must not see its own earlier attempt).
    """
    frames = _parts(spark, log_root, snapshot_root, schema, before)
    if not frames:
        return None
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.unionByName(frame)
    return latest_by_key(merged, keys, order, drop_null_keys).select(*schema.fieldNames())


def compact(spark: SparkSession, log_root: str, snapshot_root: str, keys: list[str], schema, upto: int,
            order: str = "seq", drop_null_keys: bool = True) -> None:
    """Write the snapshot covering every log version up to and including ``upto``."""
    current = read_latest(spark, log_root, snapshot_root, keys, schema, order, upto + 1, drop_null_keys)
    if current is not None:
        store.write_version(current, snapshot_root, upto)
