"""The keyed table an upsert log stands for: the last published version per key.

Arrival order (``seq``) decides, not event time or the size of the totals, so
a replayed older version that arrived last wins.  ``max_by`` is a partial
aggregate: every task keeps only its newest version per key before the
shuffle, which also makes merging batches associative -- upserting a new
batch is the same aggregate over (current table UNION new versions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse import schemas


def latest_by_key(versions: DataFrame, keys: list[str], order: str = "seq", drop_null_keys: bool = True) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value, all columns unchanged.

    Rows whose key is NULL are left out, unless ``drop_null_keys`` is False,
    in which case NULL is a key value of its own.
    """
    others = [c for c in versions.columns if c not in keys]
    keyed = versions
    for k in (keys if drop_null_keys else []):
        keyed = keyed.where(F.col(k).isNotNull())
    return (keyed.groupBy(*keys)
            .agg(F.max_by(F.struct(*others), order).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]))


def latest_product_versions(updates: DataFrame) -> DataFrame:
    """Last published version of each product_id, columns as in the log."""
    return latest_by_key(updates, ["product_id"]).select("product_id", "seq", *schemas.PRODUCT_COLUMNS[1:])


def latest_session_versions(updates: DataFrame) -> DataFrame:
    """Last published version per session_id, whichever user wrote it."""
    return latest_by_key(updates, ["session_id"]).select("session_id", "seq", *schemas.SESSION_COLUMNS[1:])


def upsert(current: DataFrame | None, batch: DataFrame, keys: list[str], order: str = "seq",
           drop_null_keys: bool = True) -> DataFrame:
    """Merge a batch of versions into a keyed table, keeping the greater ``order`` per key.

    Re-applying the same batch changes nothing, and any split of a log into
    batches gives the same table as taking the latest of the whole log.
    """
    merged = batch if current is None else current.unionByName(batch.select(*current.columns))
    return latest_by_key(merged, keys, order, drop_null_keys).select(*(current.columns if current is not None else batch.columns))


LATEST_PRODUCT_VERSIONS_SQL = """
SELECT product_id, seq, product_name, product_category, view_count, cart_adds, purchases, revenue, update_time
FROM product_updates
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) = 1
"""

LATEST_SESSION_VERSIONS_SQL = """
SELECT session_id, seq, user_id, session_start, session_end, page_views, product_views, cart_adds,
       purchases, total_spent
FROM session_updates
WHERE session_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY seq DESC) = 1
"""
