"""Versioned Parquet tables: each write goes to a new folder, nothing is deleted.

A table is a folder of versions, ``v=<number>``; each write of a version goes
to its own attempt folder inside it, ``a=<unique id>``.  An attempt counts
only once Spark has committed it (its ``_SUCCESS`` marker exists), so readers
see either the previous complete version or the new complete one, never a
mix, and a job that failed part-way leaves nothing visible.  Version numbers
are chosen by the caller (a micro-batch id, or the next number for a batch
rebuild), so re-running the same step writes the same content as a new
attempt of the same version.  No earlier attempt is removed: stale attempts
are left for the table's owner to clear.

An append-only table of many versions can be compacted: its rows are written once
more to one place, and then a list of the versions they came from is committed.  From that
instant readers take the rows from there, and only versions not on the list from their
own folders.  So a version that was still being written, or comes later, is neither lost
nor read twice, whatever its number.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

VERSION = "v="
ATTEMPT = "a="
#: Where a table keeps the rows and the lists of its compactions.
MERGED_ROWS, MERGED_VERSIONS = "merged/rows", "merged/versions"
MERGED_SCHEMA = "rows string, first long, last long"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{VERSION}{version:020d}"


def _committed_attempts(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """(commit time, path) of the committed attempts under one version folder."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(p):
        if status.isDirectory() and status.getPath().getName().startswith(ATTEMPT):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append((fs.getFileStatus(marker).getModificationTime(), status.getPath().toString()))
    return sorted(found)


def version_numbers(spark: SparkSession, root: str) -> list[int]:
    """Numbers of all version folders under ``root``, committed or not, smallest first."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]
    return sorted(int(name[len(VERSION):]) for name in names if name.startswith(VERSION))


def committed_versions(spark: SparkSession, root: str, after: int | None = None) -> list[int]:
    """Version numbers with at least one committed attempt, oldest first; only those ``after`` one are looked into."""
    return [v for v in version_numbers(spark, root)
            if (after is None or v > after) and _committed_attempts(spark, version_path(root, v))]


def committed_path(spark: SparkSession, root: str, version: int) -> str | None:
    """The newest committed attempt of one version, or None."""
    attempts = _committed_attempts(spark, version_path(root, version))
    return attempts[-1][1] if attempts else None


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Newest committed version, optionally only among those older than ``before``."""
    for version in reversed(version_numbers(spark, root)):
        if (before is None or version < before) and _committed_attempts(spark, version_path(root, version)):
            return version
    return None


def write_version(df: DataFrame, root: str, version: int, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new attempt of version ``version``; returns the attempt folder.

    ``partition_by`` splits the version into one sub-folder per value, in the
    same single write.
    """
    path = f"{version_path(root, version)}/{ATTEMPT}{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_version(spark: SparkSession, root: str, schema, version: int | None = None,
                 before: int | None = None) -> DataFrame | None:
    """Read one committed version (the newest by default); None when there is none."""
    if version is None:
        version = latest_version(spark, root, before)
    if version is None:
        return None
    return spark.read.schema(schema).parquet(committed_path(spark, root, version))


def _merged(spark: SparkSession, root: str) -> tuple[str | None, list[tuple[int, int]]]:
    """The rows of the newest compaction and the versions in them, as (first, last) runs of numbers."""
    runs = read_version(spark, f"{root}/{MERGED_VERSIONS}", MERGED_SCHEMA)
    found = runs.collect() if runs is not None else []
    return (f"{root}/{MERGED_ROWS}/{found[0]['rows']}" if found else None), [(run["first"], run["last"]) for run in found]


def _joined(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs of numbers with neighbouring ones made one: [(1, 2), (3, 3), (7, 7)] gives [(1, 3), (7, 7)]."""
    joined: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if joined and first == joined[-1][1] + 1:
            joined[-1] = (joined[-1][0], last)
        else:
            joined.append((first, last))
    return joined


def _read_once(spark: SparkSession, root: str, schema, merged: str | None, versions: list[int]) -> DataFrame | None:
    frames = [spark.read.schema(schema).parquet(merged)] if merged else []
    if versions:
        paths = [committed_path(spark, root, v) for v in versions]
        frames.append(spark.read.schema(schema).option("basePath", root).parquet(*paths))
    return reduce(DataFrame.union, [frame.select(*schema.fieldNames()) for frame in frames]) if frames else None


def _versions_left(spark: SparkSession, root: str, runs: list[tuple[int, int]]) -> list[int]:
    """Committed versions that are not in a compaction; those in it are not looked into."""
    return [v for v in version_numbers(spark, root)
            if not any(first <= v <= last for first, last in runs) and _committed_attempts(spark, version_path(root, v))]


def read_all_versions(spark: SparkSession, root: str, schema) -> DataFrame | None:
    """Every committed version of an append-only table together (one attempt each).

    The table folder is the base path, so versions written with partition
    sub-folders read as one table; the version and attempt folder names are
    dropped.
    """
    root = root.rstrip("/")
    merged, runs = _merged(spark, root)
    return _read_once(spark, root, schema, merged, _versions_left(spark, root, runs))


def compact_versions(spark: SparkSession, root: str, schema, partition_by: list[str] | None = None) -> int:
    """Put all that is committed of an append-only table into one place; returns how many versions that took in.

    No row is changed, merged or moved between tasks: small files are packed together as they
    are read.  Nothing happens when fewer than two places would be put together.  A run that fails leaves
    the table as it was, and may be repeated.  Of two runs at the same time either may win.
    The folders of versions taken in are no longer read once readers that started earlier have ended.
    """
    root = root.rstrip("/")
    merged, runs = _merged(spark, root)
    versions = _versions_left(spark, root, runs)
    if len(versions) + bool(merged) < 2:
        return 0
    number = next_version(spark, f"{root}/{MERGED_VERSIONS}")
    rows = write_version(_read_once(spark, root, schema, merged, versions), f"{root}/{MERGED_ROWS}", number, partition_by)
    place = "/".join(rows.split("/")[-2:])
    taken = _joined(runs + [(v, v) for v in versions])
    write_version(spark.createDataFrame([(place, first, last) for first, last in taken], MERGED_SCHEMA),
                  f"{root}/{MERGED_VERSIONS}", number)
    return len(versions)


def next_version(spark: SparkSession, root: str) -> int:
    """The number after the newest version of any state: committed or not, or in a compaction."""
    taken = [last for _, last in _merged(spark, root)[1]]
    return max([*version_numbers(spark, root), *taken], default=0) + 1
