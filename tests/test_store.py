"""Versioned tables: only committed attempts are visible; re-writing a version adds an attempt."""

import os

import pytest

from clickpulse.session import job_dir
from clickpulse.sources import store


def test_uncommitted_attempts_are_invisible(spark):
    root = job_dir(spark, "store-test")
    df = spark.range(5)
    store.write_version(df, root, 1)
    second = store.write_version(df.where("id > 2"), root, 2)
    assert store.committed_versions(spark, root) == [1, 2]
    os.remove(os.path.join(second.replace("file:", ""), "_SUCCESS"))
    assert store.latest_version(spark, root) == 1
    assert store.read_version(spark, root, df.schema).count() == 5
    store.write_version(df.where("id > 2"), root, 2)
    assert store.read_version(spark, root, df.schema).count() == 2
    assert store.latest_version(spark, root, before=2) == 1
    assert store.next_version(spark, root) == 3
    assert store.read_all_versions(spark, root, df.schema).count() == 7


def test_rewriting_a_version_keeps_earlier_attempts(spark):
    root = job_dir(spark, "store-test")
    first = store.write_version(spark.range(3), root, 1)
    store.write_version(spark.range(3), root, 1)
    assert os.path.isdir(first.replace("file:", ""))
    assert store.read_all_versions(spark, root, spark.range(1).schema).count() == 3


def numbers(spark, root):
    return sorted(row.id for row in store.read_all_versions(spark, root, spark.range(1).schema).collect())


def test_compaction_keeps_every_row_once_at_every_step(spark, monkeypatch):
    root, schema = job_dir(spark, "store-test"), spark.range(1).schema
    for version in (1, 2, 4):
        store.write_version(spark.range(version * 10, version * 10 + 2), root, version)
    expected = [10, 11, 20, 21, 40, 41]

    write, steps = store.write_version, []

    def failing(df, path, version, partition_by=None):
        steps.append(numbers(spark, root))
        if path.endswith(store.MERGED_VERSIONS):
            raise OSError("lost while committing")
        return write(df, path, version, partition_by)

    monkeypatch.setattr(store, "write_version", failing)
    with pytest.raises(OSError):
        store.compact_versions(spark, root, schema)
    assert steps == [expected, expected] and numbers(spark, root) == expected

    def interrupted(df, path, version, partition_by=None):
        if path.endswith(store.MERGED_VERSIONS):  # others commit after the rows were read: one of them an older number
            write(spark.range(30, 32), root, 3)
            write(spark.range(50, 52), root, 5)
        return write(df, path, version, partition_by)

    monkeypatch.setattr(store, "write_version", interrupted)
    assert store.compact_versions(spark, root, schema) == 3
    expected = sorted(expected + [30, 31, 50, 51])
    assert numbers(spark, root) == expected
    monkeypatch.setattr(store, "write_version", write)
    write(spark.range(20, 22), root, 2)  # a repeated step of a version that was taken in
    assert numbers(spark, root) == expected
    assert store.compact_versions(spark, root, schema) == 2 and numbers(spark, root) == expected
    assert store.compact_versions(spark, root, schema) == 0 and store.next_version(spark, root) == 6


def test_versions_taken_in_are_not_looked_into_and_their_numbers_not_used_again(spark, monkeypatch):
    root = job_dir(spark, "store-test")
    for version in (1, 2, 3):
        store.write_version(spark.range(version), root, version)
    store.compact_versions(spark, root, spark.range(1).schema)
    looked, look = [], store._committed_attempts
    monkeypatch.setattr(store, "_committed_attempts", lambda spark, path: looked.append(path) or look(spark, path))
    assert numbers(spark, root) == [0, 0, 0, 1, 1, 2]
    assert not [path for path in looked if path.startswith(f"{root}/{store.VERSION}")]
    assert store.next_version(spark, root) == 4
    assert store._joined([(5, 6), (1, 2), (3, 3)]) == [(1, 3), (5, 6)]
