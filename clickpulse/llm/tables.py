"""Helpers the text operators share: reading tables, cutting lineage, bounded training samples."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.session import shared_dir


#: Rows and bytes handed to Python at a time.  Spark's own limits suit short rows; texts may be very long.
BATCH_ROWS, BATCH_BYTES = 1000, 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Keep batches of whole texts small enough for several Python workers beside an executor."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared folder; whoever writes there first creates it."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files every executor can read, so a lost
    executor costs its own tasks and not the whole history of the frame.
    """
    spark = df.sparkSession
    bound_batches(spark)
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hash_share(key: Column, share: float) -> Column:
    """True for about ``share`` of all keys, the same ones in every run."""
    return F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30))


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` chosen by the hash of ``key``; all of them if there are fewer."""
    bound_batches(df.sparkSession)
    total = df.count()
    return df if total <= rows else df.filter(hash_share(F.col(key), rows / total))


def bounded_sample_of_each(df: DataFrame, group: str, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each ``group`` chosen by the hash of ``key``; all of a group that has fewer."""
    bound_batches(df.sparkSession)
    large = df.groupBy(F.col(group).alias("name")).agg(F.count("*").alias("total")).filter(F.col("total") > rows).collect()
    chosen = F.lit(True)
    for name, total in large:
        chosen = F.when(F.col(group).eqNullSafe(F.lit(name)), hash_share(F.col(key), rows / total)).otherwise(chosen)
    return df.filter(chosen)
