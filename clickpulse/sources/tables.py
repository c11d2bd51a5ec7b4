"""Readers for the stored tables, each with its declared schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse import schemas
from clickpulse.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table by name from a folder of Parquet tables.

    The declared schema is applied, so column pruning and filter pushdown reach
    the Parquet scan and a missing column is an error rather than a surprise.
    """
    use_utc(spark)
    reader = spark.read
    schema = schemas.TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_events")


def event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_log")


def product_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_updates")


def session_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_updates")


def sink_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sink_records")


#: Files a micro-batch takes at most; the others wait for the next one.
MAX_FILES_PER_TRIGGER = 1000


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Read a stored table as a stream of its files, oldest first.

    A table may be a single Parquet file or a folder of them.  Spark takes a single
    file as a stream only through a pattern, so the last letter of the name is one;
    it matches that name alone.
    """
    use_utc(spark)
    reader = (spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
              .option("basePath", data_dir.rstrip("/"))
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(data_dir, name)[:-1] + "[t]")


def read_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """A folder of text files with one JSON message per line, as a stream of (payload).

    Files are taken oldest first.  Plain text carries no log position, so
    decoding keeps every message and its ``seq`` is NULL.
    """
    use_utc(spark)
    reader = spark.readStream.format("text").option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).withColumnRenamed("value", "payload").select("payload")


def topic_partitions(spark: SparkSession, path: str) -> list[int]:
    """The partitions of a stored topic: the numbers of its ``partition=<n>`` folders."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [status.getPath().getName() for status in found if status.isDirectory()]
    return sorted(int(name.removeprefix("partition=")) for name in names if name.startswith("partition="))


def read_partitioned_topic(spark: SparkSession, path: str, partitions: list[int] | None = None,
                           max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """A stored topic of several partitions as one stream of (partition, seq, payload), each from its earliest offset.

    The topic is a folder for each partition, ``partition=<n>``, of Parquet files with
    ``seq``, the record's offset in that partition, and ``payload``.  Every partition is a
    source of its own, so a query's checkpoint holds the progress of each, and every
    micro-batch takes files from all of them.  A checkpoint belongs to the partitions it
    was started with: follow added ones by a query of their own, naming them in
    ``partitions``; both can write to the same table.
    """
    use_utc(spark)
    streams = []
    for number in topic_partitions(spark, path) if partitions is None else partitions:
        reader = spark.readStream.schema("seq long, payload string").option("latestFirst", "false")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        streams.append(reader.parquet(f"{path}/partition={number}").select(F.lit(number).alias("partition"), "seq", "payload"))
    if not streams:
        raise ValueError(f"no partitions in {path}")
    return reduce(DataFrame.union, streams)


def read_kafka_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The event topic from its earliest offset as (partition, seq, logged_at, payload).

    ``seq`` is the record's offset within its ``partition``.  Needs Spark's Kafka
    connector on the classpath.
    """
    use_utc(spark)
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .load()
            .select("partition", F.col("offset").alias("seq"), F.col("timestamp").alias("logged_at"),
                    F.col("value").cast("string").alias("payload")))
