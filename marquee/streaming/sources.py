"""Streaming sources: socket lines, message-queue subscriptions, watched folders and
replays of staged table files.

Every source returns a streaming DataFrame with named columns, so the same batch
expressions (tokenising, decoding, parsing) apply unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of a message read from a queue (the Kafka source's layout).
MESSAGE_SCHEMA = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                  "timestamp TIMESTAMP, timestampType INT")


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket, stamped with their arrival time. The socket source
    cannot replay data after a failure; use it for demos, not for exactly-once jobs."""
    raw = (spark.readStream.format("socket").option("host", host).option("port", port)
           .option("includeTimestamp", True).load())
    return raw.select(F.col("value").alias("line"), F.col("timestamp").alias("arrival_ts"))


def queue_messages(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str],
                   starting_offsets: str = "earliest") -> DataFrame:
    """Messages of the given topics from a Kafka cluster (needs the Kafka connector);
    offsets are tracked in the query's checkpoint."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", starting_offsets)
            .load())


def message_lines(messages: DataFrame, topics: Sequence[str] | None = None) -> DataFrame:
    """Decode queue messages as text lines, dropping keys; keep only ``topics`` when given
    (a no-op for a source already subscribed to exactly those topics)."""
    if topics is not None:
        messages = messages.where(F.col("topic").isin(list(topics)))
    return messages.select("topic", F.col("timestamp").alias("arrival_ts"),
                           F.col("value").cast("string").alias("line"))


def replay_files(spark: SparkSession, path: str, schema_ddl: str, files_per_batch: int = 1,
                 fmt: str = "parquet") -> DataFrame:
    """Stream files as they appear under ``path`` (a folder or a glob), oldest
    modification time first, ``files_per_batch`` files per micro-batch."""
    return (spark.readStream.format(fmt).schema(schema_ddl)
            .option("maxFilesPerTrigger", files_per_batch).load(path))


def watched_text_files(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Lines of text files landing in a watched folder, with each file's landing
    (modification) time and path."""
    raw = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(path)
    return raw.select(F.col("value").alias("line"),
                      F.col("_metadata.file_modification_time").alias("file_time"),
                      F.col("_metadata.file_path").alias("file_path"))
