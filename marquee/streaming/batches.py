"""Running streaming queries and writing their micro-batches idempotently.

Per-batch outputs go to a folder named after the batch id and are written with
overwrite, so a micro-batch replayed after a failure or restart replaces its earlier
output instead of adding to it (exactly-once results from at-least-once execution).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marquee.sources.views import read_if_present


def batch_folder(out_path: str, batch_id: int) -> str:
    return f"{out_path}/batch-{batch_id:012d}"


def write_batch(df: DataFrame, out_path: str, batch_id: int) -> str:
    folder = batch_folder(out_path, batch_id)
    df.write.mode("overwrite").parquet(folder)
    return folder


def read_batches(spark: SparkSession, out_path: str, schema_ddl: str) -> DataFrame:
    """Every batch written under ``out_path`` (empty when none was written)."""
    return read_if_present(spark, f"{out_path}/batch-*", schema_ddl)


def per_batch(out_path: str, transform: Callable[[DataFrame], DataFrame]
              ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler writing ``transform(batch)`` to the batch's folder."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch), out_path, batch_id)

    return handle


@contextmanager
def _state_per_core(spark: SparkSession) -> Iterator[None]:
    """Give the state of streams started and run meanwhile one partition per core at most.

    Every partition of the state is saved with every micro-batch, however few rows it got.
    The number is fixed when a checkpoint is first used.
    """
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(usual), max(2, spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        spark.conf.set(setting, usual)


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything currently available, then stop (``availableNow``).

    Progress is kept in ``checkpoint``; running again on the same checkpoint resumes
    after the last committed batch.
    """
    with _state_per_core(SparkSession.active()):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def run_live(writer: DataStreamWriter, checkpoint: str, interval: str) -> StreamingQuery:
    """Start a long-running query with a fixed micro-batch interval, e.g. '2 seconds'."""
    return (writer.option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval).start())
