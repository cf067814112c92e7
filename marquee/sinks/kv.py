"""Key-value sinks written from executors, one client connection per partition.

Writes are upserts keyed by a deterministic key, so a retried task or a replayed
micro-batch rewrites the same entries with the same values and never duplicates them.
The client is made by a factory on the executor, never shipped from the driver.
"""

from __future__ import annotations

import os
import sys
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import Protocol
from urllib.parse import quote

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Code in this module runs on executors. Shipping it by value lets executors run it
# without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class KeyValueClient(Protocol):
    def set_many(self, items: list[tuple[str, str]]) -> None: ...

    def close(self) -> None: ...


class FolderStoreClient:
    """A key-value store kept as files of many entries in a shared POSIX folder.

    Every batch becomes one file of ``key time value`` lines, moved into place once it is
    complete. Reading takes the newest value of each key, so repeated writes are harmless.
    """

    def __init__(self, folder: str):
        self.folder = folder
        os.makedirs(folder, exist_ok=True)

    def set_many(self, items: list[tuple[str, str]]) -> None:
        name = uuid.uuid4().hex
        tmp = os.path.join(self.folder, f".tmp-{name}")
        with open(tmp, "w", encoding="utf-8") as out:
            for key, value in items:
                out.write(f"{quote(key, safe='')} {time.time_ns()} {quote(value, safe='')}\n")
        os.replace(tmp, os.path.join(self.folder, f"entries-{name}"))

    def close(self) -> None:
        pass


class RedisStoreClient:
    """``SET key value`` through a pipelined Redis connection (needs the redis package)."""

    def __init__(self, host: str, port: int = 6379, db: int = 0):
        import redis
        self.conn = redis.Redis(host=host, port=port, db=db)

    def set_many(self, items: list[tuple[str, str]]) -> None:
        pipe = self.conn.pipeline(transaction=False)
        for key, value in items:
            pipe.set(key, value)
        pipe.execute()

    def close(self) -> None:
        self.conn.close()


def folder_store(folder: str) -> Callable[[], KeyValueClient]:
    """A store in ``folder``, which every executor must reach through its file system."""
    folder = folder[len("file:"):] if folder.startswith("file:") else folder
    if "://" in folder:
        raise ValueError(f"a folder store needs a mounted path, not {folder}")
    return lambda: FolderStoreClient(folder)


def redis_store(host: str, port: int = 6379, db: int = 0) -> Callable[[], KeyValueClient]:
    return lambda: RedisStoreClient(host, port, db)


def _batches(rows: Iterable, size: int) -> Iterator[list[tuple[str, str]]]:
    batch: list[tuple[str, str]] = []
    for row in rows:
        batch.append((row[0], row[1]))
        if len(batch) >= size:
            yield batch
            batch = []
    if batch:
        yield batch


def write_key_values(df: DataFrame, key: str, value: str,
                     client_factory: Callable[[], KeyValueClient], batch_size: int = 500) -> None:
    """Upsert ``(key, value)`` rows of ``df`` with one client per partition, in batches."""

    def per_partition(rows: Iterator) -> None:
        client = client_factory()
        try:
            for batch in _batches(rows, batch_size):
                client.set_many(batch)
        finally:
            client.close()

    df.select(F.col(key).cast("string"), F.col(value).cast("string")).foreachPartition(per_partition)


def read_folder_store(spark: SparkSession, folder: str) -> DataFrame:
    """All entries of a folder-backed store as ``(store_key, store_value)`` rows."""
    parts = F.split("value", " ")
    return (spark.read.text(folder)
                 .groupBy(F.url_decode(parts[0]).alias("store_key"))
                 .agg(F.max_by(F.url_decode(parts[2]), parts[1].cast("bigint")).alias("store_value")))
