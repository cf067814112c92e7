"""Objects that worker processes keep between tasks."""

from __future__ import annotations

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _ByValue:
    """Unpickles as the value itself, its class included, so workers need no package."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size; read ``.value`` on executors only.

    A worker process builds the object once and keeps what tasks store in it.
    """
    return spark.sparkContext.broadcast(_ByValue(value))
