"""User functions registered for SQL.

Both are Arrow-batched pandas UDFs: rows cross into Python one batch at a time, never
one row at a time. The jobs themselves use the built-in equivalents (``length``,
``count``); these exist so that SQL users can extend the function registry.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType, LongType

# Code in this module runs on executors. Shipping it by value lets executors run it
# without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf(IntegerType())
def code_point_length(s: pd.Series) -> pd.Series:
    """Number of Unicode code points of each string; null for null."""
    return s.str.len().astype("Int32")


@pandas_udf(LongType())
def count_rows(s: pd.Series) -> int:
    """Aggregate: rows in the group, nulls included."""
    return len(s)


def register_functions(spark: SparkSession) -> None:
    """Register ``mylength`` (scalar) and ``myudfcount`` (aggregate) for SQL."""
    spark.udf.register("mylength", code_point_length)
    spark.udf.register("myudfcount", count_rows)
