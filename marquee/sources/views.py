"""SQL over DataFrames registered as temporary views."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, views: Mapping[str, DataFrame], query: str,
                   args: Mapping[str, Any] | None = None) -> DataFrame:
    """Register each DataFrame under its name and run ``query`` with named parameters
    (``:name`` markers bound from ``args``, never spliced into the text)."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(args or {}))


def read_if_present(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """The Parquet data at ``path``, or no rows while nothing has been written there."""
    try:
        return spark.read.schema(schema_ddl).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema_ddl)
