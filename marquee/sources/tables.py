"""Declared schemas of the raw input tables and a reader for them.

Each table is a Parquet dataset named ``<name>.parquet`` under a tables folder.
Reading with a declared schema skips footer inference and pins the column types:
a file whose physical type disagrees fails loudly instead of silently
changing every downstream expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "ratings": "user_id BIGINT, movie_id BIGINT, rating INT, ts BIGINT",
    "users": "user_id BIGINT, gender STRING, age INT, occupation_id BIGINT, zip STRING",
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "occupations": "occupation_id BIGINT, occupation STRING",
    "play_log": "arrival_ts TIMESTAMP, queue_partition INT, msg_offset BIGINT, value STRING",
    "station_log": "phone STRING, ts BIGINT, station STRING, status INT",
    "station_loc": "station STRING, x STRING, y STRING",
    "web_log": "logged_at TIMESTAMP, url STRING",
    "access_log": ("log_date STRING, log_ts STRING, user_id STRING, page_id STRING, "
                   "section STRING, action STRING"),
    "text_lines": "line_id BIGINT, topic STRING, arrival_ts TIMESTAMP, line STRING",
    "people_lines": "arrival_ts TIMESTAMP, line STRING",
    "blacklist": "name STRING, blocked BOOLEAN",
    "part": ("p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, p_size INT, "
             "p_retailprice DOUBLE"),
    "customer": ("c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, "
                 "c_mktsegment STRING"),
    "supplier": "s_suppkey BIGINT, s_name STRING, s_nationkey INT, s_acctbal DOUBLE",
}



def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
