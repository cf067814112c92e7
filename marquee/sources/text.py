"""Line-oriented and delimited-text readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from marquee.functions.decode import fail_on_invalid, split_fields


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A file or folder of text as one ``value`` row per line."""
    return spark.read.text(path)


def parse_delimited(lines: DataFrame, sep: str, schema_ddl: str, strict: bool = False,
                    line_col: str = "value") -> DataFrame:
    """Split each line on a literal separator and cast the fields to a declared schema.

    There is no quoting; fields beyond the schema are ignored; an empty field is null.
    A missing field or a value that does not fit its type is null, or, with
    ``strict=True``, fails the job.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = split_fields(line_col, sep)
    cols, checks = [], []
    for i, field in enumerate(schema.fields):
        raw = F.nullif(F.get(fields, i), F.lit(""))
        typed = raw if isinstance(field.dataType, StringType) else raw.try_cast(field.dataType)
        cols.append(typed.alias(field.name))
        checks.append((F.size(fields) > i) & (raw.isNull() | typed.isNotNull()))
    if strict:
        lines = lines.where(fail_on_invalid(_all(checks), "malformed delimited line"))
    return lines.select(*cols)


def _all(conditions):
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def read_delimited(spark: SparkSession, path: str, sep: str, schema_ddl: str,
                   strict: bool = False) -> DataFrame:
    return parse_delimited(read_lines(spark, path), sep, schema_ddl, strict)


def read_json(spark: SparkSession, path: str, schema_ddl: str | None = None) -> DataFrame:
    """JSON lines, with the schema inferred unless one is declared."""
    reader = spark.read.schema(schema_ddl) if schema_ddl else spark.read
    return reader.json(path)


def from_rows(spark: SparkSession, rows: list[tuple], schema_ddl: str,
              partitions: int | None = None) -> DataFrame:
    """A small local list of rows as a table, optionally spread over ``partitions``.
    Meant for parameters and lookup lists, not for data that grows."""
    df = spark.createDataFrame(rows, schema_ddl)
    return df.repartition(partitions) if partitions else df
