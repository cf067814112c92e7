"""Decoders for raw delimited messages, shared by batch and streaming jobs.

Each decoder returns the typed columns plus a ``valid`` flag, so one projection can
feed both the good-rows output and a quarantine of the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import parse_integer


def split_fields(text: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping empty and trailing fields."""
    c = F.col(text) if isinstance(text, str) else text
    return F.split(c, _escape(sep), -1)


def _escape(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\-" else ch for ch in sep)


def _play_fields(f: Column) -> Column:
    movie = parse_integer(F.get(f, 1))
    user = parse_integer(F.get(f, 2))
    ts_ms = parse_integer(F.get(f, 3))
    valid = (F.size(f) >= 4) & movie.isNotNull() & user.isNotNull() & ts_ms.isNotNull()
    return F.struct(F.get(f, 0).alias("session"), movie.alias("movie_id"), user.alias("user_id"),
                    ts_ms.alias("ts_ms"), F.coalesce(valid, F.lit(False)).alias("valid"))


def decode_play_messages(messages: DataFrame, keep: Sequence[str], value: str = "value") -> DataFrame:
    """Decode ``session::movie::user::ts_ms`` player messages into typed columns.

    A message is well-formed when it has at least four fields and fields 1-3 are
    integers once surrounding spaces are stripped; later fields are ignored. The
    output has the ``keep`` columns, then session, movie_id, user_id, ts_ms and ``valid``.

    The message is split once and its fields are read through a lambda over that one
    array; a plain projection would let a later filter on ``valid`` be pushed below it
    and repeat the split (a regular-expression split) for every field it tests.
    """
    split_once = F.transform(F.array(split_fields(value, "::")), _play_fields)
    return messages.select(*keep, F.inline(split_once))


def people_line_columns(line: str = "line") -> list[Column]:
    """Decode ``name,sex,age`` person lines leniently.

    name is field 0 as written, sex field 1 (null when absent), age field 2 as an
    integer after stripping spaces (null when absent or not an integer); fields after
    the third are ignored. ``valid`` says all three were present and age parsed.
    """
    f = split_fields(line, ",")
    age = parse_integer(F.get(f, 2), "int")
    valid = (F.size(f) >= 3) & age.isNotNull()
    return [F.get(f, 0).alias("name"), F.get(f, 1).alias("sex"), age.alias("age"),
            F.coalesce(valid, F.lit(False)).alias("valid")]


def fail_on_invalid(valid: Column | str, message: str) -> Column:
    """An expression that raises when ``valid`` is false, for strict decoding."""
    v = F.col(valid) if isinstance(valid, str) else valid
    return F.when(~v, F.raise_error(F.lit(message))).otherwise(F.lit(True))
