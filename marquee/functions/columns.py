"""Column expressions shared by the jobs. All are built-in Spark expressions, so they
run inside whole-stage code generation and never leave the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(line: ColumnOrName) -> Column:
    """Split a line at every U+0020 space, the way a JVM ``String.split(" ")`` does.

    Leading and inner empty tokens are kept, trailing empty tokens are dropped, the
    empty line gives one empty token and a line of only spaces gives none. Tabs and
    other whitespace stay inside tokens. ``rtrim`` strips only U+0020, which is
    exactly the trailing-empty-token rule.
    """
    c = _col(line)
    trimmed = F.rtrim(c)
    return (F.when((c != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def strip_control(text: ColumnOrName) -> Column:
    """Strip characters up to U+0020 (controls and space) from both ends; null stays null."""
    return F.regexp_replace(_col(text), r"^[\x00-\x20]+|[\x00-\x20]+$", "")


# Host of a URL: a scheme, '://', an optional user-info ending in '@', then either a
# bracketed IPv6 literal or the text up to the first '/', '?', '#' or ':'.
URL_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"


def url_host(url: ColumnOrName) -> Column:
    """Host of a URL with its case kept; null for null, host-less or malformed URLs."""
    return F.nullif(F.regexp_extract(_col(url), URL_HOST_PATTERN, 1), F.lit(""))


def signed_time(ts: ColumnOrName, status: ColumnOrName) -> Column:
    """Negate the time of an entry (status 1) so that a plain sum gives exits minus entries."""
    return F.when(_col(status) == 1, -_col(ts)).otherwise(_col(ts))


def mean_gap(ts_name: str) -> Column:
    """Aggregate: (greatest - least time) divided by the number of events, truncated.

    Integer ``div`` keeps the arithmetic exact for epoch milliseconds.
    """
    return F.expr(f"(max(`{ts_name}`) - min(`{ts_name}`)) div count(1)")


def default_if_missing(value: ColumnOrName, default) -> Column:
    return F.coalesce(_col(value), F.lit(default))


def processing_time() -> Column:
    """Wall-clock epoch milliseconds, fixed for one query or micro-batch, not per row."""
    return F.unix_millis(F.current_timestamp())


def format_record(sep: str, *fields: ColumnOrName) -> Column:
    """Join fields into one delimited text; a null field is written as an empty field."""
    return F.concat_ws(sep, *[F.coalesce(_col(f).cast("string"), F.lit("")) for f in fields])


# Optional sign then digits, with surrounding U+0020 spaces allowed.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"


def parse_integer(text: ColumnOrName, type_name: str = "bigint") -> Column:
    """The integer written in ``text`` (surrounding spaces allowed), else null.

    Text that is not a plain integer, or that overflows the type, gives null; other
    whitespace, decimals and exponents are rejected rather than truncated.
    """
    c = _col(text)
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast(type_name))


def joined_sorted(value: ColumnOrName, sep: str = "-") -> Column:
    """Aggregate: a group's non-null strings sorted by code point and joined by ``sep``.

    Gathers the whole group into one list; for groups that can be very large, count
    (key, value) pairs first and rebuild the text from the pairs instead.
    """
    return F.array_join(F.sort_array(F.collect_list(_col(value))), sep)
