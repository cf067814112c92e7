"""Word statistics over text lines: counts, lengths, tokens, top words, per-topic counts,
SQL over registered user functions, and a bounded-memory frequent-words sketch.

Tokens follow JVM ``String.split(" ")``: split at every U+0020, keep leading and inner
empty tokens, drop trailing ones (see ``functions.columns.split_tokens``). Tokens
compare by exact code points. Counting is a built-in partial aggregate, so a very
frequent word (or the empty token) is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import split_tokens
from marquee.functions.udfs import register_functions
from marquee.session import ensure_checkpoint_dir, unique_name, work_path
from marquee.sinks.files import write_delimited_text
from marquee.sources.tables import load


def tokens(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence, in a ``word`` column."""
    return lines.select(*keep, F.explode(split_tokens(line_col)).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    return tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_lengths(lines: DataFrame) -> DataFrame:
    """Every token occurrence with its length in code points."""
    return tokens(lines).select("word", F.char_length("word").alias("length"))


def word_stats(lines: DataFrame) -> DataFrame:
    """Per distinct token: occurrences and length in code points."""
    return (word_count(lines)
            .select("word", "cnt", F.char_length("word").alias("length")))


def line_tokens(lines: DataFrame) -> DataFrame:
    return lines.select("line_id", "topic", split_tokens("line").alias("tokens"))


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent tokens, ranked by count then by code point order."""
    best = word_count(lines).orderBy(F.col("cnt").desc(), F.col("word").asc()).limit(k)
    # At most k rows remain, so the unpartitioned window is cheap.
    w = Window.orderBy(F.col("cnt").desc(), F.col("word").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "word", "cnt")


def word_count_by_topic(lines: DataFrame) -> DataFrame:
    return (tokens(lines, keep=("topic",))
            .groupBy("topic", "word").agg(F.count(F.lit(1)).alias("cnt")))


def approx_top_words(lines: DataFrame, report_share: float = 0.005,
                     reject_share: float = 0.0025, max_items_tracked: int = 16_384) -> DataFrame:
    """Frequent tokens with estimated counts, from a fixed-size frequent-items sketch.

    Each group of input partitions keeps a sketch of ``max_items_tracked`` counters;
    the few sketches are then combined. The count error is a small fraction of the token
    total N (about 3.5 / ``max_items_tracked``), far below the gap between the two
    shares, so reporting tokens whose estimate reaches the midpoint of the shares returns
    every token with at least ``report_share`` of N and none with less than
    ``reject_share``.
    """
    cutoff = (report_share + reject_share) / 2
    k = int(1 / reject_share) + 1
    parts = lines.select("line", F.pmod(F.spark_partition_id(), F.lit(256)).alias("part"))
    sketches = (tokens(parts, keep=("part",)).groupBy("part")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.expr(f"approx_top_k_accumulate(word, {max_items_tracked})").alias("sketch")))
    total = sketches.agg(F.sum("n").alias("n"),
                         F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"))
    return (total.select("n", F.explode(F.expr(f"approx_top_k_estimate(sketch, {k})")).alias("t"))
                 .where(F.col("t.count") >= F.lit(cutoff) * F.col("n"))
                 .select(F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("est_cnt")))


def sql_word_length(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Distinct token lengths computed by the registered ``mylength`` function in SQL."""
    register_functions(spark)
    view = unique_name("words")
    tokens(lines).select("word").distinct().createOrReplaceTempView(view)
    return spark.sql(f"SELECT word, mylength(word) AS length FROM {view}")


def sql_word_count_udaf(spark: SparkSession, lines: DataFrame,
                        max_group_rows: int = 1_000_000) -> DataFrame:
    """Token counts computed by the registered ``myudfcount`` aggregate in SQL.

    A pandas aggregate receives each group whole, so every token with more than
    ``max_group_rows`` occurrences is first spread over enough hash buckets of its
    positions to keep each near that size. SQL adds the counts of the buckets. Groups are
    dealt to tasks of about two such groups' rows, so that none sorts much of a large text.
    """
    register_functions(spark)
    occurrences = lines.select("line_id", F.posexplode(split_tokens("line")).alias("pos", "word"))
    n_words = lines.agg(F.sum(F.size(split_tokens("line")))).first()[0] or 0
    tasks = max(-(-n_words // (2 * max_group_rows)), int(spark.conf.get("spark.sql.shuffle.partitions")))
    large = (word_count(lines).where(F.col("cnt") > max_group_rows)
             .select("word", F.ceil(F.col("cnt") / F.lit(max_group_rows)).cast("int").alias("buckets")))
    salted = (occurrences.join(large, "word", "left")
              .select("word", F.when(F.col("buckets").isNull(), F.lit(0).cast("bigint"))
                               .otherwise(F.pmod(F.xxhash64("line_id", "pos"), F.col("buckets")))
                               .alias("bucket"))
              .repartition(tasks, "word", "bucket"))
    view = unique_name("word_occurrences")
    salted.createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT word, CAST(sum(part) AS BIGINT) AS cnt FROM (
            SELECT word, myudfcount(word) AS part FROM {view} GROUP BY word, bucket)
        GROUP BY word""")


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Write counts as text lines ``word cnt``; no word holds the space between them."""
    write_delimited_text(counts, path, " ", ["word", "cnt"])


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Counts written by ``write_word_counts``; the empty word is kept."""
    parts = F.split("value", " ")
    return spark.read.text(path).select(parts[0].alias("word"), parts[1].cast("bigint").alias("cnt"))


# ---------------------------------------------------------------------------------------
# Runners over a folder of input tables.


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "text_lines")


def run_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count words, write them as text, and return the counts.

    The counts are checkpointed to the shared folder first, so the text write and the
    returned DataFrame reuse one computation.
    """
    ensure_checkpoint_dir(spark)
    counts = word_count(_lines(spark, tables_dir)).checkpoint(eager=True)
    write_word_counts(counts, work_path(spark, "word_count_text"))
    return counts


def run_word_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_lengths(_lines(spark, tables_dir))


def run_word_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_stats(_lines(spark, tables_dir))


def run_line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_tokens(_lines(spark, tables_dir))


def run_top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return top_words(_lines(spark, tables_dir), k)


def run_word_count_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count_by_topic(_lines(spark, tables_dir))


def run_approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_words(_lines(spark, tables_dir))


def run_sql_word_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sql_word_length(spark, _lines(spark, tables_dir))


def run_sql_word_count_udaf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sql_word_count_udaf(spark, _lines(spark, tables_dir))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect). DuckDB's string_split keeps trailing empty tokens,
# so the line is right-trimmed of spaces first and an all-space line yields nothing.

TOKENS_SQL = """
SELECT line_id, topic, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                            ELSE string_split(rtrim(line, ' '), ' ') END AS tokens
FROM text_lines
"""

LINE_TOKENS_SQL = TOKENS_SQL

WORD_OCCURRENCES_SQL = f"SELECT topic, unnest(tokens) AS word FROM ({TOKENS_SQL})"

WORD_COUNT_SQL = f"SELECT word, count(*) AS cnt FROM ({WORD_OCCURRENCES_SQL}) GROUP BY word"

WORD_LENGTHS_SQL = f"SELECT word, CAST(length(word) AS INT) AS length FROM ({WORD_OCCURRENCES_SQL})"

WORD_STATS_SQL = f"""
SELECT word, count(*) AS cnt, CAST(length(word) AS INT) AS length
FROM ({WORD_OCCURRENCES_SQL}) GROUP BY word
"""

SQL_WORD_LENGTH_SQL = f"""
SELECT DISTINCT word, CAST(length(word) AS INT) AS length FROM ({WORD_OCCURRENCES_SQL})
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INT) AS rank, word, cnt
FROM ({WORD_COUNT_SQL}) ORDER BY cnt DESC, word LIMIT 20
"""

WORD_COUNT_BY_TOPIC_SQL = f"""
SELECT topic, word, count(*) AS cnt FROM ({WORD_OCCURRENCES_SQL}) GROUP BY topic, word
"""
