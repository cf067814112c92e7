"""Cell-station analytics: dwell time per phone and station, the longest-dwell stations
per phone (as rows, as lists, or with coordinates), moves between stations, the peak load
of each station, and data-quality reports.

Dwell is the sum of exit times minus the sum of entry times, without pairing events:
entries are negated (``signed_time``) so one partial-aggregated sum gives the answer.
An entry without its exit leaves a large negative dwell; ``balanced`` flags it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import signed_time
from marquee.operators.ranking import top_k_list, top_k_per_group
from marquee.operators.windows import distinct_with_next, running_totals
from marquee.session import ensure_checkpoint_dir
from marquee.sources.tables import load

DWELL_ORDER = [("dwell", "desc"), ("station", "asc")]
DAY_SECONDS = 86_400


def signed_station_times(log: DataFrame) -> DataFrame:
    """Every record with its time negated for entries (status 1)."""
    return log.select("phone", "station", "status",
                      signed_time("ts", "status").alias("signed_ts"),
                      (F.col("status") == 1).alias("is_entry"))


def _dwell_parts(log: DataFrame) -> DataFrame:
    timed = log.where(F.col("ts").isNotNull())
    entry = F.col("status") == 1
    return timed.groupBy("phone", "station").agg(
        F.sum(signed_time("ts", "status")).alias("dwell"),
        F.count(F.when(entry, 1)).alias("n_entries"),
        F.count(F.when(~entry, 1)).alias("n_exits"))


def station_dwell(log: DataFrame) -> DataFrame:
    return (_dwell_parts(log)
            .select("phone", "station", "dwell",
                    (F.col("n_entries") == F.col("n_exits")).alias("balanced")))


def unbalanced_station_visits(log: DataFrame) -> DataFrame:
    """(phone, station) pairs whose entry and exit counts differ."""
    return (_dwell_parts(log)
            .where(F.col("n_entries") != F.col("n_exits"))
            .select("phone", "station", "n_entries", "n_exits", "dwell"))


def top_stations(log: DataFrame, k: int = 2) -> DataFrame:
    ranked = top_k_per_group(station_dwell(log), ["phone"], DWELL_ORDER, k)
    return ranked.select("phone", F.col("rank").cast("int").alias("rank"), "station", "dwell")


def top_station_locations(log: DataFrame, locations: DataFrame, k: int = 2) -> DataFrame:
    """Top stations with coordinates. Ranking happens before the join, so a station
    without coordinates leaves a gap instead of promoting the next one."""
    coords = locations.select("station", "x", "y")
    return (top_stations(log, k).join(coords, "station")
            .select("phone", "rank", "station", "dwell", "x", "y"))


def top_stations_list(log: DataFrame, k: int = 2) -> DataFrame:
    return top_k_list(station_dwell(log), ["phone"], DWELL_ORDER, k, ["station", "dwell"])


def phone_station_codes(log: DataFrame) -> DataFrame:
    """Per phone, every station code of its records sorted by code point, joined by '-'.

    Codes are counted per (phone, station) first, so the shuffle carries one row per
    distinct station of a phone however many records a busy phone has.
    """
    counted = log.groupBy("phone", "station").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("station").isNotNull()
    pairs = counted.groupBy("phone").agg(
        F.sort_array(F.collect_list(F.when(known, F.struct("station", "n")))).alias("p"),
        F.sum(F.when(known, F.col("n"))).alias("n"))
    codes = F.array_join(F.flatten(F.transform(
        "p", lambda x: F.array_repeat(x["station"], x["n"].cast("int")))), "-")
    return pairs.select("phone", codes.alias("codes"),
                        F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("n"))


def station_moves(log: DataFrame) -> DataFrame:
    """How often phones enter one station right after another, and how long that takes.

    Entries of a phone are ordered by time, then station; exits play no part. Entering
    the same station twice is no move, and the later entry starts what follows.
    """
    entries = log.where((F.col("status") == 1) & F.col("ts").isNotNull())
    steps = (distinct_with_next(entries, ["phone"], ["ts", "station"], DAY_SECONDS)
             .where(F.col("next.station") != F.col("station")))
    per_phone = steps.groupBy(F.col("station").alias("from_station"),
                              F.col("next.station").alias("to_station"), "phone").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("next.ts") - F.col("ts")).alias("seconds"))
    return per_phone.groupBy("from_station", "to_station").agg(
        F.sum("n").alias("n_moves"), F.count(F.lit(1)).alias("n_phones"),
        (F.sum("seconds") / F.sum("n")).alias("avg_seconds"))


def station_visits(log: DataFrame) -> DataFrame:
    """Entries directly followed by an exit of the same phone at the same station.

    At equal times exits come first. Entries and exits without their partner are left out.
    """
    records = log.where(F.col("ts").isNotNull()).select(
        "phone", "station", "ts", (F.col("status") == 1).alias("is_entry"))
    return (distinct_with_next(records, ["phone", "station"], ["ts", "is_entry"], DAY_SECONDS)
            .where(F.col("is_entry") & ~F.col("next.is_entry"))
            .select("phone", "station", F.col("ts").alias("entered"), F.col("next.ts").alias("left")))


def station_peak_load(log: DataFrame) -> DataFrame:
    """The most phones present at each station in one second, and the first such second.

    A phone is present from the second it enters up to the one before it leaves.
    """
    edges = F.array(F.struct(F.col("entered").alias("ts"), F.lit(1).alias("step")),
                    F.struct(F.col("left").alias("ts"), F.lit(-1).alias("step")))
    steps = station_visits(log).select("station", F.inline(edges))
    top = F.max(F.struct("total", (-F.col("ts")).alias("before")))
    return (running_totals(steps, ["station"], "ts", "step", DAY_SECONDS)
            .groupBy("station").agg(top.alias("top"))
            .select("station", F.col("top.total").alias("peak"), (-F.col("top.before")).alias("peak_ts")))


def numbered(values: DataFrame, column: str) -> DataFrame:
    """The distinct values of ``column``, each with a ``number`` that ascends with it.

    The numbers are saved once, since sorting anew may deal out others.
    """
    ensure_checkpoint_dir(values.sparkSession)
    ordered = values.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)
    return ordered.withColumn("number", F.monotonically_increasing_id()).checkpoint()


def travel_companions(log: DataFrame, k: int = 3, span: int = 3600) -> DataFrame:
    """For each phone the ``k`` phones that spend most seconds with it, at two or more stations.

    Visits are cut at multiples of ``span`` seconds, so only phones at one station in one
    span are compared, and a busy station is spread over its spans. There are far more meetings
    than visits, so they hold numbers instead of names and are dealt out once, by pair of phones.
    """
    phones, stations = numbered(log, "phone"), numbered(log, "station")
    visits = (station_visits(log).where(F.col("entered") < F.col("left"))
              .join(stations.withColumnRenamed("number", "place"), "station")
              .join(phones.withColumnRenamed("number", "who"), "phone"))
    first, last = (F.floor(edge / F.lit(span)) for edge in (F.col("entered"), F.col("left") - 1))
    cut = visits.select("who", "place", "entered", "left", F.explode(F.sequence(first, last)).alias("span")).select(
        "who", "place", F.greatest(F.col("entered"), F.col("span") * span).alias("start"),
        F.least(F.col("left"), (F.col("span") + 1) * span).alias("end"))
    a, b = cut.alias("a"), cut.alias("b")
    seconds = F.least(F.col("a.end"), F.col("b.end")) - F.greatest(F.col("a.start"), F.col("b.start"))
    # The start of a cut visit tells its span, so no column for it is dealt out.
    own, other = (F.floor(F.col(start) / F.lit(span)) for start in ("a.start", "b.start"))
    met = (a.join(b, (F.col("a.place") == F.col("b.place")) & (own == other)
                  & (F.col("a.who") < F.col("b.who")) & (F.col("a.start") < F.col("b.end"))
                  & (F.col("b.start") < F.col("a.end")))
            .select(F.col("a.who").alias("one"), F.col("b.who").alias("other"), F.col("a.place").alias("place"),
                    seconds.alias("seconds"))
            .repartition("one", "other").groupBy("one", "other", "place").agg(F.sum("seconds").alias("seconds")))
    pairs = (met.groupBy("one", "other").agg(F.sum("seconds").alias("seconds"), F.count(F.lit(1)).alias("n_stations"))
                .where("n_stations >= 2"))
    columns = ["who", "with", "seconds", "n_stations"]
    both = pairs.select(F.explode(F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other")))).alias("p"),
                        "seconds", "n_stations").select("p.*", "seconds", "n_stations").toDF(*columns)
    ranked = top_k_per_group(both, ["who"], [("seconds", "desc"), ("with", "asc")], k)
    return (ranked.join(phones.toDF("phone", "who"), "who").join(phones.toDF("companion", "with"), "with")
            .select("phone", F.col("rank").cast("int").alias("rank"), "companion", "seconds", "n_stations"))


# ---------------------------------------------------------------------------------------
# Runners over a folder of input tables.


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "station_log")


def run_station_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_dwell(_log(spark, tables_dir))


def run_top_stations(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    return top_stations(_log(spark, tables_dir), k)


def run_top_station_locations(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    return top_station_locations(_log(spark, tables_dir), load(spark, tables_dir, "station_loc"), k)


def run_top_stations_list(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    return top_stations_list(_log(spark, tables_dir), k)


def run_signed_station_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signed_station_times(_log(spark, tables_dir))


def run_unbalanced_station_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unbalanced_station_visits(_log(spark, tables_dir))


def run_phone_station_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return phone_station_codes(_log(spark, tables_dir))


def run_travel_companions(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return travel_companions(_log(spark, tables_dir), k)


def run_station_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_moves(_log(spark, tables_dir))


def run_station_peak_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_peak_load(_log(spark, tables_dir))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), default parameters.

DWELL_PARTS_SQL = """
SELECT phone, station,
       CAST(sum(CASE WHEN status = 1 THEN -ts ELSE ts END) AS BIGINT) AS dwell,
       count(*) FILTER (WHERE status = 1) AS n_entries,
       count(*) FILTER (WHERE status <> 1) AS n_exits
FROM station_log WHERE ts IS NOT NULL GROUP BY phone, station
"""

STATION_DWELL_SQL = f"""
SELECT phone, station, dwell, n_entries = n_exits AS balanced FROM ({DWELL_PARTS_SQL})
"""

UNBALANCED_STATION_VISITS_SQL = f"""
SELECT phone, station, n_entries, n_exits, dwell FROM ({DWELL_PARTS_SQL})
WHERE n_entries <> n_exits
"""

TOP_STATIONS_SQL = f"""
SELECT phone, rank, station, dwell FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY phone ORDER BY dwell DESC, station) AS INT) AS rank
  FROM ({DWELL_PARTS_SQL})) WHERE rank <= 2
"""

TOP_STATION_LOCATIONS_SQL = f"""
SELECT t.phone, t.rank, t.station, t.dwell, l.x, l.y
FROM ({TOP_STATIONS_SQL}) t JOIN station_loc l ON t.station = l.station
"""

SIGNED_STATION_TIMES_SQL = """
SELECT phone, station, status, CASE WHEN status = 1 THEN -ts ELSE ts END AS signed_ts,
       status = 1 AS is_entry
FROM station_log
"""

PHONE_STATION_CODES_SQL = """
SELECT phone, coalesce(string_agg(station, '-' ORDER BY station), '') AS codes,
       count(station) AS n
FROM station_log GROUP BY phone
"""

STATION_MOVES_SQL = """
SELECT station AS from_station, next_station AS to_station, count(*) AS n_moves,
       count(DISTINCT phone) AS n_phones, avg(next_ts - ts) AS avg_seconds
FROM (SELECT *, lead(station) OVER w AS next_station, lead(ts) OVER w AS next_ts
      FROM (SELECT DISTINCT phone, station, ts FROM station_log WHERE status = 1 AND ts IS NOT NULL)
      WINDOW w AS (PARTITION BY phone ORDER BY ts, station))
WHERE station <> next_station GROUP BY ALL
"""

VISITS_SQL = """
SELECT phone, station, ts AS entered, next_ts AS gone
FROM (SELECT *, lead(ts) OVER w AS next_ts, lead(is_entry) OVER w AS next_entry
      FROM (SELECT DISTINCT phone, station, ts, status = 1 AS is_entry FROM station_log WHERE ts IS NOT NULL)
      WINDOW w AS (PARTITION BY phone, station ORDER BY ts, is_entry))
WHERE is_entry AND NOT next_entry
"""

STATION_PEAK_LOAD_SQL = f"""
WITH visits AS ({VISITS_SQL}),
loads AS (SELECT a.station, a.entered, count(*) AS present
          FROM (SELECT DISTINCT station, entered FROM visits) a
          JOIN visits b ON a.station = b.station AND b.entered <= a.entered AND a.entered < b.gone
          GROUP BY a.station, a.entered)
SELECT station, max(present) AS peak, arg_min(entered, (-present, entered)) AS peak_ts
FROM loads GROUP BY station
"""

TRAVEL_COMPANIONS_SQL = f"""
WITH visits AS ({VISITS_SQL}),
met AS (SELECT a.phone, b.phone AS companion, a.station,
               sum(least(a.gone, b.gone) - greatest(a.entered, b.entered)) AS seconds
        FROM visits a JOIN visits b ON a.station = b.station AND a.phone <> b.phone
             AND greatest(a.entered, b.entered) < least(a.gone, b.gone) GROUP BY ALL),
pairs AS (SELECT phone, companion, CAST(sum(seconds) AS BIGINT) AS seconds, count(*) AS n_stations
          FROM met GROUP BY ALL HAVING count(*) >= 2)
SELECT phone, CAST(row_number() OVER (PARTITION BY phone ORDER BY seconds DESC, companion) AS INT) AS rank,
       companion, seconds, n_stations
FROM pairs QUALIFY rank <= 3
"""
