"""Removal of personal data, and of the terms that give it away.

Emails, IP addresses, card and phone numbers are found by pattern. A word that stands near
one of them in many texts, and seldom elsewhere, reveals it even where it is blanked. How
much it reveals is estimated over the whole corpus: the pointwise mutual information of word
and entity, as a share of the entity's own information. It is 1 for a word that occurs only
together with the entity, and 0 for one that tells nothing. Words above a threshold are
generalised, those above a higher one removed.

Everything here is a Spark SQL expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import work_path

LOCAL = "[A-Za-z0-9._%+-]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: In the order in which spans are listed. Possessive repeats keep the search linear: a match
#: can only begin where a run of its characters does, or where the last match ended.
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?<![0-9]{2})(?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"
WORD, MARK = r"[\p{L}\p{N}]", r"[^\p{L}\p{N}]+"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Name a value, so that it is computed once."""
    return F.transform(F.array(value), use)[0]


def find_spans(text: Column, pattern: Column, kind: str) -> Column:
    """Every match of a pattern as (kind, start, end, value), in code points, end exclusive."""
    def located(matches: Column) -> Column:
        gaps = F.slice(F.call_function("split", text, pattern, F.lit(-1)), F.lit(1), F.size(matches))

        def add(found: Column, step: Column) -> Column:
            start = found["at"] + F.char_length(step["gaps"])
            end = start + F.char_length(step["matches"])
            span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), step["matches"].alias("value"))
            return F.struct(end.alias("at"), F.concat(found["spans"], F.array(span)).alias("spans"))

        steps = F.zip_with(gaps, matches, lambda g, m: F.struct(g.alias("gaps"), m.alias("matches")))
        return F.aggregate(steps, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), add,
                           lambda found: found["spans"])

    return _once(F.regexp_extract_all(text, pattern, F.lit(0)),
                 lambda matches: F.when(F.size(matches) > 0, located(matches)).otherwise(F.array().cast(SPANS)))


def _passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the others."""
    def weighed(place: Column) -> Column:  # from the right, starting at 1
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), weighed), F.lit(0), lambda a, b: a + b) % 10 == 0


def _is_real(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & _passes_luhn(digits)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def _real_span(kind: str) -> Callable[[Column], Column]:
    return lambda span: _is_real(kind, span["value"])


def find_private(text: Column) -> Column:
    """Personal data in a text by kind and place; null texts hold none."""
    text = F.coalesce(text, F.lit(""))
    needed = {"email": "@", "phone": "+"}
    found = [F.filter(find_spans(text, F.lit(pattern), kind), _real_span(kind))
             for kind, pattern in PATTERNS.items()]
    return F.concat(*(F.when(F.contains(text, F.lit(needed[kind])), spans).otherwise(F.array().cast(SPANS))
                      if kind in needed else spans for kind, spans in zip(PATTERNS, found)))


def _words_near(text: Column, span: Column, reach: int) -> Column:
    """The distinct lower-case words within ``reach`` characters, without those that the reach cuts."""
    before = F.substring(text, F.greatest(span["start"] - reach, F.lit(0)) + 1, F.least(span["start"], F.lit(reach)))
    around = F.concat(F.when(span["start"] <= reach, " ").otherwise(""), before, F.lit(" "),
                      F.substring(text, span["end"] + 1, F.lit(reach)),
                      F.when(span["end"] + reach >= F.char_length(text), " ").otherwise(""))
    return _once(F.split(F.lower(around), MARK, -1), lambda words: F.filter(
        F.slice(words, F.lit(2), F.greatest(F.size(words) - 2, F.lit(0))), lambda word: word != ""))


def revealing_terms(docs: DataFrame, mentions: DataFrame, min_docs: int, threshold: float) -> DataFrame:
    """Words that reveal an entity: ``value``, ``term`` and ``share`` of at least ``threshold``.

    ``mentions`` has for each text with personal data its distinct ``values``, and the words
    near them as distinct ``pairs``, value and word parted by a zero character.
    """
    known = mentions.select(F.explode("values").alias("value")).groupBy("value").agg(F.count("*").alias("n_value"))
    both = (mentions.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_both"))
                    .where(F.col("n_both") >= min_docs)
                    .select(F.substring_index("pair", "\0", 1).alias("value"), F.substring_index("pair", "\0", -1).alias("term"),
                            "n_both"))
    # Counted before the join, so that each task sends a word once.
    spread = (docs.select(F.explode(F.array_distinct(F.split(F.lower("text"), MARK, -1))).alias("term"))
                  .groupBy("term").agg(F.count("*").alias("n_term")))
    n_docs = docs.agg(F.count("*").alias("n_docs"))  # one row
    own = F.log(F.col("n_docs") / F.col("n_value"))
    share = 1 + F.log(F.col("n_both") / F.col("n_term")) / own
    return (both.join(known, "value").join(spread, "term").join(F.broadcast(n_docs))
                .where(own > 0).select("value", "term", share.alias("share")).where(F.col("share") >= threshold))


def sanitise(docs: DataFrame, min_docs: int = 3, generalise_at: float = 0.8, remove_at: float = 0.95,
             reach: int = 200) -> DataFrame:
    """``doc_id`` of each row with ``private`` and ``revealing`` spans and the ``sanitised`` text.

    Personal data is replaced by its kind in brackets. A word counts as revealing in texts that
    hold the entity it reveals, if at least ``min_docs`` texts hold both within ``reach``
    characters. It is replaced by ``[term]`` or, from ``remove_at`` on, removed. Null texts are
    empty. Every row counts as one text; rows with equal ids share their revealing words, and
    a row without id has none. Other columns play no role.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    private = find_private(F.col("text"))
    path = work_path(docs.sparkSession, "mentions")
    pairs = F.flatten(F.transform("private", lambda span: F.transform(
        _words_near(F.col("text"), span, reach), lambda word: F.concat(span["value"], F.lit("\0"), word))))
    (texts.withColumn("private", private).where(F.size("private") > 0)
          .select("doc_id", F.array_distinct("private.value").alias("values"), F.array_distinct(pairs).alias("pairs"))
          .write.parquet(path))
    mentions = docs.sparkSession.read.parquet(path)

    terms = revealing_terms(texts, mentions, min_docs, generalise_at)
    lists = [F.collect_set(F.when(chosen, F.col("term"))) for chosen in
             (F.col("share") >= remove_at, F.col("share") < remove_at)]
    of_doc = (mentions.select("doc_id", F.explode("values").alias("value")).join(terms, "value")
                      .groupBy("doc_id").agg(lists[0].alias("removed"), lists[1].alias("general")))

    def term_spans(kind: str, words: str) -> Column:
        pattern = F.concat(F.lit(rf"(?iu)(?<!{WORD})(?:"), F.array_join(words, "|"), F.lit(rf")(?!{WORD})"))
        return F.when(F.size(words) > 0, find_spans(F.col("text"), pattern, kind)).otherwise(F.array().cast(SPANS))

    # A word that one entity removes and another generalises is removed.
    of_doc = of_doc.withColumn("general", F.array_except("general", "removed"))
    inside = F.filter("revealing", lambda term: ~F.exists("private", lambda span: (term["start"] < span["end"])
                                                           & (span["start"] < term["end"])))
    found = (texts.join(of_doc, "doc_id", "left").withColumn("private", private)
                  .withColumn("revealing", F.concat(term_spans("removed", "removed"), term_spans("term", "general")))
                  .withColumn("revealing", F.sort_array(inside)))
    return found.select("doc_id", "private", "revealing", _blanked(F.col("text"), F.concat("private", "revealing")).alias("sanitised"))


def _blanked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind; of overlapping spans the first counts."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                 s["kind"].alias("kind"))))

    def add(done: Column, span: Column) -> Column:
        label = F.when(span["kind"] == "removed", "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        kept = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(
            span["start"] >= done["at"], F.concat(done["parts"], F.array(kept, label))).otherwise(done["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(ordered, start, add, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.char_length(text)))))
