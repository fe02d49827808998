"""Finding benchmark items in a corpus with a positional inverted index.

A benchmark item is matched by windows of ``window`` consecutive words (a
shorter item is one window).  The corpus is counted once for the benchmark's
words, which tells each window's rarest word.  The index then stores the
postings of those words only: document, position and the words around it.
Looking up a window means reading the postings of its rarest word and requiring
every other word at its own offset from there: an exact phrase match.  Where
the order differs but most of the window's words stand around the rarest one,
it is a proximity match.

Everything is DataFrame expressions.  The benchmark's words are broadcast in
blocks of a fixed number of rows, so the corpus stays where it is whatever the
benchmark's size.

Defined results: null and empty texts have no words and no matches; repeated
documents keep a row each; repeated items count once and items without an id
count as one item named by the empty string; an empty benchmark matches nothing.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmend.llm.common import in_blocks, settled, stored, unused
from logmend.sources.tables import read_table, spread

WINDOW_WORDS = 13
# Share of a window's different words that must stand around its rarest word.
NEAR_SHARE = 0.8
# Posting that marks a document's end; its position is the number of words.
END = ""


def words_of(text: str = "text") -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    lower = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(F.coalesce(lower, F.lit("")),
                                F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def item_windows(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``item, words``: every window of each item's words."""
    words = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                         words_of().alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - window + 1))
    return words.select("item", "all", F.explode(starts).alias("at")).select(
        "item", F.slice("all", F.col("at"), F.lit(window)).alias("words")).distinct()


def rarest_terms(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Each of ``windows`` with its word that is rarest in ``docs`` (``term``) and
    that word's offset."""
    terms = windows.select("item", "words", F.posexplode("words").alias("offset", "term"))
    known = settled(terms.select("term").distinct())
    counts = in_blocks(docs.select(F.explode(words_of()).alias("term")), known, "term").groupBy("term").count()
    rank = F.struct(F.coalesce("count", F.lit(0)), "offset", "term")
    return terms.join(counts, "term", "left").groupBy("item", "words").agg(F.min(rank).alias("r")).select(
        "item", "words", "r.offset", "r.term")


def postings(docs: DataFrame, terms: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The index: ``term, doc_id, doc_key, position, first, around`` for every
    occurrence of ``terms`` in ``docs``.  ``around`` holds the words within reach
    of a window and ``first`` the position of the first of them.  Each document
    also has a posting of the empty term at its end."""
    reach = window - 1
    words = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"), words_of().alias("words"))
    each = words.select("*", F.posexplode(F.concat("words", F.array(F.lit(END)))).alias("position", "term"))
    first = F.greatest(F.lit(0), F.col("position") - reach)
    around = F.when(F.col("term") != END, F.slice("words", first + 1, F.lit(2 * reach + 1)))
    wanted = settled(terms.union(terms.sparkSession.range(1).select(F.lit(END))).distinct())
    return in_blocks(each, wanted, "term").select(
        "term", "doc_id", "doc_key", "position", first.alias("first"), around.alias("around"))


def matches(index: DataFrame, windows: DataFrame) -> DataFrame:
    """``doc_key, item, start, end, exact`` of every place where a window (with its
    rarest ``term`` and ``offset``) matches exactly or by proximity."""
    start = F.col("position") - F.col("offset")
    here = F.when(start >= F.col("first"),
                  F.slice("around", F.greatest(F.lit(1), start - F.col("first") + 1), F.size("words")))
    near = F.size(F.array_intersect("words", "around")) >= NEAR_SHARE * F.size(F.array_distinct("words"))
    return index.where(F.col("term") != END).join(windows, "term").select(
        "doc_key", "item", start.alias("start"), (start + F.size("words")).alias("end"),
        F.coalesce(here == F.col("words"), F.lit(False)).alias("exact"), near.alias("near")).where(
        "exact or near").drop("near").distinct()


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_key``, ``n_words``, ``n_hit``
    (words inside exact matches), ``items`` matched exactly, ``near_items``
    matched by proximity only, and ``spans`` of the exact matches in words."""
    docs = spread(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    windows = settled(rarest_terms(docs, item_windows(items, window)))
    index = stored(postings(docs, windows.select("term").distinct(), window), "postings")
    span = F.when(F.col("exact"), F.struct("start", "end"))
    found = matches(index, windows).groupBy("doc_key").agg(
        F.array_sort(F.collect_set(span)).alias("spans"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item")))).alias("items"),
        F.collect_set("item").alias("any_items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda s, x: F.struct(
            (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], s["upto"]))).alias("n"),
            F.greatest(s["upto"], x["end"]).alias("upto")), lambda s: s["n"])
    none = F.array().cast("array<string>")
    return index.where(F.col("term") == END).select("doc_id", "doc_key", F.col("position").alias("n_words")).join(
        found.withColumn("n_hit", covered), "doc_key", "left").select(
        "doc_id", "doc_key", F.col("n_words").cast("long"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items"),
        F.coalesce(F.array_except("any_items", "items"), none).alias("near_items"), "spans")


def contaminated() -> Column:
    """At least a twentieth of the words lie inside benchmark windows."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stems from benchmark items, and from which."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def decontaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones."""
    key = unused(docs, "_key")
    bad = contamination(docs, items).where(contaminated()).select(F.col("doc_key").alias(key)).distinct()
    return docs.withColumn(key, F.xxhash64("doc_id", "text")).join(bad, key, "left_anti").select(*docs.columns)
