"""Quality rules on documents and on lines that many documents of a host share.

Each text is measured once: words, symbols, repeated lines and repeated
three-word windows decide the basic rules.  Every line is hashed without regard
to case and spacing, and the different documents that carry it are counted per
host.  Near copies of one document count once, told by signatures of their words.
Lines in more than ``max_documents`` documents are template text; a document is
rejected when too few of its words lie outside such lines.

Defined results: null and empty texts have no words and fail the basic rules;
rows without a host form a host of their own; repeated rows keep a row each; an
empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from logmend.llm.common import per_row, settled, signed, small, stored, unused
from logmend.llm.copies import different, signature
from logmend.sources.tables import read_table, spread

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_DOCUMENTS = 10
MIN_OWN_SHARE = 0.3
SYMBOLS = b"#*$%&|<>"
# Tasks that share the documents of one very common line.
PARTS = 64


def measures(text: bytes | None) -> tuple:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``, the signature
    of the words, and per line its hash (null without words) and number of words."""
    text = text or b""
    words = text.split()
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    repeated, upto = 0, 0
    if len(seen) < len(windows):
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated += i + 3 - max(i, upto)
                upto = i + 3
    lines = text.split(b"\n")
    split = [line.split() for line in lines]
    filled = [line for line, own in zip(lines, split) if own]
    return (len(words), len(b"".join(words).decode("utf-8", "replace")),
            len(text) - len(text.translate(None, SYMBOLS)), len(filled) - len(set(filled)), repeated,
            signature(set(words)),
            [signed(xxh3_64_intdigest(b" ".join(own).lower())) if own else None for own in split],
            [len(own) for own in split])


def template_lines(measured: DataFrame, max_documents: int) -> DataFrame:
    """``line`` for each host's lines that stand in more than ``max_documents``
    documents of which no two are near copies."""
    carried = measured.select("signature", F.explode(F.transform(F.array_distinct(F.filter(
        "lines", lambda x: x.isNotNull())), lambda x: F.xxhash64("host_key", x))).alias("line"))
    frequent = settled(carried.groupBy("line").count().where(F.col("count") > max_documents).select("line"))

    def pick(inputs):
        for (line, part), rows in groupby(inputs, key=lambda r: r[:2]):
            yield from ((line, 0, s) for s in different((r[2] for r in rows), max_documents + 1))

    # First in parts, so that no task takes all documents of a very common line.
    found = carried.join(small(frequent), "line").select(
        "line", F.pmod(F.xxhash64("signature"), F.lit(PARTS)).cast("int").alias("part"), "signature").distinct()
    for _ in range(2):
        found = found.repartition("line", "part").sortWithinPartitions("line", "part", "signature").mapInArrow(
            per_row(pick, ["line", "part", "signature"], [pa.int64(), pa.int32(), pa.binary()]),
            "line long, part int, signature binary")
    return settled(found.groupBy("line").count().where(F.col("count") > max_documents).select("line"))


def line_report(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS,
                min_own_share: float = MIN_OWN_SHARE) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (``doc_id``, ``text`` and the
    ``host`` column): ``doc_key`` (hash of id and text), ``shared_lines`` (numbers
    of its template lines), ``shared_words``, ``base_failed`` and ``kept``."""
    def rows(inputs):
        for doc_id, key, host_key, text in inputs:
            yield doc_id, key, host_key, *measures(text)

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measured = stored(spread(docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text"), F.xxhash64(host),
        F.col("text").cast("binary"))).mapInArrow(
        per_row(rows, ["doc_id", "doc_key", "host_key", *names, "signature", "lines", "line_words"],
                [pa.int64()] * 8 + [pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32())]),
        "doc_id long, doc_key long, host_key long, " + ", ".join(f"{n} long" for n in names)
        + ", signature binary, lines array<long>, line_words array<int>")
        .withColumn("row", F.monotonically_increasing_id()), "measured-lines")

    lines = measured.select("row", "host_key", "line_words", F.posexplode("lines").alias(
        "at", "line")).where("line is not null").select(
        "row", "at", F.xxhash64("host_key", "line").alias("line"), F.col("line_words")[F.col("at")].alias("words"))
    shared = small(template_lines(measured, max_documents))
    found = lines.join(shared, "line").groupBy("row").agg(
        F.sum("words").alias("shared_words"), F.collect_list("at").alias("shared_lines"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    own = F.col("n_words") - F.col("shared_words")
    return measured.join(found, "row", "left").withColumns({
        "shared_words": F.coalesce("shared_words", F.lit(0).cast("long")),
        "shared_lines": F.coalesce("shared_lines", F.array().cast("array<int>"))}).select(
        "doc_id", "doc_key", *names, "shared_words", "shared_lines", failed.alias("base_failed"),
        (~failed & (own >= min_own_share * F.col("n_words"))).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measures and whether the rules keep it."""
    return line_report(read_table(spark, data_dir, "documents")).drop("doc_key", "shared_lines")


def cleaned(docs: DataFrame) -> DataFrame:
    """``docs`` without rejected rows and without template lines; ``n_chars``
    follows the text."""
    key, lines = unused(docs, "_key"), unused(docs, "_lines")
    report = line_report(docs).where("kept").select(
        F.col("doc_key").alias(key), F.col("shared_lines").alias(lines)).dropDuplicates([key])
    joined = docs.withColumn(key, F.xxhash64("doc_id", "text")).join(report, key)
    kept = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains(lines, at))
    text = F.when(F.size(lines) == 0, F.col("text")).otherwise(F.array_join(kept, "\n"))
    changed = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)
