"""Paragraphs and passages that repeat across documents.

A paragraph is a line of at least ``PARAGRAPH_WORDS`` words; very long lines are
divided where their own words say so, hence alike in every copy.  Each paragraph
gets MinHash values of its five-word shingles in ``BANDS`` bands of ``ROWS``
values.  Two paragraphs with a Jaccard similarity of 0.8 agree in a whole band
with a probability of 0.975, more similar ones more often.  Paragraphs that do are
compared by the exact similarity of their shingle sets, and links of at least
``MIN_SIMILARITY`` join them into components.  The first document of a component,
by id, keeps its paragraph.

Equal paragraphs are collapsed before bands are compared.  A bucket passes on just
enough links to join what belongs together; one with very many different
paragraphs is cut into parts, and every two parts meet in a task of their own.

A passage copied into the middle of another paragraph makes no similar paragraph.
``shared_runs`` finds those, and both results are joined here.

Defined results: null and short texts have no paragraphs; repeats inside one
document and repeated rows do not count as repeats across documents; an empty
table gives no rows.
"""

from __future__ import annotations

import re
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from logmend.llm.common import meetings, per_row, stored, unused
from logmend.llm.components import connected_components
from logmend.llm.shared_runs import keyed, mixed, shared_passages, word_hashes
from logmend.sources.tables import read_table

PARAGRAPH_WORDS = 20
SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS, ROWS = 7, 4
# Lines of more words are divided at one in CUT_EVERY of their shingles.
LONG_LINE, CUT_EVERY = 250, 64
# Different paragraphs of one bucket that a task compares.
PART_SIZE = 4000
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SHINGLE_FACTORS, ROW_FACTORS, BAND_FACTORS = (
    np.random.default_rng(17).integers(0, 2**63, (3, BANDS * ROWS), np.uint64) * 2 + 1)
PLACE = ["doc_id", "doc_key", "start", "n_words", "content"]
BAND_NAMES = [f"band_{i}" for i in range(BANDS)]


def shingles(words: np.ndarray) -> np.ndarray:
    """A hash for every run of five words."""
    if len(words) < SHINGLE_WORDS:
        return words[:0]
    return mixed(sliding_window_view(words, SHINGLE_WORDS) @ SHINGLE_FACTORS[:SHINGLE_WORDS])


def paragraphs(text: bytes | None) -> tuple[np.ndarray, ...]:
    """First words, numbers of words, content hashes and band values (a row per
    band) of a text's paragraphs."""
    lines = [line.split() for line in (text or b"").lower().split(b"\n")]
    words = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(lines)), np.uint64)
    runs, sizes = shingles(words), np.array([len(line) for line in lines])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    if sizes.max() > LONG_LINE:
        cuts = np.flatnonzero(runs % np.uint64(CUT_EVERY) == 0)
        starts = np.r_[starts, cuts[sizes[np.searchsorted(ends, cuts, "right")] > LONG_LINE]]
    starts = np.unique(starts)
    sizes = np.diff(np.r_[starts, len(words)])
    starts, sizes = starts[sizes >= PARAGRAPH_WORDS], sizes[sizes >= PARAGRAPH_WORDS]
    if not len(starts):
        return starts, sizes, words[:0], np.zeros((BANDS, 0), np.uint64)
    contents = [xxh3_64_intdigest(words[a:a + n].tobytes()) for a, n in zip(starts, sizes)]
    # Every second stretch lies between two paragraphs.
    runs, bounds = np.r_[runs, runs[:1]], np.stack([starts, starts + sizes - SHINGLE_WORDS + 1], 1).ravel()
    bands = []
    for own in np.split(np.arange(BANDS * ROWS), BANDS):
        least = np.minimum.reduceat(runs * ROW_FACTORS[own, None], bounds, axis=1)[:, ::2]
        bands.append(mixed((mixed(least) * BAND_FACTORS[own, None]).sum(0)))
    return starts, sizes, np.array(contents, np.uint64), np.stack(bands)


def paragraph_table(docs: DataFrame) -> DataFrame:
    """``doc_id, doc_key, start, n_words, content`` and a column per band for every
    paragraph."""
    def run(batches):
        for batch in batches:
            parts = [paragraphs(t) for t in batch.column(2).to_pylist()]
            n = [len(p[0]) for p in parts]
            if sum(n):
                starts, sizes, contents, bands = (np.concatenate(x, -1) for x in zip(*parts))
                rows = pa.array(np.repeat(np.arange(len(n)), n))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(rows), batch.column(1).take(rows), pa.array(starts.astype(np.int32)),
                    pa.array(sizes.astype(np.int32)), *(pa.array(c.view(np.int64)) for c in (contents, *bands))],
                    names=[*PLACE, *BAND_NAMES])
        pa.default_memory_pool().release_unused()

    return keyed(docs).mapInArrow(run, "doc_id long, doc_key long, start int, n_words int, content long, "
                                  + ", ".join(f"{b} long" for b in BAND_NAMES))


def similar(inputs):
    """Links that join all similar paragraphs of each bucket, from rows ``bucket,
    content, shingles`` in the order of their buckets."""
    for _, rows in groupby(inputs, itemgetter(0)):
        groups = []
        for content, own in {c: frozenset(np.frombuffer(s, np.uint64).tolist()) for _, c, s in rows}.items():
            apart, joined = [], [(content, own)]
            for group in groups:
                partner = next((c for c, other in group if alike(own, other)), None)
                if partner is None:
                    apart.append(group)
                else:
                    yield content, partner
                    joined = group + joined
            groups = [*apart, joined]


def alike(one: frozenset, other: frozenset) -> bool:
    """Whether the Jaccard similarity of two sets reaches ``MIN_SIMILARITY``."""
    few, many = sorted((len(one), len(other)))
    if few < MIN_SIMILARITY * many:
        return False
    common = len(one & other)
    return common >= MIN_SIMILARITY * (few + many - common)


def similar_paragraphs(docs: DataFrame, table: DataFrame, part_size: int = PART_SIZE) -> DataFrame:
    """``a, b``: links that connect the contents of all similar paragraphs in
    ``table``, which holds the paragraphs of ``docs``."""
    different = stored(table.dropDuplicates(["content"]).drop("doc_id"), "different-paragraphs")
    entries = different.select(F.explode(F.array(*(
        F.xxhash64(F.lit(i), b) for i, b in enumerate(BAND_NAMES)))).alias("bucket"), "content")
    shared = stored(entries.groupBy("bucket").agg(F.min("content").alias("lo"), F.max("content").alias("hi"))
                    .where("lo <> hi").select("bucket"), "shared-bands")
    met = stored(entries.join(shared, "bucket", "left_semi"), "band-members")

    def sets(inputs):
        for text, places in inputs:
            words = word_hashes(text)
            for p in places:
                yield p["content"], np.unique(shingles(words[p["start"]:p["start"] + p["n_words"]])).tobytes()

    places = stored(different.join(met.select("content").distinct(), "content", "left_semi").groupBy("doc_key").agg(
        F.collect_list(F.struct("start", "n_words", "content")).alias("places")), "compared-places")
    compared = stored(keyed(docs).join(places, "doc_key").select("text", "places").mapInArrow(
        per_row(sets, ["content", "shingles"], [pa.int64(), pa.binary()]), "content long, shingles binary")
        .dropDuplicates(["content"]), "shingle-sets")
    return meetings(met, "content", part_size).join(compared, "content").select("bucket", "content", "shingles").repartition(
        "bucket").sortWithinPartitions("bucket").mapInArrow(
        per_row(similar, ["a", "b"], [pa.int64()] * 2), "a long, b long")


def near_paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id, doc_key, start, n_words, component, first_doc_id, removed`` for every
    paragraph of ``docs`` (``doc_id``, ``text``) with an equal or similar one in
    another document."""
    table = stored(paragraph_table(docs), "paragraphs")
    groups = connected_components(similar_paragraphs(docs, table)).select(F.col("node").alias("content"), "root")
    placed = table.select(*PLACE).join(groups, "content", "left").withColumn("component", F.coalesce("root", "content"))
    first = placed.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "doc_key")).alias("first"),
        F.min("doc_key").alias("lo"), F.max("doc_key").alias("hi")).where("lo <> hi").select("component", "first")
    return placed.join(first, "component").select(
        "doc_id", "doc_key", "start", "n_words", "component", F.col("first.doc_id").alias("first_doc_id"),
        (F.col("doc_key") != F.col("first.doc_key")).alias("removed"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """The columns of ``near_paragraphs`` for every run of words that several documents
    share.  The run in the document that keeps it gives the ``component``."""
    found = stored(shared_passages(docs), "passages").withColumn(
        "component", F.xxhash64("first_key", "first_start", "n_words"))
    kept = found.select(F.col("first_doc_id").alias("doc_id"), F.col("first_key").alias("doc_key"),
                        F.col("first_start").alias("start"), "n_words", "component", "first_doc_id",
                        F.lit(False).alias("removed")).distinct()
    return found.select("doc_id", "doc_key", "start", "n_words", "component", "first_doc_id",
                        F.lit(True).alias("removed")).unionByName(kept)


def repeated_paragraphs(docs: DataFrame) -> DataFrame:
    """Near paragraphs and shared runs of ``docs`` (``doc_id``, ``text``) with their
    ``kind``; ``start`` is the first word and ``removed`` is false in the document that
    keeps the passage."""
    return near_paragraphs(docs).withColumn("kind", F.lit("paragraph")).unionByName(
        repeated_runs(docs).withColumn("kind", F.lit("run")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that several documents share, with the document that keeps it."""
    return repeated_paragraphs(read_table(spark, data_dir, "documents")).drop("doc_key").select(
        "doc_id", "start", "n_words", "component", "first_doc_id", "removed", "kind")


def without(text: bytes, passages: list) -> bytes:
    """``text`` without the passages given by their first word and number of words."""
    words = [m.span() for m in WORD.finditer(text)]
    out, at = [], 0
    for start, n in sorted((p["start"], p["n_words"]) for p in passages):
        a, b = words[start][0], words[start + n - 1][1]
        out.append(text[at:max(a, at)])
        at = max(b, at)
    return b"".join([*out, text[at:]])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages left in one document only; a document
    without any words left goes.  ``n_chars`` follows the text."""
    key, passages = unused(docs, "_key"), unused(docs, "_passages")
    found = near_paragraphs(docs).where("removed").select("doc_key", "start", "n_words").union(
        shared_passages(docs).select("doc_key", "start", "n_words")).groupBy(F.col("doc_key").alias(key)).agg(
        F.collect_list(F.struct("start", "n_words")).alias(passages))

    joined = docs.withColumn(key, F.xxhash64("doc_id", "text")).join(found, key, "left")

    @F.arrow_udf("string")
    def shortened(text: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([t if not s else without(t.encode(), s).decode() for t, s in zip(
            text.to_pylist(), found.to_pylist())], pa.string())

    changed = joined.withColumn("text", shortened("text", passages))
    left = changed.where(F.col(passages).isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)
