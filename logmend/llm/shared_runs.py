"""Runs of words that documents share wherever their lines break, from exact seeds
extended word by word.

A seed is a run of ``SEED_WORDS`` words.  Where seeds begin depends on their own
words only: in every ``SPACING`` five-word shingles in a row the one with the
smallest hash begins one, wherever a writer broke lines.  So any 24 words copied
into two documents have a whole seed in common there.  The first document with a
seed keeps it.  Seeds that follow each other in the same two documents form a
chain, and each chain is extended word by word to both sides against the document
that keeps it, across single changed words where enough equal words follow.  What
is found with at least ``PASSAGE_WORDS`` equal words is a repeated passage.

Near copies: two passages of 50 words or more whose sets of five-word shingles
have a Jaccard similarity of at least 0.8 differ in at most one word in 45, so
they share a run of 24 words and are always found.

Defined results: null and short texts have no passages; seeds that mostly repeat
themselves are left to quality rules; repeats inside one document and repeated
rows do not count as repeats across documents; an empty table gives no rows.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from logmend.llm.common import per_row, small, stored
from logmend.sources.tables import spread

PASSAGE_WORDS = 20
SEED_WORDS = 12
SPACING = 13
SHINGLE_WORDS = 5
# Words beside a chain that are compared: up to 12 before the next seed's run, a
# changed word, and a rest too short for a seed of its own.
REACH = 40
# Equal words that outweigh a changed one.
CHANGE_COST = 4
FACTORS = np.random.default_rng(11).integers(0, 2**63, 32, np.uint64) * 2 + 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(32))) * FACTORS[0]
    return x ^ (x >> np.uint64(29))


def word_hashes(text: bytes | None) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, (text or b"").lower().split()), np.uint64)


def seeds(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """First words of a text's seeds and their content hashes."""
    words = word_hashes(text)
    if len(words) < PASSAGE_WORDS:
        return np.zeros(0, np.int64), words[:0]
    found, size = mixed(sliding_window_view(words, SHINGLE_WORDS) @ FACTORS[1:1 + SHINGLE_WORDS]), SEED_WORDS - SHINGLE_WORDS + 1
    views = sliding_window_view(found, min(SPACING, len(found)))
    starts = np.unique(views.argmin(1) + np.arange(len(views)))
    starts = starts[starts <= len(found) - size]
    own = found[starts[:, None] + np.arange(size)]
    varied = (np.diff(np.sort(own, 1), axis=1) != 0).sum(1) + 1 >= size // 2
    return starts[varied], mixed(own[varied] @ FACTORS[6:6 + size])


def seed_table(docs: DataFrame) -> DataFrame:
    """``doc_id, doc_key, start, content`` for every seed."""
    def run(batches):
        for batch in batches:
            parts = [seeds(t) for t in batch.column(2).to_pylist()]
            n = [len(p[0]) for p in parts]
            if sum(n):
                starts, contents = (np.concatenate(x) for x in zip(*parts))
                rows = pa.array(np.repeat(np.arange(len(n)), n))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(rows), batch.column(1).take(rows),
                    pa.array(starts.astype(np.int32)), pa.array(contents.view(np.int64))],
                    names=["doc_id", "doc_key", "start", "content"])

    return keyed(docs).mapInArrow(run, "doc_id long, doc_key long, start int, content long")


def keyed(docs: DataFrame) -> DataFrame:
    return spread(docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("doc_key"),
                              F.col("text").cast("binary").alias("text")))


def chained(inputs):
    """Chains of seeds that follow each other in a document and its keeper."""
    for *pair, shift, starts in inputs:
        first = last = None
        for start in sorted(starts):
            if first is not None and start - last > SEED_WORDS:
                yield *pair, first, first - shift, last + SEED_WORDS - first
                first = None
            first, last = start if first is None else first, start
        yield *pair, first, first - shift, last + SEED_WORDS - first


def reach(own: np.ndarray, other: np.ndarray) -> tuple[int, int]:
    """How far two runs of words go together from their beginning, across changed
    words that enough equal ones follow, and how many words are equal before the
    first change."""
    n = min(len(own), len(other))
    same = own[:n] == other[:n]
    score = np.cumsum(np.where(same, 1, -CHANGE_COST))
    exact = n if same.all() else int(same.argmin())
    return (int(score.argmax()) + 1 if n and score.max() > 0 else 0), exact


def shared_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, doc_key, start, n_words, first_doc_id, first_key, first_start`` for
    every passage of ``docs`` (``doc_id``, ``text``) that an earlier document, by id,
    keeps."""
    table = stored(seed_table(docs), "seeds")
    first = stored(table.groupBy("content").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "doc_key", "start")).alias("first"),
        F.min("doc_key").alias("lo"), F.max("doc_key").alias("hi")).where("lo <> hi").select(
        "content", F.col("first.doc_id").alias("first_doc_id"), F.col("first.doc_key").alias("first_key"),
        F.col("first.start").alias("first_start")), "first-places")
    ids = ["doc_id", "doc_key", "first_doc_id", "first_key"]
    # Sorted and merged at every size: the table of first places grows with the corpus.
    chains = stored(table.join(first.hint("merge"), "content").where("doc_key <> first_key").groupBy(
        *ids, (F.col("start") - F.col("first_start")).alias("shift")).agg(F.collect_set("start").alias("starts")).mapInArrow(
        per_row(chained, [*ids, "start", "first_start", "n_words"], [pa.int64()] * 4 + [pa.int32()] * 3),
        "doc_id long, doc_key long, first_doc_id long, first_key long, start int, first_start int, n_words int"), "chains")

    def beside(inputs):
        for key, text, places in inputs:
            words = word_hashes(text)
            for p in places:
                a, b = p["first_start"], p["first_start"] + p["n_words"]
                yield key, a, p["n_words"], words[max(0, a - REACH):a].tobytes(), words[b:b + REACH].tobytes()

    at = ["first_key", "first_start", "n_words"]
    places = stored(chains.select(*at).distinct().groupBy("first_key").agg(
        F.collect_list(F.struct("first_start", "n_words")).alias("places")), "kept-places")
    kept = keyed(docs).join(small(places.select("first_key")), F.col("doc_key") == F.col("first_key"), "left_semi").join(
        places, F.col("doc_key") == F.col("first_key")).select("first_key", "text", "places").mapInArrow(per_row(
            beside, [*at, "before", "after"], [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]),
        "first_key long, first_start int, n_words int, before binary, after binary").dropDuplicates(at)
    found = chains.join(kept, at).groupBy("doc_key").agg(F.collect_list(F.struct(
        "doc_id", "first_doc_id", "first_key", "start", "first_start", "n_words", "before", "after")).alias("chains"))

    def extended(inputs):
        for key, text, chains in inputs:
            words, spans = word_hashes(text), set()
            for c in chains:
                a, b = c["start"], c["start"] + c["n_words"]
                left, equal_left = reach(words[max(0, a - REACH):a][::-1], np.frombuffer(c["before"], np.uint64)[::-1])
                right, equal_right = reach(words[b:b + REACH], np.frombuffer(c["after"], np.uint64))
                if equal_left + c["n_words"] + equal_right >= PASSAGE_WORDS:
                    spans.add((c["first_key"], c["start"] - c["first_start"], a - left, b + right, c["first_doc_id"]))
            # Chains on both sides of a changed word reach into each other.
            order = lambda s: (s[0], s[1])
            for (first_key, shift), own in groupby(sorted(spans, key=lambda s: s[:4]), key=order):
                own = list(own)
                start, end = own[0][2:4]
                for _, _, a, b, _ in own[1:]:
                    if a > end:
                        yield chains[0]["doc_id"], key, start, end - start, own[0][4], first_key, start - shift
                        start = a
                    end = max(end, b)
                yield chains[0]["doc_id"], key, start, end - start, own[0][4], first_key, start - shift

    found = stored(found, "extensions")
    names = ["doc_id", "doc_key", "start", "n_words", "first_doc_id", "first_key", "first_start"]
    return keyed(docs).join(small(found.select("doc_key")), "doc_key", "left_semi").join(found, "doc_key").select(
        "doc_key", "text", "chains").mapInArrow(per_row(
            extended, names, [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32()]),
        "doc_id long, doc_key long, start int, n_words int, first_doc_id long, first_key long, first_start int").distinct()
