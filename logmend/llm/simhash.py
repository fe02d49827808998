"""Near-duplicate documents by SimHash fingerprints and pivot distances.

Every text gets a 64-bit fingerprint of its word shingles; two documents are
linked when their fingerprints differ in at most ``max_distance`` bits, and
linked documents form groups.

Equal fingerprints are collapsed first.  The 64 bits are cut into blocks; two
fingerprints within the distance agree on all but ``max_distance`` blocks, so
every choice of agreeing blocks is a bucket key and no link is missed.  In a
bucket each fingerprint has a table of its Hamming distances to many pivot
fingerprints.  By the triangle inequality two fingerprints are at least as far
apart as any pivot's distances to them, so a pair is discarded by its largest
coordinate difference, and only survivors are compared.  A bucket passes on
just enough links to join what belongs together, never all pairs; a bucket with
very many fingerprints is cut into parts and every two parts meet in a task of
their own.

Defined results: null, empty and blank texts have fingerprint zero, linked like
any other; repeated rows and ids keep a row each; rows without an id take part,
and a group's id is the smallest one present; an empty table gives no rows.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logmend.llm.common import meetings, per_row, settled, signed, stored, unused
from logmend.llm.components import connected_components
from logmend.sources.tables import read_table, spread

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# Two more blocks than may differ: each bucket key holds about 21 agreeing bits.
SPARE_BLOCKS = 2
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, np.uint64)
# Fingerprints compared with each other in one task.
PART_SIZE = 20_000


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole UTF-8 text over lower-cased word shingles."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for a in range(0, n, 1 << 15):
        block = hashes[a:a + (1 << 15)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, doc_key, fingerprint`` per row; ``doc_key`` hashes id and text."""
    def rows(inputs):
        for doc_id, key, text in inputs:
            yield doc_id, key, signed(fingerprint(text, shingle_words))

    return spread(docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text"),
                              F.col("text").cast("binary"))).mapInArrow(
        per_row(rows, ["doc_id", "doc_key", "fingerprint"], [pa.int64()] * 3),
        "doc_id long, doc_key long, fingerprint long")


def spanning_links(values: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that join all of ``values`` (distinct) connected by steps of at most
    ``max_distance`` bits; one link less than there are values in each group."""
    table = np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int8)
    rest, links = np.arange(len(values)), []
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            at = front.pop()
            near = np.abs(table[rest] - table[at]).max(1) <= max_distance
            near[near] = np.bitwise_count(values[rest[near]] ^ values[at]) <= max_distance
            if near.any():
                found = rest[near]
                links += zip(repeat(at), found)
                front += found.tolist()
                rest = rest[~near]
    return links


def bucket_links(max_distance: int):
    """Arrow batch function: links within each run of equal ``bucket``."""
    def linked(buckets, values):
        edges = np.flatnonzero(np.diff(buckets)) + 1
        starts, ends = np.r_[0, edges], np.r_[edges, len(buckets)]
        pairs = []
        for a, b in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
            group = np.unique(values[a:b])
            pairs += [(group[i], group[j]) for i, j in spanning_links(group, max_distance)]
        found = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    def run(batches):
        buckets, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            buckets = np.r_[buckets, batch.column(0).to_numpy()]
            values = np.r_[values, batch.column(1).to_numpy().view(np.uint64)]
            whole = np.searchsorted(buckets, buckets[-1]) if len(buckets) else 0
            if whole:
                yield linked(buckets[:whole], values[:whole])
                buckets, values = buckets[whole:], values[whole:]
        if len(buckets):
            yield linked(buckets, values)

    return run


def fingerprint_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE,
                      part_size: int = PART_SIZE) -> DataFrame:
    """``a, b``: links that connect all ``fingerprint`` values within
    ``max_distance`` bits of each other."""
    n = max_distance + SPARE_BLOCKS
    cuts = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(c) for c in combinations(blocks, SPARE_BLOCKS)]
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(signed(m))))
            for i, m in enumerate(masks)]
    entries = distinct.select(F.explode(F.array(*keys)).alias("bucket"), "fingerprint")
    return meetings(entries, "fingerprint", part_size).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        bucket_links(max_distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, doc_key, fingerprint, group_key, component_id`` for every row of
    ``docs`` (``doc_id``, ``text``); ``component_id`` is the smallest id in its
    group and ``group_key`` tells groups apart even where ids repeat."""
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = settled(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    members = groups.join(distinct, groups.node == distinct.fingerprint).select(
        "node", "root", "first_id")
    names = members.groupBy("root").agg(F.min("first_id").alias("group_id"))
    named = members.join(names, "root").select(F.col("node").alias("fingerprint"), "root", "group_id")
    each = distinct.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("group_key"),
        F.coalesce("group_id", "first_id").alias("component_id"))
    return prints.join(each, "fingerprint").select(
        "doc_id", "doc_key", "fingerprint", "group_key", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal and its near-duplicate group."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: its smallest id."""
    groups = near_duplicates(docs)
    first = groups.groupBy("group_key").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "doc_key")).alias("k")).select("k.doc_key")
    key = unused(docs, "_key")
    return docs.withColumn(key, F.xxhash64("doc_id", "text")).join(
        first.select(F.col("doc_key").alias(key)), key, "left_semi").dropDuplicates(
        [key]).select(*docs.columns)
