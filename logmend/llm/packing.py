"""Packing documents into fixed-length training sequences by length patterns.

The lengths of all pieces form a histogram of at most ``max_tokens`` bins.
Patterns of two or three lengths that fill a sequence exactly are given repeat
counts by non-negative least squares on that histogram, the counts are rounded,
and what is left is packed best fit first, also on the histogram.  Only the
histogram and the resulting table of places visit the driver; its size depends
on ``max_tokens``, not on the corpus.  Each piece then finds its place from its
length and its number among the pieces of that length.

Defined results: null or empty text is a document of the end token alone;
repeated rows are packed each for itself; an empty table gives no sequences.
"""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmend.llm.common import per_row, stored
from logmend.llm.tokens import encode_texts
from logmend.sources.tables import read_table, spread

MAX_TOKENS = 1024
END_ID = 2


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = END_ID,
                 max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's ids with an end id,
    cut only if longer than ``max_tokens``; then every piece but the first is
    full.  ``ids`` holds little-endian unsigned 32-bit integers."""
    def rows(inputs):
        for group in batched(inputs, 2000):
            for (doc_id, _), ids in zip(group, encode_texts((text for _, text in group), tokenizer, end_id)):
                n = len(ids) // 4
                first = (n - 1) % max_tokens + 1
                cuts = [0, *range(first, n + 1, max_tokens)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    yield doc_id, k, a, b - a, ids[4 * a:4 * b]

    return spread(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))).mapInArrow(
        per_row(rows, ["doc_id", "piece", "start", "length", "ids"],
                [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]),
        "doc_id long, piece int, start long, length long, ids binary")


def exact_patterns(size: int, most: int = 200_000) -> np.ndarray:
    """Rows of three lengths, largest first and zero for none, that add up to
    ``size``; pairs alone where there would be over ``most`` triples."""
    a = np.arange(1, size)
    pairs = np.stack([size - a, a, np.zeros_like(a)], 1)[: size // 2]
    if size * size // 12 > most:
        return pairs
    i, j = np.meshgrid(a, a, indexing="ij")
    k = size - i - j
    keep = (i >= j) & (j >= k) & (k > 0)
    return np.concatenate([pairs, np.stack([i[keep], j[keep], k[keep]], 1)])


def fit_repeats(counts: np.ndarray, patterns: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Non-negative least squares: repeats ``x`` so that the patterns use about
    ``counts[l]`` pieces of each length ``l``, by multiplicative updates."""
    flat = patterns.ravel()
    width = patterns.shape[1]

    def per_pattern(by_length):
        by_length[0] = 0
        return by_length[patterns].sum(1)

    target = per_pattern(counts.copy())
    x = target / max(1, len(patterns))
    for _ in range(rounds):
        used = np.bincount(flat, np.repeat(x, width), len(counts))
        x = x * target / np.maximum(per_pattern(used), 1e-9)
    return x


def pack_best_fit(counts: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first, for all pieces of a length at once: the fullest
    sequence with room takes as many pieces as fit before the next one is tried."""
    room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in range(size, 0, -1):
        left = int(counts[length])
        space = length
        while left:
            while space < size and not room.get(space):
                space += 1
            if space == size:
                each = size // length
                whole, rest = divmod(left, each)
                if whole:
                    room[size - each * length].append(((length,) * each, whole))
                if rest:
                    room[size - rest * length].append(((length,) * rest, 1))
                break
            pattern, n = room[space].pop()
            each = min(space // length, left)
            taken = min(n, left // each)
            if n > taken:
                room[space].append((pattern, n - taken))
            room[space - each * length].append((pattern + (length,) * each, taken))
            left -= each * taken
    return [x for group in room.values() for x in group]


def plan_patterns(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths with their repeats that use every piece counted in
    ``counts`` (indexed by length) exactly once."""
    size = len(counts) - 1
    left = counts.astype(np.int64).copy()
    plan = []
    if left[1:size].any():
        patterns = exact_patterns(size)
        patterns = patterns[np.where(patterns > 0, left[patterns] > 0, True).all(1)]
        total = np.floor(np.cumsum(fit_repeats(left.astype(float), patterns)) + 0.5)
        repeats = np.diff(total, prepend=0).astype(np.int64)
        for pattern, n in zip(patterns[repeats > 0].tolist(), repeats[repeats > 0].tolist()):
            pattern = tuple(x for x in pattern if x)
            n = min(n, *(int(left[x]) // pattern.count(x) for x in pattern))
            if n:
                for x in pattern:
                    left[x] -= n
                plan.append((pattern, n))
    return plan + pack_best_fit(left, size)


def places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows ``length, first number, sequence of that number, offset``, sorted:
    pieces of a length fill their places in the order of their numbers."""
    used: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for pattern, n in plan:
        offset = 0
        for length in pattern:
            rows.append((length, used[length], sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece``,
    ``start`` and ``length`` (1 to ``max_tokens``).  ``pieces`` is read three
    times and must be a stored table."""
    spark = pieces.sparkSession
    counts = np.zeros(max_tokens + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    table = places(plan_patterns(counts))
    span = int(counts.max()) + 1
    keys = table[:, 0] * span + table[:, 1]

    # Numbers within a length, without handing one length to one task: pieces are
    # dealt to chunks, numbered there, and shifted by the counts of earlier chunks.
    chunks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_chunk", F.pmod(F.xxhash64("doc_id", "piece", "start"), F.lit(chunks)))
    before = Window.partitionBy("length").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    bases = dealt.groupBy("length", "_chunk").agg(F.count(F.lit(1)).alias("_n")).select(
        "length", "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    order = [c for c in pieces.columns if c != "length"]
    numbered = dealt.withColumn("_number", F.row_number().over(
        Window.partitionBy("length", "_chunk").orderBy(*order)) - 1)
    ranked = numbered.join(bases, ["length", "_chunk"]).select(
        *pieces.columns, (F.col("_base") + F.col("_number")).alias("_number"))

    def seat(batches):
        for batch in batches:
            length = batch.column("length").to_numpy()
            number = batch.column("_number").to_numpy()
            at = np.searchsorted(keys, length * span + number, side="right") - 1
            rest = [batch.column(c) for c in pieces_columns]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(table[at, 2] + number - table[at, 1]), pa.array(table[at, 3])],
                names=[*pieces_columns, "sequence_id", "offset"])

    pieces_columns = pieces.columns
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(seat, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids, doc_ids, lengths`` of packed pieces that carry ``ids``:
    the training sequences, each at most ``max_tokens`` long."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("p")).select(
        "sequence_id",
        F.aggregate("p", F.lit(b""), lambda ids, x: F.concat(ids, x["ids"])).alias("ids"),
        F.col("p.doc_id").alias("doc_ids"), F.col("p.length").alias("lengths"))


def packed_documents(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Every document's pieces with their place in packed 1024-token sequences
    and a checksum of their ids."""
    docs = read_table(spark, data_dir, "documents") if docs is None else docs
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(pieces, "pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
