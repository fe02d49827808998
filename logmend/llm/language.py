"""Language identification by nearest centroids of character n-grams.

A text's letters, in lower case and with one blank between words, become a
vector of hashed one- to three-byte n-grams, weighted by
log frequency and inverse document frequency and scaled to length one.  Each
language is described by several centroids from spherical k-means, so that
different kinds of text in one language need not share a centre.  A text gets
the language of the centroid with the largest cosine; a text further from it
than nearly all training texts of that centroid is marked as not accepted.

Document frequencies come from all training texts.  The centroids are fitted on
about ``PER_LANGUAGE`` texts of each language, chosen by a hash of their text; copies
of a text count once there.

Defined results: null texts and texts without a letter are ``und`` with score 0;
without any training text every prediction is ``und``; repeated rows keep a row
each.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmend.llm.common import per_row
from logmend.sources.tables import read_table, spread

SIZE = 1 << 12
CENTROIDS = 4
PER_LANGUAGE = 600
# Share of a centroid's training texts that lie beyond its rejection distance.
REJECTED_SHARE = 0.01
UNKNOWN = "und"
NO_LETTERS = re.compile(r"[\W\d_]+")


def counts(text: str) -> np.ndarray:
    """How often each hashed n-gram occurs in a whole text."""
    raw = np.frombuffer(NO_LETTERS.sub(" ", text.lower()).encode(), np.uint8)
    total = np.zeros(SIZE, np.int64)
    for at in range(0, len(raw), 1 << 18):
        x = raw[at:at + (1 << 18) + 2].astype(np.uint32)
        for grams in (x, x[:-1] * 257 + x[1:] + 1009, x[:-2] * 66049 + x[1:-1] * 257 + x[2:] + 5003):
            total += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=SIZE)
    return total


def vector(text: str, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(counts(text)) * idf
    return (x / max(np.linalg.norm(x), 1e-12)).astype(np.float32)


def clusters(x: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from spread-out starts: centroids and the cosine that all
    but ``REJECTED_SHARE`` of each centroid's texts reach."""
    centres = [x.mean(0)]
    while len(centres) < min(k, len(x)):
        centres.append(x[(x @ np.array(centres).T).max(1).argmin()])
    centres = np.array(centres)
    for _ in range(rounds):
        near = (x @ centres.T).argmax(1)
        centres = np.array([x[near == i].mean(0) if (near == i).any() else c for i, c in enumerate(centres)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    score = x @ centres.T
    near = score.argmax(1)
    return centres, np.array([np.quantile(score[near == i, i], REJECTED_SHARE) if (near == i).any() else 1.0
                              for i in range(len(centres))])


def fit(training: DataFrame) -> dict:
    """A model from ``text`` and ``lang``; rows without either are left out."""
    training = training.select("lang", "text").where("lang is not null and text is not null")

    def frequencies(batches):
        n, seen = 0, np.zeros(SIZE, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen += counts(text) > 0
                n += 1
        yield pa.RecordBatch.from_arrays([pa.array(range(SIZE + 1), pa.int32()), pa.array([*seen, n], pa.int64())], names=["gram", "n"])

    sizes = {r["lang"]: r["count"] for r in training.groupBy("lang").count().collect()}
    found = spread(training.select("text")).mapInArrow(frequencies, "gram int, n long").groupBy("gram").agg(
        F.sum("n").alias("n")).orderBy("gram").collect()
    seen = np.array([r["n"] for r in found] or [0] * (SIZE + 1), float)
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 0.1
    model = {"idf": idf, "langs": [], "centres": np.zeros((0, SIZE), np.float32), "least": np.zeros(0)}
    if not sizes:
        return model
    share = F.create_map(*(F.lit(v) for k, n in sizes.items() for v in (k, min(1.0, PER_LANGUAGE / n))))
    chosen = training.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).dropDuplicates(
        ["lang", "text"])
    texts: dict[str, list] = {}
    for lang, values in chosen.mapInArrow(per_row(
            lambda rows: ((lang, vector(text, idf).astype("<f2").tobytes()) for lang, text in rows),
            ["lang", "vector"], [pa.string(), pa.binary()]), "lang string, vector binary").collect():
        texts.setdefault(lang, []).append(np.frombuffer(values, "<f2"))
    for lang in sorted(texts):
        centres, least = clusters(np.array(texts[lang], np.float32), CENTROIDS)
        model["langs"] += [lang] * len(centres)
        model["centres"] = np.concatenate([model["centres"], centres.astype(np.float32)])
        model["least"] = np.concatenate([model["least"], least])
    return model


def predict(docs: DataFrame, model: dict) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine, 0 to 1) and ``accepted`` to ``docs``
    (``text`` and columns to keep); only the text decides."""
    kept = [c for c in docs.columns if c != "text"]

    def run(batches):
        for batch in batches:
            preds, scores, accepted = [], [], []
            for text in batch.column("text").to_pylist():
                pred, score, close = UNKNOWN, 0.0, False
                if text and model["langs"] and any(map(str.isalpha, text)):
                    cosines = model["centres"] @ vector(text, model["idf"])
                    best = int(cosines.argmax())
                    pred, score = model["langs"][best], min(1.0, max(0.0, float(cosines[best])))
                    close = score >= model["least"][best]
                preds.append(pred)
                scores.append(score)
                accepted.append(bool(close))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(preds, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(accepted, pa.bool_())], names=[*kept, "lang_pred", "score", "accepted"])

    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    return spread(docs).mapInArrow(run, schema)


def held_out() -> Column:
    """A fifth of the documents, chosen by a checksum of their id, is not learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language by a model that did not see the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    return predict(docs.select("doc_id", held_out().alias("held_out"), "text"), fit(docs.where(~held_out())))
