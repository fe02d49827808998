"""Document quality from a classifier and from the sites documents come from.

Words whose labelled documents are mostly toxic become toxic terms; a document's
form (symbols, capitals, repetition, length) and its toxic terms feed two small
logistic models, one for quality and one for toxicity.  The scores of all
documents are then summed per site and section.  Those rates are shrunk toward
the site and the site toward all documents, and shift each document's score as
a prior would: a middling document of a good site is kept, the same one of a bad
site is not.

Models are fitted on about ``LABELLED`` labelled texts, chosen by a hash.  Every
different text among them is used; near copies with the same labels count once.
Rates cover all documents.

Defined results: null and empty texts have no words and are not kept; rows
without site or section share one named by the empty string; without labels
every document scores one half; repeated rows keep a row each.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmend.llm.common import per_row, settled, stored
from logmend.llm.copies import signature, without_copies
from logmend.llm.shrinkage import nested_rates
from logmend.sources.tables import read_table, spread

LABELLED = 20_000
# At least this share of a toxic term's labelled texts is toxic, and the chance of
# that at the usual rate is below e to the minus MIN_EVIDENCE.
MIN_TOXIC_SHARE, MIN_EVIDENCE = 0.75, 16
MAX_TERMS = 10_000
TERM = re.compile(r"[^\W\d_]+")
SYMBOLS = re.compile(r"[#*$%&|<>]")
MAX_SHIFT = 2.0


def terms(text: str | None) -> set[str]:
    return set(TERM.findall((text or "").lower()))


def features(text: str | None, toxic: frozenset[str]) -> list[float]:
    """A whole text's form and its toxic terms, each about 0 to 1."""
    text = text or ""
    words = text.split()
    n, chars = max(1, len(words)), max(1, len(text))
    repeats = sum(map(str.__eq__, words, words[1:]))
    return [1.0, min(1.0, 3 * len(SYMBOLS.findall(text)) / n), min(1.0, 3 * text.count("!") / n),
            sum(map(str.isupper, words)) / n, repeats / n, len(set(words)) / n,
            min(1.0, np.log1p(len(words)) / 10), min(1.0, chars / n / 20),
            float(bool(toxic) and not toxic.isdisjoint(terms(text)))]


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(curve, x.T @ (p - y) + ridge * w)
    return w


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, quality, toxic, terms`` of the labelled texts that models are fitted on."""
    labels = labels.where("quality is not null and toxic is not null").select("doc_id", "quality", "toxic")
    share = LABELLED / max(1, labels.count())
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def measured(inputs):
        for key, text, quality, toxic in inputs:
            found = terms(text)
            yield key, signature(found), text, quality, toxic, list(found)

    texts = stored(docs.select("doc_id", F.col("text").cast("string")).join(labels, "doc_id").select(
        F.xxhash64("text", "quality", "toxic").alias("key"), "text", F.col("quality").cast("long"),
        F.col("toxic").cast("long")).dropDuplicates(["key"]).mapInArrow(per_row(
            measured, ["key", "signature", "text", "quality", "toxic", "terms"],
            [pa.int64(), pa.binary(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string())]),
        "key long, signature binary, text string, quality long, toxic long, terms array<string>"), "labelled")
    # The sample's signatures are a few megabytes at most.
    groups = defaultdict(list)
    for row in texts.select("key", "signature", "quality", "toxic").orderBy("key").collect():
        groups[row["quality"], row["toxic"]].append((row["key"], bytes(row["signature"])))
    kept = [(rows[i][0],) for rows in groups.values() for i in without_copies([s for _, s in rows])]
    return texts.join(F.broadcast(docs.sparkSession.createDataFrame(kept, "key long")), "key", "left_semi").select(
        "text", "quality", "toxic", "terms")


def fit(docs: DataFrame, labels: DataFrame) -> dict:
    """Toxic terms and the two models from labelled documents."""
    texts = labelled_texts(docs, labels)
    usual = texts.agg((F.coalesce(F.sum("toxic"), F.lit(0)) + 1) / (F.count(F.lit(1)) + 2)).first()[0]
    share = F.col("hits") / F.col("n")
    rest = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    found = texts.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("hits")).where(
        (share >= MIN_TOXIC_SHARE) & (F.col("n") * (share * F.log(share / usual) + rest) >= MIN_EVIDENCE))
    toxic = frozenset(r["term"] for r in found.orderBy(F.desc("n"), "term").limit(MAX_TERMS).collect())
    rows = texts.select("text", "quality", "toxic").mapInArrow(per_row(
        lambda inputs: ((features(t, toxic), q, x) for t, q, x in inputs), ["x", "quality", "toxic"],
        [pa.list_(pa.float64()), pa.int64(), pa.int64()]), "x array<double>, quality long, toxic long").collect()
    if not rows:
        return {"terms": toxic, "weights": np.zeros((2, len(features("", toxic))))}
    x = np.array([r["x"] for r in rows])
    return {"terms": toxic, "weights": np.stack([
        logistic(x, np.array([r[k] for r in rows], float)) for k in ("quality", "toxic")])}


def scores(docs: DataFrame, model: dict, site: str, section: str) -> DataFrame:
    """``doc_id, site, section, n_words, good, toxic``: the classifier's evidence."""
    def rows(inputs):
        for doc_id, own_site, own_section, text in inputs:
            p = 1 / (1 + np.exp(-np.clip(model["weights"] @ features(text, model["terms"]), -30, 30)))
            yield doc_id, own_site, own_section, len((text or "").split()), float(p[0]), float(p[1])

    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    return spread(docs.select(F.col("doc_id").cast("long"), name(site), name(section), F.col("text").cast("string"))
                  ).mapInArrow(per_row(rows, ["doc_id", "site", "section", "n_words", "good", "toxic"], [
                      pa.int64(), pa.string(), pa.string(), pa.int64(), pa.float64(), pa.float64()]),
        "doc_id long, site string, section string, n_words long, good double, toxic double")


def logit(p: Column) -> Column:
    p = F.least(F.lit(1 - 1e-6), F.greatest(F.lit(1e-6), p))
    return F.log(p / (1 - p))


def document_scores(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """``doc_id, quality, toxicity, site_quality, site_toxicity, kept`` for every row
    of ``docs`` (``doc_id``, ``text``, ``site`` and ``section``)."""
    evidence = stored(scores(docs, fit(docs, labels), site, section), "evidence")
    result = evidence
    for kind in ("good", "toxic"):
        groups = settled(evidence.groupBy("site", "section").agg(
            F.count(F.lit(1)).cast("double").alias("n"), F.sum(kind).alias("hits")))
        total = groups.agg((F.sum("hits") / F.sum("n")).alias("rate")).first()["rate"]
        rates = nested_rates(groups, ["site", "section"]).select("site", "section", F.col("rate").alias(f"{kind}_rate"))
        shift = logit(F.col(f"{kind}_rate")) - logit(F.lit(0.5 if total is None else total))
        shift = F.least(F.lit(MAX_SHIFT), F.greatest(F.lit(-MAX_SHIFT), shift))
        result = result.join(rates, ["site", "section"]).withColumn(
            f"{kind}_post", 1 / (1 + F.exp(-logit(F.col(kind)) - shift)))
    return result.select(
        "doc_id", F.col("good_post").alias("quality"), F.col("toxic_post").alias("toxicity"),
        F.col("good_rate").alias("site_quality"), F.col("toxic_rate").alias("site_toxicity"),
        ((F.col("n_words") > 0) & (F.col("good_post") >= 0.5) & (F.col("toxic_post") < 0.5)).alias("kept"))


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality and toxicity and whether it is kept."""
    return document_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
