"""Callers' columns survive, whatever their names."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from logmend.llm import decontamination, line_rules, paragraphs, simhash

NAMES = ["_key", "__KEY", "_lines", "_passages", "doc_key", "words", "term"]


@pytest.mark.parametrize("stage", ["lines", "copies", "passages", "benchmark"])
def test_columns_stay(spark, stage):
    random.seed(3)
    text = lambda n: " ".join("".join(random.choices("abcdefgh", k=6)) for _ in range(n))
    shared = text(70)
    docs = spark.createDataFrame([(i, f"{text(80)} {shared}", "en", "s", 0) for i in range(4)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.select("*", *(F.concat(F.lit(n), "doc_id").alias(n) for n in NAMES)).cache()
    items = spark.createDataFrame([(1, text(20))], "item_id long, text string")
    left = {"lines": line_rules.cleaned, "copies": simhash.one_per_group, "passages": paragraphs.without_repeats,
            "benchmark": lambda d: decontamination.decontaminated(d, items)}[stage](docs)
    assert left.columns == docs.columns
    rows = left.collect()
    assert len(rows) == 4 and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in NAMES)
