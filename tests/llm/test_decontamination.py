"""Benchmark contamination against a plain search for every window."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest

from logmend.llm import common, decontamination
from tests.helpers import table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def words_of(text):
    return WORD.findall((text or "").translate(UPPER))


def searched(docs, items):
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` of ``docs``."""
    windows = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(item)
    rows = []
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[i:i + size])):
                    found |= items_here
                    hit.update(range(i, i + size))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        rows.append((doc, len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words)))
    return sorted(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_documents(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    docs, items = table(data, "documents"), table(data, "benchmark")
    want = searched(zip(docs.doc_id, docs.text), [(str(i), t) for i, t in zip(items.item_id, items.text)])
    got = decontamination.document_contamination(spark, data).drop("n_near_items")
    assert sorted(map(tuple, got.collect())) == want


def test_benchmark_words_in_many_blocks(spark, monkeypatch):
    random.seed(9)
    draw = lambda n: [f"w{random.randrange(400)}" for _ in range(n)]
    items = [(str(i), " ".join(draw(30))) for i in range(20)] + [("short", "W1, w2")]
    long = draw(300_000)
    long[1000:1000] = items[3][1].split()
    docs = [(1, " ".join(long)), (2, " ".join(draw(50)) + " " + items[5][1]), (3, items[7][1]), (4, None), (5, "w1 w2"),
            *((i, " ".join(draw(80))) for i in range(6, 40))]
    frames = [spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")]
    monkeypatch.setattr(common, "MAX_BROADCAST_ROWS", 5)
    found = decontamination.contamination(*frames)
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()]
    assert sorted((d, n, h, len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), h > 0 and 20 * h >= n)
                  for d, n, h, i in got) == searched(docs, items)
