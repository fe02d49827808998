"""The whole pipeline on a small folder with planted cases."""

from __future__ import annotations

import random

import corpus_pipeline

random.seed(12)


def words(n):
    return " ".join("".join(random.choices("abcdefghijkl", k=6)) for _ in range(n))


def test_planted_cases_leave_and_clean_documents_stay(spark, tmp_path):
    copied, passage, item = words(120), words(80), words(20)
    texts = {i: words(100 + i) for i in range(20)}
    texts |= {20: copied, 21: copied, 22: words(90) + " " + passage, 23: passage + " " + words(90), 24: f"{words(60)} {item} {words(60)}",
              25: "too short", 26: None, 27: ""}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {*range(21), 22, 23}
    used = {}
    for r in packed:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in used.values():
        pieces.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(pieces, [*pieces[1:], (sum(pieces[-1]), 0)])) and sum(pieces[-1]) <= 1024

    kept, names = docs, [name for name, _ in corpus_pipeline.STAGES]
    assert names[0] == "quality rules" and len(names) == 5
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path)).cache()
        assert kept.columns == docs.columns
    left = {r.doc_id: r.text for r in kept.collect()}
    assert passage in left[22] and passage not in left[23] and left[3] == texts[3]


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
