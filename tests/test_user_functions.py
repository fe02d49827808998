"""Callers' functions: ordered folds and table functions."""

from __future__ import annotations

import random
from functools import reduce

from logmend.plans import user


def test_fold_keeps_the_order_of_a_hot_key(spark):
    random.seed(6)
    # Strings joined together: associative, but not commutative.
    rows = [("hot", i, chr(97 + i % 26)) for i in range(4000)] + [(None, 1, "n"), ("x", 2, "b"), ("x", 1, "a"), ("x", 3, None), ("y", 1, None)]
    frame = spark.createDataFrame(random.sample(rows, len(rows)), "key string, seq long, v string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = user.fold_by_key(frame, "key", "v", lambda a, b: a + b, "key string, folded string", "seq").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = {k: reduce(lambda a, b: a + b, [v for g, _, v in rows if g == k and v]) for k in ("hot", None)} | {"x": "ab"}
    assert {r.key: r.folded for r in found} == want and len(found) == 3


def test_flat_map_from_sql(spark):
    spark.createDataFrame([(1, "a,b"), (2, ""), (3, "c")], "seq long, line string").createOrReplaceTempView("made_up_lines")

    def fields(row):
        return [(row.seq, i, f) for i, f in enumerate(row.line.split(",")) if f]

    user.register_flat_map(spark, "fields_of", fields, "seq long, pos int, field string")
    found = spark.sql("SELECT * FROM fields_of(TABLE(made_up_lines) PARTITION BY seq)").collect()
    assert sorted(map(tuple, found)) == [(1, 0, "a"), (1, 1, "b"), (3, 0, "c")]
