import pyarrow.parquet as pq
import pytest

from logmend.operators import pairing, skew
from logmend.plans import pairing as plans
from tests import model


def _model(data_dir):
    t = pq.read_table(f"{data_dir}/app_log.parquet", columns=["seq", "line"]).to_pandas()
    t = t.sort_values("seq")
    return model.pair((s, model.strip_cr(l)) for s, l in zip(t.seq, t.line))


@pytest.mark.parametrize("hot_rows", [None, 3])
def test_pairing_matches_sequential_model(spark, sf001, hot_rows):
    out, pending, suppressed = _model(sf001)
    actions = plans.log_actions(spark, sf001, hot_key_rows=hot_rows).cache()
    got = {tuple(r) for r in pairing.emissions(actions).collect()}
    assert got == set(out)
    assert len(got) == len(out)
    got_pending = {(r.route, r.key): (r.seq, r.line) for r in pairing.pending_at_end(actions).collect()}
    assert got_pending == pending
    got_supp = sorted(tuple(r) for r in pairing.suppressed_repeats(actions).collect())
    assert got_supp == sorted(suppressed)
    actions.unpersist()


@pytest.mark.parametrize("arrival", [
    "if(id < 99000, id, id * 1000000)",        # nearly all rows in one burst
    "id % 2 * 1099511627776 + id",             # two topic partitions
])
def test_hot_key_chunks_are_even_however_rows_arrive(spark, arrival):
    rows = spark.range(100_000).selectExpr("'k' AS key", f"{arrival} AS seq").union(
        spark.range(1000).selectExpr("concat('cold', id) AS key", "id AS seq"))
    hot = skew.detect(rows, ["key"], 5000, order="seq", chunk_rows=5000)
    assert [r.key for r in hot.collect()] == ["k"]
    sizes = [r["count"] for r in rows.join(hot, "key").groupBy(skew.chunk_of("seq")).count().collect()]
    assert len(sizes) >= 15 and max(sizes) <= 10_000
