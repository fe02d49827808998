"""Physical plan checks: shuffles, Python evaluation and column pruning."""

import contextlib
import io
import os
import re

from logmend.plans import events, pairing, parsing


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_pairing_is_one_shuffle_and_no_python(spark, data_root):
    spark.catalog.clearCache()
    data_dir = os.path.join(data_root, "sf0.01")
    plan = _plan(pairing.transaction_join(spark, data_dir))
    shuffles = re.findall(r"Exchange hashpartitioning\([^)]*\)", plan)
    assert len(shuffles) == 1, shuffles
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    assert "ReadSchema: struct<seq:bigint,line:string>" in plan


def test_route_filter_runs_before_the_shuffle(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    plan = _plan(pairing.account_join(spark, data_dir))
    shuffle_at = plan.index("Exchange hashpartitioning")
    assert "(route" in plan[shuffle_at:] and "= 2)" in plan[shuffle_at:]


def test_window_sums_aggregate_before_the_shuffle(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    plan = _plan(events.tumbling_sum(spark, data_dir))
    assert "partial_sum" in plan
    assert "ReadSchema: struct<key:string,v:int,ts:timestamp>" in plan


def test_tag_census_reads_only_lines(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    plan = _plan(parsing.tag_census(spark, data_dir))
    assert "ReadSchema: struct<line:string>" in plan
    assert "partial_count" in plan
