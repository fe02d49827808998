"""Stateful operators on keys whose rows come in many frames."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from logmend.streaming import consumer, keyed, ordering, pairing
from tests import model


class Value:
    """Stands in for a key's state."""

    value = None

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def clear(self):
        self.value = None


def frames(rows: pd.DataFrame, size: int):
    rows = rows.sample(frac=1, random_state=1)
    return iter([rows[i:i + size].reset_index(drop=True) for i in range(0, len(rows), size)])


@pytest.fixture(autouse=True)
def small_frames(monkeypatch):
    monkeypatch.setattr(ordering.in_order, "__defaults__", (("seq",), 7))


@pytest.mark.parametrize("processor", [pairing.PairingProcessor, consumer.PairOrRejectProcessor])
@pytest.mark.parametrize("size", [1, 5, 1000])
def test_pairs_do_not_depend_on_frames(processor, size):
    random.seed(size)
    # Made-up halves of one account, with repeats.
    lines = [random.choice(("계좌,1,x,9,세이프박스", "계좌,1,x,9,입출금", "연결계좌,1,x,2", "연결계좌,1,x,3")) for _ in range(300)]
    rows = pd.DataFrame({"seq": range(300), "at": range(300), "line": lines, "reason": None,
                         "standalone": [model.standalone(model.split_fields(x)) for x in lines]})
    p = processor()
    p.pending = Value()
    found = []
    for part in (rows[:170], rows[170:]):
        made = list(p.handleInputRows((2, "1"), frames(part, size), None))
        assert all(len(f) <= 7 for f in made) or size == 1000
        found += [tuple(r) for f in made for r in f[["route", "key", "seq", "master_line", "detail_line"]].itertuples(index=False)]
    want, pending, _ = model.pair(enumerate(lines))
    assert found == want and p.pending.value == pending.get((2, "1"))


def test_rejects_pass_among_pairs():
    rows = pd.DataFrame({"seq": range(20), "at": range(20), "line": "bad", "reason": "no_key", "standalone": False})
    p = consumer.PairOrRejectProcessor()
    p.pending = Value()
    p.pending.update((0, "waits"))
    made = pd.concat(p.handleInputRows((0, "#1"), frames(rows, 3), None))
    assert made["seq"].tolist() == list(range(20)) and p.pending.value == (0, "waits")


def test_count_windows_and_folds_do_not_depend_on_frames():
    rows = pd.DataFrame({"seq": range(100), "v": [i * i for i in range(100)]})
    windows = keyed.CountWindowProcessor(3)
    windows.window = Value()
    made = pd.concat(windows.handleInputRows((1,), frames(rows, 9), None))
    assert made["sum_v"].tolist() == [sum(j * j for j in range(i, i + 3)) for i in range(0, 99, 3)]
    assert windows.window.value == (1, 99, 99 * 99)
    fold = keyed.FoldProcessor(lambda a, b: a * 3 + b, keyed.LongType(), keyed.LongType())
    fold.acc = Value()
    list(fold.handleInputRows((1,), frames(rows[:30], 4), None))
    want = 0
    for i in range(1, 30):
        want = want * 3 + i * i
    assert fold.acc.value == (want,)
