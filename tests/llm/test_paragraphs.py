"""Similar paragraphs against a comparison of every pair."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from logmend.llm import paragraphs

SCHEMA = "doc_id long, text string"


def words(n):
    return ["".join(random.choices("abcdefgh", k=5)) for _ in range(n)]


def edited(line, changes):
    """``line`` with words changed, inserted and left out."""
    line = list(line)
    for _ in range(changes):
        at = random.randrange(len(line))
        line[at:at + random.choice((0, 1, 1))] = words(random.choice((0, 1)))
    return line


def shingle_set(line):
    return {tuple(line[i:i + 5]) for i in range(len(line) - 4)}


def similarity(one, other):
    return len(one & other) / len(one | other)


def test_edited_paragraphs_are_found(spark):
    random.seed(21)
    pairs = [(line, edited(line, random.randint(0, 3))) for line in (words(random.randint(50, 150)) for _ in range(500))]
    rows = []
    for i, pair in enumerate(pairs):
        rows += [(side * 1000 + i, "\n".join(map(" ".join, (words(30 + side), line, words(5))))) for side, line in enumerate(pair)]
    found = {r.doc_id: r for r in paragraphs.near_paragraphs(spark.createDataFrame(rows, SCHEMA)).where("removed").collect()}
    alike = {1000 + i: similarity(shingle_set(a), shingle_set(b)) for i, (a, b) in enumerate(pairs)}
    want = {i for i, s in alike.items() if s >= 0.8}
    assert 100 < len(want) < 500 and found.keys() <= want
    assert len(found) >= 0.97 * len(want) and {i for i, s in alike.items() if s > 0.95} <= found.keys()
    assert all((r.first_doc_id, r.start, r.n_words) == (i - 1000, 31, len(pairs[i - 1000][1])) for i, r in found.items())


@pytest.mark.parametrize("part_size", [4000, 3])
def test_links_join_what_every_pair_joins(spark, part_size):
    random.seed(22)
    lines = {}
    for base in [words(100) for _ in range(12)]:
        for _ in range(12):
            lines[len(lines)] = base = edited(base, 1)
    # Equal paragraphs are one node.
    lines = dict(enumerate({" ".join(line): line for line in lines.values()}.values()))
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in lines.items()], SCHEMA)
    table = paragraphs.paragraph_table(docs).cache()
    doc_of = {r.content: r.doc_id for r in table.collect()}
    links = [(doc_of[r.a], doc_of[r.b]) for r in paragraphs.similar_paragraphs(docs, table, part_size).collect()]
    sets = {i: shingle_set(line) for i, line in lines.items()}

    def groups(pairs):
        root = {i: i for i in lines}
        for a, b in pairs:
            ra, rb = root[a], root[b]
            root = {k: rb if r == ra else r for k, r in root.items()}
        return {frozenset(k for k in lines if root[k] == r) for r in root.values()}

    assert all(similarity(sets[a], sets[b]) >= 0.8 for a, b in links)
    assert groups(links) == groups(p for p in combinations(lines, 2) if similarity(sets[p[0]], sets[p[1]]) >= 0.8)


def test_long_lines_are_divided_alike_in_every_copy(spark):
    random.seed(23)
    shared = words(3000)
    docs = spark.createDataFrame([(1, " ".join(words(400) + shared)), (2, " ".join(shared + words(700))), (3, "x " * 5000)], SCHEMA)
    rows = paragraphs.near_paragraphs(docs).collect()
    assert {r.doc_id for r in rows} == {1, 2} and sum(r.n_words for r in rows if r.removed) > 2300


def test_odd_rows(spark):
    random.seed(24)
    line, other = " ".join(words(40)), " ".join(words(40))
    rows = [(None, line), (5, line), (5, line), (7, f"{other}\n{other}"), (8, None), (9, ""), (10, "\n \n"), (11, "a b c")]
    found = paragraphs.near_paragraphs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.first_doc_id, r.removed) for r in found) == [(0, 5, True), (5, 5, False), (5, 5, False)]
    assert paragraphs.near_paragraphs(spark.createDataFrame([], SCHEMA)).count() == 0
