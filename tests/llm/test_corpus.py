"""The corpus operators on small made-up texts, against brute force or round trips."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from logmend.llm import (decontamination, language, line_rules, packing, paragraphs, simhash, site_quality,
                         token_files, url_reputation, warc)
from logmend.llm.components import connected_components
from logmend.llm.tokens import Encoder

random.seed(3)
COMMON = "doc_id long, text string, lang string, source string, n_chars int, kept string"


def words(n, letters="abcdefgh"):
    return " ".join("".join(random.choices(letters, k=5)) for _ in range(n))


PASSAGE = words(60)
BODY = words(200)
TEXTS = [(1, BODY), (2, BODY), (3, BODY.replace(" ", "\n", 3)), (4, words(150) + " " + PASSAGE),
         (5, PASSAGE + "\n" + words(150)), (6, None), (7, ""), (None, words(80)), (9, words(90)), (9, words(90)),
         (10, "a b"), (11, words(60_000)), (12, "x " * 300), (12, "x " * 300)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", None if i == 4 else "s", 0, "clash") for i, t in TEXTS], COMMON).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], COMMON)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_give_the_ids_of_the_whole_text(name):
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    for _ in range(3000):
        text = "".join(random.choices(" \n\n \t\x85\xa0ab'sS.!9_=\u0338É́Σİß×ªяⅧ…漢<|", k=random.randint(0, 14)))
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == want


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_texts_taken_together_keep_their_own_ids(name):
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = [None, "", *("".join(random.choices(" \n\t\xa0ab'sS.!90_=\u0338É́Σİß×÷ªя漢", k=random.randint(0, 14)))
                         for _ in range(3000)), " 0", "a 0 b", "end. ", None]
    want = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.ids_of(texts)] == want


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_new_words_of_many_texts_share_calls_to_the_tokenizer(name):
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    sent, encode = [], encoder._encode
    encoder._encode = lambda texts: sent.extend(texts) or encode(texts)
    list(encoder.ids_of([words(50) for _ in range(100)]))
    assert len(sent) < 200


def test_token_files_give_back_every_document(spark, docs, no_docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, f"file://{tmp_path}/a", path)
    rows = sorted(token_files.read_token_files(spark, f"file://{tmp_path}/a").collect(), key=lambda r: r.start)
    encoder = Encoder(path)
    assert Counter((r.doc_id, bytes(r.ids)) for r in rows) == Counter(
        (i, encoder.ids(t) + b"\x01\0\0\0") for i, t in TEXTS)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    ids = [r.doc_id for r in rows if r.doc_id is not None]
    assert ids == sorted(ids)
    token_files.write_token_files(no_docs, str(tmp_path / "b"), path)
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_packing_uses_every_piece_once_and_few_sequences(spark, docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(docs, path).cache()
    packed = packing.pack(pieces)
    rows = packing.sequences(packed).collect()
    assert sum(len(r.ids) // 4 for r in rows) == sum(r.length for r in pieces.collect())
    assert max(len(r.ids) // 4 for r in rows) <= 1024 and packed.count() == pieces.count()
    assert packing.pack(packing.token_pieces(no_docs, path)).count() == 0
    counts = np.bincount(np.random.default_rng(1).integers(1, 1025, 5000), minlength=1025)
    plan = packing.plan_patterns(counts)
    used = Counter()
    for pattern, n in plan:
        assert sum(pattern) <= 1024
        for x in pattern:
            used[x] += n
    assert all(used[i] == counts[i] for i in range(1025))
    assert sum(n for _, n in plan) <= 1.03 * (counts * np.arange(1025)).sum() / 1024


def test_packing_fills_sequences_where_few_lengths_dominate():
    for lengths, best in (({600: 1000, 100: 4000}, 1000), ({500: 999, 20: 1000}, 520), ({700: 300, 150: 600, 24: 300}, 300)):
        counts = np.zeros(1025, np.int64)
        counts[list(lengths)] = list(lengths.values())
        plan = packing.plan_patterns(counts)
        used = Counter()
        for pattern, n in plan:
            assert sum(pattern) <= 1024
            for x in pattern:
                used[x] += n
        assert used == lengths and sum(n for _, n in plan) <= best


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}}


def test_fingerprint_links_join_what_brute_force_joins(spark):
    base = [random.getrandbits(64) for _ in range(60)]
    values = list({b ^ sum(1 << random.randrange(64) for _ in range(k)) for b in base for k in (0, 2, 4, 5)})
    frame = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "fingerprint long")

    def groups(pairs):
        root = {v: v for v in values}
        for a, b in pairs:
            ra, rb = root[a], root[b]
            root = {k: rb if r == ra else r for k, r in root.items()}
        return {frozenset(k for k in values if root[k] == r) for r in root.values()}

    want = groups((a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 4)
    for size in (20_000, 1):
        found = simhash.fingerprint_links(frame, part_size=size).collect()
        assert groups((r.a % 2**64, r.b % 2**64) for r in found) == want


def test_one_document_of_each_group_stays(docs, no_docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(TEXTS) and {r.component_id for r in rows if r.doc_id in (1, 2, 3)} == {1}
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 4, 5, 6, None, 9, 9, 10, 11, 12])
    assert simhash.one_per_group(no_docs).count() == 0


def test_shared_passage_stays_in_one_document(docs, no_docs):
    found = paragraphs.repeated_paragraphs(docs).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found if r.removed} == {(2, 1), (3, 1), (5, 4)}
    left = paragraphs.without_repeats(docs)
    texts = [r.text or "" for r in left.collect()]
    assert left.columns == docs.columns and sum(PASSAGE in t for t in texts) == 1
    assert paragraphs.without_repeats(no_docs).count() == 0


def test_whole_passages_and_edited_ones_are_found(spark):
    rows, want = [], {}
    for i in range(120):
        passage = words(random.choice((50, 60, 100))).split()
        edited = list(passage)
        if i % 2:
            edited[random.randrange(len(edited))] = "changed"
        before = random.randrange(90)
        rows += [(i, " ".join([words(70), *passage, words(70)]), "en", "s", 0, ""),
                 (1000 + i, " ".join([words(before), *edited, words(50)]), "en", "s", 0, "")]
        want[1000 + i] = set(range(before, before + len(edited)))
    found = {i: set() for i in want}
    for r in paragraphs.repeated_paragraphs(spark.createDataFrame(rows, COMMON)).where("removed").collect():
        found[r.doc_id] |= set(range(r.start, r.start + r.n_words))
    assert all(found[i] == want[i] for i in want if i % 2 == 0)
    # A changed word near an end may leave the few words beyond it.
    assert all(found[i] <= want[i] and len(want[i] - found[i]) <= 5 for i in want)


def test_unique_rest_of_a_mostly_repeated_document_stays(spark):
    shared, own = words(900), words(60)
    rows = [(1, shared + " " + words(900), "en", "s", 0, ""), (2, shared + " " + own, "en", "s", 0, ""), (3, shared, "en", "s", 0, "")]
    left = {r.doc_id: r.text for r in paragraphs.without_repeats(spark.createDataFrame(rows, COMMON)).collect()}
    assert own in left[2] and shared in left[1]


def test_template_lines_and_depleted_documents(spark, no_docs):
    template = words(12)
    rows = [(i, f"{template}\n{words(70)}", "en", "a", 0, "") for i in range(15)]
    rows += [(50, "\n".join([template] * 5 + [words(9)]), "en", "a", 0, ""), (51, f"{template}\n{words(70)}", "en", "b", 0, ""),
             (52, None, None, None, None, None)]
    report = {r.doc_id: r for r in line_rules.line_report(spark.createDataFrame(rows, COMMON)).collect()}
    assert all(report[i].shared_words == 12 and report[i].kept for i in range(15))
    assert not report[50].kept and report[50].n_dup_lines == 4
    assert report[51].shared_words == 0 and report[52].base_failed
    kept = line_rules.cleaned(spark.createDataFrame(rows, COMMON)).collect()
    assert sum(template in r.text for r in kept) == 1 and all(r.n_chars == len(r.text) for r in kept if r.doc_id != 51)
    assert line_rules.cleaned(no_docs).count() == 0


def test_documents_with_common_words_count_each_but_near_copies_once(spark):
    template, copied, usual = words(12), words(100), [words(1) for _ in range(60)]
    rows = [(i, f"{template}\n{' '.join(random.sample(usual, 30))} {words(40)}", "en", "a", 0, "") for i in range(16)]
    rows += [(100 + i, f"{copied}\n{words(60) if not i else ''}{words(2)}", "en", "b", 0, "") for i in range(40)]
    report = {r.doc_id: r for r in line_rules.line_report(spark.createDataFrame(rows, COMMON)).collect()}
    assert all(report[i].shared_words == 12 for i in range(16))
    assert all(report[100 + i].shared_words == 0 and report[100 + i].kept for i in range(40))


def test_repeated_windows_by_brute_force():
    for _ in range(300):
        own = random.choices("abc", k=random.randint(0, 12))
        seen = Counter(zip(own, own[1:], own[2:]))
        want = {i + k for i in range(len(own) - 2) if seen[tuple(own[i:i + 3])] > 1 for k in range(3)}
        assert line_rules.measures(" ".join(own).encode())[4] == len(want)


def test_benchmark_windows_are_found(spark, docs, no_docs):
    item = PASSAGE.split()
    items = spark.createDataFrame([(7, " ".join(item[:20])), (8, "a, B!"), (9, words(20)), (7, " ".join(item[:20])),
                                   (None, None)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.contamination(docs, items).collect()}
    assert found[4]["items"] == found[5]["items"] == ["7"] and found[4].n_hit == 20
    assert found[10]["items"] == ["8"] and found[10].n_hit == 2 and found[1].n_hit == 0 and found[6].n_words == 0
    assert Counter(r.doc_id for r in decontamination.decontaminated(docs, items).collect()) == Counter(
        i for i, _ in TEXTS if i not in (4, 5, 10))
    assert decontamination.decontaminated(no_docs, items).count() == 0
    assert decontamination.decontaminated(docs, items.limit(0)).count() == len(TEXTS)


def test_archives_give_back_every_page(spark, tmp_path):
    page = "<p>" + words(300)
    rows = [(1, "http://a/ü b", page), (2, None, page), (3, "x\r\ny", "short"), (4, "u", "short"), (5, "u", None), (None, "u", page)]
    folder = f"file://{tmp_path}/w"
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    back = {r.page_id: r for r in warc.read_records(index, folder).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in back.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None),
        5: ("response", None), None: ("revisit", 2)}
    assert back[2].payload.decode() == page and back[1].payload_bytes == len(page) and back[5].payload_bytes == 0
    assert [r.page_id for r in warc.read_records(index.where("page_id = 3"), folder).collect()] == [3]


def test_languages_of_unseen_texts(spark):
    kinds = {"xx": "abcd", "yy": "mnop"}
    seen = spark.createDataFrame([(words(40, v), k) for k, v in kinds.items() for _ in range(30)], "text string, lang string")
    model = language.fit(seen)
    new = spark.createDataFrame([("xx", words(9, "abcd")), ("yy", words(9, "mnop")), ("und", None), ("und", "12 !"), ("und", "")],
                                "want string, text string")
    rows = language.predict(new, model).collect()
    assert [r.lang_pred for r in rows] == [r.want for r in rows] and all(0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in language.predict(new, language.fit(seen.limit(0))).collect()} == {"und"}


def test_address_rules_and_reputation(spark):
    urls = ["https://X.example.org/es/1", "http://a.org/", "http://a.org", "http://b.com/de/x?y", "http://b.com/fr/#z", None,
            "no address", "http://bad.shop.net/a", "http://good.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.shop.net", 200, 199), ("good.net", 200, 2)], "host string, n long, hits long")
    rows = {r.page_id: r for r in url_reputation.judge(pages, outcomes).collect()}
    assert [rows[i].rule for i in range(9)] == ["example.org/es/", "org/", None, "com/de/", "com/fr/", None, None, None, None]
    assert [rows[i].verdict for i in (0, 1, 3, 4, 7, 8)] == ["block", "allow", "block", "allow", "block", "allow"]
    assert (rows[0].host, rows[0].path, rows[5].host, rows[6].path) == ("x.example.org", "/es/1", "", "")


def test_toxic_documents_are_caught(spark, no_docs):
    # "grumble" stands for a toxic word in these made-up texts.
    texts = [(i, words(60) + (" grumble" if i % 5 == 0 else ""), "en", "s", 0, "") for i in range(300)]
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([*texts, (999, None, None, None, None, None)], COMMON)
    kept = {r.doc_id: r.kept for r in site_quality.document_scores(docs, labels).collect()}
    assert all(kept[i] == bool(i % 5) for i in range(300)) and not kept[999]
    assert site_quality.document_scores(no_docs, labels).count() == 0


def test_every_different_labelled_text_is_used(spark):
    usual = [words(1) for _ in range(60)]
    texts = [" ".join(random.sample(usual, 25)) + " " + words(25) for _ in range(200)]
    texts += [texts[0] + " " + words(1) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0, "") for i, t in enumerate(texts)], COMMON)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(len(texts))], "doc_id long, quality int, toxic int")
    used = [r.text for r in site_quality.labelled_texts(docs, labels).collect()]
    assert len(used) == 200 and set(texts[1:200]) <= set(used)
