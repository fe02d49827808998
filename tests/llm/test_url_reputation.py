"""Address verdicts against rules and posteriors worked out in plain Python."""

from __future__ import annotations

import math
import random
import re

import pytest

from logmend.llm import url_reputation
from logmend.sources.tables import read_table


def expected_rates(counts: dict[str, tuple[int, int]]) -> dict[str, tuple[float, float]]:
    """Posterior mean and lower bound per host from pages and bad pages."""
    levels = [lambda h: h.split(".")[-1], lambda h: ".".join(h.split(".")[-2:]), lambda h: h]
    total_n, total_bad = (sum(c[i] for c in counts.values()) for i in (0, 1))
    prior, out = (total_bad + 0.5) / (total_n + 1), {}
    above = None
    for level in levels:
        groups: dict[str, list[int]] = {}
        for host, (n, bad) in counts.items():
            own = groups.setdefault(level(host), [0, 0])
            own[0], own[1] = own[0] + n, own[1] + bad
        many = [(n, b) for n, b in groups.values() if n > 1]
        n, k = sum(x for x, _ in many), len(many)
        weight = 1000.0
        if k > 1:
            mean = sum(b for _, b in many) / n
            spread = sum(b * b / x for x, b in many) - n * mean**2 - (k - 1) * mean * (1 - mean)
            between = spread / (n - sum(x * x for x, _ in many) / n)
            weight = min(1000.0, max(2.0, mean * (1 - mean) / between - 1)) if between > 0 else 1000.0
        rates = {}
        for host in counts:
            g_n, g_bad = groups[level(host)]
            rate = (g_bad + weight * (above[host] if above else prior)) / (g_n + weight)
            rates[host] = rate
            out[host] = rate, max(0.0, rate - 1.645 * math.sqrt(rate * (1 - rate) / (g_n + weight + 1)))
        above = rates
    return out


def test_planted_bad_hosts_are_blocked(spark):
    random.seed(8)
    # Made-up articles; a fifth of them is bad, and bad hosts carry mostly these.
    texts = {i: " ".join("".join(random.choices("abcdefgh", k=6)) for _ in range(20)) for i in range(300)}
    bad = {i for i in texts if i % 5 == 0}
    good_ids, bad_ids = sorted(set(texts) - bad), sorted(bad)
    hosts = {f"h{i}.site{i % 4}.net": 0.1 for i in range(12)} | {"spam.site1.net": 0.95, "worse.example.biz": 0.9}
    pages, counts = [], {}
    for host, share in hosts.items():
        chosen = [random.choice(bad_ids if random.random() < share else good_ids) for _ in range(60)]
        counts[host] = len(chosen), sum(i in bad for i in chosen)
        pages += [(f"http://{host}/{i}", f"<article><h1>T</h1><p>{texts[i].replace(' ', '</p> <p>')}</p></article>") for i in chosen]
    counts["new.net"] = 0, 0
    pages.append(("http://new.net/", None))
    frame = spark.createDataFrame([(i, *p, "clash") for i, p in enumerate(pages)], "page_id long, url string, html string, letters string")
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()] + [(900, None, "")], "doc_id long, text string, host string")
    labels = spark.createDataFrame([(i, int(i not in bad or i % 2), int(i in bad and i % 2)) for i in texts], "doc_id long, quality int, toxic int")
    found = url_reputation.judge(frame, url_reputation.page_outcomes(frame, docs, labels)).collect()
    assert len(found) == len(pages)
    want, rate = expected_rates(counts), sum(b for _, b in counts.values()) / sum(n for n, _ in counts.values())
    for r in found:
        assert (r.bad_rate, r.bad_bound) == pytest.approx(want[r.host])
        assert r.verdict == ("block" if want[r.host][1] > 1.5 * rate else "allow")
    assert {r.host for r in found if r.verdict == "block"} == {"spam.site1.net", "worse.example.biz"}


def test_rules_of_all_pages_by_brute_force(spark, sf001):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    pages = read_table(spark, sf001, "pages")
    found = {r.page_id: r for r in url_reputation.page_verdicts(spark, sf001).collect()}
    for r in pages.select("page_id", "url").collect():
        _, known, rest = (r.url or "").partition("://")
        host, path = re.fullmatch(r"(?s)([^/?#]*)([^?#]*).*", rest if known else "").groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [rule for rule in rules for name, slash, start in [rule.partition("/")]
                if ("." + host).endswith("." + name) and path.startswith(slash + start)]
        best = max(fits, key=len, default=None)
        own = found.pop(r.page_id)
        assert (own.host, own.path, own.rule) == (host, path, best) and (best is None or own.verdict == rules[best])
    assert not found


def test_no_pages_and_no_labels(spark):
    pages = spark.createDataFrame([(1, None, None), (1, None, None)], "page_id long, url string, html string")
    docs, labels = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    outcomes = url_reputation.page_outcomes(pages, docs, labels)
    assert [r.verdict for r in url_reputation.judge(pages, outcomes).collect()] == ["allow", "allow"]
    assert url_reputation.judge(pages.limit(0), outcomes).count() == 0
