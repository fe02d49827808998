"""Groups of linked accounts on made-up links, against a plain union of sets."""

import random

from logmend.operators.components import connected_components
from logmend.plans.links import linked_groups


def groups_of(accounts):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for number, _, link in accounts:
        if link:
            root[find(number)] = find(link)
    members = {}
    for number, customer, _ in accounts:
        members.setdefault(find(number), []).append((number, customer))
    return {(n, min(m)[0], len(m), len({c for _, c in m})) for m in members.values() for n, _ in m}


def test_groups_of_chains_stars_and_single_accounts(spark):
    random.seed(5)
    number = lambda i: f"{i:04d}"
    chain = [(number(i), f"c{i % 7}", number(i + 1)) for i in range(0, 60)]
    # All of these name a number that has no account.
    star = [(number(i), "c1", "9999") for i in range(100, 160)]
    alone = [("0200", "c2", ""), ("0201", "c2", None), ("0202", "c3", "0202"), ("202", "c3", "")]
    others = [(number(i), f"c{i}", number(random.randrange(300, 400))) for i in range(300, 360)]
    accounts = chain + star + alone + others
    random.shuffle(accounts)
    schema = "acct_no string, cust_no string, link_acct_no string"
    got = linked_groups(spark.createDataFrame(accounts, schema)).collect()
    assert len(got) == len(accounts)
    assert {tuple(r) for r in got} == groups_of(accounts)
    assert linked_groups(spark.createDataFrame([], schema)).count() == 0


def test_no_links_give_no_components(spark):
    links = spark.createDataFrame([("a", "a"), ("b", None)], "a string, b string")
    assert connected_components(links).count() == 0
