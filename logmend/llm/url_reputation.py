"""Judging page addresses by rules and by the reputation of their host.

Rules name a host and the beginning of a path; the longest that fits decides.
Other pages are judged by their host: labelled page outcomes are counted per
host and shrunk through beta-binomial priors from the public suffix to the
registered domain to the host.  A host is blocked when even the lower bound of
its share of bad pages is clearly above the share among all labelled pages, so a
host with few labels follows its domain and suffix.

Page outcomes come from labelled documents: a page takes the labels of the
document whose letters its article repeats.

Defined results: a null address, or one without ``://``, has an empty host and
path; hosts without labels get the prior's verdict; repeated pages keep a row
each; without labels only rules block.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmend.llm.common import settled
from logmend.llm.shrinkage import nested_rates
from logmend.sources.tables import read_table

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/")]
# Share of bad pages, against that of all, above which a host is blocked.
MAX_BAD_RATIO = 1.5
# Standard deviations between the posterior mean and its bound.
BOUND = 1.645
# Second-level labels under which countries register domains.
GENERIC = ("ac", "co", "com", "edu", "gov", "net", "org")


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), ascii_uppercase, ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def domain_and_suffix(host: Column) -> tuple[Column, Column]:
    """Registered domain and public suffix by the usual form of country domains."""
    labels = F.split(host, r"\.")
    n = F.size(labels)
    country = (n > 2) & (F.length(F.element_at(labels, -1)) == 2) & F.get(labels, n - 2).isin(*GENERIC)
    size = F.when(country, 2).otherwise(1)
    last = lambda k: F.array_join(F.slice(labels, F.greatest(F.lit(1), n - k + 1), k), ".")
    return last(size + 1), last(size)


def rule_for(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict; null where none fits."""
    ranked = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[1] + r[2]))
    fits = [((host == h) | host.endswith("." + h)) & path.startswith(p) for _, h, p in ranked]
    return (F.coalesce(*(F.when(f, F.lit(h + p)) for f, (_, h, p) in zip(fits, ranked))),
            F.coalesce(*(F.when(f, F.lit(v)) for f, (v, _, _) in zip(fits, ranked))))


def letters(text: Column) -> Column:
    """Hash of a text's letters, whatever its mark-up, spacing and punctuation."""
    return F.xxhash64(F.regexp_replace(F.lower(text), r"\P{L}+", ""))


def page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``host, n, bad``: labelled pages and bad ones (low quality or toxic) per host."""
    bad = F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("long")).alias("bad")
    # Texts become hashes before any row moves.
    known = docs.select("doc_id", letters(F.col("text")).alias("letters")).join(
        labels.select("doc_id", "quality", "toxic"), "doc_id").groupBy("letters").agg(bad)
    article = F.regexp_extract("html", r"(?s)<article>.*?</h1>(.*?)</article>", 1)
    plain = F.regexp_replace(F.regexp_replace(article, r"(?s)<[^>]*>", ""), r"&#?\w+;", "")
    # Pages of a host that repeat one article count together before the join.
    return pages.select(host_and_path()[0].alias("host"), letters(plain).alias("letters")).groupBy("host", "letters").agg(
        F.count(F.lit(1)).alias("n")).join(known.where("bad is not null"), "letters").groupBy("host").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("bad")).alias("hits"))


def host_reputation(outcomes: DataFrame, hosts: DataFrame) -> DataFrame:
    """``host, bad_rate, bad_bound, worse`` for every ``host`` of ``hosts``; ``worse``
    tells whether the bound is clearly above the rate of all labelled pages."""
    domain, suffix = domain_and_suffix(F.col("host"))
    counts = hosts.select("host").distinct().join(outcomes, "host", "left").select(
        suffix.alias("suffix"), domain.alias("domain"), "host", F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce("hits", F.lit(0)).alias("hits"))
    counts = settled(counts)
    total = counts.agg(F.sum("hits").alias("hits"), F.sum("n").alias("n")).first()
    limit = MAX_BAD_RATIO * total["hits"] / total["n"] if total["n"] else 1.0
    bound = F.greatest(F.lit(0.0), F.col("rate") - BOUND * F.col("spread"))
    return nested_rates(counts, ["suffix", "domain", "host"]).select(
        "host", F.col("rate").alias("bad_rate"), bound.alias("bad_bound"), (bound > limit).alias("worse"))


def judge(pages: DataFrame, outcomes: DataFrame, rules=RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, bad_rate, bad_bound`` per row of ``pages``."""
    host, path = host_and_path()
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("worse"), "block").otherwise("allow")
    return judged.join(host_reputation(outcomes, judged), "host").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"),
        "bad_rate", "bad_bound")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and why."""
    pages, docs, labels = (read_table(spark, data_dir, t) for t in ("pages", "documents", "labels"))
    return judge(pages, page_outcomes(pages, docs, labels))
