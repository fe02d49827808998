"""The tree of shared conversation beginnings, with totals of every subtree.

Each different sequence of first turns is a node, below the sequence without its
last turn; conversations that begin with it are its members.  The tree shows
what caching common beginnings saves.

Subtree totals come from parallel tree contraction.  A round rakes all leaves
into their parents and then takes every other node out of chains in which each
node has one child, so a tree of height h is gone after about log h rounds,
however uneven it is.  Going back through the rounds, each node taken out gets
the total of the node below it plus what lay between.

Sequences are told apart by 120 bits of SHA-256, combined over their turns.

Defined results: a null role or text is empty; rows without a conversation are
left out; turns with equal numbers are ordered by role and text, and repeated
rows are turns of their own; conversations without turns are members of the
root only; without conversations there is no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmend.llm.common import per_row, settled, stored
from logmend.operators.running import SUM, XOR, running

NODE = ["one", "two"]
# Conversation ids joined before they are brought together for their digest.
IDS_PER_BLOCK = 2000


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, role, text`` with turns numbered from 1, a null ``turn`` first."""
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return running(turns, ["conv_id"], ["turn", "role", "text"], {"depth": (SUM, F.lit(1))}).select(
        "conv_id", "depth", "role", "text")


def beginnings(turns: DataFrame) -> DataFrame:
    """``turns`` (see :func:`ordered_turns`) with the name of the sequence that
    each turn ends, ``one`` and ``two``, and of the one before, ``one_up`` and ``two_up``."""
    digest = F.sha2(F.concat_ws(":", "depth", F.length("role"), "role", "text"), 256)
    half = lambda at: F.conv(F.substring(digest, at, 15), 16, 10).cast("long")
    own = turns.select("conv_id", "depth", F.length("text").alias("n_text"), half(1).alias("a"), half(16).alias("b"))
    return running(own, ["conv_id"], ["depth"], {"one": (XOR, F.col("a")), "two": (XOR, F.col("b"))}).select(
        "conv_id", "depth", "n_text", *NODE, F.col("one").bitwiseXOR(F.col("a")).alias("one_up"), F.col("two").bitwiseXOR(F.col("b")).alias("two_up"))


def digests(ends: DataFrame) -> DataFrame:
    """``one, two, ends_sha256``: SHA-256 of each node's ``conv_id`` values in rising
    order, joined by commas.  Ids are joined in blocks first, so a node at which
    very many conversations end is read as few rows, one after the other."""
    def blocks(rows: Iterator) -> Iterator:
        for node, own in groupby(rows, key=lambda r: r[:2]):
            ids: list[int] = []
            for r in own:
                if len(ids) == IDS_PER_BLOCK:
                    yield *node, ids[0], ",".join(map(str, ids))
                    ids = []
                ids.append(r[2])
            yield *node, ids[0], ",".join(map(str, ids))

    def hashes(rows: Iterator) -> Iterator:
        for node, own in groupby(rows, key=lambda r: r[:2]):
            sha = hashlib.sha256(next(own)[3].encode())
            for r in own:
                sha.update(b"," + r[3].encode())
            yield *node, sha.hexdigest()

    long, text = pa.int64(), pa.string()
    joined = ends.select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id").mapInArrow(
        per_row(blocks, [*NODE, "first", "ids"], [long, long, long, text]), "one long, two long, first long, ids string")
    return joined.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(
        per_row(hashes, [*NODE, "ends_sha256"], [long, long, text]), "one long, two long, ends_sha256 string")


def bit(number: str, at: int) -> Column:
    return F.shiftright(number, at) % 2 == 1


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """Sum of each of ``values`` (long) over the subtree of every node of ``tree``:
    ``id``, its ``parent`` (the root's is null), their depths ``depth`` and
    ``parent_depth``, and ``kids``, the number of its children."""
    above, added = [f"above_{v}" for v in values], [f"added_{v}" for v in values]
    tree = settled(tree.select("id", "parent", "depth", "parent_depth", "kids", *values,
                               *(F.lit(0).cast("long").alias(a) for a in above)))
    bits = max(1, (tree.agg(F.max("depth")).first()[0] or 0).bit_length())
    rounds = [tree]
    while not tree.where("kids > 0").isEmpty():
        # Rake: leaves go into their parents.
        leaf = F.col("kids") == 0
        tree = tree.select("id", "parent", "depth", "parent_depth", "kids", *values, *above)
        below = tree.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(
            F.count_if(~leaf).alias("kids"), F.min(F.when(~leaf, F.col("id"))).alias("heir"),
            *(F.coalesce(F.sum(F.when(leaf, F.col(v) + F.col(a))), F.lit(0)).alias(n) for v, a, n in zip(values, above, added)))
        inner = settled(tree.where(~leaf).drop("kids").join(below, "id").select(
            "id", "parent", "depth", "parent_depth", "kids", "heir", *((F.col(v) + F.col(n)).alias(v) for v, n in zip(values, added)), *above))
        # Compress: in chains, no two neighbours differ in the same way in this bit.
        at = (len(rounds) - 1) % bits
        out = F.coalesce((F.col("kids") == 1) & bit("depth", at) & ~bit("parent_depth", at), F.lit(False))
        passed = inner.where(out).select(
            F.col("heir").alias("id"), F.col("id").alias("passed"), F.col("parent").alias("up"), F.col("parent_depth").alias("up_depth"),
            *(F.col(v).alias(f"own_{v}") for v in values), *((F.col(v) + F.col(a)).alias(n) for v, a, n in zip(values, above, added)))
        at_end = F.col("passed").isNull()
        tree = settled(inner.where(~out).join(passed, "id", "left").select(
            "id", F.when(at_end, F.col("parent")).otherwise(F.col("up")).alias("parent"), "depth",
            F.when(at_end, F.col("parent_depth")).otherwise(F.col("up_depth")).alias("parent_depth"), "kids", *values,
            *((F.col(a) + F.coalesce(n, F.lit(0))).alias(a) for a, n in zip(above, added)), "passed",
            *((F.col(a) + F.col(f"own_{v}")).alias(n) for v, a, n in zip(values, above, added))))
        rounds.append(tree)
    # Back through the rounds: a node taken out has the total of its heir and more.
    known = tree.select("id", *values)
    for now, before in zip(rounds[:0:-1], rounds[-2::-1]):
        again = known.join(now.where("passed is not null").select("id", "passed", *added), "id", "left").select(F.inline(F.array(
            F.struct("id", *values),
            F.struct(F.col("passed").alias("id"), *((F.col(v) + F.col(n)).alias(v) for v, n in zip(values, added))))))
        known = again.where("id is not null").union(before.where("kids = 0").select("id", *values))
    return known


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row per node of the tree of ``turns`` (see :func:`ordered_turns`) over the
    ``conv_id`` values of ``conversations``, turnless ones included:

    ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``, ``n_convs``
    (members), ``n_children``, ``n_leaves`` and ``saved_tokens`` (over the subtree:
    nodes without children; code points of last turns that a cache reads once
    instead of once per member) and ``ends_sha256`` (digest of the members that
    end here)."""
    ids = conversations.where("conv_id is not null").select("conv_id").distinct()
    zero = [F.lit(0).cast("long").alias(c) for c in (*NODE, "one_up", "two_up")]
    start = ids.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).alias("n_text"), *zero)
    steps = stored(start.unionByName(beginnings(turns)), "beginnings")
    nodes = stored(steps.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        F.min("n_text").alias("n_text"), F.min("one_up").alias("one_up"), F.min("two_up").alias("two_up"))
        .withColumn("id", F.monotonically_increasing_id()), "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("one_up").alias("one"), F.col("two_up").alias("two")).agg(
        F.count(F.lit(1)).alias("n_children"))
    up = nodes.select(F.col("one").alias("one_up"), F.col("two").alias("two_up"), F.col("id").alias("parent"),
                      F.col("conv_id").alias("parent_conv_id"))
    below_root = nodes.where("depth > 0").join(up, ["one_up", "two_up"])
    root = nodes.where("depth = 0").withColumns({"parent": F.lit(None).cast("long"), "parent_conv_id": F.lit(None).cast("long")})
    last = steps.groupBy("conv_id").agg(F.max_by(F.struct(*NODE), "depth").alias("end")).select("conv_id", "end.*")
    tree = stored(below_root.unionByName(root).join(children, NODE, "left").join(digests(last), NODE, "left").select(
        "id", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("n_text")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")), "tree")
    totals = subtree_totals(tree.select(
        "id", "parent", "depth", (F.col("depth") - 1).alias("parent_depth"), F.col("n_children").alias("kids"),
        (F.col("n_children") == 0).cast("long").alias("n_leaves"), "saved_tokens"), ["n_leaves", "saved_tokens"])
    return tree.drop("saved_tokens").join(totals, "id").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
