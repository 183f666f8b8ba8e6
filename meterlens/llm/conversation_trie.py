"""Prefix trie of conversations: which openings they share, and what sharing them saves.

Conversations are first grouped by blocks of successive turns: those with the same digest
after a block agree on all turns up to there.  Single turns are compared only inside blocks
in which conversations of the same start diverge.  Elsewhere one conversation speaks for all.

A node belongs to the smallest conversation that passes through it, so every conversation
owns one unbroken stretch of nodes, or none.  A sum over a subtree therefore equals the
sum of what the passing conversations own below its top.  It takes one more grouping of
the blocks, at any depth of the trie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.session import fresh_path

BLOCK_TURNS = 4
WORD = r"[^\x20\x09-\x0D]+"
NODE = ["depth", "one", "two"]  # number of turns, and 128 bits that stand for them
IDS_PER_PIECE = 1 << 16


@dataclass
class Trie:
    """The nodes of a trie, and the node at which each conversation ends; ``NODE`` names a node in both."""

    nodes: DataFrame
    ends: DataFrame


def _written(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _turn_prefixes(turns: DataFrame, block_turns: int) -> DataFrame:
    """Per turn: its depth and words, and digests of all turns up to it, up to the one before, and up to its block."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"), "turn", F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), role, text).alias("y"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "x", "y")
    up_to = lambda last: in_order.rowsBetween(Window.unboundedPreceding, last)
    rows = rows.withColumn("depth", F.row_number().over(in_order))
    rows = rows.withColumn("one", F.bit_xor(F.xxhash64("depth", "x", "y")).over(up_to(0)))
    rows = rows.withColumn("two", F.bit_xor(F.xxhash64("y", "x", "depth")).over(up_to(0)))
    full = F.col("depth") % block_turns == 0
    zero = lambda c: F.coalesce(c, F.lit(0).cast("bigint"))
    last = F.lead("depth").over(in_order).isNull()
    return rows.select(
        "conv_id", *NODE, "words", F.floor((F.col("depth") - 1) / block_turns).cast("int").alias("block"), last.alias("last"), (full | last).alias("closes"),
        *[zero(F.lag(c).over(in_order)).alias(f"parent_{c}") for c in NODE[1:]],
        *[zero(F.last(F.when(full, F.col(c)), ignorenulls=True).over(up_to(-1))).alias(f"start_{c}") for c in NODE[1:]])


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> Trie:
    """The trie of conversations with the columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by ``turn``, null first; ties by digests of role and text.  Null roles and
    texts count as empty, and rows without ``conv_id`` are left out.  ``conversations`` may name
    (by ``conv_id``) conversations without turns.  Without conversations there are no nodes.

    Nodes have ``conv_id`` (their smallest conversation), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes of the subtree) and ``saved_tokens``: the words
    that need not be stored or processed again if each node of the subtree is kept once.
    """
    prefixes = _written(_turn_prefixes(turns, block_turns), "turn-prefixes")
    ids = prefixes.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint"))).distinct()

    # One conversation stands for all that agree up to the end of a block.
    closing = prefixes.where("closes")
    start = ["block", "start_one", "start_two"]
    same = closing.groupBy(*NODE, *start).agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"))
    ways = same.groupBy(*start).agg(F.count(F.lit(1)).alias("ways"))
    same = same.join(ways, start).select(*[F.col(c).alias(f"end_{c}") for c in NODE], "block", "conv_id", "n_convs", "ways")
    steps = _written(same.join(prefixes.select("conv_id", "block", *NODE, "words", "parent_one", "parent_two"), ["conv_id", "block"]), "trie-steps")
    facts = [*NODE, "parent_one", "parent_two", "words"]
    alone = steps.where("ways = 1").select(*facts, "conv_id", "n_convs")
    shared = steps.where("ways > 1").groupBy(*facts).agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    zero = F.lit(0).cast("bigint")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).alias("depth"), *[zero.alias(c) for c in facts[1:]], "conv_id", "n_convs")
    nodes = alone.unionByName(shared).unionByName(root)
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_one").alias("one"), F.col("parent_two").alias("two")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = _written(nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", zero)), "trie-nodes")

    # What each conversation owns, from each of its own nodes downwards and in total.
    own = {"n_leaves": (F.col("n_children") == 0).cast("bigint"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}
    totals = nodes.groupBy("conv_id").agg(*[F.sum(x).alias(c) for c, x in own.items()])
    passing = (closing.select("conv_id", *[F.col(c).alias(f"end_{c}") for c in NODE]).join(totals, "conv_id")
               .groupBy(*[f"end_{c}" for c in NODE]).agg(*[F.sum(c).alias(c) for c in own]))
    below = steps.select(*NODE, *[f"end_{c}" for c in NODE]).join(passing, [f"end_{c}" for c in NODE]).groupBy(*NODE).agg(*[F.sum(c).alias(c) for c in own])
    below = below.unionByName(totals.agg(*[F.sum(c).alias(c) for c in own]).select(F.lit(0).alias("depth"), zero.alias("one"), zero.alias("two"), *own))
    # The passing conversations' totals include the owner's nodes above this one.
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    above = by_depth.rowsBetween(Window.unboundedPreceding, -1)
    nodes = nodes.select("*", F.lag("depth").over(by_depth).isNotNull().alias("owns_parent"),
                         *[F.coalesce(F.sum(x).over(above), zero).alias(f"above_{c}") for c, x in own.items()])
    nodes = nodes.join(below, NODE).select(
        *NODE, "parent_one", "parent_two", "conv_id", "n_convs", "n_children", "owns_parent", *[(F.col(c) - F.col(f"above_{c}")).alias(c) for c in own])

    # Only the topmost node of a stretch has a parent of another conversation.
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("one").alias("parent_one"), F.col("two").alias("parent_two"), F.col("conv_id").alias("other"))
    tops = nodes.where("NOT owns_parent AND depth > 0").join(parents, ["depth", "parent_one", "parent_two"]).withColumnRenamed("other", "parent_conv_id")
    rest = nodes.where("owns_parent OR depth = 0").withColumn("parent_conv_id", F.when(F.col("owns_parent"), F.col("conv_id")))
    columns = [*NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", *own]
    ends = prefixes.where("last").select("conv_id", *NODE)
    silent = ids.join(ends, "conv_id", "left_anti").select("conv_id", F.lit(0).alias("depth"), zero.alias("one"), zero.alias("two"))
    return Trie(tops.select(columns).unionByName(rest.select(columns)), ends.unionByName(silent))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, which follow one another; only one piece is held at a time."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids"))):
            if key != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip((*NODE, "ends_sha256"), r)) for r in rows], pa.schema(
        [("depth", pa.int32()), ("one", pa.int64()), ("two", pa.int64()), ("ends_sha256", pa.string())]))


def with_end_digests(trie: Trie) -> DataFrame:
    """The nodes with ``ends_sha256``: SHA-256 of the ids of conversations that end there, ascending and joined by commas."""
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = trie.ends.groupBy(*NODE, F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")).agg(ids.alias("ids"))
    digests = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").select(*NODE, "ids").mapInArrow(
        _digests, "depth int, one bigint, two bigint, ends_sha256 string")
    none = F.lit(sha256(b"").hexdigest())
    return trie.nodes.join(digests, NODE, "left").select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", none).alias("ends_sha256"))
