"""Merge conversations that begin alike into a prefix trie.

A node stands for a sequence of turns that one or more conversations begin
with.  It is named by its depth and one of these conversations, as no two nodes
of one depth share any.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingwatch.llm.positions import running_total
from ratingwatch.llm.tree_totals import subtree_totals
from ratingwatch.llm.work import stored
from ratingwatch.operators.ordering import with_positions

# Turns of one conversation that are added up in one task, and the power of two of ids joined to one piece of text.
TURNS, ID_BITS = 4096, 12


@dataclass
class Trie:
    """The nodes, and for each conversation the node (``node``, ``depth``) that it ends in."""

    nodes: DataFrame
    ends: DataFrame


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Build the trie of conversations from their turns (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn``, null first; equal ones in an order that
    depends on what they say.  Null roles and texts count as empty.  Rows
    without a ``conv_id`` belong to no conversation and are left out.
    ``conversations`` may name ids (``conv_id``) that have no turns; these are
    members of the root only.  Other columns are ignored.  An empty table
    gives no nodes.

    Nodes have conv_id (the smallest id of a member: a conversation that
    begins with the node's turns), depth, parent_conv_id (null for the root),
    n_convs (members), n_children, n_leaves (childless nodes in the subtree)
    and saved_tokens: what the subtree saves when each turn that its members
    share is stored once, in characters of text.

    Turns are numbered and hashed in stretches, so one conversation may hold
    any share of the rows.  Sequences are told apart by 128 bits.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"), "turn", F.length(text).cast("long").alias("size"),
        F.xxhash64(role, text).alias("hash"), F.xxhash64(F.lit(1), text, role).alias("check"))
    placed = with_positions(said, ["conv", "turn", "hash", "check"])
    lengths = placed.groupBy("conv").agg(F.min("position").alias("first"), F.count("*").alias("n"))
    rows = placed.join(lengths, "conv").withColumn("depth", F.col("position") - F.col("first") + 1)
    # A sum of hashes that depend on the place tells sequences apart, and a running sum all beginnings of one.
    wide = lambda c: F.xxhash64("depth", c).cast("decimal(20,0)").alias(c)
    rows = stored(rows.select("conv", "n", "depth", "size", F.expr(f"depth div {TURNS}").alias("stretch"), wide("hash"), wide("check")), "turns")
    for c in ("hash", "check"):
        rows = running_total(rows, "conv", "stretch", ["depth"], F.col(c), f"up_{c}").withColumn(c, F.col(c) + F.col(f"up_{c}"))
    key, up = ["depth", "hash", "check"], ["up_hash", "up_check"]
    begun = rows.select("conv", "n", "size", *key, *up)
    every = said.select("conv")
    if conversations is not None:
        every = every.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv")))
    none = F.lit(0).cast("decimal(31,0)")
    root = every.distinct().join(lengths.select("conv", "n"), "conv", "left").select(
        "conv", F.coalesce("n", F.lit(0)).alias("n"), F.lit(0).cast("long").alias("size"), F.lit(0).cast("long").alias("depth"),
        none.alias("hash"), none.alias("check"), F.lit(None).cast("decimal(31,0)").alias("up_hash"), F.lit(None).cast("decimal(31,0)").alias("up_check"))
    begun = stored(begun.unionByName(root), "begun")
    # A node's longest conversation goes on in one of its children, so it names a long path.
    nodes = stored(begun.groupBy(*key).agg(
        F.min("conv").alias("conv_id"), F.max(F.struct("n", "conv"))["conv"].alias("path"), F.count("*").alias("n_convs"), F.max("size").alias("size"),
        *[F.min(u).alias(u) for u in up]), "nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("hash").alias("up_hash"), F.col("check").alias("up_check"),
                           F.col("conv_id").alias("parent_conv_id"), F.col("path").alias("up_path"))
    nodes = nodes.join(parents, ["depth", *up], "left")
    children = nodes.where("up_path is not null").groupBy(F.col("up_path").alias("path"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, ["path", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")
    totals = subtree_totals(nodes.select(
        "path", "depth", "up_path", F.when(F.col("up_path").isNotNull(), F.col("depth") - 1).alias("up_depth"), "n_children",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")),
        ["n_leaves", "saved_tokens"])
    ends = begun.where("depth = n").join(nodes.select(*key, F.col("conv_id").alias("node")), key).select("conv", "node", "depth")
    return Trie(nodes.join(totals, ["path", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), ends.withColumnRenamed("conv", "conv_id"))


def digest_ends(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the ids of all conversations that end in a node, ascending and joined by commas.

    Ids are joined to pieces first; a node's pieces then stream through one
    hash in order, which holds none of them.
    """
    pieces = ends.groupBy("node", "depth", F.shiftright("conv_id", ID_BITS).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for *node, ids in zip(*(batch[c].to_pylist() for c in ("node", "depth", "ids"))):
                if node == now:
                    digest.update(b",")
                else:
                    done += [(*now, digest.hexdigest())] if now else []
                    now, digest = node, hashlib.sha256()
                digest.update(ids.encode())
            yield _digests(done)
        yield _digests([(*now, digest.hexdigest())] if now else [])

    return (pieces.repartition("node", "depth").sortWithinPartitions("node", "depth", "piece")
            .mapInArrow(run, "node long, depth long, ends_sha256 string"))


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                      names=["node", "depth", "ends_sha256"])
