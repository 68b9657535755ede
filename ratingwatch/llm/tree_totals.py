"""Totals over all subtrees of a forest by parallel tree contraction.

Each round rakes the leaves into their parents and compresses chains of nodes
with a single child, so the forest shrinks to its roots in a number of rounds
that grows with the logarithm of its size, however deep it is.  Re-expansion
in the opposite order gives every removed node its total.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingwatch.llm.work import stored

# Depths whose chain nodes are compressed in one task at first; later rounds, with fewer nodes left, span more.
SPAN, GROWTH = 4096, 16
ID, UP, NEXT = ["path", "depth"], ["up_path", "up_depth"], ["next_path", "next_depth"]


def _above(value: str) -> str:
    """What compressed nodes between a node and its parent hold."""
    return f"above_{value}"


def _rake(rows: DataFrame, values: list[str]) -> DataFrame:
    """The inner nodes and roots, with their leaves' values added."""
    leaf = (F.col("n_children") == 0) & F.col("up_path").isNotNull()
    fallen = rows.where(leaf).groupBy(*[F.col(u).alias(i) for i, u in zip(ID, UP)]).agg(
        F.count("*").alias("_gone"), *[F.sum(F.col(v) + F.col(_above(v))).alias(f"_{v}") for v in values])
    kept = rows.where(~leaf).join(fallen, ID, "left").withColumns(
        {v: F.col(v) + F.coalesce(f"_{v}", F.lit(0)) for v in values} | {"n_children": F.col("n_children") - F.coalesce("_gone", F.lit(0))})
    return kept.select(rows.columns)


def _compress_paths(rows: DataFrame, values: list[str], span: int) -> DataFrame:
    """Hang each node on its nearest ancestor that isn't the only link between two others on its path.

    All rows stay; those that drop out have their next node below as ``next``,
    and hold what lies between.
    """
    within = ["path", F.expr(f"depth div {span}")]
    in_order = Window.partitionBy(*within).orderBy("depth")
    out = (F.col("n_children") == 1) & F.col("up_path").isNotNull() & F.lead("depth").over(in_order).isNotNull()
    rows = rows.withColumn("_out", out).withColumn(
        "_run", F.coalesce(F.count_if(~F.col("_out")).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    run = Window.partitionBy(*within, "_run").orderBy("depth")
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    below = run.rowsBetween(1, Window.unboundedFollowing)

    def sums(value: str) -> dict[str, Column]:
        both, last = F.col(value) + F.col(_above(value)), F.last(value).over(whole)
        between = F.col(value) + F.sum(both).over(below) - last
        return {f"_{value}": F.when(F.col("_out"), between).otherwise(F.col(value)),
                f"_{_above(value)}": F.sum(both).over(whole) - last}

    new = {u: F.first(u).over(whole) for u in UP} | {k: c for v in values for k, c in sums(v).items()}
    done = rows.withColumns({f"_new{k}": c for k, c in new.items()} | {"_last": F.last("depth").over(whole)})
    return done.select(*ID, *[F.col(f"_new{u}").alias(u) for u in UP], "n_children",
                       *[F.col(f"_new_{c}").alias(c) for v in values for c in (v, _above(v))],
                       F.when(F.col("_out"), F.col("path")).alias("next_path"), F.when(F.col("_out"), F.col("_last")).alias("next_depth"))


def _splice(rows: DataFrame, values: list[str], turn: int) -> DataFrame:
    """Take out nodes with a single child on another path, none next to another; their child holds them as ``cut``."""
    coin = lambda names: F.xxhash64(*names, F.lit(turn)) % 2 == 0
    out = (F.col("n_children") == 1) & F.col("up_path").isNotNull() & coin(ID) & ~coin(UP)
    names = [*UP, *(c for v in values for c in (v, _above(v)))]
    cut = rows.where(out).select(*[F.col(i).alias(u) for i, u in zip(ID, UP)], *[F.col(n).alias(f"_{n}") for n in names])
    here = F.col("_up_path").isNotNull()
    return rows.where(~F.coalesce(out, F.lit(False))).join(cut, UP, "left").select(
        *ID, *[F.coalesce(f"_{u}", u).alias(u) for u in UP], "n_children",
        *[c for v in values for c in (F.col(v), (F.col(_above(v)) + F.when(here, F.col(f"_{v}") + F.col(f"_{_above(v)}")).otherwise(0)).alias(_above(v)))],
        *[F.when(here, F.col(u)).alias(f"cut_{i}") for i, u in zip(ID, UP)],
        *[(F.col(f"_{v}") + F.col(_above(v))).alias(f"cut_{v}") for v in values])


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """For every node (``path``, ``depth``) the sums of ``values`` over its subtree, itself included.

    ``nodes`` has a row per node with its parent (``up_path``, ``up_depth``;
    null for a root), ``n_children`` and the values, none null.  A path is a
    line of nodes, each the parent of the next; paths are what chains are
    compressed along, and should be long.  An empty table gives none.
    """
    rows = nodes.select(*ID, *UP, F.col("n_children").cast("long").alias("n_children"),
                        *[c for v in values for c in (F.col(v).cast("long").alias(v), F.lit(0).cast("long").alias(_above(v)))])
    total = lambda df: df.select(*ID, *values)
    leaf = "n_children = 0 and up_path is not null"
    removed, turn = [total(rows.where(leaf))], 0
    while True:
        rows = stored(_compress_paths(_rake(rows, values), values, SPAN * GROWTH**min(turn, 9)), "contracted")
        removed.append(rows.where("next_path is not null").select(*ID, *NEXT, *values))
        rows = rows.where("next_path is null").drop(*NEXT)
        below, single = rows.agg(F.count("up_path"), F.count_if((F.col("n_children") == 1) & F.col("up_path").isNotNull())).first()
        if not below:
            break
        if single:
            rows = stored(_splice(rows, values, turn), "contracted")
            removed.append(rows.where("cut_path is not null").select(
                F.col("cut_path").alias("path"), F.col("cut_depth").alias("depth"), *[F.col(i).alias(n) for i, n in zip(ID, NEXT)],
                *[F.col(f"cut_{v}").alias(v) for v in values]))
            rows = rows.drop(*[c for c in rows.columns if c.startswith("cut_")])
        removed.append(total(rows.where(leaf)))
        turn += 1
    known = [total(rows)]
    for part in reversed(removed):
        if "next_path" in part.columns:
            below = functools.reduce(DataFrame.unionByName, known).select(
                *[F.col(i).alias(n) for i, n in zip(ID, NEXT)], *[F.col(v).alias(f"_{v}") for v in values])
            part = stored(part.join(below, NEXT).select(*ID, *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values]), "expanded")
        known.append(part)
    return functools.reduce(DataFrame.unionByName, known)
