"""Link documents whose sets of word shingles overlap by a given share, exactly.

Two documents whose sets have a Jaccard similarity of at least t share t times
the larger set, so they also share some of their smallest hashes.  These
prefixes, counted over the corpus, leave few documents that can have a partner
at all, and split them into groups that no link leaves.  Inside a group a
T-occurrence search finds the partners: inverted lists of rare shingles are
merged, frequent ones only probed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingwatch.llm.components import connected_components
from ratingwatch.llm.work import join_spread, stored

# A searched block holds sets of about BLOCK shingles in all.
BLOCK = 1 << 20
SKETCH = "hash long, mark long, key long, n long"


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, A-Z lower-cased; fewer words count as one run."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    run = min(words, len(found))
    total = np.full(len(found) - run + 1, run, np.uint64)
    for k in range(run):
        total = (total ^ hashes[k:len(hashes) - run + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return np.unique(total.view(np.int64))


def _mark(of: np.ndarray) -> int:
    """A number that names a set."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(of.tobytes())).view(np.int64)))


def _needed(n, percent: int):
    """The overlap that a set of n shingles needs with any partner."""
    return -(-percent * n // 100)


def _sketches(words: int, percent: int):
    """Per document a row with its set's mark and size, and per distinct set of a batch the hashes of its prefix.

    The prefix holds all but the needed overlap, plus a tenth of the set and
    one: partners then share at least a tenth of the smaller set, and one,
    of their prefixes.

    Two sets of a batch are enough to show the rest of the corpus that a hash
    is shared.  The batch's further sets with it have the hash as their key
    and stand elsewhere, so a hash that very many sets hold stays small.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, marks, sizes, hashes, owners = set(), [], [], [], []
            for text in batch["text"]:
                found = shingles(text.as_py(), words)
                marks.append(_mark(found) if len(found) else None)
                sizes.append(len(found))
                if len(found) and marks[-1] not in seen:
                    seen.add(marks[-1])
                    hashes.append(found[:len(found) - _needed(len(found), percent) + 1 + len(found) // 10])
                    owners.append(np.full(len(hashes[-1]), marks[-1]))
            # A document's row has its key for a hash, which spreads these rows.
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(marks, pa.int64()), batch["key"], pa.array(sizes, pa.int64())],
                                             names=["hash", "mark", "key", "n"])
            if hashes:
                flat, owner = np.concatenate(hashes), np.concatenate(owners)
                by = np.argsort(flat, kind="stable")
                # The same hash two places before: this is at least the third set with it.
                further = np.zeros(len(flat), bool)
                further[by[2:]] = flat[by[2:]] == flat[by[:-2]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.where(further, flat ^ owner, flat)), pa.array(owner), pa.array(flat, mask=~further), pa.nulls(len(flat), pa.int64())],
                    names=["hash", "mark", "key", "n"])

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text.as_py(), words) for text in batch["text"]]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int64), *found])))
            yield pa.RecordBatch.from_arrays([pa.array([_mark(f) for f in found], pa.int64()), lists], names=["mark", "set"])

    return run


def search(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets (by position) whose Jaccard similarity reaches ``percent``; one per connection is enough.

    Divide and skip: for each set, the positions in its shorter inverted
    lists are merged and counted.  Those that the longer lists could still
    lift to the needed overlap are probed for in these by binary search.
    Sets that are already connected aren't compared.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    flat = np.concatenate([sets[i] for i in order])
    owner = np.repeat(np.arange(len(order)), sizes)
    by = np.argsort(flat, kind="stable")
    _, first, spot, length = np.unique(flat[by], return_index=True, return_inverse=True, return_counts=True)
    lists, place = owner[by], np.empty(len(flat), np.int64)
    place[by] = spot
    ends = np.cumsum(sizes)
    root, links = np.arange(len(order)), []
    for x, n in enumerate(sizes.tolist()):
        own = place[ends[x] - n:ends[x]]
        own = own[np.argsort(length[own], kind="stable")]
        need = _needed(n, percent)
        skipped = need * 3 // 4
        short = own[:n - skipped]
        low = np.searchsorted(sizes, _needed(n, percent))
        merged = np.concatenate([lists[first[s]:first[s] + length[s]] for s in short[length[short] > 1]] or [np.empty(0, np.int64)])
        count = np.bincount(merged[(merged >= low) & (merged < x)] - low, minlength=1)
        near = np.flatnonzero(count >= need - skipped) + low
        near = near[np.argsort(-count[near - low], kind="stable")]
        long = np.sort(flat[by[first[own[n - skipped:]]]])
        while len(near := near[root[near] != root[x]]):
            y, near = near[0], near[1:]
            other = sets[order[y]]
            at = np.minimum(np.searchsorted(other, long), len(other) - 1)
            both = count[y - low] + int((other[at] == long).sum())
            if 100 * both >= percent * (n + len(other) - both):
                links.append((order[x], order[y]))
                root[root == root[y]] = root[x]
    return links


def link_documents(docs: DataFrame, key: str, text: str, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: key, n_shingles and component_id, the smallest key it is linked to over any number of steps.

    Documents link when the Jaccard similarity of their shingle sets is at
    least ``percent`` in a hundred.  Null, empty and wordless texts have no
    shingles and stay alone, as do rows with a null key.  Keys are integers;
    rows may repeat.  An empty table gives none.

    Copies of one set are searched for once.  A large group is searched
    in pairs of blocks of about BLOCK shingles, one pair a task.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    alike = Window.partitionBy("hash", F.isnull("n"))
    counted = stored(
        rows.mapInArrow(_sketches(words, percent), SKETCH)
        .withColumn("shared", F.min("mark").over(alike) != F.max("mark").over(alike))
        .where("n is not null or key is not null or shared")
        .select(F.expr("if(n is null, coalesce(key, hash), null)").alias("hash"), "mark", F.expr("if(n is null, null, key)").alias("key"), "n"),
        "sketches")
    members = counted.where("n is not null").select("key", "n", "mark")

    # Keys of the sets that share enough of their prefix to have a partner.  Each set goes on once, however often its row comes.
    able = (counted.where("n is null").groupBy("mark").agg(F.count_distinct("hash").alias("shared"))
            .join(members.where("key is not null").groupBy("mark").agg(F.min("key").alias("key"), F.max("n").alias("n")), "mark")
            .where(f"shared >= 1 + ceil({percent} * n / 100) div 10").select("key"))
    sets = stored(rows.join(able, "key", "left_semi").select("text").mapInArrow(_sets(words), "mark long, set array<long>")
                  .dropDuplicates(["mark"]), "sets")

    # Among these, a partner shares one of the rarest shingles: all but the needed overlap, and one.
    each = sets.select("mark", F.explode("set").alias("hash"))
    common = stored(each.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").withColumn("many", F.col("n")), "common")
    needed = F.ceil(percent * F.col("n") / 100)
    rare = (join_spread(each, common, ["hash"], ["mark"]).groupBy("mark").agg(F.sort_array(F.collect_list(F.struct("many", "hash"))).alias("found"))
            .join(sets.select("mark", F.size("set").alias("n")), "mark").where(F.size("found") >= needed)
            .select("mark", F.explode(F.slice("found", F.lit(1), (F.size("found") - needed + 1).cast("int"))["hash"]).alias("hash")))
    rare = stored(rare, "rare")
    leads = stored(rare.groupBy("hash").agg(F.min("mark").alias("lead"), F.count("*").alias("n")).where("n > 1"), "leads")
    groups = connected_components(join_spread(rare, leads, ["hash"], ["mark"]).select(F.col("mark").alias("a"), F.col("lead").alias("b")))
    placed = sets.join(groups, sets["mark"] == groups["id"]).select(F.col("root").alias("group"), "mark", "set")
    blocks = stored(placed.groupBy("group").agg(F.ceil(F.sum(F.size("set")) / BLOCK).alias("blocks"), F.count("*").alias("n")), "blocks")

    # Each pair of a group's blocks is searched by one task.
    pairs = (join_spread(placed, blocks, ["group"], ["mark"]).withColumn("own", F.pmod(F.xxhash64("mark"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .where("blocks = 1 or own != other")
             .select("group", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "mark", "set"))

    def solve(group: pa.Table) -> pa.Table:
        marks = group["mark"].to_numpy()
        found = search([x.values.to_numpy() for x in group["set"]], percent)
        return pa.table({"a": pa.array([marks[x] for x, _ in found], pa.int64()), "b": pa.array([marks[y] for _, y in found], pa.int64())})

    linked = connected_components(pairs.groupBy("group", "i", "j").applyInArrow(solve, "a long, b long"))
    whole = members.join(linked, members["mark"] == linked["id"], "left").select("key", "n", F.coalesce("root", "mark").alias("root"))
    smallest = stored(whole.where("root is not null").groupBy("root").agg(F.min("key").alias("smallest"), F.count("*").alias("n"))
                      .where("n > 1"), "smallest")
    return join_spread(whole, smallest, ["root"], ["key"], "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("key").isNotNull(), F.coalesce("smallest", "key")).alias("component_id"))
