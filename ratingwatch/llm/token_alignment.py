"""Align the tokens of two tokenizers over the same texts.

Wherever a token of either ends at the same byte, both are cut, so a text falls
into groups of tokens that span the same bytes.  The ends of both are merged
along a path that equally spaced diagonals cut into pieces of equal work; a
group that lies in two pieces is stitched together where they meet.
"""

from __future__ import annotations

import functools
import itertools
import uuid
from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingwatch.llm.byte_bpe import ragged
from ratingwatch.llm.work import stored

# Ends merged in one piece.
PIECE = 1 << 16
ALIGNED = ("batch long, key long, n_a long, n_b long, n_groups long, groups string, links array<int>, "
           "pairs array<long>, counts array<long>")
RESULT = "key long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class Tokenizer(Protocol):
    """What is needed of a tokenizer; ids index ``lengths``, the number of bytes of each token."""

    lengths: np.ndarray

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the number of ids of each."""

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ids, one after another."""


class PieceTokenizer:
    """A piece model, whose texts begin with a space of its own and whose pieces write spaces as U+2581."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        tokens = [bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                  for i, piece in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))]
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.model.encode(texts, num_threads=1)
        counts = np.array([len(ids) for ids in found], np.int64)
        return np.fromiter(itertools.chain.from_iterable(found), np.int32, counts.sum()), counts

    def decode(self, ids: np.ndarray) -> np.ndarray:
        return ragged(self.bytes, self.starts, self.lengths, ids)


@functools.lru_cache(maxsize=4)
def piece_tokenizer(model: bytes) -> PieceTokenizer:
    """The model of a file's content, built once per Python process."""
    return PieceTokenizer(model)


def merge_path(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces of ``size`` elements begin in each of two sorted arrays that are merged; the last entry is the end.

    All diagonals are searched at once.  Of equal elements, that of ``a`` comes first.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), size), len(a) + len(b))
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while len(todo := np.flatnonzero(low < high)):
        middle = (low[todo] + high[todo]) // 2
        first = a[middle] <= b[diagonal[todo] - middle - 1]
        low[todo[first]], high[todo[~first]] = middle[first] + 1, middle[~first]
    return low, diagonal - low


def common_ends(a: np.ndarray, b: np.ndarray, size: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``a`` and in ``b`` of the values that both hold; each is sorted and has no value twice."""
    in_a, in_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    starts = list(zip(*merge_path(a, b, size)))
    for (i, j), (i_end, j_end) in itertools.pairwise(starts):
        if i and j < len(b) and a[i - 1] == b[j]:
            # The pieces meet between two equal ends.
            in_a.append(np.array([i - 1]))
            in_b.append(np.array([j]))
        if i < i_end and j < j_end:
            at = np.minimum(np.searchsorted(b[j:j_end], a[i:i_end]), j_end - j - 1) + j
            hit = np.flatnonzero(b[at] == a[i:i_end])
            in_a.append(hit + i)
            in_b.append(at[hit])
    return np.concatenate(in_a), np.concatenate(in_b)


@functools.lru_cache(maxsize=4)
def _names(size: int, last: str) -> np.ndarray:
    """The decimal ids with a comma behind them, then with ``last`` behind them."""
    return np.array([f"{i}{end}" for end in (",", last) for i in range(size)], object)


def _written(a_ids: np.ndarray, b_ids: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, sizes: tuple[int, int]) -> np.ndarray:
    """The parts of ``a1,a2|b1;a3|b2,b3;`` for all tokens, in this order; groups end at ``in_a`` and ``in_b``."""
    out = np.empty(len(a_ids) + len(b_ids), object)
    for ids, own, other, shift, size, last in ((a_ids, in_a, in_b, -1, sizes[0], "|"), (b_ids, in_b, in_a, 0, sizes[1], ";")):
        before = np.concatenate([[0], other + 1])[shift + 1:][:len(own)]
        place = np.arange(len(ids)) + np.repeat(before, np.diff(own, prepend=-1))
        ends = np.zeros(len(ids), np.int64)
        ends[own] = size
        out[place] = _names(size, last)[ids + ends]
    return out


def _spans(counts: np.ndarray) -> zip:
    ends = np.cumsum(counts)
    return zip((ends - counts).tolist(), ends.tolist())


def align_batch(texts: list[str | None], first: Tokenizer, second: Tokenizer, shorten: Callable[[str], str]) -> tuple:
    """Per text the numbers of tokens and groups and the groups' text; per link its text and the pair of ids."""
    given = [t or "" for t in texts]
    spaced = [f" {t}" if t else "" for t in given]
    found = []
    fine = np.array([bool(t) for t in given], bool)
    for tokenizer, inputs in ((first, spaced), (second, given)):
        ids, counts = tokenizer.encode(inputs)
        data = tokenizer.decode(ids)
        owner = np.repeat(np.arange(len(texts)), counts)
        sizes = np.bincount(owner, tokenizer.lengths[ids], len(texts)).astype(np.int64)
        fine &= [data[s:e].tobytes() == t.encode() for (s, e), t in zip(_spans(sizes), spaced)]
        found.append((ids, counts, owner))
    (a_ids, b_ids), counts = [ids[fine[owner]] for ids, _, owner in found], [np.where(fine, n, 0) for _, n, _ in found]
    in_a, in_b = common_ends(np.cumsum(first.lengths[a_ids]), np.cumsum(second.lengths[b_ids]))
    parts = _written(a_ids, b_ids, in_a, in_b, (len(first.lengths), len(second.lengths)))
    groups = [shorten("".join(parts[s:e].tolist())[:-1]) if s < e else "" for s, e in _spans(sum(counts))]
    owner = np.repeat(np.arange(len(texts)), counts[0])[in_a]
    return *counts, np.bincount(owner, minlength=len(texts)), groups, a_ids[in_a].astype(np.int64) << 32 | b_ids[in_b]


def align_tokens(docs: DataFrame, key: str, text: str, first: Callable[[], Tokenizer], second: Callable[[], Tokenizer],
                 shorten: Callable[[str], str] = str) -> DataFrame:
    """One row per document with its groups and how usual their pairs of tokens are.

    ``first`` and ``second`` load the tokenizers, once per Python process; the
    second begins every text with a space, so the first is given one.  A pair
    of tokens that end together is a link.  Returns the key, n_a and n_b
    (tokens), n_groups, n_links, n_best (links whose pair of ids is, in the
    whole corpus, the most frequent one of its second id, ties included),
    count_sum (the corpus-wide counts of all links' pairs) and groups,
    ``a1,a2|b1;a3|b2,b3`` passed through ``shorten``.

    Null and empty texts, and those that a tokenizer doesn't reproduce byte
    for byte, have no tokens: zeros and ''.  Keys are integers and may repeat
    or be null; every row gives a row.

    Pairs are counted a batch of texts at a time, so a frequent pair is one
    row per batch, and a batch gets back the totals of its own pairs only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_a, n_b, n_groups, groups, pairs = align_batch(batch["text"].to_pylist(), first(), second(), shorten)
            pairs, at, counts = np.unique(pairs, return_inverse=True, return_counts=True)
            ends = np.concatenate([[0], np.cumsum(n_groups)]).astype(np.int32)
            of = uuid.uuid4().int >> 65
            size = len(batch)
            none = pa.nulls(size, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(size, of)), batch["key"], pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(groups, pa.string()),
                 pa.ListArray.from_arrays(ends, pa.array(at.astype(np.int32))), none, none], names=names)
            one = lambda kind: pa.nulls(1, kind)
            yield pa.RecordBatch.from_arrays(
                [pa.array([of]), *(one(pa.int64()) for _ in range(4)), one(pa.string()), one(pa.list_(pa.int32())),
                 pa.array([pairs], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int64()))], names=names)

    names = [field.split()[0] for field in ALIGNED.split(", ")]
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    aligned = stored(rows.mapInArrow(run, ALIGNED), "aligned")
    each = aligned.where("pairs is not null").select("batch", F.posexplode(F.arrays_zip("pairs", "counts")).alias("at", "of")).select(
        "batch", "at", F.col("of.pairs").alias("pair"), F.col("of.counts").alias("n"))
    total = each.groupBy("pair").agg(F.sum("n").alias("total"))
    # A second id has at most as many pairs as there are first ids.
    most = F.max("total").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit(2**32 - 1))))
    known = each.join(total.withColumn("best", F.col("total") == most), "pair").select(F.col("batch").alias("of"), "at", "total", "best")

    def sum_up(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        order = np.argsort(pairs["at"].to_numpy())
        total, best = pairs["total"].to_numpy()[order], pairs["best"].to_numpy()[order]
        links = texts["links"].combine_chunks()
        at = links.flatten().to_numpy()
        ends = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
        sums = [np.diff(np.concatenate([[0], np.cumsum(values[at], dtype=np.int64)])[ends]) for values in (best, total)]
        same = [texts[c] for c in ("key", "n_a", "n_b", "n_groups", "n_groups")]
        return pa.table([*same, *map(pa.array, sums), texts["groups"]], names=[field.split()[0] for field in RESULT.split(", ")])

    done = (aligned.where("pairs is null").select("batch", "key", "n_a", "n_b", "n_groups", "groups", "links").groupBy("batch")
            .cogroup(known.groupBy("of")).applyInArrow(sum_up, RESULT))
    return done.withColumnRenamed("key", key)
