"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

A batch's distinct pieces become rows of padded id matrices, grouped by
length.  In each round every row merges its leftmost pair of lowest rank,
found by a hashed lookup; rows with nothing left to merge leave the matrix.
"""

from __future__ import annotations

import base64
import functools
import itertools
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# The vocabularies' split pattern.  Its alternatives start with different characters, so letters, the usual case, may come first.
SPLIT = regex.compile(r" ?\p{L}++| ?\p{N}++|'s|'t|'re|'ve|'m|'ll|'d| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+")
# The same for ASCII texts, on the faster standard engine.
ASCII_SPLIT = re.compile(r" ?[A-Za-z]++| ?[0-9]++|'s|'t|'re|'ve|'m|'ll|'d| ?[^\t-\r A-Za-z0-9]++|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
# Characters per encoded chunk, and the piece length from which rows are merged one by one.
CHUNK_CHARS, LONG_PIECE = 4_000_000, 256
NONE = np.int32(2**31 - 1)


class ByteBpe:
    """The vocabulary of a rank file: one ``base64-token rank`` per line."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        found = [(self.ranks[t[:k]] << 32 | self.ranks[t[k:]], rank) for t, rank in self.ranks.items()
                 for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks]
        self._fill(np.array([k for k, _ in found], np.int64), np.array([r for _, r in found], np.int32))

    def _fill(self, keys: np.ndarray, merged: np.ndarray) -> None:
        """Open addressing: a pair lies at most ``probes`` slots behind the one its hash names."""
        self.bits = max(10, int(np.ceil(np.log2(len(keys) + 1))) + 3)
        self.keys, self.merged, self.probes = np.full(2**self.bits, -1, np.int64), np.full(2**self.bits, NONE, np.int32), 0
        while len(keys):
            slot = self._slot(keys) + self.probes & 2**self.bits - 1
            free = np.flatnonzero(self.keys[slot] == -1)
            first = free[np.unique(slot[free], return_index=True)[1]]
            self.keys[slot[first]], self.merged[slot[first]] = keys[first], merged[first]
            keys, merged = np.delete(keys, first), np.delete(merged, first)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).view(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank, which is also the id, of each joined pair; NONE where the vocabulary lacks it."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slot = self._slot(keys)
        out, left_over = np.where(self.keys[slot] == keys, self.merged[slot], NONE), None
        for probe in range(1, self.probes):
            left_over = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != -1)) if left_over is None else left_over
            at = slot[left_over] + probe & 2**self.bits - 1
            hit = self.keys[at] == keys[left_over]
            out[left_over[hit]] = self.merged[at[hit]]
            left_over = left_over[~hit & (self.keys[at] != -1)]
            if not len(left_over):
                break
        return out.reshape(left.shape)

    def merge_rows(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row of a matrix padded with -1; returns the merged rows and their lengths."""
        out, out_lengths, rows = np.full_like(ids, -1), lengths.copy(), np.arange(len(ids))
        ranks = np.where(ids[:, 1:] >= 0, self.rank(ids[:, :-1], np.maximum(ids[:, 1:], 0)), NONE)
        while True:
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(ids), np.int64)
            least = ranks[np.arange(len(ids)), at] if ranks.shape[1] else np.full(len(ids), NONE)
            done = least == NONE
            out[rows[done], :ids.shape[1]] = ids[done]
            if done.all():
                return out, out_lengths
            ids, ranks, rows, at, least = ids[~done], ranks[~done], rows[~done], at[~done], least[~done]
            out_lengths[rows] -= 1
            n, columns = np.arange(len(ids)), np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), 1)
            ids[n, at] = least
            ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] >= at[:, None]), 1)
            for side in (at - 1, at):
                ok = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
                right = ids[ok, side[ok] + 1]
                ranks[ok, side[ok]] = np.where(right >= 0, self.rank(ids[ok, side[ok]], np.maximum(right, 0)), NONE)

    def merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Merge one long piece.  Equal pairs merge together unless that would make a pair of lower rank, which goes first."""
        ranks = self.rank(ids[:-1], ids[1:])
        while len(ranks) and (least := ranks.min()) != NONE:
            hits = np.flatnonzero(ranks == least)
            run = np.flatnonzero(np.diff(hits, prepend=-2) > 1)
            hits = hits[(np.arange(len(hits)) - np.repeat(run, np.diff(run, append=len(hits)))) % 2 == 0]
            before = np.where(np.diff(hits, prepend=-9) == 2, least, ids[hits - 1])
            new = self.rank(before[hits > 0], np.full((hits > 0).sum(), least))
            inner = hits[hits + 2 < len(ids)]
            if min(new.min(initial=NONE), self.rank(np.full(len(inner), least), ids[inner + 2]).min(initial=NONE)) < least:
                hits = hits[:1]
            keep = np.ones(len(ids), bool)
            keep[hits + 1] = False
            ids[hits] = least
            ids, ranks = ids[keep], ranks[keep[:-1]][: len(ids) - len(hits) - 1]
            at = hits - np.arange(len(hits))
            at = np.unique(np.concatenate([at, at - 1]))
            at = at[(at >= 0) & (at < len(ranks))]
            ranks[at] = self.rank(ids[at], ids[at + 1])
        return ids

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, one after another, and the number of ids of each."""
        ids: list[np.ndarray | None] = [None] * len(pieces)
        sizes = np.array([len(p) for p in pieces], np.int64)
        known = np.array([self.ranks.get(p, -1) for p in pieces], np.int32)
        counts = np.ones(len(pieces), np.int64)
        todo = np.flatnonzero(known < 0)
        groups = {}
        edges = [4, 8, 12, 16, 24, 32, 64, 128, LONG_PIECE]
        for low, high in zip([0, *edges], edges):
            rows = todo[(sizes[todo] > low) & (sizes[todo] <= high)]
            if len(rows):
                matrix = np.full((len(rows), high), -1, np.int32)
                filled = np.arange(high) < sizes[rows, None]
                matrix[filled] = self.single[np.frombuffer(b"".join([pieces[i] for i in rows]), np.uint8)]
                matrix, counts[rows] = self.merge_rows(matrix, sizes[rows])
                groups[high] = rows, matrix
        for i in todo[sizes[todo] > LONG_PIECE]:
            ids[i] = self.merge_long(self.single[np.frombuffer(pieces[i], np.uint8)])
            counts[i] = len(ids[i])
        ends = np.cumsum(counts)
        flat = np.empty(ends[-1] if len(ends) else 0, np.int32)
        flat[(ends - counts)[known >= 0]] = known[known >= 0]
        for rows, matrix in groups.values():
            filled = np.arange(matrix.shape[1]) < counts[rows, None]
            flat[((ends - counts)[rows, None] + np.arange(matrix.shape[1]))[filled]] = matrix[filled]
        for i in todo[sizes[todo] > LONG_PIECE]:
            flat[ends[i] - counts[i]:ends[i]] = ids[i]
        return flat, counts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the number of ids of each."""
        index: dict[str, int] = {}
        codes, pieces = [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            found = (ASCII_SPLIT if text.isascii() else SPLIT).findall(text)
            pieces[i] = len(found)
            index.update(zip(set(found).difference(index), itertools.count(len(index))))
            codes.append(np.fromiter(map(index.__getitem__, found), np.int32, len(found)))
        flat, counts = self.encode_pieces([p.encode("utf-8", "replace") for p in index])
        code = np.concatenate([np.empty(0, np.int32), *codes])
        ids = ragged(flat, np.cumsum(counts) - counts, counts, code)
        sums = np.concatenate([[0], np.cumsum(counts[code])])
        ends = np.cumsum(pieces)
        return ids, sums[ends] - sums[ends - pieces]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ids, one after another."""
        return ragged(self.bytes, self.starts, self.lengths, ids)


def ragged(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The stretches of ``flat`` that belong to ``rows``, one after another."""
    n = lengths[rows]
    ends = np.cumsum(n)
    return flat[np.repeat(starts[rows] - ends + n, n) + np.arange(ends[-1] if len(ends) else 0)]


@functools.lru_cache(maxsize=4)
def vocabulary(ranks: bytes) -> ByteBpe:
    """The vocabulary, built once per Python process."""
    return ByteBpe(ranks)


def chunks(texts: pa.Array):
    """Lists of whole texts with about CHUNK_CHARS characters each; null counts as empty."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text.as_py() or "")
        size += len(chunk[-1])
        if size > CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
    yield chunk


def encode(text: Column, ranks: bytes) -> Column:
    """Token ids (array<int>) of a text column, without special tokens; null and empty texts give an empty array.

    ``ranks`` is the content of a rank file.  Texts are encoded whole,
    whatever their length.
    """

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        parts = []
        for chunk in chunks(texts):
            ids, counts = vocabulary(ranks).encode(chunk)
            parts.append(pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(ids)))
        return pa.concat_arrays(parts)

    # So marked, it isn't run again for every use of the ids.
    return run.asNondeterministic()(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that token ids stand for; null gives empty bytes, an unknown id an error."""

    @F.arrow_udf("binary")
    def run(lists: pa.Array) -> pa.Array:
        tokens = lists.flatten().to_numpy(zero_copy_only=False)
        counts = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
        sizes = np.concatenate([[0], np.cumsum(vocabulary(ranks).lengths[tokens])])
        ends = np.cumsum(counts)
        offsets = np.concatenate([[0], sizes[ends]]).astype(np.int32)
        data = vocabulary(ranks).decode(tokens)
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(offsets), pa.py_buffer(data)])

    return run(ids)
