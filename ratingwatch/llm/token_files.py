"""Token sequences in training order, as fixed-stride binary files.

Every sequence has the same length, so its slot in the training order tells
its file and offset.  A keyed permutation of the slots shuffles all sequences
globally without a random sort, and can be computed for any slot at any time:
a run that stops at slot n resumes there.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingwatch.llm import byte_bpe
from ratingwatch.llm.work import stored

FILES = "first_slot long, n_sequences long, file string, sha256 string"


def permute(index: np.ndarray, n: int, key: int, rounds: int = 4) -> np.ndarray:
    """A keyed permutation of 0 to n - 1: a Feistel network over the next even power of two, walked until inside."""
    half = max(1, (int(n - 1).bit_length() + 1) // 2)
    mask, shift = np.uint64(2**half - 1), np.uint64(half)
    keys = [np.uint64(xxhash.xxh3_64_intdigest(f"{key}:{r}")) for r in range(rounds)]
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> shift, out[todo] & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        out[todo] = left << shift | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def sequences(docs: DataFrame, text: Column, ranks: bytes, length: int, end: int) -> DataFrame:
    """Cut the documents' tokens, each followed by ``end``, into sequences: part, at (within the part) and tokens.

    A task strings its documents together.  The last sequence of a part is
    filled up with ``end``.  Tokens are 16-bit little-endian numbers; null and
    empty texts add nothing.
    """
    if max(end, len(byte_bpe.vocabulary(ranks).lengths) - 1) >= 2**16:
        raise ValueError("token ids must fit 16 bits")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, part, at = np.empty(0, np.uint16), None, 0

        def rows(tokens: np.ndarray) -> pa.RecordBatch:
            nonlocal at
            n = len(tokens) // length
            ends = np.arange(n + 1, dtype=np.int32) * 2 * length
            data = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends), pa.py_buffer(tokens.tobytes())])
            at += n
            return pa.RecordBatch.from_arrays([pa.array(np.full(n, part, np.int32)), pa.array(np.arange(at - n, at)), data],
                                              names=["part", "at", "tokens"])

        for batch in batches:
            part = batch["part"][0].as_py() if part is None else part
            for chunk in byte_bpe.chunks(batch["text"]):
                ids, counts = byte_bpe.vocabulary(ranks).encode(chunk)
                ids = np.insert(ids, np.cumsum(counts)[counts > 0], end).astype(np.uint16)
                rest = np.concatenate([rest, ids])
                whole = len(rest) // length * length
                if whole:
                    yield rows(rest[:whole])
                    rest = rest[whole:]
        if len(rest):
            yield rows(np.concatenate([rest, np.full(length - len(rest), end, np.uint16)]))

    return docs.select(F.spark_partition_id().alias("part"), text.alias("text")).mapInArrow(cut, "part int, at long, tokens binary")


def write_token_files(cut: DataFrame, folder: str, key: int, per_file: int) -> DataFrame:
    """Write the sequences in training order; returns one row per file (the columns of FILES).

    File i holds the slots from i * ``per_file`` on, one after another
    without any header.  Each is written by one task under a fresh name, so a
    lost attempt leaves a file that no row names.  An empty table gives none.
    """
    cut = stored(cut, "sequences")
    counts = sorted((r["part"], r["n"]) for r in cut.groupBy("part").agg(F.count("*").alias("n")).collect())
    total = sum(n for _, n in counts)
    starts = dict(zip([p for p, _ in counts], np.cumsum([0, *[n for _, n in counts]]).tolist()))

    @F.pandas_udf("long")
    def slot(part: pd.Series, at: pd.Series) -> pd.Series:
        return pd.Series(permute(part.map(starts).to_numpy(np.int64) + at.to_numpy(np.int64), total, key))

    # Packed, the tokens take a fifth less room in the shuffle than with its own compression.
    @F.arrow_udf("binary")
    def packed(tokens: pa.Array) -> pa.Array:
        return pa.array(map(zstandard.ZstdCompressor(3).compress, tokens.to_pylist()), pa.binary())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        unpack = zstandard.ZstdDecompressor().decompress
        out, name, first, n, digest = None, None, 0, 0, None
        done = []
        for batch in batches:
            slots = batch["slot"].to_numpy()
            edges = np.flatnonzero(np.diff(slots // per_file)) + 1
            for start, stop in zip([0, *edges], [*edges, len(slots)]):
                if out is None or slots[start] // per_file != first // per_file:
                    if out is not None:
                        out.close()
                        done.append((first, n, name, digest.hexdigest()))
                    name, first, n, digest = f"{slots[start] // per_file:08d}-{uuid.uuid4().hex[:8]}.bin", int(slots[start]), 0, hashlib.sha256()
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                data = b"".join(map(unpack, batch["tokens"].slice(start, stop - start).to_pylist()))
                out.write(data)
                digest.update(data)
                n += int(stop - start)
        if out is not None:
            out.close()
            done.append((first, n, name, digest.hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], names=["first_slot", "n_sequences", "file", "sha256"])

    placed = cut.select(slot("part", "at").alias("slot"), packed("tokens").alias("tokens")).withColumn("file", F.expr(f"slot div {per_file}"))
    return stored(placed.repartition("file").sortWithinPartitions("slot").select("slot", "tokens").mapInArrow(write, FILES), "files")


def read_slots(folder: str, files: list[tuple[int, str]], slot: int, n: int, length: int, per_file: int) -> np.ndarray:
    """Up to ``n`` sequences from a slot on, for a reader that resumes there; ``files`` has (first_slot, file)."""
    store, path = fs.FileSystem.from_uri(folder)
    names, out = dict(files), []
    while n > 0 and (name := names.get(slot // per_file * per_file)):
        with store.open_input_file(f"{path}/{name}") as file:
            data = np.frombuffer(file.read_at(2 * length * min(n, per_file - slot % per_file), 2 * length * (slot % per_file)), "<u2")
        out.append(data.reshape(-1, length))
        n, slot = n - len(out[-1]), slot + len(out[-1])
        if slot % per_file:
            break
    return np.concatenate(out) if out else np.empty((0, length), np.uint16)
