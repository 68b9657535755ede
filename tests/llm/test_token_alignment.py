"""Token alignment against plain loops over two public tokenizers."""

import functools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from ratingwatch.llm import byte_bpe, token_alignment
from ratingwatch.llm.queries import rank_file, tokenizer_file


def loaders():
    return (functools.partial(byte_bpe.vocabulary, rank_file()),
            functools.partial(token_alignment.piece_tokenizer, tokenizer_file("piece_bpe_32k.model")))


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_pieces_find_all_common_ends(size):
    draw = np.random.default_rng(size)
    for n in (0, 1, 5, 300):
        a, b = (np.unique(draw.integers(0, 2 * n + 1, n)) for _ in range(2))
        in_a, in_b = token_alignment.common_ends(a, b, size)
        assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
        starts = token_alignment.merge_path(a, b, size)
        assert max(np.diff(starts[0]) + np.diff(starts[1]), default=0) <= size


def brute_force(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    known = byte_bpe.vocabulary(rank_file())
    rows, count = [], Counter()
    for text in texts:
        groups, links, a, b = [], [], [], []
        if text:
            a = first.encode(" " + text, add_special_tokens=False).ids
            b = second.encode(text)
            piece = lambda i: bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
            ends, at = {}, 0
            for k, i in enumerate(b):
                at += len(piece(i))
                ends[at] = k
            if b"".join(map(piece, b)) != (" " + text).encode():
                a, b = [], []
            at, from_a, from_b = 0, 0, 0
            for k, i in enumerate(a):
                at += known.lengths[i]
                if at in ends:
                    links.append((i, b[ends[at]]))
                    groups.append(",".join(map(str, a[from_a:k + 1])) + "|" + ",".join(map(str, b[from_b:ends[at] + 1])))
                    from_a, from_b = k + 1, ends[at] + 1
        count.update(links)
        rows.append((len(a), len(b), links, ";".join(groups)))
    best = defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    return [(a, b, len(links), len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links), groups)
            for a, b, links, groups in rows]


def test_documents_match_plain_loops(spark):
    draw = random.Random(3)
    texts = [None, "", " ", "Plain words, and more plain words.", "<|endoftext|> <s> </s> <0x41>", "é½ 你好 😀\x00\x85", "▁a b", "  two  spaces\n\n\tend ",
             "x" * 3000, " " * 3000, *("".join(draw.choices("abest 1'\n!é", k=600)) for _ in range(30))]
    texts += texts[-5:]
    docs = spark.createDataFrame([(None if i == 3 else i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, batch int").repartition(3)
    rows = token_alignment.align_tokens(docs, "doc_id", "text", *loaders()).collect()
    expected = brute_force(texts)
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row)[1:] == expected[3 if row["doc_id"] is None else row["doc_id"]]
    assert token_alignment.align_tokens(docs.where(F.lit(False)), "doc_id", "text", *loaders()).count() == 0
