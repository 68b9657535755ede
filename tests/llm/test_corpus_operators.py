"""The corpus operators against brute-force versions, on rows made up here."""

import base64
import hashlib
import itertools
import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from ratingwatch.llm import (
    byte_bpe, line_quality, line_windows, one_bit_search, secret_scan, shards, shingle_join, source_mix, token_files, warc)
from ratingwatch.llm.queries import n_words, rank_file
from ratingwatch.llm.work import join_spread
from ratingwatch.session import new_work_dir

DOC = "doc_id long, text string, lang string, source string, size long, shard string"


def make_docs(spark, texts, ids=None):
    """Documents with columns whose names clash with those that the operators add."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, None, f"s{(i or 0) % 3}", -1, "old") for i, t in zip(ids, texts)], DOC)


def words(n, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(n))


def test_bpe_matches_tiktoken(spark):
    ranks = rank_file()
    table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines())}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=table, special_tokens={})
    draw = random.Random(1)
    texts = [None, "", "It's 12 o'clock,\n\n  isn't it?", "a" * 5000, "<|endoftext|>", "é½ \x1c\x85 你好 😀",
             *("".join(draw.choices("abest 1'\n!é", k=400)) for _ in range(60)), "".join(draw.choices("etaoin", k=3000))]
    rows = make_docs(spark, texts).select("doc_id", "text", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    for row in rows.withColumn("back", byte_bpe.decode(F.col("ids"), ranks)).collect():
        assert row["ids"] == known.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]) == (row["text"] or "").encode()


def test_secret_forms_match_plain_search(spark):
    # Invented credentials.
    texts = [None, "", "password = hunter22 and token:abc", "secret=token:abcdefgh é API_KEY='x/y+z==1' AKIA" + "Q7" * 9,
             "id " + "0a1b" * 8 + " AKIAAB", "passwd: " + "Zx9" * 9, "key 9f8E7d6C5b4A3z2Y1x0WvUtSrQpO", "plain words " * 50,
             "a/" * 20000 + "A1",
             *("é ".join(hashlib.md5(bytes([i % 256, i // 256])).hexdigest() for i in range(n)) for n in (500, 1001))]
    rules = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
             ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile(r"[0-9a-f]+"), 0, 24)]
    rows = make_docs(spark, texts).select("text", secret_scan.find_secrets(F.col("text")).alias("found")).collect()
    for row in rows:
        expected = sorted((m.start(), rank, kind, m.end()) for rank, (kind, pattern, group, least) in enumerate(rules)
                          for m in pattern.finditer(row["text"] or "") if len(m[group]) >= least)
        assert [tuple(s) for s in row["found"] if not s["kind"].startswith("random")] == expected
    assert any(s["kind"] == "random_base64" for s in rows[6]["found"])
    paths = make_docs(spark, ["/Users/Home/Documents/letters/draft2", "Src/main-page/Some_Module/part7"])
    assert not any(r["found"] for r in paths.select(secret_scan.find_secrets(F.col("text")).alias("found")).collect())


def test_random_keys_of_one_case_and_behind_placeholders_are_found(spark):
    # Invented credentials, then harmless strings.
    draw = random.Random(8)
    lower, upper = ("".join(draw.choices(letters + "0123456789", k=40)) for letters in ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    mixed = "".join(draw.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=40))
    texts = [f"key {lower}", f"key {upper} end", f"example-{mixed}", f"EXAMPLE_{upper}", "example-sample-placeholder-Changeme1-dummy-example",
             "a-long-file-name-of-plain-words-2024", "AN_ORDINARY_CONSTANT_NAME_WITH_WORDS", "chapter-1-section-2-part-3-of-the-manual", "word" * 20]
    rows = make_docs(spark, texts).orderBy("doc_id").select(secret_scan.find_secrets(F.col("text")).alias("found")).collect()
    assert [[s["kind"] for s in r["found"]] for r in rows] == [["random_lower"], ["random_upper"], ["random_base64"], ["random_upper"], [], [], [], [], []]


def test_frequent_keys_are_joined_in_parts(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") < 2000, 0).otherwise(F.col("id")).alias("k"))
    found = rows.groupBy("k").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("k < 2500")
    for how, size in (("inner", 2500), ("left", 3000)):
        got = join_spread(rows, found, ["k"], ["id"], how).collect()
        assert len(got) == size and all(r["first"] == (r["k"] if r["k"] < 2500 else None) for r in got)


def test_window_entropy_matches_counting(spark):
    texts = ["ab" * 20, "abcdefghijklmnopqrstuvwx" * 2, "a" * 30, "x1y2z3" * 5 + "aaaa"]
    for text, got in make_docs(spark, texts).select("text", secret_scan.window_entropy(F.col("text"), 24)).collect():
        best = max(-sum(c / 24 * math.log2(c / 24) for c in Counter(text[i:i + 24]).values()) for i in range(len(text) - 23))
        assert got == pytest.approx(best)


def test_archives_return_every_page(spark):
    pages = [(1, "http://a/1", "same"), (5, "http://a/%20 x\r\n", "same"), (3, None, "same"), (4, "u", None), (2, "u", ""), (None, "u", "alone é"),
             (7, "u", "x\r\n\r\ny" * 20000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = new_work_dir(spark, "test")
    index = warc.write_archives(frame, folder, "page_id", "url", "html")
    got = {r["record_id"]: r for r in warc.read_records(index, folder).collect()}
    assert len(got) == len(pages)
    for page, url, html in pages:
        payload = (html or "").encode()
        row = got[page]
        assert (row["url"], row["payload_bytes"], row["payload_digest"]) == (
            url, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert row["refers_to"] == {1: 5, 3: 5, 2: 4}.get(page)
        assert row["payload"] is None if row["refers_to"] else bytes(row["payload"]) == payload
    assert warc.write_archives(frame.limit(0), new_work_dir(spark, "test"), "page_id", "url", "html").count() == 0


def test_line_model_tells_held_out_documents(spark):
    good = ["\n".join(f"{words(12, i * 9 + k).capitalize()}." for k in range(6)) for i in range(60)]
    poor = ["\n".join(" | ".join(words(12, -i * 9 - k - 1).upper().split()) for k in range(6)) for i in range(60)]
    docs = make_docs(spark, good + poor)
    labels = docs.where("doc_id % 2 = 0").select("doc_id", (F.col("doc_id") < 60).cast("int").alias("quality"))
    model = line_quality.fit_line_model(docs, labels, "doc_id", "text", "quality")
    rows = docs.where("doc_id % 2 = 1").select("doc_id", line_quality.judge(F.col("text"), model)["kept"].alias("kept")).collect()
    assert all(r["kept"] == (r["doc_id"] < 60) for r in rows)
    assert line_quality.fit_line_model(docs, labels.limit(0), "doc_id", "text", "quality") == line_quality.KEEP_ALL


def test_line_model_learns_from_rare_and_long_documents(spark):
    good = ["\n".join(f"{words(12, i * 9 + k).capitalize()}." for k in range(6)) for i in range(60)]
    poor = ["\n".join(" | ".join(words(12, -i * 150 - k - 1).upper().split()) for k in range(120)) for i in range(3)]
    docs = make_docs(spark, good + poor)
    labels = docs.where("doc_id between 1 and 61").select("doc_id", (F.col("doc_id") < 60).cast("int").alias("quality"))
    model = line_quality.fit_line_model(docs, labels, "doc_id", "text", "quality", sample=20)
    rows = docs.where("doc_id in (0, 62)").select("doc_id", line_quality.judge(F.col("text"), model)["kept"].alias("kept")).collect()
    assert {r["doc_id"]: r["kept"] for r in rows} == {0: True, 62: False}


def test_line_figures(spark):
    text = "a b c\n\na b c\n# d e"
    texts = [text, None, "", words(60, 1), "a b c " * 30]
    rows = [r["m"] for r in make_docs(spark, texts).orderBy("doc_id").select(line_quality.judge(F.col("text"), line_quality.KEEP_ALL).alias("m")).collect()]
    assert tuple(rows[0])[:5] == (8, 10, 1, 1, 6)
    assert [r["kept"] for r in rows] == [False, False, False, True, False]


def test_neighbours_match_full_search(spark):
    draw = np.random.default_rng(0)
    data = draw.standard_normal((400, 24)).tolist() + [[1.0] * 24] * 30
    rows = list(enumerate(data)) + [(1000, None), (1050, [0.0] * 24), (1100, [float("nan")] * 24), (1150, [1.0, 2.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in one_bit_search.nearest(frame, "vec_id", "embedding", F.col("vec_id") % 50 == 0, 5, block=128).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    unit = np.array(data) / np.linalg.norm(data, axis=1)[:, None]
    hits = 0
    for q in range(0, 430, 50):
        score = np.round(unit @ unit[q], 12)
        expected = [i for i in np.lexsort((np.arange(len(unit)), -score)) if i != q][:5]
        hits += len(set(expected) & set(got.pop(q)))
    assert hits >= 0.9 * 45 and not got
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [2.0, 2.0]), (None, [1.0, 0.0])], "vec_id long, embedding array<float>")
    search = lambda rows: one_bit_search.nearest(rows, "vec_id", "embedding", F.col("vec_id") % 50 == 0, 5).collect()
    assert [tuple(r)[:3] for r in search(few)] == [(0, 1, 1), (0, 2, 2)] and not search(few.limit(0))


def test_only_vectors_within_the_bounds_are_compared():
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((50, 64))
    data = np.repeat(centres, 40, axis=0) + 0.3 * draw.standard_normal((2000, 64))
    unit = data / np.linalg.norm(data, axis=1)[:, None]
    codes, own = one_bit_search.encode(unit, 0)
    estimate, error = one_bit_search.bounds(codes, own, unit[::40], 0, 3.0)
    assert (np.abs(estimate - unit[::40] @ unit.T) <= error).mean() > 0.99
    least = np.sort(estimate - error, axis=1)[:, -5, None]
    assert (estimate + error >= least).mean() < 0.05


def test_shards_keep_rows_but_for_the_new_one(spark):
    docs = make_docs(spark, ["x"] * 500, [None, 7, 7, *range(497)])
    rows = shards.assign_shards(docs, "doc_id", 7).collect()
    by = defaultdict(list)
    for r in rows:
        by[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 7)
    assert all(sorted(s) == list(range(len(s))) for s in by.values()) and len(rows) == 500
    assert shards.assign_shards(docs.limit(0), "doc_id", 7).count() == 0


def test_permutation_and_token_files(spark):
    for n in (1, 2, 5, 1000):
        assert sorted(token_files.permute(np.arange(n), n, 3)) == list(range(n))
    ranks, folder = rank_file(), new_work_dir(spark, "test")
    texts = [words(200, i) for i in range(20)] + [None, ""]
    cut = token_files.sequences(make_docs(spark, texts).coalesce(1), F.col("text"), ranks, length=64, end=50256)
    files = sorted((r["first_slot"], r["file"], r["n_sequences"]) for r in token_files.write_token_files(cut, folder, 3, 16).collect())
    total = sum(n for *_, n in files)
    got = np.concatenate([token_files.read_slots(folder, [f[:2] for f in files], s, 1, 64, 16) for s in range(total)])
    in_order = got[token_files.permute(np.arange(total), total, 3)].ravel()
    expected = list(itertools.chain.from_iterable([*byte_bpe.vocabulary(ranks).encode([t])[0], 50256] for t in texts if t))
    assert in_order[:len(expected)].tolist() == expected and set(in_order[len(expected):].tolist()) <= {50256}


def check_links(spark, texts, parts=None):
    """Compare the linked documents with a comparison of all pairs."""
    sets = []
    for t in texts:
        w = re.sub("[A-Z]", lambda m: m[0].lower(), t or "").split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    links = [(i, j) for i, j in itertools.combinations(range(len(sets)), 2)
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    for _ in sets:
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    docs = make_docs(spark, texts)
    docs = docs.repartition(parts) if parts else docs
    rows = shingle_join.link_documents(docs, "doc_id", "text").collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_linked_documents_match_pairwise_comparison(spark):
    draw, texts = random.Random(5), [None, "", "one", "ONE", "two words", "  \n"]
    for base in range(12):
        text = words(draw.choice([8, 40, 120]), base).split()
        for _ in range(draw.randint(1, 8)):
            copy = list(text)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    check_links(spark, texts)


def test_repeated_rows_add_no_work_to_the_search_for_links(spark, monkeypatch):
    counts = []

    def counted(rows, found, keys, by, how="inner"):
        if keys == ["hash"]:
            counts.append(rows.count())
        return join_spread(rows, found, keys, by, how)

    monkeypatch.setattr(shingle_join, "join_spread", counted)
    text = words(60, 1)
    for times in (1, 30):
        docs = make_docs(spark, [text, f"{text} end", words(60, 2)] * times, [4, 7, 9] * times)
        rows = Counter(shingle_join.link_documents(docs, "doc_id", "text").collect())
        assert rows == {(4, 56, 4): times, (7, 57, 4): times, (9, 56, 9): times}
    assert len(counts) == 4 and counts[:2] == counts[2:]


def test_a_passage_in_very_many_documents_hides_no_link(spark):
    shared, texts = words(60, 0), []
    for base in range(1, 60):
        own = words(40, base)
        texts += [f"{shared} {own}", f"{shared} {own} end", *[shared] * (base % 3)]
    check_links(spark, texts)
    check_links(spark, texts, parts=5)


def test_repeated_passages_go_but_first_ones_stay(spark):
    texts = ["a\nb\nc\nd", "x\n b \nc\n\nd\ny", "a\nb", None, "", "p\np\np\np\np", "a\nb\nc\nd", f"x{' ' * 100_000}y\nz\nz"]
    rows = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_windows.remove_repeats(make_docs(spark, texts), "doc_id", "text").collect()}
    assert rows == {0: (texts[0], 0), 1: ("x\ny", 4), 2: (texts[2], 0), 3: (None, 0), 4: ("", 0), 5: ("p", 4), 6: ("", 4), 7: (texts[7], 0)}


def test_repeated_words_go_wherever_lines_break(spark):
    shared, own = words(80, 1).split(), [words(30, i) for i in range(2, 8)]
    texts = [f"{own[0]} {' '.join(shared)} {own[1]}\n{own[2]}", f"{own[3]} {' '.join(shared[:35])}\n{' '.join(shared[35:])} {own[4]}\n\n{own[5]}"]
    rows = {r["doc_id"]: r["text"] for r in line_windows.remove_repeats(make_docs(spark, texts), "doc_id", "text").collect()}
    assert rows[0] == texts[0]
    assert all(part in rows[1] for part in own[3:]) and len(rows[1].split()) <= 90 + 2 * line_windows.RUN

    # Any passage of 50 words is found, in whatever surroundings.
    texts = [" ".join(shared), *(f"{words(i, i)} {' '.join(shared[i:i + 50])} {words(40 - i, -i)}" for i in range(1, 30))]
    rows = {r["doc_id"]: r["text"] for r in line_windows.remove_repeats(make_docs(spark, texts), "doc_id", "text").collect()}
    assert all(len(rows[i].split()) <= 65 for i in range(1, 30))


def test_windows_of_many_texts_take_little_memory():
    texts = [None, "", *(words(500, seed) for seed in range(1500)), words(300_000, 1), "\n".join(words(3, seed) for seed in range(50))]
    batch = pa.RecordBatch.from_pydict({"key": pa.array(range(len(texts))), "mark": pa.array(range(len(texts))), "text": pa.array(texts)})
    tracemalloc.start()
    found = pa.Table.from_batches(line_windows.window_rows([batch, batch[:0]], 3))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    owner, *rest, start, end = line_windows.windows_of([text and text.encode() for text in texts], 3)
    rows = zip(*(column.tolist() for column in (owner, owner << 32 | start, *rest, end)))
    assert sorted(zip(*found.to_pydict().values())) == sorted(rows)
    assert peak < 40 * len(texts[-2])



def test_mix_meets_its_targets(spark):
    docs = make_docs(spark, [words(random.Random(i).randint(0, 300), i) or None for i in range(300)])
    rows = source_mix.mix_sources(docs, "doc_id", "source", n_words(F.col("text")), (5, 2, 1), 1.5).collect()
    taken = defaultdict(int)
    for r in rows:
        taken[r["target"]] += r["taken"]
        assert r["taken"] <= 2 * r["size"]
    assert len(rows) == 300 and all(abs(t - target) <= 1 for target, t in taken.items())
    assert sum(taken) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert source_mix.mix_sources(docs.limit(0), "doc_id", "source", F.lit(1), (1,), 1.5).count() == 0


def test_mix_keeps_to_its_targets_in_any_stretch(spark):
    docs = make_docs(spark, [words(random.Random(i).randint(50, 150), i) for i in range(600)])
    plan = lambda **more: source_mix.mix_sources(docs, "doc_id", "source", n_words(F.col("text")), (5, 2, 1), 1.0, block_tokens=16, **more)
    whole = {r["doc_id"]: r["taken"] for r in plan().collect()}
    rows = plan(each_repeat=True).orderBy("first_slot").collect()
    taken = defaultdict(int)
    for r in rows:
        taken[r["doc_id"]] += r["taken"]
    assert taken == {k: n for k, n in whole.items() if n}
    share = lambda part: sum(r["taken"] for r in part if r["doc_id"] % 3 == 0) / sum(r["taken"] for r in part)
    thirds = [share(rows[i:i + 150]) for i in range(0, len(rows) - 150, 150)]
    assert all(abs(s - share(rows)) < 0.12 for s in thirds)
