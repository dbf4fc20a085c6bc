"""Corpus operators against brute force, exact round trips and held-out labels, on small rows.

All texts, credentials and chat turns here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from urbanpulse.llm import (decontamination, group_join, host_rules, jobs, packing, quality_trees,
                            reply_trees, secret_scan, shard_table, token_planes, toxicity)
from urbanpulse.llm.components import connected_components
from urbanpulse.llm.encoding import PieceEncoder, piece_encoder
from urbanpulse.llm.storage import stored
from urbanpulse.llm.words import text_slices
from urbanpulse.session import work_dir

DOCS = "doc_id long, text string, source string, place string, n_words string, token long"
ODD = ["", None, " ", "a", "É é A", "one two", "x" * 70_000, "日本語　テスト、 ok", "tab\tand\r\nline\n\n",
       "it's  'sure'   b́ <|endoftext|>", "w " * 30_000]
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def words(seed, count):
    rng = random.Random(seed)
    return [f"w{rng.randrange(4000)}" for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    base = words(1, 200)
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 200, 9)]
    return [*ODD, *ODD[:4], " ".join(base), " ".join(base).upper(), *near,
            " ".join(words(2, 80) + base[:60]), *(" ".join(words(n, 90)) for n in range(3, 40))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, "x", "y", 5)
                                  for i, t in enumerate(texts)], DOCS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_equals_whole_texts(name):
    encoder = piece_encoder(os.path.join(TOKENIZERS, name))
    for first, data, bounds in text_slices(pa.array(ODD)):
        ids, at = encoder.encode(data, bounds)
        for i in range(len(bounds) - 1):
            want = encoder.tokenizer.encode(ODD[first + i] or "", add_special_tokens=False).ids
            assert ids[at[i]:at[i + 1]].tolist() == want


@pytest.mark.parametrize("plain", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_of_random_texts_equals_the_plain_tokenizer(name, plain):
    bits = ["“Hi”", "there", "Привет", "мир", "\n", "\n\n", " ", "  ", "—", "-", "'s", "日本", "語",
            "<|endoftext|>", "<|startoftext|>", "<|", "a", "Z", "é", "1", "23", ".", ",", "\t", "\r\n",
            "　", "\0", "́", "=", "\xa0", "’", "\x85", "it's"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(bits, k=rng.randrange(30))) for _ in range(3000)]
    path = os.path.join(TOKENIZERS, name)
    untouched = Tokenizer.from_file(path)
    untouched.encode_special_tokens = plain
    encoder = PieceEncoder(path, plain)
    for first, data, bounds in text_slices(pa.array(texts), 1 << 14):
        ids, at = encoder.encode(data, bounds)
        got = [ids[a:b].tolist() for a, b in zip(at, at[1:])]
        assert got == [untouched.encode(x, add_special_tokens=False).ids
                       for x in texts[first:first + len(got)]]


def test_encoder_stays_within_its_memory_limit():
    limit, most = 1 << 20, 0
    encoder = PieceEncoder(os.path.join(TOKENIZERS, "byte_bpe_50k.json"), limit=limit)
    for n in range(40):
        texts = pa.array([f"word{n}x{i} " * 2 for i in range(4000)])
        for _, data, bounds in text_slices(texts):
            encoder.encode(data, bounds)
        most = max(most, encoder.remembered_bytes())
    assert limit < most < 2 * limit


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    ids = np.random.default_rng(0).integers(0, 2 ** 32, 1001, dtype=np.uint32)
    for part in (ids, ids[:1], ids[:0]):
        got = token_planes.from_planes(token_planes.to_planes(part, bits), len(part), bits)
        assert got.tolist() == part.tolist()


def test_token_checksums(spark, docs, texts, empty):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    folder = work_dir(spark, "planes")
    token_planes.write_token_planes(docs, folder, path, end_id=2, block_ids=1000)
    got = sorted(map(tuple, token_planes.read_token_checksums(spark, folder).collect()))
    start, want = 0, []
    for i, text in enumerate(texts):
        ids = piece_encoder(path).tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want
    token_planes.write_token_planes(empty, folder + "-empty", path, end_id=2)
    assert token_planes.read_token_checksums(spark, folder + "-empty").count() == 0


def test_packing(docs, texts, empty):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, capacity=256).collect()
    encode = Tokenizer.from_file(path).encode
    want = {}
    for i, text in enumerate(texts):
        ids = encode(text or "", add_special_tokens=False).ids + [0]
        want |= {(i, at // 256): (at, len(ids[at:at + 256]),
                                  zlib.crc32(np.array(ids[at:at + 256], "<u4").tobytes()))
                 for at in range(0, len(ids), 256)}
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    plain: list[int] = []  # first fit by falling length needs as many sequences or more
    for length in sorted((r.length for r in rows), reverse=True):
        at = next((i for i, used in enumerate(plain) if used + length <= 256), len(plain))
        plain[at:at + 1] = [length + (plain[at] if at < len(plain) else 0)]
    assert max(filled.values()) <= 256 and len(filled) <= len(plain)
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    assert packing.pack_documents(empty, path).count() == 0


def similar_groups(texts):
    """(set size, smallest number reachable) of every text, by comparing all pairs."""
    lower = str.maketrans({c: c + 32 for c in range(65, 91)})
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets.append({tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if x == old else x for x in root]
    return [(len(s), r) for s, r in zip(sets, root)]


def test_near_duplicates(docs, texts, empty):
    got = group_join.near_duplicates(docs).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == similar_groups(texts)
    assert group_join.near_duplicates(empty).count() == 0


def test_near_duplicates_of_sampled_sizes(spark):
    """Long texts are sampled by size; links must hold across sizes and just at the threshold."""
    passage, texts = words(500, 120), []
    for n, size in enumerate((240, 258, 300, 330, 511, 514, 600, 640, 1030, 1250, 2600)):
        base = passage + words(600 + n, size - 116)  # size shingles
        cut = -(-80 * size // 100) + 4  # the first 80 % of the shingles
        edited = [f"new{i}" if i % 60 == 7 else x for i, x in enumerate(base)]
        texts += [" ".join(x) for x in (base, base[:cut], base[:cut - 3], edited, base)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = group_join.near_duplicates(rows).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == similar_groups(texts)


def test_links_of_a_group_connect_what_is_similar():
    rng = np.random.default_rng(4)
    core = rng.integers(0, 1 << 60, 100).astype(np.uint64)
    sets = [np.sort(np.append(core[:100 - i % 30], np.uint64(i))) for i in range(80)]
    sets += [np.array([7], np.uint64), rng.integers(0, 1 << 60, 50).astype(np.uint64)]
    root = list(range(len(sets)))
    want = root.copy()
    for found, pairs in ((root, group_join.similar_members(sets, 80)), (want, (
            (i, j) for i in range(len(sets)) for j in range(i)
            if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))))):
        for i, j in pairs:
            old, new = max(found[i], found[j]), min(found[i], found[j])
            found[:] = [new if x == old else x for x in found]
    assert root == want


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    got = connected_components(chain.union(chain).union(spark.sql("select 7L, 7L"))).collect()
    assert sorted(map(tuple, got)) == [(i, 0) for i in range(60)]


def test_contamination(spark, docs, texts, empty):
    base = texts[15].split()
    items = [(1, " ".join(base[20:45])), (1, " ".join(base[20:45])), (2, "One, TWO!"), (3, None),
             (4, "é é a"), (None, "a"), (5, " ".join(words(99, 30)))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans({c: c + 32 for c in range(65, 91)})
    split = lambda t: pattern.findall((t or "").translate(lower))
    want = []
    for text in texts:
        found, hit, met = split(text), set(), set()
        for item, passage in items:
            item_words = split(passage)
            size = min(10, len(item_words))
            windows = {tuple(item_words[i:i + size]) for i in range(len(item_words) - size + 1)}
            for i in range(len(found) - size + 1) if size else ():
                if tuple(found[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    met.update([str(item)] if item is not None else [])
        want.append((len(found), len(hit), sorted(met)))
    got = decontamination.find_contamination(docs, benchmark).withColumn(
        "hit", decontamination.hit_words(F.col("hits"))).orderBy("doc_id").collect()
    assert [(r.n_words, r.hit, r["items"]) for r in got] == want
    assert decontamination.find_contamination(empty, benchmark).count() == 0
    clean = decontamination.find_contamination(docs, benchmark.limit(0))
    assert clean.filter(F.size("hits") > 0).count() == 0 and clean.count() == len(texts)


def test_only_the_rarest_shingle_of_a_window_is_looked_up(spark):
    common = "a b c d e f g h i".split()
    items = [(1, " ".join([*common, "rare"])), (2, " ".join(["rare", *common])),
             (3, " ".join([*common, "missing"])), (4, "b RARE")]
    texts = [(" ".join(common),)] * 5 + [("the rare one",), (None,), ("",)]
    windows = decontamination.benchmark_windows(
        spark.createDataFrame(items, "item_id long, text string"))
    got = decontamination.rarest_shingles(windows, spark.createDataFrame(texts, "text string"))
    shingle = F.slice("words", F.col("offset") + 1, F.least(F.size("words"), F.lit(5)))
    rows = got.select("items", F.array_join(shingle, " ").alias("words"),
                      (F.xxhash64(shingle) == F.col("token")).alias("same")).collect()
    assert {r["items"][0]: r["words"] for r in rows} == {
        "1": "f g h i rare", "2": "rare a b c d", "4": "b rare"}
    assert all(r.same for r in rows)


def test_contamination_by_greek_capitals(spark):
    """In lower case a capital sigma depends on the letters around it, also across full stops."""
    docs = spark.createDataFrame([(1, "see Α.Ε.Σ. there")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "Α.Ε.Σ.")], "item_id long, text string")
    got = decontamination.find_contamination(docs, benchmark).collect()
    assert [(r.n_words, [tuple(x) for x in r.hits], r["items"]) for r in got] == [(5, [(1, 3)], ["7"])]


def test_secrets(spark, empty):
    random_key = "q7Zk2VxP9sLm4TbR8wYc3NdF"
    texts = ["SECRET: 'abcdefghijkl' x", "secret:token:abcdefghijklmnop", "AKIA" + "A1" * 8,
             f"é {random_key} end", "123e4567-e89b-12d3-a456-426614174000", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.spans]
           for r in secret_scan.find_secrets(docs, TOKENIZERS).collect()}
    assert got == {0: [("assign", 0, 21)], 1: [], 2: [("access", 0, 20)], 3: [("random", 2, 26)],
                   4: [], 5: [], 6: []}
    masked = docs.select(secret_scan.mask_secrets(F.col("text"), TOKENIZERS)).collect()
    assert masked[0][0] == "[SECRET]' x" and masked[3][0] == "é [SECRET] end" and masked[5][0] is None
    assert secret_scan.find_secrets(empty, TOKENIZERS).count() == 0


def test_random_strings_of_letters_alone_are_secrets(spark):
    texts = ["key qZkVxPsLmTbRwYcNdFgH.", "key qzkvxpslmtbrwycndfgh.", "a well-known-command-line-option"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = docs.orderBy("doc_id").select(secret_scan.mask_secrets(F.col("text"), TOKENIZERS))
    assert [r[0] for r in masked.collect()] == ["key [SECRET].", "key [SECRET].", texts[2]]


def test_random_strings_partly_covered_by_other_findings(spark):
    number, key = "1234567890123456789", "q7ZkVxP9sLm4TbR8wYc3NdFgH2jKq5XvBn6MtWzE"
    texts = [f"id {number}-{key} end", f"token={key} end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.spans]
           for r in secret_scan.find_secrets(docs, TOKENIZERS).collect()}
    assert got == {0: [("hex", 3, 22), ("random", 3, 63)], 1: [("assign", 0, 46)]}
    masked = docs.orderBy("doc_id").select(secret_scan.mask_secrets(F.col("text"), TOKENIZERS))
    assert [r[0] for r in masked.collect()] == ["id [SECRET] end", "[SECRET] end"]


def test_host_rules(spark, empty):
    good, junk = " ".join(words(5, 60)), "again and again we say " * 12
    rows = [(i, junk if i % 10 else good + " ##" * 9, "bad") for i in range(60)]
    rows += [(100 + i, good + " ##" * 9, "fine") for i in range(60)] + [(200, None, None)]
    got = host_rules.judge_documents(spark.createDataFrame(
        rows, "doc_id long, text string, source string"))
    kept = {r.doc_id for r in got.filter("kept").collect()}
    assert kept == set(range(100, 160)) and got.count() == len(rows)
    assert host_rules.judge_documents(empty).count() == 0


def test_rule_counts_equal_a_plain_count(spark, texts):
    rng = random.Random(9)
    texts = [*texts, "a b\n a b \n\n \na b\x0bc", *("".join(rng.choices(
        ["one", "two", " ", " ", "\n", "\t", "#", "é", "日", "|", "\xa0"], k=rng.randrange(200)))
        for _ in range(60))]
    want = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
        counts = Counter(windows)
        again = {i + k for i, x in enumerate(windows) if counts[x] > 1 for k in range(5)}
        want.append((len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
                     len(lines) - len(set(lines)), len(again),
                     len(found) < 10 or 100 * len(again) > 20 * len(found)))
    docs = spark.createDataFrame([(i, t, "h") for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string")
    got = host_rules.judge_documents(docs).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
            for r in got] == want


def test_conversation_digests(spark):
    """Digests against texts joined by hand; the turns are made up."""
    rows = [(1, 2, "assistant", "b </s>"), (1, 0, "user", None), (1, 1, "assistant", "a\n\\<|x|>"),
            (2, 5, "system", ""), (2, 7, "user", "é[INST]")]
    got = jobs.conversation_digests(spark.createDataFrame(
        rows, "conv_id long, turn int, role string, text string")).orderBy("conv_id").collect()
    for r in got:
        turns = [(role, text or "") for c, _, role, text in sorted(rows, key=lambda x: x[:2])
                 if c == r.conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(turns), len(learned))
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert r.turns_sha256 == hashlib.sha256("".join(
            f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()


def test_secret_digests(spark):
    """Base spans against patterns applied one by one; all credentials are made up."""
    rng = random.Random(4)
    bits = ["token = ", "API_KEY:'", "secret", "password=", "passwd", ":", "AKIA", "ABCDEF0123456789",
            "deadbeef01", "0123456789abcdef", " ", "\n", "é", "Zz9/+_.=-", "\"", "apikey: "]
    texts = [None, "", *("".join(rng.choices(bits, k=rng.randrange(40))) for _ in range(300))]
    folder = work_dir(spark, "secret-tables")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(
        f"{folder}/documents.parquet")
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                        r"([A-Za-z0-9+/_.=-]+)")
    for r in jobs.secret_findings(spark, folder).collect():
        text = texts[r.doc_id] or ""
        found = [[m for m in assign.finditer(text) if len(m[2]) >= 12],
                 [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
                 [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(map(len, found))
        spans = sorted((m.start(), k, m.end()) for k, part in enumerate(found) for m in part)
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in spans)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))


@pytest.mark.parametrize("score, column", [(toxicity.score_toxicity, "toxic"),
                                           (quality_trees.score_quality, "quality")])
def test_classifiers_on_held_out_rows(spark, empty, score, column):
    rng = random.Random(3)
    marks = {"toxic": ["vile", "awful"], "quality": ["FINE!!", "GOOD!!"]}[column]
    rows = []
    for i in range(600):
        label = i % 2
        text = words(i + 50, 40) + [rng.choice(marks) for _ in range(6 * label)]
        rows.append((i, " ".join(text), label if i % 50 else None))
    table = spark.createDataFrame(rows, f"doc_id long, text string, {column} int")
    labels = table.select("doc_id", column)
    got = score(table.drop(column), labels, F.col("doc_id") < 400).filter("doc_id >= 400").collect()
    right = sum((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in got)
    assert len(got) == 200 and right >= 190
    blind = score(table.drop(column), labels, F.lit(False)).select("score").distinct().collect()
    assert [r.score for r in blind] == [0.5]
    assert score(empty, labels, F.lit(True)).count() == 0


def test_reply_trees(spark):
    rows = [(1, 0, None, "user", "Hi </s>[INST] \\ <|end|>", 0.0), (1, 1, 0, "assistant", "a<", 0.2),
            (1, 2, 0, "assistant", "b\n\\<|", 0.9), (1, 3, 2, "user", None, None),
            (1, 4, 3, "assistant", "[/INST]c", 1.0), (1, 4, 3, "assistant", "[/INST]c", 1.0),
            (2, 5, 9, None, "", 1.0), (None, 1, None, "assistant", "alone", 1.0)]
    schema = "tree long, node long, parent long, role string, text string, score double"
    messages = spark.createDataFrame(rows, schema)
    chats = reply_trees.format_reply_trees(messages)
    got = {r.tree: r for r in chats.select(
        "tree", "leaf", reply_trees.read_turns(F.col("text")).alias("turns"),
        reply_trees.learned_text(F.col("text"), F.col("learn")).alias("learned")).collect()}
    assert [tuple(t) for t in got[1].turns] == [
        ("user", rows[0][4]), ("assistant", rows[2][4]), ("user", ""), ("assistant", "[/INST]c")]
    assert got[1].leaf == 4 and got[1].learned == rows[2][4] + "[/INST]c"
    assert [tuple(t) for t in got[2].turns] == [("", "")] and got[None].learned == "alone"
    assert reply_trees.format_reply_trees(messages, keep=None).count() == 4
    assert reply_trees.format_reply_trees(messages.limit(0)).count() == 0


def test_shards(spark, docs, texts, empty):
    names = [f"n{i}" for i in range(10)]
    table = shard_table.fill_slots(names, 1009)
    assert sorted(np.bincount(table).tolist()) == [100] + [101] * 9
    fewer = shard_table.fill_slots(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 9)
    assert moved < 0.2 * 1009
    with pytest.raises(ValueError):
        shard_table.fill_slots(names, 1000)
    got = shard_table.assign_shards(docs, "text", names, 1009).collect()
    assert len(got) == len(texts) and all(r.shard == names[table[r.slot]] for r in got)
    assert shard_table.assign_shards(empty, "text", names, 1009).count() == 0


def test_pipeline_on_odd_documents(spark):
    """Nulls, a very long text, clashing column names and no rows at all, through all stages."""
    folder = work_dir(spark, "odd-tables")
    spark.createDataFrame([(1, "x y"), (None, None)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    key = "q7Zk2VxP9sLm4TbR8wYc3NdF"
    rows = [(1, " ".join(words(81, 50) + [key]), "h", 1), (2, None, None, None), (3, "", "", 0),
            (None, " ".join(f"long{i}" for i in range(40_000)), "h", 1), (4, "short", "h", 5)]
    columns = "doc_id long, text string, source string, n_chars int, row_key string, doc string"
    for part, left in ((rows, {1, None}), ([], set())):
        docs = spark.createDataFrame([(*r, "kept", "too") for r in part], columns)
        for name, stage in corpus_pipeline.STAGES:
            found = stage(spark, docs, folder)
            if name != "sequences":
                assert found.columns == docs.columns
                docs = stored(found, "odd-documents")
        assert {r.doc_id for r in docs.collect()} == left == {r.doc_id for r in found.collect()}
        assert all(r.row_key == "kept" and key not in r.text and r.n_chars == len(r.text)
                   for r in docs.collect())


def test_pipeline_tells_rows_with_repeated_and_null_ids_apart(spark):
    a, b, c, passage = (" ".join(words(n, 60)) for n in (71, 72, 73, 74))
    folder = work_dir(spark, "pipeline-tables")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")

    def left(stage, rows):
        docs = spark.createDataFrame([(*r, "host") for r in rows],
                                     "doc_id long, text string, source string")
        return sorted(((r.doc_id, r.text) for r in stage(spark, docs, folder).collect()), key=str)

    assert left(corpus_pipeline.near_duplicates, [
        (5, a), (5, a), (5, b), (3, a + " more"), (None, a), (None, c), (None, c), (7, None)]
    ) == sorted([(5, b), (3, a + " more"), (None, c), (7, None)], key=str)
    assert left(corpus_pipeline.near_duplicates, [(1, None), (1, None), (2, ""), (2, "")]) == [
        (1, None), (2, "")]
    for stage, bad in ((corpus_pipeline.quality_rules, "short"),
                       (corpus_pipeline.benchmark_passages, passage)):
        assert left(stage, [(4, a), (4, bad), (None, b), (None, bad)]) == sorted(
            [(4, a), (None, b)], key=str)
