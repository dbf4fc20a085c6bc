"""Alignment of two tokenizers against a plain walk over all pairs of tokens, on made-up texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from urbanpulse.llm.alignment import align, align_tokenizers

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTES, PIECES = (os.path.join(FOLDER, x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@pytest.mark.parametrize("size", [1, 2, 3, 7, 1000])
def test_pieces_of_any_size_give_the_same_links(size):
    rng = np.random.default_rng(size)
    for _ in range(30):
        a, b = (np.append(np.flatnonzero(rng.random(60) < share) + 1, 61) for share in (0.4, 0.3))
        links, groups = align(a, b, size)
        starts_a, starts_b = np.append(0, a[:-1]), np.append(0, b[:-1])
        assert sorted(map(tuple, links)) == [
            (i, j) for i in range(len(a)) for j in range(len(b))
            if max(starts_a[i], starts_b[j]) < min(a[i], b[j])]
        assert [a[i - 1] for i, _ in groups] == [b[j - 1] for _, j in groups] == sorted({*a} & {*b})


def expected(texts):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of each text."""
    tokenizer, model = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    tokenizer.encode_special_tokens = True
    decoder, linked, found = decoders.ByteLevel(), [], []
    for text in texts:
        a = tokenizer.encode(" " + (text or ""), add_special_tokens=False)
        ids_a, whole = a.ids, " " + (text or "")
        sizes_a = [len(t) for t in a.tokens]  # a token has one character per byte
        ids_b = model.encode(text or "")
        bytes_b = [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(ids_b, map(model.id_to_piece, ids_b))]
        if not text or b"".join(bytes_b) != whole.encode():
            linked.append([]), found.append((0, 0, 0, ""))
            continue
        ends_a, ends_b = np.cumsum(sizes_a).tolist(), np.cumsum([len(x) for x in bytes_b]).tolist()
        assert ends_a[-1] == ends_b[-1] and decoder.decode(a.tokens) == whole
        linked.append([(ids_a[i], ids_b[j]) for i in range(len(ids_a)) for j in range(len(ids_b))
                       if max(ends_a[i] - sizes_a[i], ends_b[j] - len(bytes_b[j]))
                       < min(ends_a[i], ends_b[j])])
        shared, groups = sorted({*ends_a} & {*ends_b}), []
        for start, end in zip([0, *shared], shared):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if start < e <= end)
                                   for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))))
        found.append((len(ids_a), len(ids_b), len(groups),
                      hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(pair for links in linked for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    return [(*x[:3], len(links), sum(counts[p] == most[p[0]] for p in links),
             sum(counts[p] for p in links), x[3]) for x, links in zip(found, linked)]


def test_alignment(spark):
    rng = random.Random(2)
    bits = ["the", " tokenizer", " alignments", "Überraschung", " naïve", "日本語", "\n", "  ", "</s>",
            "<|endoftext|>", "don't", " 12345", "🙂", "\t", "<0x41>", "."]
    texts = [None, "", " ", "a▁b", "a", *("".join(rng.choices(bits, k=rng.randrange(1, 40)))
                                              for _ in range(60))]
    texts += texts[-3:]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, chunk string, keys int")
    got = align_tokenizers(docs.repartition(5), BYTES, PIECES).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == expected(texts)
    assert align_tokenizers(docs.limit(0), BYTES, PIECES).count() == 0
