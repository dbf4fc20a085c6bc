"""Removal of repeated strings against a count of all strings, on made-up texts."""

import random
from collections import Counter

import pytest

from urbanpulse.llm.repeats import remove_repeats


def expected(texts, length):
    raw = [(x or "").encode() for x in texts]
    counts = Counter(x[i:i + length] for x in raw for i in range(len(x) - length + 1))
    found = []
    for data in raw:
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if counts[data[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        edges = [i for i in range(len(data) + 1)
                 if (i > 0 and gone[i - 1]) != (i < len(data) and gone[i])]
        found.append((len(data), sum(gone), list(zip(edges[::2], edges[1::2])),
                      bytes(x for x, y in zip(data, gone) if not y)))
    return found


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)

    def prose(count):
        return " ".join(rng.choice(["één", "zwei", "three", "\0", "日本", "x", "lorem", "ipsum"])
                        + str(rng.randrange(50)) for _ in range(count))

    base, passage = prose(120), prose(16)
    near = [base[:i] + "#" + base[i + 1:] for i in range(0, len(base), 37)]
    shared = [prose(rng.randrange(20)) + passage + prose(rng.randrange(20)) for _ in range(60)]
    return [None, "", "x" * 1500, "ab" * 400, "short", base, base, passage, passage * 3, *near, *shared,
            prose(300), *shared[:3]]


@pytest.mark.parametrize("length, limit", [(60, 50_000), (60, 10), (100, 25)])
def test_repeats(spark, texts, length, limit):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, row string, gram int")
    got = remove_repeats(docs.repartition(4), length=length, limit=limit).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, [tuple(x) for x in r.spans], bytes(r.kept))
            for r in got] == expected(texts, length)


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(map(str, range(200)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text + "."), (2, text[300:])],
                                 "doc_id long, text string")
    got = remove_repeats(docs).collect()
    assert sorted((r.n_bytes, r.n_removed) for r in got) == [
        (len(text) - 300, len(text) - 300 if len(text) > 700 else 0), (len(text), len(text)),
        (len(text), len(text)), (len(text) + 1, len(text))]
    assert remove_repeats(docs.limit(0)).count() == 0
