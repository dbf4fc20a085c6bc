"""Alignment of two tokenizers: which tokens of one overlap which of the other, and how often.

Both tokenizers cut a text into tokens that end at known bytes. The two ascending lists of ends are
merged in pieces of equal work: a binary search along each diagonal of the merge finds where a
piece begins in either list, so a piece needs no other piece. Every end closes one overlap of two
tokens; ends that both lists share close a group, and a group that began in an earlier piece is
joined there.

How often two tokens are linked over the whole corpus is counted in chunks. A chunk of documents
lists each of its id pairs once, so what is shuffled are the distinct pairs of chunks, not links.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from urbanpulse.llm.encoding import PieceEncoder, kept_model
from urbanpulse.llm.storage import stored
from urbanpulse.llm.words import text_slices

PIECE_ENDS = 1 << 15
#: Pairs of documents and linked ids after which a chunk ends; bounds the memory of a task.
CHUNK_PAIRS = 2_000_000

#: A document with its links, or (with keys) the id pairs of a chunk and how many documents of the
#: chunk hold each. ``places`` are positions in the chunk's keys, each linked ``times`` times.
_ROWS = pa.schema({
    "chunk": pa.int64(), "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(),
    "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string(),
    "places": pa.list_(pa.int32()), "times": pa.list_(pa.int32()),
    "keys": pa.list_(pa.int64()), "docs": pa.list_(pa.int32())})


def merge_pieces(a: np.ndarray, b: np.ndarray, size: int = PIECE_ENDS) -> np.ndarray:
    """Rows (i, j): the first ``k * size`` ends of the merge of ``a`` and ``b`` are ``i`` of ``a``
    and ``j`` of ``b``. Of equal ends that of ``a`` comes first."""
    diagonals = np.append(np.arange(0, len(a) + len(b), size), len(a) + len(b))
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (low < high).any():
        open_, middle = low < high, (low + high) // 2
        after = np.zeros(len(low), bool)  # whether more of ``a`` belongs before the diagonal
        after[open_] = a[middle[open_]] <= b[(diagonals - middle)[open_] - 1]
        low, high = np.where(after, middle + 1, low), np.where(open_ & ~after, middle, high)
    return np.stack([low, diagonals - low], axis=1)


def merge_piece(a: np.ndarray, b: np.ndarray, begin: np.ndarray,
                end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(links, closed) of one piece: pairs (i, j) of overlapping tokens, and (i, j) after each
    shared end, which are the tokens before it."""
    own_a, own_b = np.arange(begin[0], end[0]), np.arange(begin[1], end[1])
    in_b = begin[1] + np.searchsorted(b[begin[1]:end[1]], a[begin[0]:end[0]])
    in_a = begin[0] + np.searchsorted(a[begin[0]:end[0]], b[begin[1]:end[1]], "right")
    # The end just before may be the last one of the piece before.
    shared = (in_a > 0) & (a[in_a - 1] == b[begin[1]:end[1]])
    links = np.concatenate([np.stack([own_a, in_b], axis=1),
                            np.stack([in_a, own_b], axis=1)[~shared]])
    return links, np.stack([in_a, own_b + 1], axis=1)[shared]


def align(a: np.ndarray, b: np.ndarray, size: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """Links and group ends of two token lists that cover the same bytes, given their ends."""
    cuts = merge_pieces(a, b, size)
    pieces = [merge_piece(a, b, begin, end) for begin, end in zip(cuts, cuts[1:])]
    if not pieces:
        return np.zeros((0, 2), np.int64), np.zeros((0, 2), np.int64)
    links, closed = zip(*pieces)
    return np.concatenate(links), np.concatenate(closed)


def _byte_level_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """Bytes by id. Printable Latin-1 characters stand for their own bytes, the characters from
    U+0100 on for the other bytes in order."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [x for x in range(256) if x not in own]
    table = {x: x for x in own} | {256 + i: x for i, x in enumerate(others)}
    found = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        found[number] = bytes(table[ord(x)] for x in token)
    return found


class TokenPair:
    """The two tokenizers, the bytes of their tokens, and how tokens are written in groups."""

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor

        self.encoder = PieceEncoder(byte_path, plain_control=True)
        self.a = _byte_level_tokens(self.encoder.tokenizer.get_vocab(with_added_tokens=False))
        self.pieces = SentencePieceProcessor(model_file=piece_path)
        size = self.pieces.get_piece_size()
        self.b = [bytes([int(x[1:-1], 16)]) if self.pieces.is_byte(i)
                  else x.replace("▁", " ").encode()
                  for i, x in enumerate(map(self.pieces.id_to_piece, range(size)))]
        self.sizes = [np.array([len(x) for x in table], np.int64) for table in (self.a, self.b)]
        # Twice per id: as any token of its list, and as the last one of a group's.
        self.written = np.array([f"{i}{mark}".encode() for count, last in (
            (len(self.a), "|"), (size, ";")) for i in range(count) for mark in (",", last)])

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple:
        """(ids of A, their first per text, ids of B, their first) of texts that begin with a
        blank. A text that is only that, or whose tokens do not give its own bytes, has none."""
        ids_a, first_a = self.encoder.encode(data, bounds)
        raw = data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
        # The model puts a blank before each text by itself.
        lists = self.pieces.encode([x[1:] for x in texts], num_threads=1)
        first_b = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)])
        ids_b = np.fromiter(itertools.chain.from_iterable(lists), np.int32, first_b[-1])
        good = np.diff(bounds) > 1
        for ids, first, table in ((ids_a, first_a, self.a), (ids_b, first_b, self.b)):
            spelled = [table[i] for i in ids.tolist()]
            if b"".join(spelled) != raw:
                good &= [b"".join(spelled[a:b]) == raw[c:d] for a, b, c, d in zip(
                    first[:-1], first[1:], bounds[:-1], bounds[1:])]
        return (*_only(ids_a, first_a, good), *_only(ids_b, first_b, good))


def _only(ids: np.ndarray, first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if rows.all():
        return ids, first
    sizes = np.diff(first)
    return ids[np.repeat(rows, sizes)], np.concatenate([[0], np.cumsum(sizes * rows)])


def _digests(pair: TokenPair, ids_a: np.ndarray, ids_b: np.ndarray, groups: np.ndarray,
             first: np.ndarray) -> list[str]:
    """Per text the hash of its groups, written as the ids of A and B in each."""
    sizes = np.diff(groups, axis=0, prepend=np.zeros((1, 2), np.int64))
    place_a = np.arange(len(ids_a)) + np.repeat(groups[:, 1] - sizes[:, 1], sizes[:, 0])
    place_b = np.arange(len(ids_b)) + np.repeat(groups[:, 0], sizes[:, 1])
    codes_a, codes_b = 2 * ids_a.astype(np.int64), 2 * (ids_b.astype(np.int64) + len(pair.a))
    codes_a[groups[:, 0] - 1] += 1
    codes_b[groups[:, 1] - 1] += 1
    codes = np.empty(len(ids_a) + len(ids_b), np.int64)
    codes[place_a], codes[place_b] = codes_a, codes_b
    width = pair.written.itemsize
    raw = pair.written[codes].tobytes()
    return [hashlib.sha256(raw[width * a:width * b].replace(b"\0", b"")[:-1]).hexdigest()
            if a < b else "" for a, b in zip(first.tolist(), first[1:].tolist())]


def _aligned(batches: Iterator[pa.RecordBatch], byte_path: str,
             piece_path: str) -> Iterator[pa.RecordBatch]:
    pair = kept_model(TokenPair, byte_path, piece_path)
    chunk, held = TaskContext.get().partitionId() << 32, 0
    rows: list[pa.RecordBatch] = []
    keys: list[np.ndarray] = []
    times: list[np.ndarray] = []

    def finished() -> Iterator[pa.RecordBatch]:
        """The documents of the chunk, then its id pairs."""
        distinct, places, docs = np.unique(np.concatenate(keys), return_inverse=True,
                                           return_counts=True)
        at = 0
        for batch, count in zip(rows, times):
            part = places[at:at + len(count)].astype(np.int32)
            at += len(count)
            bounds = batch.column("bounds")
            first = pa.concat_arrays([pa.array([0], pa.int32()), bounds])
            columns = {x: batch.column(x) for x in batch.schema.names if x != "bounds"}
            yield _batch(columns | {
                "chunk": pa.array(np.full(len(bounds), chunk)),
                "places": pa.ListArray.from_arrays(first, pa.array(part)),
                "times": pa.ListArray.from_arrays(first, pa.array(count))}, len(bounds))
        yield _batch({"chunk": pa.array([chunk]), "keys": pa.array([distinct]),
                      "docs": pa.array([docs.astype(np.int32)])}, 1)

    for batch in batches:
        for row, data, bounds in text_slices(batch.column(1)):
            ids_a, first_a, ids_b, first_b = pair.encode(data, bounds)
            links, groups = align(np.cumsum(pair.sizes[0][ids_a]), np.cumsum(pair.sizes[1][ids_b]))
            text = np.searchsorted(first_a, links[:, 0], "right") - 1
            key = ids_a[links[:, 0]].astype(np.int64) * len(pair.b) + ids_b[links[:, 1]]
            # Texts of a slice and id pairs fit in 64 bits together.
            both, count = np.unique(text << 40 | key, return_counts=True)
            n_texts = len(bounds) - 1
            rows.append(pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).slice(row, n_texts),
                "n_a": np.diff(first_a), "n_b": np.diff(first_b),
                "n_groups": np.diff(np.searchsorted(groups[:, 0], first_a, "right")),
                "n_links": np.bincount(text, minlength=n_texts),
                "groups_sha256": _digests(pair, ids_a, ids_b, groups, first_a + first_b),
                "bounds": np.searchsorted(both, np.arange(1, n_texts + 1) << 40).astype(np.int32)}))
            keys.append(both & (1 << 40) - 1)
            times.append(count.astype(np.int32))
            held += len(both)
            if held > CHUNK_PAIRS:
                yield from finished()
                chunk, held, rows, keys, times = chunk + 1, 0, [], [], []
    if rows:
        yield from finished()


def _batch(columns: dict[str, pa.Array], size: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [columns[x.name].cast(x.type) if x.name in columns else pa.nulls(size, x.type)
         for x in _ROWS], schema=_ROWS)


_RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
           "count_sum long, groups_sha256 string")


def _summed(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Adds, per document of one chunk, its links to an A id's best partner and all counts."""
    known = np.zeros((2, counts.num_rows), np.int64)
    known[:, counts["place"].to_numpy()] = counts["best"].to_numpy(), counts["count"].to_numpy()
    places, times = (docs[x].combine_chunks() for x in ("places", "times"))
    first = np.concatenate([[0], np.cumsum(pc.list_value_length(places).to_numpy())])
    each = known[:, places.flatten().to_numpy()] * times.flatten().to_numpy()
    total = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(each, axis=1)], axis=1)[:, first]
    found = {"n_best": pa.array(np.diff(total[0])), "count_sum": pa.array(np.diff(total[1]))}
    names = [x.split()[0] for x in _RESULT.split(", ")]
    return pa.table([found[x] if x in found else docs[x] for x in names], names=names)


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Aligns a byte-level tokenizer (A) with a sentencepiece model (B) on a blank and each text.

    Returns per document: doc_id, n_a and n_b (tokens), n_groups (runs of tokens between ends that
    both share), n_links (overlapping pairs of tokens), n_best (links of an A id to a B id with
    which it is linked in most documents), count_sum (documents that hold a link's id pair, added
    up over the links) and groups_sha256, the hash of the ids as ``a1,a2|b1;a3|b2,b3``.

    Control strings in texts are plain text. A text that is null or empty, or that a tokenizer
    changes, has no tokens: zeros and an empty hash. Repeated rows and null ids count like any
    others; an empty table gives no rows. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.concat(F.lit(" "), F.coalesce(text_column, F.lit(""))).alias("text"))
    size_b = F.lit(_piece_count(piece_path))
    found = stored(rows.mapInArrow(functools.partial(
        _aligned, byte_path=byte_path, piece_path=piece_path), from_arrow_schema(_ROWS)), "aligned-tokens")
    chunks = found.filter("keys is not null")
    counts = stored(chunks.select(F.inline(F.arrays_zip("keys", "docs"))).groupBy("keys").agg(
        F.sum("docs").alias("count")).withColumn("a", F.floor(F.col("keys") / size_b)),
        "pair-counts")
    # One row per id of A, so never more than its vocabulary has.
    most = F.broadcast(counts.groupBy("a").agg(F.max("count").alias("most")))
    judged = counts.join(most, "a").select("keys", "count", (F.col("count") == F.col("most"))
                                           .cast("int").alias("best"))
    known = (chunks.select(F.col("chunk").alias("of_chunk"), F.posexplode("keys").alias("place", "keys"))
             .join(judged, "keys").select("of_chunk", "place", "count", "best"))
    texts = found.filter("keys is null").drop("keys", "docs")
    return texts.groupBy("chunk").cogroup(known.groupBy("of_chunk")).applyInArrow(_summed, _RESULT)


def _piece_count(path: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path).get_piece_size()
