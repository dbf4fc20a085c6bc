"""Removal of long repeated byte strings by induced suffix sorting.

Two equal strings of ``length`` bytes hold the same short gram with the smallest hash, their anchor,
at the same place. So strings are compared only with those around equal anchors, and it is enough
to sort the suffixes there:

1. Spark sorts the suffixes that begin at anchors, on disk where memory is short.
2. The order of the suffixes that begin one byte earlier follows from it: by that byte, then by the
   order so far. Their common prefixes follow too, one byte longer than the shortest one between
   two neighbours. This is repeated back to the first string around the anchor.
3. At each step neighbours with ``length`` common bytes are repeats.

Most anchors need no sorting: where all text around an anchor occurs twice, all of it is repeated,
and where the anchor occurs once, none is. Anchors around which more texts differ than a task may
sort are resolved by counting hashes of each string instead, with the same result.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.llm.storage import stored
from urbanpulse.llm.words import mixed, text_slices

LENGTH = 400
GRAM = 32
#: Texts around one anchor that one task sorts at once; about 800 bytes each.
SORTED_TEXTS = 20_000
#: Bytes of text that are hashed at once; each needs about a hundred bytes of memory.
SLICE_BYTES = 1 << 19
PIECES_AT_ONCE = 4096

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = pow(int(_BASE), -1, 1 << 64)
#: An anchor at byte ``at`` of a text, the first and last string that it stands for, and hashes of
#: the gram and of all text of those strings. Texts are told apart by two hashes.
_ANCHORS = "row long, row2 int, at long, first long, last long, gram long, around long"
_PIECES = "row long, row2 int, first long, at int, gram long, many boolean, piece binary"
_SPANS = "row long, row2 int, start long, end long"


def anchors(data: np.ndarray, bounds: np.ndarray, length: int = LENGTH,
            gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """(text, at, first, last, gram hash, hash of the text around) of every anchor.

    Positions are those in ``data``; ``gram`` is a multiple of eight.
    """
    size = len(data) - length + 1
    if size < 1:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = mixed(np.ndarray(len(data), "<u8", padded, strides=(1,)) ^ _BASE)
    grams = words[:len(data) - gram + 1].copy()
    for step in range(8, gram, 8):
        grams *= _BASE
        grams += words[step:step + len(grams)]
    grams = mixed(grams)
    # The smallest hash of each string, the first of equal ones.
    window = length - gram + 1
    blocks = -(-len(grams) // window)
    ranked = np.full(blocks * window, np.iinfo(np.uint64).max)
    ranked[:len(grams)] = grams >> np.uint64(32) << np.uint64(32) | np.arange(
        len(grams), dtype=np.uint64)
    ranked = ranked.reshape(blocks, window)
    before = np.minimum.accumulate(ranked, axis=1).ravel()
    after = np.minimum.accumulate(ranked[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(after[:size], before[window - 1:window - 1 + size])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # Only strings within one text count.
    text = np.searchsorted(bounds, np.arange(size), "right") - 1
    inside = np.flatnonzero(np.arange(size) + length <= bounds[text + 1])
    new = np.ones(len(inside), bool)
    new[1:] = (at[inside[1:]] != at[inside[:-1]]) | (text[inside[1:]] != text[inside[:-1]])
    starts = np.flatnonzero(new)
    first, last = inside[starts], inside[np.append(starts[1:], len(inside))[:len(starts)] - 1]
    at = at[first]
    powers = np.cumprod(np.full(len(data), _BASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])
    around = (sums[last + length - 7] - sums[first]) * _powers_of(_INVERSE, first)
    around = mixed(around + mixed((last - first).astype(np.uint64) << np.uint64(32)
                                  | (at - first).astype(np.uint64)))
    return text[first], at, first, last, grams[at], around


def _powers_of(base: int, exponents: np.ndarray) -> np.ndarray:
    """``base ** exponent`` modulo 2 ** 64, by squaring."""
    found = np.ones(len(exponents), np.uint64)
    left = exponents.copy()
    while left.any():
        found[(left & 1) == 1] *= np.uint64(base)
        left >>= 1
        base = base * base % (1 << 64)
    return found


def _find_anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in _ANCHORS.split(", ")]
    for batch in batches:
        for row, data, bounds in text_slices(batch.column(2), SLICE_BYTES):
            text, at, first, last, gram, around = anchors(data, bounds, length)
            begin = bounds[text]
            yield pa.RecordBatch.from_arrays([
                *(batch.column(i).slice(row, len(bounds) - 1).take(pa.array(text)) for i in (0, 1)),
                *(pa.array(x - begin) for x in (at, first, last)),
                *(pa.array(x.view(np.int64)) for x in (gram, around))], names=names)


def _cut_pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text of all strings around each anchor that is asked for."""
    kinds = {"row": pa.int64(), "row2": pa.int32(), "first": pa.int64(), "at": pa.int32(),
             "gram": pa.int64(), "many": pa.bool_(), "piece": pa.binary()}
    cut: list[tuple] = []

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(
            zip(*rows), kinds.values())], names=list(kinds))

    for batch in batches:
        for i in range(batch.num_rows):
            row, row2, text, wanted = (column[i].as_py() for column in batch.columns)
            data = text.encode()
            for x in wanted:
                first = x["first"]
                cut.append((row, row2, first, x["at"] - first, x["gram"], x["many"],
                            data[first:x["last"] + length]))
                if len(cut) == PIECES_AT_ONCE:
                    yield batch_of(cut)
                    cut = []
    if cut:
        yield batch_of(cut)


def _least_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest of ``values[first:last + 1]`` for each range; no range is empty."""
    level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
    found = np.empty(len(first), values.dtype)
    for step in range(int(level.max(initial=-1)) + 1):
        at = np.flatnonzero(level == step)
        found[at] = np.minimum(values[first[at]], values[last[at] - (1 << step) + 1])
        values = np.minimum(values[:-(1 << step)], values[1 << step:])
    return found


def induced_repeats(groups: np.ndarray, pieces: list[bytes], at: np.ndarray,
                    length: int) -> np.ndarray:
    """Marks, per piece and number of bytes before its anchor, the strings of ``length`` bytes that
    another piece of its group holds just as far before its anchor.

    Pieces come in the order of their group, then of their text from the anchor (``at``) on. They
    are UTF-8, so adding one to each byte leaves 0 for where a piece has ended.
    """
    count, reach = len(pieces), int(at.max()) + 1

    def padded(parts: Iterator[bytes], width: int) -> np.ndarray:
        whole = np.frombuffer(b"".join(x.ljust(width, b"\xff") for x in parts), np.uint8)
        return (whole + np.uint8(1)).reshape(count, width)

    right = padded((x[a:a + length] for x, a in zip(pieces, at)), length)
    left = padded((x[:a][::-1] for x, a in zip(pieces, at)), reach)
    differ = right[1:] != right[:-1]
    common = np.zeros(count + 1, np.int32)  # with the piece before, in the present order
    common[1:-1] = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
    common[1:-1][groups[1:] != groups[:-1]] = 0
    sizes = np.array([len(x) for x in pieces]) - at  # bytes from the anchor on
    found, order = np.zeros((count, reach), bool), np.arange(count)
    for before in range(reach):
        if before:
            byte = left[order, before - 1]
            place = np.flatnonzero(byte)
            place = place[np.argsort(byte[place], kind="stable")]
            same = np.flatnonzero(byte[place[1:]] == byte[place[:-1]])
            longer = np.zeros(len(place) + 1, np.int32)
            longer[same + 1] = 1 + _least_between(common, place[same] + 1, place[same + 1])
            common, order = longer, order[place]
        again = (common[:-1] >= length) | (common[1:] >= length)
        found[order[again], before] = before + sizes[order[again]] >= length
    return found


def _sorted_repeats(batches: Iterator[pa.RecordBatch], length: int,
                    limit: int) -> Iterator[pa.RecordBatch]:
    """Repeats among the pieces of a task, some whole groups at a time."""
    held: list[pa.RecordBatch] = []

    def resolved(rows: pa.Table) -> pa.RecordBatch:
        at = rows["at"].to_numpy()
        found = induced_repeats(rows["gram"].to_numpy(), rows["piece"].to_pylist(), at, length)
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        piece, nearest = np.nonzero(edge == 1)
        farthest = np.nonzero(edge == -1)[1] - 1
        anchor = rows["first"].to_numpy()[piece] + at[piece]
        return pa.RecordBatch.from_arrays([
            *(rows[x].combine_chunks().take(pa.array(piece)) for x in ("row", "row2")),
            pa.array(anchor - farthest), pa.array(anchor - nearest + length)],
            names=[x.split()[0] for x in _SPANS.split(", ")])

    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) > limit:
            rows = pa.Table.from_batches(held)
            grams = rows["gram"].to_numpy()
            cut = int(np.searchsorted(grams, grams[-1]))  # the last group may go on
            if cut:
                yield resolved(rows.slice(0, cut))
                held = rows.slice(cut).to_batches()
    if sum(x.num_rows for x in held):
        yield resolved(pa.Table.from_batches(held))


def _string_hashes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            first, piece = batch.column("first")[i].as_py(), batch.column("piece")[i].as_py()
            count = len(piece) - length + 1
            yield pa.RecordBatch.from_arrays([
                *(batch.column(x).take(pa.array(np.full(count, i))) for x in ("row", "row2")),
                pa.array(np.arange(first, first + count)),
                pa.array([hashlib.blake2b(piece[j:j + length], digest_size=16).digest()
                          for j in range(count)], pa.binary())],
                names=["row", "row2", "start", "string"])


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_bytes", "n_removed", "spans", "kept"]
    for batch in batches:
        found = []
        for doc_id, text, spans in zip(*(x.to_pylist() for x in batch.columns)):
            data, runs = text.encode(), []
            for span in sorted((x["start"], x["end"]) for x in spans or ()):
                if runs and span[0] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], span[1])
                else:
                    runs.append([*span])
            ends = [0, *(x for run in runs for x in run), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2]))
            found.append((doc_id, len(data), len(data) - len(kept),
                          [{"start": a, "end": b} for a, b in runs], kept))
        kinds = [pa.int64(), pa.int64(), pa.int64(),
                 pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[i] for x in found], kind) for i, kind in enumerate(kinds)], names=names)


def repeated_spans(rows: DataFrame, length: int = LENGTH,
                   limit: int = SORTED_TEXTS) -> DataFrame:
    """(row, row2, start, end) of strings that occur more than once in the texts of ``rows`` (row,
    row2, text); spans may overlap."""
    found = stored(rows.mapInArrow(functools.partial(_find_anchors, length=length), _ANCHORS),
                   "anchors")
    texts = stored(found.groupBy("gram", "around").agg(
        F.count("*").alias("times"), F.min(F.struct("row", "row2", "at", "first", "last"))
        .alias("one")), "anchor-texts")
    whole = found.join(texts.filter("times > 1").select("gram", "around"), ["gram", "around"]
                       ).select("row", "row2", F.col("first").alias("start"),
                                (F.col("last") + length).alias("end"))
    differing = texts.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1")
    wanted = (texts.join(differing, "gram").select("one.*", "gram", (F.col("n") > limit).alias("many"))
              .groupBy("row", "row2").agg(F.collect_list(F.struct("at", "first", "last", "gram",
                                                                 "many")).alias("wanted")))
    pieces = stored(rows.dropDuplicates(["row", "row2"]).join(wanted, ["row", "row2"])
                    .select("row", "row2", "text", "wanted")
                    .mapInArrow(functools.partial(_cut_pieces, length=length), _PIECES),
                    "anchor-pieces")
    induced = (pieces.filter("not many").repartition("gram")
               .sortWithinPartitions("gram", F.expr("substring(piece, at + 1)"))
               .mapInArrow(functools.partial(_sorted_repeats, length=length, limit=limit), _SPANS))
    strings = pieces.filter("many").mapInArrow(functools.partial(_string_hashes, length=length),
                                               "row long, row2 int, start long, string binary")
    again = strings.groupBy("string").count().filter("count > 1").select("string")
    counted = strings.join(again, "string").select("row", "row2", "start",
                                                   (F.col("start") + length).alias("end"))
    return whole.union(induced).union(counted)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   length: int = LENGTH, limit: int = SORTED_TEXTS) -> DataFrame:
    """Removes every byte that a string of ``length`` bytes covers which also begins anywhere else
    in the texts, in the same one or another.

    Returns per document: doc_id, n_bytes (of the whole text in UTF-8), n_removed, spans (the
    removed runs as byte offsets, start and end) and kept (the bytes left, which may begin or end
    within a character). Strings never reach across texts. ``limit`` is the number of differing
    texts around one anchor that one task sorts.

    A null text counts as empty; texts shorter than ``length`` stay whole. Repeated rows, also those
    with a null id, are copies of each other. An empty table gives no rows. Other columns are
    ignored.
    """
    text = F.coalesce(text_column, F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"))
    rows = rows.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"),
                       F.hash("text", "doc_id").alias("row2"))
    spans = stored(repeated_spans(rows.select("row", "row2", "text"), length, limit), "repeats")
    listed = spans.groupBy("row", "row2").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return (rows.join(listed, ["row", "row2"], "left").select("doc_id", "text", "spans")
            .mapInArrow(_removed, "doc_id long, n_bytes long, n_removed long, "
                                  "spans array<struct<start:long,end:long>>, kept binary"))
