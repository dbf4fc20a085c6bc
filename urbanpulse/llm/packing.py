"""Packing of tokenized documents into as few fixed-size sequences as possible.

Bin packing needs the lengths alone, and there are at most as many lengths as tokens in a
sequence. So the plan is made from counts by length and stays small for any corpus: large
lengths are cut into groups of equal cardinality and rounded up to the largest of their group;
for these few sizes the fullest combinations are chosen, each used as often as it can; the real
pieces take the places of the rounded ones; small pieces then go where they fit best.
Finer groups waste less by rounding, coarser ones fill sequences more evenly; the shortest of some
such plans is used.
Each piece finds its place by its length and its number among the pieces of that length.
"""

from __future__ import annotations

import functools
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.llm.encoding import piece_encoder
from urbanpulse.llm.storage import stored
from urbanpulse.llm.words import text_slices

_PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
           "file int, place long")


def _fullest(sizes: list[int], counts: list[int], room: int) -> dict[int, int]:
    """How many of each size (by its position) fill ``room`` best, within their counts."""
    reached = np.zeros(room + 1, bool)
    reached[0] = True
    steps = []
    for i, (size, count) in enumerate(zip(sizes, counts)):
        for _ in range(min(count, room // size)):
            more = reached.copy()
            more[size:] |= reached[:-size]
            if (more == reached).all():
                break
            steps.append((i, size, reached))
            reached = more
    at, chosen = int(np.flatnonzero(reached)[-1]), {}
    for i, size, before in reversed(steps):
        if not before[at]:
            at -= size
            chosen[i] = chosen.get(i, 0) + 1
    return chosen


def best_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """The shortest of some plans with coarse to fine groups."""
    plans = [packing_plan(counts, capacity, groups, small)
             for groups, small in ((384, 1 / 8), (768, 1 / 4), (1024, 1 / 3))]
    return min(plans, key=lambda x: x[1])[0]


def packing_plan(counts: dict[int, int], capacity: int, groups: int = 96,
                 small: float = 1 / 8) -> tuple[np.ndarray, int]:
    """Places for ``counts[length]`` pieces of each length.

    Returns the number of sequences, after rows (length, first, stack, sequence, offset): the pieces
    of ``length`` numbered from ``first`` on (up to the next row's) fill consecutive sequences,
    ``stack`` in each, from ``offset`` on. ``groups`` is the number of rounded sizes, ``small`` the share of a sequence up
    to which pieces are not rounded.
    """
    used = dict.fromkeys(counts, 0)
    plan: list[tuple[int, int, int, int, int]] = []
    gaps: list[deque] = [deque() for _ in range(capacity + 1)]  # by room: (sequence, how many)
    sequences = 0

    def place(length: int, number: int, stack: int, sequence: int, offset: int) -> None:
        plan.append((length, used[length], stack, sequence, offset))
        used[length] += number

    large = sorted((x for x in counts if x > capacity * small), reverse=True)
    each = -(-sum(counts[x] for x in large) // groups)
    members: list[deque] = []  # by group: [length, how many], longest first
    filled = each
    for length in large:
        left = counts[length]
        while left:
            if filled == each:
                members.append(deque())
                filled = 0
            part = min(left, each - filled)
            members[-1].append([length, part])
            left, filled = left - part, filled + part
    sizes = [group[0][0] for group in members]
    open_counts = [sum(n for _, n in group) for group in members]

    for i, size in enumerate(sizes):
        while open_counts[i]:
            open_counts[i] -= 1
            chosen = _fullest(sizes, open_counts, capacity - size)
            open_counts[i] += 1
            chosen[i] = chosen.get(i, 0) + 1
            times = min(open_counts[g] // n for g, n in chosen.items())
            for g, n in chosen.items():
                open_counts[g] -= n * times
            slots = []
            for g, n in chosen.items():
                for _ in range(n):
                    slots.append(_take(members[g], times))
            while times:  # stretches in which every slot holds one real length
                run = min(slot[0][1] for slot in slots)
                offset = 0
                for slot in slots:
                    place(slot[0][0], run, 1, sequences, offset)
                    offset += slot[0][0]
                    slot[0][1] -= run
                    if not slot[0][1]:
                        slot.popleft()
                gaps[capacity - offset].append((sequences, run))
                sequences, times = sequences + run, times - run

    for length in sorted((x for x in counts if x <= capacity * small), reverse=True):
        left = counts[length]
        while left:
            room = next((g for g in range(length, capacity + 1) if gaps[g]), None)
            if room is None:
                room = capacity
                gaps[room].append((sequences, -(-left // (capacity // length))))
                sequences += gaps[room][0][1]
            first, number = gaps[room].popleft()
            stack = min(room // length, left)
            full = min(number, left // stack)
            place(length, full * stack, stack, first, capacity - room)
            gaps[room - stack * length].append((first, full))
            left -= full * stack
            if full < number:
                gaps[room].appendleft((first + full, number - full))
    return np.array(plan, np.int64).reshape(-1, 5), sequences


def _take(group: deque, number: int) -> deque:
    """The first ``number`` pieces of a group, as [length, how many]."""
    taken = deque()
    while number:
        part = min(number, group[0][1])
        taken.append([group[0][0], part])
        group[0][1] -= part
        if not group[0][1]:
            group.popleft()
        number -= part
    return taken


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int,
            capacity: int) -> Iterator[pa.RecordBatch]:
    encoder, file = piece_encoder(tokenizer), TaskContext.get().partitionId()
    seen = np.zeros(capacity + 1, np.int64)
    for batch in batches:
        for row, data, bounds in text_slices(batch.column(1)):
            ids, first = encoder.encode(data, bounds)
            raw = np.insert(ids, first[1:], end_id).astype("<u4").tobytes()
            first = first + np.arange(len(first))
            parts = -(-np.diff(first) // capacity)
            doc = np.repeat(np.arange(len(parts)), parts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
            begin = first[doc] + piece * capacity
            length = np.minimum(first[doc + 1] - begin, capacity)
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            place = np.empty(len(doc), np.int64)
            place[order] = (seen[ranked] + np.arange(len(doc))
                            - np.searchsorted(ranked, ranked))
            seen += np.bincount(length, minlength=capacity + 1)
            crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(begin, begin + length)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(row, len(parts)).take(pa.array(doc)),
                pa.array(piece, pa.int32()), pa.array(piece * capacity), pa.array(length),
                pa.array(crc, pa.int64()), pa.array(np.full(len(doc), file), pa.int32()),
                pa.array(place)], names=[x.split()[0] for x in _PIECES.split(", ")])


def _assign(batches: Iterator[pa.RecordBatch], plan: np.ndarray) -> Iterator[pa.RecordBatch]:
    keys = plan[:, 0] << 48 | plan[:, 1]
    for batch in batches:
        length, number = (batch.column(name).to_numpy() for name in ("length", "number"))
        row = plan[np.searchsorted(keys, length << 48 | number, "right") - 1]
        steps, slot = np.divmod(number - row[:, 1], row[:, 2])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:5], pa.array(row[:, 3] + steps), pa.array(row[:, 4] + slot * length)],
            names=[*batch.schema.names[:5], "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cuts each document's ids, with ``end_id`` after them, into pieces of at most ``capacity``
    and packs all pieces into sequences.

    Returns one row per piece: doc_id, piece (from 0), start (ids of its document before it),
    length, ids_crc32 (of its ids as little-endian unsigned 32-bit integers), sequence_id and
    offset (its place in the sequence; pieces leave no gaps). A null or empty text gives one
    piece, its end id. Repeated rows and null ids are packed like any others; an empty table
    gives no rows. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text"))
    pieces = stored(rows.mapInArrow(functools.partial(
        _pieces, tokenizer=tokenizer, end_id=end_id, capacity=capacity), _PIECES), "pieces")
    by_file = pieces.groupBy("length", "file").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in by_file.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = best_plan(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    earlier = Window.partitionBy("length").orderBy("file").rowsBetween(
        Window.unboundedPreceding, -1)
    before = by_file.select("length", "file", F.coalesce(F.sum("n").over(earlier), F.lit(0))
                            .alias("before"))
    columns = [x.split()[0] for x in _PIECES.split(", ")[:5]]
    return (pieces.join(before, ["length", "file"])
            .select(*columns, (F.col("before") + F.col("place")).alias("number"))
            .mapInArrow(functools.partial(_assign, plan=plan),
                        "doc_id long, piece int, start long, length long, ids_crc32 long, "
                        "sequence_id long, offset long"))
