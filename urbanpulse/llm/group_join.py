"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with equal shingle sets count as one. Similar sets are partitioned into groups, and a
table of (token, group) tells which groups hold a token in their union. Two groups can have
similar members only if they share enough of their members' rarest tokens; of those that do, the
tokens that one group has in every member and the other in none bound the similarity of any two
members. Only groups that pass are opened, and their members compared by all their tokens.

Up to that last comparison, which is exact, a large set is represented by those of its tokens
whose hash ends in a number of zero bits: 128 to 256 tokens, chosen alike in all sets of about
one size. The similarity asked of such samples is so low that two similar sets miss it with a
probability under 2 ** -40, which is of the order of two tokens having equal hashes.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.llm.components import connected_components
from urbanpulse.llm.storage import stored
from urbanpulse.llm.words import (LOWER, SPACE, mixed, row_sums, runs, span_hashes, text_slices,
                                  window_hashes)

SHINGLE = 5
PERCENT = 80
#: Tokens that a group holds before it is divided; bounds the memory to compare two groups.
GROUP_TOKENS = 1 << 20
#: The table of frequent tokens has this many entries, whatever the corpus.
FREQUENCY_BITS = 22
#: The least number of tokens, on average, that a sample of a large set has.
SAMPLE = 128
#: A set has so many keys, each of so many least hashes; it joins the group of one of them.
KEYS, KEY_HASHES = 8, 4
_CHUNK = 1 << 22

#: A bitmap of 1,024 bits, in which each sampled token sets one.
_BITMAP = [f"bits_{i}" for i in range(16)]
_SETS = ("doc_id long, n_shingles long, set_a long, set_b long, near array<long>, level int, "
         "home boolean, size long, prefix array<long>, " + ", ".join(f"{x} long" for x in _BITMAP))


def _shingles(data: np.ndarray, bounds: np.ndarray,
              size: int) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[data]
    starts, ends, first = runs(~SPACE[data], bounds)
    hashes, first, _ = window_hashes(span_hashes(data, starts, ends), first, size)
    return hashes, first


def _distinct(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct tokens of each row."""
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        tokens[a:b].sort()
    new = np.ones(len(tokens), bool)
    new[1:] = tokens[1:] != tokens[:-1]
    new[first[:-1][np.diff(first) > 0]] = True
    return tokens[new], np.concatenate([[0], np.cumsum(row_sums(new, first))])


def _repeats(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """How often tokens occur that a stretch of the corpus has more than once."""
    def counted(parts):
        tokens = np.sort(np.concatenate(parts))
        starts = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1])[:len(tokens)])
        counts = np.diff(np.append(starts, len(tokens)))
        slots = (tokens[starts[counts > 1]] >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[counts > 1])],
                                          names=["slot", "n"])

    parts, held = [], 0
    for batch in batches:
        for _, data, bounds in text_slices(batch.column(0)):
            parts.append(_shingles(data, bounds, size)[0])
            held += len(parts[-1])
            if held >= _CHUNK:
                yield counted(parts)
                parts, held = [], 0
    if held:
        yield counted(parts)


def frequency_classes(texts: DataFrame, size: int) -> np.ndarray:
    """A class from 0 (rare) to 15 for every value of a token's first bits.

    Any order of tokens gives right results; one that puts frequent passages last keeps groups
    from meeting because of them. So the table may be coarse, and its size is fixed.
    """
    found = (texts.mapInArrow(functools.partial(_repeats, size=size), "slot long, n long")
             .groupBy("slot").agg(F.sum("n").alias("n")).filter("n >= 8")
             .select(F.col("slot").cast("int").alias("slot"),
                     F.least(F.floor(F.log2("n")) - 2, F.lit(15)).cast("byte").alias("class"))
             .toArrow())
    classes = np.zeros(1 << FREQUENCY_BITS, np.uint8)
    classes[found["slot"].to_numpy()] = found["class"].to_numpy()
    return classes


def sample_percent(percent: int) -> int:
    """The similarity to ask of two samples, in percent: sets of ``percent`` % similarity miss it
    with a probability under 2 ** -40, by Chernoff's bound for the tokens that samples share."""
    p = percent / 100
    for least in range(percent - 1, 0, -1):
        q = least / 100
        if SAMPLE * (q * math.log(q / p) + (1 - q) * math.log((1 - q) / (1 - p))) >= 40 * math.log(2):
            return least
    return 0


def _levels(count: np.ndarray) -> np.ndarray:
    """How many zero bits select a sample of a set with so many tokens; 0 takes all of them."""
    return np.maximum(np.frexp(count / SAMPLE)[1] - 1, 0)


def _group_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Keys of each row, of which similar rows share most and others hardly any.

    Hashes are dealt into bins, and a key combines the least hashes of some bins. An empty bin
    takes the least hash of the row.
    """
    rows, bins = len(first) - 1, KEYS * KEY_HASHES
    none = np.uint64(2 ** 64 - 1)
    least = np.full(rows * bins, none)
    own = np.repeat(np.arange(rows), np.diff(first))
    np.minimum.at(least, own * bins + (mixed(hashes) % np.uint64(bins)).astype(np.int64), hashes)
    least = least.reshape(rows, bins)
    least = np.where(least == none, least.min(axis=1, keepdims=True), least)
    keys = np.tile(np.arange(KEYS, dtype=np.uint64), (rows, 1))
    for i in range(KEY_HASHES):
        keys = mixed(keys + least[:, i::KEY_HASHES])
    return keys


def _signatures(batches: Iterator[pa.RecordBatch], size: int, percent: int,
                classes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each text and level at which it is compared; the first has ``home`` set."""
    for batch in batches:
        for row, data, bounds in text_slices(batch.column(1)):
            tokens, first = _shingles(data, bounds, size)
            rank = classes[tokens >> np.uint64(64 - FREQUENCY_BITS)].astype(np.uint64)
            tokens, first = _distinct(rank << np.uint64(60) | mixed(tokens) >> np.uint64(4), first)
            hashes, count = mixed(tokens), np.diff(first)
            sums = [row_sums_wrapping(x, first).view(np.int64) for x in (tokens, hashes)]
            near = _group_keys(hashes, first).view(np.int64)
            ids = batch.column(0).slice(row, len(count))
            home = _levels(count)
            # A set that is similar to one of the next level is compared there, too.
            upper = np.flatnonzero(_levels(100 * count // percent + 1) > home)
            for own, at, level in ((True, np.arange(len(count)), home),
                                   (False, upper, home[upper] + 1)):
                if not len(at):
                    continue
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(at)), *(pa.array(x[at]) for x in (count, *sums)),
                     pa.ListArray.from_arrays(
                         pa.array(np.arange(len(at) + 1) * KEYS, pa.int32()), near[at].ravel()),
                     pa.array(level.astype(np.int32)), pa.array(np.full(len(at), own)),
                     *_samples(tokens, hashes, first, at, level, percent)],
                    names=[x.split()[0] for x in _SETS.split(", ")])


def _samples(tokens: np.ndarray, hashes: np.ndarray, first: np.ndarray, at: np.ndarray,
             level: np.ndarray, percent: int) -> list[pa.Array]:
    """Sizes, rarest tokens and bitmaps of the samples of rows ``at``."""
    zeros = np.full(len(first) - 1, np.uint64(2 ** 64 - 1))
    zeros[at] = (np.uint64(1) << level.astype(np.uint64)) - np.uint64(1)
    chosen = np.zeros(len(first) - 1, bool)
    chosen[at] = True
    count = np.diff(first)
    keep = np.repeat(chosen, count) & (hashes & np.repeat(zeros, count) == 0)
    size = row_sums(keep, first)[at]
    tokens, hashes = tokens[keep], hashes[keep]
    ends = np.cumsum(size)
    asked = np.where(level > 0, sample_percent(percent), percent)
    length = np.where(size > 0, np.minimum(size - -(-asked * size // 100) + 1, size), 0)
    prefix_ends = np.cumsum(length)
    prefix = tokens[np.arange(int(length.sum())) + np.repeat(ends - size - prefix_ends + length,
                                                             length)]
    prefix = prefix + np.repeat(level, length).astype(np.uint64)  # levels do not meet
    bits = np.zeros((len(at), 64 * len(_BITMAP)), bool)
    bits[np.repeat(np.arange(len(at)), size), (hashes >> np.uint64(54)).astype(np.int64)] = True
    bits = np.packbits(bits, axis=1).view(np.int64)
    return [pa.array(size), pa.ListArray.from_arrays(pa.array(np.append(0, prefix_ends), pa.int32()),
                                                     pa.array(prefix.view(np.int64))),
            *(pa.array(np.ascontiguousarray(x)) for x in bits.T)]


def row_sums_wrapping(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums modulo 2 ** 64 of the rows' values."""
    return np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])[first])


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of groups that share tokens, and how many, from rows (token, part) in order."""
    def pairs(token, part):
        new = np.append(True, (token[1:] != token[:-1]) | (part[1:] != part[:-1]))[:len(token)]
        token, part = token[new], part[new]
        starts = np.flatnonzero(np.append(True, token[1:] != token[:-1])[:len(token)])
        ends = np.append(starts[1:], len(token))
        found, held = [], 0
        for a, b in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
            for i in range(a, b - 1):
                found.append(np.stack([np.full(b - i - 1, part[i]), part[i + 1:b]]))
                held += b - i - 1
                if held > 1 << 20:
                    yield batch_of(found)
                    found, held = [], 0
        if found:
            yield batch_of(found)

    def batch_of(found):
        a, b = np.concatenate(found, axis=1)
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        starts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
        return pa.RecordBatch.from_arrays(
            [pa.array(a[starts]), pa.array(b[starts]), pa.array(np.diff(np.append(starts, len(a))))],
            names=["a", "b", "common"])

    rest = [np.zeros(0, np.int64)] * 2
    for batch in batches:
        rows = [np.concatenate([x, y.to_numpy()]) for x, y in zip(rest, batch.columns)]
        last = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
        rest = [x[last:] for x in rows]
        yield from pairs(*(x[:last] for x in rows))
    yield from pairs(*rest)


def _token_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, bounds in text_slices(batch.column(2)):
            tokens, first = _distinct(*_shingles(data, bounds, size))
            keys = [batch.column(i).slice(row, len(bounds) - 1) for i in (0, 1)]
            sets = [tokens[a:b].tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(sets, pa.binary())],
                                             names=["unit", "set_id", "tokens"])


def similar_members(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links between similar sets, as few as connect them.

    A set is compared only with those that nothing has been linked to yet, and only if these
    together hold enough of its tokens. So a group of near copies takes a few passes.
    """
    sizes = np.array([len(x) for x in sets])
    tokens, member = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, member = tokens[order], member[order]
    union = np.unique(tokens)
    free, n_free, indexed = np.ones(len(sets), bool), len(sets), len(sets)
    for seed in range(len(sets)):
        if not free[seed]:
            continue
        free[seed], n_free = False, n_free - 1
        reached = [seed]
        while reached and n_free:
            i = reached.pop()
            if 2 * n_free < indexed:
                kept = free[member]
                tokens, member, indexed = tokens[kept], member[kept], n_free
                union = np.unique(tokens)
            query = sets[i]
            at = np.minimum(np.searchsorted(union, query), len(union) - 1)
            common = query[union[at] == query]
            if 100 * len(common) < percent * len(query):
                continue
            low, high = np.searchsorted(tokens, common), np.searchsorted(tokens, common, "right")
            count = high - low
            spots = np.arange(int(count.sum())) + np.repeat(low - np.cumsum(count) + count, count)
            both = np.bincount(member[spots], minlength=len(sets))
            similar = np.flatnonzero(free & (100 * both >= percent * (len(query) + sizes - both)))
            free[similar] = False
            n_free -= len(similar)
            reached += similar.tolist()
            yield from ((i, j) for j in similar.tolist())


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between the sets of the groups in a row."""
    for batch in batches:
        links = []
        for row in batch.to_pylist():
            members = [*row["left"], *(row["right"] or ())]
            sets = [np.frombuffer(x["tokens"], np.uint64) for x in members]
            links += [(members[i]["set_id"], members[j]["set_id"])
                      for i, j in similar_members(sets, percent)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])


def _qualifying(matrix: DataFrame, samples: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of groups that may hold similar sets.

    Of two sets, the one whose prefix ends first has every common token either in both prefixes
    or behind its own prefix. So the tokens common to the prefixes (here: to the prefixes of all
    members) plus the longer rest must reach the overlap that the similarity asks for. Then the
    bitmaps tell how many tokens any two members differ in at least.
    """
    bounds = stored(samples.groupBy("part").agg(
        F.min("cell").alias("cell"), F.min("level").alias("level"),
        F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"),
        F.min("size").alias("least"), F.max("size").alias("most"),
        *(F.bit_or(x).alias(f"any_{x}") for x in _BITMAP),
        *(F.bit_and(x).alias(f"all_{x}") for x in _BITMAP)), "group-bounds")

    def side(name, columns):
        return bounds.select(*(F.col(x).alias(name if x == "part" else f"{x}_{name}")
                               for x in ("part", *columns)))

    pairs = (matrix.repartition("token").sortWithinPartitions("token", "part")
             .mapInArrow(_meetings, "a long, b long, common long")
             .groupBy("a", "b").agg(F.sum("common").alias("common")))
    for name in ("a", "b"):
        pairs = pairs.join(side(name, ("level", "low", "high", "least", "most")), name)
    asked = F.when(F.col("level_a") > 0, sample_percent(percent)).otherwise(percent)
    rest = F.ceil(F.greatest("most_a", "most_b") * asked / 100) - 1
    overlap = (F.col("least_a") + F.col("least_b")) * asked / (100 + asked)
    pairs = stored(pairs.filter(
        (100 * F.least("high_a", "high_b") >= percent * F.greatest("low_a", "low_b"))
        & (F.col("common") + rest >= overlap - 1e-6))
        .select("a", "b", asked.alias("asked"), (F.col("most_a") + F.col("most_b")).alias("both")),
        "group-pairs")

    for name in ("a", "b"):
        pairs = pairs.join(side(name, ("cell", *(f"{x}_{y}" for x in ("any", "all")
                                                 for y in _BITMAP))), name)
    differing = sum(F.bit_count(F.col(f"all_{x}_{p}").bitwiseAND(F.bitwise_not(f"any_{x}_{q}")))
                    for x in _BITMAP for p, q in ("ab", "ba"))
    return (pairs.filter((100 + F.col("asked")) * differing <= (100 - F.col("asked")) * F.col("both"))
            .select(F.col("cell_a").alias("a"), F.col("cell_b").alias("b")).filter("a <> b").distinct())


def _units(meetings: DataFrame, cells: DataFrame) -> DataFrame:
    """(cell, unit): which groups travel together when token sets are compared.

    Groups that meet in a chain are merged, up to the size limit, where that moves fewer tokens
    than bringing them together pair by pair.
    """
    sizes = cells.groupBy("cell").agg(F.sum("n_shingles").alias("tokens"))
    pairs = meetings.select("a", F.explode(F.array("a", "b")).alias("cell"))
    met = pairs.groupBy("cell").agg(F.count("*").alias("times")).join(sizes, "cell")
    chains = met.join(connected_components(meetings).withColumnRenamed("id", "cell"), "cell",
                      "left").withColumn("chain", F.coalesce("component", "cell"))
    plans = chains.groupBy("chain").agg(
        F.ceil(F.sum("tokens") / GROUP_TOKENS).alias("parts"),
        F.sum("tokens").alias("all_tokens"), F.sum(F.col("tokens") * F.col("times")).alias("moved"))
    merged = F.col("parts") * F.col("all_tokens") <= F.col("moved")
    return chains.join(plans, "chain").select("cell", F.when(
        merged, F.xxhash64("chain", F.pmod("cell", "parts"))).otherwise(F.col("cell")).alias("unit"))


def _opened(meetings: DataFrame, units: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows (left, right) with the sets of units that meet; right is null for a unit by itself."""
    for side in ("a", "b"):
        meetings = (meetings.join(units.select(F.col("cell").alias(side),
                                               F.col("unit").alias(f"unit_{side}")), side))
    pairs = stored(meetings.filter("unit_a <> unit_b").select(
        F.least("unit_a", "unit_b").alias("a"), F.greatest("unit_a", "unit_b").alias("b"))
        .distinct(), "unit-meetings")
    left = groups.select(F.col("unit").alias("a"), F.col("sets").alias("left"))
    right = groups.select(F.col("unit").alias("b"), F.col("sets").alias("right"))
    alone = left.select("left", F.lit(None).cast(right.schema["right"].dataType).alias("right"))
    return alone.union(pairs.join(left, "a").join(right, "b").select("left", "right"))


def _cells(sets: DataFrame) -> DataFrame:
    """(set_id, n_shingles, cell): every set in the group of that of its keys which most sets
    have; large groups are divided."""
    keys = sets.select("set_id", "n_shingles", "set_a", F.explode("near").alias("key"))
    shared = keys.groupBy("key").agg(
        F.count("*").alias("n"), F.ceil(F.sum("n_shingles") / GROUP_TOKENS).alias("parts")
    ).filter("n > 1")
    chosen = keys.join(shared, "key").groupBy("set_id", "n_shingles", "set_a").agg(
        F.max(F.struct("n", "key", "parts")).alias("most"))
    return (sets.join(chosen, ["set_id", "n_shingles", "set_a"], "left").select(
        "set_id", "n_shingles", F.when(F.col("most").isNull(), F.xxhash64("set_a")).otherwise(
            F.xxhash64("most.key", F.pmod("set_a", "most.parts"))).alias("cell")))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, and component_id, the smallest id that can be
    reached through documents of at least ``percent`` % similarity.

    Words are separated by ASCII white space, A to Z count as lower case; a text with fewer words
    than a shingle is one shingle. Null texts and texts without words are linked with nothing.
    Repeated rows share a component. A row with a null id is linked with nothing but equal texts.
    An empty table gives no rows. Other columns are ignored. ``percent`` is 50 to 99.
    """
    if not 50 <= percent < 100:
        raise ValueError("percent must be from 50 to 99")
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text"))
    classes = frequency_classes(rows.select("text"), shingle)
    signatures = stored(rows.mapInArrow(functools.partial(
        _signatures, size=shingle, percent=percent, classes=classes), _SETS), "shingle-signatures")
    own = signatures.filter("home")
    key = ["set_a", "set_b", "n_shingles"]
    sets = own.filter("n_shingles > 0").groupBy("near", *key).agg(F.min("doc_id").alias("set_id"))
    cells = stored(_cells(sets.filter("set_id is not null")), "group-cells")

    # Of equal sets only one takes part.
    samples = (signatures.withColumnRenamed("doc_id", "set_id")
               .join(cells.select("set_id", "cell"), "set_id")
               .withColumn("part", F.xxhash64("cell", "level")))
    matrix = samples.select(F.explode("prefix").alias("token"), "part")
    several = cells.groupBy("cell").agg(F.count("*").alias("n")).filter("n > 1")
    meetings = stored(_qualifying(matrix, samples, percent).union(several.select("cell", "cell")),
                      "group-meetings")
    units = stored(_units(meetings, cells), "group-units")
    members = stored(cells.join(units, "cell").select("set_id", "unit"), "group-members")
    # By themselves the ids may be small enough to broadcast; then few texts are shuffled.
    ids = stored(members.select("set_id"), "group-member-ids")
    groups = stored(
        rows.withColumnRenamed("doc_id", "set_id").join(ids, "set_id", "left_semi")
        .join(members, "set_id")
        .dropDuplicates(["set_id"]).select("unit", "set_id", "text")
        .mapInArrow(functools.partial(_token_sets, size=shingle),
                    "unit long, set_id long, tokens binary")
        .groupBy("unit").agg(F.collect_list(F.struct("set_id", "tokens")).alias("sets")),
        "groups")
    links = _opened(meetings, units, groups).mapInArrow(
        functools.partial(_links, percent=percent), "a long, b long")
    components = connected_components(links)
    named = (sets.join(components, F.col("set_id") == F.col("id"), "left")
             .select(*key, F.coalesce("component", "set_id").alias("component_id")))
    return (own.select("doc_id", *key).join(named, key, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id")
                    .alias("component_id")))
