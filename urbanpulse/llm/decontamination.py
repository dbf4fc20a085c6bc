"""Search for benchmark passages in a corpus.

A document is contaminated where ten consecutive words of a benchmark item (or a whole shorter
item) occur in it. Every shingle of such a window must then occur too, so it is enough to join
one of them: the rarest. Shingles are ordered by how often the corpus has their rarest word, which
takes one count of words before the join. The position of a shingle tells where its window would
have to begin; windows that would not fit are dropped and the rest are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanpulse.llm.storage import stored

WINDOW = 10
SHINGLE = 5
#: Everything in ASCII but letters and digits separates words.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN), "")


def exact_words(text: Column) -> Column:
    """The words of a text with A to Z in lower case; null has none."""
    return _words(F.translate(text, _UPPER, _LOWER))


def _shingle_hashes(words: Column, size: int) -> Column:
    """For each word the hash of the ``size`` words from it on (fewer at the end)."""
    return F.transform(words, lambda _, i: F.xxhash64(F.slice(words, i + 1, F.lit(size))))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows: words, and the sorted ids (as strings) of the items that have them."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                             exact_words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (items.select("item_id", F.explode(F.transform(
                starts, lambda i: F.slice("words", i, F.lit(window)))).alias("words"))
            .groupBy("words").agg(F.array_sort(F.collect_set("item_id")).alias("items")))


def rarest_shingles(windows: DataFrame, texts: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Windows with the offset and the hash (token) of the one shingle to look up.

    It is the first that has the window's rarest word by its count in all of ``texts`` (text).
    Windows with a word that no text has cannot occur and are left out.
    """
    places = windows.select("words", "items", F.posexplode("words").alias("place", "word"))
    counts = stored(
        texts.select(F.explode(exact_words(F.col("text"))).alias("word"))
        .groupBy("word").agg(F.count("*").alias("frequency"))
        .join(places.select("word").distinct(), "word"), "benchmark-word-counts")
    size = F.least(F.size("words"), F.lit(shingle))
    offset = F.greatest(F.col("least.place") - size + 1, F.lit(0))
    return (places.join(counts, "word", "left").groupBy("words")
            .agg(F.first("items").alias("items"), F.min(F.struct(
                F.coalesce("frequency", F.lit(0)).alias("frequency"), "place")).alias("least"))
            .filter("least.frequency > 0").select("words", "items", offset.alias("offset"))
            .withColumn("token", F.xxhash64(F.slice("words", F.col("offset") + 1, size))))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text", item_column: str = "item_id",
                       item_text_column: str = "text", window: int = WINDOW,
                       shingle: int = SHINGLE) -> DataFrame:
    """One row per document: doc_id, n_words, hits and items.

    hits holds (start, length), in words from 0, of each occurring window; items the sorted ids,
    as strings, of the items they come from (null ids are left out). Null texts have no words.
    Repeated documents are reported each, repeated items once. An empty benchmark leaves every
    document clean; an empty corpus gives no rows. Other columns are ignored.

    The corpus is read once to count words and once to look up shingles; after that only
    documents with candidates are read again.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    windows = stored(benchmark_windows(benchmark.select(
        F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text")), window),
        "benchmark-windows")
    rarest = stored(rarest_shingles(windows, rows, shingle), "benchmark-shingles")
    # Items shorter than a shingle need shingles of their own length: a few small numbers.
    size = F.least(F.size("words"), F.lit(shingle))
    sizes = sorted(r[0] for r in rarest.select(size).distinct().collect())

    # Token 0 stands for the document itself, so that one pass also counts its words.
    wanted = stored(rarest.select("token").union(docs.sparkSession.range(1).select(
        F.col("id").alias("token"))).distinct(), "benchmark-tokens")
    hashes = [_shingle_hashes(F.col("words"), n) for n in sizes]
    found = stored(
        rows.select("doc_id", exact_words(F.col("text")).alias("words"))
        .select("doc_id", F.size("words").alias("n_words"), F.posexplode(F.concat(
            F.array(F.lit(0).cast("long")), *hashes)).alias("place", "token"))
        .join(wanted, "token"), "benchmark-matches")
    matches = found.filter("place > 0").select(
        "doc_id", "n_words", "token", ((F.col("place") - 1) % F.col("n_words")).alias("position"))

    start = F.col("position") - F.col("offset")
    candidates = stored(
        matches.join(rarest, "token")
        .filter((start >= 0) & (start + F.size("words") <= F.col("n_words")))
        .groupBy("doc_id").agg(F.collect_set(F.struct(start.alias("start"), "words", "items"))
                               .alias("candidates")), "benchmark-candidates"
    ).withColumnRenamed("doc_id", "candidate_id")
    # By themselves the ids are few bytes, so they can be broadcast where the candidates cannot.
    ids = stored(candidates.select("candidate_id"), "benchmark-candidate-ids")
    same = F.col("doc_id").eqNullSafe(F.col("candidate_id"))

    is_there = lambda x: F.slice("words", x["start"] + 1, F.size(x["words"])) == x["words"]
    checked = (rows.join(ids, same, "left_semi")
               .join(candidates, same)
               .select("doc_id", exact_words(F.col("text")).alias("words"), "candidates")
               .select("doc_id", F.size("words").alias("n_words"),
                       F.filter("candidates", is_there).alias("there")))
    hits = F.transform("there", lambda x: F.struct(
        x["start"].alias("start"), F.size(x["words"]).alias("length")))
    items = F.array_sort(F.array_distinct(F.flatten("there.items")))
    empty = checked.select("doc_id", "n_words", F.array_sort(hits).alias("hits"),
                           items.alias("items"))
    clean = (found.filter("place = 0").join(ids, same, "left_anti")
             .select("doc_id", "n_words", F.array().cast(empty.schema["hits"].dataType).alias("hits"),
                     F.array().cast("array<string>").alias("items")))
    return empty.union(clean)


def hit_words(hits: Column) -> Column:
    """The number of different words inside any of the hits."""
    return F.size(F.array_distinct(F.flatten(F.transform(
        hits, lambda x: F.sequence(x["start"], x["start"] + x["length"] - 1)))))
