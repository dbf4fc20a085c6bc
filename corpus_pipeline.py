"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, tables_dir). Its result is written as Parquet and read
again as the next stage's ``docs``. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.llm import (decontamination, group_join, host_rules, packing, secret_scan)
from urbanpulse.llm.jobs import SEQUENCE_TOKENS, WORD_VOCABULARY, tokenizers
from urbanpulse.llm.storage import stored
from urbanpulse.sources.tables import read_table


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents and the name of a column that tells their rows apart.

    That is doc_id, unless ids are repeated or null. Then the rows are numbered and stored, since
    numbers given twice could differ, in a column of their own that no other column is named like.
    """
    rows = docs.agg(F.count("*").alias("all"), F.count_distinct("doc_id").alias("ids")).first()
    if rows["all"] == rows["ids"]:
        return docs, "doc_id"
    key = "row_key"
    while key.lower() in map(str.lower, docs.columns):
        key += "_"
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-rows"), key


def _without(docs: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """The documents whose key is not in the column doc_id of ``dropped``."""
    keys = dropped.select(F.col("doc_id").alias("dropped_key"))
    left = docs.join(keys, docs[key] == keys["dropped_key"], "left_anti")
    return left if key == "doc_id" else left.drop(key)


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules, those with a null or empty text among them.

    Repeated rows share their fate; an empty table stays empty.
    """
    docs, key = _keyed(docs)
    return _without(docs, key, host_rules.judge_documents(docs, key).filter("not kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document, the one with the smallest id, of each group of near duplicates.

    A null id counts as the largest. Texts without words resemble nothing: of those only repeated
    rows go, all but one. An empty table stays empty.
    """
    names = docs.columns
    docs, key = _keyed(docs)
    groups = group_join.near_duplicates(docs, key)
    columns = [docs[x] for x in names]
    rows = docs.select(docs[key].alias("doc_id"), F.hash(*columns).alias("hash"),
                       F.xxhash64(*columns).alias("hash64"), F.struct(
        docs["doc_id"].isNull().alias("no_id"), docs["doc_id"].alias("id"),
        docs[key].alias("row")).alias("place"))
    wordless = F.col("n_shingles") == 0
    members = stored(rows.join(groups, "doc_id").select(
        "place", F.when(~wordless, F.col("component_id")).alias("component"),
        F.when(wordless, F.struct("hash", "hash64")).alias("equal")), "group-rows")
    first = members.groupBy("component", "equal").agg(F.min("place").alias("place"))
    return _without(docs, key, members.select(F.col("place.row").alias("doc_id")).join(
        first.select(F.col("place.row").alias("doc_id")), "doc_id", "left_anti"))


def benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark.

    Null and empty texts hold none and stay, repeated rows share their fate, and an empty table
    stays empty.
    """
    docs, key = _keyed(docs)
    found = decontamination.find_contamination(docs, read_table(spark, tables_dir, "benchmark"),
                                               key)
    return _without(docs, key, found.filter(F.size("hits") > 0))


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Masks secrets in the texts and keeps every row; null stays null."""
    return (docs.withColumn("text", secret_scan.mask_secrets(docs["text"], tokenizers(None)))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents into training sequences, as ``packing.pack_documents`` says; a null or
    empty text is packed as its end id alone."""
    path = os.path.join(tokenizers(None), WORD_VOCABULARY)
    return packing.pack_documents(docs, path, SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark passages", benchmark_passages),
    ("secrets", secrets),
    ("sequences", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
