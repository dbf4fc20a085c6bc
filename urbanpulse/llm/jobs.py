"""Corpus jobs of ``(spark, tables_dir)`` over the tables documents, labels, benchmark and
conversations. Tokenizer files come from ``tokenizer_dir``, by default the folder that the
environment variable TOKENIZER_DIR names."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.llm import (alignment, decontamination, group_join, host_rules, packing,
                            quality_trees, repeats, reply_trees, secret_scan, shard_table,
                            token_planes, toxicity, whitening)
from urbanpulse.llm.storage import stored
from urbanpulse.session import work_dir
from urbanpulse.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048
SHARDS = [f"shard-{n:03d}" for n in range(256)]


def tokenizers(folder: str | None) -> str:
    return folder or os.environ["TOKENIZER_DIR"]


def hex_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def token_checksums(spark: SparkSession, tables_dir: str,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Stores the corpus as token planes and returns each document's place and checksum as read
    back from them."""
    folder = work_dir(spark, "token-planes")
    path = os.path.join(tokenizers(tokenizer_dir), BYTE_VOCABULARY)
    token_planes.write_token_planes(read_table(spark, tables_dir, "documents"), folder, path,
                                    end_id=2)
    return token_planes.read_token_checksums(spark, folder)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations, given as rows (conv_id, turn, role, text), as chat text and returns
    digests of their turns and of the text to learn, as read back from the formatted text.

    A conversation is a reply tree without branches: every row answers the row before it.
    """
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", "role", "text"))).alias("turns"))
    messages = turns.select(F.col("conv_id").alias("tree"), F.posexplode("turns").alias("node", "t")
                            ).select("tree", "node", (F.col("node") - 1).alias("parent"), "t.role",
                                     "t.text", F.lit(None).cast("double").alias("score"))
    chats = stored(reply_trees.format_reply_trees(messages), "chats")
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return (chats.withColumn("turns", reply_trees.read_turns(F.col("text")))
            .withColumn("learned", reply_trees.learned_text(F.col("text"), F.col("learn")))
            .select(F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                    hex_digest(F.array_join(lines, "")).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    hex_digest(F.col("learned")).alias("loss_sha256"),
                    F.length("text").cast("long").alias("formatted_chars")))


def secret_findings(spark: SparkSession, tables_dir: str,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Secrets of every document: counts of the known kinds and the places of all findings."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"),
                                     tokenizers(tokenizer_dir))
    known = F.filter("spans", lambda x: x["kind"] != "random")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(
            ":", x["kind"], x["start"], x["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        hex_digest(listed(known)).alias("base_sha256"),
                        listed("spans").alias("spans"))


def fold(count: int) -> Column:
    """A document's fold, from 0, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % count


def _predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from training."""
    scores = toxicity.score_toxicity(read_table(spark, tables_dir, "documents"),
                                     read_table(spark, tables_dir, "labels"), fold(5) != 0)
    return _predictions(scores, fold(5) == 0)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a third of them is held out from training."""
    scores = quality_trees.score_quality(read_table(spark, tables_dir, "documents"),
                                         read_table(spark, tables_dir, "labels"), fold(3) != 1)
    return _predictions(scores, fold(3) == 1)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie inside benchmark passages, and the items met."""
    found = decontamination.find_contamination(read_table(spark, tables_dir, "documents"),
                                               read_table(spark, tables_dir, "benchmark"))
    hit = decontamination.hit_words(F.col("hits")).cast("long")
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"),
                        hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        hex_digest(F.array_join("items", ",")).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality rules for every document, with its host's failure rate taken into account."""
    return host_rules.judge_documents(read_table(spark, tables_dir, "documents"))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return group_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """The corpus packed into training sequences."""
    path = os.path.join(tokenizers(tokenizer_dir), WORD_VOCABULARY)
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), path,
                                  SEQUENCE_TOKENS)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document."""
    return shard_table.assign_shards(read_table(spark, tables_dir, "documents"), "doc_id", SHARDS)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 16 strongest principal components of all, scaled to variance one."""
    found = whitening.whiten(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def aligned_tokenizers(spark: SparkSession, tables_dir: str,
                       tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document."""
    folder = tokenizers(tokenizer_dir)
    return alignment.align_tokenizers(read_table(spark, tables_dir, "documents"),
                                      os.path.join(folder, BYTE_VOCABULARY),
                                      os.path.join(folder, PIECE_MODEL))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is left without byte strings that occur more than once."""
    found = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long")
                        .alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
