"""Quality rules for documents, made stricter for hosts whose documents fail them often.

The rules count words, symbols and repetition in each whole text. Failures are added up per
host; a beta prior fitted to all hosts pulls the rates of small hosts towards the common rate,
so that a few bad pages do not condemn a host. The verdict on the host is joined back to its
documents: on a bad host a document must also pass the strict rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.llm.statistics import text_statistics
from urbanpulse.llm.storage import stored
from urbanpulse.llm.words import text_slices

_COUNTS = ("doc_id long, host string, n_words long, word_chars long, n_symbols long, "
           "n_dup_lines long, n_repeat_words long")

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: On bad hosts: symbols per 100 words, repeated words in percent, and any repeated line.
STRICT_SYMBOL_PERCENT = 10
STRICT_REPEAT_PERCENT = 10


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, bounds in text_slices(batch.column(2)):
            found = text_statistics(data, bounds)
            keys = [batch.column(i).slice(row, len(bounds) - 1) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, found.values())],
                                             names=["doc_id", "host", *found])


def host_rates(counts: DataFrame) -> DataFrame:
    """Per host: n_docs, n_failed and its failure rate under the common beta prior.

    The prior has the mean of all documents. Its strength comes from how far the hosts' rates
    lie apart beyond what chance explains; hosts that do not differ share one rate.
    """
    hosts = counts.groupBy("host").agg(F.count("*").alias("n_docs"),
                                       F.sum(F.col("base_failed").cast("int")).alias("n_failed"))
    mean = F.sum("n_failed") / F.sum("n_docs")
    total = hosts.agg(mean.alias("mean"), F.sum("n_docs").alias("docs"), F.count("*").alias("hosts"),
                      F.sum(F.col("n_failed") * F.col("n_failed") / F.col("n_docs"))
                      .alias("squares")).first()
    rate = total["mean"] or 0.0
    spread = (total["squares"] or 0.0) - (total["docs"] or 0) * rate * rate
    expected = ((total["hosts"] or 1) - 1) * rate * (1 - rate)
    between = max(spread - expected, 0.0) / max(total["docs"] or 1, 1)
    strength = min(rate * (1 - rate) / between, 1e6) if between else 1e6
    return hosts.withColumn("rate", (F.col("n_failed") + F.lit(rate * strength))
                            / (F.col("n_docs") + F.lit(strength)))


def judge_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    host_column: str = "source", bad_host_rate: float = 0.5) -> DataFrame:
    """One row per document: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, host_rate and kept.

    base_failed: fewer than ten words, or over 20 % of the words in repeated five-word windows.
    kept is false for those, and for documents that break a strict rule on a host whose rate
    reaches ``bad_host_rate``. A null text has no words and fails. Documents with a null or empty
    host share one host. Repeated rows are judged alike; an empty table gives no rows. Other
    columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"),
                       F.col(text_column).alias("text"))
    words, repeats = F.col("n_words"), 100 * F.col("n_repeat_words")
    counts = stored(rows.mapInArrow(_counts, _COUNTS), "rule-counts").withColumn(
        "base_failed", (words < MIN_WORDS) | (repeats > MAX_REPEAT_PERCENT * words))
    strict_failed = ((100 * F.col("n_symbols") > STRICT_SYMBOL_PERCENT * words)
                     | (repeats > STRICT_REPEAT_PERCENT * words) | (F.col("n_dup_lines") > 0))
    # Once stored, a small table of hosts is broadcast without a shuffle of the documents.
    hosts = stored(host_rates(counts).select("host", F.col("rate").alias("host_rate")),
                   "host-rates")
    return counts.join(hosts, "host").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "host_rate",
        (~F.col("base_failed") & ~((F.col("host_rate") >= bad_host_rate) & strict_failed))
        .alias("kept"))
