"""Requests per hour of day kept up to date from access-log files as they land.

Lines are parsed by the same rule as the batch job. Hits per hour is a
stateful streaming aggregation whose state lives in the checkpoint; each
micro-batch's complete result replaces the published table as a whole, so a
replayed batch changes nothing. Unparsable lines are
appended to a reject folder by a second query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.operators import logs as L
from urbanpulse.sources.releases import Publisher, current_table


def _lines(spark: SparkSession, landing: str) -> DataFrame:
    raw = (spark.readStream.format("text").option("lineSep", "\n")
           .option("recursiveFileLookup", "true").load(landing))
    return raw.select(F.col("_metadata.file_path").alias("file_name"), "value")


def start_hits_per_hour(spark: SparkSession, landing: str, out_dir: str,
                        continuous: bool = False, interval: str = "1 minute"):
    """Starts the hits and reject queries; returns both handles."""
    parsed, rejects = L.parse_access_log(_lines(spark, landing))
    hits = L.hits_per_hour(parsed)

    def trig(w):
        return w.trigger(processingTime=interval) if continuous else w.trigger(availableNow=True)

    q_hits = trig(hits.writeStream.outputMode("complete").foreachBatch(Publisher(f"{out_dir}/hits"))
                  .option("checkpointLocation", f"{out_dir}/_checkpoints/hits")
                  .queryName("log_hits_per_hour")).start()
    q_rejects = trig(rejects.writeStream.format("parquet").outputMode("append")
                     .option("checkpointLocation", f"{out_dir}/_checkpoints/rejects")
                     .queryName("log_rejects")).start(f"{out_dir}/rejects")
    return q_hits, q_rejects


def run_hits_per_hour(spark: SparkSession, landing: str, out_dir: str) -> DataFrame:
    """Processes what has landed, stops, and returns the published hits per hour."""
    for q in start_hits_per_hour(spark, landing, out_dir):
        q.awaitTermination()
    return current_table(spark, f"{out_dir}/hits")
