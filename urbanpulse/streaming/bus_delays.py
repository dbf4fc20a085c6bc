"""Bus delays per city zone and hour, kept up to date from their message topic.

A message is the text ``line;zone;delay`` with the delay in whole minutes. It counts in the hour of
its own timestamp however late it arrives, so the stream has no watermark; its state is one row per
zone and hour. Other messages go to a table of their own, with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.functions.clock import parse_signed_int
from urbanpulse.streaming.published import run_published


def read_delays(messages: DataFrame) -> DataFrame:
    """Adds zone, delay and ``reason``: why a message cannot be used (no_value, not_utf8,
    not_three_parts, no_whole_minutes), or NULL."""
    text = F.col("value").cast("string")
    parts = F.when(F.is_valid_utf8(text), F.split(text, ";", -1))
    delay = parse_signed_int(F.get("parts", F.lit(2)))
    return messages.withColumn("parts", parts).withColumns({
        "zone": F.get("parts", F.lit(1)), "delay": delay,
        "reason": F.when(F.col("value").isNull(), "no_value")
        .when(F.col("parts").isNull(), "not_utf8")
        .when(F.size("parts") != 3, "not_three_parts")
        .when(delay.isNull(), "no_whole_minutes")}).drop("parts")


def delays_per_hour(messages: DataFrame) -> DataFrame:
    """Reports, mean and largest delay per zone and hour (in UTC); for tables and streams."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    return (read_delays(messages).where("reason IS NULL").groupBy("zone", hour.alias("hour_start"))
            .agg(F.count("*").alias("reports"), F.avg("delay").alias("avg_delay"),
                 F.max("delay").alias("max_delay")))


def run_bus_delays(spark: SparkSession, messages: DataFrame, out_dir: str) -> DataFrame:
    """Processes the messages that a stream (of topic rows) has to offer, stops, and returns the
    published delays. A later run goes on from the checkpoint."""
    return run_published(spark, "delays", delays_per_hour(messages), lambda rows: rows,
                         read_delays(messages).where("reason IS NOT NULL"), out_dir)
