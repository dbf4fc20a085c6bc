"""Current status of every bike, kept up to date from its message topic.

A message carries a bike's status as one JSON object, or nothing when the bike is withdrawn. The
newest usable message of a key counts, whatever order messages arrive in, so the state of the
stream is one message per key: the one with the largest (timestamp, partition, offset). Deletions
are kept in the state, since an older status may still arrive after them, and left out of what is
published. Unreadable messages go to a table of their own, with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.streaming.published import run_published

STATUS_FIELDS = "bike bigint, battery int, status string, note string"


def is_json_object(text: Column) -> Column:
    """Whether the text is exactly one JSON object.

    Spark's parser stops after the first value. Within brackets, and again within braces, nothing
    but one whole value can be followed by the closing sign.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.coalesce(F.schema_of_variant(listed).startswith("ARRAY<OBJECT<")
                      & member.isNotNull(), F.lit(False))


def sorted_out(messages: DataFrame) -> DataFrame:
    """Adds ``reason``: why a message cannot be used (no_key, not_utf8, not_an_object), or NULL."""
    text = F.col("value").cast("string")
    return messages.withColumn(
        "reason", F.when(F.col("key").isNull(), "no_key")
        .when(F.col("value").isNull(), F.lit(None))
        .when(~F.is_valid_utf8(text), "not_utf8")
        .when(~is_json_object(text), "not_an_object"))


def latest_status(messages: DataFrame) -> DataFrame:
    """Per key the last usable message; works on tables and on streams."""
    usable = sorted_out(messages).where("reason IS NULL")
    return usable.groupBy(F.col("key").cast("string").alias("key")).agg(
        F.max(F.struct("timestamp", "partition", "offset", "value")).alias("last"))


def current_status(latest: DataFrame) -> DataFrame:
    """The fields of each key's last message, without keys that were deleted last."""
    fields = F.from_json(F.col("last.value").cast("string"), STATUS_FIELDS)
    return (latest.where("last.value IS NOT NULL").withColumn("fields", fields)
            .select("key", "fields.*", F.col("last.timestamp").alias("updated_at")))


def run_bike_status(spark: SparkSession, messages: DataFrame, out_dir: str) -> DataFrame:
    """Processes the messages that a stream (of topic rows) has to offer, stops, and returns the
    published status, one row per bike. A later run goes on from the checkpoint."""
    return run_published(spark, "status", latest_status(messages), current_status,
                         sorted_out(messages).where("reason IS NOT NULL"), out_dir)
