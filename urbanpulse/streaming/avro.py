"""Framed Avro message values: registry frame stripped, body decoded with a given schema.

Decoding needs the spark-avro module on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.streaming.bronze import strip_frame


def spark_avro_available(spark: SparkSession) -> bool:
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(
            "org.apache.spark.sql.avro.AvroDataToCatalyst")
        return True
    except Exception:
        return False


def decode_avro_messages(df: DataFrame, schema_json: str, key: str = "key",
                         value: str = "value", frame_bytes: int = 5) -> DataFrame:
    """Bus rows with ``value`` decoded after its frame, ``key`` as text, the other
    columns kept and ``_ingested_at`` added."""
    from pyspark.sql.avro.functions import from_avro

    record = from_avro(strip_frame(F.col(value), frame_bytes), schema_json,
                       {"mode": "PERMISSIVE"})
    others = [c for c in df.columns if c not in (key, value)]
    return df.select(F.col(key).cast("string").alias("key"), record.alias("value"), *others,
                     F.current_timestamp().alias("_ingested_at"))
