"""Bronze-layer ingestion with Structured Streaming.

A dataset description (a plain dict) names a source and where its rows land:

    {"name": "trips", "source": "files" | "image" | "kafka" | "stream",
     "format": "csv", "landing_path": "...", "options": {...}, "schema": "...",
     "datasource": "bikes", "dataset": "trips", "layer": "bronze",
     "mode": "planned" | "continuous", "trigger_interval": "1 minute",
     "incremental": False, "partition_columns": [], "query_name": "..."}

Each dataset becomes one checkpointed streaming query appending Parquet files
under ``bronze_path/datasource/dataset``. ``planned`` drains what has landed
and stops (``availableNow``); ``continuous`` runs micro-batches on an
interval. The checkpoint makes restarts exactly-once: files or offsets already
committed are never written again.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

DEFAULT_TRIGGER_INTERVAL = "1 minute"

# Characters removed from column names; a space becomes an underscore.
REMOVED_NAME_CHARS = [",", ";", "{", "}", "(", ")", "=", "\t", "\n"]


class ColumnNameCollision(ValueError):
    """Two columns have the same name once cleaned."""


def clean_name(name: str) -> str:
    out = name.replace(" ", "_")
    for ch in REMOVED_NAME_CHARS:
        out = out.replace(ch, "")
    return out


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Renames top-level columns by position to their cleaned names (nested fields
    untouched); raises ColumnNameCollision when two cleaned names clash."""
    names = [clean_name(c) for c in df.columns]
    seen = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ColumnNameCollision(f"{seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.toDF(*names)


def add_lineage(df: DataFrame, from_files: bool = True) -> DataFrame:
    """Appends ``ingestion_date`` (timestamp of the micro-batch) and ``source_file``
    (full URI of the file a row came from; NULL for message streams)."""
    source = F.col("_metadata.file_path") if from_files else F.lit(None).cast("string")
    return df.withColumns({"ingestion_date": F.current_timestamp(), "source_file": source})


# --- sources -------------------------------------------------------------------------

def stream_files(spark: SparkSession, path: str, fmt: str = "csv", schema=None,
                 options: dict | None = None) -> DataFrame:
    """New files of a landing folder as a stream; every reader option passes through."""
    reader = spark.readStream.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def stream_images(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """Image files of a landing folder as decoded ``image`` rows, streamed."""
    from pyspark.ml.image import ImageSchema
    return stream_files(spark, path, "image", ImageSchema.imageSchema, options)


# Kafka options accepted with dots or underscores.
_KAFKA_KEYS = {
    "bootstrap_servers": "kafka.bootstrap.servers",
    "security_protocol": "kafka.security.protocol",
    "sasl_mechanism": "kafka.sasl.mechanism",
    "sasl_jaas_config": "kafka.sasl.jaas.config",
    "starting_offsets": "startingOffsets",
}


def kafka_options(options: dict) -> dict:
    """Maps dataset options to Kafka reader options; both dotted and underscored
    spellings are accepted, and the start defaults to ``latest``."""
    out = {"startingOffsets": "latest"}
    for k, v in options.items():
        key = _KAFKA_KEYS.get(k.replace(".", "_"), k)
        out[key] = v
    return out


def stream_topics(spark: SparkSession, topic_pattern: str, options: dict) -> DataFrame:
    """Kafka topics matching ``topic_pattern``; needs the Kafka connector on the classpath."""
    reader = spark.readStream.format("kafka").option("subscribePattern", topic_pattern)
    for k, v in kafka_options(options).items():
        reader = reader.option(k, v)
    return reader.load()


def subscribe(df: DataFrame, topic_pattern: str) -> DataFrame:
    """Rows of topics whose whole name matches ``topic_pattern``, for message rows
    that arrive by another route than the Kafka source (landed files, tests)."""
    return df.where(F.col("topic").rlike(f"^(?:{topic_pattern})$"))


def decode_text_messages(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Key and value bytes as UTF-8 text; every other column dropped."""
    return df.select(F.col(key).cast("string").alias("key"),
                     F.col(value).cast("string").alias("value"))


def strip_frame(value: Column, header_bytes: int = 5) -> Column:
    """Message body after the registry frame (magic byte and 4-byte schema id)."""
    return F.substring(value, header_bytes + 1, 2 ** 31 - 1)


# --- sinks ---------------------------------------------------------------------------

def dataset_path(bronze_path: str, dataset: dict) -> str:
    return f"{bronze_path.rstrip('/')}/{dataset['datasource']}/{dataset['dataset']}"


def checkpoint_path(bronze_path: str, dataset: dict) -> str:
    return (f"{bronze_path.rstrip('/')}/_checkpoints/{dataset['datasource']}/"
            f"{dataset['dataset']}")


def run_date(spark: SparkSession) -> datetime.date:
    """Today in the session time zone, fixed once for a run."""
    return spark.sql("SELECT current_date() AS d").first()["d"]


def partition_by_ingest_date(df: DataFrame, day: datetime.date) -> DataFrame:
    """Adds the run's ``year``, ``month`` and ``day`` as partition columns."""
    return df.withColumns({"year": F.lit(day.year), "month": F.lit(day.month),
                           "day": F.lit(day.day)})


def write_bronze(df: DataFrame, dataset: dict, bronze_path: str,
                 partition_columns: list[str] | None = None) -> StreamingQuery:
    """Starts the checkpointed append of ``df`` to the dataset's bronze folder."""
    layer = dataset.get("layer", "bronze")
    if layer != "bronze":
        raise ValueError(f"only the bronze layer is written here, not {layer!r}")
    writer = (df.writeStream.format(dataset.get("sink_format", "parquet"))
              .outputMode("append")
              .option("checkpointLocation", checkpoint_path(bronze_path, dataset))
              .queryName(dataset.get("query_name",
                                     f"bronze_{dataset['datasource']}_{dataset['dataset']}")))
    for k, v in dataset.get("sink_options", {}).items():
        writer = writer.option(k, v)
    if partition_columns:
        writer = writer.partitionBy(*partition_columns)
    if dataset.get("mode", "planned") == "continuous":
        writer = writer.trigger(
            processingTime=dataset.get("trigger_interval", DEFAULT_TRIGGER_INTERVAL))
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start(dataset_path(bronze_path, dataset))


# --- the job -------------------------------------------------------------------------

def open_source(spark: SparkSession, dataset: dict) -> tuple[DataFrame, bool]:
    """The dataset's streaming DataFrame and whether its rows come from files."""
    source = dataset.get("source", "files")
    if source == "image":
        return stream_images(spark, dataset["landing_path"], dataset.get("options")), True
    if source == "kafka":
        raw = stream_topics(spark, dataset["topic_pattern"], dataset.get("options", {}))
        return raw, False
    if source == "stream":
        return dataset["stream"], False
    return stream_files(spark, dataset["landing_path"], dataset.get("format", "csv"),
                        dataset.get("schema"), dataset.get("options")), True


def bronze_frame(spark: SparkSession, dataset: dict, day: datetime.date | None = None
                 ) -> tuple[DataFrame, list[str]]:
    """Source, decoding, lineage and column cleaning of one dataset, plus its
    partition columns."""
    df, from_files = open_source(spark, dataset)
    if not from_files:
        if dataset.get("topic_pattern") and dataset.get("source") == "stream":
            df = subscribe(df, dataset["topic_pattern"])
        decoder = dataset.get("decoder")
        df = decoder(df) if decoder is not None else decode_text_messages(df)
    df = sanitize_columns(add_lineage(df, from_files))
    parts = list(dataset.get("partition_columns") or [])
    if dataset.get("incremental"):
        df = partition_by_ingest_date(df, day or run_date(spark))
        parts = ["year", "month", "day"] + parts
    return df, parts


def ingest_dataset(spark: SparkSession, dataset: dict, bronze_path: str) -> StreamingQuery:
    df, parts = bronze_frame(spark, dataset)
    return write_bronze(df, dataset, bronze_path, parts)


def ingest_datasets(spark: SparkSession, datasets: list[dict], bronze_path: str,
                    wait: bool = True) -> list[StreamingQuery]:
    """Starts one query per dataset, planned (drain-and-stop) ones first; waits for
    the planned ones when ``wait``. Returns every query handle."""
    ordered = sorted(datasets, key=lambda d: d.get("mode", "planned") == "continuous")
    handles = []
    for ds in ordered:
        q = ingest_dataset(spark, ds, bronze_path)
        handles.append(q)
        if wait and ds.get("mode", "planned") != "continuous":
            q.awaitTermination()
    return handles


def read_bronze(spark: SparkSession, bronze_path: str, dataset: dict,
                merge_schema: bool = False) -> DataFrame:
    return (spark.read.option("mergeSchema", str(merge_schema).lower())
            .parquet(dataset_path(bronze_path, dataset)))

