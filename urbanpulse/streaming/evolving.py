"""CSV ingestion whose headers gain columns over time.

CSV binds columns by position, so a file may only be read with a schema that was made for its own
header. The stream therefore carries file names, not rows: for exactly the files of a micro-batch,
and no file that lands meanwhile, the headers are read, the dataset's stored schema is widened by
columns it lacks (never narrowed) and saved under its ``_schema`` folder, and each file is read
with the part of it that its header names. Columns a file lacks are NULL.

Every header must be a prefix of the dataset's columns. A file that names them in another order is
refused: its name and header go to the ``_refused`` folder, and its rows nowhere. Each micro-batch
has a folder of its own, so one that is repeated after a failure replaces what it had written.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import types as T

from urbanpulse.sources.fs import exists, first_line
from urbanpulse.streaming import bronze as B


#: Files of one micro-batch; their names and first lines pass through the driver.
FILES_PER_BATCH = 1000
BATCH_COLUMN = "ingest_batch"
#: Lines of a file among which one with text in its new columns is looked for.
FIRST_LINES = 20
#: Reader options with which a line by itself may be read otherwise than within its file.
OPTIONS_BEYOND_LINES = {"multiline", "linesep", "encoding", "charset", "samplingratio"}


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r.value for r in spark.read.text(path).collect())


def schema_path(bronze_path: str, dataset: dict) -> str:
    return f"{B.dataset_path(bronze_path, dataset)}/_schema/schema.json"


def headers_of(spark: SparkSession, files: list[str], sep: str) -> dict[tuple, list[str]]:
    """Distinct headers of the files and the files carrying each."""
    groups: dict[tuple, list[str]] = {}
    for path in files:
        groups.setdefault(tuple(first_line(spark, path).split(sep)), []).append(path)
    return groups


def widen_schema(stored: T.StructType | None, headers: dict[tuple, list[str]],
                 infer) -> tuple[T.StructType, list[tuple]]:
    """The stored schema plus new columns, in header order, and the headers that do not fit it.

    ``infer`` gives the schema of some files, of which only the given columns are new. Shorter
    headers come first, so of two that disagree the longer one is refused.
    """
    fields = list(stored.fields) if stored is not None else []
    refused = []
    for header in sorted(headers, key=lambda x: (len(x), x)):
        names = [f.name for f in fields]
        if list(header[:len(names)]) != names[:len(header)] or len(set(header)) < len(header):
            refused.append(header)
        elif len(header) > len(names):
            inferred = infer(headers[header], header[len(names):])
            fields += [T.StructField(c, inferred[c].dataType, True) for c in header[len(names):]]
    return T.StructType(fields), refused


def _read_lines(spark: SparkSession, reader: DataFrameReader, lines: list[str]) -> DataFrame:
    """Lines of CSV read like a file. From an RDD they would pass through Python on the executors."""
    texts = spark.sparkContext._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(reader._jreader.csv(spark._jsparkSession.createDataset(lines, texts)), spark)


def infer_schema(spark: SparkSession, files: list[str], options: dict[str, str],
                 columns: list[str]) -> T.StructType:
    """The schema of CSV files that share a header; ``columns`` have their types by all rows.

    One value that is text makes its column text, whatever the other rows hold. So if a single line
    has text in all of ``columns``, their types are known; otherwise every row is read.
    """
    reader = spark.read.options(**options, inferSchema="true")
    if not OPTIONS_BEYOND_LINES & {x.lower() for x in options}:
        lines = [r.value for r in spark.read.text(files[0]).head(FIRST_LINES)]
        fullest = max(lines[1:], key=len, default="")
        one = _read_lines(spark, reader, [*lines[:1], fullest])
        row = one.first()
        if row and all(row[c] and one.schema[c].dataType == T.StringType() for c in columns):
            return one.schema
    return reader.csv(files).schema


def apply_hints(schema: T.StructType, hints: dict[str, str]) -> T.StructType:
    return T.StructType([
        T.StructField(f.name, T._parse_datatype_string(hints[f.name]), True)
        if f.name in hints else f for f in schema.fields])


def land_files(spark: SparkSession, files: list[str], dataset: dict, bronze_path: str,
               batch_id: int) -> None:
    """Writes the rows of one micro-batch's files and notes the files it refuses."""
    options = dict(dataset.get("options", {}), header="true")
    path = schema_path(bronze_path, dataset)
    stored = (T.StructType.fromJson(json.loads(_read_text(spark, path)))
              if exists(spark, path) else None)
    headers = headers_of(spark, files, options.get("sep", ","))
    hints = dataset.get("schema_hints", {})
    schema, refused = widen_schema(stored, headers, lambda some, new: infer_schema(
        spark, some, options, [c for c in new if c not in hints]))
    schema = apply_hints(schema, hints)
    if schema != stored and schema.fields:
        _write_text(spark, path, schema.json())
    target = B.dataset_path(bronze_path, dataset)
    accepted = [spark.read.options(**options).schema(T.StructType(schema.fields[:len(header)]))
                .csv(some) for header, some in headers.items() if header not in refused]
    if accepted:
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                      [B.sanitize_columns(B.add_lineage(x)) for x in accepted])
        rows.write.mode("overwrite").parquet(f"{target}/{BATCH_COLUMN}={batch_id}")
    if refused:
        rows = [(file, list(header)) for header in refused for file in headers[header]]
        (spark.createDataFrame(rows, "source_file string, header array<string>")
         .write.mode("overwrite").parquet(f"{target}/_refused/{BATCH_COLUMN}={batch_id}"))


def ingest_evolving(spark: SparkSession, dataset: dict, bronze_path: str):
    """One run of an evolving CSV dataset on its checkpoint. Returns the query handle (awaited
    when planned)."""
    # Contents are not read where only paths are asked for.
    names = (spark.readStream.format("binaryFile").option("maxFilesPerTrigger", FILES_PER_BATCH)
             .schema("path string, modificationTime timestamp, length long, content binary")
             .load(dataset["landing_path"]).select("path"))

    def land(batch: DataFrame, batch_id: int) -> None:
        land_files(spark, [r.path for r in batch.collect()], dataset, bronze_path, batch_id)

    continuous = dataset.get("mode", "planned") == "continuous"
    trigger = ({"processingTime": dataset.get("trigger_interval", B.DEFAULT_TRIGGER_INTERVAL)}
               if continuous else {"availableNow": True})
    query = (names.writeStream.foreachBatch(land).trigger(**trigger)
             .option("checkpointLocation", B.checkpoint_path(bronze_path, dataset))
             .queryName(f"bronze_{dataset['datasource']}_{dataset['dataset']}").start())
    if not continuous:
        query.awaitTermination()
    return query


def read_evolving(spark: SparkSession, bronze_path: str, dataset: dict) -> DataFrame:
    """The bronze table of an evolving dataset, read with merged schemas."""
    return B.read_bronze(spark, bronze_path, dataset, merge_schema=True).drop(BATCH_COLUMN)


def refused_files(spark: SparkSession, bronze_path: str, dataset: dict) -> DataFrame:
    """(source_file, header) of the files that were refused; there must have been one."""
    return spark.read.parquet(f"{B.dataset_path(bronze_path, dataset)}/_refused").drop(BATCH_COLUMN)
