"""Readers for landed files: JSON arrays, quoted CSV listings and raw tables."""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from urbanpulse.sources.fs import exists, first_line, glob_data_files, list_files

# Columns and types of the lodging listings file.
LISTINGS_SCHEMA = (
    "id bigint, name string, longitude double, latitude double, neighbourhood_cleansed string, "
    "neighbourhood_group_cleansed string, room_type string, bedrooms double, bathrooms double, "
    "beds double, price string, number_of_reviews int, review_scores_rating double"
)


def empty_text_to_null(df: DataFrame) -> DataFrame:
    """Empty strings in string columns become NULL."""
    return df.withColumns({
        f.name: F.when(F.col(f.name) != "", F.col(f.name))
        for f in df.schema.fields if isinstance(f.dataType, StringType)
    })


def read_listings_csv(spark: SparkSession, path: str, schema: str = LISTINGS_SCHEMA) -> DataFrame:
    """Comma-separated listings with a header, double-quoted fields that may hold
    commas, doubled quotes and line breaks; typed by ``schema``; empty text is NULL.

    Multi-line CSV is split across tasks by file, not within a file.
    """
    df = (spark.read.option("header", True).option("multiLine", True)
          .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
          .schema(schema).csv(path))
    return empty_text_to_null(df)


def read_json_array_file(spark: SparkSession, path: str) -> DataFrame:
    """One row per element of a file holding one top-level JSON array."""
    return spark.read.option("multiLine", True).json(path)


def load_json_folder(spark: SparkSession, json_dir: str, raw_dir: str) -> DataFrame:
    """Loads every ``<name>.json`` in ``json_dir`` into the raw table ``raw_dir/<name>``,
    skipping tables that already exist there (they keep their content).

    Returns (table_name, rows) for the tables loaded by this run, counted
    from the written tables.
    """
    loaded = []
    for path in list_files(spark, json_dir, ".json", include_folders=True):
        name = path.rstrip("/").rsplit("/", 1)[-1][: -len(".json")]
        target = f"{raw_dir.rstrip('/')}/{name}"
        if exists(spark, target):
            continue
        read_json_array_file(spark, path).write.mode("errorifexists").parquet(target)
        loaded.append((name, target))
    if not loaded:
        return spark.createDataFrame([], "table_name string, rows bigint")
    counts = [spark.read.parquet(t).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(n).alias("table_name"), "rows") for n, t in loaded]
    return reduce(DataFrame.unionByName, counts)


def read_csv_by_name(spark: SparkSession, folder: str, columns: list[str],
                     sep: str = ",") -> DataFrame:
    """Text columns ``columns`` of every ``.csv`` file in a folder, found by the names in each
    file's own header, plus ``source_member``, the file's name.

    Spark binds CSV columns by position, so files are read together only if their headers agree.
    Columns that a file lacks are NULL. Fields may be quoted and hold separators, doubled quotes
    and line breaks. A folder named like a file, as Spark writes it, counts as that file.
    """
    headers: dict[tuple, list[str]] = {}
    for entry in list_files(spark, folder, ".csv", include_folders=True):
        parts = glob_data_files(spark, entry)
        if parts:
            names = next(csv.reader([first_line(spark, parts[0])], delimiter=sep), [])
            headers.setdefault(tuple(x.strip() for x in names), []).append(entry)
    member = F.regexp_extract("_metadata.file_path", r"/([^/]+\.csv)(?:/[^/]*)?$", 1)
    tables = []
    for header, entries in headers.items():
        schema = StructType([StructField(f"c{i}", StringType()) for i in range(len(header))])
        rows = spark.read.schema(schema).options(
            header=True, enforceSchema=True, multiLine=True, sep=sep, quote='"', escape='"').csv(entries)
        found = [F.col(f"c{header.index(c)}") if c in header else F.lit(None).cast("string")
                 for c in columns]
        tables.append(rows.select(*(x.alias(c) for x, c in zip(found, columns)),
                                  member.alias("source_member")))
    if not tables:
        return spark.createDataFrame([], StructType(
            [StructField(c, StringType()) for c in (*columns, "source_member")]))
    return reduce(DataFrame.union, tables)
