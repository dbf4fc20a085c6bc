"""Rows of CSV members inside landed ZIP archives.

Spark has no ZIP codec, so archives are listed with the ``binaryFile`` source
(one archive per row, spread over tasks by file) and opened inside the task
with ``mapInArrow``; members are decoded as UTF-8 with bad bytes replaced,
parsed with the csv module and yielded in bounded chunks. Everything after
that (typing, cleaning) is Spark expressions.

Archives on a local or mounted path are read in place, a piece at a time. Only
Spark can open other stores, and it hands over whole files, so there each
archive has to fit in a task's memory.
"""

from __future__ import annotations

import csv
import io
import zipfile
from itertools import islice, zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from urbanpulse.sources.fs import local_path, on_local_path

# Few enough to stay in the processor's cache while they are turned into columns.
CHUNK_ROWS = 1000


def _is_csv_member(name: str) -> bool:
    base = name.rsplit("/", 1)[-1]
    return (not name.endswith("/") and "__MACOSX" not in name and not base.startswith("._")
            and base.lower().endswith(".csv"))


def _member_rows(columns: list[str], sep: str):
    """The function run on executors: archive rows in, CSV rows (as text) out."""
    out_cols = list(columns) + ["source_member", "archive_path"]

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                path, *content = (values[row].as_py() for values in batch.columns)
                with zipfile.ZipFile(io.BytesIO(*content) if content else local_path(path)) as zf:
                    for info in zf.infolist():
                        if not _is_csv_member(info.filename):
                            continue
                        member = info.filename.rsplit("/", 1)[-1]
                        with zf.open(info) as raw:
                            text = io.TextIOWrapper(raw, encoding="utf-8", errors="replace",
                                                    newline="")
                            reader = csv.reader(text, delimiter=sep)
                            header = next(reader, None)
                            if header is None:
                                continue
                            header = [h.strip().lstrip("\ufeff") for h in header]
                            index = {h: i for i, h in enumerate(header)}
                            picks = [index.get(c) for c in columns]
                            filled = filter(any, reader)  # lines with at least one value
                            while chunk := list(islice(filled, CHUNK_ROWS)):
                                # Turned into columns at once; short lines end in NULLs.
                                fields = dict(enumerate(zip_longest(*chunk)))
                                absent = [None] * len(chunk)
                                yield pa.RecordBatch.from_arrays(
                                    [pa.array(fields.get(i, absent), pa.string()) for i in picks]
                                    + [pa.repeat(x, len(chunk)) for x in (member, path)], out_cols)
    return run


def read_zipped_csv(spark: SparkSession, path_glob: str | list[str], columns: list[str],
                    sep: str = ";") -> DataFrame:
    """Text columns ``columns`` (selected by header name, NULL when a member lacks
    one) of every CSV member of every archive matching ``path_glob``, plus
    ``source_member`` and ``archive_path``. Blank lines and ``__MACOSX`` entries
    are skipped."""
    paths = [path_glob] if isinstance(path_glob, str) else path_glob
    in_place = all(on_local_path(spark, p) for p in paths)
    archives = spark.read.format("binaryFile").load(paths).select(
        "path", *([] if in_place else ["content"]))
    schema = ", ".join(f"`{c}` string" for c in columns) + \
        ", source_member string, archive_path string"
    return archives.mapInArrow(_member_rows(columns, sep), schema)
