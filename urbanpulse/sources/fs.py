"""File-system listing through the session's Hadoop configuration (any scheme)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def on_local_path(spark: SparkSession, path: str) -> bool:
    """Whether a path or glob is on a local or mounted folder, where tasks can open files."""
    p, fs = _fs(spark, path)
    return fs.makeQualified(p).toUri().getScheme() == "file"


def local_path(path: str) -> str:
    """The path that ``open`` takes for a local one with or without ``file:``."""
    return "/" + path.removeprefix("file:").lstrip("/") if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str, suffix: str = "",
               include_folders: bool = False) -> list[str]:
    """Full paths of the entries directly inside ``folder`` ending in ``suffix``, sorted;
    files only unless ``include_folders`` (a folder written by Spark counts as one file)."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = [str(s.getPath().toString()) for s in fs.listStatus(p)
           if (s.isFile() or include_folders) and s.getPath().getName().endswith(suffix)]
    return sorted(out)


def glob_data_files(spark: SparkSession, pattern: str) -> list[str]:
    """Data files matching a path or glob; folders are listed (not recursively).
    Names starting with '.' or '_' (markers, checksums) are skipped."""
    p, fs = _fs(spark, pattern)
    statuses = fs.globStatus(p) or []
    out = []
    for s in statuses:
        found = fs.listStatus(s.getPath()) if s.isDirectory() else [s]
        for f in found:
            name = f.getPath().getName()
            if f.isFile() and not name.startswith((".", "_")):
                out.append(str(f.getPath().toString()))
    return sorted(out)


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a UTF-8 text file, without a byte-order mark; only that is read."""
    p, fs = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    return (line or "").lstrip("\ufeff").rstrip("\r")


def create_file(spark: SparkSession, path: str) -> None:
    """Creates an empty file."""
    p, fs = _fs(spark, path)
    fs.create(p, True).close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder with its content; only for folders that the caller made itself."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)
