"""Existence and listing checks on any Hadoop-compatible file system
(local, HDFS, object stores), through the session's Hadoop configuration."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob pattern in which a Spark write has finished."""
    fs, p = _fs(spark, f"{pattern}/_SUCCESS")
    return sorted(str(f.getPath().getParent()) for f in fs.globStatus(p) or [])


def is_empty(spark: SparkSession, path: str) -> bool:
    """True when ``path`` does not exist or is a folder with no entries."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return True
    return len(fs.listStatus(p)) == 0


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a progress record) that must not exist yet.

    The text goes to a uniquely named temporary file first and is renamed
    into place, so a reader sees either no record or the complete one.
    Nothing is ever deleted or overwritten.
    """
    import uuid
    fs, p = _fs(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise OSError(f"could not record {path}")


def read_texts(spark: SparkSession, folder: str, suffix: str = ".json") -> list[str]:
    """Contents of the small text files in ``folder`` ending with ``suffix``."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    texts = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not name.endswith(suffix):
            continue
        stream = fs.open(status.getPath())
        try:
            reader = jvm.java.io.BufferedReader(
                jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            texts.append("\n".join(lines))
        finally:
            stream.close()
    return texts
