"""Small file-system helpers through the session's Hadoop configuration.

Paths may be local, HDFS or object-store URIs; every call goes through the Hadoop
FileSystem of the path, as Spark's own readers and writers do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder; fails when there is nothing at ``path``."""
    fs, p = _fs_path(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def replace_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file so that readers see the old text or the new, never a part."""
    jvm = spark.sparkContext._jvm
    fresh = f"{path}-{uuid.uuid4().hex[:12]}"
    write_marker(spark, fresh, text)
    options = jvm.org.apache.hadoop.fs.Options.Rename
    overwrite = spark.sparkContext._gateway.new_array(options, 1)
    overwrite[0] = options.OVERWRITE
    files, target = _fs_path(spark, path)
    source = jvm.org.apache.hadoop.fs.Path(fresh)
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(
        files.makeQualified(source), files.makeQualified(target), overwrite)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a pattern."""
    fs, p = _fs_path(spark, pattern)
    return sorted(str(s.getPath().toString()) for s in fs.globStatus(p) or [])


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return "" if line is None else str(line)
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in ``path``."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def modification_times(spark: SparkSession, path: str) -> dict[str, int]:
    """Relative file path to modification time, for every data file below ``path``."""
    fs, p = _fs_path(spark, path)
    out: dict[str, int] = {}
    if not fs.exists(p):
        return out
    it = fs.listFiles(p, True)
    root = str(fs.makeQualified(p).toString())
    while it.hasNext():
        s = it.next()
        full = str(s.getPath().toString())
        out[full[len(root):].lstrip("/")] = int(s.getModificationTime())
    return out
