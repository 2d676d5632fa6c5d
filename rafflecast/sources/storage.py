"""Small file operations on the cluster's shared storage, through Hadoop's FileSystem API.

Works for any store Spark can write to (local disk, HDFS, object stores), unlike
``os`` calls, which only see the driver's local disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds any entry that is not hidden (``_`` or ``.`` prefix)."""
    return any(not n.startswith(("_", ".")) for n in list_names(spark, path))


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst``; atomic on HDFS and local disk."""
    fs, p = _fs(spark, src)
    return bool(fs.rename(p, spark._jvm.org.apache.hadoop.fs.Path(dst)))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def set_modified(spark: SparkSession, path: str, seconds: int) -> None:
    """Date the file at ``path`` to ``seconds`` since 1970."""
    fs, p = _fs(spark, path)
    fs.setTimes(p, seconds * 1000, -1)
