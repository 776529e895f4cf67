"""Small file-system helpers over the Hadoop FileSystem of the session, so any Hadoop URI works."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def new_run_id() -> str:
    """An id that sorts after those of earlier runs."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    hpath, fs = _path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file holding ``text``; fails when the file already exists.

    The text is written under a temporary name and renamed, so a stop never leaves half a file at ``path``.
    """
    write_parts(spark, path, text, [])


def write_parts(spark: SparkSession, path: str, head: str, parts: list[str]) -> None:
    """Create a file from ``head`` and the bytes of the files ``parts`` in order, visible only when complete."""
    hpath, fs = _path(spark, path)
    if fs.exists(hpath):
        raise FileExistsError(path)
    staging = f"{path}.{uuid.uuid4().hex[:12]}.tmp"
    out = fs.create(_path(spark, staging)[0], False)
    try:
        out.write(bytearray(head.encode("utf-8")))
        for part in parts:
            source = fs.open(_path(spark, part)[0])
            try:
                spark.sparkContext._jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, 1 << 20, False)
            finally:
                source.close()
    finally:
        out.close()
    if not rename(spark, staging, path):
        raise OSError(f"cannot rename {staging} to {path}")


def read_text(spark: SparkSession, path: str) -> str:
    hpath, fs = _path(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    hsrc, fs = _path(spark, src)
    hdst, _ = _path(spark, dst)
    parent = hdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(hsrc, hdst))


def set_time(spark: SparkSession, path: str, millis: int) -> None:
    """Set when a file was last changed, which decides its turn in a stream (stores without such times ignore it)."""
    hpath, fs = _path(spark, path)
    fs.setTimes(hpath, millis, -1)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job created earlier in the same run (staging output)."""
    hpath, fs = _path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def part_files(spark: SparkSession, path: str, suffix: str) -> list[str]:
    """Data files written by Spark under ``path`` (names starting with ``part-`` and ending with ``suffix``)."""
    return [f"{path.rstrip('/')}/{n}" for n in list_names(spark, path) if n.startswith("part-") and n.endswith(suffix)]
