"""Small file-system helpers over the Hadoop FileSystem of the session.

They work for any URI the cluster can reach (local, HDFS, object stores), so
no job depends on a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system names it, or None if it is no local or mounted folder."""
    fs, p = _fs_and_path(spark, path)
    return p.toUri().getPath() if fs.getUri().getScheme() == "file" else None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents where they are missing."""
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that readers see whole or not at all.

    The text goes to a temporary name first and is then renamed to
    ``path``, which must not exist yet; nothing is overwritten or deleted.
    """
    fs, p = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, p):
        raise RuntimeError(f"could not publish {path}")


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names of the entries of ``folder`` that start with ``prefix``."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p)
                  if st.getPath().getName().startswith(prefix))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small marker file; None when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
