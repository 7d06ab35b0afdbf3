"""Shared folders and file-system helpers.

Jobs that write tables put them under the folder that the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster).  All file-system
calls go through Hadoop's ``FileSystem`` so that HDFS, object stores and local
paths behave the same.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/rarescore/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Let Spark split the code it generates for wide rows into methods that Java compiles.

    Java interprets any method of more than 8000 bytes, which is several times
    slower.  Applies to the jobs run inside the block.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "8000")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it is missing)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


def set_aside(spark: SparkSession, folder: str, name: str) -> str:
    """Move an unfinished folder to a fresh name under ``_stopped`` beside it; returns where it went."""
    fs, jpath = _fs(spark, folder)
    target = f"{folder.rsplit('/', 1)[0]}/_stopped/{name}-{uuid.uuid4().hex[:12]}"
    jtarget = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(jtarget.getParent())
    if not fs.rename(jpath, jtarget):
        raise OSError(f"could not set {folder} aside")
    return target


def rename_dir(spark: SparkSession, src: str, dst: str) -> bool:
    """Move a finished folder into place; False when ``dst`` already exists."""
    fs, jsrc = _fs(spark, src)
    jdst = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)
    if fs.exists(jdst):
        return False
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(jsrc, jdst))


def write_lines(spark: SparkSession, path: str, lines: list[str]) -> None:
    """Write a small text file."""
    fs, jpath = _fs(spark, path)
    stream = fs.create(jpath, True)
    stream.write(bytearray("".join(f"{line}\n" for line in lines).encode()))
    stream.close()


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """The lines of a small text file."""
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text.splitlines()
