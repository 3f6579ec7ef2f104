"""Small Hadoop file-system helpers (existence and listing) for any Hadoop URI:
local paths in tests, HDFS or object stores on a cluster."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """(name, full path) of the sub-folders of ``path``; empty if it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted((st.getPath().getName(), st.getPath().toString())
                  for st in fs.listStatus(p) if st.isDirectory())


def has_entries(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one file or folder."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and len(fs.listStatus(p)) > 0


def rename(spark: SparkSession, path: str, to: str) -> None:
    """Rename a file or folder; ``to`` must not exist."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(_fs_and_path(spark, to)[1]) or not fs.rename(p, _fs_and_path(spark, to)[1]):
        raise OSError(f"could not rename {path} to {to}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made itself in this run."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)
