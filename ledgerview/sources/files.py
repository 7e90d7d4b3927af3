"""File-system listing through Hadoop's FileSystem API.

Listing runs on the Spark driver against whatever storage the path names
(local disk, HDFS, object stores), the same way Spark's own readers resolve
paths. Only names and sizes pass through here, never table data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# For stored tables; takes about a third less space than Spark's default.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Entry:
    name: str
    path: str
    is_dir: bool


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[Entry]:
    """Direct children of a folder, sorted by name; empty if it is missing."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    entries = [
        Entry(
            name=status.getPath().getName(),
            path=status.getPath().toString(),
            is_dir=bool(status.isDirectory()),
        )
        for status in fs.listStatus(hpath)
    ]
    return sorted(entries, key=lambda e: e.name)


def largest_file(df: DataFrame) -> int:
    """Bytes of the largest file that ``df`` reads; 0 without files."""
    jvm = df.sparkSession.sparkContext._jvm
    conf = df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name)) for name in df.inputFiles()]
    return max((path.getFileSystem(conf).getFileStatus(path).getLen() for path in paths), default=0)


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file whose name says it all, with its parent folders; one already there stays."""
    fs, hpath = _fs_and_path(spark, path)
    fs.createNewFile(hpath)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging only)."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
