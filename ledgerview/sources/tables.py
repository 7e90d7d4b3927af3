"""Reading raw extract tables with their declared schemas.

A folder of extracts holds one file (or one folder of part files) per table.
Tables are always read with the schema declared in ``ledgerview.schemas``;
nothing is inferred, so a scan costs one pass and column pruning and filter
pushdown reach the files.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerview.schemas import EXTRA_SCHEMAS, RAW_SCHEMAS
from ledgerview.sources.files import list_children

# Readers by file extension. Comma-separated text keeps the options that make
# a written extract read back unchanged (see sources.csv_extracts).
_READERS = ("parquet", "csv")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table of a folder, stored as ``<name>.parquet`` or ``<name>.csv``.

    Either may be a file or a folder of part files. A missing table, one that is
    there twice and one in another format are errors.
    """
    found = discover_tables(spark, folder, (name,))
    if name not in found:
        raise FileNotFoundError(f"no table {name!r} in {folder}")
    return _read_file(spark, *found[name], name)


def read_tables(
    spark: SparkSession, folder: str, names: list[str] | tuple[str, ...]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in names}


def _read_file(spark: SparkSession, path: str, fmt: str, name: str) -> DataFrame:
    schema = (RAW_SCHEMAS | EXTRA_SCHEMAS)[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    from ledgerview.sources.csv_extracts import read_csv_table

    return read_csv_table(spark, path, name)


def discover_tables(
    spark: SparkSession, folder: str, names: Collection[str] = RAW_SCHEMAS
) -> dict[str, tuple[str, str]]:
    """Map table name to (path, format) for the direct children of a folder.

    The table name is the file name without its extension; ``.csv.gz`` counts as
    one. Names starting with '.' or '_' (hidden files, commit markers) are skipped,
    as are files of tables that are not in ``names``. Two files naming the same
    table are an error rather than one silently replacing the other, and so is a
    file of another format under the name of a table.
    """
    found: dict[str, tuple[str, str]] = {}
    for entry in list_children(spark, folder):
        if entry.name.startswith((".", "_")):
            continue
        file_name = entry.name.replace(".csv.gz", ".csv")  # Spark unpacks it while reading
        stem, dot, ext = file_name.rpartition(".")
        if not dot:
            stem, ext = file_name, ""
        if stem not in names:
            continue
        if ext.lower() not in _READERS:
            raise ValueError(f"{entry.path} names table {stem!r} but is neither .parquet nor .csv")
        if stem in found:
            raise ValueError(
                f"two files name table {stem!r}: {found[stem][0]} and {entry.path}"
            )
        found[stem] = (entry.path, ext.lower())
    return found


def load_folder(
    spark: SparkSession, folder: str, register: bool = True
) -> dict[str, DataFrame]:
    """Read every declared table in a folder and register it as a view."""
    frames = {
        name: _read_file(spark, path, fmt, name)
        for name, (path, fmt) in discover_tables(spark, folder).items()
    }
    if register:
        for name, df in frames.items():
            df.createOrReplaceTempView(name)
    return frames


def load_summary(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """One row per loaded table: name, all rows counted, declared columns.

    The counts of all tables run as one Spark job over a union of
    single-row aggregates.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count").cast("bigint").alias("row_count"),
            F.lit(len(RAW_SCHEMAS[name].fields)).cast("int").alias("column_count"),
        )
        for name, df in sorted(frames.items())
    ]
    if not parts:
        return spark.createDataFrame(
            [], "table_name string, row_count bigint, column_count int"
        )
    return reduce(DataFrame.unionByName, parts)
