"""Comma-separated extract files with a header row.

Extracts delivered as text are read with the table's declared schema, never
inferred, with the options that keep every value as written:

- fields may be quoted with ``"``, and a quote inside a quoted field is
  doubled; quoted fields may hold commas and line breaks (``multiLine``);
- an empty unquoted field is null, a quoted empty field ``""`` is an empty
  string;
- leading and trailing blanks are kept, so are leading zeros of text ids;
- timestamps are ISO text (``1997-01-31T08:15:00``, time and fraction optional) or
  month first (``1/31/1997 8:15``, 24-hour time optional).

A row that does not fit the schema is never dropped silently: the default
``malformed="fail"`` stops the read with Spark's error naming the row, and
``malformed="keep"`` keeps it with nulls and its raw text in
``_corrupt_record`` for inspection. Spark converts only the columns a query
uses, so a value is checked only when its column is read.

Tables without text columns cannot hold a line break, and producers may rule them out for
others (``line_breaks=False``): such files are read line by line and Spark splits
every large file into parts of ``spark.sql.files.maxPartitionBytes`` read side by side.
With ``multiLine`` it would read each file in one task, since a record may span lines.
Extracts with a file larger than one such part are therefore read as lines, too, and put
together again to records: the quotes before a part tell whether it begins inside a field.
Several smaller files are faster to read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerview.functions.expressions import DATE_TEXT_FORMATS
from ledgerview.schemas import EXTRA_SCHEMAS, RAW_SCHEMAS
from ledgerview.sources.files import largest_file

CORRUPT_COLUMN = "_corrupt_record"

# Unquoted empty fields are parsed to this marker and then read as null,
# while a quoted empty field stays an empty string.
_NULL_MARKER = "\u0001"

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    **_COMMON,
    "nullValue": _NULL_MARKER,
    "emptyValue": "",
    # Every layout is an optional part of one pattern; a value fits one of them.
    "timestampNTZFormat": "".join(f"[{layout}]" for layout in DATE_TEXT_FORMATS),
}
WRITE_OPTIONS = {**_COMMON, "nullValue": "", "emptyValue": '""', "lineSep": "\n"}


def _records(lines: DataFrame) -> DataFrame:
    """The records (``value``) of text files without their headers, each part of a file read by its own task.

    A line ends a record if the quotes before its end are even in number. Records that reach
    over the end of a part are joined from their pieces, of which a part has two at most.
    """
    lines = lines.select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    odd: dict[tuple[str, int], int] = {}  # whether a part begins inside a field; one entry per part
    last, total = None, 0
    for part in sorted(lines.groupBy("file", "start").agg(F.sum(quotes).alias("n")).collect()):
        last, total = part["file"], total if part["file"] == last else 0
        odd[part["file"], part["start"]] = total % 2
        total += part["n"]

    def rows_of(value: list[str], part: tuple[str, int], place: int) -> pa.RecordBatch:
        n = len(value)
        columns = [pa.array(value, pa.string()), pa.array([part[0]] * n, pa.string())]
        columns += [pa.array([part[1]] * n, pa.int64()), pa.array([place] * n, pa.int32())]
        return pa.RecordBatch.from_arrays(columns, ["value", "file", "start", "place"])

    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, text, head = None, [], False  # lines of the open record, and whether it began in an earlier part
        inside, header = 0, 0

        for batch in batches:
            files, starts = batch.column("file").dictionary_encode(), batch.column("start").to_numpy()
            cuts = np.flatnonzero((np.diff(starts) != 0) | (np.diff(files.indices.to_numpy()) != 0)) + 1
            for at, to in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
                if at == to:
                    continue
                key = (files[at].as_py(), int(starts[at]))
                if key != part:
                    if text:
                        yield rows_of(["\n".join(text)], part, 0 if head else 1)
                    part, text, head, inside = key, [], bool(odd[key]), odd[key]
                    header = int(key[1] == 0)
                values = batch.column("value").slice(at, to - at)
                state = (inside + np.cumsum(pc.count_substring(values, '"').to_numpy())) % 2
                inside = int(state[-1])
                ends = np.flatnonzero(state == 0) + 1
                values = values.to_pylist()
                if not len(ends):
                    text += values
                    continue
                text += values[: ends[0]]
                if head:
                    yield rows_of(["\n".join(text)], part, 0)
                    head = False
                    whole = []
                else:
                    whole = ["\n".join(text)]
                whole += ["\n".join(values[i:j]) if j - i > 1 else values[i] for i, j in zip(ends[:-1].tolist(), ends[1:].tolist())]
                text = values[ends[-1] :]
                whole, header = whole[header:], 0
                yield rows_of(whole, key, -1)
        if text:
            yield rows_of(["\n".join(text)], part, 0 if head else 1)

    joined = lines.mapInArrow(join_lines, "value string, file string, start bigint, place int")
    # Place 1 begins a record at the end of a part, place 0 goes on with it in a later one.
    in_file = Window.partitionBy("file").orderBy("start", "place")
    pieces = joined.where("place >= 0").withColumn("record", F.sum("place").over(in_file))
    across = pieces.groupBy("file", "record").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("start", "place", "value")))["value"], "\n").alias("value")
    )
    return joined.where("place < 0").select("value").unionByName(across.select("value"))


def read_csv_table(
    spark: SparkSession,
    path: str,
    name: str,
    malformed: str = "fail",
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read the extract files at ``path`` as table ``name`` (declared schema).

    ``line_breaks=False`` promises that no field holds a line break; a record that
    breaks the promise is read as two malformed rows. By default only tables with text
    columns may hold any.
    """
    schema = (RAW_SCHEMAS | EXTRA_SCHEMAS)[name]
    if line_breaks is None:
        line_breaks = any(isinstance(f.dataType, T.StringType) for f in schema)
    if malformed == "fail":
        options = {"mode": "FAILFAST"}
    elif malformed == "keep":
        schema = T.StructType([*schema.fields, T.StructField(CORRUPT_COLUMN, T.StringType(), True)])
        options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}
    else:
        raise ValueError(f"malformed must be 'fail' or 'keep', not {malformed!r}")
    if line_breaks:
        lines = spark.read.text(path, lineSep="\n")
        if largest_file(lines) > spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes():
            records = _records(lines).select(F.regexp_replace("value", "\r$", "").alias("value"))
            row = F.from_csv("value", schema.simpleString(), READ_OPTIONS | options)
            return records.where(F.col("value") != "").select(row.alias("row")).select("row.*")
    reader = spark.read.options(**READ_OPTIONS, **options).option("multiLine", str(line_breaks).lower())
    return reader.schema(schema).csv(path)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as comma-separated extract files that read back unchanged."""
    df.write.options(**WRITE_OPTIONS).mode("errorifexists").csv(path)


def roundtrip_differences(
    name: str, original: DataFrame, read_back: DataFrame
) -> DataFrame:
    """One row: table_name, rows_read and the size of the two-way multiset difference.

    Both sides are stacked with a weight of +1 (read) or -1 (original) and
    grouped by every column: a distinct row's summed weight is how many more
    times it was read than it exists, so the absolute weights add up to the
    rows missing plus the rows extra, with one shuffle. Rows kept as
    malformed carry their raw text and never cancel an original row.
    """
    columns = original.columns
    if CORRUPT_COLUMN in read_back.columns:
        read_rows = read_back.select(*columns, CORRUPT_COLUMN)
        original = original.withColumn(CORRUPT_COLUMN, F.lit(None).cast("string"))
    else:
        read_rows = read_back.select(*columns)
    stacked = read_rows.withColumn("w", F.lit(1)).unionByName(original.withColumn("w", F.lit(-1)))
    per_row = stacked.groupBy(*read_rows.columns).agg(
        F.sum(F.when(F.col("w") > 0, 1).otherwise(0)).alias("read"),
        F.sum("w").alias("excess"),
    )
    return per_row.agg(
        F.coalesce(F.sum("read"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum(F.abs("excess")), F.lit(0)).cast("bigint").alias("mismatched_rows"),
    ).select(F.lit(name).alias("table_name"), "rows_read", "mismatched_rows")
