"""Incremental merge of order extracts into a keyed table, one load day at a time.

Extract rows are batched by the calendar day of ``loadedat`` and applied in
day order to a table keyed on the order id: the row with the latest load time
of each order is the current one.

The rows of all pending days are written once, side by side, without a shuffle.
Each day is then committed on its own by a small record that names the write,
the number of its rows and their checksum. Readers see the rows of recorded
days only, so a run that stops after any day leaves exactly the table of that
day, and the next run goes on with the days that have no record.

A day whose rows no longer match its record is applied again. So rows that
arrive later are never lost, whatever their load time, and applying rows twice
changes nothing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerview.operators.latest import latest_per_key
from ledgerview.sinks.keyed import NullKeyError, null_key
from ledgerview.sinks.snapshots import SnapshotTable
from ledgerview.sources.files import create_empty, list_children

_DAY = "_load_day"


@dataclass(frozen=True)
class AppliedDay:
    """What was applied of one load day: the write that holds its rows, their number and checksum."""

    day: _dt.date
    load: int
    rows: int
    checksum: int

    @property
    def name(self) -> str:
        return f"{self.day.isoformat()}.{self.load:08d}.{self.rows}.{self.checksum}"

    @classmethod
    def parse(cls, name: str) -> AppliedDay:
        day, load, rows, checksum = name.split(".")
        return cls(_dt.date.fromisoformat(day), int(load), int(rows), int(checksum))


class DailyTable:
    """A keyed table made of extract rows whose load days were applied.

    Below ``path``, ``loads/`` holds the shared writes, ``days/`` a record per applied
    day and ``base/`` the table as it was after some of the writes, which is renewed every
    ``compact_every`` writes so that reads stay cheap. All of it is kept as history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        key: tuple[str, ...] | list[str] = ("orderid",),
        load_col: str = "loadedat",
        compact_every: int = 8,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.load_col = load_col
        self.compact_every = compact_every
        self.loads = SnapshotTable(spark, f"{self.path}/loads", T.StructType([*schema.fields, T.StructField(_DAY, T.DateType())]))
        self.base = SnapshotTable(spark, f"{self.path}/base", schema)

    def applied(self) -> list[AppliedDay]:
        """The records of all applied days, in day order; a day applied again has several."""
        return [AppliedDay.parse(entry.name) for entry in list_children(self.spark, f"{self.path}/days")]

    def last_day(self) -> _dt.date | None:
        """The latest day applied so far."""
        return max((record.day for record in self.applied()), default=None)

    def read(self) -> DataFrame:
        """The current row of every key, as of the last applied day."""
        base = self.base.current()
        upto = int(base.tag.removeprefix("upto-")) if base else 0
        days: dict[int, list[_dt.date]] = {}
        for record in self.applied():
            if record.load > upto:
                days.setdefault(record.load, []).append(record.day)
        parts = [self.base.read()] if base or not days else []
        for load in self.loads.snapshots(after=upto):
            if load.number in days:
                rows = self.spark.read.schema(self.loads.schema).parquet(load.path)
                parts.append(rows.where(F.col(_DAY).isin(days[load.number])).drop(_DAY))
        if not days:
            return parts[0]
        return latest_per_key(reduce(DataFrame.unionByName, parts), self.key, [self.load_col])

    def apply(self, extracts: DataFrame, on_commit: Callable[[_dt.date], None] | None = None) -> None:
        """Apply every load day of ``extracts`` that has no record, or rows that differ from it."""
        day = F.to_date(self.load_col)
        known = {record.day: (record.rows, record.checksum) for record in sorted(self.applied(), key=lambda r: r.load)}
        # At most one row per calendar day.
        found = (
            extracts.groupBy(day.alias("day"))
            .agg(
                F.count("*").alias("rows"),
                F.sum(F.xxhash64(*extracts.columns).cast("decimal(38,0)")).alias("checksum"),
                F.max(null_key(self.key)).alias("null_key"),
            )
            .orderBy("day")
            .collect()
        )
        if found and found[0]["day"] is None:
            raise ValueError("extracts hold rows without a load time, which belong to no load day")
        pending = [r for r in found if known.get(r["day"]) != (r["rows"], int(r["checksum"]))]
        rejected = next((i for i, r in enumerate(pending) if r["null_key"]), len(pending))
        if rejected:
            days = [r["day"] for r in pending[:rejected]]
            load = self.loads.commit(extracts.where(day.isin(days)).withColumn(_DAY, day), "extract")
            for r in pending[:rejected]:
                record = AppliedDay(r["day"], load.number, r["rows"], int(r["checksum"]))
                create_empty(self.spark, f"{self.path}/days/{record.name}")
                if on_commit:
                    on_commit(r["day"])
        if rejected < len(pending):
            raise NullKeyError(f"load day {pending[rejected]['day']} holds rows with a null key {self.key}")
        self._compact()

    def _compact(self) -> None:
        base = self.base.current()
        upto = int(base.tag.removeprefix("upto-")) if base else 0
        loads = self.loads.snapshots(after=upto)
        if len(loads) >= self.compact_every:
            self.base.commit(self.read(), f"upto-{loads[-1].number}")


def apply_load_days(
    spark: SparkSession,
    extracts: DataFrame,
    path: str,
    key: tuple[str, ...] = ("orderid",),
    load_col: str = "loadedat",
    on_commit: Callable[[_dt.date], None] | None = None,
) -> DailyTable:
    """Apply every pending load day of ``extracts`` to the keyed table at ``path``.

    Rows without a load time are rejected with :class:`ValueError` before anything
    is applied. A day holding a null key is rejected with :class:`NullKeyError`; the
    table then holds every earlier day and nothing of the rejected one. ``on_commit``
    is called with each day once it is applied.
    """
    table = DailyTable(spark, path, extracts.schema, key, load_col)
    table.apply(extracts, on_commit)
    return table
