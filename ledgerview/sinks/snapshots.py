"""Tables stored as numbered, immutable snapshot folders.

A table lives in a folder of snapshots ``v00000001.<tag>``, each a complete
Parquet copy of the table. A snapshot counts only once Spark's commit marker
``_SUCCESS`` is in it, so a write that stops part way leaves an uncommitted
folder that readers ignore and the next write never reuses. Replacing the
table is therefore atomic for readers, and the tag of the newest committed
snapshot records which step produced it, which lets a restarted job tell
finished writes from unfinished ones.

Old snapshots are kept; they hold the table's history and are never removed
by this package.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerview.sources.files import COMPRESSION, exists, list_children

_NAME = re.compile(r"^v(\d{8})\.(.+)$")
_TAG = re.compile(r"^[A-Za-z0-9_\-=]+$")


@dataclass(frozen=True)
class Snapshot:
    number: int
    tag: str
    path: str
    # What the write counted, when it was asked to.
    counts: dict[str, int] = field(default_factory=dict, compare=False)


class SnapshotTable:
    """A table at ``path`` made of committed snapshot folders."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _folders(self) -> list[tuple[int, str, str]]:
        found = []
        for entry in list_children(self.spark, self.path):
            match = _NAME.match(entry.name)
            if entry.is_dir and match:
                found.append((int(match.group(1)), match.group(2), entry.path))
        return sorted(found)

    def snapshots(self, after: int = 0) -> list[Snapshot]:
        """Committed snapshots numbered above ``after``, oldest first."""
        return [
            Snapshot(number, tag, path)
            for number, tag, path in self._folders()
            if number > after and exists(self.spark, f"{path}/_SUCCESS")
        ]

    def current(self) -> Snapshot | None:
        """The newest committed snapshot, found newest first."""
        for number, tag, path in reversed(self._folders()):
            if exists(self.spark, f"{path}/_SUCCESS"):
                return Snapshot(number, tag, path)
        return None

    def exists(self) -> bool:
        return self.current() is not None

    def read(self) -> DataFrame:
        """The newest committed snapshot; empty with the declared schema if none."""
        snap = self.current()
        if snap is None:
            if self.schema is None:
                raise FileNotFoundError(f"no committed snapshot in {self.path}")
            return self._empty()
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(snap.path)

    def commit(
        self,
        df: DataFrame,
        tag: str,
        counts: dict[str, Column] | None = None,
        write: Callable[[DataFrame, str], None] | None = None,
    ) -> Snapshot:
        """Write ``df`` as the next snapshot; it becomes current when committed.

        ``counts`` names aggregates over the rows of ``df`` that are taken while they are
        written. They may use columns that the declared schema leaves out. ``write`` stores the
        rows at a new path in a layout of its own.
        """
        if not _TAG.match(tag):
            raise ValueError(f"snapshot tag must be letters, digits, '_', '-', '=': {tag!r}")
        seen = Observation()
        if counts:
            df = df.observe(seen, *(value.alias(name) for name, value in counts.items()))
        if self.schema is not None:
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in self.schema])
        folders = self._folders()
        number = (folders[-1][0] + 1) if folders else 1
        path = f"{self.path}/v{number:08d}.{tag}"
        if write:
            write(df, path)
        else:
            df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(path)
        return Snapshot(number, tag, path, seen.get if counts else {})

    def truncate(self, tag: str) -> Snapshot:
        """Commit an empty snapshot that keeps the declared schema."""
        if self.schema is None:
            raise ValueError("truncating needs the table's declared schema")
        return self.commit(self._empty(), tag)

    def _empty(self) -> DataFrame:
        """No rows, the declared columns, one partition (one small file when written)."""
        return self.spark.range(0, 0, 1, 1).select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        )
