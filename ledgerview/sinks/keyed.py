"""Keyed upserts into snapshot tables.

An upsert replaces stored rows whose key appears in the batch, inserts new
keys and keeps every other stored row. Stored and new rows are grouped by key
once: a new row wins over the stored one, and which sides a key has tells inserted,
replaced and kept keys apart. They are counted while the result is written as
the table's next snapshot.

Applying the same batch twice gives the same table, which is what makes
restarted jobs safe.

:class:`ChangeLogTable` offers the same semantics for frequent small
batches without rewriting the table on every batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerview.operators.latest import latest_per_key
from ledgerview.sinks.snapshots import Snapshot, SnapshotTable


class NullKeyError(ValueError):
    """A batch holds rows whose key is null."""


def null_key(key: list[str] | tuple[str, ...]) -> Column:
    """True when any key column is null."""
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])


# Per key of a merge, whether the batch inserted or replaced its row or it was kept.
CHANGES = ("inserted", "replaced", "kept")


def merge_with_changes(
    stored: DataFrame,
    batch: DataFrame,
    key: list[str] | tuple[str, ...],
    order_by: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """One row per key like :func:`merge_by_key`, with its ``change``: inserted, replaced or kept."""
    columns = stored.columns
    rest = [c for c in columns if c not in key and c not in order_by]
    both = stored.withColumn("_new", F.lit(False)).unionByName(
        batch.select(*columns).withColumn("_new", F.lit(True))
    )
    merged = both.groupBy(*key).agg(
        F.max(F.struct("_new", *order_by, *rest)).alias("row"), F.min("_new").alias("only_new")
    )
    change = F.when(F.col("only_new"), "inserted").when(F.col("row._new"), "replaced").otherwise("kept")
    return merged.select(
        *[F.col(c) if c in key else F.col(f"row.{c}").alias(c) for c in columns], change.alias("change")
    )


def merge_by_key(
    stored: DataFrame,
    batch: DataFrame,
    key: list[str] | tuple[str, ...],
    order_by: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Stored rows with keys absent from the batch, plus one row per batch key.

    When the batch holds a key several times the greatest row by ``order_by``
    (then by the remaining columns) wins, so the result never depends on the
    order rows arrive in.
    """
    return merge_with_changes(stored, batch, key, order_by).drop("change")


def upsert(
    table: SnapshotTable,
    batch: DataFrame,
    key: list[str] | tuple[str, ...],
    tag: str,
    order_by: list[str] | tuple[str, ...] = (),
    null_keys: str = "reject",
) -> Snapshot:
    """Merge ``batch`` into ``table`` by ``key`` and commit the result.

    ``null_keys="reject"`` raises :class:`NullKeyError` if any batch row has a
    null key, leaving the table unchanged; ``"drop"`` leaves such rows out. The
    snapshot's ``counts`` tell how many keys were inserted, replaced and kept.
    """
    if null_keys == "reject":
        if batch.where(null_key(key)).limit(1).count():
            raise NullKeyError(f"batch for {table.path} holds a null key in {list(key)}")
    elif null_keys == "drop":
        batch = batch.where(~null_key(key))
    else:
        raise ValueError(f"null_keys must be 'reject' or 'drop', not {null_keys!r}")
    stored = table.read()
    if stored.isEmpty():
        stored = stored.limit(0)  # Spark then leaves it out, and the batch stays where it lies
    merged = merge_with_changes(stored, batch, key, order_by)
    counts = {name: F.count(F.when(F.col("change") == name, 1)) for name in CHANGES}
    return table.commit(merged, tag, counts)


class ChangeLogTable:
    """A keyed table kept as a base snapshot plus appended change sets.

    Made for frequent small batches (streaming micro-batches, daily
    extracts): applying a batch writes only the batch's rows, one per key, as
    the next numbered change set, instead of rewriting the table. Reading
    takes, per key, the row of the newest change set holding it (or the base
    row), with one aggregation that combines map-side. Every
    ``compact_every`` change sets the current rows are written as a new base
    snapshot, so reads never scan more than that many change sets.

    Layout below ``path``: ``changes/`` holds the change sets and ``base/``
    the compacted snapshots, each tagged ``upto-<n>`` with the last change
    set it includes. Both are snapshot tables, so every write is atomic and a
    cut-off write is ignored. Change sets are kept as history.
    """

    def __init__(
        self,
        spark,
        path: str,
        schema,
        key: list[str] | tuple[str, ...],
        order_by: list[str] | tuple[str, ...] = (),
        compact_every: int = 16,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.order_by = list(order_by)
        self.compact_every = compact_every
        self.changes = SnapshotTable(spark, f"{self.path}/changes", schema)
        self.base = SnapshotTable(spark, f"{self.path}/base", schema)

    def _state(self) -> tuple[Snapshot | None, list[Snapshot]]:
        base = self.base.current()
        upto = int(base.tag.split("-", 1)[1]) if base is not None else 0
        pending = self.changes.snapshots(after=upto)
        return base, pending

    def last_tag(self) -> str | None:
        """Tag of the newest change set, which records the last batch applied."""
        newest = self.changes.current()
        return newest.tag if newest is not None else None

    def read(self) -> DataFrame:
        base, pending = self._state()
        parts = []
        if base is not None:
            parts.append(self.spark.read.schema(self.schema).parquet(base.path))
        if not pending:
            return parts[0] if parts else self.base.read()
        if not parts and len(pending) == 1:
            # A single change set already holds one row per key.
            return self.spark.read.schema(self.schema).parquet(pending[0].path)
        parts = [p.withColumn("_change", F.lit(0)) for p in parts] + [
            self.spark.read.schema(self.schema)
            .parquet(s.path)
            .withColumn("_change", F.lit(s.number))
            for s in pending
        ]
        stacked = reduce(DataFrame.unionByName, parts)
        newest = latest_per_key(stacked, self.key, ["_change", *self.order_by])
        return newest.drop("_change")

    def apply(
        self,
        batch: DataFrame,
        tag: str,
        null_keys: str = "reject",
        one_row_per_key: bool = False,
    ) -> Snapshot:
        """Append ``batch`` (one row per key, ties by ``order_by``) as a change set.

        ``one_row_per_key=True`` states that the batch already holds each key
        once (as the output of a keyed aggregation does), which saves the
        de-duplicating shuffle.
        """
        if null_keys == "reject":
            if batch.where(null_key(self.key)).limit(1).count():
                raise NullKeyError(f"batch for {self.path} holds a null key in {self.key}")
        elif null_keys == "drop":
            batch = batch.where(~null_key(self.key))
        else:
            raise ValueError(f"null_keys must be 'reject' or 'drop', not {null_keys!r}")
        columns = [f.name for f in self.schema.fields]
        chosen = batch.select(*columns)
        if not one_row_per_key:
            chosen = latest_per_key(chosen, self.key, self.order_by)
        snap = self.changes.commit(chosen, tag)
        _, pending = self._state()
        if len(pending) >= self.compact_every:
            self.compact()
        return snap

    def compact(self) -> None:
        """Write the current rows as a new base snapshot."""
        newest = self.changes.current()
        if newest is not None:
            self.base.commit(self.read(), f"upto-{newest.number}")
