"""Repair of the turn order of chats, the cheapest way, with an audit of every edit.

A legal chat is empty or has an optional system message followed by pairs of a user and an
assistant message. Every message is kept, gets another role or is deleted, and empty
messages may be inserted. Each way through a chat is one whole number: its high digits
are the cost and its low digits the letters of its edits, a field of fixed width per
message, filled up with zeros. The smallest number is the cheapest repair, and among equally cheap
ones that with the first audit in the alphabet.

The best numbers from state to state over a run of messages form a small table. In a longer
run such a table stands for a single message, with the order of its letters as the
field, so numbers stay short and a chat may spread over many tasks.
"""

from __future__ import annotations

import hashlib
import pickle
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerview.session import checkpoint_root

START, SYSTEM, USER, ASSISTANT, DONE = range(5)
FOLLOWING = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
RELABEL, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
LETTERS = "DIKR"  # delete, insert, keep, relabel
FIELD = 6  # bits: two letters
BLOCK = 100  # fields of one number
SALTS = 32

# Cost and field of the best way from one state to another.
Step = dict[tuple[int, int], tuple[int, int]]


def field(letters: str) -> int:
    first, second = (*(LETTERS.index(c) + 1 for c in letters), 0, 0)[:2]
    return first << 3 | second


END: Step = {(START, DONE): (0, 0), (ASSISTANT, DONE): (0, 0), (USER, DONE): (INSERT, field("I"))}


@cache
def message_step(own: int | None, fault: str | None) -> Step:
    """All ways to treat a message with the state ``own``, by the states before and after it.

    Two empty messages in a row never pay, and none is inserted before a deleted
    message, because inserting it later costs the same and comes first in the alphabet.
    """
    step: Step = {}

    def offer(before: int, after: int, cost: int, letters: str) -> None:
        edge = (cost, field(letters))
        step[before, after] = min(edge, step.get((before, after), edge))

    for before in FOLLOWING:
        offer(before, before, DELETE, "D")
        if fault in ("blank", "duplicate"):
            continue
        for inserted, state in [("", before), *(("I", s) for s in FOLLOWING[before] if s in NAMES)]:
            cost = INSERT * len(inserted) + UNFINISHED * (fault == "truncated")
            for role in FOLLOWING[state]:
                if role == own:
                    offer(before, role, cost, inserted + "K")
                elif role in NAMES:
                    offer(before, role, cost + RELABEL, inserted + "R")
    return step


def smallest(steps: list[Step], entry: int) -> dict[int, int]:
    """The smallest number of all ways from ``entry`` to each state behind the steps."""
    width, values = FIELD * len(steps), {entry: 0}
    for place, step in zip(range(width - FIELD, -1, -FIELD), steps):
        reached: dict[int, int] = {}
        for (before, after), (cost, letters) in step.items():
            if before in values:
                value = values[before] + (cost << width) + (letters << place)
                if value < reached.get(after, value + 1):
                    reached[after] = value
        values = reached
    return values


def joined(steps: list[Step]) -> Step:
    """One step in place of many."""
    while len(steps) > BLOCK:
        steps = [joined(steps[i : i + BLOCK]) for i in range(0, len(steps), BLOCK)]
    width = FIELD * len(steps)
    values = {(before, after): v for before in FOLLOWING for after, v in smallest(steps, before).items()}
    order = {letters: i for i, letters in enumerate(sorted({v & ((1 << width) - 1) for v in values.values()}))}
    return {states: (v >> width, order[v & ((1 << width) - 1)]) for states, v in values.items()}


def best_way(steps: list[Step], entry: int, exit: int) -> list[tuple[int, int]]:
    """The field of each step on the best way between two states, and the state after it."""
    if len(steps) > BLOCK:
        blocks = [steps[i : i + BLOCK] for i in range(0, len(steps), BLOCK)]
        ends = [entry, *(state for _, state in best_way([joined(b) for b in blocks], entry, exit))]
        return [found for block, (a, b) in zip(blocks, pairwise(ends)) for found in best_way(block, a, b)]
    value, way = smallest(steps, entry)[exit], []
    for place, step in zip(range(FIELD * len(steps) - FIELD, -1, -FIELD), steps):
        letters = value >> place & ((1 << FIELD) - 1)
        # From one state, equal letters always lead to the same state.
        entry = next(after for (before, after), (_, own) in step.items() if before == entry and own == letters)
        way.append((letters, entry))
    return way


def faults(rows: list[tuple]) -> list[str | None]:
    """The first fault of each message of a run."""
    found, before = [], None
    for *_, turn, role, text, repeated in rows:
        seen = text.rstrip(" \t\n\v\f\r")
        if not seen:
            found.append("blank")
        elif repeated or before == (turn, role, text):
            found.append("duplicate")
        else:
            found.append(None if seen[-1] in ".!?" else "truncated")
        before = (turn, role, text)
    return found


def steps_of(rows: list[tuple], found: list[str | None]) -> list[Step]:
    return [message_step(INITIALS.get(row[3][:1]), fault) for row, fault in zip(rows, found)]


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[object, Iterator[tuple]]]:
    """The rows of consecutive batches by the value of one column."""
    rows = ((row[0], row[1:]) for batch in batches for row in zip(batch[key].to_pylist(), *(c.to_pylist() for c in batch.columns)))
    return ((value, (row for _, row in run)) for value, run in groupby(rows, key=itemgetter(0)))


def ordered_messages(conversations: DataFrame) -> DataFrame:
    """Messages in the order of their chats, with ``repeated`` where an earlier turn has the same role and text."""
    turn = F.struct(F.col("turn").isNotNull(), "turn")
    rows = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    marks = {"mark": F.xxhash64("conv_id", "role", "text"), "other_mark": F.hash("text", "role", "conv_id")}
    # A chat may say the same thing very often, so its rows are spread over several tasks.
    repeated = (
        rows.select(turn.alias("at"), *(c.alias(n) for n, c in marks.items()))
        .groupBy(*marks)
        .agg(F.min("at").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select(*marks, "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    order = [F.asc_nulls_first(c) for c in ("conv_id", "turn", "role")]
    return (
        rows.withColumns({**marks, "salt": F.pmod(F.hash("turn"), F.lit(SALTS))})
        .join(repeated, [*marks, "salt"], "left")
        .select("conv_id", "turn", "role", "text", F.coalesce(turn > F.col("first"), F.lit(False)).alias("repeated"))
        .repartitionByRange(*order, F.substring("text", 1, 40))
        .sortWithinPartitions(*order, "text")
        .select(F.spark_partition_id().alias("part"), "*")
    )


def edits(run: list[tuple], found: list[str | None], way: list[tuple[int, int]], state: int) -> Iterator[tuple]:
    """The messages of a run, and those inserted, with edit, new role and cost."""
    for (_, conv_id, turn, role, text, _), fault, (letters, after) in zip(run, found, way):
        if letters >> 3 == field("I") >> 3:
            (state,) = (s for s in FOLLOWING[state] if s in NAMES)
            yield conv_id, None, None, "", None, "insert", NAMES[state], INSERT
            letters = (letters & 7) << 3
        edit = {field("D"): "delete", field("K"): "keep", field("R"): "relabel"}[letters]
        new = {"delete": None, "keep": role, "relabel": NAMES.get(after)}[edit]
        cost = {"delete": DELETE, "keep": 0, "relabel": RELABEL}[edit]
        yield conv_id, turn, role, text, fault, edit, new, cost + UNFINISHED * (fault == "truncated" and edit != "delete")
        state = after


def repair_structure(conversations: DataFrame) -> DataFrame:
    """Every message of every conversation with its fault and edit, and the inserted ones.

    Returns ``conv_id``, ``position`` (orders a conversation's rows), ``turn``, ``old_role`` and
    ``text`` as given (null and empty for inserted messages), ``fault`` (blank, duplicate,
    truncated or null), ``edit`` (keep, relabel, delete or insert), ``role`` (null if deleted)
    and ``cost``. Roles count by their first letter: s, u and a.

    Messages are ordered by turn, nulls first, then role, then text. A null role or text counts
    as a space, a repeated row is a duplicate message, and rows without ``conv_id`` form one
    conversation. Other columns are left out.
    """
    checkpoint_root(conversations.sparkSession)
    rows = ordered_messages(conversations).checkpoint()  # fixes the borders for both passes

    def borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends: list[list[tuple]] = []
        for _, run in runs(batches, "conv_id"):
            ends[1:] = [list(run)]
        yield pa.RecordBatch.from_pydict({
            "run": pa.array([pickle.dumps((*run[0][:2], joined(steps_of(run, faults(run))))) for run in ends], pa.binary())
        })

    # At most two rows per task: the conversations that may go on in a neighbouring one.
    open_runs: dict[object, list] = {}
    for part, conv_id, step in sorted((pickle.loads(r["run"]) for r in rows.mapInArrow(borders, "run binary").collect()), key=lambda r: r[0]):
        open_runs.setdefault(conv_id, []).append((part, step))
    states = {}
    for conv_id, parts in open_runs.items():
        way = best_way([*(step for _, step in parts), END], START, DONE)
        ends = [START, *(state for _, state in way[:-1])]
        for (part, _), entry, exit in zip(parts, ends, ends[1:]):
            states[part, conv_id] = (entry, exit if part != parts[-1][0] else DONE)

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        place = 0
        for conv_id, rows_of_run in runs(batches, "conv_id"):
            run = list(rows_of_run)
            part, found = run[0][0], faults(run)
            entry, exit = states.get((part, conv_id), (START, DONE))
            way = best_way([*steps_of(run, found), *([END] if exit == DONE else [])], entry, exit)
            for row in edits(run, found, way, entry):
                yield (row[0], (part << 40) + place, *row[1:])
                place += 1
            if exit == DONE and way[-1][0]:
                yield conv_id, (part << 40) + place, None, None, "", None, "insert", NAMES[ASSISTANT], INSERT
                place += 1

    kinds = {f.name: f.dataType for f in conversations.schema.fields}
    schema = StructType([
        StructField("conv_id", kinds["conv_id"]),
        StructField("position", LongType()),
        StructField("turn", kinds["turn"]),
        *(StructField(name, StringType()) for name in ("old_role", "text", "fault", "edit", "role")),
        StructField("cost", LongType()),
    ])
    return rows.mapInArrow(lambda batches: tables(repaired(batches), schema), schema)


def tables(rows: Iterator[tuple], schema: StructType, size: int = 5_000) -> Iterator[pa.RecordBatch]:
    """Rows as batches with the columns of a schema."""
    kinds = to_arrow_schema(schema)
    while block := [*islice(rows, size)]:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), kinds)], schema=kinds)


REPORT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
PIECE = f"position bigint, turns array<bigint>, first_role string, last_role string, {REPORT}, text string"


def illegal(before: str | None, role: str | None) -> int:
    """1 if one message with these roles may not follow the other."""
    return int(before is not None and role is not None and before[:1] + role[:1] not in ("su", "ua", "au"))


def pieces_of(batches: Iterator[pa.RecordBatch], size: int = 1 << 20) -> Iterator[tuple]:
    """What the report needs of each run of repaired messages, in pieces of about ``size`` characters."""
    for conv_id, run in runs(batches, "conv_id"):
        row = next(run, None)
        while row:
            position, turns, roles, texts, held = row[1], [], [], [], 0
            counts, cost, broken, audit = Counter(), 0, 0, []
            while row and held < size:
                _, _, turn, old_role, text, fault, edit, role, price = row
                audit.append(edit[0].upper() if edit != "relabel" else "R")
                cost += price
                counts[fault] += 1
                if edit != "insert":
                    broken += illegal(roles[-1] if roles else None, old_role)
                    roles[1:] = [old_role]
                    if turn is not None and turn not in turns[-1:]:
                        turns.append(turn)
                if role is not None:
                    texts.append(f"{role}:{text}")
                held += len(text) + 20
                row = next(run, None)
            ends = [turns[0], turns[-1], len(turns)] if turns else []
            found = (counts["blank"], counts["duplicate"], counts["truncated"], broken, cost, "".join(audit))
            yield (conv_id, position, ends, *(roles[:1] or [None]), *(roles[-1:] or [None]), 0, *found, "\n".join(texts) if texts else None)


def reports_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """One row per conversation from its pieces in order."""
    for conv_id, run in runs(batches, "conv_id"):
        digest, begun, totals, audit = hashlib.sha256(), False, [0] * 5, []
        low = high = last_role = None
        distinct = 0
        for _, _, turns, first_role, role, _, *counts, letters, text in run:
            totals = [a + b for a, b in zip(totals, counts)]
            totals[3] += illegal(last_role, first_role)
            last_role = role if role is not None else last_role
            if turns:
                distinct += turns[2] - (turns[0] == high)
                low, high = turns[0] if low is None else low, turns[1]
            audit.append(letters)
            if text is not None:
                digest.update(("\n" * begun + text).encode())
                begun = True
        gaps = 0 if low is None else high - low + 1 - distinct
        yield conv_id, gaps, *totals, "".join(audit), digest.hexdigest()


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation from the result of :func:`repair_structure`.

    ``gaps`` counts the turns missing between the first and the last one, ``blank``, ``duplicate`` and
    ``truncated`` the faulty messages, and ``illegal`` the neighbours that may not follow each
    other as given. ``cost`` is that of all edits, ``audit`` their initials in order, and
    ``repaired_sha256`` the digest of the repaired messages as lines ``role:text``. The digest needs a
    conversation's text in order, so its pieces pass through one task, a few at a time.
    """
    key = StructType([repaired.schema["conv_id"]])
    piece = StructType([*key, *StructType.fromDDL(PIECE)])
    report = StructType([*key, *StructType.fromDDL(f"{REPORT}, repaired_sha256 string")])
    return (
        repaired.mapInArrow(lambda batches: tables(pieces_of(batches), piece, 20), piece)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(lambda batches: tables(reports_of(batches), report), report)
    )
