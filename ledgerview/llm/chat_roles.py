"""Repair of chats whose roles break the turn order, at the lowest cost, and their rendering.

A legal chat starts with the system or the user, the user and the assistant take
turns, tools answer the assistant, and the assistant has the last word. For every
message a dynamic program over these states chooses to start a turn, to join the
turn before it, or to come after inserted empty turns, and under which role.

The best cost from state to state over a run of messages is a small matrix, and such
matrices combine. So a conversation may be spread over many tasks: each reports
the matrix of its run, the states at the borders follow from these, and every task
then settles its own messages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerview.session import checkpoint_root

ROLES = ("system", "user", "assistant", "tool")
SYSTEM, USER, ASSISTANT, TOOL, START = range(5)
UNKNOWN = 4
# Other names of the roles in exported chats.
ALIASES = {"human": USER, "prompter": USER, "gpt": ASSISTANT, "bot": ASSISTANT, "ai": ASSISTANT, "model": ASSISTANT, "function": TOOL}
FOLLOWING = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER, TOOL), TOOL: (ASSISTANT,)}
# Costs: joining two messages loses least, another role for a known one changes most.
MERGE, NAME, RELABEL, INSERT = 2, 1, 6, 3


def inserted_turns(state: int, role: int) -> tuple[int, ...] | None:
    """The fewest empty turns that make ``role`` legal after ``state``; None if nothing does."""
    paths: list[tuple[int, ...]] = [()]
    for _ in ROLES:
        for path in paths:
            if role in FOLLOWING[path[-1] if path else state]:
                return path
        paths = [(*p, r) for p in paths for r in FOLLOWING[p[-1] if p else state]]
    return None


def step_costs() -> np.ndarray:
    """Cost of a message by its own role, the state before it and the role it gets."""
    costs = np.full((5, 5, 5), np.inf)
    for own in range(5):
        for state in range(5):
            for role in range(4):
                join = MERGE if state == role else np.inf
                path = inserted_turns(state, role)
                start = np.inf if path is None else INSERT * len(path)
                label = 0 if own == role else NAME if own == UNKNOWN else RELABEL
                costs[own, state, role] = min(join, start) + label
    return costs


COSTS = step_costs()
END_COSTS = np.array([INSERT * (len(inserted_turns(s, ASSISTANT)) + 1) if s != ASSISTANT else 0 for s in range(5)], dtype=float)


def role_codes(roles: pd.Series) -> np.ndarray:
    names = {**ALIASES, **{r: i for i, r in enumerate(ROLES)}}
    return roles.str.strip().str.lower().map(names).fillna(UNKNOWN).to_numpy(dtype=int)


def run_matrix(codes: np.ndarray) -> np.ndarray:
    """Lowest cost of a run of messages from each state to each state."""
    total = np.where(np.eye(5, dtype=bool), 0.0, np.inf)
    for code in codes:
        total = (total[:, :, None] + COSTS[code][None]).min(axis=1)
    return total


def settle(codes: np.ndarray, entry: int, exit: int | None) -> list[int]:
    """The role of each message between two states; without ``exit``, up to the chat's end."""
    cost, back = np.full(5, np.inf), []
    cost[entry] = 0
    for code in codes:
        steps = cost[:, None] + COSTS[code]
        back.append(steps.argmin(axis=0))
        cost = steps.min(axis=0)
    state = int((cost + END_COSTS).argmin()) if exit is None else exit
    out = []
    for before in reversed(back):
        out.append(state)
        state = int(before[state])
    return out[::-1]


def border_states(runs: list[np.ndarray]) -> list[tuple[int, int]]:
    """The state before and after each run of one conversation."""
    cost, back = np.full(5, np.inf), []
    cost[START] = 0
    for matrix in runs:
        steps = cost[:, None] + matrix
        back.append(steps.argmin(axis=0))
        cost = steps.min(axis=0)
    state, out = int((cost + END_COSTS).argmin()), []
    for before in reversed(back):
        out.append((int(before[state]), state))
        state = int(before[state])
    return out[::-1]


def rendered(text: str | None, role: int, state: int, last: bool) -> Iterator[tuple[str, str, str]]:
    """The action, role and rendered piece of a message and of the empty turns around it."""

    def opened(role: int, after: int) -> str:
        return ("" if after == START else "<|im_end|>\n") + f"<|im_start|>{ROLES[role]}\n"

    text = (text or "").replace("<|", "< |")  # no text can pass for a turn's border
    path = inserted_turns(state, role)
    if state == role and (path is None or MERGE <= INSERT * len(path)):
        action, piece = "merge", "\n" + text
    else:
        for empty in path:
            yield "insert", ROLES[empty], opened(empty, state)
            state = empty
        action, piece = "turn", opened(role, state) + text
    closing = [] if not last or role == ASSISTANT else [*inserted_turns(role, ASSISTANT), ASSISTANT]
    yield action, ROLES[role], piece + ("<|im_end|>\n" if last and not closing else "")
    for i, empty in enumerate(closing, 1):
        yield "insert", ROLES[empty], opened(empty, role) + ("<|im_end|>\n" if i == len(closing) else "")


def repair_chats(conversations: DataFrame, parts: int) -> DataFrame:
    """Repaired messages of every conversation, each with its rendered piece.

    Returns ``conv_id``, ``position`` (orders a conversation's rows), ``turn`` and
    ``old_role`` as given (null for inserted turns), ``action`` (turn, merge or insert),
    ``role`` and ``rendered``. A conversation's pieces joined in order are its text.

    Messages are ordered by turn, then role, then text; nulls come last. A null or
    unknown role fits any role at a small cost, a null text counts as empty, repeated
    rows are messages of their own, and rows without ``conv_id`` form one conversation.
    Other columns are left out. ``parts`` is the number of tasks.
    """
    checkpoint_root(conversations.sparkSession)
    order = [F.asc_nulls_last(c) for c in ("conv_id", "turn", "role", "mark")]
    rows = (
        conversations.select("conv_id", "turn", "role", "text", F.xxhash64("text").alias("mark"))
        .repartitionByRange(parts, *order)
        .sortWithinPartitions(*order, "text")
        .select(F.spark_partition_id().alias("part"), "conv_id", "turn", "role", "text")
        .checkpoint()  # fixes the borders for both passes
    )

    def runs_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The rows of one conversation after another."""
        held: list[pd.DataFrame] = []
        for batch in batches:
            ids = batch["conv_id"]
            new = ids.ne(ids.shift()) & ~(ids.isna() & ids.shift().isna())
            for _, run in batch.groupby(new.cumsum()):
                if held and not same(held[0]["conv_id"].iloc[0], run["conv_id"].iloc[0]):
                    yield pd.concat(held, ignore_index=True)
                    held = []
                held.append(run)
        if held:
            yield pd.concat(held, ignore_index=True)

    def same(a, b) -> bool:
        return a == b or (pd.isna(a) and pd.isna(b))

    def borders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = last = None
        for run in runs_of(batches):
            last = run[["part", "conv_id", "role"]]
            first = last if first is None else first
        for run in [first] if first is last else [first, last]:
            if run is not None:
                matrix = run_matrix(role_codes(run["role"])).tobytes()
                yield run[["part", "conv_id"]].head(1).assign(matrix=matrix)

    # At most two rows per task: the conversations that may go on in a neighbouring one.
    id_type = dict(conversations.dtypes)["conv_id"]
    ends = rows.mapInPandas(borders, f"part int, conv_id {id_type}, matrix binary").collect()
    open_runs: dict[object, list] = {}
    for r in sorted(ends, key=lambda r: r["part"]):
        open_runs.setdefault(r["conv_id"], []).append(r)
    states = {}
    for conv_id, runs in open_runs.items():
        found = border_states([np.frombuffer(r["matrix"]).reshape(5, 5) for r in runs])
        for i, (r, (entry, exit)) in enumerate(zip(runs, found)):
            states[r["part"], conv_id] = (entry, exit if i < len(runs) - 1 else None)

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = 0
        for run in runs_of(batches):
            conv_id, part = run["conv_id"].iloc[0], int(run["part"].iloc[0])
            state, exit = states.get((part, None if pd.isna(conv_id) else conv_id), (START, None))
            out = []
            for i, role in enumerate(settle(role_codes(run["role"]), state, exit)):
                last = exit is None and i == len(run) - 1
                for action, name, piece in rendered(run["text"].iloc[i], role, state, last):
                    own = (None, None) if action == "insert" else (run["turn"].iloc[i], run["role"].iloc[i])
                    out.append((conv_id, (part << 40) + place, *own, action, name, piece))
                    place += 1
                state = role
            yield pd.DataFrame(out, columns=["conv_id", "position", "turn", "old_role", "action", "role", "rendered"])

    return rows.mapInPandas(
        repair,
        f"conv_id {id_type}, position bigint, turn {dict(conversations.dtypes)['turn']}, old_role string,"
        " action string, role string, rendered string",
    )
