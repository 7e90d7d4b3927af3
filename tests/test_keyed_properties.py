"""Keyed merges and latest-row choice against a brute-force model on random batches."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerview.operators.latest import latest_per_key
from ledgerview.sinks.keyed import merge_by_key

SCHEMA = "k bigint, t int, v string"

rows = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=5),
        st.one_of(st.none(), st.integers(min_value=0, max_value=3)),
        st.one_of(st.none(), st.sampled_from(["a", "b", "c"])),
    ),
    max_size=12,
)


def _sort_key(value):
    """Ascending order with null lowest, as Spark compares struct fields."""
    return (value is not None, value if value is not None else 0)


def brute_latest(batch):
    best = {}
    for k, t, v in batch:
        rank = (_sort_key(t), _sort_key(v))
        if k not in best or rank > best[k][0]:
            best[k] = (rank, (k, t, v))
    return {row for _, row in best.values()}


def brute_merge(stored, batch):
    chosen = brute_latest(batch)
    new_keys = {row[0] for row in chosen}
    return sorted([r for r in stored if r[0] not in new_keys] + list(chosen), key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored=rows, batch=rows)
def test_merge_by_key_matches_brute_force(spark, stored, batch):
    # stored tables hold one row per key
    stored = list({r[0]: r for r in stored}.values())
    got = merge_by_key(
        spark.createDataFrame(stored, SCHEMA), spark.createDataFrame(batch, SCHEMA), ["k"], ["t"]
    ).collect()
    assert sorted(map(tuple, got), key=repr) == brute_merge(stored, batch)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=rows)
def test_latest_per_key_matches_brute_force(spark, batch):
    got = latest_per_key(spark.createDataFrame(batch, SCHEMA), ["k"], ["t"]).collect()
    assert set(map(tuple, got)) == brute_latest(batch)
