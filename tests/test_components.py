"""Connected components against a union-find search, on examples, chains and random graphs."""

from __future__ import annotations

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import data_dir
from tidewater.operators import components


def union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def links(spark, pairs):
    return spark.createDataFrame(pairs, "id bigint, new_id bigint")


def resolve(spark, pairs, sentinel=None):
    return {r.id: r.new_id for r in components.resolve_links(links(spark, pairs), sentinel=sentinel).collect()}


# A fork below 10, a pair that only zero joins to it, and an id linked to itself.
EXAMPLE = [(30, 10), (20, 10), (25, 20), (10, 0), (61, 60), (0, 60), (99, 99)]


def test_zero_as_ordinary_id(spark):
    assert resolve(spark, EXAMPLE) == {0: 0, 10: 0, 20: 0, 25: 0, 30: 0, 60: 0, 61: 0, 99: 99}


def test_zero_means_no_link(spark):
    assert resolve(spark, EXAMPLE, sentinel=0) == {10: 10, 20: 10, 25: 10, 30: 10, 60: 60, 61: 60, 99: 99}


def test_long_chain_and_cycle(spark):
    chain = [(i + 1, i) for i in range(1, 400)] + [(1000, 1001), (1001, 1002), (1002, 1000)]
    got = resolve(spark, chain)
    assert all(got[i] == 1 for i in range(1, 401)) and {got[1000], got[1001], got[1002]} == {1000}


def test_component_sizes_example(spark):
    out = {r.root: (r.members, r.links) for r in components.component_sizes(links(spark, EXAMPLE)).collect()}
    assert out == {10: (4, 3), 60: (2, 1), 99: (1, 0)}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("sentinel", [None, 0])
def test_link_table_matches_union_find(spark, tables, sentinel):
    df = pd.read_parquet(f"{data_dir(tables)}/user_ids.parquet")
    pairs = list(zip(df["id"].tolist(), df["new_id"].tolist()))
    nodes = {v for p in pairs for v in p}
    if sentinel is not None:
        nodes.discard(sentinel)
        pairs = [p for p in pairs if sentinel not in p]
    assert resolve(spark, list(zip(df["id"].tolist(), df["new_id"].tolist())), sentinel) == union_find(pairs, nodes)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=1, max_size=60))
def test_random_graphs(spark, pairs):
    nodes = {v for p in pairs for v in p}
    assert resolve(spark, pairs) == union_find(pairs, nodes)


def test_round_cap_fails_loudly(spark):
    chain = [(i + 1, i) for i in range(1, 64)]
    with pytest.raises(components.ComponentsDidNotConverge):
        components.resolve_links(links(spark, chain), max_rounds=1).collect()
