"""Connected components against union-find on chains, hubs and random graphs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from codecensus.operators.components import connected_components


def brute(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for edge in edges if edge[0] != edge[1] for x in edge}


def graphs():
    draw = random.Random(5)
    mixed = draw.sample(range(5000), 401)
    return {
        "hub": [(77, i) for i in range(2000)],
        "random": [(draw.randrange(900), draw.randrange(900)) for _ in range(420)],
        "mixed chain": list(zip(mixed, mixed[1:])),
        "none": [],
    }


@pytest.mark.parametrize("name", list(graphs()))
def test_components_match_union_find(spark, name):
    edges = graphs()[name]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert dict(found) == brute(edges) and len(found) == len(brute(edges))


def test_null_ends_and_loops_link_nothing(spark):
    edges = spark.createDataFrame([("a", None), (None, "b"), ("c", "c"), ("e", "d"), ("e", "d")], "a string, b string")
    assert sorted(connected_components(edges).collect()) == [("d", "d"), ("e", "d")]


def test_a_descending_chain_takes_few_rounds(spark, monkeypatch):
    rounds, checkpoint = [], DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda self, *a, **k: rounds.append(1) or checkpoint(self, *a, **k))
    edges = [(f"r{i:04}", f"r{i - 1:04}") for i in range(1, 1001)]
    found = dict(connected_components(spark.createDataFrame(edges, "a string, b string")).collect())
    assert set(found.values()) == {"r0000"} and len(found) == 1001
    assert len(rounds) <= 20
