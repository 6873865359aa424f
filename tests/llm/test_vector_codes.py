"""Vector codes against a plain search with Python's integers."""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction

import numpy as np
import pytest

from codecensus.llm import vector_codes


def plain_codes(rows, parts, entries, rounds):
    kept = [(i, lab, [math.floor(Fraction(x) * 4096) for x in v]) for i, v, lab in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = -(-max(len(v) for *_, v in kept) // parts) * parts
    step = width // parts
    cut = {i: [(v + [0] * width)[p * step : p * step + step] for p in range(parts)] for i, _, v in kept}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def near(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        groups = [[[] for _ in b] for b in books]
        for own in cut.values():
            for p, x in enumerate(own):
                groups[p][near(p, x)[1]].append(x)
        books = [[[sum(c) // len(g) for c in zip(*g)] if g else e for g, e in zip(gs, b)] for gs, b in zip(groups, books)]
    found = {i: [near(p, x) for p, x in enumerate(own)] for i, own in cut.items()}
    errors, sums = {i: sum(d for d, _ in f) for i, f in found.items()}, {}
    for i, lab, _ in kept:
        sums[lab] = sums.get(lab, 0) + errors[i]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    fit = lambda x: x if x < 1 << 63 else None
    return [(i, "".join(f"{k:02x}" for _, k in found[i]), fit(errors[i]), fit(sums[lab]), digest) for i, lab, _ in kept]


def vectors(kind):
    draw = np.random.default_rng(3)
    scale = {"small": 0.3, "large": 3e4, "huge": 1e30}[kind]
    rows = [(i * 7 % 211, (draw.standard_normal(11) * scale).tolist(), i % 3 or None) for i in range(150)]
    rows += [(300 + i, rows[i][1], 4) for i in range(9)] + [(400, [1.0], 4), (401, [], 4), (402, [0.5] * 11, None)]
    return rows + [(500, None, 1), (501, [1.0, None], 1), (502, [math.nan] * 11, 1), (503, [math.inf] * 11, 1)]


@pytest.mark.parametrize("kind", ["small", "large", "huge"])
def test_codes_match_an_exhaustive_search(spark, kind):
    rows = vectors(kind)
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, code string").repartition(3)
    found = [tuple(r) for r in vector_codes.encode_vectors(frame, parts=4, entries=16, rounds=3).collect()]
    assert sorted(found) == sorted(plain_codes(rows, 4, 16, 3))


def test_equally_near_entries_go_to_the_first_and_waves_are_in_order():
    entries = np.array([[2, 0], [0, 0], [0, 0], [2, 0]])
    assert [x.tolist() for x in vector_codes.nearest(np.array([[1, 0], [0, 0], [9, 9]]), entries)] == [[0, 1, 0], [1, 0, 130]]
    waves = vector_codes.transformed(np.eye(16, dtype=np.int64)).T
    assert [np.count_nonzero(np.diff(w)) for w in waves] == list(range(16))


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(5, [0.1, 0.2], None)], "vec_id long, embedding array<float>, label int")
    assert [(r.code, r.error, r.label_error) for r in vector_codes.encode_vectors(frame, parts=2).collect()] == [("0000", 0, 0)]
    assert vector_codes.encode_vectors(frame.where("false")).collect() == []
