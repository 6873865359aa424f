"""Exact copies and near-duplicate texts and vectors against plain versions."""

from __future__ import annotations

import random

import numpy as np

from codecensus.llm import copies, simhash, vectors
from tests.llm import plain
from tests.llm.texts import documents, table


def test_exact_copies_match_plain_grouping(spark):
    rows = documents()
    rows += [rows[0], rows[0] | {"doc_id": None}, rows[5] | {"text": rows[5]["text"] + " "}]
    found = copies.exact_copies(table(spark, rows)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, ((*r[:3], r[0] == r[1], r[4]) for r in plain.exact_copies(rows))))


def test_one_document_of_each_text_stays_with_all_columns(spark):
    rows = documents()
    rows += [rows[3]] * 4 + [rows[3] | {"text": rows[3]["text"].replace(" ", "  ", 1)}]
    docs = table(spark, rows)
    found = copies.drop_copies(docs)
    kept = found.collect()
    squeezed = [plain.SPACE.sub("", r.text or "") for r in kept]
    assert found.columns == docs.columns
    assert len(squeezed) == len(set(squeezed)) and set(squeezed) == {plain.SPACE.sub("", r["text"] or "") for r in rows}
    assert {(r.document, r.copies, r.row) for r in kept} == {("d", 9, "r")}


def test_near_texts_match_plain_links(spark, monkeypatch):
    rows = documents(2, 40)
    want = plain.near_texts(rows, 3, 2)
    for crowd in (256, 1):  # all buckets small, then all crowded
        monkeypatch.setattr(simhash, "CROWD", crowd)
        found = simhash.near_duplicates(table(spark, rows), shingle=3, bits=2).collect()
        assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == want and len(found) == len(rows)


def test_fingerprints_within_two_bits_are_linked_and_no_others(spark, monkeypatch):
    draw = random.Random(4)
    prints = {draw.getrandbits(64) for _ in range(40)}
    prints |= {p ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for p in list(prints) for _ in range(4)}
    prints |= {p ^ 0b111 << draw.randrange(61) for p in list(prints)[:60]}
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    near = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    want = plain.components(signed, near)
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    for crowd in (256, 3):
        monkeypatch.setattr(simhash, "CROWD", crowd)
        links = {tuple(sorted(r)) for r in simhash._links(frame, 2).collect()}
        assert links <= near and plain.components(signed, links) == want


def test_one_text_of_each_near_group_stays(spark):
    rows = documents(3, 30)
    docs = table(spark, rows + rows[:2])
    found = simhash.drop_near_duplicates(docs)
    groups = plain.near_texts(rows, 3, 2)
    assert found.columns == docs.columns
    assert {r.doc_id for r in found.collect()} == {i for i, (_, component) in groups.items() if i == component}


def test_near_texts_without_ids_or_with_one_id_leave_one(spark):
    base = documents(1, 1)[0]
    words = [" ".join(f"{kind}{i}" for i in range(300)) for kind in "abc"]
    ids = [(None, None), (7, 7), (None, 9)]
    rows = [base | {"doc_id": i, "text": text + end} for text, pair in zip(words, ids) for i, end in zip(pair, ("", " "))]
    kept = simhash.drop_near_duplicates(table(spark, rows)).collect()
    assert sorted((r.text[0], r.doc_id) for r in kept if r.doc_id) == [("b", 7), ("c", 9)] and len(kept) == 3


def vector_rows():
    """Clusters round random centres, exact copies, and vectors that link with nothing."""
    draw = np.random.default_rng(6)
    rows, label = [], 0
    for _ in range(12):
        label += 1
        centre = draw.standard_normal(24)
        rows += [((centre + draw.standard_normal(24) * 0.16 * draw.random()).tolist(), label % 3) for _ in range(12)]
    rows += [(rows[0][0], rows[0][1])] * 5 + [(rows[0][0], None), (rows[0][0], 9)]
    rows += [(None, 1), ([], 1), ([0.0] * 24, 1), ([0.0] * 24, 1), ([1.0, None], 1), ([float("nan")] * 24, 1), ([float("inf")] * 24, 1), ([1.0, 2.0], 1), ([2.0, 4.0], 1)]
    return [{"vec_id": i * 7 % 1009, "embedding": e, "label": lab, "node": "n"} for i, (e, lab) in enumerate(rows)]


def test_near_vectors_match_all_pairs(spark, monkeypatch):
    rows = vector_rows()
    frame = spark.createDataFrame([tuple(r.values()) for r in rows], "vec_id long, embedding array<double>, label int, node string")
    want = plain.near_vectors(rows, 0.98)
    assert sum(n for n, *_ in want.values()) > 100
    for block in (1024, 4):  # small buckets, then buckets compared block by block
        monkeypatch.setattr(vectors, "BLOCK", block)
        found = vectors.near_vectors(frame).collect()
        assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == want and len(found) == len(rows)


def test_the_transform_keeps_lengths_and_undoes_itself():
    rows = np.random.default_rng(1).standard_normal((5, 32))
    assert np.allclose(vectors.hadamard(vectors.hadamard(rows)), rows)


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, documents()).where("false")
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    for found in (copies.exact_copies(docs), copies.drop_copies(docs), simhash.near_duplicates(docs), simhash.drop_near_duplicates(docs), vectors.near_vectors(none)):
        assert found.collect() == []
