"""Merkle trees with proofs against a plain version."""

from __future__ import annotations

import hashlib

import pytest

from codecensus.llm import merkle

ROWS = "doc_id long, lang string, text string, copy string, row string, tree int"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The top of a tree and the siblings of each of its leaves, level by level."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, place in zip(paths, at):
            start = place - place % 8
            path.append(("".join(nodes[start:place]), "".join(nodes[place + 1 : start + 8])))
        nodes, at = [sha(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], [place // 8 for place in at]
    return nodes[0], paths


def plain_manifest(rows):
    trees = {}
    for doc_id, lang, text, copy, *_ in rows:
        trees.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf_of(doc_id, lang, text), leaf_of(doc_id, lang, copy)))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    tops = {n: climb([leaf for *_, leaf, _ in sorted(trees[n])]) for n in names}
    root, above = climb([tops[n][0] for n in names])
    found = []
    for name, upper in zip(names, above):
        for (known, doc_id, leaf, node), own in zip(sorted(trees[name]), tops[name][1]):
            for left, right in own + upper:
                node = sha(left, node, right)
            found.append((doc_id if known else None, leaf, tops[name][0], root, tuple(own + upper), node, node == root))
    return found


def rows_of(sizes):
    rows = []
    for lang, size in sizes.items():
        rows += [((i * 37 + len(lang or "")) % 4099, lang, f"Text {i} é" if i % 5 else None, f"Text {i} é" if i % 5 and i % 3 else "changed", "r", 1) for i in range(size)]
    return rows


@pytest.mark.parametrize("levels", [3, 1])  # one block a tree, then rounds of blocks
def test_manifest_matches_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 8**levels)
    rows = rows_of({None: 1, "": 8, "a": 9, "ä": 70, "b": 65, "B": 2, "z": 64, "c": 1, "d": 3})
    rows += [rows[20]] * 3 + [(None, "a", "no id", "no id", "r", 1), (None, None, None, None, None, None)]
    frame = spark.createDataFrame(rows, ROWS).repartition(4)
    found = merkle.manifest(frame, columns=("doc_id", "lang", "text"), received={"text": "copy"})
    got = [(*r[:4], tuple(map(tuple, r.path)), r.folded_root, r.verified) for r in found.select("doc_id", "leaf", "subroot", "root", "path", "folded_root", "verified").collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, plain_manifest(rows)))


def test_a_single_row_is_its_own_root_and_no_rows_give_none(spark):
    frame = spark.createDataFrame([(7, "en", "only", "only", None, None)], ROWS)
    (row,) = merkle.manifest(frame, columns=("text",)).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf_of("only") and row.path == [] and row.verified
    assert merkle.manifest(frame.where("false"), columns=("text",)).collect() == []
