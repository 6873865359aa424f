"""Shared passages of documents and benchmark items against a plain search."""

from __future__ import annotations

import random
import re

import pytest

from codecensus.llm import decontamination
from tests.llm.texts import prose

DOCS, ITEMS = "doc_id long, text string, window long, items string", "item_id long, text string, count int"


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_passages(docs, items, size):
    windows = {}
    for item_id, text, *_ in items:
        words = plain_words(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item_id)
    found = []
    for doc_id, text, *_ in docs:
        words, hit, named, spans = plain_words(text), set(), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(words) - length + 1):
                if tuple(words[i : i + length]) in windows:
                    hit |= set(range(i, i + length))
                    named |= windows[tuple(words[i : i + length])]
                    spans.add((i, i + length))
        found.append((doc_id, len(words), len(hit), sorted(str(n) for n in named if n is not None), sorted(spans), bool(hit)))
    return found


def corpus():
    draw = random.Random(5)
    items = [(i, prose(draw, draw.randrange(8, 60)), 1) for i in range(30)]
    items += [(100, "Été 東京 x", 1), (101, "winter", 1), (102, None, 1), (103, " .,! ", 1), (None, prose(draw, 30), 1), (3, prose(draw, 12), 1), (104, "a b a b a b a b a b a b", 1), (105, "q" * 300 + " w e r t y", 1)]
    items += [(200 + i, items[0][1], 1) for i in range(4)]
    docs = [(i, prose(draw, draw.randrange(0, 200)), 1, "x") for i in range(40)]
    for i, (_, text, _) in enumerate(items):
        docs.append((100 + i, f"{prose(draw, 5)} {(text or '').upper()} {prose(draw, 3)} {text}", 1, "x"))
        words = plain_words(text)
        docs.append((200 + i, " ".join(words[2:9] + ["other"] + words[9:18]), 1, "x"))
    return docs + [docs[45]] * 3 + [(None, items[0][1], 1, "x"), (900, None, 1, "x"), (901, "", 1, "x"), (902, "a b " * 3000, 1, "x"), (903, "b a b a b", 1, "x")], items


@pytest.mark.parametrize("size, block", [(10, 500_000), (10, 150), (3, 500_000), (1, 500_000)])
def test_passages_match_a_plain_search(spark, monkeypatch, size, block):
    monkeypatch.setattr(decontamination, "BLOCK", block)
    docs, items = corpus()
    found = decontamination.benchmark_passages(spark.createDataFrame(docs, DOCS).repartition(4), spark.createDataFrame(items, ITEMS), window=size)
    got = [(*r[:4], [tuple(s) for s in r.spans], r.contaminated) for r in found.collect()]
    want = plain_passages(docs, items, size)
    assert any(r[2] for r in want) and sorted(map(repr, got)) == sorted(map(repr, want))


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame(rows, s) for rows, s in zip(corpus(), (DOCS, ITEMS)))
    assert decontamination.benchmark_passages(docs.where("false"), items).collect() == []
    clean = decontamination.benchmark_passages(docs, items.where("false")).collect()
    assert len(clean) == docs.count() and not any(r.contaminated or r.items or r.n_hit for r in clean)
