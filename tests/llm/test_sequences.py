"""Token counts, token files, packing and mixing against the tokenizers library and plain sums."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from codecensus.llm import encoding, mixing, packing, token_counts, token_files
from codecensus.llm.encoding import token_file
from tests.llm import plain
from tests.llm.texts import documents, table

SPECIAL = ["a <|endoftext|> b", "x<|startoftext|>y <|endoftext|><|endoftext|>", "it's we'll 2024!! ''s Á ﬁ Ünï   \x85 ​ ĳ"]


def rows_with_special_strings():
    rows = documents(5, 30)
    return rows + [rows[0] | {"doc_id": 2000 + i, "text": t} for i, t in enumerate(SPECIAL)]


def library_ids(rows, name):
    tokenizer = Tokenizer.from_file(token_file(name))
    return {r["doc_id"]: tokenizer.encode(r["text"] or "", add_special_tokens=False).ids for r in rows}


def test_token_counts_match_the_library(spark):
    rows = rows_with_special_strings()
    want = library_ids(rows, "word_bpe_49k.json")
    found = token_counts.token_counts(table(spark, rows), token_file("word_bpe_49k.json"), limit=50).collect()
    assert {tuple(r) for r in found} == {(r["doc_id"], len((r["text"] or "").encode()), len(want[r["doc_id"]]), len(want[r["doc_id"]]) > 50) for r in rows}


@pytest.mark.parametrize("width", [1, 7, 20, 59, 60, 61, 64])
def test_packed_ids_are_read_back(width):
    draw = np.random.default_rng(width)
    sizes = draw.integers(1, 200, 30)
    ids = draw.integers(0, 1 << width, sizes.sum(), dtype=np.uint64, endpoint=False) if width < 64 else draw.integers(0, (1 << 64) - 1, sizes.sum(), dtype=np.uint64)
    ids[draw.random(len(ids)) < 0.7] &= np.uint64(3)
    words, packed, starts = token_files.pack_ids(ids, np.cumsum(sizes))
    assert (token_files.unpack_ids(words, packed) == ids).all()
    one = np.concatenate([words[starts[4] : starts[5]], words[packed:]])
    assert (token_files.unpack_ids(one, starts[5] - starts[4]) == ids[sizes[:4].sum() : sizes[:5].sum()]).all()


def test_token_files_round_trip_in_order(spark, scratch_dir):
    rows = rows_with_special_strings()
    want = library_ids(rows, "byte_bpe_50k.json")
    token_files.write_token_files(table(spark, rows), f"{scratch_dir}/ids", token_file("byte_bpe_50k.json"), end=2)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch_dir}/ids").collect()}
    at = 0
    for i in sorted(want):
        ids = want[i] + [2]
        assert (found[i].start, found[i].n_tokens, found[i].ids, found[i].ids_crc32) == (at, len(ids), ids, plain.crc_of(ids))
        at += len(ids)


def test_packing_uses_every_token_once(spark):
    rows = rows_with_special_strings()
    rows.append(rows[0])
    want = library_ids(rows, "byte_bpe_50k.json")
    found = packing.pack_documents(table(spark, rows), token_file("byte_bpe_50k.json"), length=128, end=1).collect()
    tokens, places = defaultdict(Counter), defaultdict(list)
    for r in found:
        ids = (want[r.doc_id] + [1])[r.start : r.start + r.length]
        assert r.ids == ids and r.ids_crc32 == plain.crc_of(ids) and r.doc_tokens == len(want[r.doc_id]) + 1
        tokens[r.doc_id].update(range(r.start, r.start + r.length))
        places[r.sequence_id].append((r.offset, r.length))
    times = Counter(r["doc_id"] for r in rows)
    assert all(tokens[i] == {k: times[i] for k in range(len(want[i]) + 1)} for i in times)
    filled = {}
    for sequence, pieces in places.items():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        filled[sequence] = end
    assert sorted(filled) == list(range(len(filled)))
    assert all(n == 128 or n.bit_count() == 1 for n in filled.values())
    assert len(set(filled.values()) - {128}) == sum(n != 128 for n in filled.values())


def test_the_curve_visits_every_place_by_single_steps():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    order = np.argsort(packing.hilbert_keys(points, bits=3))
    assert (np.abs(np.diff(points[order], axis=0)).sum(axis=1) == 1).all()


def test_mixing_meets_targets(spark):
    rows = documents(7, 600)
    sizes = {r["doc_id"]: len(plain.WORD.findall(r["text"] or "")) for r in rows}
    found = {r.doc_id: r for r in mixing.mix_sources(table(spark, rows)).collect()}
    again = {r.doc_id: r for r in mixing.mix_sources(table(spark, rows).repartition(3)).collect()}
    assert found == again and {i: r.size for i, r in found.items()} == sizes
    source, taken = Counter(), Counter()
    for r in rows:
        source[r["source"]] += sizes[r["doc_id"]]
        taken[r["source"]] += found[r["doc_id"]].taken
    targets = plain.targets(source)
    longest = max(sizes.values())
    for r in rows:
        one = found[r["doc_id"]]
        assert one.source_size == source[r["source"]] and abs(one.target - targets[r["source"]]) < 1e-6
        assert one.taken % max(1, one.size) == 0 and one.taken <= 3 * one.size
    assert all(abs(taken[s] - targets[s]) <= longest for s in source)


def test_a_small_source_is_held_to_three_copies(spark):
    sources = spark.createDataFrame([("a", 100), ("b", 1000), (None, 0), ("c", 5)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    want = plain.targets({"a": 100, "b": 1000, None: 0, "c": 5})
    assert all(abs(found[s] - want[s]) < 1e-9 for s in want) and want["c"] == 15


def test_the_mix_repeats_rows_with_all_columns(spark):
    rows = documents(7, 100)
    docs = table(spark, rows + rows[:5])
    wanted = Counter()
    for r in mixing.mix_sources(docs).collect():
        wanted[r.doc_id] += r.copies
    found = mixing.take_mix(docs)
    assert found.columns == docs.columns
    assert Counter(r.doc_id for r in found.collect()) == +wanted


def test_empty_tables_give_empty_results(spark, scratch_dir):
    docs = table(spark, documents()).where("false")
    token_files.write_token_files(docs, f"{scratch_dir}/none", token_file("byte_bpe_50k.json"))
    found = [
        token_counts.token_counts(docs, token_file("word_bpe_49k.json")), packing.pack_documents(docs, token_file("byte_bpe_50k.json")),
        token_files.read_token_files(spark, f"{scratch_dir}/none"), mixing.mix_sources(docs), mixing.take_mix(docs),
    ]
    assert [f.collect() for f in found] == [[]] * len(found)


@pytest.mark.parametrize("text", [" " * 2_000_000 + "x", "\n" * 2_000_000])
def test_very_long_white_space_is_encoded_as_the_library_does(text):
    path = token_file("byte_bpe_50k.json")
    assert encoding.Encoder(path).encode(text, 7).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids + [7]


@pytest.mark.parametrize("long", [1, 1000])
def test_long_words_are_merged_as_the_library_does(monkeypatch, long):
    monkeypatch.setattr(token_counts, "LONG", long)
    path, draw = token_file("word_bpe_49k.json"), random.Random(3)
    words = ["".join(draw.choice("abeinostr" * 3 + "xyzéß東🙂12.") for _ in range(draw.randrange(1, 300))) for _ in range(200)]
    words += ["a" * n for n in range(1, 40)] + ["an" * 77, "".join(draw.choice("etaoinshrdlu") for _ in range(200_000))]
    tokenizer = Tokenizer.from_file(path)
    assert token_counts.WordCounter(path).count(words).tolist() == [len(tokenizer.encode(w, add_special_tokens=False).ids) for w in words]
