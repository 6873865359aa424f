"""The whole preparation of a small made-up corpus, with known survivors."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.texts import prose


def test_pipeline_keeps_clean_documents_once(spark, scratch_dir):
    draw = random.Random(9)
    clean = [(i, prose(draw, 120)) for i in range(120)]
    toxic = [(1000 + i, f"{prose(draw, 40)} vilest scum {prose(draw, 40)}") for i in range(120)]
    copies = [(2000 + i, text.replace(" ", "  ")) for i, text in clean[:30]]
    long = prose(draw, 3000)
    near = [(3000, long), (3001, long + " end"), (3002, "a " + long)]
    rows = [(i, text, "en", "only", len(text), "x") for i, text in clean + toxic + copies + near]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, `a.b` string").write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, 1, int(1000 <= i < 2000)) for i, *_ in rows if i < 2000]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")

    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    kept = {r.doc_id for r in packed}
    # The longest of equal texts stays, so the copies with more blanks do.
    assert kept - {3000, 3001, 3002} == {i for i, _ in clean[30:] + copies} and len(kept & {3000, 3001, 3002}) == 1
    lengths = {}
    for r in packed:
        lengths[r.doc_id] = lengths.get(r.doc_id, 0) + r.length
    assert all(lengths[r.doc_id] == r.doc_tokens for r in packed)
