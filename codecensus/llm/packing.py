"""Packing tokenised documents into training sequences, like next to like."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from codecensus.llm.encoding import encoder
from codecensus.llm.tables import running_totals, stored, text_columns

#: Hash buckets of a document vector, dimensions kept, and bits per dimension.
BUCKETS, DIMENSIONS, BITS = 1024, 4, 12


def projection() -> np.ndarray:
    """Fixed random directions from hash buckets to the curve's dimensions."""
    return np.random.default_rng(11).standard_normal((BUCKETS, DIMENSIONS))


def document_point(ids: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """A document's place in few dimensions, each coordinate from 0 to 2**BITS - 1.

    Token ids are hashed into buckets; the damped counts, scaled to length
    one, are projected on fixed random directions.
    """
    counts = np.log1p(np.bincount((ids * np.uint64(0x9E3779B1) % np.uint64(1 << 32)) >> np.uint64(22), minlength=BUCKETS))
    spot = counts @ directions / max(np.linalg.norm(counts), 1.0)
    return np.clip((spot + 4.0) / 8.0 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of each row of integer coordinates along the Hilbert curve.

    Works on all points at once: from the highest bit down, the coordinates
    are reflected or exchanged into the frame of the sub-cube they lie in, and
    the Gray code of the remaining bits gives the position.
    """
    x = points.T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(len(x)):
            inside = (x[axis] >> level & 1).astype(bool)
            swap = np.where(inside, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(inside, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            key = key << 1 | (x[axis] >> level & 1)
    return key


def cuts(total: int, length: int) -> list[tuple[int, int]]:
    """Where the stream's last, incomplete sequence is cut: ``(start, size)`` each.

    The rest is divided into powers of two, which need no padding.
    """
    start, rest, found = total - total % length, total % length, []
    for power in range(rest.bit_length() - 1, -1, -1):
        if rest >> power & 1:
            found.append((start, 1 << power))
            start += 1 << power
    return found


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int = 2048, end: int = 1,
    doc_id: str = "doc_id", text: str = "text", with_ids: bool = True,
) -> DataFrame:
    """Lay documents along a space-filling curve and cut the stream into sequences.

    ``tokenizer`` is a tokenizers file; each document ends with the id ``end``,
    so missing and empty texts hold that id alone.  Returns one row per piece
    of a document: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset`` and, unless ``with_ids`` is false, ``ids``.  Every id is
    in one piece and sequences are full: what is left at the very end becomes
    sequences whose lengths are powers of two.  Repeated rows are packed each.

    Documents are sorted by the Hilbert key of their projected word counts, so
    a sequence holds documents of like wording.  Only keys and lengths are
    sorted; the ids are shuffled once, to meet their place in the stream.
    """
    directions = projection()

    def tokens(texts: list) -> dict[str, object]:
        encode = encoder(tokenizer).encode
        found = [encode(t, end) for t in texts]
        points = np.array([document_point(ids.astype(np.uint64), directions) for ids in found])
        return {
            "doc_tokens": np.array([len(ids) for ids in found], dtype=np.int64),
            "curve": hilbert_keys(points),
            "ids": [ids.astype("<u2" if ids.max() < 1 << 16 else "<u4").tobytes() for ids in found],
        }

    made = text_columns(docs.select(F.col(doc_id).alias("doc_id"), text), ["doc_id"], text, tokens, "doc_tokens long, curve long, ids binary")
    made = stored(made.withColumn("row", F.monotonically_increasing_id()), "token_ids")
    places = running_totals(made.select("curve", "doc_id", "row", "doc_tokens"), ["curve", "doc_id", "row"], "doc_tokens")
    places = stored(places.select("row", "before"), "places")
    total = made.agg(F.coalesce(F.sum("doc_tokens"), F.lit(0))).first()[0]
    tail = cuts(total, length)
    full = total // length
    schema = T.StructType([made.schema["doc_id"], *T.StructType.fromDDL(
        "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + ", ids array<int>" * with_ids
    )])

    def pieces(batches):
        starts = np.array([s for s, _ in tail])
        for batch in batches:
            rows, columns = [], [[] for _ in range(7)]
            for k, (ids, size, before) in enumerate(zip(batch.column("ids"), *[batch.column(c).to_pylist() for c in ("doc_tokens", "before")])):
                ids = ids.as_buffer()
                ids = np.frombuffer(ids, dtype=f"<u{len(ids) // size}").astype("<u4")
                last = before + len(ids)
                inner = np.arange(before // length + 1, min(full, (last - 1) // length) + 1) * length
                edges = np.unique([before, last, *inner[inner < last], *[s for s, _ in tail if before < s < last]])
                for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                    if a < full * length:
                        sequence, first = divmod(a, length)
                    else:
                        which = int(np.searchsorted(starts, a, "right")) - 1
                        sequence, first = full + which, a - int(starts[which])
                    piece = ids[a - before : b - before]
                    rows.append(k)
                    for column, value in zip(columns, (a - before, b - a, zlib.crc32(piece.tobytes()), len(ids), sequence, first, piece.astype(np.int32))):
                        column.append(value)
            arrays = [batch.column("doc_id").take(pa.array(rows, pa.int64())), *[pa.array(c, pa.int64()) for c in columns[:6]]]
            if with_ids:
                arrays.append(pa.array(columns[6], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return made.join(places, "row").select("doc_id", "ids", "doc_tokens", "before").mapInArrow(pieces, schema)
